"""Select the n-grams (pieces) used to search for benchmark items, and find them in a single corpus scan.

Any set of non-overlapping pieces is valid, so the rarest are selected. A prefix shared by many items is
therefore never a piece on its own, and a document that contains only that prefix matches no item.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from factorloom.llm.batches import chunk_record_batches, unpack_binary_column
from factorloom.llm.words import Words, ngram_hashes, bounds_to_segment_ids
from factorloom.partitioning import disable_broadcast, repartition_by_keys
from factorloom.sources.scratch import materialize

MAX_PIECE_WORDS = 8

_PIECES_PER_SEGMENT = 16
# Bloom filter sizing. Beyond the size cap, false positives increase, but the later join on piece hashes drops them.
_BITS_PER_PIECE, _MAX_FILTER_BITS = 256, 2**28
_PROBE_SHIFTS = (0, 12, 24, 36)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(("item", "offset", "length", "piece"), pa.int64())
)


def select_rare_pieces(patterns: DataFrame) -> DataFrame:
    """Return ``budget + 1`` pieces per ``item``, each with its ``offset``, ``length`` and hash (``piece``).

    The frequency of an n-gram in ``words`` is estimated from its other occurrences in the items plus chance matches.
    """

    def generate_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches, "words"):
            words, bounds = unpack_binary_column(batch["words"], np.uint64)
            row_ids = bounds_to_segment_ids(bounds)
            for length in range(1, MAX_PIECE_WORDS + 1):
                starts = np.flatnonzero(
                    np.arange(len(words)) + length <= bounds[row_ids + 1]
                )
                location_columns = (
                    batch["item"].take(row_ids[starts]),
                    starts - bounds[row_ids[starts]],
                )
                hashes = ngram_hashes(words, length)[starts].view(np.int64)
                yield pa.record_batch(
                    [*location_columns, np.full(len(starts), length), hashes],
                    _PIECE_SCHEMA,
                )

    def select_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches, "words"):
            pieces = [
                (row["item"], *piece)
                for row in batch.to_pylist()
                for piece in _select_item_pieces(row, total_words)
            ]
            yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)

    schema = ", ".join(f"{name} long" for name in _PIECE_SCHEMA.names)
    ngrams = materialize(patterns.mapInArrow(generate_ngrams, schema))
    total_words = ngrams.filter("length = 1").count()
    repeated = materialize(
        ngrams.groupBy("piece").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    shared = disable_broadcast(ngrams).join(repeated, "piece").groupBy("item")
    shared = shared.agg(expr("collect_list(array(length, offset, uses)) AS shared"))
    return (
        repartition_by_keys(patterns, "item")
        .join(disable_broadcast(shared), "item", "left")
        .mapInArrow(select_pieces, schema)
    )


def with_bloom_filter_hits(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Keep rows whose ``text`` may contain a piece, and add ``hits``: each candidate ``piece`` and its word offset.

    The broadcast Bloom filter is capped at 32 MB, regardless of the number of pieces.
    """
    num_pieces, lengths = pieces.agg(F.count("*"), collect_set("length")).first()
    mask = (
        min(2 ** (num_pieces * _BITS_PER_PIECE + 63).bit_length(), _MAX_FILTER_BITS) - 1
    )
    probes = ", ".join(
        f"shiftrightunsigned(piece, {shift}) & {mask}" for shift in _PROBE_SHIFTS
    )
    bits_by_slot = pieces.selectExpr(f"explode(array({probes})) AS bit").groupBy(
        expr("int(bit DIV 64) AS slot")
    )
    nonzero_slots = bits_by_slot.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bitset = np.zeros(mask // 64 + 1, "<i8")
    bitset[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    bloom = texts.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))

    def probe_filter(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.arange(len(ngrams))
        for shift in _PROBE_SHIFTS:
            bit_indices = ngrams >> shift & mask
            matches = np.flatnonzero(
                bloom.value.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7)
                & 1
            )
            ngrams = ngrams[matches]
            positions = positions[matches]
        return ngrams, positions

    def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches):
            words = Words.of(batch["text"].to_pylist())
            hashes = words.hashes()
            hits_by_length = (
                probe_filter(ngram_hashes(hashes, length).view(np.int64))
                for length in lengths or [1]
            )
            ngrams, positions = map(np.concatenate, zip(*hits_by_length))
            order = np.argsort(positions)
            bounds = positions[order].searchsorted(words.bounds)
            columns = [
                ngrams[order],
                positions[order] - words.bounds[bounds_to_segment_ids(bounds)],
            ]
            hits = pa.ListArray.from_arrays(
                bounds, pa.StructArray.from_arrays(columns, ["piece", "place"])
            )
            yield batch.append_column("hits", hits).filter(np.diff(bounds) > 0)

    return texts.mapInArrow(
        find_hits, f"{texts.schema.toDDL()}, hits array<struct<piece long, place long>>"
    )


def select_min_cost_pieces(
    costs: np.ndarray, num_pieces: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for ``num_pieces`` non-overlapping pieces of minimum total cost, from last to first.

    ``costs`` has one row per length, starting at 1, and one column per start offset.
    """
    lengths = np.arange(1, len(costs) + 1)[:, None]
    starts = np.arange(costs.shape[1] + 1) - lengths
    costs_by_end = np.where(starts >= 0, costs[lengths - 1, starts.clip(0)], np.inf)
    # Dynamic programming state: the minimum cost so far per prefix, and the total costs after adding each piece.
    min_costs = np.zeros(starts.shape[1])
    cost_tables = []
    for _ in range(num_pieces):
        cost_tables.append(min_costs[starts.clip(0)] + costs_by_end)
        min_costs = np.minimum.accumulate(cost_tables[-1].min(axis=0))
    limit = costs.shape[1]
    for cost_table in reversed(cost_tables):
        row, end = divmod(int(cost_table[:, : limit + 1].argmin()), limit + 1)
        limit = end - row - 1
        yield limit, row + 1


def _select_item_pieces(item: dict, total_words: int) -> Iterator[tuple[int, int, int]]:
    """Yield (offset, length, hash) for an item's pieces. Long items are first split evenly to keep runtime linear."""
    words = np.frombuffer(item["words"], np.uint64)
    num_pieces = item["budget"] + 1
    ngram_counts = np.ones((MAX_PIECE_WORDS, len(words)))
    for length, offset, count in item["shared"] or ():
        ngram_counts[length - 1, offset] = count
    chance_probs = np.cumprod(
        [
            np.roll(ngram_counts[0], -shift) / total_words
            for shift in range(MAX_PIECE_WORDS)
        ],
        axis=0,
    )
    costs = (ngram_counts - 1) / total_words + chance_probs
    for first in range(0, num_pieces, _PIECES_PER_SEGMENT):
        last = min(first + _PIECES_PER_SEGMENT, num_pieces)
        low = first * len(words) // num_pieces
        high = last * len(words) // num_pieces
        for start, length in select_min_cost_pieces(costs[:, low:high], last - first):
            yield low + start, length, ngram_hashes(
                words[low + start :][:length], length
            ).view(np.int64)[0]
