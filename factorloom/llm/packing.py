"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily, largest chunk first. If capacity remains, its smallest chunk is swapped for
the best-fitting pair of unpacked chunks, provided that this leaves less unused capacity.

Chunks are hash-partitioned into groups of bounded size, which are packed independently. Each group has the same
length distribution as the corpus, so the overhead is about one sequence per group.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from factorloom.llm.batches import (
    pack_binary_column,
    chunk_record_batches,
    sanitize_text,
)
from factorloom.llm.rows import struct_excluding
from factorloom.llm.tokenizing import ENCODE_BATCH_BYTES, Vocabulary, compute_checksums
from factorloom.llm.words import lengths_to_bounds, bounds_to_segment_ids
from factorloom.partitioning import disable_broadcast, repartition_by_keys
from factorloom.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


def tokenize_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``text`` into rows of ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and binary ``ids``.

    Only documents longer than ``capacity`` are split, and only the first chunk may be shorter than that. Null or empty
    text yields one chunk containing just the end token. Rows with null or duplicate ids are kept; other columns are
    ignored. An empty table yields no chunks, and ``pack`` then yields no sequences.
    """
    encoder = vocabulary.encoder(documents.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches, max_bytes=ENCODE_BATCH_BYTES):
            token_ids, doc_bounds = encoder().encode(batch["text"])
            extra_chunks, first_chunk_last_index = np.divmod(
                np.diff(doc_bounds) - 1, capacity
            )
            doc_chunk_bounds = lengths_to_bounds(extra_chunks + 1)
            doc_indices = bounds_to_segment_ids(doc_chunk_bounds)
            chunk_indices = np.arange(len(doc_indices)) - doc_chunk_bounds[doc_indices]
            chunk_bounds = lengths_to_bounds(
                np.where(
                    chunk_indices == 0,
                    first_chunk_last_index[doc_indices] + 1,
                    capacity,
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_bounds[:-1] - doc_bounds[doc_indices],
                    "length": np.diff(chunk_bounds),
                    "ids_crc32": compute_checksums(token_ids, chunk_bounds),
                    "ids": pack_binary_column(token_ids, chunk_bounds),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
    )


def pack(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = 100_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, which must be 1 to ``capacity``.

    Existing columns with those two names are replaced and all others are kept. Duplicate rows are packed separately.
    Only row ids and lengths are shuffled to the packing tasks, in groups of about ``group_pieces`` rows.
    """
    passthrough = struct_excluding(chunks, ["sequence_id", "offset"]).alias("carried")
    indexed_chunks = materialize(
        chunks.select(monotonically_increasing_id().alias("row"), "length", passthrough)
    )
    num_groups = max(1, math.ceil(indexed_chunks.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        sequence_indices, offsets = best_two_fit(group["length"].to_numpy(), capacity)
        sequence_ids = sequence_indices * num_groups + group["group"][0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = repartition_by_keys(
        indexed_chunks.selectExpr(
            "row", "length", f"pmod(xxhash64(row), {num_groups}) AS group"
        ),
        "group",
    )
    assignments = lengths.groupBy("group").applyInArrow(
        pack_group, "row long, sequence_id long, offset long"
    )
    return indexed_chunks.join(disable_broadcast(assignments), "row").select(
        "carried.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk. Chunks of equal length are packed in input order."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every length must lie between 1 and {capacity}")
    remaining = _RemainingPieces(lengths, capacity)
    sequences = []
    while remaining.lengths:
        sequences.append(_fill_sequence(remaining, capacity))
    packed_lengths = np.array(
        [length for sequence in sequences for length in sequence], np.int64
    )
    bounds = lengths_to_bounds(list(map(len, sequences)))
    token_offsets = lengths_to_bounds(packed_lengths)
    sequence_indices = bounds_to_segment_ids(bounds)
    positions = np.empty(len(lengths), np.int64)
    positions[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return (
        sequence_indices[positions],
        (token_offsets[:-1] - token_offsets[bounds[sequence_indices]])[positions],
    )


class _RemainingPieces:
    """A multiset of unpacked chunk lengths. ``lengths`` holds the distinct remaining lengths in ascending order."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.lengths = np.unique(lengths).tolist()

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1

    def tightest_pair(self, gap: int) -> tuple[int, ...]:
        """Return the two lengths that best fill ``gap``, or ``()`` if no pair fits. Ties go to the most even pair."""
        best_pair: tuple[int, ...] = ()
        for smaller in reversed(self.lengths[: bisect_right(self.lengths, gap // 2)]):
            larger = self.lengths[bisect_right(self.lengths, gap - smaller) - 1]
            if larger + smaller > sum(best_pair) and (
                larger > smaller or self._counts[smaller] > 1
            ):
                best_pair = (larger, smaller)
                if larger + smaller == gap:
                    break
        return best_pair


def _fill_sequence(remaining: _RemainingPieces, capacity: int) -> list[int]:
    lengths, free_space = [], capacity
    while num_fitting := bisect_right(remaining.lengths, free_space):
        lengths.append(remaining.take(remaining.lengths[num_fitting - 1]))
        free_space -= lengths[-1]
    # Skip the swap for a single chunk: no other chunk fits with it, so swapping would only defer the wasted space.
    if (
        free_space
        and len(lengths) > 1
        and sum(pair := remaining.tightest_pair(free_space + lengths[-1])) > lengths[-1]
    ):
        remaining.put_back(lengths.pop())
        lengths += map(remaining.take, pair)
    return lengths
