"""Benchmark decontamination using approximate word-level matching.

An item with a budget of k word edits yields k + 1 non-overlapping pieces. By the pigeonhole principle, at least one
piece occurs unchanged in any matching passage. A single corpus scan records possible piece occurrences, and a join
on the piece hashes identifies the candidate items. The span around each hit must contain enough of the item's words,
and is then verified with the bit-parallel edit distance algorithm of Myers (1999).

Words are case-insensitive runs of letters and digits. In scripts without spaces, each character is a word.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm import pigeonholes
from factorloom.llm.batches import (
    pack_binary_column,
    chunk_record_batches,
    unpack_binary_column,
    sanitize_text,
)
from factorloom.llm.rows import left_join_results
from factorloom.llm.words import (
    Words,
    lengths_to_bounds,
    to_code_points,
    bounds_to_segment_ids,
    concat_ranges,
)
from factorloom.operators.grid_join import grid_join
from factorloom.partitioning import lookup_table, disable_broadcast, repartition_by_keys
from factorloom.sources.scratch import materialize, materialize_result

_MATCH_INT_COLUMNS = ("text_hash", "item_id", "edits", "item_words", "start", "end")
_MATCH_SCHEMA = pa.schema(
    {**dict.fromkeys(_MATCH_INT_COLUMNS, pa.int64()), "whole_line": pa.bool_()}
)
_LINE_BREAKS = list(map(ord, "\n\v\f\r\x85\u2028\u2029"))
_WORDS_PER_BATCH = 2**19


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return a row for each document and benchmark item it contains with at most ``error_percent`` edits per 100 words.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``edits``, ``item_words``, the character range
    [``start``, ``end``) of the closest passage, and ``whole_line``, which is true if that passage spans one or more
    complete lines. Ties prefer an exact whole-line match, then the earliest passage. There is no minimum item length,
    so short items may match by chance; filter on ``item_words`` and ``whole_line`` to exclude these false positives.

    Texts and items are never truncated. Those that are null or contain no words match nothing, and empty input
    produces no rows. Null and duplicate ids are passed through, duplicate items count once, and extra columns are
    ignored. Each document is checked against about ``block_bytes`` of its candidate items at a time.
    """
    if not 0 <= error_percent < 100:
        raise ValueError(
            f"error_percent must lie between 0 and 99, not {error_percent}"
        )

    def find_matches() -> DataFrame:
        patterns = materialize(_patterns(items, error_percent))
        num_blocks = math.ceil(
            patterns.selectExpr("coalesce(sum(length(words) + 32), 1)").first()[0]
            / block_bytes
        )
        pieces = materialize(pigeonholes.select_rare_pieces(patterns))
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        candidate_docs = materialize(
            pigeonholes.with_bloom_filter_hits(texts, pieces).withColumn(
                "text_hash", xxhash64("text")
            )
        )

        distinct_texts = candidate_docs.dropDuplicates(["text_hash"])
        hits = disable_broadcast(distinct_texts.selectExpr("text_hash", "inline(hits)"))
        candidates = (
            grid_join(hits, pieces, ["piece"])
            .groupBy("text_hash", "item")
            .agg(expr("sort_array(collect_set(place - offset)) AS origins"))
            .join(lookup_table(patterns, "64 + length(words)"), "item")
            .groupBy("text_hash", pmod("item", lit(num_blocks)).alias("block"))
            .agg(
                expr(
                    "collect_list(struct(item_id, budget, words, origins)) AS candidates"
                )
            )
        )
        candidates_with_text = candidates.join(
            disable_broadcast(distinct_texts.select("text_hash", "text")), "text_hash"
        )
        matches = repartition_by_keys(
            candidates_with_text, "text_hash", "block"
        ).mapInArrow(_verify_candidates, from_arrow_schema(_MATCH_SCHEMA))
        return candidate_docs.join(disable_broadcast(matches), "text_hash").select(
            "doc_id", *_MATCH_SCHEMA.names
        )

    return materialize_result(documents.sparkSession, find_matches)


def with_contamination(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add or replace the ``contaminated``, ``n_items``, ``closest_item`` and ``edits`` columns.

    The join key is the text hash, so ids may be null or duplicated. Ties are broken by the lowest item id.
    """
    summary_expr = "struct(count(DISTINCT struct(item_id)) AS n_items, min(struct(edits, item_id)) AS closest) AS leak"
    leak_summaries = lookup_table(
        leaks.groupBy("text_hash").agg(expr(summary_expr)), row_bytes="96"
    )
    return left_join_results(
        documents,
        leak_summaries,
        {"text_hash": xxhash64(sanitize_text())},
        {
            "contaminated": "leak IS NOT NULL",
            "n_items": "coalesce(leak.n_items, 0)",
            "closest_item": "leak.closest.item_id",
            "edits": "leak.closest.edits",
        },
    )


def without_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows whose text contains no benchmark item, preserving all columns."""
    leaked_hashes = lookup_table(leaks.select("text_hash").distinct(), row_bytes="32")
    return documents.join(
        leaked_hashes,
        xxhash64(sanitize_text()) == leaked_hashes["text_hash"],
        "left_anti",
    )


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any span of the text, and the end of the first such span.

    Uses Myers' algorithm, which stores one column of the distance matrix as two bit vectors: the rows with a
    positive vertical delta and the rows with a negative one.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _patterns(items: DataFrame, error_percent: int) -> DataFrame:
    """Return the ``item`` key, ``item_id``, hashed ``words`` and edit ``budget`` of each distinct item with words."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches):
            words = Words.of(batch["text"].to_pylist())
            word_counts = np.diff(words.bounds)
            columns = {
                "words": pack_binary_column(words.hashes(), words.bounds),
                "budget": word_counts * error_percent // 100,
            }
            yield pa.record_batch(
                {"item": batch["item"], "item_id": batch["item_id"], **columns}
            ).filter(word_counts > 0)

    distinct_items = items.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    keyed_items = repartition_by_keys(
        distinct_items.withColumn("item", xxhash64("item_id", "text")), "item"
    )
    return keyed_items.mapInArrow(
        tokenize_items, "item long, item_id long, words binary, budget long"
    )


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_record_batches(batches):
        if matches := list(_CandidateBatch(batch).matches()):
            yield pa.record_batch(list(zip(*matches)), _MATCH_SCHEMA)


class _CandidateBatch:
    """A batch of texts and their candidate items, each with the start positions (origins) implied by its piece hits."""

    def __init__(self, batch: pa.RecordBatch):
        texts = batch["text"].to_pylist()
        self._rows = batch["candidates"].flatten()
        self._words = Words.of(texts)
        self._text_hashes = batch["text_hash"].to_pylist()
        self._hashes, self._lines = self._words.hashes(), _line_bounds(
            texts, self._words
        )
        self._texts = batch["candidates"].value_parent_indices().to_numpy()
        self._patterns, self._bounds = unpack_binary_column(
            self._rows.field("words"), np.uint64
        )
        self._sizes, self._budgets = (
            np.diff(self._bounds),
            self._rows.field("budget").to_numpy(),
        )

    def matches(self) -> Iterator[tuple]:
        """Yield a ``_MATCH_SCHEMA`` row for each candidate that matches within its edit budget."""
        spans_by_candidate = defaultdict(list)
        for candidate, *span in self._promising(self._stretches()):
            spans_by_candidate[candidate].append(span)
        for candidate, spans in spans_by_candidate.items():
            pattern = self._patterns[
                self._bounds[candidate] : self._bounds[candidate + 1]
            ].tolist()
            scored_spans = (
                (find_closest_match(pattern, self._hashes[low:high].tolist()), low)
                for low, high in spans
            )
            edits, end, low = min(
                (edits, low + end, low) for (edits, end), low in scored_spans
            )
            if edits > self._budgets[candidate]:
                continue
            if edits:
                start = (
                    end
                    - find_closest_match(
                        pattern[::-1], self._hashes[low:end][::-1].tolist()
                    )[1]
                )
            else:
                start = next(
                    self._as_whole_lines(candidate, pattern), end - len(pattern)
                )
                end = start + len(pattern)
            char_span = (
                self._words.starts[start],
                self._words.starts[end - 1] + self._words.lengths[end - 1],
            )
            match_key = (
                self._text_hashes[self._texts[candidate]],
                self._rows[candidate]["item_id"].as_py(),
            )
            yield *match_key, edits, len(pattern), *char_span, self._lines.issuperset(
                (start, end)
            )

    def _stretches(self) -> np.ndarray:
        """Return (candidate, start, end) word spans to search around each origin, merging overlapping spans."""
        origin_lists = self._rows.field("origins")
        candidates = origin_lists.value_parent_indices().to_numpy()
        text_starts, text_ends = (
            self._words.bounds[self._texts[candidates] + side] for side in (0, 1)
        )
        origins = text_starts + origin_lists.flatten().to_numpy()
        budgets = self._budgets[candidates]
        starts = np.maximum(origins - budgets, text_starts)
        ends = np.minimum(origins + self._sizes[candidates] + budgets, text_ends)
        is_boundary = (candidates[1:] != candidates[:-1]) | (starts[1:] > ends[:-1])
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        return np.column_stack([candidates[is_first], starts[is_first], ends[is_last]])

    def _promising(self, spans: np.ndarray) -> Iterator[list[int]]:
        """Yield the spans whose count of missing item words is within budget, since each missing word costs an edit."""
        vocabulary, word_ids = np.unique(self._hashes, return_inverse=True)
        postings = np.append(
            np.sort(word_ids << 32 | np.arange(len(word_ids))), np.iinfo(np.int64).max
        )
        pattern_keys = np.minimum(
            vocabulary.searchsorted(self._patterns), len(vocabulary) - 1
        )
        pattern_keys = (
            np.where(vocabulary[pattern_keys] == self._patterns, pattern_keys, -1) << 32
        )
        batch_ids = np.cumsum(self._sizes[spans[:, 0]]) // _WORDS_PER_BATCH
        for span_batch in np.split(spans, np.flatnonzero(np.diff(batch_ids)) + 1):
            candidates, starts, ends = span_batch.T
            lengths = self._sizes[candidates]
            word_keys = pattern_keys[concat_ranges(self._bounds[candidates], lengths)]
            is_missing = postings[
                postings.searchsorted(word_keys + starts.repeat(lengths))
            ] >= word_keys + ends.repeat(lengths)
            yield from span_batch[
                np.diff(lengths_to_bounds(is_missing)[lengths_to_bounds(lengths)])
                <= self._budgets[candidates]
            ].tolist()

    def _as_whole_lines(self, candidate: int, pattern: list[int]) -> Iterator[int]:
        """Yield the start positions of exact matches that begin and end on line boundaries."""
        text_start, text_end = self._words.bounds[self._texts[candidate] :][:2].tolist()
        for start in (
            text_start + origin
            for origin in self._rows[candidate]["origins"].as_py()
            if origin >= 0
        ):
            end = start + len(pattern)
            if (
                end <= text_end
                and self._lines.issuperset((start, end))
                and self._hashes[start:end].tolist() == pattern
            ):
                yield start


def _line_bounds(texts: list[str], words: Words) -> set[int]:
    """Return the index of each line's first word, along with the total word count."""
    code_points, text_bounds = to_code_points(texts)
    word_starts = words.starts + text_bounds[bounds_to_segment_ids(words.bounds)]
    return {
        *words.bounds.tolist(),
        *np.searchsorted(
            word_starts, np.flatnonzero(np.isin(code_points, _LINE_BREAKS))
        ).tolist(),
    }
