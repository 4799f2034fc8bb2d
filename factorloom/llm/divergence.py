"""Measure how much each source's term distribution diverges from those of other sources in the same language.

For each language, MLlib's ``CountVectorizer`` builds a vocabulary of all terms that meet the minimum document
frequency and converts every document to a sparse vector of exact counts. The vectors are summed per source, first
within each task and then across tasks. This mirrors ``Summarizer`` but uses sparse integer sums, because ``Summarizer``
derives its dense sums from running means. The sums are normalized to smoothed shares in parts per billion. Two sources
are compared term by term only where they have nonzero counts; all remaining terms are handled in one step.

A term is a run of ASCII letters and non-ASCII characters, with only A to Z lowercased. A null text, language or source
is treated as the empty string. Rows are neither deduplicated nor truncated. Other columns are ignored, and empty input
produces empty results.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    collect_set,
    concat,
    desc,
    expr,
    floor,
    greatest,
    lit,
    md5,
    row_number,
    split,
    unwrap_udt,
)

from factorloom.concurrency import run_concurrently
from factorloom.llm.batches import (
    pack_binary_column,
    chunk_record_batches,
    release_memory,
    unpack_binary_column,
    sanitize_text,
)
from factorloom.llm.words import lengths_to_bounds
from factorloom.operators.ordering import top_n_per_group
from factorloom.partitioning import lookup_table, repartition_by_keys
from factorloom.sources.scratch import materialize, materialize_partitioned

SHARE_SCALE = 10**9

_MAX_VOCABULARY_SIZE = 2**31 - 1
_MAX_CONCURRENT_LANGUAGES = 4
_GROUP_KEY = ["lang", "source"]
_SPACE = ord(" ")
# Translation table for UTF-8 bytes: lowercases ASCII letters and maps all other ASCII bytes to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
).lower()
_PORTION_BYTES = 2**21
_TALLIED_TERMS = 2**14
# Coalesce splits for fitting: the evidence column is a small part of each, and every task shuffles each term it sees.
_SPLITS_PER_FIT_TASK = 8
_TERMS_PER_STRIPE = 2**13
# Target number of nonzero counts per band of sources, and the minimum number charged for each source.
_BAND_ENTRIES, _SOURCE_ENTRIES = 2**20, 2**12


@dataclass(frozen=True)
class TermCounts:
    """Term counts aggregated by source, stored as three DataFrames.

    - ``vocabulary``: the terms of each ``lang``, with their index (``term``) and text (``spelling``).
    - ``counts``: the nonzero ``count`` for each ``lang``, ``source`` and ``term``.
    - ``groups``: every ``lang`` and ``source`` in the input, with its ``total`` count, the language's total count
      (``lang_total``), and the language's vocabulary size (``terms``).
    """

    vocabulary: DataFrame
    counts: DataFrame
    groups: DataFrame


def count_terms(documents: DataFrame, min_documents: int = 30) -> TermCounts:
    """Count, per language and source, the terms that occur in at least ``min_documents`` documents of the language.

    The texts are read once and written partitioned by language, so each vectorizer scans only its own partition. It is
    fitted on the output of ``_DocumentFrequencyCounter.evidence``, which yields the same vocabulary as the full texts,
    and is then applied to the full texts.
    """
    if min_documents < 1:
        raise ValueError(f"min_documents must be positive, not {min_documents}")
    spark = documents.sparkSession
    sanitized = documents.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEY, "text"))
    )
    sanitized = sanitized.withColumn("folder", concat(lit("l"), md5("lang")))
    staging_schema = "source string, terms string, evidence string"
    tokenized = sanitized.drop("lang").mapInArrow(
        partial(_extract_terms, min_documents), f"folder string, {staging_schema}"
    )
    staging_path = materialize_partitioned(tokenized, "folder", compression="none")
    doc_counts = materialize(sanitized.groupBy(*_GROUP_KEY, "folder").count())
    languages = (
        doc_counts.groupBy("lang", "folder")
        .agg(F.sum("count").alias("n"))
        .filter(col("n") >= min_documents)
    )

    def vectorize(lang: str, partition: str) -> tuple[DataFrame, DataFrame]:
        partition_df = spark.read.schema(staging_schema).parquet(
            f"{staging_path}/folder={partition}"
        )
        fit_input, texts = (
            partition_df.filter(col(column) != "").select(
                "source", split(column, " ").alias("terms")
            )
            for column in ("evidence", "terms")
        )
        params = dict(
            minDF=min_documents,
            vocabSize=_MAX_VOCABULARY_SIZE,
            inputCol="terms",
            outputCol="vector",
        )
        n_partitions = fit_input.rdd.getNumPartitions() // _SPLITS_PER_FIT_TASK + 1
        model = CountVectorizer(**params).fit(fit_input.coalesce(n_partitions))
        terms = pa.array(model.vocabulary, pa.string())
        lang_vocabulary = spark.createDataFrame(
            pa.table({"term": np.arange(len(terms), dtype="i4"), "spelling": terms})
        )
        tables = lang_vocabulary, _sum_vectors(model.transform(texts), len(terms))
        return tuple(
            materialize(table.select(lit(lang).alias("lang"), "*")) for table in tables
        )

    actions = [
        partial(vectorize, lang, partition)
        for lang, partition, _ in languages.collect()
    ]
    schemas = (
        "lang string, term int, spelling string",
        "lang string, source string, term int, count long",
    )
    results = [tuple(spark.createDataFrame([], schema).limit(0) for schema in schemas)]
    for start in range(0, len(actions), _MAX_CONCURRENT_LANGUAGES):
        results += run_concurrently(
            spark, *actions[start : start + _MAX_CONCURRENT_LANGUAGES]
        )
    vocabulary, counts = (reduce(DataFrame.union, tables) for tables in zip(*results))
    return TermCounts(
        vocabulary,
        counts,
        _compute_group_totals(doc_counts.select(*_GROUP_KEY), vocabulary, counts),
    )


def audit(
    term_counts: TermCounts, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Union ``compute_source_distances`` (``part`` 'pair') and ``find_overrepresented_terms`` (``part`` 'term')."""
    parts = {
        "pair": compute_source_distances(term_counts, smoothing),
        "term": find_overrepresented_terms(term_counts, smoothing, top_terms),
    }
    labeled = (
        df.select(*_GROUP_KEY, lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    )
    return reduce(DataFrame.union, labeled)


def compute_source_distances(term_counts: TermCounts, smoothing: int = 5) -> DataFrame:
    """Compute the L1 distance between the term shares of each source and every other source (``item``) in its language.

    ``value`` is the distance, or 0 if the language's vocabulary is empty. ``rank`` orders by descending distance, with
    ties broken by ascending item. Each task compares two bounded-size bands of sources, however many a language has.
    """
    grouped_shares = _with_shares(term_counts, smoothing).groupBy(*_GROUP_KEY)
    vectors = grouped_shares.agg(expr("collect_list(struct(term, share)) AS used"))
    unused_share = _share(lit(0), col("total"), smoothing).alias("unused_share")
    profiles = materialize(
        term_counts.groups.select(*_GROUP_KEY, "terms", unused_share).join(
            vectors.hint("merge"), _GROUP_KEY, "left"
        )
    )

    entries = greatest(array_size("used"), lit(_SOURCE_ENTRIES)).alias("entries")
    lang_window = Window.partitionBy("lang")
    bands = profiles.select(*_GROUP_KEY, entries).select(
        *_GROUP_KEY,
        floor(
            F.sum("entries").over(lang_window.orderBy("source")) / _BAND_ENTRIES
        ).alias("band"),
    )
    bands = materialize(
        bands.withColumn("bands", collect_set("band").over(lang_window))
    )
    tiles = profiles.join(bands.hint("merge"), _GROUP_KEY).selectExpr(
        "* EXCEPT (bands)", "explode(bands) AS other"
    )
    tiles = tiles.selectExpr(
        "* EXCEPT (other)",
        "least(band, other) AS first",
        "greatest(band, other) AS second",
    )
    tile_key = ["lang", "first", "second"]
    pairs = (
        repartition_by_keys(tiles, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            _compute_tile_distances, "lang string, a string, b string, value long"
        )
    )
    symmetric_pairs = pairs.selectExpr(
        "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
    )
    rank_window = Window.partitionBy(*_GROUP_KEY).orderBy(desc("value"), "item")
    return symmetric_pairs.withColumn("rank", row_number().over(rank_window))


def find_overrepresented_terms(
    term_counts: TermCounts, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Find the terms (``item``) that occur in each source with a higher share than in its language overall.

    ``value`` is the excess share. ``rank`` orders by descending excess, with ties broken by ascending item. At most
    ``top_terms`` terms are returned per source.
    """
    term_key = ["lang", "term"]
    lang_counts = (
        term_counts.counts.groupBy(*term_key)
        .agg(F.sum("count").alias("lang_count"))
        .join(term_counts.vocabulary, term_key)
    )
    excess = col("share") - _share(col("lang_count"), col("lang_total"), smoothing)
    terms = _with_shares(term_counts, smoothing).join(
        lookup_table(lang_counts, "96 + octet_length(spelling)"), term_key
    )
    terms = terms.select(
        *_GROUP_KEY, col("spelling").alias("item"), excess.alias("value")
    ).filter("value > 0")
    return top_n_per_group(
        terms, _GROUP_KEY, [desc("value"), "item"], top_terms
    ).withColumnRenamed("place", "rank")


class _DocumentFrequencyCounter:
    """Running document frequencies of the most common terms for one language within one task.

    Once a term has occurred in ``enough`` documents, it is guaranteed to be in the vocabulary and later occurrences can
    be dropped. Eviction is safe: an evicted term is only emitted more often than necessary.
    """

    def __init__(self, enough: int):
        self._enough = enough
        self._terms = pa.array([], pa.string())
        self._holders = np.zeros(0, np.int64)

    def evidence(self, normalized_texts: pa.Array) -> pa.Array:
        """Return each document's distinct terms, omitting those that reached the threshold in earlier documents."""
        tokens = pc.split_pattern(normalized_texts, " ")
        n_tracked = len(self._terms)
        # Put the tracked terms first so that their dictionary indices stay stable.
        encoded = pa.concat_arrays([self._terms, tokens.flatten()]).dictionary_encode()
        dictionary = encoded.dictionary
        term_ids, doc_indices = _distinct_pairs(
            encoded.indices.to_numpy()[n_tracked:],
            tokens.value_parent_indices().to_numpy(),
        )
        prior_counts = np.pad(self._holders, (0, len(dictionary) - n_tracked))
        batch_counts = np.bincount(term_ids, minlength=len(dictionary))
        is_needed = (
            np.arange(len(term_ids))
            + (prior_counts - lengths_to_bounds(batch_counts)[:-1]).repeat(batch_counts)
            < self._enough
        )

        most_common = np.argsort(prior_counts + batch_counts)[-_TALLIED_TERMS:]
        self._terms, self._holders = (
            dictionary.take(most_common),
            (prior_counts + batch_counts)[most_common],
        )
        doc_indices, term_ids = _distinct_pairs(
            doc_indices[is_needed], term_ids[is_needed]
        )
        bounds = doc_indices.searchsorted(np.arange(len(normalized_texts) + 1))
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, dictionary.take(term_ids)), " "
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of non-negative 32-bit integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs.compress(np.diff(pairs, prepend=-1) > 0)
    return pairs >> 32, pairs & (2**32 - 1)


def _extract_terms(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each document's ``terms`` and the subset needed to fit its language's vocabulary (``evidence``)."""
    counters = defaultdict(partial(_DocumentFrequencyCounter, min_documents))
    for batch in chunk_record_batches(batches, max_bytes=_PORTION_BYTES):
        for partition in batch["folder"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["folder"], partition))
            terms = _normalize_texts(rows["text"])
            columns = [
                rows["folder"],
                rows["source"],
                terms,
                counters[partition].evidence(terms),
            ]
            yield pa.record_batch(columns, ["folder", "source", "terms", "evidence"])


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize each text to terms separated by single spaces. All separators are ASCII, so no decoding is needed."""
    content, bounds = unpack_binary_column(texts, np.uint8)
    content = np.frombuffer(
        content.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    extra_spaces = np.flatnonzero((content[1:] == _SPACE) & (content[:-1] == _SPACE))
    normalized = pack_binary_column(
        np.delete(content, extra_spaces), bounds - extra_spaces.searchsorted(bounds)
    ).view(pa.string())
    return pc.ascii_trim(normalized, " ")


def _sum_vectors(df: DataFrame, size: int) -> DataFrame:
    """Sum the sparse ``vector`` column by source, returning an exact ``count`` for every ``term`` with a nonzero sum.

    Per-batch partial sums are shuffled in interleaved stripes of terms, which spreads a large source over many tasks.
    """
    n_stripes = size // _TERMS_PER_STRIPE + 1

    def aggregate_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        sources, (*_, terms, counts) = (
            batch["source"].dictionary_encode(),
            batch["vector"].flatten(),
        )
        source_indices = sources.indices.take(terms.value_parent_indices())
        entries = pa.table(
            {
                "owner": source_indices,
                "term": terms.flatten(),
                "count": counts.flatten().cast(pa.int64()),
            }
        )
        sums = entries.group_by(["owner", "term"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        sums = sums.append_column("stripe", [sums["term"].to_numpy() % n_stripes])
        partial_sums = sums.group_by(["owner", "stripe"], use_threads=False)
        partial_sums = partial_sums.aggregate([("term", "list"), ("count_sum", "list")])
        return partial_sums.set_column(
            0, "source", sources.dictionary.take(partial_sums["owner"])
        ).to_batches()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(map(aggregate_batch, batches))
        release_memory()

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (source, stripe), group in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            total = np.zeros(_TERMS_PER_STRIPE, np.int64)
            for *_, terms, counts in group:
                total[terms.values.to_numpy() // n_stripes] += counts.values.to_numpy()
            nonzero = np.flatnonzero(total).astype(np.int32)
            columns = [
                pa.repeat(source, len(nonzero)),
                nonzero * n_stripes + stripe,
                total[nonzero],
            ]
            yield pa.record_batch(columns, ["source", "term", "count"])

    vectors = df.select("source", unwrap_udt("vector").alias("vector"))
    partial_schema = (
        "source string, stripe int, term_list array<int>, count_sum_list array<long>"
    )
    partial_sums = vectors.mapInArrow(compute_partial_sums, partial_schema).repartition(
        "source", "stripe"
    )
    return partial_sums.sortWithinPartitions("source", "stripe").mapInArrow(
        merge_partial_sums, "source string, term int, count long"
    )


def _compute_group_totals(
    group_keys: DataFrame, vocabulary: DataFrame, counts: DataFrame
) -> DataFrame:
    totals = counts.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("total"))
    vocabulary_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (
        group_keys.join(totals, _GROUP_KEY, "left")
        .join(vocabulary_sizes, "lang", "left")
        .fillna(0)
    )
    return materialize(
        groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
    )


def _share(count: Column, total: Column, smoothing: int) -> Column:
    """Return 1 + floor(``SHARE_SCALE`` * smoothed count / smoothed total), using decimals to avoid overflow."""
    scaled = (count + smoothing).cast("decimal(20, 0)") * SHARE_SCALE
    return 1 + call_function(
        "div", scaled, greatest(total + smoothing * col("terms"), lit(1))
    )


def _with_shares(term_counts: TermCounts, smoothing: int) -> DataFrame:
    counts = term_counts.counts.join(
        lookup_table(term_counts.groups, "96 + octet_length(source)"), _GROUP_KEY
    )
    return counts.withColumn("share", _share(col("count"), col("total"), smoothing))


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute the pairwise source distances within one band or between two bands.

    Source a is first compared with a constant baseline that has b's ``unused_share`` for every term. Prefix sums of a's
    sorted shares give this distance for all b at once. It is then corrected for the terms that do occur in b.
    """
    tile = tile.sort_by([("band", "ascending"), ("source", "ascending")])
    vectors = tile["used"].combine_chunks()
    unused_shares = tile["unused_share"].to_numpy()
    n_terms = tile["terms"][0].as_py()
    bounds = lengths_to_bounds(vectors.value_lengths().fill_null(0).to_numpy())
    terms, shares = (
        vectors.flatten().field(name).to_numpy() for name in ("term", "share")
    )
    second_band_start = np.searchsorted(
        tile["band"].to_numpy(), tile["second"][0].as_py()
    )
    a_indices, b_indices, distances = [], [], []
    for a in range(second_band_start or len(tile)):
        b_start = second_band_start or a + 1
        a_slice = slice(bounds[a], bounds[a + 1])
        b_slice = slice(bounds[b_start], None)
        baselines = unused_shares[b_start:]
        sorted_shares = np.sort(shares[a_slice])
        n_below = sorted_shares.searchsorted(baselines)
        prefix_sums = lengths_to_bounds(sorted_shares)
        baseline_distances = (
            baselines * (2 * n_below - len(sorted_shares))
            + prefix_sums[-1]
            - 2 * prefix_sums[n_below]
        )
        baseline_distances += (n_terms - len(sorted_shares)) * np.abs(
            unused_shares[a] - baselines
        )

        dense_shares = np.full(n_terms, unused_shares[a])
        dense_shares[terms[a_slice]] = shares[a_slice]
        aligned_shares = dense_shares[terms[b_slice]]
        corrections = np.abs(aligned_shares - shares[b_slice]) - np.abs(
            aligned_shares - baselines.repeat(np.diff(bounds[b_start:]))
        )
        distances.append(
            baseline_distances
            + np.diff(
                lengths_to_bounds(corrections)[bounds[b_start:] - bounds[b_start]]
            )
        )
        a_indices.append(np.full(len(baselines), a))
        b_indices.append(np.arange(b_start, len(tile)))
    a_keys, b_keys = (
        tile.select(_GROUP_KEY).take(np.concatenate(indices))
        for indices in (a_indices, b_indices)
    )
    return pa.table(
        {
            "lang": a_keys["lang"],
            "a": a_keys["source"],
            "b": b_keys["source"],
            "value": np.concatenate(distances),
        }
    )
