"""Exact Jaccard similarity self-join of documents on their word shingles.

Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle size produces a
single shingle. A null text or one without words has no shingles and matches nothing, not even other empty texts.
Long texts are not truncated, and empty input produces no rows. Texts and shingles are compared by their
64-bit hashes.

Similar pairs are found by T-occurrence search (see ``divide_skip``). The preceding steps introduce no false
negatives and only determine which sets are compared in which task:

1. Deduplicate identical texts.
2. Prune texts that have too many shingles found in no other text. Counting a fixed fraction of the
   hash space is enough to prune most texts.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles. Each such shingle is assigned
   to a cell keyed by the minimum hash of its texts, so near-duplicates land in a few cells and common
   passages generate no candidates.
4. Split cells that are too large for one task into slices. Search within each slice and then across slices.
   When computing components, skip sets that are already known to be connected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from factorloom.llm import divide_skip
from factorloom.llm.batches import chunk_record_batches, sanitize_text
from factorloom.llm.rows import struct_excluding
from factorloom.llm.words import Words, lengths_to_bounds, ngram_hashes
from factorloom.operators.components import contract_to_stars, find_component_roots
from factorloom.partitioning import disable_broadcast, repartition_by_keys
from factorloom.sources.scratch import materialize, materialize_result

_WHITE_SPACE = " \t\n\v\f\r"
# Sampling prunes a text if roughly this fraction or more of its shingles occur in no other text.
_SAMPLED_HASH_FRACTION = 0.6
# Fixed cost of holding one set in a task, measured in shingles.
_SET_OVERHEAD = 100
# Approximate number of a cell's sets that are replicated to all its slices to connect components across them.
_MAX_BRIDGES = 8
_LINKS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity join configuration. Two texts match when ``100 * intersection >= percent * union``.

    Each task searches about ``slice_shingles`` shingles at a time. This setting does not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    slice_shingles: int = 250_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent must lie between 1 and 100"
            )


def components(documents: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for every input row.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` is the smallest with the same text.
    Rows with null or duplicate ids are matched by text like any other row, and a group with only null ids
    gets a null id. Other columns are ignored.
    """
    return _assign_components(documents, config).select(
        "doc_id", "n_shingles", "component_id", "class_id"
    )


def one_per_component(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Duplicate rows are dropped."""
    representatives = (
        _assign_components(documents, config)
        .filter("leads")
        .selectExpr("xxhash64(text_hash, doc_id) AS row")
    )
    row_key = xxhash64(xxhash64(sanitize_text()), col("doc_id").cast("long")).alias(
        "row"
    )
    keyed = documents.select(row_key, struct_excluding(documents, []).alias("carried"))
    return (
        keyed.join(representatives, "row", "left_semi")
        .dropDuplicates(["row"])
        .select("carried.*")
    )


def find_similar_pairs(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return every similar pair of distinct texts as ``class_a``, ``class_b``, ``intersection`` and ``union``.

    Texts are identified by ``class_id``. Use ``components`` to map them back to input rows.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["visiting"].to_numpy()
        class_ids = tile["class_id"]
        sets = _get_shingle_sets(tile)
        hashes = tile["text_hash"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        matches = divide_skip.find_similar_sets(
            sets, np.flatnonzero(is_probe), np.flatnonzero(~is_probe), config.percent
        )
        unique_pairs = [pair for pair in matches if hashes[pair[0]] < hashes[pair[1]]]
        left, right, overlaps = np.array(unique_pairs, int).reshape(-1, 3).T
        key_columns = {
            "hash_a": hashes[left],
            "hash_b": hashes[right],
            "a": class_ids.take(left),
            "b": class_ids.take(right),
        }
        return pa.table(
            {
                **key_columns,
                "intersection": overlaps,
                "union": sizes[left] + sizes[right] - overlaps,
            }
        )

    def build() -> DataFrame:
        _, _, sets = _prepare_texts_and_sets(documents, config)
        members = _assign_cells(sets, config)
        tiles = repartition_by_keys(
            _build_tiles(members, members).join(disable_broadcast(sets), "text_hash"),
            "tile",
        ).groupBy("tile")
        pairs = tiles.applyInArrow(
            search_tile,
            "hash_a long, hash_b long, a long, b long, intersection long, union long",
        )
        ordered_ids = ("IF(a <= b, a, b) AS class_a", "IF(a <= b, b, a) AS class_b")
        return pairs.distinct().selectExpr(*ordered_ids, "intersection", "`union`")

    return materialize_result(documents.sparkSession, build)


def compute_shingle_sets(texts: list[str], shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    words = Words.of(
        texts,
        lambda c: c not in _WHITE_SPACE,
        lambda c: ord(c.lower() if c.isascii() else c),
    )
    word_hashes = words.hashes()
    bounds = words.bounds.tolist()
    sets = []
    shingle_hashes = ngram_hashes(word_hashes, shingle_words)
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= shingle_words:
            shingles = np.sort(shingle_hashes[start : end - shingle_words + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
    return sets


def _assign_components(documents: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return the columns of ``components``, plus ``text_hash`` and a ``leads`` flag for component representatives."""

    def build() -> DataFrame:
        rows, texts, sets = _prepare_texts_and_sets(documents, config)
        text_roots = materialize(
            _with_roots(
                sets.select("text_hash", "class_id"),
                _find_text_components(sets, config),
            )
        )
        representative = expr(
            "min(struct(class_id IS NULL AS unnamed, class_id, text_hash)) AS leader"
        )
        assignments = text_roots.select("text_hash", "root").join(
            materialize(text_roots.groupBy("root").agg(representative)), "root"
        )
        texts = materialize(
            texts.select("text_hash", "class_id").join(assignments, "text_hash", "left")
        )
        return rows.join(texts, "text_hash").selectExpr(
            "doc_id",
            "text_hash",
            "n_shingles",
            "IF(n_shingles = 0, doc_id, coalesce(leader.class_id, class_id)) AS component_id",
            "IF(n_shingles = 0, doc_id, class_id) AS class_id",
            "n_shingles = 0 OR doc_id <=> class_id AND text_hash = coalesce(leader.text_hash, text_hash) AS leads",
        )

    return materialize_result(documents.sparkSession, build)


def _prepare_texts_and_sets(
    documents: DataFrame, config: JaccardJoin
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their shingle counts, the distinct texts, and the shingle sets left after pruning."""
    keyed = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    keyed = keyed.withColumn("text_hash", xxhash64("text"))
    rows = materialize(
        _compute_shingles(
            keyed,
            config.shingle_words,
            (1 - config.percent / 100) / _SAMPLED_HASH_FRACTION,
        )
    )

    by_shingle = rows.selectExpr("text_hash", "explode(shingles) AS shingle").groupBy(
        "shingle"
    )
    unshared_shingles = by_shingle.agg(
        expr("min(text_hash) AS text_hash"), expr("max(text_hash) AS last")
    ).filter("text_hash = last")
    rows = rows.drop("shingles")
    texts = materialize(
        rows.unionByName(
            unshared_shingles.selectExpr("text_hash", "true AS is_own"),
            allowMissingColumns=True,
        )
        .groupBy("text_hash")
        .agg(
            expr("min(doc_id) AS class_id"),
            expr("max(n_shingles) AS size"),
            expr("count(is_own) AS own"),
        )
    )

    candidates = texts.filter(
        f"size > 0 AND 100 * (size - own) >= {config.percent} * size"
    )
    candidate_keys = candidates.selectExpr("xxhash64(text_hash, class_id) AS row")
    candidate_docs = keyed.selectExpr("*", "xxhash64(text_hash, doc_id) AS row").join(
        candidate_keys, "row", "left_semi"
    )
    sets = _compute_shingles(
        candidate_docs.dropDuplicates(["row"]), config.shingle_words, 1
    ).withColumnRenamed("doc_id", "class_id")
    return rows, texts, materialize(sets)


def _compute_shingles(
    texts: DataFrame, shingle_words: int, sample_fraction: float
) -> DataFrame:
    """Return each text's shingle count and its shingles in the lowest ``sample_fraction`` of the hash space."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_record_batches(batches):
            sets = compute_shingle_sets(batch["text"].to_pylist(), shingle_words)
            sampled = [shingles[shingles <= max_hash] for shingles in sets]
            offsets = lengths_to_bounds(list(map(len, sampled))).astype(np.int32)
            with_counts = batch.select(["doc_id", "text_hash"]).append_column(
                "n_shingles", pa.array(map(len, sets))
            )
            yield with_counts.append_column(
                "shingles",
                pa.ListArray.from_arrays(offsets, np.concatenate(sampled).view(int)),
            )

    return texts.mapInArrow(
        shingle_batches,
        "doc_id long, text_hash long, n_shingles long, shingles array<long>",
    )


def _assign_cells(sets: DataFrame, config: JaccardJoin) -> DataFrame:
    """Assign texts to cells and slices so that any two similar texts share at least one ``cell``."""
    percent = config.percent
    postings = sets.selectExpr(
        "text_hash", "n_shingles AS size", "explode(shingles) AS shingle"
    )
    # Materialize aggregates, because Spark cannot split a skewed key in a join that reuses their partitioning.
    frequencies = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    # Positional filter: the suffix from the first shared shingle bounds the overlap, and hence the other set's size.
    max_match_size = f"({100 + percent} * (n_shared - place) - {percent} * size) DIV {percent} AS reach"
    prefixes = materialize(
        disable_broadcast(postings)
        .join(frequencies, "shingle")
        .groupBy("text_hash", "size")
        .agg(expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared"))
        .selectExpr(
            "*",
            "bigint(size(shared)) AS n_shared",
            f"({percent} * size + 99) DIV 100 AS needed",
        )
        .filter("n_shared >= needed")
        .selectExpr(
            "*",
            "posexplode(slice(shared, 1, int(n_shared - needed + 1))) AS (place, shingle)",
        )
        .selectExpr("shingle", "text_hash", "size", max_match_size)
    )
    agg_exprs = [
        "min(text_hash) AS cell",
        "min(size) AS least_size",
        "max(reach) AS most_reach",
        "count(*) AS holders",
    ]
    cells = materialize(
        prefixes.groupBy("shingle").agg(*map(expr, agg_exprs)).filter("holders > 1")
    )
    members = prefixes.join(cells, "shingle").filter(
        "reach >= least_size AND size <= most_reach"
    )
    weighted_members = members.selectExpr(
        "cell", "text_hash", f"size + {_SET_OVERHEAD} AS weight"
    ).distinct()
    return materialize(
        _assign_slices(materialize(weighted_members), config).filter("cell_members > 1")
    )


def _assign_slices(members: DataFrame, config: JaccardJoin) -> DataFrame:
    """Hash-partition each cell's members into slices, deriving the slice count from their total ``weight``."""
    slice_count_expr = (
        f"least(sum(weight) DIV {config.slice_shingles} + 1, count(*)) AS slices"
    )
    cells = materialize(
        members.groupBy("cell").agg(
            expr(slice_count_expr), expr("count(*) AS cell_members")
        )
    )
    joined = members.drop("slice", "slices", "cell_members").join(cells, "cell")
    return joined.selectExpr("*", "pmod(xxhash64(cell, text_hash), slices) AS slice")


def _build_tiles(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    """Create a tile for every combination of a build-side slice and a probe-side slice within a cell."""

    def replicate(df: DataFrame, other_side: DataFrame, is_probe: bool) -> DataFrame:
        slice_counts = materialize(
            other_side.selectExpr("cell", "slices AS other_slices").distinct()
        )
        replicated = df.join(slice_counts, "cell").selectExpr(
            "*", "explode(sequence(0, other_slices - 1)) AS other"
        )
        tile_expr = (
            "array(cell, other, slice)" if is_probe else "array(cell, slice, other)"
        )
        return replicated.selectExpr(
            f"{tile_expr} AS tile", f"{is_probe} AS visiting", *df.columns
        )

    return replicate(build_side, probe_side, False).unionByName(
        replicate(probe_side, build_side, True)
    )


def _find_text_components(sets: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return an edge from each matched text's hash (``node``) to the minimum hash in its component (``lower``)."""
    members = _assign_cells(sets, config)
    is_bridge = f"pmod(xxhash64(text_hash), cell_members) < {_MAX_BRIDGES}"
    replicated = members.selectExpr(
        "*",
        f"explode(IF({is_bridge}, sequence(0, slices - 1), array(slice))) AS visited",
    )
    first_pass = replicated.selectExpr(
        "array(cell, visited) AS tile", "text_hash", "text_hash AS root"
    )
    stars = _contract_to_stars(_find_tile_edges(first_pass, sets, config.percent))

    # An undiscovered edge matters only if one of its endpoints is outside the cell's largest component.
    sliced = members.filter("slices > 1")
    if sliced.isEmpty():
        return stars
    sliced = materialize(_with_roots(sliced, stars))
    component_sizes = sliced.groupBy("cell", "root").count()
    largest_components = materialize(
        component_sizes.groupBy("cell").agg(
            expr("max(struct(count, root)).root AS root")
        )
    )
    remaining_members = materialize(
        sliced.join(largest_components, ["cell", "root"], "left_anti")
    )
    if remaining_members.isEmpty():
        return stars
    second_pass = (
        _build_tiles(sliced, _assign_slices(remaining_members, config))
        .select("tile", "text_hash", "root")
        .distinct()
    )
    return _contract_to_stars(
        stars.unionByName(_find_tile_edges(second_pass, sets, config.percent))
    )


def _with_roots(texts: DataFrame, stars: DataFrame) -> DataFrame:
    joined = texts.join(
        stars.withColumnRenamed("node", "text_hash"), "text_hash", "left"
    )
    return joined.selectExpr(*texts.columns, "coalesce(lower, text_hash) AS root")


def _find_tile_edges(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges between the connected roots in each tile, one per root rather than one per similar pair."""

    def search_tile(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        labels = divide_skip.label_connected_components(
            _get_shingle_sets(tile), roots, percent
        )
        min_roots = roots.copy()
        np.minimum.at(min_roots, labels, roots)
        nodes, first_indices = np.unique(roots, return_index=True)
        lower = min_roots[labels[first_indices]]
        return pa.table({"node": nodes[lower < nodes], "lower": lower[lower < nodes]})

    with_shingles = tiles.join(
        disable_broadcast(sets.select("text_hash", "shingles")), "text_hash"
    )
    return (
        repartition_by_keys(with_shingles, "tile")
        .groupBy("tile")
        .applyInArrow(search_tile, "node long, lower long")
    )


def _get_shingle_sets(tile: pa.Table) -> list[np.ndarray]:
    return [shingles.values.to_numpy() for shingles in tile["shingles"]]


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges into star graphs. Each partition is contracted locally first, which saves most global passes."""

    def contract_partition(partition: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [partition["node"].to_numpy(), partition["lower"].to_numpy()],
            return_inverse=True,
        )
        lower = nodes[find_component_roots(*endpoints.reshape(2, -1), len(nodes))]
        return pa.table({"node": nodes[lower < nodes], "lower": lower[lower < nodes]})

    edges = materialize(edges)
    n_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    grouped_edges = edges.selectExpr(
        "*", f"pmod(node, {n_partitions}) AS part"
    ).groupBy("part")
    return contract_to_stars(
        materialize(
            grouped_edges.applyInArrow(contract_partition, "node long, lower long")
        )
    )
