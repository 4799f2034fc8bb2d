"""Approximate nearest neighbour search by maximum inner product, on a single NN-descent graph (Dong et al., 2011).

Each distinct vector is a node, initialised with its nearest neighbours from a small random sample. Each pass joins
the edges to the vectors to collect every node's neighbourhood. A local join then compares its members pairwise, and
each keeps its nearest candidates. The final neighbourhoods are stored in a bucketed table with one row per node.

Queries use greedy beam search: each iteration joins the best unexpanded nodes to their neighbourhoods.
The index is therefore never copied or shuffled, and shuffle volume is proportional to the number of nodes expanded.
Graph construction and traversal use int8-quantised vectors, and the top candidates are then rescored exactly.

Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null or non-finite value.
Rows are deduplicated by id, keeping the vector that sorts first. Only vectors of the same dimension are compared.
If the input table or the query table is empty, so is the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, xxhash64

from factorloom.llm.neighbour_lists import (
    generate_local_join_candidates,
    vectors_to_matrix,
    merge_neighbour_lists,
    generate_search_candidates,
    with_quantised_records,
)
from factorloom.operators.ordering import top_n_per_group
from factorloom.partitioning import (
    lookup_table,
    disable_broadcast,
    repartition_by_keys,
    get_task_count,
)
from factorloom.sources.buckets import BucketedFolder
from factorloom.sources.scratch import (
    materialize,
    materialize_result,
    prompt_shuffle_cleanup,
    create_scratch_folder,
)

_CANDIDATES_PER_MEMBER = 3
# Edges retained from the random initialisation so that a search can move between clusters.
_LONG_RANGE_LINKS = 4
# Fractions of the beam width: entry points, nodes expanded per iteration, nodes that may stay unvisited, nodes rescored.
_ENTRY_SHARE = 1 / 8
_STEP_SHARE = 1 / 3
_UNVISITED_SHARE = 1 / 16
_EXACT_SHARE = 1 / 8
_TILE_QUERIES = 4096
_TILE_NODES = 4096
_QUERIES_AT_ONCE = 256


@dataclass(frozen=True)
class GraphIndex:
    """A graph index over ``size`` distinct vectors, stored as ``nodes`` and their ``neighbourhoods``.

    ``members`` maps each vector's hash key to its ids. ``counts`` holds the node count for each vector dimension.
    """

    size: int
    counts: DataFrame
    nodes: DataFrame
    neighbourhoods: DataFrame
    members: DataFrame


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector``, ``dims`` and hash ``key`` for valid rows, one per id. Other columns are ignored."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_rows = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    vectors = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )
    return vectors.selectExpr("*", "size(vector) AS dims", "xxhash64(vector) AS key")


def build_index(
    embeddings: DataFrame,
    degree: int = 24,
    max_passes: int = 20,
    convergence_threshold: float = 0.3,
) -> GraphIndex:
    """Index all valid rows, stopping once a pass replaces at most a ``convergence_threshold`` fraction of edges."""
    spark = embeddings.sparkSession
    vectors = materialize(select_valid_vectors(embeddings))
    nodes = materialize(_deduplicate_vectors(vectors))
    num_nodes = nodes.count()
    counts = lookup_table(nodes.groupBy("dims").count(), "32")
    records = lookup_table(
        nodes.selectExpr("node AS other", "dims", "record"), "64 + length(record)"
    )

    def build_neighbourhoods(graph: DataFrame) -> DataFrame:
        """Collect each node, its neighbours and then its top-ranked reverse neighbours, up to twice the degree."""
        edges = graph.selectExpr(
            "owner", "posexplode(array_prepend(nodes, owner)) AS (rank, other)"
        )
        bidirectional_expr = f"stack(2, owner, rank, other, other, rank + {2 * degree}, owner) AS (node, rank, other)"
        adjacency = edges.selectExpr(bidirectional_expr).filter(f"rank != {2 * degree}")
        return _collect_records(
            top_n_per_group(adjacency, ["node"], ["rank", "other"], 2 * degree).join(
                records, "other"
            )
        )

    def run_nn_descent() -> DataFrame:
        group_exprs = (
            f"xxhash64(dims, {salt}, pmod(xxhash64(key, {salt}), ceil(count / {2 * degree})))"
            for salt in range(2)
        )
        random_groups = nodes.join(counts, "dims").withColumn(
            "node", explode(array(*map(expr, group_exprs)))
        )
        graph, num_updates = merge_neighbour_lists(
            generate_local_join_candidates(
                _collect_records(random_groups), degree // 2 + 1, degree
            ),
            None,
            num_nodes,
            degree,
            degree,
        )
        long_range_links = graph.selectExpr(
            "owner", f"slice(nodes, 1, {_LONG_RANGE_LINKS}) AS far"
        )
        for _ in range(max_passes):
            if num_updates <= convergence_threshold * degree * num_nodes:
                break
            candidates = generate_local_join_candidates(
                build_neighbourhoods(graph), _CANDIDATES_PER_MEMBER, degree
            )
            graph, num_updates = merge_neighbour_lists(
                candidates, graph, num_nodes, degree, degree
            )
        links = nodes.selectExpr("node AS owner").join(
            disable_broadcast(graph).join(long_range_links, "owner"), "owner", "left"
        )
        return links.selectExpr(
            "owner", "coalesce(array_union(nodes, far), array()) AS nodes"
        )

    neighbourhoods = build_neighbourhoods(
        materialize_result(spark, run_nn_descent)
    ).drop("dims")
    bucketed_table = BucketedFolder(
        spark,
        create_scratch_folder(spark),
        neighbourhoods.schema,
        ["node"],
        get_task_count(spark),
    )
    with prompt_shuffle_cleanup(spark):
        bucketed_table.append(neighbourhoods)
    return GraphIndex(
        num_nodes, counts, nodes, bucketed_table.read(), vectors.select("key", "vec_id")
    )


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    beam: int = 400,
    min_recall: float = 0.93,
    sample_size: int = 256,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for each query, excluding the query's own id.

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision.
    Ties are broken by the smaller id. The search keeps the top ``beam`` nodes per query. Larger graphs may need a wider
    beam, so it doubles until recall against brute force on ``sample_size`` random queries reaches ``min_recall``.
    """
    spark = queries.sparkSession
    valid_queries = materialize(select_valid_vectors(queries))
    sample = (
        valid_queries.orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .selectExpr("vec_id", "vector AS embedding")
    )
    ground_truth = materialize_result(
        spark, lambda: brute_force_search(index, sample, k)
    )
    unique_queries = materialize(
        _deduplicate_vectors(valid_queries).withColumnRenamed("node", "owner")
    )
    beam = max(beam, int((k + 1) / _EXACT_SHARE))
    while True:
        results = materialize_result(
            spark,
            lambda: _rank_results(
                index,
                valid_queries,
                unique_queries,
                _walk(index, unique_queries, beam),
                k,
            ),
        )
        if (
            beam * _ENTRY_SHARE >= index.size
            or compute_recall(results, ground_truth) >= min_recall
        ):
            return results
        beam *= 2


def brute_force_search(index: GraphIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return exact nearest neighbours in the same format as ``search``, scoring query blocks against node blocks."""
    valid_queries = materialize(select_valid_vectors(queries))
    unique_queries = materialize(
        _deduplicate_vectors(valid_queries).withColumnRenamed("node", "owner")
    )
    band_counts = unique_queries.groupBy("dims").agg(
        expr(f"ceil(count(*) / {_TILE_QUERIES}) AS bands")
    )
    shard_counts = index.counts.selectExpr(
        "dims", f"ceil(count / {_TILE_NODES}) AS shards"
    )
    tile_layout = lookup_table(band_counts.join(shard_counts, "dims"), "48")
    tile_keys = ["dims", "band", "shard"]

    def partition_by_tile(
        df: DataFrame, id_col: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        tile_exprs = (
            f"pmod(key, {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )
        return repartition_by_keys(
            df.join(tile_layout, "dims").selectExpr(
                "dims", id_col, "vector", *tile_exprs
            ),
            *tile_keys,
        )

    def search_tile(query_band: pa.Table, node_shard: pa.Table) -> pa.Table:
        if not len(query_band) or not len(node_shard):
            return pa.schema({"owner": pa.int64(), "node": pa.int64()}).empty_table()
        node_shard = node_shard.sort_by("node")
        query_matrix, node_matrix = (
            vectors_to_matrix(table["vector"].combine_chunks())
            for table in (query_band, node_shard)
        )
        blocks = np.split(
            query_matrix, range(_QUERIES_AT_ONCE, len(query_matrix), _QUERIES_AT_ONCE)
        )
        top_indices = np.vstack(
            [
                np.argsort(-block @ node_matrix.T, kind="stable")[:, : k + 1].copy()
                for block in blocks
            ]
        )
        owners = query_band["owner"].to_numpy().repeat(top_indices.shape[1])
        return pa.table(
            {"owner": owners, "node": node_shard["node"].take(top_indices.ravel())}
        )

    sides = partition_by_tile(
        unique_queries, "owner", "band", "shard"
    ), partition_by_tile(index.nodes, "node", "shard", "band")
    candidates = (
        sides[0]
        .groupBy(*tile_keys)
        .cogroup(sides[1].groupBy(*tile_keys))
        .applyInArrow(search_tile, "owner long, node long")
    )
    return _rank_results(index, valid_queries, unique_queries, candidates, k)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours present in ``results``, or 1 if the ground truth is empty."""
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "true AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[0]


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per distinct vector, with its quantised ``record`` and its smallest id as ``node``."""
    aggregations = expr("min(vec_id) AS node"), expr("first(vector) AS vector")
    return with_quantised_records(vectors.groupBy("dims", "key").agg(*aggregations))


def _collect_records(members: DataFrame) -> DataFrame:
    """Group by ``node`` and concatenate the distinct records into a binary ``records`` column."""
    records = expr("binary(concat_ws('', collect_set(string(record)))) AS records")
    return members.groupBy("node").agg(F.max("dims").alias("dims"), records)


def _walk(index: GraphIndex, walkers: DataFrame, beam: int) -> DataFrame:
    """Run beam search for each query in ``walkers`` and return the top candidate nodes per ``owner``.

    The entry points are random nodes, plus the query's own node if it is in the graph.
    """
    group_expr = expr(
        f"pmod(key, greatest(count DIV {int(beam * _ENTRY_SHARE)}, 1)) AS group"
    )
    entry_points, queries = (
        df.join(index.counts, "dims").select("*", group_expr)
        for df in (index.nodes, walkers)
    )
    frontier = queries.select("owner", "dims", "group").join(
        entry_points.select("node", "dims", "group"), ["dims", "group"]
    )
    frontier = frontier.selectExpr("owner", "node", "double('-inf') AS floor")
    query_records = lookup_table(
        walkers.select("owner", "dims", "record"), "64 + length(record)"
    )
    num_queries = walkers.count()
    beam_lists = None
    while True:
        candidates = generate_search_candidates(
            frontier.join(query_records, "owner").join(
                disable_broadcast(index.neighbourhoods), "node"
            )
        )
        beam_lists, num_unvisited = merge_neighbour_lists(
            candidates, beam_lists, num_queries, beam, int(beam * _STEP_SHARE)
        )
        if num_unvisited <= num_queries * min(beam, index.size) * _UNVISITED_SHARE:
            return beam_lists.selectExpr(
                "owner", f"explode(slice(nodes, 1, {int(beam * _EXACT_SHARE)})) AS node"
            )
        frontier = beam_lists.selectExpr("owner", "explode(taken) AS node", "floor")


def _rank_results(
    index: GraphIndex,
    valid_queries: DataFrame,
    unique_queries: DataFrame,
    candidates: DataFrame,
    k: int,
) -> DataFrame:
    """Rescore candidates exactly, map deduplicated queries and nodes back to all their ids, and keep each top ``k``."""
    score_expr = "aggregate(zip_with(query, vector, (x, y) -> double(x) * y), 0D, (total, term) -> total + term) AS score"
    query_vectors = disable_broadcast(
        unique_queries.selectExpr("owner", "key AS query_key", "vector AS query")
    )
    scored = candidates.join(
        disable_broadcast(index.nodes.select("node", "key", "vector")), "node"
    ).join(query_vectors, "owner")
    scored = scored.selectExpr("owner", "query_key", "node", "key", score_expr)
    # Keeping k + 1 rows per group is enough, since only the query's own id is filtered out.
    top_nodes = top_n_per_group(scored, ["owner"], _score_ordering("node"), k + 1)
    members = materialize(
        top_n_per_group(index.members, ["key"], ["vec_id"], k + 1).drop("place")
    )
    top_members = top_n_per_group(
        top_nodes.drop("place").join(members, "key"),
        ["owner"],
        _score_ordering("vec_id"),
        k + 1,
    ).drop("place")
    results = materialize(top_members).join(
        valid_queries.selectExpr("key AS query_key", "vec_id AS query_id"), "query_key"
    )
    ranked = top_n_per_group(
        results.filter("vec_id != query_id"), ["query_id"], _score_ordering("vec_id"), k
    )
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _score_ordering(tiebreak_col: str) -> list:
    return [desc("score"), tiebreak_col]
