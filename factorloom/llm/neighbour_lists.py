"""Vectorised operations on the neighbour graph: candidate generation and top-k neighbour list merging.

Each vector is quantised to a ``record`` with one byte per dimension. A neighbourhood concatenates these as ``records``.
Each list is keyed by ``owner``, which is a node during graph construction and a query during search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from factorloom.llm.batches import (
    pack_binary_column,
    chunk_record_batches,
    unpack_binary_column,
)
from factorloom.llm.words import lengths_to_bounds, bounds_to_segment_ids
from factorloom.partitioning import repartition_by_keys
from factorloom.sources.scratch import materialize

_ENTRY_DTYPE = np.dtype([("node", "<i8"), ("score", "<f8"), ("is_taken", "?")])
_LIST_SCHEMA = "owner long, entries binary"
_TAKEN_PER_MERGE = 2**13


def with_quantised_records(nodes: DataFrame) -> DataFrame:
    """Add a binary ``record`` column holding the ``node`` id and its ``vector``, absmax-quantised to int8."""

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_dtype, batch in _group_by_dims(batches):
            vectors = vectors_to_matrix(batch["vector"])
            records = np.zeros(len(batch), record_dtype)
            max_abs = np.abs(vectors).max(axis=1)
            records["node"], records["scale"] = batch["node"], max_abs / 127
            records["code"] = np.rint(vectors / max_abs[:, None] * 127)
            yield batch.append_column(
                "record", pack_binary_column(records, np.arange(len(batch) + 1))
            )

    return nodes.mapInArrow(quantise_batches, f"{nodes.schema.toDDL()}, record binary")


def generate_local_join_candidates(
    neighbourhoods: DataFrame, candidates_per_member: int, limit: int
) -> DataFrame:
    """For each member of a neighbourhood, return the ``candidates_per_member`` nearest other members.

    Each node gets at most ``limit`` candidates per megabyte of input, to limit skew from nodes in many neighbourhoods.
    """

    def run_local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_dtype, batch in _group_by_dims(
            chunk_record_batches(batches, "records")
        ):
            candidates = _iter_nearest_members(
                *unpack_binary_column(batch["records"], record_dtype),
                candidates_per_member,
            )
            yield _to_list_batch(
                *_top_k_per_owner(*map(np.concatenate, zip(*candidates)), limit)
            )

    return neighbourhoods.select("dims", "records").mapInArrow(
        run_local_join, _LIST_SCHEMA
    )


def generate_search_candidates(frontier: DataFrame) -> DataFrame:
    """For each ``owner``, return the neighbourhood members scoring at least ``floor`` against its query ``record``."""

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_dtype, batch in _group_by_dims(
            chunk_record_batches(batches, "records")
        ):
            members, bounds = unpack_binary_column(batch["records"], record_dtype)
            queries = unpack_binary_column(batch["record"], record_dtype)[0]
            rows = bounds_to_segment_ids(bounds)
            codes = members["code"].astype(np.float32), queries["code"].astype(
                np.float32
            ).take(rows, axis=0)
            scores = np.einsum("ij,ij->i", *codes) * (
                members["scale"] * queries["scale"][rows]
            )
            selected = np.flatnonzero(scores >= batch["floor"].to_numpy()[rows])
            yield _to_list_batch(
                batch["owner"].to_numpy()[rows[selected]],
                _entries(members["node"][selected], scores[selected]),
            )

    return frontier.select("owner", "dims", "floor", "record", "records").mapInArrow(
        score_candidates, _LIST_SCHEMA
    )


def merge_neighbour_lists(
    candidates: DataFrame,
    previous: DataFrame | None,
    num_owners: int,
    limit: int,
    max_taken: int,
) -> tuple[DataFrame, int]:
    """Merge candidates into the ``previous`` lists, keeping the top ``limit`` ``nodes`` per owner.

    ``taken`` holds the top ``max_taken`` of those nodes not selected by an earlier merge. ``floor`` is the minimum
    score needed to enter the list. Return the merged lists and the total number of ``taken`` nodes.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        all_entries, bounds = unpack_binary_column(
            group["entries"].combine_chunks(), _ENTRY_DTYPE
        )
        owners, entries = _top_k_per_owner(
            group["owner"].to_numpy().repeat(np.diff(bounds)), all_entries, limit
        )
        bounds = _find_group_bounds(owners)
        new_prefix_sum = lengths_to_bounds(~entries["is_taken"])
        is_taken = ~entries["is_taken"] & (
            new_prefix_sum[:-1] - new_prefix_sum[bounds[bounds_to_segment_ids(bounds)]]
            < max_taken
        )
        entries["is_taken"] |= is_taken
        columns = {
            "owner": owners[bounds[:-1]],
            "entries": pack_binary_column(entries, bounds),
            "nodes": pa.ListArray.from_arrays(bounds, entries["node"].copy()),
            "taken": pa.ListArray.from_arrays(
                lengths_to_bounds(is_taken)[bounds], entries["node"][is_taken]
            ),
            "floor": np.where(
                np.diff(bounds) < limit, -np.inf, entries["score"][bounds[1:] - 1]
            ),
        }
        return pa.table(columns)

    lists = (
        candidates
        if previous is None
        else candidates.union(previous.select("owner", "entries"))
    )
    num_groups = math.ceil(max(num_owners * max_taken, 1) / _TAKEN_PER_MERGE)
    observation = Observation()
    grouped = repartition_by_keys(
        lists.selectExpr("*", f"pmod(xxhash64(owner), {num_groups}) AS group"), "group"
    ).groupBy("group")
    merged = grouped.applyInArrow(
        merge_group,
        f"{_LIST_SCHEMA}, nodes array<long>, taken array<long>, floor double",
    )
    return (
        materialize(
            merged.observe(observation, expr("coalesce(sum(size(taken)), 0) AS n"))
        ),
        observation.get["n"],
    )


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _group_by_dims(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.dtype, pa.RecordBatch]]:
    """Split each batch by ``dims`` and yield the record dtype and rows of each group."""
    for batch in batches:
        row_dims = batch["dims"].to_numpy()
        for dims in np.unique(row_dims).tolist():
            record_dtype = np.dtype(
                [("node", "<i8"), ("scale", "<f8"), ("code", "i1", (dims,))]
            )
            yield record_dtype, (
                batch if (row_dims == dims).all() else batch.filter(row_dims == dims)
            )


def _iter_nearest_members(
    members: np.ndarray, bounds: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each rank from 1 to ``k``, yield member ids and their neighbour of that rank in the same neighbourhood."""
    group_ids = bounds_to_segment_ids(bounds)
    scale = members["scale"]
    local_indices = np.arange(len(members)) - bounds[group_ids]
    padded_indices = np.minimum(
        bounds[:-1, None] + np.arange(local_indices.max() + 1), len(members) - 1
    )
    codes = members["code"][padded_indices].astype(np.float32)
    scores = (codes @ codes.transpose(0, 2, 1))[group_ids, local_indices] * (
        scale[:, None] * scale[padded_indices][group_ids]
    )
    scores[np.arange(padded_indices.shape[1]) >= np.diff(bounds)[group_ids, None]] = (
        -np.inf
    )
    rows = np.arange(len(members))
    nearest = local_indices
    for _ in range(k):
        scores[rows, nearest] = -np.inf
        nearest = scores.argmax(axis=1)
        candidates = _entries(
            members["node"][padded_indices[group_ids, nearest]], scores[rows, nearest]
        )
        yield members["node"][candidates["score"] > -np.inf], candidates[
            candidates["score"] > -np.inf
        ]


def _entries(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    entries = np.zeros(len(nodes), _ENTRY_DTYPE)
    entries["node"], entries["score"] = nodes, scores
    return entries


def _top_k_per_owner(
    owners: np.ndarray, entries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate entries and return each owner's top ``k`` by descending score.

    Assumes one score per (owner, node) pair. ``is_taken`` stays set if any duplicate has it set.
    """
    sort_keys = pa.table(
        [owners, -entries["score"], entries["node"].copy(), ~entries["is_taken"]],
        list("abcd"),
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    owners = owners[order]
    nodes = entries["node"][order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (owners[1:] != owners[:-1]) | (nodes[1:] != nodes[:-1])
    owners, order = owners[is_first], order[is_first]
    bounds = _find_group_bounds(owners)
    is_top_k = np.arange(len(owners)) - bounds[bounds_to_segment_ids(bounds)] < k
    return owners[is_top_k], entries.take(order[is_top_k].astype(np.intp))


def _find_group_bounds(owners: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(owners) + 1, bool)
    is_boundary[1:-1] = owners[1:] != owners[:-1]
    return np.flatnonzero(is_boundary)


def _to_list_batch(owners: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
    bounds = _find_group_bounds(owners)
    return pa.record_batch(
        {"owner": owners[bounds[:-1]], "entries": pack_binary_column(entries, bounds)}
    )
