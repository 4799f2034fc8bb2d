"""Merge-on-read Parquet tables with incremental, crash-safe updates.

An update writes only the changed rows, as a delta alongside each partition's base rows, and then commits
a small JSON manifest that lists the folders of every partition. Until that manifest exists, readers and
restarted jobs see the previous snapshot. Nothing is modified in place.

Deltas are compacted into their base once they reach half its row count, so compaction cost also scales with the
changes. Existing rows are looked up and excluded through a ``KeySet``, which avoids shuffling unaffected rows.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, explode, expr, lit, when
from pyspark.sql.types import StructType

from factorloom.partitioning import bounded_tasks, get_group_limit
from factorloom.sources.filesystem import Location
from factorloom.sources.key_sets import KeySet
from factorloom.sources.scratch import materialize, new_folder_path

# Partition expressions for a store. Labels from the first two sort chronologically.
PARTITION_BY_MONTH = "string(trunc(trade_date, 'month'))"
PARTITION_BY_DAY = "string(trade_date)"
SINGLE_PARTITION = "'all'"

COMPRESSION = "zstd"

MergeFunction = Callable[[DataFrame], DataFrame]
Filter = DataFrame | Callable[[DataFrame], DataFrame]

_MAX_DELTAS = 16
# Partition label for staged rows that have yet to be diffed against existing rows. It is never committed.
_DRAFT_NAME = "_draft"


@dataclass(frozen=True)
class ScanScope:
    """Restricts a scan to the rows in ``partitions`` that pass all ``filters`` and match ``keys``, if given.

    A filter is either a function that drops rows or a DataFrame to semi join against on all of its columns.
    ``size`` is the number of changed rows that the scope was built from, if known.
    """

    partitions: list[str]
    filters: Sequence[Filter]
    size: int = 0
    keys: KeySet | None = None


@dataclass(frozen=True)
class Changes:
    """The rows that an update inserted, replaced or deleted, and the sorted labels of their partitions.

    ``dates`` maps each changed ``trade_date``, as a string, to its partition label. ``folders`` maps each
    partition label to the path and count of its changed rows.
    """

    partitions: list[str]
    rows: DataFrame
    count: int = 0
    dates: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, tuple[str, int]] = field(default_factory=dict)

    def within(self, partitions: Collection[str]) -> "Changes":
        """Restrict the changes to the given partitions, without reading the files of any others."""
        folders = {
            label: folder
            for label, folder in self.folders.items()
            if label in partitions
        }
        paths = [path for path, _ in folders.values()]
        df = (
            self.rows.sparkSession.read.schema(self.rows.schema).parquet(*paths)
            if paths
            else self.rows.limit(0)
        )
        dates = {day: label for day, label in self.dates.items() if label in folders}
        return Changes(
            sorted(folders),
            df,
            sum(count for _, count in folders.values()),
            dates,
            folders,
        )

    def calendar(self) -> DataFrame:
        """Return one row per changed ``trade_date``, without reading any files."""
        days = lit(list(self.dates)).cast("array<date>")
        return self.rows.sparkSession.range(1, numPartitions=1).select(
            explode(days).alias("trade_date")
        )

    def by(self, *columns: str) -> ScanScope:
        """Return a scope for the rows in the changed partitions that match a changed row on ``columns``."""
        if columns == ("trade_date",):
            return ScanScope(
                self.partitions,
                [lambda df: filter_to_dates(df, self.dates)],
                self.count,
            )
        return ScanScope(
            self.partitions, [self.rows.select(*columns).distinct()], self.count
        )


def filter_to_dates(df: DataFrame, dates: Collection[str]) -> DataFrame:
    """Filter to the given trade dates. Unlike a join, the predicate is pushed down, so the scan can skip files."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return df.filter(f"trade_date IN ({date_literals})" if dates else "false")


class Store:
    """Named tables under one folder that share a partitioning and are updated together by one writer at a time.

    ``partitioning`` applies when the store is created; an existing store keeps its own. A folder written by
    this instance is deleted once it has been unreferenced for ``retained_updates`` updates. Folders
    from earlier runs are never deleted, only listed by ``unused_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        partitioning: str = PARTITION_BY_MONTH,
        retained_updates: int = 10,
    ):
        self.spark = spark
        self.path = path or new_folder_path(spark, "store")
        self._initial_partitioning = partitioning
        self._retained_updates = retained_updates
        self._own_paths_last_used: dict[str, int] = {}
        self._state = self._published_state()
        self._shuffle_sizes = ExitStack()
        self._sizing = Lock()

    @property
    def last_batch(self) -> int:
        """The ID of the last committed streaming batch, or -1 if there is none."""
        return self._state["last_batch"]

    @property
    def progress(self) -> dict[str, int]:
        """Counters that a job may set inside ``update``, to be committed with its changes."""
        return self._state.setdefault("progress", {})

    @property
    def partitioning(self) -> str:
        """The SQL expression that computes a row's partition label."""
        return self._state["partitioning"]

    def partitions(self, table: str) -> list[str]:
        """Return the sorted labels of a table's nonempty partitions."""
        return sorted(self._state["tables"].get(table, {}).get("folders", {}))

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per partition. There is at most one partition per date."""
        counts = df.groupBy(expr(self.partitioning)).count()
        return dict(sorted(counts.collect()))

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or some of its partitions. It stays valid for ``retained_updates`` updates."""
        base_only, with_deltas = self._plain_and_revised(
            table, self.partitions(table) if partitions is None else partitions
        )
        if not with_deltas:
            return self._bases(table, base_only)
        superseded_keys, latest_df = self._revisions(table, with_deltas)
        merged_df = superseded_keys.remove(self._bases(table, with_deltas)).union(
            latest_df
        )
        return (
            self._bases(table, base_only).union(merged_df) if base_only else merged_df
        )

    def select(self, table: str, scope: ScanScope) -> DataFrame:
        """Read the rows of a table that fall within ``scope``."""
        df = result = (
            self._look_up(table, scope)
            if scope.keys
            else self.read(table, scope.partitions)
        )
        for filter_ in scope.filters:
            result = (
                result.join(filter_, filter_.columns, "left_semi")
                if isinstance(filter_, DataFrame)
                else filter_(result)
            )
        return result.select(df.columns)

    def scope_of(self, table: str, df: DataFrame, keys: Sequence[str]) -> ScanScope:
        """Build a scope over the partitions of ``df`` that selects the existing rows matching it on ``keys``.

        The lookup keys are materialized to scratch, so ``df`` is scanned once however often the scope is used.
        """
        if not self.partitions(table):
            counts = self.partitions_of(df)
            return ScanScope(
                list(counts),
                [],
                sum(counts.values()),
                KeySet(df.select(*keys).limit(0), 0),
            )
        is_stored = col("part").isin(self.partitions(table))
        metrics = Observation()
        labelled_df = df.selectExpr(*keys, f"{self.partitioning} AS part").observe(
            metrics,
            expr("collect_set(part) AS labels"),
            expr("count(*) AS size"),
            count_if(is_stored).alias("n"),
        )
        lookup_keys = materialize(labelled_df.filter(is_stored).select(*keys))
        return ScanScope(
            sorted(metrics.get["labels"]),
            [],
            metrics.get["size"],
            KeySet(lookup_keys, metrics.get["n"]),
        )

    @contextmanager
    def update(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit all changes made inside the block atomically, or roll them back if it fails."""
        try:
            with self._shuffle_sizes:
                yield
            self._publish(batch_id)
        except BaseException:
            self._state = self._published_state()
            raise
        self._remove_expired()

    def replace(
        self,
        table: str,
        df: DataFrame,
        partitions: Collection[str],
        estimated_rows: int = 0,
    ) -> None:
        """Overwrite the given partitions with ``df``, of about ``estimated_rows`` if known. Call inside ``update``."""
        entry = self._entry(table, df)
        if not partitions:
            return
        written, _ = self._write(
            table, df, gather=estimated_rows <= get_group_limit(self.spark)
        )
        if unexpected := written.keys() - set(partitions):
            raise ValueError(
                f"rows for {table} fall outside the partitions being replaced: {sorted(unexpected)}"
            )
        for section in ("folders", "rows", "deltas"):
            entry[section] = {
                label: value
                for label, value in entry[section].items()
                if label not in partitions
            }
        for label, (folder, count) in written.items():
            entry["folders"][label], entry["rows"][label] = folder, count

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], merge: MergeFunction
    ) -> Changes:
        """Upsert ``df`` into a table. Call inside ``update``.

        ``merge`` reduces existing and incoming rows to one row per key. The ``keys`` columns must not contain nulls.
        """
        scope = self.scope_of(table, df, keys)
        existing_count = self._stored_rows(table, scope.partitions)
        self._size_shuffles(df.sparkSession, scope.size + existing_count)
        if self.partitions(table):
            df = self.select(table, scope).unionByName(df)
        # Skip the rebalance: the merge has its own shuffle, which already coalesces small results into few tasks.
        return self._append(
            table, merge(df).selectExpr("*", "false AS _deleted"), keys, gather=False
        )

    def revise(
        self, table: str, df: DataFrame, keys: Sequence[str], scope: ScanScope
    ) -> Changes:
        """Replace the rows in ``scope`` with ``df``, writing only the differences. Call inside ``update``.

        ``df`` is computed once. In a large scope, rows in new partitions skip the diff and its shuffle.
        """
        rebalance = scope.size <= get_group_limit(self.spark)
        new_partitions = set(scope.partitions).difference(self.partitions(table))
        inserts = df.selectExpr("*", "false AS _deleted")
        if new_partitions.issuperset(scope.partitions):
            return self._append(table, inserts, keys, rebalance)
        if rebalance or not new_partitions:
            return self._append(
                table, _diff_rows(self.select(table, scope), df, keys), keys, rebalance
            )

        # Write new partitions directly to their final location, and stage the other rows in a draft for diffing.
        order = self._next_order(table, df, keys)
        written, dates = self._write(
            table,
            inserts.withColumn("_order", order),
            gather=False,
            only=new_partitions,
        )
        draft_folders = [written.pop(_DRAFT_NAME)[0]] if _DRAFT_NAME in written else []
        self._own_paths_last_used.update(
            dict.fromkeys(draft_folders, self._state["version"])
        )
        diff_df = _diff_rows(
            self.select(table, scope), self._scan(df.schema, draft_folders), keys
        )
        deltas, delta_dates = self._write(
            table, diff_df.withColumn("_order", order), gather=False
        )
        return self._record(table, written | deltas, dates | delta_dates)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or aborted updates, which may be archived once they have no readers."""
        all_folders = {
            f"{table}/{name}"
            for table in self._state["tables"]
            for name in self._at(table).names()
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - self._folders_in_use())
        ]

    def _entry(self, table: str, df: DataFrame) -> dict:
        entry = self._state["tables"].setdefault(
            table, {"schema": df.schema.jsonValue()}
        )
        for section in ("folders", "rows", "deltas"):
            entry.setdefault(section, {})
        return entry

    def _plain_and_revised(
        self, table: str, partitions: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split the existing partitions among ``partitions`` into those with only base rows and those with deltas."""
        entry = self._state["tables"][table]
        labels = entry["folders"].keys() & set(partitions)
        with_deltas = entry.get("deltas", {}).keys()
        return sorted(labels - with_deltas), sorted(labels & with_deltas)

    def _bases(self, table: str, labels: Sequence[str]) -> DataFrame:
        entry = self._state["tables"][table]
        return self._scan(
            StructType.fromJson(entry["schema"]),
            [entry["folders"][label] for label in labels],
        )

    def _revisions(self, table: str, labels: Sequence[str]) -> tuple[KeySet, DataFrame]:
        """Return the keys whose base rows are superseded by deltas, and the rows that replace them."""
        entry = self._state["tables"][table]
        count = sum(self._delta_rows(table, label) for label in labels)
        latest_df = self._last_changes(entry, labels).filter("NOT _deleted")
        superseded_keys = KeySet(
            self._deltas(entry, labels).select(*entry["keys"]), count
        )
        return superseded_keys, latest_df.select(
            StructType.fromJson(entry["schema"]).names
        )

    def _look_up(self, table: str, scope: ScanScope) -> DataFrame:
        """Look up rows by the scope's keys, filtering before deltas are applied so base files are scanned once."""
        base_only, with_deltas = self._plain_and_revised(table, scope.partitions)
        matched_df = scope.keys.keep(self._bases(table, base_only + with_deltas))
        if not with_deltas:
            return matched_df
        superseded_keys, latest_df = self._revisions(table, with_deltas)
        return superseded_keys.remove_by_join(matched_df).union(
            scope.keys.keep(latest_df)
        )

    def _delta_rows(self, table: str, label: str) -> int:
        return sum(
            self._state["tables"]
            .get(table, {})
            .get("deltas", {})
            .get(label, {})
            .values()
        )

    def _stored_rows(self, table: str, labels: Sequence[str]) -> int:
        base_counts = self._state["tables"].get(table, {}).get("rows", {})
        return sum(
            base_counts.get(label, 0) + self._delta_rows(table, label)
            for label in labels
        )

    def _size_shuffles(self, batch_session: SparkSession, row_count: int) -> None:
        """Size shuffle partitions for ``row_count`` rows until the update ends. A micro-batch has its own session."""
        with self._sizing:
            for session in (self.spark, batch_session):
                self._shuffle_sizes.enter_context(bounded_tasks(session, row_count))

    def _append(
        self, table: str, changes: DataFrame, keys: Sequence[str], gather: bool
    ) -> Changes:
        order = self._next_order(table, changes.drop("_deleted"), keys)
        return self._record(
            table, *self._write(table, changes.withColumn("_order", order), gather)
        )

    def _next_order(self, table: str, df: DataFrame, keys: Sequence[str]) -> Column:
        """Allocate the table's next ``_order`` sequence number, which sorts after all its earlier changes."""
        entry = self._entry(table, df)
        entry["keys"], entry["appended"] = list(keys), entry.get("appended", 0) + 1
        return lit(entry["appended"]).cast("long")

    def _record(
        self,
        table: str,
        written: Mapping[str, tuple[str, int]],
        dates: Mapping[str, str],
    ) -> Changes:
        """Register written folders as bases for new partitions and as deltas for existing ones."""
        entry = self._state["tables"][table]
        for label, (folder, count) in written.items():
            if label in entry["folders"]:
                entry["deltas"].setdefault(label, {})[folder] = count
            else:
                entry["folders"][label], entry["rows"][label] = folder, count
        self._compact(table)
        folders = [folder for folder, _ in written.values()]
        changed_df = self._scan(StructType.fromJson(entry["schema"]), folders)
        paths = {
            label: (f"{self.path}/{folder}", count)
            for label, (folder, count) in written.items()
        }
        return Changes(
            sorted(written),
            changed_df,
            sum(count for _, count in written.values()),
            dates,
            paths,
        )

    def _compact(self, table: str) -> None:
        """Compact large deltas into their bases, and merge many small deltas into one."""
        entry = self._state["tables"][table]
        delta_sizes = {
            label: sum(deltas.values()) for label, deltas in entry["deltas"].items()
        }
        if to_rewrite := [
            label
            for label, size in delta_sizes.items()
            if 2 * size >= entry["rows"].get(label, 0)
        ]:
            self.replace(
                table,
                self.read(table, to_rewrite),
                to_rewrite,
                self._stored_rows(table, to_rewrite),
            )
        if fragmented := [
            label
            for label, deltas in entry["deltas"].items()
            if len(deltas) > _MAX_DELTAS
        ]:
            written, _ = self._write(table, self._last_changes(entry, fragmented))
            for label, (folder, count) in written.items():
                entry["deltas"][label] = {folder: count}

    def _deltas(self, entry: dict, labels: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(entry["schema"])
            .add("_deleted", "boolean")
            .add("_order", "long")
        )
        return self._scan(
            schema,
            [folder for label in labels for folder in entry["deltas"].get(label, ())],
        )

    def _last_changes(self, entry: dict, labels: Sequence[str]) -> DataFrame:
        deltas = self._deltas(entry, labels)
        if all(len(entry["deltas"].get(label, ())) <= 1 for label in labels):
            return deltas
        return (
            deltas.groupBy(*entry["keys"])
            .agg(expr("max_by(struct(*), _order) AS row"))
            .select("row.*")
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(
        self, table: str, df: DataFrame, gather: bool = True, only: Collection[str] = ()
    ) -> tuple[dict[str, tuple[str, int]], dict[str, str]]:
        """Write ``df`` to new folders, and return each partition's folder and row count, and each date's partition.

        ``gather`` rebalances the rows into a few files per partition. That shuffle is only worth it for small writes.
        If ``only`` lists partitions, all other rows are written under ``_DRAFT_NAME`` and their dates are omitted.
        """
        folder = f"{table}/{uuid4().hex}"
        self._own_paths_last_used[folder] = self._state["version"]
        labelled = df.selectExpr("*", f"{self.partitioning} AS part")
        if only:
            labelled = labelled.withColumn(
                "part",
                when(labelled.part.isin(*only), labelled.part).otherwise(_DRAFT_NAME),
            )
        output_df = labelled.hint("rebalance", "part") if gather else labelled
        output_df.write.parquet(
            f"{self.path}/{folder}", partitionBy="part", compression=COMPRESSION
        )
        day = col("trade_date") if "trade_date" in df.columns else lit(None)
        daily_counts = (
            self._scan(labelled.schema, [folder])
            .groupBy("part", day.alias("day"))
            .count()
        )
        counts, dates = Counter(), {}
        for label, date_str, count in daily_counts.selectExpr(
            "part", "string(day)", "count"
        ).collect():
            counts[label] += count
            if date_str is not None and label != _DRAFT_NAME:
                dates[date_str] = label
        return {
            label: (f"{folder}/part={label}", count) for label, count in counts.items()
        }, dates

    def _folders_in_use(self) -> set[str]:
        tables = self._state["tables"].values()
        bases = [folder for entry in tables for folder in entry["folders"].values()]
        deltas = [
            folder
            for entry in tables
            for folders in entry.get("deltas", {}).values()
            for folder in folders
        ]
        return {partition.rpartition("/")[0] for partition in bases + deltas}

    def _remove_expired(self) -> None:
        in_use = self._folders_in_use()
        version = self._state["version"]
        for path, last_used in list(self._own_paths_last_used.items()):
            if path in in_use:
                self._own_paths_last_used[path] = version
            elif version - last_used > self._retained_updates:
                self._at(path).delete()
                del self._own_paths_last_used[path]

    def _published_state(self) -> dict:
        manifests = [
            name for name in self._at("_versions").names() if name.endswith(".json")
        ]
        if not manifests:
            return {
                "version": 0,
                "last_batch": -1,
                "partitioning": self._initial_partitioning,
                "tables": {},
            }
        return json.loads(self._at(f"_versions/{manifests[-1]}").read_text())

    def _publish(self, batch_id: int | None) -> None:
        if self._published_state()["version"] != self._state["version"]:
            raise FileExistsError(f"another writer has updated {self.path}")
        self._state["version"] += 1
        if batch_id is not None:
            self._state["last_batch"] = batch_id
        temp_file = self._at(f"_versions/{uuid4().hex}.draft")
        path = f"_versions/{self._state['version']:012d}.json"
        temp_file.write_text(json.dumps(self._state))
        temp_file.move_to(self._at(path))
        self._own_paths_last_used[path] = self._state["version"]

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.path}/{relative_path}")


def _diff_rows(
    existing_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserted and updated rows, plus ``_deleted`` tombstones for existing rows missing from ``new_df``."""
    old_df = existing_df.select(new_df.columns).selectExpr(*keys, "struct(*) AS old")
    combined_df = old_df.unionByName(
        new_df.selectExpr(*keys, "struct(*) AS new"), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(*keys).agg(
        expr("max(old) AS old"), expr("max(new) AS new")
    )
    changed_df = paired_df.filter("NOT old <=> new").selectExpr(
        "coalesce(new, old) AS row", "new IS NULL AS _deleted"
    )
    return changed_df.select("row.*", "_deleted")
