"""Co-bucketed bar and ratio tables that let cleaning avoid shuffling all fetches on every run.

Each Parquet file in the two fetch logs is shuffled once, when it is first ingested, and only its latest fetches are
stored. Subsequent deduplication and joins run within each bucket. The bucket key combines stock and date, so
neither a frequently polled stock nor a date with many rows causes bucket skew.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from factorloom.concurrency import run_concurrently
from factorloom.operators import fetches
from factorloom.partitioning import disable_broadcast, get_task_count
from factorloom.schemas import FETCH_ORDER, MARKET_TABLES, PANEL_KEY, RATIOS
from factorloom.sources.buckets import BucketedFolder
from factorloom.sources.filesystem import Location

log = logging.getLogger(__name__)

BUCKET_FOLDER_SETTING = "spark.factorloom.bucketDir"

_FETCH_LOG_TABLES = ("stock_daily", "valuation")


@dataclass(frozen=True)
class FetchBuckets:
    """Bucketed tables under ``path`` for the fetch logs in ``data_dir``. Concurrent refreshes are not supported.

    Versioned manifests under ``path`` track the ingested files. A manifest is written before each append and marked
    complete afterwards. An interrupted refresh is safe to retry, because fetches are deduplicated on read.
    """

    spark: SparkSession
    path: str
    data_dir: str

    def is_current(self) -> bool:
        """Return whether the ingested files exactly match the files currently in the fetch logs."""
        manifest = self._record()
        return (
            manifest is not None
            and manifest["complete"] == manifest["begun"] == self._log_files()
        )

    def refresh(self, num_buckets: int | None = None) -> int:
        """Ingest new fetch log files and return the number of files ingested.

        If an ingested file was modified or deleted, or ``num_buckets`` changes, the tables are rebuilt in a new
        subdirectory and the old one can be archived. The initial default is one bucket per shuffle partition.
        """
        manifest, current_files = self._record(), self._log_files()
        is_valid = manifest and all(
            manifest["begun"][name].items() <= current_files[name].items()
            for name in _FETCH_LOG_TABLES
        )
        if not is_valid or num_buckets not in (None, manifest["buckets"]):
            target_buckets = num_buckets or (
                manifest["buckets"] if manifest else get_task_count(self.spark)
            )
            manifest = {
                "folder": uuid4().hex,
                "buckets": target_buckets,
                "complete": {name: {} for name in _FETCH_LOG_TABLES},
            }
        elif manifest["complete"] == current_files:
            return 0
        new_files = {
            name: sorted(current_files[name].keys() - manifest["complete"][name].keys())
            for name in _FETCH_LOG_TABLES
        }

        def ingest_new_files(name: str) -> None:
            if new_files[name]:
                root = str(self._log(name))
                reader = self.spark.read.schema(MARKET_TABLES[name])
                # Partitioned logs need basePath because their partition columns exist only in directory names.
                df = (
                    reader
                    if root in current_files[name]
                    else reader.option("basePath", root)
                ).parquet(*new_files[name])
                self._folder(manifest, name).append(
                    fetches.latest(fetches.normalize(df))
                )

        self._publish(manifest | {"begun": current_files})
        run_concurrently(
            self.spark, *(partial(ingest_new_files, name) for name in _FETCH_LOG_TABLES)
        )
        self._publish(manifest | {"begun": current_files, "complete": current_files})
        num_ingested = sum(map(len, new_files.values()))
        log.info(
            "took %d files into %s/%s", num_ingested, self.path, manifest["folder"]
        )
        return num_ingested

    def paired(self, measures: Sequence[str]) -> DataFrame:
        """Join bar ``measures`` to ratios like ``cleaning.pair_fetches``, as of the last refresh and without a shuffle."""
        manifest = self._record()
        bars, ratios = (
            fetches.latest(
                self._folder(manifest, name)
                .read()
                .select(*PANEL_KEY, *value_cols, *FETCH_ORDER)
            )
            for name, value_cols in zip(_FETCH_LOG_TABLES, (measures, RATIOS))
        )
        return bars.drop(*FETCH_ORDER).join(
            disable_broadcast(ratios.drop(*FETCH_ORDER)), list(PANEL_KEY)
        )

    def _folder(self, manifest: dict, name: str) -> BucketedFolder:
        path = f"{self.path}/{manifest['folder']}/{name}"
        return BucketedFolder(
            self.spark, path, MARKET_TABLES[name], PANEL_KEY, manifest["buckets"]
        )

    def _log(self, name: str) -> Location:
        return Location(self.spark, f"{self.data_dir}/{name}.parquet")

    def _log_files(self) -> dict[str, dict[str, str]]:
        return {name: self._log(name).files() for name in _FETCH_LOG_TABLES}

    def _records(self) -> tuple[Location, list[str]]:
        manifest_dir = Location(self.spark, f"{self.path}/_records")
        return manifest_dir, [name for name in manifest_dir.names() if name.isdigit()]

    def _record(self) -> dict | None:
        manifest_dir, versions = self._records()
        return (
            json.loads((manifest_dir / versions[-1]).read_text()) if versions else None
        )

    def _publish(self, manifest: dict) -> None:
        manifest_dir, versions = self._records()
        temp_file = manifest_dir / f"draft-{uuid4().hex}"
        temp_file.write_text(json.dumps(manifest))
        temp_file.move_to(manifest_dir / f"{int(max(versions, default=0)) + 1:012d}")
