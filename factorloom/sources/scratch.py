"""Intermediate tables materialized to storage shared by all executors.

A result that is read more than once is written as Parquet under ``spark.checkpoint.dir``. Unlike a
cache, such a table survives executor loss, supports column pruning, and gives the planner accurate
size statistics, so that Spark broadcasts it only if it really is small.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_APP_FOLDER_NAME = f"factorloom-{uuid4().hex}"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a warehouse subfolder that is deleted on exit.

    On a cluster, the fallback requires a warehouse that is not on the local filesystem.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "").rstrip("/")
    if urlsplit(warehouse).scheme in ("", "file") and not context.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = f"{warehouse}/{_APP_FOLDER_NAME}"
    location = Location(spark, folder)
    location.make_folder()
    location.delete_on_exit()
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    scope_path = _scope_folder.get()
    folder = Location(
        spark,
        (
            f"{scope_path}/{uuid4().hex}"
            if scope_path
            else new_folder_path(spark, "scratch")
        ),
    )
    folder.make_folder()
    if not scope_path:
        folder.delete_on_exit()
    return str(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, computing them once and truncating their lineage.

    The table is written to its own folder, which is deleted when the enclosing ``scratch_scope`` exits, or on
    application exit if there is none.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        materialize_partitioned(rows)
    )


def materialize_partitioned(
    rows: DataFrame, *partition_columns: str, compression: str | None = None
) -> str:
    """Write rows as ``materialize`` does, partitioned by ``partition_columns``, and return the path."""
    path = create_scratch_folder(rows.sparkSession)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy(*partition_columns).parquet(
        path, mode="append", compression=compression
    )
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Long-running jobs need this cleanup."""
    folder = new_folder_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Location(spark, folder).delete()


@contextmanager
def computed_once(*tables: DataFrame) -> Iterator[None]:
    """Persist the tables to executor disk for the duration of the block, unless the caller has already cached them.

    This suits streaming micro-batches, where every use would otherwise decode all columns of all feeds. It takes no
    memory, and partitions lost with an executor are recomputed from the batch's files.
    """
    persisted = [
        table.persist(StorageLevel.DISK_ONLY)
        for table in tables
        if table.storageLevel == StorageLevel.NONE
    ]
    try:
        yield
    finally:
        for table in persisted:
            table.unpersist()


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action, so that a chain of steps needs disk space for only one.

    Otherwise they remain until the next full garbage collection, which may be half an hour later.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and clean up its intermediate tables and shuffle files."""
    outer_context = copy_context()
    with scratch_scope(spark), prompt_shuffle_cleanup(spark):
        return outer_context.run(materialize, build())


def materialize_chain(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order and materialize each result, keeping it only until the next one is written."""
    if not steps:
        return rows
    return materialize_result(
        rows.sparkSession, lambda: steps[-1](materialize_chain(rows, steps[:-1]))
    )
