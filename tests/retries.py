"""Fault injection helpers that fail tasks mid-partition and reorder their input rows on retry."""

import traceback
from collections.abc import Callable, Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from factorloom.session import get_session

T = TypeVar("T")


def run_with_task_retries(job: Callable[[SparkSession], T], shared_folder: Path) -> T:
    """Run a job in a session with task retries enabled and return its result. The session needs its own process."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run_in_retry_session, job, str(shared_folder)).result()


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Wrap a DataFrame so each task fails partway through its first attempt and gets all rows reversed on retry."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from (batch[: len(batch) // 2 + 1] for batch in batches)
            raise ConnectionError("a failure made up for the test")
        yield from (batch[::-1] for batch in reversed(batches))

    # Rename the columns temporarily because mapInArrow cannot handle names that contain dots.
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    return renamed_df.mapInArrow(fail_first_attempt, renamed_df.schema).toDF(
        *df.columns
    )


def _run_in_retry_session(job: Callable[[SparkSession], T], shared_folder: str) -> T:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": shared_folder,
    }
    with get_session("local[4, 2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        try:
            return job(spark)
        except Exception:
            # Spark exceptions cannot be serialised across processes.
            raise RuntimeError(traceback.format_exc()) from None
