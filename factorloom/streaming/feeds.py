"""Stream market tables and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.partitioning import bounded_tasks
from factorloom.schemas import MARKET_TABLES
from factorloom.sources.scratch import scratch_scope
from factorloom.sources.store import Store

# Called for each micro-batch with the store, followed by one DataFrame per feed in feed order.
BatchHandler = Callable[..., object]


def start_feed_stream(
    feeds: Mapping[str, str],
    store: Store,
    handler: BatchHandler,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming query over incoming Parquet files. ``feeds`` maps market table names to directories.

    With a ``trigger_interval`` such as '1 minute', the query runs until stopped; otherwise it ends after
    processing the available data. The checkpoint is kept inside the store, and each batch ID is committed
    with its changes, so a batch that Spark replays after a failure is detected and skipped.
    """
    streams = []
    for table, source_dir in feeds.items():
        reader = store.spark.readStream.schema(MARKET_TABLES[table]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        streams.append(
            reader.parquet(source_dir).selectExpr(f"'{table}' AS source_table", "*")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch:
            return
        feed_dfs = [
            batch_df.filter(f"source_table = '{table}'").select(
                MARKET_TABLES[table].names
            )
            for table in feeds
        ]
        with scratch_scope(store.spark), store.update(batch_id):
            handler(store, *feed_dfs)

    combined_stream = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
    writer = combined_stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.path}/_checkpoint"
    )
    # A streaming query uses the file split settings in effect when it starts.
    with bounded_tasks(store.spark):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()
