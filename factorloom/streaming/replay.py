"""Backfill a store by replaying historical data through the same stream as live data."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx

from factorloom.concurrency import run_concurrently
from factorloom.sources.filesystem import Location
from factorloom.sources.store import COMPRESSION, Store
from factorloom.sources.tables import read_market_table
from factorloom.streaming.feeds import BatchHandler, start_feed_stream

DEFAULT_NUM_DELIVERIES = 3


def assign_delivery_number(
    dfs: Sequence[DataFrame], deliveries: int = DEFAULT_NUM_DELIVERIES
) -> Column:
    """Return a zero-based delivery number that splits rows by fetch time into roughly equal-sized buckets."""
    if deliveries < 1:
        raise ValueError(f"deliveries must be positive, not {deliveries}")
    fetch_times = reduce(DataFrame.union, (df.select("fetched_at") for df in dfs))
    quantiles = [index / deliveries for index in range(deliveries)]
    boundaries = (
        fetch_times.agg(percentile_approx("fetched_at", quantiles, 100)).first()[0]
        or []
    )[1:]
    return expr(
        " + ".join(
            [
                "0",
                *(
                    f"int(fetched_at > TIMESTAMP_NTZ '{boundary}')"
                    for boundary in boundaries
                ),
            ]
        )
    )


def replay(
    data_dir: str,
    tables: Sequence[str],
    store: Store,
    handler: BatchHandler,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Deliver full market tables to the store's inbox in fetch order and process them as a stream.

    The stream stops after each delivery and restarts from its checkpoint for the next. An interrupted replay
    resumes where it left off, and new files can be added to the same inbox afterwards.
    """
    spark = store.spark
    history = {table: read_market_table(spark, data_dir, table) for table in tables}
    staging_dir = _prepare_deliveries(store, history, deliveries)
    inbox_dir = f"{store.path}/inbox"
    staged_names = {
        table: Location(spark, f"{staging_dir}/{table}").names() for table in tables
    }
    pending_deliveries = sorted(
        {
            name
            for names in staged_names.values()
            for name in names
            if name.startswith("delivery=")
        }
    )
    # Run at least once: the inbox may hold unprocessed files even when no deliveries are pending.
    for name in pending_deliveries or [None]:
        for table in tables:
            Location(spark, f"{inbox_dir}/{table}").make_folder()
            if name in staged_names[table]:
                target = Location(
                    spark, f"{inbox_dir}/{table}/{name.replace('=', '-')}"
                )
                Location(spark, f"{staging_dir}/{table}/{name}").move_to(target)
        start_feed_stream(
            {table: f"{inbox_dir}/{table}" for table in tables}, store, handler
        ).awaitTermination()

    if store.last_batch < 0:
        # No batch ran because the history is empty, so call the handler to create empty tables.
        with store.update():
            handler(store, *history.values())


def _prepare_deliveries(
    store: Store, history: Mapping[str, DataFrame], deliveries: int
) -> str:
    """Stage the history partitioned by delivery, once per store, and return the staging directory."""
    marker_file = Location(store.spark, f"{store.path}/_waiting/prepared")
    staging_id = marker_file.read_text() if marker_file.exists() else ""
    if not staging_id:
        staging_id, delivery_number = uuid4().hex, assign_delivery_number(
            list(history.values()), deliveries
        )

        def stage_table(table: str) -> None:
            writer = (
                history[table]
                .withColumn("delivery", delivery_number)
                .write.partitionBy("delivery")
            )
            writer.parquet(
                f"{store.path}/_waiting/{staging_id}/{table}", compression=COMPRESSION
            )

        run_concurrently(
            store.spark, *(partial(stage_table, table) for table in history)
        )
        marker_file.write_text(staging_id)
    return f"{store.path}/_waiting/{staging_id}"
