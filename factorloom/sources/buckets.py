"""Parquet folders bucketed by key, to avoid a shuffle when grouping or joining on that key.

Spark reads bucketing metadata only from its catalog, so a folder is registered as an external table just long enough
to resolve a read or complete a write. This requires no metastore and leaves no catalog entries behind.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.sources.filesystem import Location


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet folder with ``buckets`` buckets. Each file belongs to one bucket and is sorted by ``keys``."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int

    def read(self) -> DataFrame:
        """Read the folder's current contents, with one partition per bucket."""
        with self._as_table() as table_name:
            return self.spark.table(table_name).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows, writing at most one file per bucket."""
        with self._as_table() as table_name:
            df.select(self.schema.names).repartition(
                self.buckets, *self.keys
            ).write.insertInto(table_name)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        folder = Location(self.spark, self.path)
        table_name = f"factorloom_{uuid4().hex}"
        keys_sql = ", ".join(self.keys)
        folder.make_folder()
        escaped_path = str(folder).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""
            CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet
            CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
