"""Parquet folders whose files are bucketed by a key.

Spark knows buckets only of tables in its catalog, so each folder is registered as
an external table while a job needs it. Its files are plain Parquet and stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Buckets:
    """Folders with the same `number` of buckets by `key`, known while the block runs."""

    def __init__(self, spark: SparkSession, key: str, number: int):
        self.spark, self.key, self.number, self._names = spark, key, number, []

    def __enter__(self) -> Buckets:
        return self

    def __exit__(self, *_) -> None:
        for name in self._names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def store(self, table: DataFrame, path: str, *partitions: str) -> DataFrame:
        """Write `table` to the new folder `path` and read it back."""
        name = f"marquee_{uuid.uuid4().hex}"
        self._names.append(name)
        writer = table.write.format("parquet").option("path", path).bucketBy(self.number, self.key).sortBy(self.key)
        (writer.partitionBy(*partitions) if partitions else writer).saveAsTable(name)
        return self.spark.table(name)
