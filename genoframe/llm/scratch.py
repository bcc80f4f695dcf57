"""Intermediate tables in the folder that every machine of the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from genoframe.session import checkpoint_root

# Delete a write's shuffle files when it ends; what follows reads the written table.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BYTES_AT_ONCE = "spark.sql.execution.arrow.maxBytesPerBatch"


class Scratch:
    """Writes tables under spark.checkpoint.dir, so a lost executor costs a re-read instead of a recomputation.

    `drop` removes a table that this object wrote and that nothing will read again. What a returned DataFrame still
    reads stays there, for the owner of the checkpoint folder to expire.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = checkpoint_root(spark)
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, name: str, bytes_at_once: int | None = None) -> DataFrame:
        """Store `df` and return the stored table; `bytes_at_once` bounds the batches that travel to Python meanwhile."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex}"
        with self._settings({FREE_SHUFFLES: "true"} | ({BYTES_AT_ONCE: str(bytes_at_once)} if bytes_at_once else {})):
            df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = (table, path)
        return table

    @contextmanager
    def _settings(self, wanted: dict[str, str]) -> Iterator[None]:
        before = {key: self.spark.conf.get(key, None) for key in wanted}
        for key, value in wanted.items():
            self.spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            _, path = self.paths.pop(id(table))
            where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
