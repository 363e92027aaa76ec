"""Keyed rows that a streaming job carries from one micro-batch to the next, as versions of a table.

Spark's own aggregation state gives one result per key and micro-batch.  Jobs
that report at a finer step, such as once per landing batch, or that start
with known values, keep their state here.  Micro-batch ``n`` reads the rows as
micro-batch ``n - 1`` left them and writes those that it changed under its own
number, so a replayed micro-batch reads and writes the same rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagepulse.streaming.sinks import EPOCH, write_batch

SNAPSHOT_EVERY = 16


@dataclass
class CarriedRows:
    """State with the columns of ``schema``, of which the first ``n_keys`` are its key.

    Every ``snapshot_every``-th micro-batch writes all rows, so a read takes
    that many folders at most.  With 1, each micro-batch replaces all rows,
    also those that it leaves out.  ``first`` are the rows to start with.
    Keep ``path`` together with the query's checkpoint.
    """

    path: str
    schema: str
    n_keys: int = 1
    snapshot_every: int = SNAPSHOT_EVERY
    first: DataFrame | None = None

    def before(self, spark: SparkSession, epoch: int) -> DataFrame:
        """The rows as the micro-batch before ``epoch`` left them."""
        if epoch == 0:
            return spark.createDataFrame([], self.schema) if self.first is None else self.first
        since = (epoch - 1) // self.snapshot_every * self.snapshot_every
        folders = [f"{self.path}/{EPOCH}={number}" for number in range(since, epoch)]
        rows = spark.read.schema(f"{self.schema}, changed bigint").parquet(*folders)
        return rows.drop("changed") if len(folders) == 1 else self._latest(rows)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The rows after the last micro-batch."""
        return self._latest(spark.read.schema(f"{self.schema}, changed bigint").parquet(self.path).drop(EPOCH))

    def _latest(self, rows: DataFrame) -> DataFrame:
        keys = StructType.fromDDL(self.schema).names[: self.n_keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "changed").alias("row"))
        return newest.select("row.*").drop("changed")

    def write(self, changed: DataFrame, epoch: int) -> None:
        """Keep ``changed``, new or altered rows, for the micro-batches after ``epoch``."""
        columns = StructType.fromDDL(self.schema).names
        rows = changed.select(*columns, F.lit(epoch).cast("bigint").alias("changed"))
        if self.snapshot_every > 1 and epoch % self.snapshot_every == 0:
            known = self.before(changed.sparkSession, epoch).select(*columns, F.lit(-1).cast("bigint").alias("changed"))
            rows = self._latest(known.union(rows)).withColumn("changed", F.lit(epoch).cast("bigint"))
        write_batch(rows, self.path, epoch)
