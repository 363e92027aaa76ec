"""Batch-tagged result tables: one partition per batch, replaced on re-delivery."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.storage import checkpoint_folder

EPOCH = "epoch"


def write_batch(df: DataFrame, table_path: str, batch_id: int, batch_col: str = EPOCH) -> None:
    """Write ``df`` as partition ``batch_col=batch_id`` of the Parquet table at ``table_path``.

    The partition's own folder is replaced, so writing a batch again (a
    replayed micro-batch) leaves one copy of its rows, or none if it is empty.
    """
    df.write.mode("overwrite").parquet(f"{table_path}/{batch_col}={int(batch_id)}")


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All partitions of a batch-tagged table; a path where no batch was ever written is an error."""
    return spark.read.schema(schema).parquet(table_path)


@contextmanager
def persisted(batch: DataFrame) -> Iterator[None]:
    """Keep ``batch`` cached for several writes; it is released even if one of them fails."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        except Exception:
            # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        root = checkpoint_folder(spark).removeprefix("file:")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "pagepulse", f"{name}-{uuid.uuid4().hex[:12]}")


def write_results(df: DataFrame, table_path: str, batch_col: str = "batch_id") -> None:
    """Write result rows to a table with one partition per value of ``batch_col``.

    Every batch present in ``df`` replaces its own partition and no other,
    so re-delivering a batch swaps its rows instead of doubling them.
    """
    # One writer per batch: a file per batch instead of one per task and batch. The number is given, so that small
    # rows of many batches are not left to one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(tasks, F.col(batch_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(table_path)
    )


def write_progress(df: DataFrame, table_path: str) -> None:
    """Append progress records for the batches in ``df`` to a log table.

    Call only after the batches' results are written.  A re-delivered batch
    appends its records again, so readers take distinct records; the log
    grows by one small write per delivery rather than one folder per batch.
    """
    df.coalesce(1).write.mode("append").parquet(table_path)
