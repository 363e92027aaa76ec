"""Intermediate data in the shared folder that the session names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The application's own folder below ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder; a session
    on a cluster fails, because its machines would not see each other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir")
        if not named:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("spark.checkpoint.dir must name a folder that all machines share")
            named = tempfile.mkdtemp(prefix="pagepulse-checkpoints-")
        context.setCheckpointDir(named)
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's intermediate table; nothing exists there yet."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and go on from there.

    Used where several branches read the same intermediate rows.  It also cuts
    the lineage, so a lost executor does not send the work back to the scan.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, as a Parquet table: columnar, compressed and prunable."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
