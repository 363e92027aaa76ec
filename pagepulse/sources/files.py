"""Landed text files: one row per line, tagged with the file it came from.

Lines end at '\\n'; a single carriage return before it belongs to the line
break and is removed, every other byte of the line is kept.  ``source_file``
is the file's path relative to the landing root, so nested batch folders
such as ``access/batch=00042/web-1.log`` keep their layout.  When a folder
on the path is named ``batch=<n>`` the line also carries ``batch_id`` = n.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_FOLDER = r"/batch=([0-9]+)/"


def _root_path(root: str) -> str:
    """The store and path of a landing root, as they appear inside file URIs."""
    parsed = urlparse(root)
    path = parsed.netloc + parsed.path if parsed.scheme else os.path.abspath(root)
    return path.rstrip("/") + "/"


def _relative_path(file_path: Column, root: str) -> Column:
    # url_decode reads form data, where a plus sign means a space
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    prefix = _root_path(root)
    start = F.locate(prefix, decoded)
    return F.substring(decoded, start + F.lit(len(prefix)), F.lit(2**31 - 1))


def _shape_lines(df: DataFrame, root: str) -> DataFrame:
    source_file = _relative_path(F.col("_metadata.file_path"), root)
    batch_text = F.regexp_extract(F.concat(F.lit("/"), source_file), BATCH_FOLDER, 1)
    return df.select(
        F.regexp_replace("value", r"\r\z", "").alias("value"),
        source_file.alias("source_file"),
        F.when(batch_text != "", batch_text.cast("bigint")).alias("batch_id"),
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` (nested folders included)."""
    raw = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return _shape_lines(raw, root)


def stream_lines(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """The landing folder as an unbounded stream; each new file is read once.

    Processed files are recorded in the query's checkpoint, so a restart
    picks up exactly the files that landed while the query was down.
    ``max_files_per_trigger`` bounds the size of one micro-batch; a backlog
    that takes many of them is listed once.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        # Spark remembers 10,000 unread files by default and lists the whole folder again for the next ones.
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).option("maxCachedFiles", str(2**31 - 1))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return _shape_lines(reader.load(root), root)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from one TCP text connection (single receiver, no replay on restart).

    Kept for parity with socket-fed jobs; a landing folder read with
    :func:`stream_lines` is the scalable and restartable choice.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .load()
        .select(F.col("value"))
    )
