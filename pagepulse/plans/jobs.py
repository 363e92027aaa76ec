"""End-to-end batch jobs over landed text files and retained topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import pages as page_ops
from pagepulse.operators import records as record_ops
from pagepulse.sources.files import read_lines
from pagepulse.sources.kafka import kafka_batch


def batch_top_pages(
    spark: SparkSession, landing_root: str, out_path: str, k: int = 2, on_malformed: str = "fail"
) -> DataFrame:
    """Read every landed access-log file, rank pages and write the top k as a table.

    Returns the written table (rank, page, hits).  Malformed lines fail the
    job unless ``on_malformed='drop'``.  ``out_path`` must not exist yet;
    an existing result is never overwritten.
    """
    return _write_top_pages(read_lines(spark, landing_root), out_path, k, on_malformed)


def topic_top_pages(
    spark: SparkSession, bootstrap_servers: str, topic: str, out_path: str, k: int = 2, on_malformed: str = "fail"
) -> DataFrame:
    """Like :func:`batch_top_pages`, over every record that an access topic still retains."""
    records = kafka_batch(spark, bootstrap_servers, topic)
    return _write_top_pages(record_ops.record_lines(records, on_malformed=on_malformed), out_path, k, on_malformed)


def _write_top_pages(lines: DataFrame, out_path: str, k: int, on_malformed: str) -> DataFrame:
    lines = lines.select("value")
    pages = page_ops.extract_pages(lines, on_malformed=on_malformed)
    top = page_ops.top_pages(page_ops.page_hits(pages), k)
    top.write.mode("errorifexists").parquet(out_path)
    return lines.sparkSession.read.parquet(out_path).select("rank", "page", "hits")
