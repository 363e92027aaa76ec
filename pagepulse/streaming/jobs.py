"""Streaming jobs over landing folders and broker topics.

Each ``*_job`` function starts a Structured Streaming query and returns the
:class:`~pyspark.sql.streaming.StreamingQuery`; the matching readers turn
the job's result tables into answers.  Result tables live under ``out`` and
are partitioned by micro-batch (``epoch``), written idempotently; the query
checkpoint keeps the consumed files or offsets (and any aggregation state)
so a restart resumes exactly where the last committed micro-batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators import pages as page_ops
from pagepulse.operators import records as record_ops
from pagepulse.streaming.sinks import EPOCH, persisted, read_batches, write_batch

FILES = "files"
TOTALS = "page_totals"
LEADERS = "leaders"
LINES = "lines"
RECORDS = "records"

FILES_SCHEMA = "batch_id bigint, source_file string, lines bigint, kind string, epoch bigint"
TOTALS_SCHEMA = "page string, hits bigint, epoch bigint"
LEADERS_SCHEMA = "rank int, page string, hits bigint, batch_id bigint"
LINES_SCHEMA = "value string, source_file string, epoch bigint"
RECORDS_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, epoch bigint"
)


def start_query(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def table_path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


# ---------------------------------------------------------------- landing folders


def write_consumed_files(lines: DataFrame, out: str, kind: str, epoch: int) -> None:
    """Record the files that a micro-batch consumed with their numbers of lines; call it after writing results."""
    files = lines.groupBy("batch_id", "source_file").agg(F.count(F.lit(1)).alias("lines"))
    write_batch(files.withColumn("kind", F.lit(kind)), table_path(out, FILES), epoch)


def landing_lines_job(
    lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, kind: str = "lines"
) -> StreamingQuery:
    """Copy every landed line (value, source_file) into a batch-tagged table, then record the consumed files."""

    def process(batch: DataFrame, epoch: int) -> None:
        with persisted(batch):
            write_batch(batch.select("value", "source_file"), table_path(out, LINES), epoch)
            write_consumed_files(batch, out, kind, epoch)

    return start_query(lines, process, checkpoint, trigger or {"availableNow": True})


def page_totals_job(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    on_malformed: str = "fail",
    k: int = 2,
) -> StreamingQuery:
    """Running hits per page, kept in the query's checkpointed aggregation state, and the top ``k``.

    Runs in update mode: each micro-batch writes only the pages it changed,
    with their new totals.  Totals never fall, so the new leaders are among
    the previous ones and the changed pages; no history is counted again.
    Only the micro-batch before is read, so a replay writes the same rows.
    State and consumed input are restored together from the checkpoint on
    restart; keep ``out`` and ``k`` with the checkpoint.
    """
    totals = page_ops.page_hits(page_ops.extract_pages(lines.select("value"), on_malformed=on_malformed))

    def process(batch: DataFrame, epoch: int) -> None:
        write_batch(batch, table_path(out, TOTALS), epoch)
        read, leaders = batch.sparkSession.read, table_path(out, LEADERS)
        known = read.schema("page string, hits bigint").parquet(f"{table_path(out, TOTALS)}/{EPOCH}={epoch}")
        if epoch > 0:
            known = known.union(read.schema(known.schema).parquet(f"{leaders}/batch_id={epoch - 1}"))
        latest = known.groupBy("page").agg(F.max("hits").alias("hits"))
        write_batch(page_ops.top_pages(latest, k), leaders, epoch, batch_col="batch_id")

    return start_query(totals, process, checkpoint, trigger or {"availableNow": True}, output_mode="update")


def read_lines_table(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, table_path(out, LINES), LINES_SCHEMA).select("value", "source_file")


def read_consumed_files(spark: SparkSession, out: str) -> DataFrame:
    """kind, batch_id, source_file, lines: one row per consumed file."""
    files = read_batches(spark, table_path(out, FILES), FILES_SCHEMA)
    return files.groupBy("kind", "batch_id", "source_file").agg(F.sum("lines").cast("bigint").alias("lines"))


def read_page_totals(spark: SparkSession, out: str) -> DataFrame:
    """page, hits: each page's latest total."""
    rows = read_batches(spark, table_path(out, TOTALS), TOTALS_SCHEMA)
    return rows.groupBy("page").agg(F.max_by("hits", EPOCH).alias("hits"))


def read_leaders(spark: SparkSession, out: str) -> DataFrame:
    """batch_id, rank, page, hits: the all-time leaders that :func:`page_totals_job` wrote after each micro-batch."""
    return read_batches(spark, table_path(out, LEADERS), LEADERS_SCHEMA).select("batch_id", "rank", "page", "hits")


# ------------------------------------------------------------------ broker topics


def records_job(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver every record unchanged into a batch-tagged table."""

    def process(batch: DataFrame, epoch: int) -> None:
        write_batch(batch, table_path(out, RECORDS), epoch)

    return start_query(records, process, checkpoint, trigger or {"availableNow": True})


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """Delivered records; a record re-delivered by a replayed micro-batch appears once."""
    rows = read_batches(spark, table_path(out, RECORDS), RECORDS_SCHEMA)
    return rows.drop(EPOCH).dropDuplicates(["topic", "partition", "offset"])


LIVE_TOP = "live_top_pages"
LIVE_TOP_SCHEMA = "rank int, page string, hits bigint, batch_id bigint"


def live_top_pages_job(
    records: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 2,
    interval: str = "2 seconds",
    on_malformed: str = "fail",
) -> StreamingQuery:
    """Top k pages of each processing-time micro-batch of an access topic.

    The micro-batch id is the batch; nothing is carried between batches.
    Each micro-batch's ranking replaces its own partition on replay.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        lines = record_ops.record_lines(batch, on_malformed=on_malformed).select("value")
        hits = page_ops.page_hits(page_ops.extract_pages(lines, on_malformed=on_malformed))
        write_batch(page_ops.top_pages(hits, k), table_path(out, LIVE_TOP), epoch, batch_col="batch_id")

    return start_query(records, process, checkpoint, {"processingTime": interval})


def read_live_top_pages(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, table_path(out, LIVE_TOP), LIVE_TOP_SCHEMA)
    return rows.select("batch_id", "rank", "page", "hits")


def console_preview_job(
    stream: DataFrame,
    checkpoint: str,
    num_rows: int = 10,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch to standard output.

    For watching a job by eye; results meant to be kept belong in the
    batch-tagged tables the other jobs write.
    """
    return (
        stream.writeStream.format("console")
        .option("numRows", str(num_rows))
        .option("truncate", "false")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
