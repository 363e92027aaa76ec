"""Page reports per batch from a stream: counts, running totals and leaders for every batch.

A micro-batch may hold many batches (landing batches, or intervals of record
time), and a batch may be split over micro-batches.  Its newest batches stay
open: their counts are carried on, and every micro-batch writes the complete
rows of all batches that it touched.  Nothing is summed or counted again when
results are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.access import access_reject_reason
from pagepulse.functions.records import decode_utf8
from pagepulse.operators import pages as page_ops
from pagepulse.operators import records as record_ops
from pagepulse.storage import materialize
from pagepulse.streaming.carried import CarriedRows
from pagepulse.streaming.commits import Committer
from pagepulse.streaming.jobs import RECORDS, start_query, table_path, write_consumed_files
from pagepulse.streaming.sinks import EPOCH, persisted, read_batches, write_batch, write_results

COUNTS = "batch_page_counts"
INTERVAL_COUNTS = "interval_page_counts"
TOP_PAGES = "batch_top_pages"
CHANGES = "running_totals"
LEADERS = "running_leaders"
RANGES = "offset_ranges"
REJECTED = "rejected"

COUNT_ROWS = "batch_id bigint, page string, hits bigint"
LEADER_ROWS = "batch_id bigint, rank int, page string, hits bigint"
RANGE_ROWS = "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint, records bigint"
REPORTS = (COUNTS, CHANGES, LEADERS)
RUNNING = {CHANGES, LEADERS}


class PageReports:
    """Writes the page reports of one job's micro-batches under ``out``.

    ``open_batches`` is how many batches before the newest one may still get
    rows; rows of older batches count in the oldest open one, so totals stay
    complete.  ``totals`` (page, hits) are hits from before the stream.  With
    ``every_batch`` the leaders are also reported for batches without rows.
    ``COUNTS`` has one partition per batch; the other tables, such as
    ``INTERVAL_COUNTS`` with the same rows, have one per micro-batch, because
    batches of seconds would leave too many folders.
    """

    def __init__(
        self,
        out: str,
        checkpoint: str,
        reports: tuple[str, ...] = REPORTS,
        k: int = 2,
        open_batches: int = 0,
        every_batch: bool = False,
        totals: DataFrame | None = None,
    ):
        self.out, self.reports, self.k = out, reports, k
        self.open_batches, self.every_batch = open_batches, every_batch
        carried = f"{checkpoint.rstrip('/')}/carried"
        # A row without a page stands for the batch itself, which may hold no valid line.
        self.open_counts = CarriedRows(f"{carried}/open_counts", COUNT_ROWS, n_keys=2, snapshot_every=1)
        self.totals = CarriedRows(f"{carried}/page_totals", "page string, hits bigint", first=totals)

    def write(self, lines: DataFrame, pages: DataFrame, epoch: int) -> None:
        """Report on a micro-batch: ``lines`` has the ``batch_id`` of every line, ``pages`` also the valid pages."""
        spark = lines.sparkSession
        earlier = self.open_counts.before(spark, epoch)
        oldest = earlier.agg(F.min("batch_id")).first()[0]
        batches = lines.select("batch_id", F.lit(None).cast("string").alias("page"), F.lit(0).cast("bigint").alias("hits"))
        new = page_ops.page_hits_per_batch(pages).union(batches.distinct())
        if oldest is not None:
            new = new.withColumn("batch_id", F.greatest("batch_id", F.lit(oldest)))
        touched = materialize(earlier.union(new).groupBy("batch_id", "page").agg(F.sum("hits").alias("hits")))
        first, last = touched.agg(F.min("batch_id"), F.max("batch_id")).first()
        if last is not None:
            self._report(spark, touched, first, last, epoch)
        closed = F.col("batch_id") < F.lit((last or 0) - self.open_batches)
        if RUNNING & set(self.reports):
            hits = touched.where(closed & F.col("page").isNotNull()).groupBy("page").agg(F.sum("hits").alias("hits"))
            self.totals.write(self._added(spark, hits, epoch), epoch)
        self.open_counts.write(touched.where(~closed), epoch)

    def _added(self, spark: SparkSession, hits: DataFrame, epoch: int) -> DataFrame:
        """``page, hits`` with the hits from before this micro-batch added."""
        known = self.totals.before(spark, epoch).withColumnRenamed("hits", "known")
        return hits.join(known, "page", "left").select(
            "page", (F.col("hits") + F.coalesce("known", F.lit(0))).cast("bigint").alias("hits")
        )

    def _report(self, spark: SparkSession, touched: DataFrame, first: int, last: int, epoch: int) -> None:
        counts = touched.where(F.col("page").isNotNull())
        if COUNTS in self.reports:
            write_results(counts, table_path(self.out, COUNTS))
        if INTERVAL_COUNTS in self.reports:
            write_batch(counts, table_path(self.out, INTERVAL_COUNTS), epoch)
        if TOP_PAGES in self.reports:
            write_batch(page_ops.top_pages_per_batch(counts, self.k), table_path(self.out, TOP_PAGES), epoch)
        if not RUNNING & set(self.reports):
            return
        # Hits from before come in as a batch of their own, ahead of all others.
        known = self.totals.before(spark, epoch)
        before = F.lit(first - 1).cast("bigint").alias("batch_id")
        pages = counts.select("page").distinct()
        changes = page_ops.page_change_events(known.join(pages, "page", "left_semi").select(before, "page", "hits").union(counts))
        if CHANGES in self.reports:
            rows = changes.where(F.col("batch_id") >= first).select("batch_id", "page", F.col("total").alias("hits"))
            write_batch(rows, table_path(self.out, CHANGES), epoch)
        if LEADERS in self.reports:
            # Totals only grow, so later leaders are among the earlier ones and the pages that change.
            leaders = page_ops.top_pages(known.join(pages, "page", "left_anti"), self.k)
            still = leaders.select("page", before, F.col("hits").alias("total"), F.lit(None).cast("bigint").alias("next_batch"))
            best = page_ops.top_pages_over_changes(spark, changes.union(still), first - 1, last, self.k)
            best = best.where(F.col("batch_id") >= first)
            if not self.every_batch:
                best = best.join(touched.select("batch_id").distinct(), "batch_id", "left_semi")
            write_batch(best, table_path(self.out, LEADERS), epoch)



class ConsumedRanges:
    """Writes which offsets of each topic partition every batch of ``interval_ms`` consumed.

    A partition is read in offset order, so a record belongs to the batch of
    the greatest timestamp up to it.  The newest range of each partition is
    carried on and grows with the next micro-batch.
    """

    STATE = (
        "topic string, partition int, reached timestamp, batch_id bigint, from_offset bigint, until_offset bigint, "
        "records bigint"
    )

    def __init__(self, out: str, checkpoint: str, interval_ms: int):
        self.out, self.interval_ms = out, interval_ms
        self.newest = CarriedRows(f"{checkpoint.rstrip('/')}/carried/ranges", self.STATE, n_keys=2, snapshot_every=1)

    def write(self, records: DataFrame, epoch: int) -> DataFrame:
        """The position that each topic partition has reached: ``topic, partition, until_offset``."""
        key = record_ops.PARTITION_KEY
        earlier = materialize(self.newest.before(records.sparkSession, epoch))
        # One row for each topic partition.
        reached = F.broadcast(earlier.select(*key, "reached"))
        stamped = records.select(*key, "offset", "timestamp").join(reached, key, "left")
        stamped = stamped.withColumn("timestamp", F.greatest("timestamp", "reached"))
        names = ["batch_id", *key, "from_offset", "until_offset", "records"]
        found = record_ops.offset_ranges(stamped, self.interval_ms).select(*names).union(earlier.select(*names))
        ranges = materialize(
            found.groupBy("batch_id", *key).agg(
                F.min("from_offset").alias("from_offset"),
                F.max("until_offset").alias("until_offset"),
                F.sum("records").alias("records"),
            )
        )
        write_batch(ranges, table_path(self.out, RANGES), epoch)
        last = ranges.groupBy(*key).agg(F.max(F.struct("batch_id", "from_offset", "until_offset", "records")).alias("last"))
        times = stamped.select(*key, F.col("timestamp").alias("reached")).union(earlier.select(*key, "reached"))
        newest = last.join(times.groupBy(*key).agg(F.max("reached").alias("reached")), key)
        self.newest.write(newest.select(*key, "reached", "last.*"), epoch)
        return ranges.groupBy(*key).agg(F.max("until_offset").alias("until_offset"))


def landing_pages_job(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    reports: tuple[str, ...] = REPORTS,
    k: int = 2,
    kind: str = "access",
    trigger: dict | None = None,
    on_malformed: str = "fail",
) -> StreamingQuery:
    """Page reports for every landing batch, then the files that it consumed, with their numbers of lines.

    ``lines`` is :func:`pagepulse.sources.stream_lines` over access logs that
    land in ascending order of ``batch_id``; a batch may be split over
    micro-batches.  Malformed lines fail the job, or go to their own table
    with ``on_malformed='drop'``.
    """
    writer = PageReports(out, checkpoint, reports, k)

    def process(batch: DataFrame, epoch: int) -> None:
        with persisted(batch):
            writer.write(batch, page_ops.extract_pages(batch.select("value", "batch_id"), on_malformed), epoch)
            if on_malformed == "drop":
                reason = access_reject_reason(F.col("value")).alias("reason")
                rejected = batch.select("batch_id", "source_file", "value", reason).where(F.col("reason").isNotNull())
                write_batch(rejected.hint("rebalance"), table_path(out, REJECTED), epoch)
            write_consumed_files(batch, out, kind, epoch)

    return start_query(lines, process, checkpoint, trigger or {"availableNow": True})


def topic_pages_job(
    records: DataFrame,
    out: str,
    checkpoint: str,
    interval_ms: int,
    reports: tuple[str, ...] = (CHANGES, LEADERS),
    k: int = 2,
    open_batches: int = 2,
    group_id: str | None = None,
    committer: Committer | None = None,
    totals: DataFrame | None = None,
    trigger: dict | None = None,
    on_malformed: str = "fail",
) -> StreamingQuery:
    """Page reports for every batch of ``interval_ms`` of record time, then offset ranges, then commits.

    ``records`` is an access topic with the Kafka source schema.  Record times
    may lag behind those of earlier records by ``open_batches`` intervals.
    ``totals`` (page, hits) are hits that the group counted before the stream
    begins.  Commits never run ahead of written results.  Malformed records
    fail the job, or go to their own table with ``on_malformed='drop'``.
    """
    writer = PageReports(out, checkpoint, reports, k, open_batches, every_batch=True, totals=totals)
    ranges = ConsumedRanges(out, checkpoint, interval_ms)
    batch_of = record_ops.record_batch_id(F.col("timestamp"), interval_ms).alias("batch_id")

    def process(batch: DataFrame, epoch: int) -> None:
        with persisted(batch):
            lines = record_ops.record_lines(batch, on_malformed=on_malformed).select(batch_of, "value")
            writer.write(batch.select(batch_of), page_ops.extract_pages(lines, on_malformed), epoch)
            if on_malformed == "drop":
                value = decode_utf8(F.col("value"))
                reason = F.when(F.col("value").isNull(), "null_value").otherwise(access_reject_reason(value))
                rejected = batch.select("topic", "partition", "offset", value.alias("value"), reason.alias("reason"))
                write_batch(rejected.where("reason is not null").hint("rebalance"), table_path(out, REJECTED), epoch)
            positions = ranges.write(batch, epoch)
            if committer is not None and group_id is not None:
                committer.commit(group_id, positions, epoch)

    return start_query(records, process, checkpoint, trigger or {"availableNow": True})


def records_with_ranges_job(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, interval_ms: int = 2000
) -> StreamingQuery:
    """Deliver every record unchanged, then write the offset ranges of each batch of ``interval_ms``."""
    ranges = ConsumedRanges(out, checkpoint, interval_ms)

    def process(batch: DataFrame, epoch: int) -> None:
        with persisted(batch):
            write_batch(batch, table_path(out, RECORDS), epoch)
            ranges.write(batch, epoch)

    return start_query(records, process, checkpoint, trigger or {"availableNow": True})


def _newest_rows(spark: SparkSession, path: str, schema: str, *key: str) -> DataFrame:
    """The rows that the last micro-batch to write a key left for it."""
    rows = read_batches(spark, path, f"{schema}, {EPOCH} bigint")
    newest = rows.groupBy(*key).agg(F.max(EPOCH).alias(EPOCH))
    return rows.join(newest, [*key, EPOCH], "left_semi").drop(EPOCH)


def read_batch_counts(spark: SparkSession, out: str) -> DataFrame:
    """batch_id, page, hits: each batch's own counts."""
    return read_batches(spark, table_path(out, COUNTS), "page string, hits bigint, batch_id bigint").select(
        "batch_id", "page", "hits"
    )


def read_interval_counts(spark: SparkSession, out: str) -> DataFrame:
    """batch_id, page, hits: each batch's own counts, of a job with many short batches."""
    return _newest_rows(spark, table_path(out, INTERVAL_COUNTS), COUNT_ROWS, "batch_id")


def read_batch_leaders(spark: SparkSession, out: str) -> DataFrame:
    """batch_id, rank, page, hits: the most visited pages within each batch."""
    return _newest_rows(spark, table_path(out, TOP_PAGES), LEADER_ROWS, "batch_id")


def read_running_totals(spark: SparkSession, out: str) -> DataFrame:
    """batch_id, page, hits: a page's total at every batch in which it has hits."""
    return _newest_rows(spark, table_path(out, CHANGES), COUNT_ROWS, "batch_id")


def read_running_leaders(spark: SparkSession, out: str) -> DataFrame:
    """batch_id, rank, page, hits: the all-time leaders after every batch."""
    return _newest_rows(spark, table_path(out, LEADERS), LEADER_ROWS, "batch_id")


def read_ranges(spark: SparkSession, out: str) -> DataFrame:
    """batch_id, topic, partition, from_offset, until_offset, records: what each batch consumed."""
    return _newest_rows(spark, table_path(out, RANGES), RANGE_ROWS, "batch_id", *record_ops.PARTITION_KEY)
