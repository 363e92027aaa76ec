"""Reports over stored broker records and consumer-group commit history.

The jobs that consume topics live (see :mod:`pagepulse.streaming.jobs`)
bucket records into micro-batches by their broker timestamp; the functions
here answer the same questions over the retained topic as one bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import actions as action_ops
from pagepulse.operators import pages as page_ops
from pagepulse.operators import records as ops
from pagepulse.operators import windows as window_ops
from pagepulse.operators.windows import TEN_SECONDS_BY_FIVE
from pagepulse.sources.tables import read_table
from pagepulse.storage import write_and_reread

ACCESS_TOPIC = "web-access"
ACTION_TOPIC = "user-actions"
RUNNING_GROUP = "running-top-pages"


def _records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "log_records")
    return df if topic is None else df.where(F.col("topic") == topic)


def topic_pages(records: DataFrame, interval_ms: int) -> DataFrame:
    """batch_id, page for every valid access record; NULL values and bad lines dropped."""
    lines = ops.record_lines(records, on_malformed="drop")
    stamped = lines.select(ops.record_batch_id(F.col("timestamp"), interval_ms).alias("batch_id"), "value")
    return page_ops.extract_pages(stamped, on_malformed="drop")


def decode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, partition, offset, value: every record's value as UTF-8 text."""
    from pagepulse.sources.kafka import decode_values as decode

    return decode(_records(spark, data_dir))


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, topic, partition, from_offset, until_offset, records per 2-second batch."""
    return ops.offset_ranges(_records(spark, data_dir), 2000)


OFFSET_RANGES_SQL = (
    'WITH r AS (SELECT topic, "partition", "offset", max(epoch_us(timestamp) // 1000) OVER (PARTITION BY topic, '
    '"partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM log_records)\n'
    'SELECT floor(m / 2000)::BIGINT AS batch_id, topic, "partition", min("offset") AS from_offset, '
    'max("offset") + 1 AS until_offset, count(*) AS records FROM r GROUP BY ALL'
)


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, partition, offset, value, reason of every record its topic's parser rejects, kept as a table."""
    rejected = ops.quarantine_records(_records(spark, data_dir), ACCESS_TOPIC, ACTION_TOPIC)
    return write_and_reread(rejected, "quarantined-records")


def latest_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """group_id, topic, partition, committed_offset, commit_ts of each group's latest commit."""
    return ops.latest_group_offsets(read_table(spark, data_dir, "group_offsets"))


LATEST_GROUP_OFFSETS_SQL = (
    'SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_ts, committed_offset)) AS '
    'committed_offset, max(commit_ts) AS commit_ts FROM group_offsets GROUP BY ALL'
)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """group_id, topic, partition, position, end_offset, lag for every group and partition."""
    return ops.consumer_lag(read_table(spark, data_dir, "group_offsets"), _records(spark, data_dir))


CONSUMER_LAG_SQL = (
    f"WITH latest AS ({LATEST_GROUP_OFFSETS_SQL}),\n"
    "gt AS (SELECT DISTINCT group_id, topic FROM group_offsets),\n"
    'parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM log_records GROUP BY ALL),\n'
    'p AS (SELECT gt.group_id, parts.topic, parts."partition", l.committed_offset AS position, parts.end_offset '
    'FROM gt JOIN parts USING (topic) LEFT JOIN latest l ON l.group_id = gt.group_id AND l.topic = parts.topic '
    'AND l."partition" = parts."partition")\n'
    'SELECT p.group_id, p.topic, p."partition", p.position, p.end_offset, '
    '(SELECT count(*) FROM log_records r WHERE r.topic = p.topic AND r."partition" = p."partition" '
    'AND (p.position IS NULL OR r."offset" >= p.position)) AS lag FROM p'
)


def resume_from_group_offsets(spark: SparkSession, data_dir: str, group_id: str = RUNNING_GROUP) -> DataFrame:
    """topic, partition, offset, value of the records ``group_id`` reads on restart."""
    return ops.resume_from_group_offsets(
        read_table(spark, data_dir, "group_offsets"), _records(spark, data_dir), group_id
    )


def commit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic, partition, committed_offset a consumer of the access topic commits
    once it has processed every retained record."""
    ranges = ops.offset_ranges(_records(spark, data_dir, ACCESS_TOPIC), 2000)
    return ops.committed_positions(ranges)


def kafka_page_hits_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, page, hits per 2-second batch of the access topic."""
    return page_ops.page_hits_per_batch(topic_pages(_records(spark, data_dir, ACCESS_TOPIC), 2000))


def kafka_top_pages_per_batch(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """batch_id, rank, page, hits: each 2-second batch's top k pages."""
    return page_ops.top_pages_per_batch(kafka_page_hits_per_batch(spark, data_dir), k)


def kafka_resumable_top10_per_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """batch_id, rank, page, hits: each 3-second batch's top k pages."""
    per_batch = page_ops.page_hits_per_batch(topic_pages(_records(spark, data_dir, ACCESS_TOPIC), 3000))
    return page_ops.top_pages_per_batch(per_batch, k)


def kafka_running_top_pages(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """batch_id, rank, page, hits: all-time top k after every 2-second batch of the topic."""
    records = _records(spark, data_dir, ACCESS_TOPIC)
    bounds = records.agg(
        F.min(ops.record_batch_id(F.col("timestamp"), 2000)).alias("lo"),
        F.max(ops.record_batch_id(F.col("timestamp"), 2000)).alias("hi"),
    ).first()
    per_batch = page_ops.page_hits_per_batch(topic_pages(records, 2000))
    if bounds is None or bounds["lo"] is None:
        return page_ops.top_pages_per_batch(per_batch, k).limit(0)
    return page_ops.running_top_pages(spark, per_batch, bounds["lo"], bounds["hi"], k)


def kafka_top_pages_backfill(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """rank, page, hits: top k pages over the whole retained access topic."""
    pages = topic_pages(_records(spark, data_dir, ACCESS_TOPIC), 2000)
    return page_ops.top_pages(page_ops.page_hits(pages), k)


def topic_registration_windows(
    spark: SparkSession, data_dir: str, typed: bool, from_first_match: bool = False
) -> DataFrame:
    """window_start, window_end, n of registrations per 10 s/5 s window of record time."""
    records = _records(spark, data_dir, ACTION_TOPIC)
    lo, hi = window_ops.time_span_micros(records, F.col("timestamp"))
    empty = spark.createDataFrame([], "window_start timestamp, window_end timestamp, n bigint")
    if lo is None:
        return empty
    # the record time; the parsed action carries its own field named timestamp
    lines = ops.record_lines(records, on_malformed="drop").select("value", F.col("timestamp").alias("record_ts"))
    if typed:
        matches = action_ops.filter_behavior(action_ops.parse_actions(lines, on_malformed="drop"), "register")
    else:
        matches = action_ops.filter_field(lines, 6, "register", on_malformed="drop")
    w = TEN_SECONDS_BY_FIVE
    if from_first_match:
        first = window_ops.first_window_index_with(matches, F.col("record_ts"), w)
        if first is None:
            return empty
        lo = first * w.slide_us + w.length_us - 1
    return window_ops.zero_filled_window_counts(spark, matches, F.col("record_ts"), w, lo, hi)


def kafka_registration_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_registration_windows(spark, data_dir, typed=True)


def kafka_registration_windows_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_registration_windows(spark, data_dir, typed=False)


def kafka_registration_windows_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_registration_windows(spark, data_dir, typed=False, from_first_match=True)


def live_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, the records that a live job never consumed and those that it consumed repeatedly."""
    ranges = read_table(spark, data_dir, "consumed_ranges").withColumn("partition", F.col("partition").cast("int"))
    return ops.delivery_audit(_records(spark, data_dir), ranges)


LIVE_DELIVERY_AUDIT_SQL = """
WITH taken AS (
  SELECT r.topic, r."partition", r."offset", count(DISTINCT c.batch_id) AS batches
  FROM log_records r LEFT JOIN consumed_ranges c
    ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.from_offset AND r."offset" < c.until_offset
  GROUP BY ALL
)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (batches = 0) AS missed,
       count(*) FILTER (batches > 1) AS repeated, sum(batches)::BIGINT AS deliveries
FROM taken GROUP BY ALL"""
