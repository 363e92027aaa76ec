"""Ready-made live jobs: a source, a streaming job and its trigger in one call.

Each launcher starts a Structured Streaming query and returns it.  Paths,
topics, ranking size, window length and slide, and the trigger interval are
settings; every query keeps its own checkpoint, so stopping and starting it
again resumes where it ended.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators import records as record_ops
from pagepulse.operators.windows import Sliding
from pagepulse.sources.files import stream_lines
from pagepulse.sources.kafka import kafka_stream, starting_offsets_json
from pagepulse.streaming import jobs, running
from pagepulse.streaming import windows as window_jobs
from pagepulse.streaming.commits import Committer

# Records and files that one micro-batch takes at most, so that a long backlog is worked off in steps.
MAX_OFFSETS = 50_000_000
MAX_FILES = 10_000


def group_start(commits: DataFrame, group_id: str, partitions: Mapping[str, int]) -> str:
    """``starting_offsets`` at a group's last commits; partitions without one start at the earliest record.

    ``partitions`` names the number of partitions of each topic, because the
    source wants a position for every one of them.
    """
    own = commits.where((F.col("group_id") == group_id) & F.col("topic").isin(*partitions))
    positions: dict[str, dict[int, int | None]] = {t: dict.fromkeys(range(n)) for t, n in partitions.items()}
    for row in record_ops.latest_group_offsets(own).collect():  # one row per topic partition
        positions[row["topic"]][row["partition"]] = row["committed_offset"]
    return starting_offsets_json(positions)


def top_pages_per_batch_from_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    out: str,
    checkpoint: str,
    interval_s: int = 2,
    on_malformed: str = "fail",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = MAX_OFFSETS,
) -> StreamingQuery:
    """The most visited pages of every batch of an access topic; read them with ``running.read_batch_leaders``."""
    records = kafka_stream(spark, bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger)
    return running.topic_pages_job(
        records,
        out,
        checkpoint,
        interval_s * 1000,
        reports=(running.TOP_PAGES,),
        trigger={"processingTime": f"{interval_s} seconds"},
        on_malformed=on_malformed,
    )


def running_top_pages_from_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    out: str,
    checkpoint: str,
    group_id: str,
    committer: Committer,
    interval_s: int = 2,
    on_malformed: str = "fail",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = MAX_OFFSETS,
) -> StreamingQuery:
    """The all-time leaders of an access topic after every batch, then offset ranges, then group commits; read them
    with ``running.read_running_leaders`` and ``running.read_ranges``."""
    records = kafka_stream(spark, bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger)
    return running.topic_pages_job(
        records,
        out,
        checkpoint,
        interval_s * 1000,
        reports=(running.LEADERS,),
        group_id=group_id,
        committer=committer,
        trigger={"processingTime": f"{interval_s} seconds"},
        on_malformed=on_malformed,
    )


def running_leaders_from_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    out: str,
    checkpoint: str,
    k: int = 2,
    interval_s: int = 2,
    on_malformed: str = "fail",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = MAX_OFFSETS,
) -> StreamingQuery:
    """The all-time top k of an access topic after every micro-batch, from totals kept in the query's state;
    read it with ``jobs.read_leaders``."""
    records = kafka_stream(spark, bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger)
    lines = record_ops.record_lines(records, on_malformed=on_malformed)
    return jobs.page_totals_job(lines, out, checkpoint, {"processingTime": f"{interval_s} seconds"}, on_malformed, k)


def live_top_pages_from_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    out: str,
    checkpoint: str,
    k: int = 2,
    interval_s: int = 2,
    on_malformed: str = "fail",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = MAX_OFFSETS,
) -> StreamingQuery:
    """Top k pages of every processing-time micro-batch of an access topic."""
    records = kafka_stream(spark, bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger)
    return jobs.live_top_pages_job(records, out, checkpoint, k, f"{interval_s} seconds", on_malformed)


def registration_count_from_landing(
    spark: SparkSession,
    landing_root: str,
    out: str,
    checkpoint: str,
    window: Sliding,
    typed: bool = True,
    interval_s: int = 5,
    heartbeat: bool = True,
    on_malformed: str = "fail",
    max_files_per_trigger: int = MAX_FILES,
) -> StreamingQuery:
    """Live registration count per window of wall-clock arrival from a landing folder.

    With ``heartbeat`` windows are written once they are over, idle ones with
    zero; without it every micro-batch writes the windows that it changed.
    Read either with ``streaming.windows.read_windows``.
    """
    lines = stream_lines(spark, landing_root, max_files_per_trigger=max_files_per_trigger)
    if heartbeat:
        return window_jobs.live_windows_job(
            spark,
            lines,
            out,
            checkpoint,
            window,
            typed,
            trigger={"processingTime": f"{interval_s} seconds"},
            on_malformed=on_malformed,
        )
    stamped = lines.withColumn("arrival_ts", F.current_timestamp())
    return window_jobs.registration_windows_job(
        stamped, out, checkpoint, window, "arrival_ts", typed, on_malformed, {"processingTime": f"{interval_s} seconds"}
    )


def registration_count_from_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    out: str,
    checkpoint: str,
    window: Sliding,
    typed: bool = True,
    interval_s: int = 5,
    on_malformed: str = "fail",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = MAX_OFFSETS,
    from_first_match: bool = False,
) -> StreamingQuery:
    """Registration count per window of record time from a user-action topic.

    Every micro-batch writes the windows that it changed; read them with
    ``streaming.windows.read_windows``.  With ``from_first_match`` there are
    none until the first registration.
    """
    records = kafka_stream(spark, bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger)
    lines = record_ops.record_lines(records, on_malformed=on_malformed).select(
        "value", F.col("timestamp").alias("record_ts")
    )
    return window_jobs.registration_windows_job(
        lines,
        out,
        checkpoint,
        window,
        "record_ts",
        typed,
        on_malformed,
        {"processingTime": f"{interval_s} seconds"},
        from_first_match,
    )
