"""Data-quality views: rejected lines with their reason and per-batch ingest summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.access import access_reject_reason
from pagepulse.functions.actions import action_reject_reason, action_tokens


def quarantine_access_lines(lines: DataFrame) -> DataFrame:
    """value, batch_id, source_file, reason of every access line without a page."""
    reason = access_reject_reason(F.col("value"))
    return lines.select("value", "batch_id", "source_file", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine_action_lines(lines: DataFrame) -> DataFrame:
    """value, batch_id, source_file, reason of every action line that can not be typed."""
    reason = action_reject_reason(action_tokens(F.col("value")))
    return lines.select("value", "batch_id", "source_file", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def ingest_batch_summary(access_lines: DataFrame, action_lines: DataFrame) -> DataFrame:
    """batch_id, kind, files, lines, malformed, first_arrival, last_arrival.

    The distinct-file count is computed from a (batch, kind, file) partial
    aggregate, so a batch with one huge file is still pre-aggregated.
    """
    tagged = access_lines.select(
        "batch_id", "source_file", "arrival_ts",
        F.lit("access").alias("kind"),
        access_reject_reason(F.col("value")).isNotNull().alias("bad"),
    ).unionByName(
        action_lines.select(
            "batch_id", "source_file", "arrival_ts",
            F.lit("actions").alias("kind"),
            action_reject_reason(action_tokens(F.col("value"))).isNotNull().alias("bad"),
        )
    )
    per_file = tagged.groupBy("batch_id", "kind", "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("bad"), F.lit(1))).alias("malformed"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return per_file.groupBy("batch_id", "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("malformed").cast("bigint").alias("malformed"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
