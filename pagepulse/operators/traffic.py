"""Health of the site from the responses in its access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.access import bytes_of_line, host_of_line, status_of_line
from pagepulse.functions.timebuckets import MICROS_PER_SECOND, epoch_micros, floor_div

HOUR_S = 3600


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """hour_start, requests, client_errors, server_errors, bytes, hosts, unreadable per hour of arrival.

    ``lines`` carries ``value`` and ``arrival_ts``.  Lines without a response
    status, NULL ones too, are unreadable and count nowhere else.  Counts are
    formed per host first, so neither a busy hour nor a busy host meets in one
    task, and distinct hosts are exact.
    """
    status = F.col("status")
    read = lines.select(
        floor_div(epoch_micros(F.col("arrival_ts")), HOUR_S * MICROS_PER_SECOND).alias("hour"),
        status_of_line(F.col("value")).alias("status"),
        bytes_of_line(F.col("value")).alias("sent"),
        host_of_line(F.col("value")).alias("client"),
    )
    per_host = read.groupBy("hour", F.when(status.isNotNull(), F.col("client")).alias("host")).agg(
        F.count("status").alias("requests"),
        F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(status >= 500, 1)).alias("server_errors"),
        F.coalesce(F.sum(F.when(status.isNotNull(), F.col("sent"))), F.lit(0)).alias("bytes"),
        F.count(F.when(status.isNull(), 1)).alias("unreadable"),
    )
    counts = per_host.groupBy("hour").agg(
        *(F.sum(c).alias(c) for c in ("requests", "client_errors", "server_errors", "bytes")),
        F.count("host").alias("hosts"),
        F.sum("unreadable").alias("unreadable"),
    )
    start = F.timestamp_micros(F.col("hour") * F.lit(HOUR_S * MICROS_PER_SECOND))
    return counts.select(start.alias("hour_start"), *counts.columns[1:])
