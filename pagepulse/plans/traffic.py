"""Reports on the site's traffic from the stored access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import traffic as ops
from pagepulse.sources.tables import read_table


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors, bytes and distinct hosts of every hour, and the lines that could not be read."""
    return ops.hourly_traffic(read_table(spark, data_dir, "access_log"))


HOURLY_TRAFFIC_SQL = r"""WITH responses AS (
  SELECT value, epoch_us(arrival_ts) // 3600000000 AS hour,
         string_split(regexp_replace(regexp_extract(value, '(?s)^[^"]*"[^"]*"(.*)$', 1), '\r$', ''), ' ') AS parts
  FROM access_log
),
tokens AS (SELECT *, list_filter(parts, lambda x: x <> '') AS tok FROM responses),
fields AS (
  SELECT hour, string_split(value, ' ')[1] AS host,
         CASE WHEN regexp_matches(tok[1], '^[1-5][0-9][0-9]$') THEN tok[1]::INT END AS status,
         CASE WHEN regexp_matches(tok[2], '^[0-9]{1,15}$') THEN tok[2]::BIGINT ELSE 0 END AS sent
  FROM tokens
)
SELECT make_timestamp(hour * 3600000000) AS hour_start, count(status) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors, count(*) FILTER (status >= 500) AS server_errors,
       coalesce(sum(sent) FILTER (status IS NOT NULL), 0)::BIGINT AS bytes,
       count(DISTINCT host) FILTER (status IS NOT NULL) AS hosts, count(*) FILTER (status IS NULL) AS unreadable
FROM fields GROUP BY hour"""
