"""Quarantine tables and ingest summaries over the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import quality as ops
from pagepulse.plans.sql import ACCESS_PAGES_CTE, ACTION_TOKENS_CTE
from pagepulse.sources.tables import read_table
from pagepulse.storage import write_and_reread


def quarantine_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """value, batch_id, source_file, reason of every access line that yields no page, kept as a table of their own."""
    rejected = ops.quarantine_access_lines(read_table(spark, data_dir, "access_log"))
    return write_and_reread(rejected, "quarantined-access-lines")


QUARANTINE_ACCESS_LINES_SQL = (
    "SELECT value, batch_id, source_file, CASE WHEN NOT regexp_matches(value, '(?s)^[^\"]*\".*\"') THEN 'quotes' "
    "ELSE 'request' END AS reason FROM access_log WHERE NOT regexp_matches(value, '(?s)^[^\"]*\".*\"') "
    "OR NOT regexp_matches(regexp_extract(value, '(?s)^[^\"]*\"(.*)\"', 1), '(?s)^[^ ]* .* ')"
)


def quarantine_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """value, batch_id, source_file, reason of every action line that can not be typed, kept as a table of their own."""
    rejected = ops.quarantine_action_lines(read_table(spark, data_dir, "action_log"))
    return write_and_reread(rejected, "quarantined-action-lines")


QUARANTINE_ACTION_LINES_SQL = (
    f"WITH {ACTION_TOKENS_CTE}\n"
    "SELECT value, batch_id, source_file, CASE WHEN len(tok) < 6 THEN 'tokens' ELSE 'timestamp' END AS reason "
    "FROM action_tokens WHERE len(tok) < 6 OR NOT regexp_matches(tok[2], '^[+-]?[0-9]+$') "
    "OR TRY_CAST(tok[2] AS BIGINT) IS NULL"
)


def ingest_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, kind, files, lines, malformed, first_arrival, last_arrival."""
    return ops.ingest_batch_summary(read_table(spark, data_dir, "access_log"), read_table(spark, data_dir, "action_log"))


INGEST_BATCH_SUMMARY_SQL = (
    f"WITH {ACTION_TOKENS_CTE}, {ACCESS_PAGES_CTE},\n"
    "a AS (SELECT batch_id, 'access' AS kind, count(DISTINCT source_file) AS files, count(*) AS lines, "
    "min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival FROM access_log GROUP BY batch_id),\n"
    "b AS (SELECT batch_id, 'actions' AS kind, count(DISTINCT source_file) AS files, count(*) AS lines, "
    "min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival FROM action_log GROUP BY batch_id),\n"
    "ga AS (SELECT batch_id, count(*) AS good FROM access_pages GROUP BY batch_id),\n"
    "gb AS (SELECT batch_id, count(*) AS good FROM typed_actions GROUP BY batch_id)\n"
    "SELECT a.batch_id, a.kind, a.files, a.lines, a.lines - coalesce(ga.good, 0) AS malformed, a.first_arrival, "
    "a.last_arrival FROM a LEFT JOIN ga USING (batch_id)\n"
    "UNION ALL SELECT b.batch_id, b.kind, b.files, b.lines, b.lines - coalesce(gb.good, 0), b.first_arrival, "
    "b.last_arrival FROM b LEFT JOIN gb USING (batch_id)"
)
