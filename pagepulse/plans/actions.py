"""Reports over the stored user-action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import actions as ops
from pagepulse.plans.sql import ACTION_TOKENS_CTE
from pagepulse.sources.tables import read_table

ACTION_COLUMNS = ["date", "timestamp", "userid", "pageid", "plate", "behavior", "arrival_ts", "batch_id"]


def typed_actions(spark: SparkSession, data_dir: str, on_malformed: str = "drop") -> DataFrame:
    lines = read_table(spark, data_dir, "action_log").select("value", "arrival_ts", "batch_id")
    return ops.parse_actions(lines, on_malformed=on_malformed)


def parse_actions(spark: SparkSession, data_dir: str, on_malformed: str = "drop") -> DataFrame:
    """The six typed fields of every valid action line, with arrival_ts and batch_id."""
    return typed_actions(spark, data_dir, on_malformed).select(*ACTION_COLUMNS)


PARSE_ACTIONS_SQL = (
    f"WITH {ACTION_TOKENS_CTE}\n"
    "SELECT date, ts_ms AS timestamp, userid, pageid, plate, behavior, arrival_ts, batch_id FROM typed_actions"
)


def filter_behavior(spark: SparkSession, data_dir: str, value: str = "register") -> DataFrame:
    """Typed actions whose behavior is exactly ``value``."""
    return ops.filter_behavior(parse_actions(spark, data_dir), value)


FILTER_BEHAVIOR_SQL = PARSE_ACTIONS_SQL + " WHERE behavior = 'register'"


def filter_field(
    spark: SparkSession, data_dir: str, n: int = 6, value: str = "register", on_malformed: str = "drop"
) -> DataFrame:
    """value, arrival_ts, batch_id of raw lines whose n-th token equals ``value``."""
    lines = read_table(spark, data_dir, "action_log").select("value", "arrival_ts", "batch_id")
    return ops.filter_field(lines, n, value, on_malformed)


FILTER_FIELD_SQL = (
    f"WITH {ACTION_TOKENS_CTE}\n"
    "SELECT value, arrival_ts, batch_id FROM action_tokens WHERE len(tok) >= 6 AND tok[6] = 'register'"
)


def plate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """plate, views, users: views and distinct known viewers per site section."""
    return ops.plate_views(typed_actions(spark, data_dir))


PLATE_VIEWS_SQL = (
    f"WITH {ACTION_TOKENS_CTE}\n"
    "SELECT plate, count(*) AS views, count(DISTINCT userid) FILTER (WHERE userid <> 'null') AS users\n"
    "FROM typed_actions WHERE behavior = 'view' GROUP BY plate"
)


def top_action_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """rank, pageid, views: the k most viewed page ids."""
    return ops.top_action_pages(typed_actions(spark, data_dir), k)


TOP_ACTION_PAGES_SQL = (
    f"WITH {ACTION_TOKENS_CTE}, v AS (SELECT pageid, count(*) AS views FROM typed_actions "
    "WHERE behavior = 'view' GROUP BY pageid)\n"
    "SELECT CAST(row_number() OVER (ORDER BY views DESC, pageid) AS INTEGER) AS rank, pageid, views FROM v "
    "ORDER BY views DESC, pageid LIMIT 10"
)


def registrations_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """hour_start, n: registrations per hour of the action's own time."""
    return ops.registrations_per_hour(typed_actions(spark, data_dir))


REGISTRATIONS_PER_HOUR_SQL = (
    f"WITH {ACTION_TOKENS_CTE}\n"
    "SELECT make_timestamp((floor(ts_ms / 3600000) * 3600000)::BIGINT * 1000) AS hour_start, count(*) AS n\n"
    "FROM typed_actions WHERE behavior = 'register' GROUP BY 1"
)


def parsed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed actions with ``delay_ms`` (arrival minus the action's own time)."""
    return ops.action_delay_millis(typed_actions(spark, data_dir))
