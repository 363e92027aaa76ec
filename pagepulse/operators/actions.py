"""User actions: typed parsing, behavior and positional filters, per-field reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.actions import FIELD_NAMES, action_reject_reason, action_tokens, token
from pagepulse.functions.timebuckets import epoch_millis, floor_div
from pagepulse.operators.common import reject_malformed, top_k

MILLIS_PER_HOUR = 3_600_000


def parse_actions(lines: DataFrame, on_malformed: str = "fail", line_col: str = "value") -> DataFrame:
    """Replace the line column by the six typed fields; other columns pass through.

    ``timestamp`` is a bigint; the other fields stay text, 'null' included.
    """
    toks = action_tokens(F.col(line_col))
    checked = reject_malformed(
        lines.withColumn("__tokens", toks),
        action_reject_reason(F.col("__tokens")),
        on_malformed,
        "user-action line",
        F.col(line_col),
        carry="__tokens",
    )
    fields = [token(F.col("__tokens"), i + 1).alias(name) for i, name in enumerate(FIELD_NAMES)]
    fields[1] = token(F.col("__tokens"), 2).try_cast("bigint").alias("timestamp")
    others = [c for c in lines.columns if c != line_col]
    return checked.select(*fields, *others)


def filter_behavior(actions: DataFrame, value: str = "register") -> DataFrame:
    """Typed actions whose behavior equals ``value`` exactly (case-sensitive)."""
    return actions.where(F.col("behavior") == F.lit(value))


def filter_field(
    lines: DataFrame, n: int = 6, value: str = "register", on_malformed: str = "fail", line_col: str = "value"
) -> DataFrame:
    """Raw lines whose n-th token (1-based) equals ``value``; other tokens are not checked.

    A line with fewer than n tokens is malformed.  The line is returned unchanged.
    """
    toks = action_tokens(F.col(line_col))
    reason = F.when(toks.isNull() | (F.size(toks) < n), F.lit("tokens"))
    checked = reject_malformed(lines, reason, on_malformed, "user-action line", F.col(line_col), carry=line_col)
    return checked.where(token(action_tokens(F.col(line_col)), n) == F.lit(value))


def plate_views(actions: DataFrame) -> DataFrame:
    """plate, views, users: view rows per plate and distinct known viewers.

    The distinct count runs as two hash aggregations (plate, userid) then
    plate, so a busy plate is pre-aggregated before each shuffle.
    """
    views = actions.where(F.col("behavior") == "view")
    per_user = views.groupBy("plate", "userid").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("plate").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count(F.when(F.col("userid") != "null", F.lit(1))).alias("users"),
    )


def top_action_pages(actions: DataFrame, k: int = 10) -> DataFrame:
    """rank, pageid, views: the k page ids with most view rows (ties by pageid as text)."""
    views = actions.where(F.col("behavior") == "view").groupBy("pageid").agg(F.count(F.lit(1)).alias("views"))
    return top_k(views, k, score="views", tie="pageid").select("rank", "pageid", "views")


# Milliseconds either side of 1970 that a timestamp, which counts microseconds, can hold; an hour is kept as a margin.
LAST_MILLIS = (2**63 - 1) // 1000 - MILLIS_PER_HOUR


def with_possible_time(actions: DataFrame) -> DataFrame:
    """The actions whose epoch milliseconds a timestamp can hold."""
    return actions.where(F.col("timestamp").between(-LAST_MILLIS, LAST_MILLIS))


def registrations_per_hour(actions: DataFrame, behavior: str = "register") -> DataFrame:
    """hour_start, n: matches per UTC hour of the action's own epoch-ms time.

    Actions at a time that no timestamp can hold belong to no hour.
    """
    hour = floor_div(F.col("timestamp"), MILLIS_PER_HOUR)
    counts = with_possible_time(filter_behavior(actions, behavior)).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.timestamp_millis(F.col("hour") * MILLIS_PER_HOUR).alias("hour_start"), "n")


def action_delay_millis(actions: DataFrame, arrival_col: str = "arrival_ts") -> DataFrame:
    """Adds ``delay_ms``: arrival time in epoch ms minus the action's own time.

    NULL where the difference is beyond the bigint range.
    """
    return actions.withColumn("delay_ms", F.try_subtract(epoch_millis(F.col(arrival_col)), F.col("timestamp")))
