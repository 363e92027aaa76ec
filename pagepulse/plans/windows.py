"""Sliding-window reports over stored access and action lines (arrival time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.timebuckets import MICROS_PER_MILLI
from pagepulse.operators import actions as action_ops
from pagepulse.operators import windows as ops
from pagepulse.operators.windows import TEN_MINUTES_BY_FIVE, TEN_SECONDS_BY_FIVE, Sliding
from pagepulse.plans.actions import typed_actions
from pagepulse.plans.pages import valid_pages
from pagepulse.plans.sql import ACCESS_PAGES_CTE, ACTION_TOKENS_CTE
from pagepulse.sources.tables import read_table

ARRIVAL_COLUMN = "arrival_ts"
REGISTER = "register"


def _span(spark: SparkSession, data_dir: str, table: str) -> tuple[int | None, int | None]:
    return ops.time_span_micros(read_table(spark, data_dir, table), F.col(ARRIVAL_COLUMN))


def _empty_windows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "window_start timestamp, window_end timestamp, n bigint")


def registration_windows(
    spark: SparkSession, data_dir: str, w: Sliding, typed: bool = True, from_first_match: bool = False
) -> DataFrame:
    """window_start, window_end, n: registrations per window of arrival time, zeros included.

    The series runs from the first window holding the table's earliest
    arrival (or, with ``from_first_match``, the first window holding a
    match) to the last window holding its latest arrival.  ``typed`` selects
    the typed parse (token 2 must be a number) over the positional one.
    """
    lo, hi = _span(spark, data_dir, "action_log")
    if lo is None:
        return _empty_windows(spark)
    if typed:
        matches = action_ops.filter_behavior(typed_actions(spark, data_dir), REGISTER)
    else:
        lines = read_table(spark, data_dir, "action_log").select("value", "arrival_ts")
        matches = action_ops.filter_field(lines, 6, REGISTER, on_malformed="drop")
    if from_first_match:
        first = ops.first_window_index_with(matches, F.col(ARRIVAL_COLUMN), w)
        if first is None:
            return _empty_windows(spark)
        # an instant held by that window and no earlier one
        lo = first * w.slide_us + w.length_us - 1
    return ops.zero_filled_window_counts(spark, matches, F.col(ARRIVAL_COLUMN), w, lo, hi)


def sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per 10-minute window sliding by 5 minutes, with zeros."""
    return registration_windows(spark, data_dir, TEN_MINUTES_BY_FIVE)


def _registration_window_sql(length_us: int, slide_us: int, positional: bool, from_first_match: bool) -> str:
    source = (
        "SELECT epoch_us(arrival_ts) AS t FROM action_tokens WHERE len(tok) >= 6 AND tok[6] = 'register'"
        if positional
        else "SELECT epoch_us(arrival_ts) AS t FROM typed_actions WHERE behavior = 'register'"
    )
    first = (
        f"(SELECT floor((min(t) - {length_us}) / {slide_us})::BIGINT + 1 FROM m)"
        if from_first_match
        else f"(SELECT floor((min(epoch_us(arrival_ts)) - {length_us}) / {slide_us})::BIGINT + 1 FROM action_log)"
    )
    return (
        f"WITH {ACTION_TOKENS_CTE}, m AS ({source}),\n"
        f"spine AS (SELECT range AS s FROM range({first}, "
        f"(SELECT floor(max(epoch_us(arrival_ts)) / {slide_us})::BIGINT + 1 FROM action_log))),\n"
        f"c AS (SELECT s.s, count(m.t) AS n FROM spine s LEFT JOIN m ON m.t >= s.s * {slide_us} "
        f"AND m.t < s.s * {slide_us} + {length_us} GROUP BY s.s)\n"
        f"SELECT make_timestamp(s * {slide_us}) AS window_start, make_timestamp(s * {slide_us} + {length_us}) "
        "AS window_end, n FROM c"
    )


SLIDING_COUNT_SQL = _registration_window_sql(600_000_000, 300_000_000, positional=False, from_first_match=False)


def incremental_sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional registration count per 10-minute/5-minute window from the first match on."""
    return registration_windows(spark, data_dir, TEN_MINUTES_BY_FIVE, typed=False, from_first_match=True)


INCREMENTAL_SLIDING_COUNT_SQL = _registration_window_sql(
    600_000_000, 300_000_000, positional=True, from_first_match=True
)


def landing_registration_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed registration count per 10-second window sliding by 5 seconds, with zeros."""
    return registration_windows(spark, data_dir, TEN_SECONDS_BY_FIVE)


LANDING_REGISTRATION_WINDOWS_SQL = _registration_window_sql(
    10_000_000, 5_000_000, positional=False, from_first_match=False
)


def landing_registration_windows_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional registration count per 10-second window sliding by 5 seconds, with zeros."""
    return registration_windows(spark, data_dir, TEN_SECONDS_BY_FIVE, typed=False)


LANDING_REGISTRATION_WINDOWS_POSITIONAL_SQL = _registration_window_sql(
    10_000_000, 5_000_000, positional=True, from_first_match=False
)


def behavior_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_start, window_end, behavior, n: typed actions per behavior and window."""
    return ops.window_counts(typed_actions(spark, data_dir), F.col(ARRIVAL_COLUMN), TEN_MINUTES_BY_FIVE, ["behavior"])


def _window_rows_sql(source: str, length_us: int, slide_us: int) -> str:
    """Each row of ``source`` (with t in epoch micros) in every window holding it."""
    return (
        f"SELECT s, x.* FROM ({source}) x, LATERAL (SELECT range AS s FROM "
        f"range(floor((x.t - {length_us}) / {slide_us})::BIGINT + 1, floor(x.t / {slide_us})::BIGINT + 1))"
    )


BEHAVIOR_COUNTS_PER_WINDOW_SQL = (
    f"WITH {ACTION_TOKENS_CTE}, r AS ("
    + _window_rows_sql("SELECT behavior, epoch_us(arrival_ts) AS t FROM typed_actions", 600_000_000, 300_000_000)
    + ")\nSELECT make_timestamp(s * 300000000) AS window_start, make_timestamp(s * 300000000 + 600000000) AS "
    "window_end, behavior, count(*) AS n FROM r GROUP BY s, behavior"
)


def distinct_registration_lines_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_start, window_end, n, distinct_lines per 10-second/5-second window."""
    matches = action_ops.filter_behavior(
        action_ops.parse_actions(
            read_table(spark, data_dir, "action_log")
            .select("value", "arrival_ts")
            .withColumn("line", F.rtrim("value")),
            on_malformed="drop",
        ),
        REGISTER,
    )
    out = ops.distinct_per_window(matches, F.col(ARRIVAL_COLUMN), TEN_SECONDS_BY_FIVE, F.col("line"))
    return out.withColumnRenamed("distinct", "distinct_lines")


DISTINCT_REGISTRATION_LINES_PER_WINDOW_SQL = (
    f"WITH {ACTION_TOKENS_CTE}, r AS ("
    + _window_rows_sql(
        "SELECT regexp_replace(value, ' +$', '') AS line, epoch_us(arrival_ts) AS t FROM typed_actions "
        "WHERE behavior = 'register'",
        10_000_000,
        5_000_000,
    )
    + ")\nSELECT make_timestamp(s * 5000000) AS window_start, make_timestamp(s * 5000000 + 10000000) AS "
    "window_end, count(*) AS n, count(DISTINCT line) AS distinct_lines FROM r GROUP BY s"
)


def page_hits_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_start, window_end, page, hits per 10-minute window sliding by 5 minutes."""
    counts = ops.window_counts(valid_pages(spark, data_dir), F.col(ARRIVAL_COLUMN), TEN_MINUTES_BY_FIVE, ["page"])
    return counts.withColumnRenamed("n", "hits")


PAGE_HITS_SLIDING_WINDOW_SQL = (
    f"WITH {ACCESS_PAGES_CTE}, r AS ("
    + _window_rows_sql("SELECT page, epoch_us(arrival_ts) AS t FROM access_pages", 600_000_000, 300_000_000)
    + ")\nSELECT make_timestamp(s * 300000000) AS window_start, make_timestamp(s * 300000000 + 600000000) AS "
    "window_end, page, count(*) AS hits FROM r GROUP BY s, page"
)


def top_pages_per_window(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """window_start, window_end, rank, page, hits: each window's top k pages."""
    return ops.top_per_window(page_hits_sliding_window(spark, data_dir), k)


TOP_PAGES_PER_WINDOW_SQL = (
    f"WITH h AS ({PAGE_HITS_SLIDING_WINDOW_SQL}), r AS (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY window_start ORDER BY hits DESC, page) AS INTEGER) AS rank FROM h)\n"
    "SELECT window_start, window_end, rank, page, hits FROM r WHERE rank <= 2"
)


EVENT_TIME_DELAY_US = 10 * 60 * 1_000_000


def event_time_registration_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per 10-second/5-second window of the action's own time.

    Landing batches are taken in ascending order as micro-batches with a
    10-minute watermark on event time; matches behind the watermark of
    their batch are dropped for the windows that had already closed, and so
    are actions at a time that no timestamp can hold.
    """
    matches = action_ops.with_possible_time(action_ops.filter_behavior(typed_actions(spark, data_dir), REGISTER))
    event_us = F.col("timestamp") * F.lit(MICROS_PER_MILLI)
    return ops.watermarked_event_windows(matches, event_us, TEN_SECONDS_BY_FIVE, EVENT_TIME_DELAY_US)


EVENT_TIME_REGISTRATION_WINDOWS_SQL = (
    f"WITH {ACTION_TOKENS_CTE}, m AS (SELECT batch_id AS b, ts_ms * 1000 AS t FROM typed_actions "
    "WHERE behavior = 'register'),\n"
    "pb AS (SELECT b, max(t) AS mt FROM m GROUP BY b),\n"
    "wm AS (SELECT b, max(mt) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm "
    "FROM pb),\n"
    "r AS (" + _window_rows_sql("SELECT m.t, wm.wm FROM m JOIN wm USING (b)", 10_000_000, 5_000_000) + ")\n"
    "SELECT make_timestamp(s * 5000000) AS window_start, make_timestamp(s * 5000000 + 10000000) AS window_end, "
    "count(*) AS n FROM r WHERE wm IS NULL OR s * 5000000 + 10000000 > wm GROUP BY s"
)
