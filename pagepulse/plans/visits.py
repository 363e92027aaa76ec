"""Reports on visitors, from action lines that a live receiver stored with the visitor who sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import visits as ops
from pagepulse.operators.actions import filter_behavior, parse_actions
from pagepulse.operators.windows import TEN_SECONDS_BY_FIVE, hourly_alarms, time_span_micros
from pagepulse.sources.tables import read_table


def _live_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "live_actions").select("value", "arrival_ts", "visitor_id")
    return parse_actions(lines, on_malformed="drop")


LIVE_CTE = r"""
tokens AS (
  SELECT *, string_split(regexp_replace(value, ' +$', ''), ' ') AS tok FROM live_actions
),
live AS (
  SELECT visitor_id, arrival_ts AS t, tok[4] AS page, tok[5] AS plate, tok[6] AS behavior FROM tokens
  WHERE len(tok) >= 6 AND regexp_matches(tok[2], '^[+-]?[0-9]+$') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL
)"""


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's visits, which end after thirty idle minutes, with their length, pages and registrations."""
    return ops.visitor_sessions(_live_actions(spark, data_dir))


SESSIONS_CTE = f"""{LIVE_CTE},
gaps AS (SELECT *, lag(t) OVER (PARTITION BY visitor_id ORDER BY t) AS before FROM live WHERE visitor_id IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN t - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
            OVER (PARTITION BY visitor_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session
  FROM gaps
)"""

VISITOR_SESSIONS_SQL = f"""WITH {SESSIONS_CTE}
SELECT visitor_id, min(t) AS session_start, max(t) AS session_end, count(*) AS actions,
       count(DISTINCT page) FILTER (page <> 'null') AS pages, count(*) FILTER (behavior = 'register') AS registrations
FROM numbered GROUP BY visitor_id, session"""


def signup_rate_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, the share of visits that register after viewing it."""
    return ops.signup_rate_by_page(_live_actions(spark, data_dir))


SIGNUP_RATE_BY_PAGE_SQL = f"""WITH {SESSIONS_CTE},
views AS (
  SELECT visitor_id, session, page, min(t) AS viewed FROM numbered
  WHERE behavior = 'view' AND page <> 'null' GROUP BY ALL
),
registered AS (SELECT visitor_id, session, max(t) AS last FROM numbered WHERE behavior = 'register' GROUP BY ALL)
SELECT page, count(*) AS visits, count(*) FILTER (last > viewed) AS signups,
       count(*) FILTER (last > viewed) / count(*) AS rate
FROM views LEFT JOIN registered USING (visitor_id, session) GROUP BY page"""


def registration_windows_by_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per ten-second window and the site section that the visitor viewed last."""
    return ops.registration_windows_by_plate(_live_actions(spark, data_dir), TEN_SECONDS_BY_FIVE)


REGISTRATION_WINDOWS_BY_PLATE_SQL = f"""WITH {LIVE_CTE},
views AS (SELECT visitor_id, t, min(plate) AS plate FROM live WHERE behavior = 'view' GROUP BY ALL),
found AS (
  SELECT epoch_us(r.t) AS us, coalesce(v.plate, 'null') AS plate
  FROM (SELECT * FROM live WHERE behavior = 'register') r
  ASOF LEFT JOIN views v ON r.visitor_id = v.visitor_id AND r.t > v.t
)
SELECT make_timestamp(s * 5000000) AS window_start, make_timestamp(s * 5000000 + 10000000) AS window_end, plate,
       count(*) AS n
FROM (SELECT plate, unnest([us // 5000000 - 1, us // 5000000]) AS s FROM found) GROUP BY ALL"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors move from one page to another within thirty minutes."""
    return ops.page_transitions(_live_actions(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""WITH {LIVE_CTE},
views AS (SELECT DISTINCT visitor_id, t, page FROM live WHERE behavior = 'view' AND visitor_id IS NOT NULL),
moves AS (
  SELECT visitor_id, t, page, lead(page) OVER w AS to_page, lead(t) OVER w AS next_t
  FROM views WINDOW w AS (PARTITION BY visitor_id ORDER BY t, page)
)
SELECT page AS from_page, to_page, count(*) AS n, count(DISTINCT visitor_id) AS visitors
FROM moves WHERE next_t - t <= INTERVAL 30 MINUTE GROUP BY ALL"""


def registration_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which registrations fell or surged against the same hour of earlier days.

    The hours span all stored lines, also those that can not be parsed.
    """
    arrival = F.col("arrival_ts")
    first, last = time_span_micros(read_table(spark, data_dir, "live_actions"), arrival)
    registrations = filter_behavior(_live_actions(spark, data_dir), "register")
    return hourly_alarms(spark, registrations, arrival, first or 0, last or 0)


REGISTRATION_ALARMS_SQL = f"""WITH {LIVE_CTE},
hours AS (
  SELECT unnest(generate_series(ceil(min(epoch_us(arrival_ts)) / 3600000000)::BIGINT,
                                max(epoch_us(arrival_ts)) // 3600000000 - 1)) AS h
  FROM live_actions
),
registered AS (SELECT epoch_us(t) // 3600000000 AS h, count(*) AS n FROM live WHERE behavior = 'register' GROUP BY 1),
counts AS (SELECT h, coalesce(n, 0) AS n FROM hours LEFT JOIN registered USING (h)),
means AS (
  SELECT *, avg(n) OVER (PARTITION BY h % 24 ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected
  FROM counts
)
SELECT make_timestamp(h * 3600000000) AS hour_start, n, expected,
       CASE WHEN n < expected - 3 * sqrt(expected) THEN 'low'
            WHEN n > expected + 3 * sqrt(expected) THEN 'high' ELSE 'none' END AS alarm
FROM means"""
