"""What visitors do one action after another: sessions, the section viewed last, and moves between pages.

A single visitor, such as a shared terminal, may send a large share of all
lines.  Values from a visitor's earlier actions are therefore looked up within
blocks of time, and one row per block carries the last one on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.timebuckets import MICROS_PER_SECOND, epoch_micros, floor_div
from pagepulse.operators.windows import Sliding, window_counts

BLOCK_S = 3600
IDLE_S = 1800
NO_PLATE = "null"


def _with_earlier(df: DataFrame, order: list[str], value: Column, name: str, block_s: int = BLOCK_S) -> DataFrame:
    """``df`` with ``name``: the last ``value`` that is not NULL in a visitor's earlier rows.

    ``order`` begins with the time; no two rows of a visitor are equal in it.
    """
    block = floor_div(epoch_micros(F.col(order[0])), block_s * MICROS_PER_SECOND)
    rows = df.withColumn("value_", value).withColumn("block_", block)
    within = Window.partitionBy("visitor_id", "block_").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col("value_").isNotNull(), F.struct(*order))
    blocks = rows.groupBy("visitor_id", "block_").agg(F.max_by("value_", place).alias("last_"))
    before = Window.partitionBy("visitor_id").orderBy("block_").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("visitor_id", "block_", F.last("last_", ignorenulls=True).over(before).alias("carried_"))
    local = rows.withColumn("local_", F.last("value_", ignorenulls=True).over(within))
    return local.join(carried, ["visitor_id", "block_"]).select(
        *df.columns, F.coalesce("local_", "carried_").alias(name)
    )


def _session_starts(actions: DataFrame, idle_s: int) -> DataFrame:
    """visitor_id, arrival_ts, session_start: the visit that each time of a visitor's actions belongs to."""
    times = _with_earlier(
        actions.select("visitor_id", "arrival_ts").distinct(), ["arrival_ts"], F.col("arrival_ts"), "earlier"
    )
    idle = epoch_micros(F.col("arrival_ts")) - epoch_micros(F.col("earlier"))
    begins = F.when(F.col("earlier").isNull() | (idle > idle_s * MICROS_PER_SECOND), F.col("arrival_ts"))
    times = times.select("visitor_id", "arrival_ts", begins.alias("begins"))
    times = _with_earlier(times, ["arrival_ts"], F.col("begins"), "began")
    return times.select("visitor_id", "arrival_ts", F.coalesce("begins", "began").alias("session_start"))


def visitor_sessions(actions: DataFrame, idle_s: int = IDLE_S) -> DataFrame:
    """visitor_id, session_start, session_end, actions, pages, registrations of every visit.

    A visit goes on while each action arrives at most ``idle_s`` after the one
    before.  ``pages`` counts distinct page ids other than the text 'null'.
    Actions without a visitor belong to no visit.
    """
    known = actions.where(F.col("visitor_id").isNotNull())
    register = F.sum(F.when(F.col("behavior") == "register", 1).otherwise(0))
    counts = known.groupBy("visitor_id", "arrival_ts", "pageid").agg(
        F.count(F.lit(1)).alias("actions"), register.alias("registrations")
    )
    starts = _session_starts(counts, idle_s)
    session = ["visitor_id", "session_start"]
    # One row per page first, so that distinct pages are counted without collecting them.
    per_page = counts.join(starts, ["visitor_id", "arrival_ts"]).groupBy(*session, "pageid").agg(
        F.max("arrival_ts").alias("last"), F.sum("actions").alias("actions"), F.sum("registrations").alias("registrations")
    )
    return per_page.groupBy(*session).agg(
        F.max("last").alias("session_end"),
        F.sum("actions").alias("actions"),
        F.count(F.when(F.col("pageid") != "null", 1)).alias("pages"),
        F.sum("registrations").alias("registrations"),
    )


def signup_rate_by_page(actions: DataFrame, idle_s: int = IDLE_S) -> DataFrame:
    """page, visits, signups, rate: how many visits with a view of a page register after it.

    A visit counts once for each page viewed, and as a sign-up if any
    registration arrives later than its first view of the page.  Visits are
    those of :func:`visitor_sessions`; the text 'null' is no page.
    """
    known = actions.where(F.col("visitor_id").isNotNull())
    page = F.when((F.col("behavior") == "view") & (F.col("pageid") != "null"), F.col("pageid"))
    steps = known.groupBy("visitor_id", "arrival_ts", page.alias("page")).agg(
        F.max(F.when(F.col("behavior") == "register", F.col("arrival_ts"))).alias("registered")
    )
    session = ["visitor_id", "session_start"]
    steps = steps.join(_session_starts(steps, idle_s), ["visitor_id", "arrival_ts"])
    views = steps.where(F.col("page").isNotNull()).groupBy(*session, "page").agg(F.min("arrival_ts").alias("viewed"))
    registered = steps.where(F.col("registered").isNotNull()).groupBy(*session).agg(F.max("registered").alias("last"))
    rates = views.join(registered, session, "left").groupBy("page").agg(
        F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("last") > F.col("viewed"), 1)).alias("signups")
    )
    return rates.withColumn("rate", F.col("signups") / F.col("visits"))


def registrations_with_plate(actions: DataFrame) -> DataFrame:
    """arrival_ts, plate, n: registrations by the site section that their visitor viewed last.

    That is the plate of the visitor's latest view with an earlier arrival,
    however long ago (of several at that time, the smallest), or 'null'.
    """
    times = actions.groupBy("visitor_id", "arrival_ts").agg(
        F.min(F.when(F.col("behavior") == "view", F.col("plate"))).alias("viewed"),
        F.count(F.when(F.col("behavior") == "register", 1)).alias("n"),
    )
    known = _with_earlier(times.where(F.col("visitor_id").isNotNull()), ["arrival_ts"], F.col("viewed"), "plate")
    unknown = times.where(F.col("visitor_id").isNull()).withColumn("plate", F.lit(None).cast("string"))
    both = known.unionByName(unknown).where(F.col("n") > 0)
    return both.select("arrival_ts", F.coalesce("plate", F.lit(NO_PLATE)).alias("plate"), "n")


def registration_windows_by_plate(actions: DataFrame, w: Sliding) -> DataFrame:
    """window_start, window_end, plate, n: registrations arriving in each window, by the section viewed last."""
    return window_counts(registrations_with_plate(actions), F.col("arrival_ts"), w, ["plate"], F.col("n"))


def page_transitions(actions: DataFrame, within_s: int = IDLE_S) -> DataFrame:
    """from_page, to_page, n, visitors: how often visitors view one page after another within ``within_s``.

    Views equal in visitor, time and page count once; views at one time are
    ordered by page.
    """
    views = actions.where((F.col("behavior") == "view") & F.col("visitor_id").isNotNull())
    views = views.select("visitor_id", "arrival_ts", F.col("pageid").alias("to_page")).distinct()
    here = F.struct("arrival_ts", "to_page")
    moves = _with_earlier(views, ["arrival_ts", "to_page"], here, "earlier")
    idle = epoch_micros(F.col("arrival_ts")) - epoch_micros(F.col("earlier.arrival_ts"))
    moves = moves.where(idle <= within_s * MICROS_PER_SECOND)
    per_visitor = moves.groupBy(F.col("earlier.to_page").alias("from_page"), "to_page", "visitor_id").count()
    return per_visitor.groupBy("from_page", "to_page").agg(
        F.sum("count").alias("n"), F.count(F.lit(1)).alias("visitors")
    )
