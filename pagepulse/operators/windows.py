"""Sliding windows over a time column.

Windows are ``[start, start + length)`` with ``start`` a multiple of
``slide`` since the epoch.  Counting first aggregates rows into buckets of
gcd(length, slide) (a bucket never straddles a window edge), then spreads
each bucket subtotal over the windows that contain it.  Rows are never
exploded per window, a hot instant is pre-aggregated map-side, and
zero-filling joins a distributed range of window starts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.timebuckets import MICROS_PER_SECOND, epoch_micros, floor_div
from pagepulse.operators.common import batch_spine, running_over_series, top_k_per_group


@dataclass(frozen=True)
class Sliding:
    """Window length and slide, in seconds."""

    length_s: int
    slide_s: int

    @property
    def length_us(self) -> int:
        return self.length_s * MICROS_PER_SECOND

    @property
    def slide_us(self) -> int:
        return self.slide_s * MICROS_PER_SECOND

    @property
    def bucket_us(self) -> int:
        return math.gcd(self.length_s, self.slide_s) * MICROS_PER_SECOND

    def first_start_index(self, micros: Column) -> Column:
        """Index of the earliest window holding the instant ``micros``."""
        return floor_div(micros - F.lit(self.length_us), self.slide_us) + 1

    def last_start_index(self, micros: Column) -> Column:
        """Index of the latest window holding the instant ``micros``."""
        return floor_div(micros, self.slide_us)

    def first_start_index_of(self, micros: int) -> int:
        return (micros - self.length_us) // self.slide_us + 1

    def last_start_index_of(self, micros: int) -> int:
        return micros // self.slide_us

    def bounds(self, start_index: Column) -> list[Column]:
        start = start_index * F.lit(self.slide_us)
        return [
            F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + F.lit(self.length_us)).alias("window_end"),
        ]


TEN_SECONDS_BY_FIVE = Sliding(10, 5)
TEN_MINUTES_BY_FIVE = Sliding(600, 300)
HOURLY = Sliding(3600, 3600)
HOURS_A_DAY = 24


def _bucketed(df: DataFrame, time: Column, w: Sliding, keys: Sequence[str], weight: Column | None) -> DataFrame:
    bucket = floor_div(epoch_micros(time), w.bucket_us)
    amount = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(bucket.alias("bucket"), *keys).agg(amount.cast("bigint").alias("n"))


def spread_buckets(buckets: DataFrame, w: Sliding, keys: Sequence[str]) -> DataFrame:
    """(start_index, keys..., n) summed over the windows holding each bucket."""
    lo = F.col("bucket") * F.lit(w.bucket_us)
    hi = lo + F.lit(w.bucket_us - 1)
    starts = F.sequence(w.first_start_index(hi), w.last_start_index(lo))
    return (
        buckets.select(F.explode(starts).alias("start_index"), *keys, "n")
        .groupBy("start_index", *keys)
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def window_counts(
    df: DataFrame, time: Column, w: Sliding, keys: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """window_start, window_end, keys..., n for every (window, keys) holding rows."""
    spread = spread_buckets(_bucketed(df, time, w, keys, weight), w, keys)
    return spread.select(*w.bounds(F.col("start_index")), *keys, "n")


def zero_filled_window_counts(
    spark: SparkSession,
    matches: DataFrame,
    time: Column,
    w: Sliding,
    first_micros: int,
    last_micros: int,
) -> DataFrame:
    """window_start, window_end, n for every window from the first holding
    ``first_micros`` to the last holding ``last_micros``; 0 where no match."""
    spread = spread_buckets(_bucketed(matches, time, w, (), None), w, ())
    spine = batch_spine(spark, w.first_start_index_of(first_micros), w.last_start_index_of(last_micros), "start_index")
    filled = spine.join(spread, "start_index", "left")
    return filled.select(*w.bounds(F.col("start_index")), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def top_per_window(counts: DataFrame, k: int, key: str = "page", score: str = "hits") -> DataFrame:
    """window_start, window_end, rank, key, score: each window's top k."""
    ranked = top_k_per_group(counts, ["window_start", "window_end"], k, score=score, tie=key)
    return ranked.select("window_start", "window_end", "rank", key, score)


def distinct_per_window(df: DataFrame, time: Column, w: Sliding, item: Column) -> DataFrame:
    """window_start, window_end, n, distinct: rows and distinct ``item`` values per window.

    Rows are first aggregated per (bucket, item), so copies of one item are
    counted once per bucket before windows are formed.
    """
    bucket = floor_div(epoch_micros(time), w.bucket_us)
    per_item = df.groupBy(bucket.alias("bucket"), item.alias("item")).agg(F.count(F.lit(1)).alias("n"))
    lo = F.col("bucket") * F.lit(w.bucket_us)
    hi = lo + F.lit(w.bucket_us - 1)
    spread = per_item.select(
        F.explode(F.sequence(w.first_start_index(hi), w.last_start_index(lo))).alias("start_index"), "item", "n"
    )
    per_window_item = spread.groupBy("start_index", "item").agg(F.sum("n").alias("n"))
    out = per_window_item.groupBy("start_index").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("distinct")
    )
    return out.select(*w.bounds(F.col("start_index")), "n", "distinct")


def first_window_index_with(matches: DataFrame, time: Column, w: Sliding) -> int | None:
    """Start index of the first window holding any row of ``matches``."""
    row = matches.agg(F.min(epoch_micros(time)).alias("t")).first()
    return None if row is None or row["t"] is None else w.first_start_index_of(row["t"])


def time_span_micros(df: DataFrame, time: Column) -> tuple[int | None, int | None]:
    row = df.agg(F.min(epoch_micros(time)).alias("lo"), F.max(epoch_micros(time)).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def watermarked_event_windows(
    matches: DataFrame,
    event_micros: Column,
    w: Sliding,
    delay_us: int,
    batch_col: str = "batch_id",
    seen: DataFrame | None = None,
) -> DataFrame:
    """window_start, window_end, n over event time with a per-batch watermark.

    Batches are processed in ascending order.  The watermark of batch b is
    the greatest event time among matches of earlier batches minus
    ``delay_us``; a match of batch b counts toward a window only if the
    window ends after that watermark.  This is the table form of a
    Structured Streaming windowed count with ``withWatermark`` when every
    batch is one micro-batch.  ``seen`` (b, max_t) has the greatest event times
    of batches that were counted before.
    """
    ev = matches.select(F.col(batch_col).alias("b"), event_micros.alias("t"))
    buckets = ev.groupBy("b", floor_div(F.col("t"), w.bucket_us).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.max("t").alias("max_t")
    )
    times = buckets.select("b", "max_t") if seen is None else buckets.select("b", "max_t").union(seen)
    per_batch = times.groupBy("b").agg(F.max("max_t").alias("max_t"))
    earlier = running_over_series(per_batch, "b", "max_t", "seen", how="max", inclusive=False)
    marks = earlier.select("b", (F.col("seen") - F.lit(delay_us)).alias("watermark"))
    lo = F.col("bucket") * F.lit(w.bucket_us)
    hi = lo + F.lit(w.bucket_us - 1)
    spread = buckets.join(marks, "b").select(
        F.explode(F.sequence(w.first_start_index(hi), w.last_start_index(lo))).alias("start_index"), "n", "watermark"
    )
    end_us = F.col("start_index") * F.lit(w.slide_us) + F.lit(w.length_us)
    kept = spread.where(F.col("watermark").isNull() | (end_us > F.col("watermark")))
    counts = kept.groupBy("start_index").agg(F.sum("n").cast("bigint").alias("n"))
    return counts.select(*w.bounds(F.col("start_index")), "n")


def hourly_alarms(
    spark: SparkSession, matches: DataFrame, time: Column, first_micros: int, last_micros: int, deviations: float = 3.0
) -> DataFrame:
    """hour_start, n, expected, alarm for every whole hour between two instants, hours without a match included.

    ``expected`` is the mean of the same hour on earlier days (NULL on the
    first).  The alarm is 'low' or 'high' where ``n`` is more than
    ``deviations`` times the square root of ``expected`` away from it, as
    counts of independent events hardly ever are, else 'none'.
    """
    begin = -(-first_micros // HOURLY.slide_us) * HOURLY.slide_us
    end = last_micros // HOURLY.slide_us * HOURLY.slide_us
    counts = zero_filled_window_counts(spark, matches, time, HOURLY, begin, end - 1)
    of_day = F.pmod(floor_div(epoch_micros(F.col("window_start")), HOURLY.slide_us), F.lit(HOURS_A_DAY))
    earlier = Window.partitionBy(of_day).orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    n, expected = F.col("n"), F.col("expected")
    margin = F.lit(deviations) * F.sqrt(expected)
    alarm = F.when(n < expected - margin, "low").when(n > expected + margin, "high").otherwise("none")
    return counts.withColumn("expected", F.avg("n").over(earlier)).select(
        F.col("window_start").alias("hour_start"), "n", "expected", alarm.alias("alarm")
    )
