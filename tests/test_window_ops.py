"""Sliding windows whose length is not a multiple of the slide, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagepulse.operators.windows import Sliding, hourly_alarms, window_counts, zero_filled_window_counts


def brute_force(seconds: list[float], length: int, slide: int) -> Counter:
    counts = Counter()
    for t in seconds:
        start = (int(t // slide) - length // slide - 1) * slide
        while start <= t:
            if start <= t < start + length:
                counts[start] += 1
            start += slide
    return counts


@pytest.mark.parametrize("length,slide", [(10, 4), (9, 6), (5, 5), (7, 3)])
def test_uneven_windows(spark, length, slide):
    rng = random.Random(length * 100 + slide)
    # made-up arrival instants with sub-second parts and repeats
    seconds = [round(rng.uniform(1_000, 1_060), 3) for _ in range(200)] + [1_020.0] * 5
    rows = [(dt.datetime.fromtimestamp(s, dt.timezone.utc), "p") for s in seconds]
    df = spark.createDataFrame(rows, "t timestamp, page string")
    w = Sliding(length, slide)
    got = {int(r.window_start.timestamp()): r.n for r in window_counts(df, F.col("t"), w).collect()}
    assert got == dict(brute_force(seconds, length, slide))
    lo, hi = min(seconds), max(seconds)
    filled = zero_filled_window_counts(spark, df, F.col("t"), w, int(lo * 1_000_000), int(hi * 1_000_000))
    full = {int(r.window_start.timestamp()): r.n for r in filled.collect()}
    assert {k: v for k, v in full.items() if v} == got
    assert min(full) <= lo < min(full) + length and max(full) <= hi < max(full) + length


def test_hourly_alarms_compare_with_earlier_days(spark):
    hour, day = 3600, 24 * 3600
    # matches in the second hour of four days; the third day has none, the fourth a surge
    seconds = [hour] * 10 + [day + hour + 5] * 14 + [3 * day + 2 * hour - 1] * 40
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint").select(F.timestamp_seconds("s").alias("t"))
    rows = hourly_alarms(spark, df, F.col("t"), 1_000_000, (3 * day + 2 * hour) * 1_000_000)
    got = {r.at: (r.n, r.expected, r.alarm) for r in rows.withColumn("at", F.unix_seconds("hour_start")).collect()}
    assert sorted(got) == list(range(hour, 3 * day + 2 * hour, hour))
    assert [got[d * day + hour] for d in range(4)] == [
        (10, None, "none"), (14, 10.0, "none"), (0, 12.0, "low"), (40, 8.0, "high")
    ]
    assert hourly_alarms(spark, df, F.col("t"), 5, 6).count() == 0
