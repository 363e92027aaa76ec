"""Approximate aggregates for inputs too large to count exactly.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``).
* Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``.
* Heavy hitters use the frequent-items sketch behind ``approx_top_k``: each
  task builds a sketch of bounded size and sketches merge in the final
  aggregation, in one pass; optionally the bounded candidate list is
  recounted exactly in a second, broadcast semi-join pass.  No step
  shuffles one row per distinct item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.timebuckets import epoch_micros, floor_div
from pagepulse.operators.common import top_k
from pagepulse.operators.windows import Sliding

# Relative standard deviation for HyperLogLog++; 5 sigma stays inside 5 %.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch size: relative error about 1.04 / 2**7 = 0.8 %.
HLL_LG_K = 14
# Items a frequent-items sketch tracks; its count error is about
# 3.5 / MAX_TRACKED of the rows, well inside 0.001 of them.
MAX_TRACKED = 10_000


def approx_distinct(df: DataFrame, keys: list[str], item: str, alias: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(item, DISTINCT_RSD).alias(alias))


def distinct_per_window_sketch(df: DataFrame, time: Column, w: Sliding, item: str, alias: str) -> DataFrame:
    """window_start, window_end, <alias>: estimated distinct ``item`` per sliding window.

    One mergeable HyperLogLog sketch per time bucket of gcd(length, slide),
    unioned into every window holding the bucket.
    """
    bucket = floor_div(epoch_micros(time), w.bucket_us)
    sketches = df.groupBy(bucket.alias("bucket")).agg(F.hll_sketch_agg(item, HLL_LG_K).alias("sketch"))
    lo = F.col("bucket") * F.lit(w.bucket_us)
    hi = lo + F.lit(w.bucket_us - 1)
    spread = sketches.select(
        F.explode(F.sequence(w.first_start_index(hi), w.last_start_index(lo))).alias("start_index"), "sketch"
    )
    merged = spread.groupBy("start_index").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*w.bounds(F.col("start_index")), F.hll_sketch_estimate("sketch").alias(alias))


def delay_quantiles(df: DataFrame, key: str, value: str, probs=(0.5, 0.9, 0.99)) -> DataFrame:
    """key, n, p50_ms, p90_ms, p99_ms (names follow ``probs``)."""
    q = F.percentile_approx(value, list(probs), QUANTILE_ACCURACY)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"p{round(p * 100)}_ms" for p in probs]
    return out.select(key, "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitter_candidates(df: DataFrame, item: str, candidates: int, max_tracked: int = MAX_TRACKED) -> DataFrame:
    """item, n: the ``candidates`` items with the largest sketch estimates."""
    sketch = df.agg(F.expr(f"approx_top_k(`{item}`, {int(candidates)}, {int(max_tracked)})").alias("top"))
    return sketch.select(F.explode("top").alias("t")).select(F.col("t.item").alias("item"), F.col("t.count").alias("n"))


def approx_top_items(df: DataFrame, item: str, k: int, exact_recount: bool = False, candidates: int = 100) -> DataFrame:
    """item, hits: the k most frequent values in one pass.

    The frequent-items sketch bounds every estimate's error by about
    3.5 / MAX_TRACKED of the rows (sketches merged across tasks keep the
    bound), so ranking by estimates returns every value that beats the k-th
    by more than twice that error.  With ``exact_recount`` the top
    ``candidates`` are recounted exactly in a second pass (a broadcast
    semi-join against that fixed-size list).
    """
    if not exact_recount:
        estimates = heavy_hitter_candidates(df, item, k).select(F.col("item").alias(item), F.col("n").alias("hits"))
        return top_k(estimates, k, score="hits", tie=item)
    cands = heavy_hitter_candidates(df, item, max(candidates, k)).select(F.col("item").alias(item))
    exact = df.join(F.broadcast(cands), item, "left_semi").groupBy(item).agg(F.count(F.lit(1)).alias("hits"))
    return top_k(exact, k, score="hits", tie=item)
