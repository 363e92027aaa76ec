"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ON_MALFORMED = ("fail", "drop")


def check_on_malformed(on_malformed: str) -> None:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, got {on_malformed!r}")


def reject_malformed(
    df: DataFrame, reason: Column, on_malformed: str, what: str, value: Column, carry: str | None = None
) -> DataFrame:
    """Drop rows with a non-NULL ``reason``, or fail the job on the first one.

    The failing check is a filter, not only a projection, so the optimizer
    can not prune it away when the parsed fields are unused downstream.
    With ``carry``, that column is also replaced by a copy that raises the
    same error: a filter the optimizer infers later from the column (such
    as "is not NULL") then evaluates the check instead of silently dropping
    the bad row before it.
    """
    check_on_malformed(on_malformed)
    if on_malformed == "drop":
        return df.where(reason.isNull())
    message = F.concat(
        F.lit(f"malformed {what} ("),
        reason,
        F.lit("): "),
        F.coalesce(value.cast("string"), F.lit("<null>")),
    )
    failing = F.raise_error(message)
    checked = df.where(F.when(reason.isNotNull(), failing).otherwise(F.lit(True)))
    if carry is not None:
        checked = checked.withColumn(carry, F.when(reason.isNotNull(), failing).otherwise(F.col(carry)))
    return checked


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    score: str = "hits",
    tie: str = "page",
) -> DataFrame:
    """Rows of rank 1..k per group, by ``score`` descending then ``tie`` ascending.

    A ``row_number() <= k`` filter becomes a WindowGroupLimit, which keeps
    only k rows per group on the map side before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.desc(score), F.asc(tie))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_k(df: DataFrame, k: int, score: str = "hits", tie: str = "page") -> DataFrame:
    """The k best rows overall with their rank (TakeOrderedAndProject, one small sort)."""
    order = [F.desc(score), F.asc(tie)]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def batch_spine(spark: SparkSession, first: int, last: int, name: str = "batch_id") -> DataFrame:
    """Every integer from ``first`` to ``last`` inclusive, as a distributed range."""
    return spark.range(int(first), int(last) + 1).select(F.col("id").alias(name))


# Rows per block when a running value is computed along an ordered series.
SERIES_BLOCK = 4096


def running_over_series(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "sum",
    inclusive: bool = True,
    block: int = SERIES_BLOCK,
) -> DataFrame:
    """Adds ``out_col``: the running sum or max of ``value_col`` along ``order_col``.

    ``order_col`` is an integer key (a batch id or window index) that is
    unique per row.  The series is cut into blocks of ``block`` consecutive
    keys: each block runs its own window, and a prefix over the per-block
    totals (one row per block) carries earlier blocks in, so no single task
    holds the whole series.  With ``inclusive=False`` the row's own value
    is left out (NULL before the first value).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    keyed = df.withColumn("__block", F.floor(F.col(order_col) / F.lit(block)).cast("bigint"))
    totals = keyed.groupBy("__block").agg(agg(value_col).alias("__block_total"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("__block", agg("__block_total").over(earlier).alias("__carry"))
    upto = -1 if not inclusive else 0
    within = Window.partitionBy("__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upto)
    local = keyed.withColumn("__local", agg(value_col).over(within))
    joined = local.join(carry, "__block", "left")
    if how == "sum":
        combined = F.coalesce(F.col("__carry"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0))
        if not inclusive:
            combined = F.when(F.col("__carry").isNull() & F.col("__local").isNull(), None).otherwise(combined)
    else:
        combined = F.greatest(F.col("__carry"), F.col("__local"))
    return joined.select(*df.columns, combined.alias(out_col))
