"""Page views from access-log lines: counts, rankings and leaderboards.

All counting is hash aggregation with a partial (map-side) step, so a hot
page is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.access import access_reject_reason, page_of_line
from pagepulse.operators.common import (
    batch_spine,
    reject_malformed,
    running_over_series,
    top_k,
    top_k_per_group,
)
from pagepulse.storage import materialize

# Batches per segment when a running leaderboard is carried forward; bounds
# how far one page's total is expanded before it is checked again.
SEGMENT_BATCHES = 1024


def extract_pages(lines: DataFrame, on_malformed: str = "fail", line_col: str = "value") -> DataFrame:
    """Replace the line column by ``page``; other columns pass through.

    Malformed lines fail the job (default) or are dropped with
    ``on_malformed='drop'``.
    """
    line = F.col(line_col)
    checked = reject_malformed(lines, access_reject_reason(line), on_malformed, "access line", line, carry=line_col)
    others = [c for c in lines.columns if c != line_col]
    return checked.select(*others, page_of_line(line).alias("page"))


def page_hits(pages: DataFrame) -> DataFrame:
    """page, hits: views per page."""
    return pages.groupBy("page").agg(F.count(F.lit(1)).alias("hits"))


def page_hits_per_batch(pages: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """batch_id, page, hits: views per page within each batch."""
    return pages.groupBy(F.col(batch_col).alias("batch_id"), "page").agg(F.count(F.lit(1)).alias("hits"))


def rank_pages(hits: DataFrame) -> DataFrame:
    """rank, page, hits for every page, ranks 1..n by hits desc then page asc.

    Pages are range-partitioned in rank order and sorted once, so even a very
    large group of equal counts is split across tasks.  A row's place in its
    partition plus the number of rows in earlier partitions (one small row per
    partition) is its rank.  The result comes in rank order.
    """
    order = [F.desc("hits"), F.asc("page")]
    # The id of a row is its partition's number times 2**33 plus its place in there.
    placed = hits.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialize(placed.select("page", "hits", F.monotonically_increasing_id().alias("id")))
    part, place = F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    offsets = running_over_series(sizes, "part", "rows", "before", how="sum", inclusive=False).select(
        "part", F.coalesce("before", F.lit(0)).alias("before")
    )
    ranked = ordered.withColumn("part", part).join(F.broadcast(offsets), "part")
    return ranked.select((F.col("before") + place + 1).cast("int").alias("rank"), "page", "hits")


def top_pages(hits: DataFrame, k: int = 2) -> DataFrame:
    """rank, page, hits of the k most visited pages (ties by page)."""
    return top_k(hits, k).select("rank", "page", "hits")


def top_pages_per_batch(per_batch: DataFrame, k: int = 2) -> DataFrame:
    """batch_id, rank, page, hits: each batch's own top k."""
    return top_k_per_group(per_batch, ["batch_id"], k).select("batch_id", "rank", "page", "hits")


def page_change_events(per_batch: DataFrame) -> DataFrame:
    """page, batch_id, total, next_batch: a page's running total where it changes.

    ``total`` is the page's hits over batches <= batch_id and ``next_batch``
    the next batch in which the page has hits (NULL for its last).  Rows are
    per-batch aggregates, so a window per page holds at most one row per batch.
    """
    w = Window.partitionBy("page").orderBy("batch_id")
    return per_batch.select(
        "page",
        "batch_id",
        F.sum("hits").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("total"),
        F.lead("batch_id").over(w).alias("next_batch"),
    )


def running_totals_at_changes(per_batch: DataFrame) -> DataFrame:
    """batch_id, page, hits: running totals only where the page has hits."""
    return page_change_events(per_batch).select("batch_id", "page", F.col("total").alias("hits"))


def running_page_hits(per_batch: DataFrame, last_batch: int) -> DataFrame:
    """batch_id, page, hits for every batch from the page's first to ``last_batch``.

    Output size is pages x batches by definition; each change event expands
    only over the batches until the page's next change.
    """
    ev = page_change_events(per_batch)
    until = F.coalesce(F.col("next_batch") - 1, F.lit(int(last_batch)).cast("bigint"))
    return ev.select(
        F.explode(F.sequence("batch_id", until)).alias("batch_id"), "page", F.col("total").alias("hits")
    )


def _leaderboard_floor(
    spark: SparkSession, ev: DataFrame, first_batch: int, last_batch: int, k: int, segment: int
) -> DataFrame:
    """batch_id, floor: a lower bound on the k-th largest running total at each batch.

    Two sources of bounds, both true totals of k distinct pages: the k-th
    largest total among pages changing at a batch, and the k-th largest
    per-page maximum within an earlier segment.  Totals never decrease, so
    the running maximum of these bounds is still a bound.
    """
    kth_at_batch = (
        top_k_per_group(ev, ["batch_id"], k, score="total")
        .where(F.col("rank") == k)
        .select("batch_id", F.col("total").alias("bound"))
    )
    seg_max = ev.groupBy("seg", "page").agg(F.max("total").alias("total"))
    kth_of_segment = (
        top_k_per_group(seg_max, ["seg"], k, score="total")
        .where(F.col("rank") == k)
        .select(
            # usable from the first batch of the next segment on
            (F.lit(int(first_batch)) + (F.col("seg") + 1) * segment).alias("batch_id"),
            F.col("total").alias("bound"),
        )
    )
    bounds = kth_at_batch.unionByName(kth_of_segment).groupBy("batch_id").agg(F.max("bound").alias("bound"))
    spine = batch_spine(spark, first_batch, last_batch).join(bounds, "batch_id", "left")
    return running_over_series(spine, "batch_id", "bound", "floor", how="max").select("batch_id", "floor")


def running_top_pages(
    spark: SparkSession,
    per_batch: DataFrame,
    first_batch: int,
    last_batch: int,
    k: int = 2,
    segment: int = SEGMENT_BATCHES,
) -> DataFrame:
    """batch_id, rank, page, hits: all-time top k after every batch in the range.

    Exact without carrying every page through every batch: a page can rank
    in the top k at batch b only if its total there is at least ``floor(b)``
    (see :func:`_leaderboard_floor`).  Each change event is expanded over its
    batches segment by segment, and only while it is at or above the floor.
    """
    return top_pages_over_changes(spark, page_change_events(per_batch), first_batch, last_batch, k, segment)


def top_pages_over_changes(
    spark: SparkSession, changes: DataFrame, first_batch: int, last_batch: int, k: int, segment: int = SEGMENT_BATCHES
) -> DataFrame:
    """:func:`running_top_pages` from the rows of :func:`page_change_events`."""
    def seg_of(batch):
        return ((batch - F.lit(int(first_batch))) / F.lit(segment)).cast("bigint")

    ev = materialize(changes.withColumn("seg", seg_of(F.col("batch_id"))))
    floor = _leaderboard_floor(spark, ev, first_batch, last_batch, k, segment)

    # The floor never falls, so a total below it at its own batch is below it later too.
    reaching = ev.join(floor, "batch_id").where(F.col("floor").isNull() | (F.col("total") >= F.col("floor")))
    until = F.coalesce(F.col("next_batch") - 1, F.lit(int(last_batch)).cast("bigint"))
    pieces = reaching.select(
        "page", "total", "batch_id", until.alias("until"),
        F.explode(F.sequence(F.col("seg"), seg_of(until))).alias("piece_seg"),
    )
    seg_start = F.lit(int(first_batch)) + F.col("piece_seg") * segment
    pieces = pieces.select(
        "page",
        "total",
        F.greatest(F.col("batch_id"), seg_start).alias("start"),
        F.least(F.col("until"), seg_start + segment - 1).alias("stop"),
    )
    at_start = floor.withColumnRenamed("batch_id", "start")
    alive = pieces.join(at_start, "start").where(F.col("floor").isNull() | (F.col("total") >= F.col("floor")))
    expanded = alive.select(
        F.explode(F.sequence("start", "stop")).alias("batch_id"), "page", F.col("total").alias("hits")
    )
    kept = expanded.join(floor, "batch_id").where(F.col("floor").isNull() | (F.col("hits") >= F.col("floor")))
    return top_k_per_group(kept, ["batch_id"], k).select("batch_id", "rank", "page", "hits")


def new_pages_per_batch(spark: SparkSession, pages: DataFrame, last_batch: int) -> DataFrame:
    """batch_id, new_pages, total_pages from the first batch with a page to ``last_batch``."""
    first_seen = pages.groupBy("page").agg(F.min("batch_id").alias("batch_id"))
    new = first_seen.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_pages"))
    bounds = new.agg(F.min("batch_id").alias("lo")).first()
    if bounds is None or bounds["lo"] is None:
        return new.select("batch_id", "new_pages", F.col("new_pages").alias("total_pages")).limit(0)
    spine = batch_spine(spark, bounds["lo"], max(int(last_batch), int(bounds["lo"])))
    filled = spine.join(new, "batch_id", "left").select(
        "batch_id", F.coalesce("new_pages", F.lit(0)).cast("bigint").alias("new_pages")
    )
    totals = running_over_series(filled, "batch_id", "new_pages", "total_pages", how="sum")
    return totals.select("batch_id", "new_pages", F.col("total_pages").cast("bigint").alias("total_pages"))
