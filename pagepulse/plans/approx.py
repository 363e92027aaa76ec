"""Approximate reports: heavy pages, distinct pages and users, arrival-delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import approx as ops
from pagepulse.operators.windows import TEN_MINUTES_BY_FIVE
from pagepulse.plans.actions import parsed_delays, typed_actions
from pagepulse.plans.pages import valid_pages

def approx_top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """page, hits: the k most visited pages from a bounded candidate set."""
    return ops.approx_top_items(valid_pages(spark, data_dir), "page", k).select("page", "hits")


def approx_distinct_pages_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, distinct_pages: HyperLogLog estimate per landing batch."""
    return ops.approx_distinct(valid_pages(spark, data_dir), ["batch_id"], "page", "distinct_pages")


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_start, window_end, users: distinct known viewers per 10-minute/5-minute window.

    Views are summarised into one HyperLogLog sketch per 5-minute bucket
    (built from partial sketches in every task); each bucket sketch is then
    unioned into the windows that hold the bucket.  Rows are never copied
    per window.
    """
    views = typed_actions(spark, data_dir).where((F.col("behavior") == "view") & (F.col("userid") != "null"))
    return ops.distinct_per_window_sketch(views, F.col("arrival_ts"), TEN_MINUTES_BY_FIVE, "userid", "users")


def approx_action_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, n, p50_ms, p90_ms, p99_ms of arrival delay per landing batch."""
    return ops.delay_quantiles(parsed_delays(spark, data_dir), "batch_id", "delay_ms")
