"""Physical plans: parsing stays in generated JVM code, scans read only what they need,
counts aggregate before the shuffle and top-k avoids a global sort."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from pagepulse.plans import actions, approx, pages, records, windows


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "fn",
    [pages.page_hits, pages.top_pages, pages.running_top_pages, actions.parse_actions, windows.sliding_count,
     records.offset_ranges, records.consumer_lag, approx.approx_top_pages],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, small, fn):
    text = plan_text(fn(spark, small))
    assert not any(node in text for node in PYTHON_NODES), text


def test_page_hits_reads_one_column_and_aggregates_partially(spark, small):
    text = plan_text(pages.page_hits(spark, small))
    assert "ReadSchema: struct<value:string>" in text
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_top_pages_uses_a_bounded_sort(spark, small):
    text = plan_text(pages.top_pages(spark, small))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text.lower()


def test_top_per_batch_limits_before_the_shuffle(spark, small):
    text = plan_text(pages.top_pages_per_batch(spark, small))
    assert "WindowGroupLimit" in text


def test_window_counts_read_only_line_and_arrival(spark, small):
    text = plan_text(windows.page_hits_sliding_window(spark, small))
    assert "ReadSchema: struct<value:string,arrival_ts:timestamp>" in text


def test_topic_filter_reaches_the_scan(spark, small):
    text = plan_text(records.kafka_page_hits_per_batch(spark, small))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(topic,web-access)" in pushed[0]
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in text


def test_heavy_hitters_take_one_pass(spark, small):
    text = plan_text(approx.approx_top_pages(spark, small))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1 and "approx_top_k" in text


def test_heavy_hitter_recount_broadcasts_only_the_candidates(spark, small):
    from pagepulse.operators.approx import approx_top_items
    from pagepulse.plans.pages import valid_pages

    text = plan_text(approx_top_items(valid_pages(spark, small), "page", 10, exact_recount=True))
    assert "BroadcastHashJoin" in text and "approx_top_k" in text
