"""Broker records: offset ranges and lag with small chunks, and topic page counts
against a plain-Python recount of the stored records."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pagepulse.operators import records as ops
from pagepulse.plans import records as plans
from pagepulse.sources.tables import read_table
from tests.oracle import assert_same_rows, normalise, spark_rows


def python_page(line: str):
    """The page rule written with str.find/rfind, as an independent recount."""
    q1, q2 = line.find('"'), line.rfind('"')
    if q1 < 0 or q2 == q1:
        return None
    req = line[q1 + 1 : q2]
    s1, s2 = req.find(" "), req.rfind(" ")
    if s1 < 0 or s2 == s1:
        return None
    target = req[s1 + 1 : s2]
    return target[target.rfind("/") + 1 :]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_offset_ranges_with_any_chunk(spark, records_dir, chunk):
    df = ops.offset_ranges(read_table(spark, records_dir, "log_records"), 2000, chunk=chunk)
    assert_same_rows(df, records_dir, plans.OFFSET_RANGES_SQL)


@pytest.mark.parametrize("chunk", [1, 5, 1 << 20])
def test_consumer_lag_with_any_chunk(spark, records_dir, chunk):
    df = ops.consumer_lag(
        read_table(spark, records_dir, "group_offsets"), read_table(spark, records_dir, "log_records"), chunk=chunk
    )
    assert_same_rows(df, records_dir, plans.CONSUMER_LAG_SQL)


def _python_topic_pages(records_dir, interval_ms):
    t = pq.read_table(os.path.join(records_dir, "log_records.parquet")).to_pylist()
    counts = Counter()
    for r in t:
        if r["topic"] != "web-access" or r["value"] is None:
            continue
        page = python_page(r["value"].decode("utf-8", "replace"))
        if page is not None:
            ms = int(r["timestamp"].timestamp() * 1_000_000) // 1000
            counts[(ms // interval_ms, page)] += 1
    return counts


def test_topic_page_counts_equal_python_recount(spark, records_dir):
    want = _python_topic_pages(records_dir, 2000)
    got = {(r.batch_id, r.page): r.hits for r in plans.kafka_page_hits_per_batch(spark, records_dir).collect()}
    assert got == dict(want)


def test_backfill_top_pages(spark, records_dir):
    totals = Counter()
    for (_, page), n in _python_topic_pages(records_dir, 2000).items():
        totals[page] += n
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    got = [(r.page, r.hits) for r in plans.kafka_top_pages_backfill(spark, records_dir).orderBy("rank").collect()]
    assert got == want


def test_quarantine_and_decode_cover_every_record(spark, records_dir):
    decoded = plans.decode_values(spark, records_dir)
    assert decoded.count() == read_table(spark, records_dir, "log_records").count()
    rejected = plans.quarantine_records(spark, records_dir).collect()
    for r in rejected:
        if r.reason == "null_value":
            assert r.value is None
        elif r.topic == "web-access":
            assert python_page(r.value) is None
    assert all(r.reason in {"null_value", "quotes", "request", "tokens", "timestamp"} for r in rejected)


def test_resume_reads_from_committed_positions(spark, records_dir):
    got = normalise(spark_rows(plans.resume_from_group_offsets(spark, records_dir, "running-top-pages")))
    commits = pq.read_table(os.path.join(records_dir, "group_offsets.parquet")).to_pylist()
    mine = [c for c in commits if c["group_id"] == "running-top-pages"]
    latest = {}
    for c in mine:
        key = (c["topic"], c["partition"])
        if key not in latest or (c["commit_ts"], c["committed_offset"]) > latest[key]:
            latest[key] = (c["commit_ts"], c["committed_offset"])
    topics = {c["topic"] for c in mine}
    want = Counter()
    for r in pq.read_table(os.path.join(records_dir, "log_records.parquet")).to_pylist():
        if r["topic"] not in topics:
            continue
        pos = latest.get((r["topic"], r["partition"]))
        if pos is None or r["offset"] >= pos[1]:
            value = None if r["value"] is None else r["value"].decode("utf-8", "replace")
            want[(r["topic"], r["partition"], r["offset"], value)] += 1
    assert got == want
