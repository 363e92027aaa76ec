"""Laws the reports obey, and the parsers against plain-Python versions on random lines."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from pagepulse.functions.access import access_reject_reason, page_of_line
from pagepulse.functions.actions import action_reject_reason, action_tokens
from pagepulse.operators.records import offset_ranges
from pagepulse.plans import actions, pages, windows
from pagepulse.sources.tables import read_table
from tests.test_records import python_page


def python_tokens(line: str) -> list[str]:
    return line.rstrip(" ").split(" ")


def python_action_reason(line: str, typed: bool = True):
    tokens = python_tokens(line)
    if len(tokens) < 6:
        return "tokens"
    t = tokens[1]
    digits = t[1:] if t[:1] in "+-" else t
    if typed and not (digits.isascii() and digits.isdigit() and -(2**63) <= int(t) < 2**63):
        return "timestamp"
    return None


def random_lines(seed: int, alphabet: str, n: int = 3000, max_len: int = 24) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


@pytest.mark.parametrize("seed", [7, 8])
def test_page_rule_on_random_lines(spark, seed):
    # made-up lines over an alphabet rich in separators
    lines = random_lines(seed, '"" //a b.é\r?\t')
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = df.select("value", page_of_line(F.col("value")), access_reject_reason(F.col("value"))).collect()
    for line, page, reason in got:
        want = python_page(line)
        assert page == want, repr(line)
        assert (reason is None) == (want is not None), repr(line)


@pytest.mark.parametrize("seed", [11, 12])
def test_action_tokens_on_random_lines(spark, seed):
    # made-up lines of short tokens, signs, digits and doubled spaces
    lines = random_lines(seed, "  1+-9xr\t", max_len=18)
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    rows = df.select(
        "value",
        action_tokens(F.col("value")).alias("tokens"),
        action_reject_reason(action_tokens(F.col("value"))).alias("typed"),
        action_reject_reason(action_tokens(F.col("value")), typed=False).alias("positional"),
    ).collect()
    for r in rows:
        assert list(r.tokens) == python_tokens(r.value), repr(r.value)
        assert r.typed == python_action_reason(r.value), repr(r.value)
        assert r.positional == python_action_reason(r.value, typed=False), repr(r.value)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_hits_sum_to_valid_lines(spark, data_dir):
    valid = pages.extract_pages(spark, data_dir).count()
    assert pages.page_hits(spark, data_dir).agg(F.sum("hits")).first()[0] == valid
    assert pages.page_hits_per_batch(spark, data_dir).agg(F.sum("hits")).first()[0] == valid
    assert windows.page_hits_sliding_window(spark, data_dir).agg(F.sum("hits")).first()[0] == 2 * valid


def test_window_counts_sum_to_matches_times_two(spark, data_dir):
    matches = actions.filter_behavior(spark, data_dir).count()
    for report in (windows.sliding_count, windows.landing_registration_windows):
        assert report(spark, data_dir).agg(F.sum("n")).first()[0] == 2 * matches


def test_offset_ranges_never_overlap_and_rise(spark, data_dir):
    ranges = offset_ranges(read_table(spark, data_dir, "log_records"), 2000).collect()
    by_partition: dict = {}
    for r in ranges:
        by_partition.setdefault((r.topic, r.partition), []).append(r)
    for rows in by_partition.values():
        rows.sort(key=lambda r: r.batch_id)
        for a, b in zip(rows, rows[1:]):
            assert a.until_offset <= b.from_offset


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in pages.rank_pages(spark, data_dir).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
