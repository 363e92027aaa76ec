"""Approximate reports stay within their stated error against exact recounts."""

from __future__ import annotations

import os

import pytest

from pagepulse.plans import approx
from pagepulse.plans.sql import ACCESS_PAGES_CTE, ACTION_TOKENS_CTE
from tests.oracle import duckdb_rows


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= max(1, rel * exact)


def test_distinct_pages_per_batch(spark, data_dir):
    got = {r[0]: r[1] for r in approx.approx_distinct_pages_per_batch(spark, data_dir).collect()}
    want = dict(duckdb_rows(data_dir, f"WITH {ACCESS_PAGES_CTE} SELECT batch_id, count(DISTINCT page) FROM access_pages GROUP BY 1"))
    assert got.keys() == want.keys()
    assert all(within(got[b], want[b]) for b in want)


def test_distinct_users_per_window(spark, data_dir):
    got = {r[0]: r[2] for r in approx.approx_distinct_users_per_window(spark, data_dir).collect()}
    want = dict(
        duckdb_rows(
            data_dir,
            f"WITH {ACTION_TOKENS_CTE}, v AS (SELECT userid, epoch_us(arrival_ts) t FROM typed_actions "
            "WHERE behavior = 'view' AND userid <> 'null') SELECT make_timestamp(s * 300000000), "
            "count(DISTINCT userid) FROM (SELECT userid, t // 300000000 s FROM v UNION ALL "
            "SELECT userid, t // 300000000 - 1 FROM v) GROUP BY 1",
        )
    )
    assert got.keys() == want.keys()
    assert all(within(got[w], want[w]) for w in want)


@pytest.mark.parametrize("recount", [False, True])
def test_top_pages_bounds(spark, data_dir, recount):
    exact = dict(duckdb_rows(data_dir, f"WITH {ACCESS_PAGES_CTE} SELECT page, count(*) FROM access_pages GROUP BY 1"))
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    if recount:
        from pagepulse.operators.approx import approx_top_items
        from pagepulse.plans.pages import valid_pages

        top = approx_top_items(valid_pages(spark, data_dir), "page", 10, exact_recount=True)
    else:
        top = approx.approx_top_pages(spark, data_dir)
    got = {r.page: r.hits for r in top.collect()}
    assert len(got) <= 10
    assert all(abs(h - exact[p]) <= 0.001 * n for p, h in got.items())
    assert all(p in got for p, c in exact.items() if c > c10 + 0.002 * n)
    assert not any(exact[p] < c10 - 0.002 * n for p in got)


def test_delay_quantiles_ranks(spark, data_dir):
    rows = duckdb_rows(
        data_dir,
        f"WITH {ACTION_TOKENS_CTE} SELECT batch_id, list(epoch_us(arrival_ts) // 1000 - ts_ms ORDER BY "
        "epoch_us(arrival_ts) // 1000 - ts_ms) FROM typed_actions GROUP BY 1",
    )
    delays = dict(rows)
    got = approx.approx_action_delay_quantiles(spark, data_dir).collect()
    assert {r.batch_id for r in got} == delays.keys()
    for r in got:
        values = delays[r.batch_id]
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - p * n) for rank in ranks) <= max(1, 0.01 * n)
