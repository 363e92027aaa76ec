"""Running totals and leaderboards against a brute-force recount."""

from __future__ import annotations

import random

import pytest

from pagepulse.operators.pages import running_page_hits, running_top_pages


def brute_force(events, first, last, k):
    """events: list of (batch_id, page, hits); returns running rows and leaders."""
    totals, running, leaders = {}, [], []
    by_batch = {}
    for b, p, h in events:
        by_batch.setdefault(b, []).append((p, h))
    for b in range(first, last + 1):
        for p, h in by_batch.get(b, []):
            totals[p] = totals.get(p, 0) + h
        running += [(b, p, t) for p, t in totals.items()]
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        leaders += [(b, i + 1, p, t) for i, (p, t) in enumerate(ranked)]
    return running, leaders


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
@pytest.mark.parametrize("segment", [1, 3, 1024])
def test_running_top_pages_equals_brute_force(spark, seed, segment):
    rng = random.Random(seed)
    pages = [f"p{i}" for i in range(rng.randint(1, 12))]
    events = {}
    for b in sorted(rng.sample(range(40), rng.randint(1, 25))):
        for p in rng.sample(pages, rng.randint(1, len(pages))):
            # small counts make ties frequent
            events[(b, p)] = rng.choice([1, 1, 2, 3])
    rows = [(b, p, h) for (b, p), h in events.items()]
    first = min(b for b, _, _ in rows)
    last = first + 45
    per_batch = spark.createDataFrame(rows, "batch_id bigint, page string, hits bigint")
    want_running, want_leaders = brute_force(rows, first, last, 2)
    got_leaders = running_top_pages(spark, per_batch, first, last, k=2, segment=segment).collect()
    assert sorted(tuple(r) for r in got_leaders) == sorted(want_leaders)
    got_running = running_page_hits(per_batch, last).collect()
    assert sorted(tuple(r) for r in got_running) == sorted(want_running)


def test_leaderboard_with_a_single_page(spark):
    per_batch = spark.createDataFrame([(5, "a", 1)], "batch_id bigint, page string, hits bigint")
    got = [tuple(r) for r in running_top_pages(spark, per_batch, 5, 7, k=2).orderBy("batch_id").collect()]
    assert got == [(5, 1, "a", 1), (6, 1, "a", 1), (7, 1, "a", 1)]


def test_pages_missing_from_a_batch_still_compete(spark):
    # made-up batches: a leads early, b overtakes, c appears late
    rows = [(0, "a", 2), (0, "b", 1), (1, "b", 2), (1, "c", 1), (2, "c", 3)]
    per_batch = spark.createDataFrame(rows, "batch_id bigint, page string, hits bigint")
    got = sorted(tuple(r) for r in running_top_pages(spark, per_batch, 0, 2, k=2).collect())
    assert got == [
        (0, 1, "a", 2), (0, 2, "b", 1),
        (1, 1, "b", 3), (1, 2, "a", 2),
        (2, 1, "c", 4), (2, 2, "b", 3),
    ]
