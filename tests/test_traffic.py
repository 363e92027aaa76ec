"""Hourly traffic and sign-up rates on small rows with known answers."""

from __future__ import annotations

import datetime as dt

from pagepulse.operators.traffic import hourly_traffic
from pagepulse.operators.visits import signup_rate_by_page


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_hourly_traffic_counts_odd_lines(spark):
    # made-up log lines
    lines = [
        (0, 'a - - "GET /x HTTP/1.1" 200 10'),
        (1, 'a - - "GET /x HTTP/1.1"  404   5\r'),
        (2, 'b - - "GET /x HTTP/1.1" 503 -'),
        (3, 'b "GET" 200 1234567890123456'),
        (4, 'c - - "GET /x HTTP/1.1" 600 7'),
        (5, 'c - - "GET /x HTTP/1.1" 200\n 7'),
        (6, 'd no quotes 200 7'),
        (7, None),
        (8, ""),
        (61, 'e "GET" '),
    ]
    df = spark.createDataFrame([(at(m), v) for m, v in lines], "arrival_ts timestamp, value string")
    got = {tuple(r)[1:] for r in hourly_traffic(df).collect()}
    assert got == {(4, 1, 1, 15, 2, 5), (0, 0, 0, 0, 0, 1)}


def test_signup_needs_a_later_registration_in_the_same_visit(spark):
    # made-up visits
    rows = [
        ("u", 0, "p", "view"), ("u", 1, "q", "view"), ("u", 1, "null", "register"), ("u", 1, "null", "register"),
        ("u", 40, "q", "view"), ("u", 70, "q", "view"), ("u", 71, "null", "register"),
        ("v", 0, "p", "view"), ("v", 31, "null", "register"), ("v", 32, "null", "view"),
        (None, 0, "p", "view"), (None, 1, "null", "register"),
    ]
    df = spark.createDataFrame(
        [(who, at(m), page, what) for who, m, page, what in rows],
        "visitor_id string, arrival_ts timestamp, pageid string, behavior string",
    )
    assert sorted(map(tuple, signup_rate_by_page(df).collect())) == [("p", 2, 1, 0.5), ("q", 2, 1, 0.5)]
