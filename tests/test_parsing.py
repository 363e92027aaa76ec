"""Line parsing rules on hand-written lines, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagepulse.functions.access import access_reject_reason, page_of_line
from pagepulse.functions.actions import action_reject_reason, action_tokens
from pagepulse.operators.actions import filter_behavior, filter_field, parse_actions
from pagepulse.operators.pages import extract_pages

# (line, expected page or None when the line is rejected, reason)
ACCESS_CASES = [
    ('h "GET /a/x.jsp HTTP/1.1" 200 1', "x.jsp", None),
    ('h "GET /a/ HTTP/1.1" 200 1', "", None),
    ('h "GET  HTTP/1.1" 200 1', "", None),
    ('h "GET /a/x.jsp?q=1 HTTP/1.1" 200 1', "x.jsp?q=1", None),
    ('h "GET /a/x.jsp?n=/b/c HTTP/1.1" 200 1', "c", None),
    ('h "GET /a/x y.jsp HTTP/1.1" 200 1', "x y.jsp", None),
    ('h "OPTIONS * HTTP/1.1" 200 1', "*", None),
    ('h "GET /a/x.jsp HTTP/1.1" 200 1 "-" "Mozilla/5.0 (X11; Linux)"', "5.0 (X11;", None),
    ('h "GET /Index.JSP HTTP/1.1" 200 1', "Index.JSP", None),
    ('h "GET /caf%C3%A9/été.jsp HTTP/1.1" 200 1', "été.jsp", None),
    ('h "GET noslash HTTP/1.1" 200 1', "noslash", None),
    ('h "GET /a/x.jsp HTTP/1.1" 200 1\r', "x.jsp", None),
    ('h "GET /a/x.jsp" 200 1', None, "request"),
    ('h "-" 400 0', None, "request"),
    ('h "GET /a', None, "quotes"),
    ("no quotes", None, "quotes"),
    ("", None, "quotes"),
]


def test_page_rule(spark):
    df = spark.createDataFrame([(c[0],) for c in ACCESS_CASES], "value string")
    rows = df.select("value", page_of_line(F.col("value")), access_reject_reason(F.col("value"))).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    for line, page, reason in ACCESS_CASES:
        assert got[line] == (page, reason), line


def test_extract_pages_fails_by_default_and_drops_when_asked(spark):
    df = spark.createDataFrame([('h "GET /a/x.jsp HTTP/1.1" 200 1',), ("broken",)], "value string")
    assert [r.page for r in extract_pages(df, on_malformed="drop").collect()] == ["x.jsp"]
    with pytest.raises(Exception, match="malformed access line"):
        extract_pages(df).collect()
    with pytest.raises(ValueError):
        extract_pages(df, on_malformed="skip")


def test_failure_survives_an_unused_parse(spark):
    """The check is a filter, so it still runs when no parsed field is used."""
    df = spark.createDataFrame([("d xx u p s register",)], "value string")
    with pytest.raises(Exception, match="malformed user-action line"):
        parse_actions(df).select(F.lit(1)).collect()


# (line, typed match, positional match, typed reason)
ACTION_CASES = [
    ("d 1 null null null register", True, True, None),
    ("d 1 u p s Register", False, False, None),
    ("d 1 u p s register extra", True, True, None),
    ("d xx u p s register", False, True, "timestamp"),
    ("d 1 u p  s register", False, False, None),
    ("d 1 u p register", False, False, "tokens"),
    ("d 1 u p register   ", False, False, "tokens"),
    ("d 1 u p s register   ", True, True, None),
    ("d \t1 u p s register", False, True, "timestamp"),
    ("d +7 u p s register", True, True, None),
    ("d 99999999999999999999 u p s register", False, True, "timestamp"),
    ("d 1 u p s register\r", False, False, None),
    ("", False, False, "tokens"),
]


def test_action_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in ACTION_CASES], "value string")
    reasons = {
        r[0]: r[1]
        for r in df.select("value", action_reject_reason(action_tokens(F.col("value")))).collect()
    }
    typed = {r.line for r in filter_behavior(parse_actions(df.withColumn("line", F.col("value")), "drop")).collect()}
    positional = {r.value for r in filter_field(df, 6, "register", on_malformed="drop").collect()}
    for line, t, p, reason in ACTION_CASES:
        assert reasons[line] == reason, line
        assert (line in typed) == t, line
        assert (line in positional) == p, line


def test_typed_fields(spark):
    df = spark.createDataFrame([("2024-01-01 1704067207179 8 69 s9 view",)], "value string")
    row = parse_actions(df).first()
    assert row.asDict() == {
        "date": "2024-01-01",
        "timestamp": 1704067207179,
        "userid": "8",
        "pageid": "69",
        "plate": "s9",
        "behavior": "view",
    }


def test_null_lines_are_malformed(spark):
    df = spark.createDataFrame([(None,), ('h "GET /a.jsp HTTP/1.1" 200 1',)], "value string")
    assert df.select(access_reject_reason(F.col("value"))).collect()[0][0] == "quotes"
    assert df.select(action_reject_reason(action_tokens(F.col("value")))).collect()[0][0] == "tokens"
    assert [r.page for r in extract_pages(df, on_malformed="drop").collect()] == ["a.jsp"]
    assert filter_field(df, 6, "register", on_malformed="drop").count() == 0
    with pytest.raises(Exception, match="malformed user-action line"):
        filter_field(df, 6, "register").collect()
