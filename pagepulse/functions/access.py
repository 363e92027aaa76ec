"""Page extraction from access-log lines.

The page of a line is found in three cuts: the text between the first and
the last double quote (the request), then the text between the first and the
last space of the request (the target), then everything after the last '/'
of the target.  Nothing is trimmed, decoded or case-folded, so a directory
request yields the empty page and query strings stay part of the page.

A line is rejected with reason 'quotes' when it holds fewer than two double
quotes, else with reason 'request' when its request holds fewer than two
spaces.  All cuts use ``instr``/``substring_index`` so they stay inside
whole-stage code generation and never backtrack on very long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
SPACE = " "


_TO_END = 2**31 - 1


def _after_first(text: Column, sep: str) -> Column:
    return F.substring(text, F.instr(text, sep) + 1, F.lit(_TO_END))


def _between_first_and_last(text: Column, sep: str) -> Column:
    """Text strictly between the first and the last occurrence of ``sep``.

    Only meaningful when ``sep`` occurs at least twice in ``text``.
    """
    after_first = _after_first(text, sep)
    tail = F.substring_index(after_first, sep, -1)
    return F.substring(after_first, F.lit(1), F.length(after_first) - F.length(tail) - 1)


def _occurs_twice(text: Column, sep: str) -> Column:
    return (F.instr(text, sep) > 0) & (F.instr(_after_first(text, sep), sep) > 0)


def request_of_line(line: Column) -> Column:
    """The quoted request of a line (between its first and last double quote)."""
    return _between_first_and_last(line, QUOTE)


def access_reject_reason(line: Column) -> Column:
    """'quotes', 'request' or NULL for a valid line; a NULL line has no quotes."""
    request = request_of_line(line)
    return (
        F.when(line.isNull() | ~_occurs_twice(line, QUOTE), F.lit("quotes"))
        .when(~_occurs_twice(request, SPACE), F.lit("request"))
    )


def page_of_line(line: Column) -> Column:
    """The page of a line; NULL when the line is rejected."""
    request = request_of_line(line)
    target = _between_first_and_last(request, SPACE)
    page = F.substring_index(target, "/", -1)
    return F.when(access_reject_reason(line).isNull(), page)


def _response_token(line: Column, place: int) -> Column:
    """A token of the text after the second double quote; NULL where there is none."""
    rest = F.when(_occurs_twice(line, QUOTE), _after_first(_after_first(line, QUOTE), QUOTE))
    rest = F.when(rest.endswith("\r"), F.substring(rest, F.lit(1), F.length(rest) - 1)).otherwise(rest)
    return F.get(F.array_remove(F.split(rest, SPACE), ""), F.lit(place))


def status_of_line(line: Column) -> Column:
    """The response status, 100 to 599; NULL for a line without one."""
    status = _response_token(line, 0)
    return F.when(status.rlike(r"^[1-5][0-9]{2}\z"), status.cast("int"))


def bytes_of_line(line: Column) -> Column:
    """The bytes sent; 0 unless they are given as 1 to 15 digits."""
    sent = _response_token(line, 1)
    return F.when(sent.rlike(r"^[0-9]{1,15}\z"), sent.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def host_of_line(line: Column) -> Column:
    """The client: everything before the first space."""
    return F.substring_index(line, SPACE, 1)
