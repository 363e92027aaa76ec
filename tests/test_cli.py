"""The command line writes a report and the batch job over landed files."""

from __future__ import annotations

import os

from pagepulse.__main__ import main
from pagepulse.plans import pages


def test_report_to_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "top")
    main(["top-pages", sf_small, out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in pages.top_pages(spark, sf_small).collect())


def test_batch_top_pages_over_landed_files(spark, scratch):
    landing = os.path.join(scratch, "landing", "batch=00001")
    os.makedirs(landing)
    # made-up access lines: b.jsp twice, a.jsp twice (tie broken by page), one malformed line
    lines = ['h "GET /a.jsp HTTP/1.1" 200 1', 'h "GET /x/b.jsp HTTP/1.1" 200 1', "broken",
             'h "GET /b.jsp HTTP/1.1" 200 1', 'h "GET /a.jsp HTTP/1.1" 200 1', 'h "GET /c.jsp HTTP/1.1" 200 1']
    with open(os.path.join(landing, "web.log"), "w") as fh:
        fh.write("\n".join(lines))
    out = os.path.join(scratch, "out")
    main(["batch-top-pages", os.path.join(scratch, "landing"), out, "--on-malformed", "drop"])
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("rank", "page", "hits").collect())
    assert got == [(1, "a.jsp", 2), (2, "b.jsp", 2)]


def test_existing_result_is_never_overwritten(spark, sf_small, scratch):
    import pytest

    out = os.path.join(scratch, "top")
    main(["top-pages", sf_small, out])
    before = sorted(os.listdir(out))
    with pytest.raises(Exception, match="already exists"):
        main(["page-hits", sf_small, out])
    assert sorted(os.listdir(out)) == before
