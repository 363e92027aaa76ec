"""Streaming jobs equal their table forms, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from pagepulse.operators import pages as page_ops
from pagepulse.operators.windows import TEN_SECONDS_BY_FIVE, watermarked_event_windows, zero_filled_window_counts
from pagepulse.operators.actions import filter_behavior, parse_actions
from pagepulse.sources.files import read_lines, stream_lines
from pagepulse.streaming import jobs, running
from pagepulse.streaming.carried import CarriedRows
from pagepulse.streaming.sinks import read_batches, write_results
from tests.oracle import normalise, spark_rows

# Made-up access lines; each landing batch gets a few files.
ACCESS = {
    0: {"web-0.log": ['h "GET /a/x.jsp HTTP/1.1" 200 1', 'h "GET /a/y.jsp HTTP/1.1" 200 1'],
        "web-1.log": ['h "GET /b/x.jsp HTTP/1.1" 200 1\r', "junk line", ""]},
    1: {"web-0.log": ['h "GET /y.jsp HTTP/1.1" 200 1', 'h "GET /y.jsp HTTP/1.1" 200 1', 'h "GET /été.jsp HTTP/1.1" 200 1']},
    2: {"web-0.log": ['h "GET /z.jsp?a=/q HTTP/1.1" 200 1'], "web-1.log": ['h "GET /z.jsp?a=/q HTTP/1.1" 200 1']},
    4: {"web-0.log": ['h "GET /x.jsp HTTP/1.1" 200 1']},
}


def land(root, batches, spec):
    for b in batches:
        for name, lines in spec[b].items():
            path = os.path.join(root, "access", f"batch={b:05d}", name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write("".join(line + "\n" for line in lines))


def expected_lines(spec):
    out = []
    for b, files in spec.items():
        for name, lines in files.items():
            out += [(line.removesuffix("\r"), f"access/batch={b:05d}/{name}") for line in lines]
    return normalise(out)


def run_landing(spark, scratch, start_job, phases, files_per_trigger=1):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    for batches in phases:
        land(landing, batches, ACCESS)
        start_job(stream_lines(spark, landing, max_files_per_trigger=files_per_trigger), out, ck).awaitTermination()
    return landing, out


def test_read_lines_round_trip(spark, scratch):
    land(scratch, ACCESS.keys(), ACCESS)
    got = normalise(spark_rows(read_lines(spark, scratch).select("value", "source_file")))
    assert got == expected_lines(ACCESS)


def test_stream_lines_reads_each_file_once_across_restarts(spark, scratch):
    _, out = run_landing(spark, scratch, jobs.landing_lines_job, [[0, 1], [2], [4]])
    assert normalise(spark_rows(jobs.read_lines_table(spark, out))) == expected_lines(ACCESS)


def drop_malformed(job):
    return lambda lines, out, ck: job(lines, out, ck, on_malformed="drop")


def replayed(job, checkpoint):
    """Forget that the last micro-batch was finished, as after a crash: the next start delivers it again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    job().awaitTermination()


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_reports_of_split_and_replayed_landing_batches(spark, scratch, files_per_trigger):
    """One file per micro-batch splits batches 0 and 2; three put several batches into one."""
    reports = (*running.REPORTS, running.TOP_PAGES, running.INTERVAL_COUNTS)

    def job(lines, out, ck):
        return running.landing_pages_job(lines, out, ck, reports, on_malformed="drop")

    landing, out = run_landing(spark, scratch, job, [[0], [1, 2], [4]], files_per_trigger)
    replayed(lambda: job(stream_lines(spark, landing), out, os.path.join(scratch, "ck")), os.path.join(scratch, "ck"))
    lines = read_lines(spark, landing)
    per_batch = page_ops.page_hits_per_batch(page_ops.extract_pages(lines.select("value", "batch_id"), "drop"))
    want = normalise(spark_rows(per_batch))
    assert normalise(spark_rows(running.read_batch_counts(spark, out))) == want
    assert normalise(spark_rows(running.read_interval_counts(spark, out))) == want
    folders = os.listdir(os.path.join(out, running.COUNTS))
    assert sorted(f for f in folders if f.startswith("batch_id=")) == [f"batch_id={b}" for b in (0, 1, 2, 4)]
    top = page_ops.top_pages_per_batch(per_batch, 2)
    assert normalise(spark_rows(running.read_batch_leaders(spark, out))) == normalise(spark_rows(top))
    changes = page_ops.running_totals_at_changes(per_batch)
    assert normalise(spark_rows(running.read_running_totals(spark, out))) == normalise(spark_rows(changes))
    leaders = page_ops.running_top_pages(spark, per_batch, 0, 4, 2).where(F.col("batch_id") != 3)
    assert normalise(spark_rows(running.read_running_leaders(spark, out))) == normalise(spark_rows(leaders))
    files = {(r.batch_id, r.source_file): r.lines for r in jobs.read_consumed_files(spark, out).collect()}
    assert files == {
        (b, f"access/batch={b:05d}/{name}"): len(ls) for b, fs in ACCESS.items() for name, ls in fs.items()
    }
    rejected = read_batches(spark, os.path.join(out, running.REJECTED), "batch_id bigint, value string, reason string")
    assert sorted((r.batch_id, r.value, r.reason) for r in rejected.collect()) == [(0, "", "quotes"), (0, "junk line", "quotes")]


def test_carried_rows_keep_the_latest_of_each_key(spark, scratch):
    first = spark.createDataFrame([("a", 1), ("z", 9)], "page string, hits bigint")
    state = CarriedRows(os.path.join(scratch, "state"), "page string, hits bigint", snapshot_every=3, first=first)
    known = {"a": 1, "z": 9}
    for epoch in range(8):
        assert {r.page: r.hits for r in state.before(spark, epoch).collect()} == known
        changed = [("a", 10 + epoch), (f"p{epoch}", epoch)]
        for _ in range(2):  # a replayed micro-batch writes the same again
            state.write(spark.createDataFrame(changed, "page string, hits bigint"), epoch)
        known |= dict(changed)


def test_page_totals_state_survives_restarts(spark, scratch):
    landing, out = run_landing(
        spark, scratch, drop_malformed(jobs.page_totals_job), [[0], [1], [2, 4]], files_per_trigger=2
    )
    want = page_ops.page_hits(page_ops.extract_pages(read_lines(spark, landing).select("value"), "drop"))
    assert normalise(spark_rows(jobs.read_page_totals(spark, out))) == normalise(spark_rows(want))
    # the leaders after each micro-batch are those of all totals written so far
    totals = [tuple(r) for r in read_batches(spark, os.path.join(out, jobs.TOTALS), jobs.TOTALS_SCHEMA).collect()]
    leaders = []
    for last in sorted({epoch for *_, epoch in totals}):
        latest = {page: hits for page, hits, epoch in sorted(totals, key=lambda r: r[2]) if epoch <= last}
        best = sorted(latest.items(), key=lambda r: (-r[1], r[0]))[:2]
        leaders += [(last, i + 1, page, hits) for i, (page, hits) in enumerate(best)]
    assert len({batch for batch, *_ in leaders}) >= 3
    assert sorted(tuple(r) for r in jobs.read_leaders(spark, out).collect()) == leaders


def test_write_results_replaces_a_redelivered_batch(spark, scratch):
    table = os.path.join(scratch, "results")
    first = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 5)], "batch_id bigint, page string, hits bigint")
    write_results(first, table)
    again = spark.createDataFrame([(1, "a", 3)], "batch_id bigint, page string, hits bigint")
    write_results(again, table)
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("batch_id", "page", "hits").collect())
    assert got == [(1, "a", 3), (2, "a", 5)]


# Made-up action lines: (landing batch, arrival second, epoch ms of the action, behavior)
ACTIONS = [
    (0, 3, 1_000_000, "register"), (0, 4, 1_004_000, "view"), (0, 8, 1_009_000, "register"),
    (1, 12, 1_900_000, "register"), (1, 13, 1_002_000, "register"),
    (2, 20, 1_901_000, "register"), (2, 21, 1_000_500, "register"), (2, 30, 2_000_000, "register"),
    (3, 41, 2_700_000, "register"),
]


def action_rows(spark):
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [
        (f"2024-03-04 {ms} null null null {beh}", base + dt.timedelta(seconds=s), b)
        for b, s, ms, beh in ACTIONS
    ]
    return spark.createDataFrame(rows, "value string, arrival_ts timestamp, batch_id bigint")


def test_a_malformed_line_fails_the_stream_by_default(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    land(landing, [0], ACCESS)
    query = running.landing_pages_job(stream_lines(spark, landing), out, ck)
    with pytest.raises(Exception, match="malformed access line"):
        query.awaitTermination()


def test_sliding_counts_zero_filled_and_from_first_match(spark):
    """Six 5-second slides with 0, 2, 1, 0, 0 and 4 matches; windows of two slides."""
    from pagepulse.operators.windows import first_window_index_with

    base = 1_700_000_000  # a slide boundary, in seconds
    per_slide = [0, 2, 1, 0, 0, 4]
    rows = [
        (dt.datetime.fromtimestamp(base + 5 * i + j, dt.timezone.utc),)
        for i, n in enumerate(per_slide)
        for j in range(n)
    ]
    matches = spark.createDataFrame(rows, "arrival_ts timestamp")
    w = TEN_SECONDS_BY_FIVE
    first_us, last_us = base * 1_000_000, (base + 5 * 5 + 4) * 1_000_000
    full = zero_filled_window_counts(spark, matches, F.col("arrival_ts"), w, first_us, last_us)
    ends = {int(r.window_end.timestamp()): r.n for r in full.collect()}
    # the window ending at slide i+1 holds slides i-1 and i
    assert [ends[base + 5 * (i + 1)] for i in range(6)] == [0, 2, 3, 1, 0, 4]
    first = first_window_index_with(matches, F.col("arrival_ts"), w)
    start_us = first * w.slide_us + w.length_us - 1
    silent = zero_filled_window_counts(spark, matches, F.col("arrival_ts"), w, start_us, last_us)
    assert sorted((int(r.window_end.timestamp()), r.n) for r in silent.collect()) == [
        (base + 5 * (i + 1), n) for i, n in enumerate([0, 2, 3, 1, 0, 4]) if i >= 1
    ] + [(base + 35, 4)]


def test_progress_log_keeps_every_delivery(spark, scratch):
    from pagepulse.streaming.sinks import write_progress

    log = os.path.join(scratch, "progress")
    first = spark.createDataFrame([(1, 2), (2, 1)], "batch_id bigint, count bigint")
    write_progress(first, log)
    write_progress(first.where(F.col("batch_id") == 2), log)
    rows = spark.read.parquet(log)
    assert rows.count() == 3
    assert sorted(r.batch_id for r in rows.distinct().collect()) == [1, 2]


def test_console_preview_runs(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(landing, [1], ACCESS)
    query = jobs.console_preview_job(stream_lines(spark, landing).select("value"), os.path.join(scratch, "ck"), 2)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 3


def test_backlog_of_files_is_listed_once(spark, scratch):
    landing, epochs = os.path.join(scratch, "landing"), []
    os.makedirs(landing)
    for number in range(13_500):
        with open(os.path.join(landing, f"{number}.log"), "w") as out:
            out.write("line\n")
    listing = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    spark.conf.set(listing, "20000")
    try:
        lines = stream_lines(spark, landing, max_files_per_trigger=3000)
        checkpoint, trigger = os.path.join(scratch, "ck"), {"processingTime": "0 seconds"}
        query = jobs.start_query(lines, lambda _, epoch: epochs.append(epoch), checkpoint, trigger)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    finally:
        spark.conf.unset(listing)
    # With a second listing there are six, because a smaller one, of the last files remembered, comes before it.
    assert epochs == [0, 1, 2, 3, 4]
