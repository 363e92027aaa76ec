"""Command line: ``python -m pagepulse <report> <data_dir> <out>``.

Runs one report over a folder of stored tables and writes it as Parquet,
or ``batch-top-pages <landing_root> <out>`` over landed text files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pagepulse.plans import actions, approx, jobs, pages, quality, records, windows

REPORTS = {
    "page-hits": pages.page_hits,
    "page-hits-per-batch": pages.page_hits_per_batch,
    "rank-pages": pages.rank_pages,
    "top-pages": pages.top_pages,
    "top-pages-per-batch": pages.top_pages_per_batch,
    "running-page-hits": pages.running_page_hits,
    "running-top-pages": pages.running_top_pages,
    "new-pages-per-batch": pages.new_pages_per_batch,
    "parse-actions": actions.parse_actions,
    "plate-views": actions.plate_views,
    "top-action-pages": actions.top_action_pages,
    "registrations-per-hour": actions.registrations_per_hour,
    "sliding-count": windows.sliding_count,
    "incremental-sliding-count": windows.incremental_sliding_count,
    "registration-windows": windows.landing_registration_windows,
    "page-hits-sliding-window": windows.page_hits_sliding_window,
    "top-pages-per-window": windows.top_pages_per_window,
    "behavior-counts-per-window": windows.behavior_counts_per_window,
    "event-time-registration-windows": windows.event_time_registration_windows,
    "offset-ranges": records.offset_ranges,
    "latest-group-offsets": records.latest_group_offsets,
    "consumer-lag": records.consumer_lag,
    "quarantine-access-lines": quality.quarantine_access_lines,
    "quarantine-action-lines": quality.quarantine_action_lines,
    "quarantine-records": records.quarantine_records,
    "ingest-batch-summary": quality.ingest_batch_summary,
    "approx-top-pages": approx.approx_top_pages,
    "approx-distinct-pages-per-batch": approx.approx_distinct_pages_per_batch,
    "approx-action-delay-quantiles": approx.approx_action_delay_quantiles,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pagepulse", description=__doc__)
    parser.add_argument("report", choices=sorted([*REPORTS, "batch-top-pages"]))
    parser.add_argument("source", help="folder of stored tables, or a landing root for batch-top-pages")
    parser.add_argument("out", help="where to write the result as Parquet (must not exist yet)")
    parser.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")
    parser.add_argument("--k", type=int, default=2)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pagepulse {args.report}").getOrCreate()
    if args.report == "batch-top-pages":
        jobs.batch_top_pages(spark, args.source, args.out, k=args.k, on_malformed=args.on_malformed)
    else:
        REPORTS[args.report](spark, args.source).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
