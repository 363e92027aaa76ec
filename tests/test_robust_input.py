"""Extreme lines, odd file names and empty re-deliveries."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from pagepulse.functions.actions import action_tokens
from pagepulse.operators import actions as action_ops
from pagepulse.sources import read_lines
from pagepulse.streaming.sinks import write_batch


def test_many_inner_spaces_are_split_in_linear_time(spark):
    line = "a" + " " * 100_000 + "b  "
    started = time.monotonic()
    tokens = spark.createDataFrame([(line,)], "value string").select(F.size(action_tokens(F.col("value")))).first()[0]
    assert tokens == 100_001
    assert time.monotonic() - started < 20


def test_times_beyond_any_timestamp_leave_the_other_rows(spark):
    rows = [(2**63 - 1, "register"), (-(2**63), "register"), (3_600_000, "register")]
    actions = spark.createDataFrame(rows, "timestamp bigint, behavior string")
    assert [r.n for r in action_ops.registrations_per_hour(actions).collect()] == [1]
    seen = actions.withColumn("arrival_ts", F.timestamp_millis(F.lit(7_200_000)))
    assert action_ops.action_delay_millis(seen).where("delay_ms is not null").count() == 2


def test_plus_sign_in_a_file_name_is_kept(spark, scratch):
    with open(os.path.join(scratch, "web+1 a%20b.log"), "w") as file:
        file.write("line\n")
    assert read_lines(spark, scratch).first().source_file == "web+1 a%20b.log"


def test_an_empty_redelivery_replaces_the_batch(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = spark.createDataFrame([("index.jsp", 1)], "page string, hits bigint")
    write_batch(rows, table, 1)
    write_batch(rows, table, 2)
    write_batch(rows.where("hits > 1"), table, 1)
    assert [r.epoch for r in spark.read.parquet(table).collect()] == [2]
