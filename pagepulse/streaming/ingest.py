"""Ingest of landed user-action lines into one clean typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.actions import FIELD_NAMES, action_reject_reason, action_tokens
from pagepulse.operators.actions import parse_actions
from pagepulse.streaming.carried import CarriedRows
from pagepulse.streaming.jobs import start_query, table_path
from pagepulse.streaming.sinks import persisted, write_batch

CLEAN = "clean_actions"
REJECTED = "rejected_actions"
CLEAN_ROWS = (
    "date string, timestamp bigint, userid string, pageid string, plate string, behavior string, "
    "first_arrival_ts timestamp, copies bigint"
)


def _clean(out: str) -> CarriedRows:
    return CarriedRows(table_path(out, CLEAN), CLEAN_ROWS, n_keys=len(FIELD_NAMES))


def clean_actions_job(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge re-sent copies of each action, however far apart they arrive, and keep rejected lines aside.

    ``lines`` has ``value`` and ``arrival_ts``.  Actions equal in all six
    fields are copies; the table keeps their number and the earliest arrival.
    A micro-batch writes only the actions that it added or changed.
    """
    clean = _clean(out)

    def process(batch: DataFrame, epoch: int) -> None:
        with persisted(batch):
            actions = parse_actions(batch.select("value", "arrival_ts"), on_malformed="drop")
            new = actions.groupBy(*FIELD_NAMES).agg(
                F.min("arrival_ts").alias("arrived"), F.count(F.lit(1)).alias("more")
            )
            merged = new.join(clean.before(batch.sparkSession, epoch), list(FIELD_NAMES), "left").select(
                *FIELD_NAMES,
                F.least("arrived", "first_arrival_ts").alias("first_arrival_ts"),
                (F.col("more") + F.coalesce("copies", F.lit(0))).cast("bigint").alias("copies"),
            )
            clean.write(merged, epoch)
            reason = action_reject_reason(action_tokens(F.col("value"))).alias("reason")
            rejected = batch.select("value", "arrival_ts", reason).where("reason is not null")
            write_batch(rejected.hint("rebalance"), table_path(out, REJECTED), epoch)

    return start_query(lines, process, checkpoint, trigger or {"availableNow": True})


def read_clean_actions(spark: SparkSession, out: str) -> DataFrame:
    """The six fields of every action, first_arrival_ts and copies."""
    return _clean(out).latest(spark)
