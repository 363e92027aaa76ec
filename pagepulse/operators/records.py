"""Broker records: decoding, per-batch bucketing, offset ranges and consumer positions.

Records carry the Kafka source schema (key, value, topic, partition, offset,
timestamp, timestampType).  A topic partition may hold a large share of all
records, so nothing here runs one window over a whole partition: running
quantities along offsets are computed per offset chunk and stitched with a
small prefix over chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.access import access_reject_reason
from pagepulse.functions.actions import action_reject_reason, action_tokens
from pagepulse.functions.records import decode_utf8
from pagepulse.functions.timebuckets import epoch_millis, floor_div
from pagepulse.operators.common import reject_malformed

# Offsets per chunk when a running value is computed along a partition.
OFFSET_CHUNK = 1 << 20

PARTITION_KEY = ["topic", "partition"]


def record_batch_id(timestamp: Column, interval_ms: int) -> Column:
    """Micro-batch of a record stamped ``timestamp``: floor(epoch ms / interval)."""
    return floor_div(epoch_millis(timestamp), interval_ms)


def record_lines(records: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Records with ``value`` decoded to text; a NULL value is malformed.

    Keeps topic, partition, offset and timestamp; the key is not used.
    """
    decoded = records.select("topic", "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("value"))
    reason = F.when(F.col("value").isNull(), F.lit("null_value"))
    position = F.concat_ws(":", *PARTITION_KEY, "offset")
    return reject_malformed(decoded, reason, on_malformed, "record", position, carry="value")


def quarantine_records(records: DataFrame, access_topic: str, action_topic: str) -> DataFrame:
    """topic, partition, offset, value, reason for every record its topic's parser rejects."""
    decoded = records.where(F.col("topic").isin(access_topic, action_topic)).select(
        "topic", "partition", "offset", decode_utf8(F.col("value")).alias("value")
    )
    line = F.col("value")
    reason = (
        F.when(line.isNull(), F.lit("null_value"))
        .when(F.col("topic") == access_topic, access_reject_reason(line))
        .otherwise(action_reject_reason(action_tokens(line)))
    )
    return decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())


def running_max_by_offset(df: DataFrame, value: str, chunk: int) -> DataFrame:
    """Adds ``running``: max of ``value`` over rows of the same topic partition
    with offset at or below the row's own."""
    with_chunk = df.withColumn("chunk", floor_div(F.col("offset"), chunk))
    chunk_max = with_chunk.groupBy(*PARTITION_KEY, "chunk").agg(F.max(value).alias("chunk_max"))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*PARTITION_KEY, "chunk", F.max("chunk_max").over(earlier).alias("carry"))
    within = Window.partitionBy(*PARTITION_KEY, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    local = with_chunk.withColumn("local", F.max(value).over(within))
    return local.join(carry, [*PARTITION_KEY, "chunk"]).select(
        *df.columns, F.greatest("local", F.coalesce("carry", F.col("local"))).alias("running")
    )


def offset_ranges(records: DataFrame, interval_ms: int = 2000, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """batch_id, topic, partition, from_offset, until_offset, records.

    A partition is consumed in offset order, so a record belongs to the
    micro-batch of the greatest timestamp at or below its offset; ranges of
    a partition never overlap and rise with batch_id.  ``until_offset`` is
    exclusive.  Idle partitions get no row.
    """
    stamped = records.select(*PARTITION_KEY, "offset", epoch_millis(F.col("timestamp")).alias("ms"))
    running = running_max_by_offset(stamped, "ms", chunk)
    return running.groupBy(floor_div(F.col("running"), interval_ms).alias("batch_id"), *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def latest_group_offsets(commits: DataFrame) -> DataFrame:
    """group_id, topic, partition, committed_offset, commit_ts of each latest commit.

    Latest by commit_ts, ties by the greater offset; a reset to a smaller
    offset therefore wins when it is newer.
    """
    latest = commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.max(F.struct("commit_ts", "committed_offset")).alias("c")
    )
    return latest.select("group_id", *PARTITION_KEY, "c.committed_offset", "c.commit_ts")


def group_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """group_id, topic, partition, position for every partition holding records of a
    topic the group has committed to; position NULL where it never committed."""
    group_topics = commits.select("group_id", "topic").distinct()
    partitions = records.select(*PARTITION_KEY).distinct()
    latest = latest_group_offsets(commits).select(
        "group_id", *PARTITION_KEY, F.col("committed_offset").alias("position")
    )
    return group_topics.join(partitions, "topic").join(latest, ["group_id", *PARTITION_KEY], "left")


def consumer_lag(commits: DataFrame, records: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """group_id, topic, partition, position, end_offset, lag.

    ``lag`` counts records at or after the position (all of them without a
    position).  Whole offset chunks past the position are counted from
    per-chunk subtotals; only the chunk holding the position is compared
    record by record, so no group is matched against a whole partition.
    """
    positions = group_positions(commits, records)
    keyed = records.select(*PARTITION_KEY, "offset").withColumn("chunk", floor_div(F.col("offset"), chunk))
    per_chunk = keyed.groupBy(*PARTITION_KEY, "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.max("offset").alias("max_offset")
    )
    pos_chunk = positions.withColumn("pos_chunk", floor_div(F.col("position"), chunk))

    ends = per_chunk.groupBy(*PARTITION_KEY).agg((F.max("max_offset") + 1).alias("end_offset"))
    whole = (
        pos_chunk.join(per_chunk, PARTITION_KEY)
        .where(F.col("position").isNull() | (F.col("chunk") > F.col("pos_chunk")))
        .groupBy("group_id", *PARTITION_KEY)
        .agg(F.sum("n").alias("whole"))
    )
    partial = (
        pos_chunk.where(F.col("position").isNotNull())
        .join(keyed.withColumnRenamed("chunk", "pos_chunk"), [*PARTITION_KEY, "pos_chunk"])
        .where(F.col("offset") >= F.col("position"))
        .groupBy("group_id", *PARTITION_KEY)
        .agg(F.count(F.lit(1)).alias("partial"))
    )
    key = ["group_id", *PARTITION_KEY]
    return (
        positions.join(ends, PARTITION_KEY)
        .join(whole, key, "left")
        .join(partial, key, "left")
        .select(
            *key,
            "position",
            "end_offset",
            (F.coalesce("whole", F.lit(0)) + F.coalesce("partial", F.lit(0))).cast("bigint").alias("lag"),
        )
    )


def resume_from_group_offsets(commits: DataFrame, records: DataFrame, group_id: str) -> DataFrame:
    """topic, partition, offset, value: what ``group_id`` reads when it restarts.

    Each partition of the group's topics starts at the committed position,
    or at its earliest record when the group never committed there.
    """
    mine = commits.where(F.col("group_id") == group_id)
    topics = mine.select("topic").distinct()
    latest = latest_group_offsets(mine).select(*PARTITION_KEY, F.col("committed_offset").alias("position"))
    scoped = records.join(topics, "topic", "left_semi").join(latest, PARTITION_KEY, "left")
    return scoped.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).select(
        *PARTITION_KEY, "offset", decode_utf8(F.col("value")).alias("value")
    )


def consumed_by_group(commits: DataFrame, records: DataFrame, group_id: str) -> DataFrame:
    """The records below ``group_id``'s positions: those that it does not read again when it restarts."""
    latest = latest_group_offsets(commits.where(F.col("group_id") == group_id))
    positions = latest.select(*PARTITION_KEY, F.col("committed_offset").alias("position"))
    return records.join(positions, PARTITION_KEY).where(F.col("offset") < F.col("position")).select(*records.columns)


def committed_positions(ranges: DataFrame) -> DataFrame:
    """topic, partition, committed_offset: the position a consumer commits after
    processing ``ranges`` (the greatest exclusive until_offset per partition)."""
    return ranges.groupBy(*PARTITION_KEY).agg(F.max("until_offset").alias("committed_offset"))


def delivery_audit(records: DataFrame, ranges: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """topic, partition, records, missed, repeated, deliveries of every partition that holds records.

    ``ranges`` (batch_id, topic, partition, from_offset, until_offset) are what
    the micro-batches of a job consumed.  A record is ``missed`` if no batch
    took it and ``repeated`` if several did; ``deliveries`` counts every batch
    and record.  Ranges of one batch that overlap are one delivery.

    Each range adds one at its begin and takes one away at its end, so the sum
    of these steps up to an offset is the number of batches that took it.  No
    range is expanded to its offsets.
    """
    batch = Window.partitionBy("batch_id", *PARTITION_KEY).orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(batch.rowsBetween(Window.unboundedPreceding, -1))
    # What a range adds to the earlier ones of its batch.
    begins = F.greatest("from_offset", F.coalesce(reached, F.col("from_offset")))
    own = ranges.select(*PARTITION_KEY, begins.alias("begins"), "until_offset").where("begins < until_offset")
    steps = own.select(
        *PARTITION_KEY,
        F.inline(F.expr("array(struct(begins as offset, 1L as step), struct(until_offset as offset, -1L as step))")),
        F.lit(0).cast("bigint").alias("records"),
    )
    held = records.select(*PARTITION_KEY, "offset", F.lit(0).cast("bigint").alias("step"), F.lit(1).cast("bigint").alias("records"))
    places = steps.unionByName(held).groupBy(*PARTITION_KEY, "offset").agg(
        F.sum("step").alias("step"), F.sum("records").alias("records")
    )
    places = places.withColumn("chunk", floor_div(F.col("offset"), chunk))
    chunks = places.groupBy(*PARTITION_KEY, "chunk").agg(F.sum("step").alias("total"))
    before = Window.partitionBy(*PARTITION_KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*PARTITION_KEY, "chunk", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy(*PARTITION_KEY, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    taken = places.withColumn("local", F.sum("step").over(within)).join(carried, [*PARTITION_KEY, "chunk"])
    taken = taken.where("records > 0").withColumn("batches", F.col("local") + F.col("carried"))
    return taken.groupBy(*PARTITION_KEY).agg(
        F.sum("records").alias("records"),
        F.sum(F.when(F.col("batches") == 0, F.col("records")).otherwise(0)).alias("missed"),
        F.sum(F.when(F.col("batches") > 1, F.col("records")).otherwise(0)).alias("repeated"),
        F.sum(F.col("records") * F.col("batches")).alias("deliveries"),
    )
