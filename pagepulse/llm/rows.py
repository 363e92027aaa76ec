"""Keys that tell the rows of a table of documents apart, also without ids or with repeated ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.storage import write_and_reread

# Stands for a missing doc_id in an order by ids: the last of all.
NO_ID = (1 << 63) - 1


def with_safe_names(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` with plain names for all columns but ``doc_id`` and ``text``, so that none clashes with its own."""
    safe = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    names = dict(zip(safe, docs.columns))
    result = operator(docs.toDF(*safe))
    return result.toDF(*(names.get(c, c) for c in result.columns))


def content_hash(docs: DataFrame) -> Column:
    """A hash of all columns of a row."""
    return F.xxhash64("text", F.struct(*(F.col(c) for c in docs.columns if c != "text")).cast("string"))


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__doc, __row``, a pair that no two rows share.

    ``__doc`` is the ``doc_id``, or ``NO_ID``.  ``__row`` is zero where that
    is enough; otherwise it is a hash of the row and its number among equal rows.
    """
    ids = docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("__shared")).count()
    shared = write_and_reread(ids.where("count > 1").select("__shared"), "shared-ids")
    marked = docs.withColumn("__doc", F.coalesce("doc_id", F.lit(NO_ID))).join(
        shared, F.col("doc_id") == F.col("__shared"), "left"
    )
    several = F.col("doc_id").isNull() | F.col("__shared").isNotNull()
    alone = marked.where(~several).drop("__shared").withColumn("__row", F.lit(0).cast("bigint"))
    equal = Window.partitionBy("__doc", "__row").orderBy("__doc")
    others = marked.where(several).drop("__shared").withColumn("__row", content_hash(docs))
    return alone.unionByName(others.withColumn("__row", F.xxhash64("__row", F.row_number().over(equal))))
