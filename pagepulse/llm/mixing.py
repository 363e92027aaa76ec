"""Mix sources to target weights by Poisson replication.

A source's repetition rate is its target share over its share of the corpus.
Each document's number of copies is read off the Poisson distribution with
that mean at a point its own hash gives, so a rerun makes the same copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.storage import materialize

# A table of weights with more sources than this is joined by a shuffle, not broadcast.
BROADCAST_SOURCES = 10_000


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source, size``: characters of text in each source; a NULL source is one of its own."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``source, weight`` that lift small sources: the size to a power below one."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``source, rate`` by which each source reaches its share of a mix as large as the corpus."""
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    both = sizes.where("size > 0").join(weights.where("weight > 0"), F.col("source").eqNullSafe(F.col("named")))
    totals = both.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    share = F.col("weight") / F.lit(totals["all_weight"])
    return both.select("source", (share * F.lit(totals["all_size"]) / F.col("size")).alias("rate"))


def _with_poisson_table(rates: DataFrame) -> DataFrame:
    """Adds ``lowest`` and ``below``: the chance of at most ``lowest``, ``lowest + 1``, ... copies.

    The table spans twelve standard deviations to either side of the mean;
    what lies outside is less than a double can tell from zero.
    """
    return (
        rates.withColumn("lowest", F.expr("cast(greatest(0, floor(rate - 12 * sqrt(rate))) as bigint)"))
        .withColumn("highest", F.expr("cast(ceil(rate + 12 * sqrt(rate) + 20) as bigint)"))
        .withColumn(
            "sums",
            F.expr(
                """aggregate(sequence(lowest + 1, highest),
                    named_struct('term', 1D, 'sums', array(1D)),
                    (s, k) -> named_struct(
                        'term', s.term * rate / k,
                        'sums', concat(s.sums, array(element_at(s.sums, -1) + s.term * rate / k)))).sums"""
            ),
        )
        .select("source", "lowest", F.expr("transform(sums, s -> s / element_at(sums, -1))").alias("below"))
    )


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 42) -> DataFrame:
    """Copies of the rows of ``docs`` in a global random order, each source at its target weight.

    ``weights`` holds ``source, weight`` (any positive scale); sources without
    a weight are not part of the mix.  ``copy`` numbers the copies of a row
    from 1 and replaces a column of that name.  Repeated rows are drawn alike;
    NULL and empty texts are drawn at their source's rate; a source without
    any text has no rate and is left out.
    """
    table = materialize(_with_poisson_table(repetition_rates(source_sizes(docs), weights)))
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    columns = [c for c in docs.columns if c != "copy"]
    identity = F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))
    drawn = (
        docs.select(F.struct(*columns).alias("doc"))
        .join(table, F.col("doc.source").eqNullSafe(F.col("source")))
        .withColumn("identity", identity)
        # the hash's upper 53 bits as a number from 0 to 1
        .withColumn("point", F.expr("shiftrightunsigned(identity, 11) / 9007199254740992D"))
        .withColumn("copies", F.expr("lowest + size(filter(below, b -> b <= point))"))
    )
    copies = drawn.where("copies > 0").select(
        "doc", F.explode(F.expr("sequence(1L, copies)")).alias("copy"), "identity"
    )
    placed = copies.withColumn("place", F.xxhash64("identity", "copy", F.lit(seed)))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")
