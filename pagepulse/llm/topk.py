"""Exact top-k search by inner product over length buckets.

Vectors are ordered by length and cut into buckets of similar length.  A
query's k-th best score so far, divided by its own length and a bucket's
longest vector, is the cosine that a bucket's vectors must reach.  Where that
bound is sharp, vectors are pruned by single coordinates, otherwise by their
length; the products of the rest are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.storage import materialize, write_and_reread

BUCKET_ROWS = 4096
# Packed queries that are broadcast at a time; more queries take more passes over the buckets.
BROADCAST_BYTES = 32 << 20
# A cosine from which single coordinates prune better than the length.
SHARP_COSINE = 0.3
FOCUS_COORDINATES = 6

PACKED = "block bigint, dims int, n int, longest double, rows binary, ids binary, vectors binary"
HITS = "query_row bigint, vec_id bigint, score bigint"


def whole_numbers(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, vector, dims, length``: every component times ``scale``, rounded down.

    Vectors that are NULL or hold a NULL, infinite or undefined component are
    left out, and so are rows without an id.  Rows may share an id.
    """
    component = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall("components", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.select(F.col(id_col).cast("bigint").alias("vec_id"), component.alias("components"))
        .where(F.col("vec_id").isNotNull() & F.col("components").isNotNull() & finite)
        .select("vec_id", F.transform("components", lambda x: F.floor(x * scale)).alias("vector"))
        .withColumn("dims", F.size("vector"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))
    )


def _packed(vectors: DataFrame) -> DataFrame:
    """Rows of up to ``BUCKET_ROWS`` vectors of one dimension and similar length, longest first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for dims, rows in batch.groupby("dims"):
                for start in range(0, len(rows), BUCKET_ROWS):
                    part = rows.iloc[start : start + BUCKET_ROWS]
                    values = np.array(part["vector"].tolist(), np.int64).reshape(len(part), dims)
                    keys = [part[key].to_numpy(np.int64).tobytes() for key in ("row", "vec_id")]
                    row = (block, dims, len(part), part["length"].max(), *keys, values.tobytes())
                    yield pd.DataFrame([row], columns=[c.split()[0] for c in PACKED.split(", ")])
                    block += 1

    # The id keeps many vectors of one length from meeting in one partition.
    order = ["dims", F.desc("length"), "vec_id", "row"]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, PACKED)


def bucket_hits(
    query_rows: np.ndarray,
    queries: np.ndarray,
    floors: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[tuple[int, int, int]]:
    """``(query's row, vector's id, score)``: each query's up to ``k`` best of one bucket that reach its floor."""
    values, lengths = vectors.astype(np.float64), np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    query_lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    longest = lengths.max()
    # Below this bound a double holds every product and sum exactly.
    if longest * query_lengths.max() >= 2.0**52:
        values = vectors
    units = (vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
    hits = []
    for query_row, query, length, floor in zip(query_rows.tolist(), queries, query_lengths, floors):
        reach = length * longest
        if floor > reach * (1 + 1e-9):
            continue
        keep = rows != query_row
        cosine = floor / reach - 1e-9 if reach > 0 else 0.0
        if cosine >= SHARP_COSINE:
            unit = query / length
            for axis in np.argsort(-np.abs(unit))[:FOCUS_COORDINATES]:
                # Unit vectors within the angle of that cosine lie in this range on each axis.
                spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[axis] ** 2))) + 1e-9
                low = unit[axis] * cosine - spread if unit[axis] > -cosine else -2.0
                high = unit[axis] * cosine + spread if unit[axis] < cosine else 2.0
                keep &= (units[axis] >= low) & (units[axis] <= high)
        elif cosine > 0:
            keep &= lengths >= floor / length * (1 - 1e-9)
        places = np.flatnonzero(keep)
        scores = (values[places] @ query.astype(values.dtype)).astype(np.int64)
        reached = scores >= floor
        places, scores = places[reached], scores[reached]
        best = np.lexsort((ids[places], -scores))[:k]
        hits += [(query_row, int(ids[places[i]]), int(scores[i])) for i in best]
    return hits


def _search(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Hits of packed queries in packed buckets of the same dimension.

    A task goes through its buckets one after the other, and the k-th best
    score that it has seen for a query is that query's floor from then on.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[int]] = {}
        for batch in batches:
            for r in batch.itertuples(index=False):
                query_rows, rows = np.frombuffer(r.query_rows, np.int64), np.frombuffer(r.rows, np.int64)
                floors = np.array([best[q][-1] if len(best.get(q, ())) == k else -np.inf for q in query_rows.tolist()])
                hits = bucket_hits(
                    query_rows,
                    np.frombuffer(r.query_vectors, np.int64).reshape(len(query_rows), r.dims),
                    floors,
                    rows,
                    np.frombuffer(r.ids, np.int64),
                    np.frombuffer(r.vectors, np.int64).reshape(len(rows), r.dims),
                    k,
                )
                for query_row, _, score in hits:
                    best[query_row] = sorted([*best.get(query_row, ()), score], reverse=True)[:k]
                yield pd.DataFrame(hits, columns=["query_row", "vec_id", "score"], dtype="int64")

    return buckets.join(F.broadcast(queries), "dims").mapInPandas(run, HITS)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with all other rows.

    ``vectors`` comes from :func:`whole_numbers`; ``is_query`` picks the
    queries among its rows.  Equal scores go to the smaller ``vec_id``.  Only
    vectors of the same dimension are compared, so a query may have fewer
    than ``k`` results.  Rows that share an id are candidates and queries of
    their own: a query leaves out just its own row.  Queries are broadcast in parts of a bounded size,
    each of which takes one pass over the buckets.
    """
    vectors = materialize(vectors.withColumn("row", F.monotonically_increasing_id()))
    buckets = write_and_reread(_packed(vectors), "buckets")
    queries = write_and_reread(_packed(vectors.where(is_query)), "queries").select(
        "dims", F.col("block").alias("query_block"), F.col("rows").alias("query_rows"), F.col("vectors").alias("query_vectors")
    )
    hits = vectors.sparkSession.createDataFrame([], HITS)
    part, size = [], 0
    sizes = queries.select("query_block", F.length("query_rows") + F.length("query_vectors")).collect()
    for i, (block, length) in enumerate(sizes):
        part.append(block)
        size += length
        if size >= BROADCAST_BYTES or i == len(sizes) - 1:
            hits = hits.union(_search(queries.where(F.col("query_block").isin(part)), buckets, k))
            part, size = [], 0
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = vectors.where(is_query).select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"))
    return ranked.join(ids, "query_row").select("query_id", "rank", "vec_id", "score")
