"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree on all but
``radius`` of any blocks the bits are cut into.  Fingerprints are therefore
sharded by every choice of agreeing blocks, and each shard holds a BK-tree:
children are keyed by their Hamming distance to the parent, and a search
follows only the edges within the radius.  Each tree lives in the task that
holds its shard, because all trees together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.components import connected_components
from pagepulse.llm.rows import NO_ID, content_hash, with_safe_names
from pagepulse.storage import materialize

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, as an unsigned 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a bigint) of every row of ``docs``, and ``__row`` if it has that."""
    row = [c for c in docs.columns if c == "__row"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            ids = batch["doc_id"].astype("Int64")
            yield pd.DataFrame({"doc_id": ids, "fingerprint": found.view(np.int64)} | {c: batch[c] for c in row})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *row)
    return texts.mapInPandas(run, ", ".join(f"{c} bigint" for c in ("doc_id", "fingerprint", *row)))


class BKTree:
    """Integers by Hamming distance: a child hangs on the edge that names its distance to the parent."""

    def __init__(self, radius: int):
        self.radius = radius
        self.root: tuple[int, dict] | None = None

    def link(self, value: int) -> list[int]:
        """Add ``value``; the earlier values within the radius."""
        if self.root is None:
            self.root = (value, {})
            return []
        near, open_nodes = [], [self.root]
        while open_nodes:
            other, children = open_nodes.pop()
            distance = (value ^ other).bit_count()
            if distance <= self.radius:
                near.append(other)
            for edge in range(max(1, distance - self.radius), distance + self.radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])
        other, children = self.root
        while (distance := (value ^ other).bit_count()) in children:
            other, children = children[distance]
        if distance:
            children[distance] = (value, {})
        return near


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the values of one shard into the same groups as all its close pairs do."""
    tree, parent, links = BKTree(radius), {}, []

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for value in values:
        parent[value] = value
        for other in tree.link(value):
            a, b = root(value), root(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
    return links


def close_fingerprints(distinct: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Links ``a, b`` between fingerprints within ``radius`` bits, enough to connect every group.

    A shard's members differ only in the bits of ``radius`` blocks, so its
    size has a bound that does not depend on the input (2**22 for the
    defaults), and in practice groups of near copies spread over many shards.
    """
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    masks = []
    for left_out in combinations(range(blocks), radius):
        mask = sum(((1 << int(edges[i + 1])) - (1 << int(edges[i]))) for i in range(blocks) if i not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(
        *(
            F.struct(F.lit(i).cast("short").alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("bits"))
            for i, m in enumerate(masks)
        )
    )
    shards = (
        distinct.select("fingerprint", F.explode(keys).alias("shard"))
        .groupBy("shard.mask", "shard.bits")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = (1 << BITS) - 1
        for batch in batches:
            links = [
                link for members in batch["members"] for link in shard_links([int(m) & full for m in members], radius)
            ]
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return shards.select("members").mapInPandas(run, "a bigint, b bigint").distinct()


def with_components(distinct: DataFrame, radius: int, blocks: int) -> DataFrame:
    """``distinct`` fingerprints with ``component``, which those linked within ``radius`` bits share."""
    groups = connected_components(close_fingerprints(distinct, radius, blocks))
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        *(distinct[c] for c in distinct.columns), F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, blocks: int = 6) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits.  ``component_id`` is the
    smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``radius`` bits.  NULL and empty texts have the fingerprint zero and are
    linked like any other.  Repeated rows share their component; rows with a
    NULL ``doc_id`` belong to groups but never name one.
    """
    signed = materialize(fingerprints(docs.select("doc_id", "text"), shingle_words))
    distinct = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    grouped = with_components(distinct, radius, blocks)
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2, blocks: int = 6) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays.

    That is the one with the smallest ``doc_id``, then the smallest
    fingerprint and hash of the row.  A row without a ``doc_id`` stays only
    where its whole group has none.  Rows of different groups all stay, even
    if they share a ``doc_id``.
    """
    return with_safe_names(docs, lambda rows: _one_per_group(rows, shingle_words, radius, blocks))


def _one_per_group(docs: DataFrame, shingle_words: int, radius: int, blocks: int) -> DataFrame:
    rows = docs.withColumn("__row", content_hash(docs))
    key = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("__doc"), "fingerprint", "__row")
    distinct = materialize(fingerprints(rows, shingle_words).groupBy("fingerprint").agg(F.min(key).alias("first")))
    grouped = with_components(distinct, radius, blocks)
    kept = grouped.groupBy("component").agg(F.min("first").alias("first")).select("first.__doc", "first.__row")
    keyed = rows.withColumn("__doc", F.coalesce("doc_id", F.lit(NO_ID)))
    return keyed.join(kept, ["__doc", "__row"], "left_semi").dropDuplicates(["__doc", "__row"]).select(*docs.columns)
