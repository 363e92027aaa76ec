"""Score texts with a bigram language model laid out as a weighted backoff automaton.

A state is the word just read.  It has an arc, with a smoothed probability,
for every word that followed it in training, and a failure arc that leads,
at a weight, to the state without memory, where every word has an arc.

The model grows with the corpus, so no machine holds all of it.  Texts are
cut into blocks; each block counts its own words and word pairs, the counts
of all blocks meet in slices by hash, and each block gets back the totals of
exactly the words and pairs that occur in it.  Those are all the arcs that
its texts can follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.storage import write_and_reread

BLOCK_TOKENS = 1_500_000
SLICE_CHARS = 5_000_000
# Hashes of pairs keep their upper 48 bits: of n distinct pairs, n / 2**48 of them share a count with another.
PAIR_MASK = np.uint64(0xFFFFFFFFFFFF0000)
UNIGRAM_EXTRA = 0.1
# Two states that no word can name, because they hold a blank: before the first word, and the end of a text.
START, END = b" start", b" end"

BLOCKS = "block bigint, slice int, words binary, word_counts binary, pairs binary, pair_counts binary"
TEXTS = "doc_ids binary, no_id binary, held_out binary, lengths binary, tokens binary, vocabulary binary"
TOTALS = "block bigint, slice int, word_totals binary, pair_totals binary, slice_tokens bigint, slice_words bigint"
SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all first bytes first, then all second ones and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted hashes as their differences, whose upper bytes are mostly zero."""
    return pack(np.diff(keys, prepend=np.zeros(1, np.uint64)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of word hashes."""
    with np.errstate(over="ignore"):
        h = (left ^ (right >> np.uint64(29)) ^ (right << np.uint64(35))) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(32)) ^ right) * np.uint64(0xD6E8FEB86659FD93)
        return (h ^ (h >> np.uint64(32))) & PAIR_MASK


def _arcs(tokens: np.ndarray, lengths: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each token, each token's place among the block's pairs, and the pairs' sorted hashes."""
    before = np.concatenate([np.zeros(1, tokens.dtype), tokens[:-1]])
    before[np.cumsum(lengths) - lengths] = 0  # START
    pairs, place = np.unique(before.astype(np.int64) * len(vocabulary) + tokens, return_inverse=True)
    hashes = _mixed(vocabulary[pairs // len(vocabulary)], vocabulary[pairs % len(vocabulary)])
    order = np.argsort(hashes, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return before, rank[place], hashes[order]


def _sliced(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Where each of ``slices`` equal ranges of hash values begins in the sorted ``hashes``, and the end."""
    limits = [np.uint64((i << 64) // slices) for i in range(slices)]
    return np.append(np.searchsorted(hashes, np.array(limits, np.uint64)), len(hashes))


def _count_blocks(slices: int):
    """Task function: cut the texts into blocks and count each block's words and pairs."""

    def block_rows(block: int, vocabulary: dict, docs: list[tuple[int, bool, bool, np.ndarray]]) -> pd.DataFrame:
        words = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))
        lengths = np.array([len(d[3]) for d in docs], np.int64)
        tokens = np.concatenate([d[3] for d in docs])
        held_out = np.array([d[2] for d in docs])
        trained = np.repeat(~held_out, lengths)
        _, place, pairs = _arcs(tokens, lengths, words)
        pair_counts = np.bincount(place[trained], minlength=len(pairs)).astype(np.int32)
        order = np.argsort(words, kind="stable")
        word_counts = np.bincount(tokens[trained], minlength=len(words)).astype(np.int32)[order]
        ordered = words[order]
        word_edges, pair_edges = _sliced(ordered, slices), _sliced(pairs, slices)
        rows = []
        for i in range(slices):
            w, p = slice(*word_edges[i : i + 2]), slice(*pair_edges[i : i + 2])
            parts = (pack_sorted(ordered[w]), pack(word_counts[w]), pack_sorted(pairs[p]), pack(pair_counts[p]))
            rows.append((block, i, *parts, *[None] * 6))
        texts = (np.array([d[0] for d in docs], np.int64), np.array([d[1] for d in docs]), held_out, lengths, tokens, words)
        rows.append((block, None, *[None] * 4, *map(pack, texts)))
        return pd.DataFrame(rows, columns=_names(f"{BLOCKS}, {TEXTS}")).astype({"slice": "Int32"})

    class Vocabulary(dict):
        def __missing__(self, word: bytes) -> int:
            self[word] = place = len(self)
            return place

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = count(TaskContext.get().partitionId() << 32)
        vocabulary, docs, size = Vocabulary({START: 0, END: 1}), [], 0
        for batch in batches:
            for doc_id, held_out, text in zip(batch["doc_id"].astype(object), batch["held_out"], batch["text"]):
                words = text.encode("utf-8", "surrogatepass").lower().split()
                words.append(END)
                tokens = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
                docs.append((0 if pd.isna(doc_id) else int(doc_id), pd.isna(doc_id), bool(held_out), tokens))
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield block_rows(next(numbers), vocabulary, docs)
                    vocabulary, docs, size = Vocabulary({START: 0, END: 1}), [], 0
        if docs:
            yield block_rows(next(numbers), vocabulary, docs)

    return run


def _merge_slice(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one slice over all blocks; each block gets the totals of its own words and pairs."""
    totals = {}
    for keys, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
        parts = [unpack_sorted(k) for k in rows[keys]]
        added = np.concatenate([unpack(c, np.int32) for c in rows[counts]])
        distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(place, weights=added, minlength=len(distinct)).astype(np.int64)
        ends = np.cumsum([len(p) for p in parts])
        totals[keys] = (total, [pack(own) for own in np.split(total[place], ends[:-1])])
    known = totals["words"][0]
    return pd.DataFrame(
        {
            "block": rows["block"],
            "slice": rows["slice"],
            "word_totals": totals["words"][1],
            "pair_totals": totals["pairs"][1],
            "slice_tokens": int(known.sum()),
            "slice_words": int((known > 0).sum()),
        }
    )


def _score_blocks(n: int, v: int, strength: float):
    """Task function: walk every text of a block through the automaton."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                totals = sorted(row.totals, key=lambda t: t["slice"])
                lengths, tokens = unpack(row.lengths, np.int64), unpack(row.tokens, np.int32)
                vocabulary = unpack(row.vocabulary, np.uint64)
                seen = np.empty(len(vocabulary), np.int64)
                seen[np.argsort(vocabulary, kind="stable")] = np.concatenate(
                    [unpack(t["word_totals"], np.int64) for t in totals]
                )
                before, place, _ = _arcs(tokens, lengths, vocabulary)
                followed = np.concatenate([unpack(t["pair_totals"], np.int64) for t in totals])[place]
                # Every training text has one end, and so one start.
                visits = seen.copy()
                visits[0], visits[1] = seen[1], 0
                alone = (seen + UNIGRAM_EXTRA) / (n + UNIGRAM_EXTRA * (v + 1))
                failure = strength / (visits + strength)
                step = np.where(
                    followed > 0,
                    np.log10((followed + strength * alone[tokens]) / (visits[before] + strength)),
                    np.log10(failure)[before] + np.log10(alone)[tokens],
                )
                starts = np.cumsum(lengths) - lengths
                yield pd.DataFrame(
                    {
                        "doc_id": pd.arrays.IntegerArray(
                            unpack(row.doc_ids, np.int64), unpack(row.no_id, bool)
                        ),
                        "held_out": unpack(row.held_out, bool),
                        "n_tokens": lengths,
                        "n_known": np.add.reduceat((seen[tokens] > 0).astype(np.int64), starts),
                        "train_tokens": n,
                        "base_score": np.add.reduceat(np.log10(alone)[tokens], starts),
                        "score": np.add.reduceat(step, starts),
                    }
                )

    return run


def score_texts(docs: DataFrame, held_out: Column, strength: float = 500.0) -> DataFrame:
    """Log10 probability of every whole text of ``docs`` under a model of those not ``held_out``.

    Words are runs without ASCII blanks, A-Z in lower case, and every text
    ends with one more token.  ``base_score`` is the same under single-word
    frequencies.  ``n_known`` counts tokens that training holds.  ``strength``
    is the weight, in words, of single-word frequencies against what followed
    a word in training.  NULL texts count as empty: just the end token.
    Repeated rows and rows without ``doc_id`` are scored one by one; a NULL in
    ``held_out`` counts as training.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    counted = write_and_reread(
        texts.mapInPandas(_count_blocks(16 + chars // SLICE_CHARS), f"{BLOCKS}, {TEXTS}"), "block-counts"
    )
    slices = counted.where("slice is not null").select(*_names(BLOCKS))
    totals = write_and_reread(slices.groupBy("slice").applyInPandas(_merge_slice, TOTALS), "block-totals")
    size = (
        totals.groupBy("slice")
        .agg(F.first("slice_tokens").alias("tokens"), F.first("slice_words").alias("words"))
        .agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0)))
        .first()
    )
    own = totals.groupBy("block").agg(F.collect_list(F.struct("slice", "word_totals", "pair_totals")).alias("totals"))
    blocks = counted.where("slice is null").select("block", *_names(TEXTS)).join(own, "block")
    return blocks.drop("block").mapInPandas(_score_blocks(*size, strength), SCORES)
