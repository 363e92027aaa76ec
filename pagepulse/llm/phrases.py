"""Phrase collocation mining.

Words that stand together more often than their own counts explain, such as
the parts of a name, score high.  Candidates are found level by level: a
phrase of ``k`` words can be frequent only if both of its parts of ``k - 1``
words are.  Their hashes are summed first, which may admit too many phrases
but never misses one.  The most frequent candidates then go to all tasks as a
double-array trie of bounded size, which every text position follows at once;
the rarer ones are counted by their text in the same pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.phrase_trie import PhraseTrie
from pagepulse.storage import write_and_reread

# 1 for a blank, 2 for a character that ends a piece of text, 0 for a part of a word; of each byte.
KINDS = np.array([(chr(c) in " \t") + 2 * (chr(c) in ".,;:!?\n\x0b\x0c\r") for c in range(256)], np.uint8)
LOWER = np.array([c + 32 * (65 <= c <= 90) for c in range(256)], np.uint8)
# Bytes of text that are looked at together, bits of the filter of hashes and where a hash's two places in it begin,
# phrases that the trie holds at most, and groups in which each language's best phrases are found first.
CHUNK = 4 << 20
FILTER_BITS = 27
PLACES_AT = (64 - FILTER_BITS, 64 - 2 * FILTER_BITS)
TRIE_PHRASES = 1_000_000
RANK_GROUPS = 256
# One partition in so many spells the phrases that it has, before all others spell those still missing.
SPELL_FIRST = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of some text in order: their bytes, group and hash, and whether the next word is in the same piece."""

    words: pa.Array
    group: np.ndarray
    hashes: np.ndarray
    goes_on: np.ndarray


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * FACTOR
    return hashes ^ (hashes >> np.uint64(29))


def _split(data: np.ndarray, group_of: np.ndarray, group_hashes: np.ndarray, ends: np.ndarray, offset: int) -> Words:
    kinds = KINDS[data]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begins, stops = edges[::2], edges[1::2]
    breaks = np.cumsum(kinds == 2, dtype=np.int32)[begins]
    letters = LOWER[data[inside]]
    places = np.concatenate([[0], np.cumsum(stops - begins)])
    group = group_of[np.searchsorted(ends, begins + offset, side="right")]
    hashes = np.zeros(0, np.uint64)
    if len(begins):
        within = np.arange(len(letters)) - np.repeat(places[:-1], np.diff(places))
        powers = np.cumprod(np.full(int(np.diff(places).max()), FACTOR))
        hashes = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers[within], places[:-1])
        hashes = _mixed(hashes ^ group_hashes[group])
    buffers = [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(letters)]
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), buffers)
    return Words(words, group, hashes, np.diff(breaks, append=-1) == 0)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[bytes]]]:
    """The words of all texts in bounded chunks, cut where a piece ends, with the names of their groups."""
    for batch in batches:
        groups = batch.column("lang").dictionary_encode()
        names = groups.dictionary.to_pylist()
        group_hashes = np.array([zlib.crc32(name) * int(FACTOR) % 2**64 for name in names], np.uint64)
        text = batch.column("text").cast(pa.large_binary())
        if not len(text):
            continue
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2], np.uint8)[: offsets[-1]]
        group_of, begin = groups.indices.to_numpy(), int(offsets[0])
        while begin < len(data):
            stop = min(begin + CHUNK, len(data))
            while KINDS[data[stop - 1]] != 2:
                later = np.flatnonzero(KINDS[data[stop : stop + CHUNK]] == 2)
                stop = stop + int(later[0]) + 1 if len(later) else min(stop + CHUNK, len(data))
            yield _split(data[begin:stop], group_of, group_hashes, offsets[1:], begin), names
            begin = stop


def _levels(words: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the hash of the phrase that begins at each word, and whether it stays in its piece."""
    hashes, whole = words.hashes, np.ones(len(words.hashes), bool)
    yield hashes, whole
    for length in range(1, longest):
        whole = whole & np.append(whole[1:] & words.goes_on[:-1], False)[: len(whole)]
        hashes = _mixed(hashes * FACTOR + np.append(words.hashes[length:], np.zeros(length, np.uint64))[: len(hashes)])
        yield hashes, whole


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.arange(len(hashes))
    for begin in PLACES_AT:
        place = hashes[found] >> np.uint64(begin) & np.uint64((1 << FILTER_BITS) - 1)
        found = found[(bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0]
    inside = np.zeros(len(hashes), bool)
    inside[found] = True
    return inside


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """Two bits for parts of each hash: of fixed size, however many hashes there are."""
    places = hashes.select(
        F.explode(
            F.array(*(F.shiftrightunsigned("hash", begin).bitwiseAND((1 << FILTER_BITS) - 1) for begin in PLACES_AT))
        ).alias("place")
    )
    rows = places.groupBy(F.expr("cast(place >> 6 as int)").alias("row")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")
    )
    found = rows.toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["row"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _frequent_hashes(texts: DataFrame, length: int, parts: DataFrame | None, min_count: int) -> DataFrame:
    """``hash, n`` of all phrases of ``length`` words found ``min_count`` times or more, among few others.

    ``parts`` has the hashes of the frequent phrases that are one word shorter.
    """
    known = None if parts is None else texts.sparkSession.sparkContext.broadcast(_filter_of(parts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _chunks(batches):
            *shorter, (hashes, whole) = _levels(words, length)
            if known is not None:
                frequent = _in_filter(known.value, shorter[-1][0])
                whole = whole & frequent & np.append(frequent[1:], False)[: len(whole)]
            found, n = np.unique(hashes[whole], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    sums = texts.mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    return write_and_reread(sums.where(F.col("n") >= min_count), "phrase-hashes")


def candidate_hashes(texts: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``hash, n`` of every phrase of up to ``longest`` words that can reach ``min_count``."""
    levels: list[DataFrame] = []
    for length in range(1, longest + 1):
        levels.append(_frequent_hashes(texts, length, levels[-1] if levels else None, min_count))
    hashes = levels[0]
    for level in levels[1:]:
        hashes = hashes.union(level)
    return hashes


def _most_frequent(hashes: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """The hashes above some count, ``limit`` of them at most, and whether these are all."""
    bins = hashes.groupBy(F.floor(8 * F.log2("n")).alias("bin")).agg(F.min("n").alias("least"), F.count("n").alias("size"))
    least, size = None, 0
    for row in sorted(bins.collect(), reverse=True):  # a few hundred rows at most
        size += row["size"]
        if size > limit:
            return hashes.where(F.lit(False) if least is None else F.col("n") >= least), False
        least = row["least"]
    return hashes, True


def _phrases_at(words: Words, names: list[bytes], begins: np.ndarray, length: int) -> list[pa.Array]:
    """Language and text of the phrases of ``length`` words that begin at the given words."""
    parts = [words.words.take(pa.array(begins + i)) for i in range(length)]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
    return [pa.array(names, pa.binary()).take(pa.array(words.group[begins])), phrases.cast(pa.binary())]


def _spelled_in(texts: DataFrame, hashes: DataFrame, longest: int) -> DataFrame:
    """``hash, lang, phrase`` of the phrases in ``texts`` with these hashes, once for each partition that has them."""
    wanted = texts.sparkSession.sparkContext.broadcast(_filter_of(hashes))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.zeros(0, np.uint64)
        for words, names in _chunks(batches):
            for length, (hashes, whole) in enumerate(_levels(words, longest), 1):
                here = np.flatnonzero(whole & _in_filter(wanted.value, hashes))
                found, first = np.unique(hashes[here], return_index=True)
                new = ~np.isin(found, spelled, assume_unique=True)
                spelled = np.concatenate([spelled, found[new]])
                phrases = _phrases_at(words, names, here[first[new]], length)
                yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), *phrases], ["hash", "lang", "phrase"])

    spelled = texts.mapInArrow(spell, "hash bigint, lang binary, phrase binary")
    return spelled.join(hashes.select("hash").distinct(), "hash", "left_semi")


def _spelled(texts: DataFrame, hashes: DataFrame, longest: int) -> DataFrame:
    """``lang, phrase`` of the phrases with these hashes.

    A frequent phrase is in most partitions, and each of them would write its
    text. So a few partitions begin, and all look for what these do not have.
    """
    some = texts.where(F.spark_partition_id() % SPELL_FIRST == 0)
    first = write_and_reread(_spelled_in(some, hashes, longest).distinct(), "phrase-texts")
    others = _spelled_in(texts, hashes.join(first, "hash", "left_anti"), longest)
    return first.union(others).select("lang", "phrase").distinct()


def _counted(texts: DataFrame, trie: PhraseTrie, longest: int, others: DataFrame | None) -> DataFrame:
    """``lang, phrase, n`` of every phrase on the trie's paths; the empty phrase stands for all words of a language.

    ``others`` has hashes of phrases to count as well: those off the trie's paths are grouped by their text.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(trie)
    wanted = None if others is None else context.broadcast(_filter_of(others))
    columns = ["state", "lang", "phrase", "n"]

    def named(langs: pa.Array, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.int64()), langs, phrases, pa.array(n)], columns)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        counts = np.zeros(len(trie.base), np.int64)
        for words, names in _chunks(batches):
            states = trie.group_states(names)[words.group]
            counts += np.bincount(states[states >= 0], minlength=len(counts))
            absent = np.bincount(words.group[states < 0], minlength=len(names))
            langs = pa.array([name for name, n in zip(names, absent) if n], pa.binary())
            yield named(langs, pa.array([b""] * len(langs), pa.binary()), absent[absent > 0])
            codes = trie.codes(words.words)
            for length, (hashes, whole) in enumerate(_levels(words, longest)):
                following = np.append(codes[length:], np.full(length, -1))[: len(codes)]
                states = trie.follow(np.where(whole, states, -1), following)
                counts += np.bincount(states[states >= 0], minlength=len(counts))
                if wanted is not None:
                    begins = np.flatnonzero(whole & (states < 0) & _in_filter(wanted.value, hashes))
                    yield named(*_phrases_at(words, names, begins, length + 1), np.ones(len(begins), np.int64))
        reached = np.flatnonzero(counts)
        nothing = pa.nulls(len(reached), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(reached), nothing, nothing, pa.array(counts[reached])], columns)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, phrases = shared.value.phrases(batch.column("state").to_numpy())
            yield pa.RecordBatch.from_arrays([langs, phrases, batch.column("n")], ["lang", "phrase", "n"])

    found = texts.mapInArrow(follow, "state bigint, lang binary, phrase binary, n bigint")
    sums = write_and_reread(found.groupBy("state", "lang", "phrase").agg(F.sum("n").alias("n")), "phrase-sums")
    spelled = sums.where("state is not null").select("state", "n").mapInArrow(spell, "lang binary, phrase binary, n bigint")
    counts = spelled.union(sums.where("state is null").select("lang", "phrase", "n"))
    return counts.select(F.col("lang").cast("string"), F.col("phrase").cast("string"), "n")


def phrase_counts(docs: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """``lang, phrase, n`` for all phrases of up to ``longest`` words found ``min_count`` times or more.

    The empty phrase has the number of all words of a language.  The most
    frequent phrases, ``TRIE_PHRASES`` at most, are in most texts and are
    counted with a trie; the others, however many, are grouped by their text
    in the same pass.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).cast("binary").alias("lang"),
        F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).cast("binary").alias("text"),
    )
    hashes = candidate_hashes(texts, longest, min_count)
    common, are_all = _most_frequent(hashes, TRIE_PHRASES)
    found = _spelled(texts, common, longest).toArrow()
    trie = PhraseTrie(found["lang"].combine_chunks(), found["phrase"].combine_chunks())
    counts = _counted(texts, trie, longest, None if are_all else hashes)
    return write_and_reread(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase-counts")


def collocations(
    docs: DataFrame, longest: int = 3, min_count: int = 10, inside_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs without spaces and tabs; ``. , ; : ! ?`` and line breaks
    end a piece, and phrases lie within pieces.  A-Z is lower-cased.  A phrase
    found ``a`` times is cut in two where that lowers its score
    ``floor(1000000 * a * a / (l * r))`` most; ``l`` and ``r`` are the counts
    of the parts, ``n`` that of all words of the language.  A phrase is left
    out if a longer one around it has ``inside_percent`` of its count or more.

    A NULL language counts as ``und``, a NULL text as empty; repeated rows
    count each time; other columns of any name are not read.
    """
    counts = phrase_counts(docs, longest, min_count)
    known = counts.select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    several = known.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    inner = several.where(F.size("words") > 2).select(
        "lang",
        "a",
        F.explode(
            F.expr(
                "flatten(transform(sequence(2, size(words) - 1), width -> transform(sequence(1, size(words) - width + 1),"
                " begin -> array_join(slice(words, begin, width), ' '))))"
            )
        ).alias("phrase"),
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    # Nothing lies around the longest phrases; the others are left out before they are scored.
    shorter = several.where(F.size("words") < longest).join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    )
    alone = several.where(F.size("words") >= longest).union(shorter.select(several.columns))

    def part(begin, size):
        return F.array_join(F.slice("words", begin, size), " ")

    cuts = alone.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "lang",
        "phrase",
        "a",
        "cut",
        part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.size("words")).alias("right"),
    )
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    a, l, r = (f"cast({count} as decimal(15,0))" for count in "alr")
    score = F.expr(f"cast(1000000 as decimal(7,0)) * {a} * {a} div ({l} * {r})")
    kept = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    )
    # A language's best phrases are among the best of its groups, so no task sorts all phrases of a language.
    order = (F.desc("best.score"), F.desc("a"), "phrase")
    groups = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    leading = kept.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    ranked = leading.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = known.where(F.col("phrase") == "").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
