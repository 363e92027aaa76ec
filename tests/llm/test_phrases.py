"""Phrase collocations against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagepulse.llm import phrases
from pagepulse.llm.phrase_trie import PhraseTrie

DOCS = "doc_id bigint, lang string, text string, phrase string, n bigint"


def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(7)
    words = ["New", "York", "city", "the", "a", "b", "é日", "x" * 300, "old\xa0man"]
    made = [
        (rng.choice(["en", "de", None, "", "a b"]), "".join(rng.choice(words) + rng.choice(["  ", " ", "\t", ". ", "\r\n"]) for _ in range(300)))
        for _ in range(40)
    ]
    return [*made, made[0], ("en", None), ("en", ""), ("xx", " \n ."), ("en", "the New York city " * 3000)]


def counted(rows) -> dict[str, Counter]:
    found: dict[str, Counter] = {}
    for lang, text in rows:
        counts = found.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[""] += len(words)
            counts.update(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return found


def best(lang: str, counts: Counter, top: int) -> list[tuple]:
    frequent = {p: a for p, a in counts.items() if a >= 10 and " " in p}
    covered = {
        inner
        for p, a in frequent.items() if p.count(" ") == 2
        for inner in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1]) if 100 * a >= 50 * counts[inner]
    }
    rows = []
    for p, a in frequent.items():
        words = p.split(" ")
        cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
        score, cut = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
        if p not in covered:
            rows.append((-score, -a, p.encode(), *cuts[cut]))
    return [
        (lang, i + 1, p.decode(), -a, left, right, counts[""], -score)
        for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])
    ]


@pytest.mark.parametrize("limits", [{}, {"CHUNK": 1000, "TRIE_PHRASES": 40}], ids=["whole", "in small parts"])
def test_collocations_equal_plain_counting(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    docs = spark.createDataFrame([(i, *row, "x", 5) for i, row in enumerate(texts())], DOCS).repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=50).collect())
    want = [row for lang, counts in counted(texts()).items() for row in best(lang, counts, 50)]
    assert got == sorted(want) and len(got) > 100


def test_one_trie_is_enough_for_any_number_of_phrases(spark, monkeypatch):
    built = []
    monkeypatch.setattr(phrases, "PhraseTrie", lambda *columns: built.append(len(columns[0])) or PhraseTrie(*columns))
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 5)
    # made-up texts: the words of the second language are all too rare for the trie
    rows = [("en", "a b c d e f g. " * 40), ("de", "x y z. " * 12)]
    docs = spark.createDataFrame([(i, *row, "x", 5) for i, row in enumerate(rows)], DOCS)
    got = {(r.lang, r.phrase): r.n for r in phrases.phrase_counts(docs).collect()}
    want = {(lang, p): n for lang, counts in counted(rows).items() for p, n in counts.items() if n >= 10}
    assert got == want and len(built) == 1 and built[0] <= 5


def test_few_partitions_spell_the_phrases_that_all_have(spark, monkeypatch):
    spelled, spell = [], phrases._spelled_in
    monkeypatch.setattr(phrases, "_spelled_in", lambda *args: spelled.append(spell(*args)) or spelled[-1])
    text = F.when(F.col("id") == 5, "only here. " * 10).otherwise("a b c")
    docs = spark.range(0, 16, 1, 16).select(F.lit("en").alias("lang"), text.alias("text"))
    got = {r.phrase for r in phrases.phrase_counts(docs).collect()}
    assert got == {"", "a", "b", "c", "a b", "b c", "a b c", "only", "here", "only here"}
    # six phrases in two of sixteen partitions, and then the three that these do not have
    assert sum(found.count() for found in spelled) == 6 * 2 + 3


def test_products_beyond_64_bits_stay_exact(spark, monkeypatch):
    # counts as only a huge corpus has them
    rows = [("en", "", 10**13), ("en", "a", 4 * 10**12 + 1), ("en", "b", 3 * 10**12 + 7), ("en", "a b", 2 * 10**12 + 9)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n bigint")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    got = phrases.collocations(counts).first()
    assert got.score == 1_000_000 * rows[3][2] ** 2 // (rows[1][2] * rows[2][2])


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_trie_tells_phrases_and_groups_apart():
    rng = random.Random(1)
    made = {(rng.choice(["en", "de"]), " ".join(str(rng.randint(0, 2000)) for _ in range(rng.randint(1, 3)))) for _ in range(3000)}
    groups, names = (pa.array([row[i].encode() for row in sorted(made)], pa.binary()) for i in (0, 1))
    trie = PhraseTrie(groups, names)
    states = trie.group_states(groups.to_pylist())
    for i, name in enumerate(names.to_pylist()):
        state = states[i : i + 1]
        for word in name.split(b" "):
            state = trie.follow(state, trie.codes(pa.array([word], pa.large_binary())))
        states[i] = state[0]
    assert (states >= 0).all() and len(set(states)) == len(made)
    found = zip(*(column.to_pylist() for column in trie.phrases(states)))
    assert [(g.decode(), p.decode()) for g, p in found] == sorted(made)
    assert trie.follow(states[:1], trie.codes(pa.array([b"absent"], pa.large_binary())))[0] == -1


def test_trie_is_built_in_little_memory():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 20_000, (100_000, 3)).astype(str)
    phrases = pa.array([" ".join(row).encode() for row in words], pa.binary())
    groups = pa.array([b"en"] * len(phrases), pa.binary())
    tracemalloc.start()
    PhraseTrie(groups, phrases)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 600 * len(phrases)
