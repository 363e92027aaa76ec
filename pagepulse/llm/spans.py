"""Substring dedup by sliding sentence spans.

Every run of several consecutive sentences is hashed and looked for in all
documents.  The first document that holds a span keeps it; everywhere else
the sentences that it covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.rows import with_keys, with_safe_names

# Words without a sentence end among which one cut is certain; a power of two.
WINDOW = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Of each character up to the last blank one: 1 for blank, 2 for the end of a sentence, 3 for both.
KINDS = np.array([chr(c).isspace() + 2 * (chr(c) in ".!?\n") for c in range(0x3002)], np.uint8)


def cut(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``edges, starts, hashes``: where each sentence begins, in characters and in words, and every word's hash.

    A sentence ends after ``.``, ``!``, ``?`` or a line break, and after the
    word with the smallest hash (the last of equals) in every window of
    ``WINDOW`` words within it.  So none has more than ``WINDOW`` words, and a
    passage is cut alike wherever it stands, even in the middle of a longer
    sentence: only before its first and after its last common cut, which are
    at most ``WINDOW`` words from its edges, can the cuts differ.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KINDS[np.minimum(chars, len(KINDS) - 1)]
    blank, mark = (kinds & 1) > 0, kinds == 2
    begins = ~blank
    begins[1:] &= blank[:-1] | (mark[:-1] & ~mark[1:])
    words = np.flatnonzero(begins)
    if not len(words):
        return np.array([0, len(text)][: 1 + bool(text)]), np.zeros(1 + bool(text), np.int64), np.zeros(0, np.uint64)
    ends = np.logical_or.reduceat(kinds >= 2, words)
    ends[-1] = True
    lengths = np.diff(words, append=len(chars))
    places = np.arange(words[0], len(chars)) - np.repeat(words, lengths)
    letters = np.where(blank, 0, chars)[words[0] :] * powers(BASE, int(lengths.max()))[places]
    hashes = np.add.reduceat(letters, words - words[0])
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE)
    hashes ^= hashes >> np.uint64(29)
    if len(words) >= WINDOW:
        # The lower half makes the last of equal words the smallest and tells where it stands.
        smallest = (hashes << np.uint64(32)) | np.arange(len(words), 0, -1).astype(np.uint64)
        width = 1
        while width < WINDOW:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        sentence = np.cumsum(ends) - ends
        smallest = smallest[sentence[: len(smallest)] == sentence[WINDOW - 1 :]]
        ends[len(words) - (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    starts = np.concatenate([[0], np.flatnonzero(ends) + 1])
    return np.concatenate([[0], words[starts[1:-1]], [len(text)]]), starts, hashes


def powers(base: int, n: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``n``, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def sentences(text: str) -> list[str]:
    """The sentences of ``text`` as :func:`cut` finds them; joined together they are the text again."""
    edges = cut(text)[0].tolist()
    return [text[i:j] for i, j in zip(edges, edges[1:])]


def span_hashes(
    starts: np.ndarray, hashes: np.ndarray, min_sentences: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, end, hash`` of the shortest spans of enough sentences and words from each sentence on and up to each."""
    n = len(starts) - 1
    ends = np.maximum(np.searchsorted(starts, starts[:-1] + min_words), np.arange(n) + min_sentences)
    firsts = np.minimum(np.searchsorted(starts, starts[1:] - min_words, "right"), np.arange(2, n + 2) - min_sentences) - 1
    from_each, up_to_each = np.flatnonzero(ends <= n), np.flatnonzero(firsts >= 0)
    # Sorted by place, each pair once.
    pairs = np.unique(
        np.concatenate([from_each * (n + 1) + ends[from_each], firsts[up_to_each] * (n + 1) + up_to_each + 1])
    )
    firsts, ends = np.divmod(pairs, n + 1)
    # A span's hash is a polynomial in its words' hashes: a difference of prefix sums, divided by the power of the
    # place where it begins.
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, len(hashes))[1:], dtype=np.uint64)])
    a, b = starts[firsts], starts[ends]
    found = (prefix[b] - prefix[a]) * powers(INVERSE, len(hashes))[a] + (b - a).astype(np.uint64)
    return firsts, ends, found.view(np.int64)


def _spans(rows: DataFrame, min_sentences: int, min_words: int) -> DataFrame:
    """``__doc, __row, span``: the distinct spans of each row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(span_hashes(*cut(text)[1:], min_sentences, min_words)[2]) for text in batch["text"]]
            counts = [len(f) for f in found]
            keys = {c: np.repeat(batch[c].to_numpy(np.int64), counts) for c in ("__doc", "__row")}
            yield pd.DataFrame(keys | {"span": np.concatenate([np.zeros(0, np.int64), *found])})

    texts = rows.where(F.col("text").isNotNull()).select("__doc", "__row", "text")
    return texts.mapInPandas(run, "__doc bigint, __row bigint, span bigint")


def repeated_spans(rows: DataFrame, min_sentences: int = 3, min_words: int = 20) -> DataFrame:
    """``__doc, __row, spans``: for each row, its spans that a row with a smaller key holds too.

    Finding the spans again takes less disk than keeping them for the join.
    """
    spans = _spans(rows, min_sentences, min_words)
    first = spans.groupBy("span").agg(F.min("__doc").alias("first_doc"), F.count("*").alias("n")).where("n > 1")
    later = spans.join(first, "span").where("__doc > first_doc")
    # Among rows that share an id, or have none, the smallest __row comes first.
    sharing = _spans(rows.where("__row != 0"), min_sentences, min_words)
    smallest = sharing.groupBy("__doc", "span").agg(F.min("__row").alias("first_row"), F.count("*").alias("n")).where("n > 1")
    tied = sharing.join(smallest, ["__doc", "span"]).where("__row > first_row")
    found = later.select("__doc", "__row", "span").unionByName(tied.select("__doc", "__row", "span"))
    return found.groupBy("__doc", "__row").agg(F.collect_set("span").alias("__spans"))


def remove_repeated_spans(docs: DataFrame, min_sentences: int = 3, min_words: int = 20) -> DataFrame:
    """``docs`` without the sentences that a non-first repeated span covers.

    A span is the shortest run of at least ``min_sentences`` sentences and
    ``min_words`` words from one sentence on or up to one.  The document with the smallest
    ``doc_id`` keeps a span, at its first place there.  ``n_sentences`` and
    ``n_removed`` are added (replacing columns of those names), other columns
    stay.  NULL and empty texts stay as they are, and so do texts shorter
    than a span.  Every row is a document of its own, also where rows share a
    ``doc_id`` or have none; those without one come last.
    """
    others = docs.drop("n_sentences", "n_removed")
    return with_safe_names(others, lambda rows: _without_repeated_spans(rows, min_sentences, min_words))


def _without_repeated_spans(docs: DataFrame, min_sentences: int, min_words: int) -> DataFrame:
    added = "n_sentences bigint, n_removed bigint"
    kept_columns, schema = docs.columns, docs.schema
    keyed = with_keys(docs)
    rows = keyed.join(repeated_spans(keyed, min_sentences, min_words), ["__doc", "__row"], "left").select(
        "text", "__spans", F.struct(*(c for c in kept_columns if c != "text")).alias("__rest")
    )

    def clean(text: str | None, repeated: np.ndarray | None) -> tuple[str | None, int, int]:
        edges, starts, words = cut(text or "")
        first, end, hashes = span_hashes(starts, words, min_sentences, min_words)
        again = np.ones(len(hashes), bool)
        again[np.unique(hashes, return_index=True)[1]] = False  # the first place of each span within the text
        if repeated is not None:
            again |= np.isin(hashes, np.asarray(repeated, np.int64))
        if not again.any():
            return text, len(edges) - 1, 0
        changes = np.zeros(len(edges), np.int64)
        np.add.at(changes, first[again], 1)
        np.add.at(changes, end[again], -1)
        covered = np.cumsum(changes)[:-1] > 0
        kept = "".join(text[i:j] for i, j, c in zip(edges, edges[1:], covered) if not c)
        return kept, len(covered), int(covered.sum())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cleaned = [clean(t, s) for t, s in zip(batch["text"], batch["__spans"])]
            out = pd.DataFrame(cleaned, columns=["text", "n_sentences", "n_removed"])
            yield out.assign(__rest=batch["__rest"])

    rest = rows.schema["__rest"].dataType.simpleString()
    cleaned = rows.mapInPandas(run, f"text string, {added}, __rest {rest}")
    columns = [F.col("text") if f.name == "text" else F.col("__rest").getField(f.name).alias(f.name) for f in schema]
    return cleaned.select(*columns, "n_sentences", "n_removed")
