"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens get the log-odds of toxic against clean documents, with an informative
Dirichlet prior.  A linear scan finds every maximal-scoring segment of a text.
How likely a clean text of that length holds such a segment follows from
extreme-value statistics; the surprise of all significant segments together
gives the document's score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUNCTUATION = ".,;:!?\"'()[]{}<>#*$%&|-_=+/\\~`^@"
# Inflected words share their first letters; such a stem speaks for words that training did not hold.
STEM_LETTERS = 5


def features(token: str) -> tuple[str, ...]:
    """The word of a token, and its stem if it has more letters."""
    word = token.strip(PUNCTUATION).lower()
    return (word, word[:STEM_LETTERS] + "*") if len(word) > STEM_LETTERS else (word,) if word else ()


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs; its size is bounded by the settings of :func:`fit`."""

    lexicon: dict[str, float]
    gap: float  # cost of every other token in a segment
    decay: float  # extreme-value parameters of segments in clean text: the scores' decay ...
    rate: float  # ... and how many start per token
    offset: float  # logistic calibration of a document's surprise
    slope: float


def segments(places: np.ndarray, scores: np.ndarray, gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, score)`` in one pass.

    ``places`` are the tokens with a positive score, ascending; every other
    token costs ``gap``.  A new token joins the last open segment before it
    whose start lies lower on the running total, if its end does too.
    """
    found: list[list[float]] = []  # first place, last place, total before, total after, nearest lower segment before
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= gap * (place - last - 1)
        last = place
        first, before, total = place, total, total + score
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                lower = int(found[lower][4])
            if lower < 0 or found[lower][3] >= total:
                found.append([first, place, before, total, lower])
                break
            first, before = int(found[lower][0]), found[lower][2]
            del found[lower:]
    return [(int(f[0]), int(f[1]), f[3] - f[2]) for f in found]


class _TokenScores(dict):
    """A token's score by its text, remembered for one task; the cache starts anew when it is full."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, token: str) -> float:
        score = next((self.lexicon[f] for f in features(token) if f in self.lexicon), 0.0)
        if len(self) >= 500_000:
            self.clear()
        self[token] = score
        return score


def passages(text: str, token_scores: dict[str, float], gap: float) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of tokens, and the maximal segments over them."""
    tokens = text.split()
    scores = np.fromiter(map(token_scores.__getitem__, tokens), np.float64, len(tokens))
    places = np.flatnonzero(scores > 0)
    return len(tokens), segments(places, scores[places], gap)


def surprise(n_tokens: int, found: list[tuple[int, int, float]], decay: float, rate: float) -> float:
    """Minus the log of the expected number of such segments in clean text, over all significant ones."""
    expected = math.log(rate * max(n_tokens, 1)) if found else 0.0
    return sum(max(0.0, decay * score - expected) for _, _, score in found)


def _feature_counts(rows: DataFrame) -> DataFrame:
    """``feature, toxic, clean``: how many documents of either label hold each feature."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[int(toxic)].update({f for token in set(text.split()) for f in features(token)})
            names = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"feature": names, "toxic": [counts[1][f] for f in names], "clean": [counts[0][f] for f in names]})

    partial = rows.select("text", "toxic").mapInPandas(run, "feature string, toxic bigint, clean bigint")
    return partial.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 50_000,
    calibration: int = 10_000,
    lexicon_size: int = 50_000,
    least_z: float = 3.0,
    least_odds: float = 1.5,
    prior: float = 50.0,
    gap: float = 0.05,
) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` holds ``doc_id, toxic`` (0 or 1; rows with a NULL are left
    out).  The lexicon keeps the ``lexicon_size`` most significant features
    with a z-score of at least ``least_z`` and log-odds of at least
    ``least_odds``, which everyday words of ordinary prose do not reach;
    ``calibration`` documents fit the last, logistic step.  Without documents of both labels every score is the
    share of toxic ones, or 0.
    """
    picked = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("pick", F.xxhash64("doc_id"))
        .orderBy("pick", "doc_id")
        .limit(sample)
    )
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    sizes = {r["toxic"]: r["count"] for r in picked.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, gap, 1.0, 1.0, 37.0 if toxic else -37.0, 0.0)
    # The prior gives each feature its share of all documents, worth `prior` documents.
    share = (F.col("toxic") + F.col("clean") + 0.5) / F.lit(toxic + clean + 1.0)
    with_prior = _feature_counts(rows).select(
        "feature", (F.col("toxic") + prior * share).alias("t"), (F.col("clean") + prior * share).alias("c")
    )
    odds = F.log(F.col("t") / (toxic + prior - F.col("t"))) - F.log(F.col("c") / (clean + prior - F.col("c")))
    lexicon = (
        with_prior.withColumn("odds", odds)
        .withColumn("z", F.col("odds") / F.sqrt(1 / F.col("t") + 1 / F.col("c")))
        .where((F.col("z") >= least_z) & (F.col("odds") >= least_odds))
        .orderBy(F.desc("z"), "feature")
        .limit(lexicon_size)
        .collect()
    )
    weights = {r["feature"]: r["odds"] for r in lexicon}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _TokenScores(weights)
        for batch in batches:
            found = [passages(text, scores, gap) for text in batch["text"]]
            yield pd.DataFrame(
                {"toxic": batch["toxic"], "n": [n for n, _ in found], "scores": [[s for _, _, s in f] for _, f in found]}
            )

    first = rows.join(F.broadcast(picked.select("doc_id").limit(calibration)), "doc_id", "left_semi")
    seen = first.select("text", "toxic").mapInPandas(scan, "toxic int, n bigint, scores array<double>").collect()
    clean_scores = [s for r in seen if not r["toxic"] for s in r["scores"]]
    clean_tokens = sum(r["n"] for r in seen if not r["toxic"]) + 1
    # Scores of segments in clean text fall off exponentially from the lowest on.
    lowest = min(weights.values(), default=1.0)
    decay = (len(clean_scores) + 1) / (sum(s - lowest for s in clean_scores) + 1)
    rate = (len(clean_scores) + 1) / clean_tokens * math.exp(decay * lowest)
    x = np.array([surprise(r["n"], [(0, 0, s) for s in r["scores"]], decay, rate) for r in seen])
    offset, slope = _logistic(x, np.array([r["toxic"] for r in seen], float))
    return ToxicityModel(weights, gap, decay, rate, offset, slope)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton steps with a small ridge."""
    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - ridge * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(max(beta[1], 0.0))


def score(docs: DataFrame, model: ToxicityModel, with_passages: bool = False) -> DataFrame:
    """``doc_id, score, predicted, n_passages`` for every row of ``docs``.

    ``score`` lies between 0 and 1; from 0.5 on ``predicted`` is 1.
    ``n_passages`` counts segments that clean text of that length would hold
    less than once in twenty times; ``with_passages`` adds them as
    ``passages``, from token to token.  NULL and empty texts are scored as
    texts without any passage.  Repeated rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id bigint, score double, predicted int, n_passages bigint"
    if with_passages:
        schema += ", passages array<struct<first:bigint,last:bigint,score:double>>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        scores = _TokenScores(m.lexicon)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                n, found = passages(text, scores, m.gap)
                value = m.offset + m.slope * surprise(n, found, m.decay, m.rate)
                toxicity = 1 / (1 + math.exp(-max(-500.0, min(500.0, value))))
                significant = [f for f in found if surprise(n, [f], m.decay, m.rate) > math.log(20)]
                row = (doc_id, toxicity, int(toxicity >= 0.5), len(significant))
                rows.append((*row, significant) if with_passages else row)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, schema)


def in_fold(doc_id: str, folds: int) -> Column:
    """Whether a document belongs to the held-out fold: the CRC-32 of its id as text is a multiple of ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0
