"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so policies (which rules count) can be changed,
versioned and compared afterwards with bitwise operations alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"

# Failure conditions over the measurements. A rule's bit is its place here, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
    "capitals": "100 * n_capitals > 30 * word_chars",
}
BASE_RULES = ("few_words", "repeated_words")

# A document is kept if it passes every rule that the policy names.
POLICIES: dict[str, Sequence[str]] = {
    "base": BASE_RULES,
    "v1": tuple(RULES),
}

# Measurements in order; each may use the ones before it.
MEASUREMENTS: dict[str, str] = {
    "n_words": "cast(size(words) as bigint)",
    "word_chars": "cast(length(array_join(words, '')) as bigint)",
    "n_symbols": "cast(regexp_count(doc.text, '[#*$%&|<>]') as bigint)",
    "n_capitals": "cast(regexp_count(doc.text, '[A-Z]') as bigint)",
    "lines": "transform(filter(split(doc.text, '\\n'), line -> btrim(line, blanks) != ''), line -> xxhash64(line))",
    "n_lines": "cast(size(lines) as bigint)",
    "n_dup_lines": "cast(size(lines) - size(array_distinct(lines)) as bigint)",
    # Words in three-word windows that the text holds twice or more. Sorting brings windows with equal hashes together.
    # Each place of a repeated window then covers the words up to the next such place, three at most.
    "windows": """sort_array(case when n_words >= 3 then transform(
        sequence(0, size(words) - 3),
        i -> struct(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) as hash, i as place)
    ) else array() end)""",
    "places": """sort_array(transform(
        filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash or w.hash <=> get(windows, i + 1).hash),
        w -> w.place))""",
    "n_repeat_words": """aggregate(
        transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3))), 0L, (total, n) -> total + n)""",
}


def policy_mask(rules: Sequence[str]) -> int:
    """The bits of the rules that a policy names."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc`` (the row of ``docs``), its measurements and ``failures``, a bit for each failed rule.

    Words are runs without ASCII blanks.  A NULL or empty text has no words,
    zeros as measurements and fails ``few_words``.  Repeated rows are judged
    one by one; columns of any name pass through inside ``doc``.
    """
    trimmed = F.btrim(F.coalesce("doc.text", F.lit("")), F.lit(BLANKS))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("blanks", F.lit(BLANKS))
    rows = rows.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN)))
    for name, measurement in MEASUREMENTS.items():
        value = F.expr(measurement)
        rows = rows.withColumn(name, F.coalesce(value, F.lit(0).cast("bigint")) if name.startswith(("n_", "word_")) else value)
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    counted = [name for name in MEASUREMENTS if name.startswith(("n_", "word_"))]
    # The one-row generator keeps later filters above it: pushed below, they would evaluate every rule once per use.
    entry = F.struct(*counted, failures.cast("bigint").alias("failures"))
    return rows.select("doc", F.inline(F.array(entry)))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a document of the ledger is kept under the named policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """``rule, n_failed, n_only``: documents that each rule of a policy rejects, and rejects alone.

    ``n_only`` documents would come back if the policy dropped the rule.  One
    pass over the ledger's bitmasks; no text is read again.
    """
    mask = policy_mask(POLICIES[policy])
    masks = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.explode(F.map_from_arrays(*(F.array(*map(F.lit, x)) for x in zip(*((r, policy_mask([r])) for r in POLICIES[policy])))))
    return (
        masks.select("failed", "count", rules.alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            F.sum(F.expr("if(failed & bit != 0, count, 0)")).alias("n_failed"),
            F.sum(F.expr("if(failed = bit, count, 0)")).alias("n_only"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass the policy."""
    return ledger(docs).where(passes(policy)).select("doc.*")
