"""Filter page captures by URL lists as they stood when each page was fetched.

Dated additions and removals become validity intervals.  Every capture is then
joined with the entries that were active at its fetch time, so a crawl of
several years is judged by the lists of its own days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: str) -> Column:
    """Lower-case host of a URL, without user, port and final dot; empty if there is none."""
    return F.rtrim(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("."))


def url_keys(url: str) -> Column:
    """Every pattern that covers a URL: its host, each parent domain, and the host with each leading part of the path."""
    labels = F.split(url_host(url), r"\.")
    steps = F.filter(F.split(F.regexp_extract(url, r"//[^/?#]*/([^?#]*)", 1), "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat(url_host(url), F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.concat(domains, paths))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, pattern, blocks, since, until`` from dated list changes.

    ``changes`` holds ``list_name, pattern, blocks`` (whether a match blocks or
    allows), ``listed`` (true for an addition, false for a removal) and
    ``changed_at``.  Repeated additions continue an interval, or begin a new
    one where ``blocks`` changes; a removal ends it whatever its ``blocks``.
    Of several changes at one time a removal counts, then a blocking addition.
    ``until`` is NULL while an entry is still listed.  Changes with a NULL
    pattern, time or direction are left out; a NULL in an addition's
    ``blocks`` counts as blocking.
    """
    entry = ["list_name", "pattern"]
    by_time = Window.partitionBy(*entry).orderBy("changed_at")
    clean = changes.where("pattern is not null and changed_at is not null and listed is not null").select(
        "list_name",
        F.rtrim(F.concat_ws("/", F.lower(F.substring_index("pattern", "/", 1)), F.nullif(F.regexp_extract("pattern", "/(.*)", 1), F.lit(""))), F.lit("/")).alias("pattern"),
        F.coalesce("blocks", F.lit(True)).alias("blocks"),
        "listed",
        "changed_at",
    )
    # Whether the entry blocks from then on; NULL where it is not listed.
    blocks = F.when(F.min("listed"), F.max("blocks")).alias("blocks")
    at_once = clean.groupBy(*entry, "changed_at").agg(blocks)
    before = at_once.withColumn("before", F.lag("blocks").over(by_time))
    return (
        before.where(~F.col("blocks").eqNullSafe(F.col("before")))
        .withColumn("until", F.lead("changed_at").over(by_time))
        .where("blocks is not null")
        .select(*entry, "blocks", F.col("changed_at").alias("since"), "until")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``blocked``, ``list_name``, ``pattern`` and ``n_entries`` added.

    ``captures`` holds ``url`` and ``fetched_at``.  A domain pattern covers its
    subdomains, a pattern with a path everything below that path.  Of the
    entries active at the fetch time the longest pattern decides; between
    equal ones blocking wins, then the last list by name.  ``n_entries``
    counts the active matches.  Without a match, a URL or a fetch time a
    capture is not blocked.  Columns with one of the added names are replaced.
    """
    added = ("blocked", "list_name", "pattern", "n_entries")
    active = validity_intervals(changes)
    # A verdict depends on URL and time alone: repeated captures are judged once, and a busy host is split by time.
    probes = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    matches = (
        probes.select("url", "fetched_at", F.explode(url_keys("url")).alias("pattern"))
        .join(active, "pattern")
        .where("since <= fetched_at and (until is null or fetched_at < until)")
    )
    verdicts = matches.groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("pattern").alias("length"), "blocks", "list_name", "pattern")).alias("decisive"),
        F.count("*").alias("n_entries"),
    )
    kept = [c for c in captures.columns if c not in added]
    return (
        captures.select(*kept)
        .join(verdicts, ["url", "fetched_at"], "left")
        .select(
            *kept,
            F.coalesce("decisive.blocks", F.lit(False)).alias("blocked"),
            "decisive.list_name",
            "decisive.pattern",
            F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
        )
    )
