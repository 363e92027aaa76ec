"""Page-view reports over the stored access log.

Lines that can not yield a page are dropped here; see
:mod:`pagepulse.plans.quality` for the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import pages as ops
from pagepulse.plans.sql import ACCESS_PAGES_CTE
from pagepulse.sources.tables import read_table
from pagepulse.storage import materialize

K_TOP = 2


def valid_pages(spark: SparkSession, data_dir: str, on_malformed: str = "drop") -> DataFrame:
    lines = read_table(spark, data_dir, "access_log").select("value", "batch_id", "arrival_ts")
    return ops.extract_pages(lines, on_malformed=on_malformed)


def _last_batch(spark: SparkSession, data_dir: str) -> int | None:
    """The last batch of the table, valid lines or not; reads no text."""
    return read_table(spark, data_dir, "access_log").agg(F.max("batch_id")).first()[0]


def extract_pages(spark: SparkSession, data_dir: str, on_malformed: str = "drop") -> DataFrame:
    """batch_id, arrival_ts, page: one row per valid access line."""
    return valid_pages(spark, data_dir, on_malformed).select("batch_id", "arrival_ts", "page")


EXTRACT_PAGES_SQL = f"WITH {ACCESS_PAGES_CTE}\nSELECT batch_id, arrival_ts, page FROM access_pages"


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """page, hits: views per page over the whole log."""
    return ops.page_hits(valid_pages(spark, data_dir))


PAGE_HITS_SQL = f"WITH {ACCESS_PAGES_CTE}\nSELECT page, count(*) AS hits FROM access_pages GROUP BY page"


def page_hits_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, page, hits: views per page within each landing batch."""
    return ops.page_hits_per_batch(valid_pages(spark, data_dir))


PAGE_HITS_PER_BATCH_SQL = (
    f"WITH {ACCESS_PAGES_CTE}\n"
    "SELECT batch_id, page, count(*) AS hits FROM access_pages GROUP BY batch_id, page"
)


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, page, hits for every page, most visited first."""
    return ops.rank_pages(page_hits(spark, data_dir))


RANK_PAGES_SQL = (
    f"WITH {ACCESS_PAGES_CTE}, hits AS (SELECT page, count(*) AS hits FROM access_pages GROUP BY page)\n"
    "SELECT CAST(row_number() OVER (ORDER BY hits DESC, page) AS INTEGER) AS rank, page, hits FROM hits"
)


def top_pages(spark: SparkSession, data_dir: str, k: int = K_TOP) -> DataFrame:
    """rank, page, hits of the k most visited pages."""
    return ops.top_pages(page_hits(spark, data_dir), k)


TOP_PAGES_SQL = RANK_PAGES_SQL.replace("FROM hits", "FROM hits ORDER BY hits DESC, page LIMIT 2")


def top_pages_per_batch(spark: SparkSession, data_dir: str, k: int = K_TOP) -> DataFrame:
    """batch_id, rank, page, hits: each landing batch's own top k."""
    return ops.top_pages_per_batch(page_hits_per_batch(spark, data_dir), k)


TOP_PAGES_PER_BATCH_SQL = (
    f"WITH {ACCESS_PAGES_CTE}, c AS (SELECT batch_id, page, count(*) AS hits FROM access_pages GROUP BY ALL),\n"
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY hits DESC, page) AS INTEGER) AS rank FROM c)\n"
    "SELECT batch_id, rank, page, hits FROM r WHERE rank <= 2"
)


def running_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, page, hits: cumulative views after every batch, pages never expire."""
    last = _last_batch(spark, data_dir)
    per_batch = page_hits_per_batch(spark, data_dir)
    if last is None:
        return per_batch.limit(0)
    return ops.running_page_hits(per_batch, last)


RUNNING_PAGE_HITS_SQL = (
    f"WITH {ACCESS_PAGES_CTE}, c AS (SELECT batch_id, page, count(*) AS hits FROM access_pages GROUP BY ALL),\n"
    "first_seen AS (SELECT page, min(batch_id) AS b0 FROM c GROUP BY page),\n"
    "spine AS (SELECT range AS batch_id FROM range((SELECT min(batch_id) FROM access_log), "
    "(SELECT max(batch_id) FROM access_log) + 1))\n"
    "SELECT s.batch_id, f.page, CAST(sum(c.hits) AS BIGINT) AS hits\n"
    "FROM first_seen f JOIN spine s ON s.batch_id >= f.b0\n"
    "JOIN c ON c.page = f.page AND c.batch_id <= s.batch_id GROUP BY s.batch_id, f.page"
)


def running_top_pages(spark: SparkSession, data_dir: str, k: int = K_TOP) -> DataFrame:
    """batch_id, rank, page, hits: all-time top k after every batch, empty batches included."""
    per_batch = materialize(page_hits_per_batch(spark, data_dir))
    first = per_batch.agg(F.min("batch_id")).first()[0]
    if first is None:
        return ops.top_pages_per_batch(per_batch, k).limit(0)
    return ops.running_top_pages(spark, per_batch, first, _last_batch(spark, data_dir), k)


RUNNING_TOP_PAGES_SQL = (
    f"WITH running AS ({RUNNING_PAGE_HITS_SQL}),\n"
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY hits DESC, page) AS INTEGER) AS rank "
    "FROM running)\n"
    "SELECT batch_id, rank, page, hits FROM r WHERE rank <= 2"
)


def new_pages_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """batch_id, new_pages, total_pages: growth of the set of distinct pages."""
    last = _last_batch(spark, data_dir)
    return ops.new_pages_per_batch(spark, valid_pages(spark, data_dir), last if last is not None else 0)


NEW_PAGES_PER_BATCH_SQL = (
    f"WITH {ACCESS_PAGES_CTE}, f AS (SELECT page, min(batch_id) AS b FROM access_pages GROUP BY page),\n"
    "n AS (SELECT b AS batch_id, count(*) AS new_pages FROM f GROUP BY b),\n"
    "spine AS (SELECT range AS batch_id FROM range((SELECT min(b) FROM f), (SELECT max(batch_id) FROM access_log) + 1))\n"
    "SELECT s.batch_id, CAST(coalesce(n.new_pages, 0) AS BIGINT) AS new_pages,\n"
    "CAST(sum(coalesce(n.new_pages, 0)) OVER (ORDER BY s.batch_id) AS BIGINT) AS total_pages\n"
    "FROM spine s LEFT JOIN n USING (batch_id)"
)
