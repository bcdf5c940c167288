"""Corpus-selection jobs over the page table.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same results in SQL over the tables as views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textmill.operators import corpus
from textmill.session import new_work_dir
from textmill.sources import tables
from textmill.sources.tables import read_pages, read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)
MAIN_SOURCE = 21


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, data_dir)


def topic_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 21's usable pages stored after 2026-11-20, the topic corpus."""
    return corpus.topic_corpus(_pages(spark, data_dir), MAIN_SOURCE, dt.datetime(2026, 11, 20, tzinfo=UTC))


TOPIC_CORPUS_SQL = """
SELECT crawl_no AS id, anchor_text, page_text FROM crawl_pages
WHERE seed_no = 21 AND reg_date > TIMESTAMPTZ '2026-11-20 00:00:00+00' AND status = 'SUCC'
  AND page_text IS NOT NULL AND page_text <> 'null'
"""


def recent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 21's pages of the week before 2026-12-01, any status."""
    return corpus.recent_documents(_pages(spark, data_dir), MAIN_SOURCE, AS_OF, 10080)


RECENT_DOCUMENTS_SQL = """
SELECT crawl_no, anchor_text, page_text, reg_date FROM crawl_pages
WHERE seed_no = 21 AND reg_date > TIMESTAMPTZ '2026-11-24 00:00:00+00'
"""


def tfidf_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 21's 5,000 newest usable pages, tokenized; empty ones dropped."""
    return corpus.tfidf_corpus(_pages(spark, data_dir), MAIN_SOURCE, 5000)


TFIDF_CORPUS_SQL = r"""
SELECT crawl_no, tokens FROM (
  SELECT crawl_no, coalesce(regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+'), []) AS tokens
  FROM (SELECT * FROM crawl_pages WHERE seed_no = 21 AND status = 'SUCC'
        ORDER BY crawl_no DESC LIMIT 5000))
WHERE len(tokens) > 0
"""


def document_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole page rows for a key list (one present key, one absent, one repeated)."""
    keys = spark.createDataFrame([(7000000000500,), (7000000000500,), (1,)],
                                 T.StructType([T.StructField("crawl_no", T.LongType())]))
    return corpus.document_by_id(_pages(spark, data_dir), keys)


DOCUMENT_BY_ID_SQL = """
SELECT * FROM crawl_pages WHERE crawl_no IN (7000000000500, 1)
"""


def documents_above_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of sources above 20, newest first.

    Their number comes with the same pass, as ``n`` of the observed metric
    ``documents_above_seed``.
    """
    return (corpus.documents_above_seed(_pages(spark, data_dir), 20)
            .observe("documents_above_seed", F.count(F.lit(1)).alias("n")))


def documents_above_seed_with_count(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The same pages and their number (one aggregation)."""
    rows = documents_above_seed(spark, data_dir)
    return rows, corpus.row_count(rows).first()["n"]


DOCUMENTS_ABOVE_SEED_SQL = """
SELECT crawl_no, seed_no, reg_date, anchor_text FROM crawl_pages WHERE seed_no > 20
ORDER BY crawl_no DESC
"""


def documents_mentioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose headline contains the breaking-news marker."""
    return corpus.documents_mentioning(_pages(spark, data_dir), "anchor_text", "속보")


DOCUMENTS_MENTIONING_SQL = """
SELECT crawl_no, seed_no, anchor_text AS matched_text FROM crawl_pages
WHERE contains(anchor_text, '속보')
"""


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's 20 newest usable pages."""
    return corpus.newest_usable_per_source(_pages(spark, data_dir), 20)


LATEST_DOCUMENTS_SQL = """
SELECT seed_no, crawl_no, anchor_text, page_text FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no ORDER BY crawl_no DESC) AS rn
  FROM crawl_pages WHERE status = 'SUCC') WHERE rn <= 20
"""


def documents_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 newest usable pages after cursor 0, over all sources."""
    return corpus.documents_after(_pages(spark, data_dir), 0, 1000)


DOCUMENTS_AFTER_SQL = """
SELECT crawl_no, seed_no, anchor_text, page_text FROM crawl_pages
WHERE status = 'SUCC' AND crawl_no > 0 ORDER BY crawl_no DESC LIMIT 1000
"""


def source_documents_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 21's 100 newest usable pages after cursor 0."""
    return corpus.documents_after(_pages(spark, data_dir), 0, 100, 21)


SOURCE_DOCUMENTS_AFTER_SQL = """
SELECT crawl_no, seed_no, anchor_text, page_text FROM crawl_pages
WHERE status = 'SUCC' AND crawl_no > 0 AND seed_no = 21 ORDER BY crawl_no DESC LIMIT 100
"""


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's largest usable page key, 0 without one."""
    return corpus.high_water_mark(_pages(spark, data_dir))


HIGH_WATER_MARK_SQL = """
SELECT seed_no, coalesce(max(CASE WHEN status = 'SUCC' THEN crawl_no END), 0)::BIGINT AS crawl_no
FROM crawl_pages GROUP BY seed_no
"""


def compose_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline and body of each page as one text."""
    return corpus.compose_text(_pages(spark, data_dir), " ")


COMPOSE_TEXT_SQL = """
SELECT crawl_no, concat_ws(' ', anchor_text, page_text) AS text FROM crawl_pages
"""


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered terms of each page body."""
    return corpus.extract_terms(_pages(spark, data_dir))


EXTRACT_TERMS_SQL = r"""
SELECT crawl_no, coalesce(regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+'), []) AS terms
FROM crawl_pages
"""


def load_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page table checked against its declared schema; rows with a null
    key or source are written to a quarantine folder and left out."""
    pages = tables.check_schema(_pages(spark, data_dir), tables.PAGE_SCHEMA, "crawl_pages")
    valid, bad = tables.split_valid(pages, F.col("crawl_no").isNotNull() & F.col("seed_no").isNotNull())
    bad.write.mode("overwrite").parquet(new_work_dir(spark, "crawl-pages-quarantine"))
    return valid


LOAD_CRAWL_PAGES_SQL = """
SELECT * FROM crawl_pages WHERE crawl_no IS NOT NULL AND seed_no IS NOT NULL
"""
