"""Corpus selection over the page table.

All filters are plain column predicates, so Catalyst pushes them into the
Parquet (or JDBC) scan; "newest n" selections are written as ordered limits or
``row_number`` windows, which Spark plans as a top-k (``TakeOrderedAndProject``)
or a per-group limit applied before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions import text as tx

USABLE = "SUCC"


def utc(ts: dt.datetime) -> dt.datetime:
    """Make a naive datetime explicit UTC (aware ones are kept)."""
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def is_usable(status_col: str = "status"):
    """Status is exactly ``SUCC``: case and spaces matter."""
    return F.col(status_col) == F.lit(USABLE)


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.where(is_usable())


def has_body():
    """page_text is neither null nor the literal string ``null``."""
    return F.col("page_text").isNotNull() & (F.col("page_text") != F.lit("null"))


def topic_corpus(pages: DataFrame, seed_no: int, since: dt.datetime) -> DataFrame:
    """A source's usable pages stored strictly after ``since``, keyed ``id``."""
    return (pages
            .where((F.col("seed_no") == seed_no) & (F.col("reg_date") > F.lit(utc(since)))
                   & is_usable() & has_body())
            .select(F.col("crawl_no").alias("id"), "anchor_text", "page_text"))


def recent_documents(pages: DataFrame, seed_no: int, as_of: dt.datetime,
                     lookback_minutes: int) -> DataFrame:
    """A source's pages stored within ``lookback_minutes`` before ``as_of``.

    No status or text test; no upper bound.  A look-back in days is
    ``days * 1440`` minutes.
    """
    cutoff = utc(as_of) - dt.timedelta(minutes=lookback_minutes)
    return (pages
            .where((F.col("seed_no") == seed_no) & (F.col("reg_date") > F.lit(cutoff)))
            .select("crawl_no", "anchor_text", "page_text", "reg_date"))


def tfidf_corpus(pages: DataFrame, seed_no: int, limit: int = 5000) -> DataFrame:
    """A source's ``limit`` newest usable pages, tokenized; empty ones dropped
    after the limit, so fewer than ``limit`` rows may remain."""
    newest = (pages.where((F.col("seed_no") == seed_no) & is_usable())
              .orderBy(F.col("crawl_no").desc()).limit(limit))
    return (newest.select("crawl_no", tx.terms("page_text").alias("tokens"))
            .where(F.size("tokens") > 0))


def newest_usable_per_source(pages: DataFrame, n: int, status: str | None = USABLE,
                             require_text: bool = False,
                             columns=("seed_no", "crawl_no", "anchor_text", "page_text")) -> DataFrame:
    """Per source, the ``n`` pages with the largest key among those matching
    ``status`` (``None``: any) and, with ``require_text``, a non-null body."""
    df = pages
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    if require_text:
        df = df.where(F.col("page_text").isNotNull())
    w = Window.partitionBy("seed_no").orderBy(F.col("crawl_no").desc())
    return (df.select(*columns).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def documents_after(pages: DataFrame, cursor: int = 0, n: int = 1000,
                    seed_no: int | None = None) -> DataFrame:
    """The ``n`` newest usable pages with a key above ``cursor``."""
    cond = is_usable() & (F.col("crawl_no") > cursor)
    if seed_no is not None:
        cond = cond & (F.col("seed_no") == seed_no)
    return (pages.where(cond).orderBy(F.col("crawl_no").desc()).limit(n)
            .select("crawl_no", "seed_no", "anchor_text", "page_text"))


def document_by_id(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """Whole rows for the keys in ``keys`` (column ``crawl_no``).

    A semi join: absent keys give nothing and a repeated key one row.  The key
    list is the small side and Spark broadcasts it when its size allows.  The
    range of the keys goes to the scan as a filter, so files and row groups
    outside it are skipped.
    """
    low, high = keys.agg(F.min("crawl_no"), F.max("crawl_no")).first()
    return (pages.where(F.col("crawl_no").between(low, high))
            .join(keys.select("crawl_no"), "crawl_no", "left_semi"))


def documents_above_seed(pages: DataFrame, min_seed: int) -> DataFrame:
    """Pages of sources numbered above ``min_seed``, newest first."""
    return (pages.where(F.col("seed_no") > min_seed)
            .select("crawl_no", "seed_no", "reg_date", "anchor_text")
            .orderBy(F.col("crawl_no").desc()))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df`` (column ``n``)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def documents_mentioning(pages: DataFrame, column: str, needle: str) -> DataFrame:
    """Pages whose ``column`` contains ``needle`` (exact code points)."""
    return (pages.where(F.col(column).contains(F.lit(needle)))
            .select("crawl_no", "seed_no", F.col(column).alias("matched_text")))


def high_water_mark(pages: DataFrame) -> DataFrame:
    """Per source, its largest usable page key, or 0 without one.

    One aggregation over all sources: the status test sits inside ``max``,
    so sources without a usable page still get their row.
    """
    return (pages.groupBy("seed_no")
            .agg(F.coalesce(F.max(F.when(is_usable(), F.col("crawl_no"))), F.lit(0).cast("bigint"))
                 .alias("crawl_no")))


def compose_text(pages: DataFrame, sep: str = " ") -> DataFrame:
    """Headline and body joined by ``sep``; null parts left out."""
    return pages.select("crawl_no", tx.compose("anchor_text", "page_text", sep).alias("text"))


def extract_terms(pages: DataFrame) -> DataFrame:
    """Ordered terms of each page body."""
    return pages.select("crawl_no", tx.terms("page_text").alias("terms"))
