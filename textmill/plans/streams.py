"""Streaming jobs over the page table, run until the available input is done.

Each function takes ``(spark, data_dir)``, streams ``crawl_pages`` with a
checkpoint under the shared work folder (``spark.checkpoint.dir``), waits for
the available input to be processed, and returns the final result read back
from the job's output table.  ``*_SQL`` constants state the final results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators.terms import learned_stop_words
from textmill.plans.modeling import topic_distance_run
from textmill.session import job_dir
from textmill.sources.tables import TOPIC_SCHEMA, read_table, table_path
from textmill.streaming import pages as st
from textmill.streaming import refresh

#: Files that one micro-batch reads at most; the others follow in the next.
FILES_PER_BATCH = 1000


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.page_stream(spark, st.exact_pattern(table_path(data_dir, "crawl_pages")), FILES_PER_BATCH)


def stream_term_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per source and 10-second window, appended per micro-batch
    to a term series; the result is the summed series."""
    base = job_dir(spark, "term-count-stream", data_dir)
    q = st.start_term_count_stream(_source(spark, data_dir), f"{base}/series", f"{base}/checkpoint")
    q.awaitTermination()
    return st.term_series_totals(spark, f"{base}/series")


STREAM_TERM_COUNT_JOB_SQL = r"""
SELECT seed_no, term, to_timestamp((epoch_us(reg_date) // 10000000) * 10) AS window_start,
       count(*) AS tf
FROM (SELECT seed_no, reg_date,
             unnest(regexp_extract_all(lower(concat_ws(chr(10), anchor_text, page_text)), '[\p{L}\p{N}]+')) AS term
      FROM crawl_pages WHERE status = 'SUCC' AND reg_date IS NOT NULL)
GROUP BY ALL
"""


def stream_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's newest usable page key seen on the page stream."""
    base = job_dir(spark, "high-water-stream", data_dir)
    q = st.start_high_water_stream(_source(spark, data_dir), f"{base}/marks", f"{base}/checkpoint")
    q.awaitTermination()
    return st.high_water_marks(spark, f"{base}/marks")


STREAM_HIGH_WATER_MARK_SQL = """
SELECT seed_no, max(crawl_no) AS crawl_no FROM crawl_pages WHERE status = 'SUCC' GROUP BY seed_no
"""


def document_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable page above key 0, delivered once as a document."""
    base = job_dir(spark, "document-stream", data_dir)
    q = st.start_document_stream(_source(spark, data_dir), f"{base}/docs", f"{base}/checkpoint", 0)
    q.awaitTermination()
    return st.delivered_documents(spark, f"{base}/docs")


DOCUMENT_STREAM_SQL = """
SELECT crawl_no, seed_no, reg_date,
       CASE WHEN anchor_text IS NULL AND page_text IS NULL THEN NULL
            ELSE concat_ws(chr(10), anchor_text, page_text) END AS text
FROM crawl_pages WHERE status = 'SUCC' AND crawl_no > 0
"""


def document_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's latest version by change time, from the pages and their changes, kept when usable."""
    base = job_dir(spark, "version-stream", data_dir)
    changes = st.change_stream(spark, st.exact_pattern(table_path(data_dir, "page_changes")))
    versions = _source(spark, data_dir).unionByName(changes, allowMissingColumns=True)
    q = st.start_version_stream(versions, f"{base}/versions", f"{base}/checkpoint")
    q.awaitTermination()
    return st.current_usable_versions(spark, f"{base}/versions")


DOCUMENT_STREAM_DEDUP_SQL = """
WITH versions AS (
  SELECT crawl_no, seed_no, status, coalesce(upd_date, reg_date) AS changed_at, -1 AS change_no, anchor_text, page_text
  FROM crawl_pages
  UNION ALL
  SELECT crawl_no, seed_no, status, coalesce(upd_date, reg_date), change_no, anchor_text, page_text FROM page_changes),
latest AS (SELECT * FROM versions WHERE changed_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY crawl_no ORDER BY changed_at DESC, change_no DESC) = 1)
SELECT crawl_no, seed_no, changed_at,
       CASE WHEN anchor_text IS NULL AND page_text IS NULL THEN NULL
            ELSE concat_ws(chr(10), anchor_text, page_text) END AS text
FROM latest WHERE status = 'SUCC'
"""


def topic_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the page stream and keep each source's topics fresh over the last 600 minutes of pages.

    Each refresh also renews the term distances and topic neighbours, all under
    its own run stamp (see ``modeling.topic_distance_run``).  Returns the newest
    refresh, one row per source.
    """
    base = job_dir(spark, "topic-refresh", data_dir)

    def fit(session: SparkSession, pages: DataFrame, as_of: dt.datetime, grp_ts: int) -> DataFrame:
        # Read anew: tables read before the start would miss what was stored since.
        stops = learned_stop_words(read_table(session, data_dir, "term_score_runs"), 0.6)
        out = topic_distance_run(session, pages, stops, read_table(session, data_dir, "topic_runs"), 600, grp_ts, base, as_of=as_of)
        topics = session.read.schema(TOPIC_SCHEMA).parquet(out["topics"])
        return topics.where(F.col("grp_ts") == grp_ts)

    refresh.start_topic_refresh(_source(spark, data_dir), base, f"{base}/checkpoint", fit).awaitTermination()
    return refresh.latest_report(spark, base)
