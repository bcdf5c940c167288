"""Term-scoring jobs over the page table: TF, DF, TF-IDF, term scores, counts.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the tables as views; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import text as tx
from textmill.operators import corpus, terms
from textmill.sources.tables import read_pages, read_table

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _usable_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = corpus.usable_pages(read_pages(spark, data_dir))
    return terms.nonempty_docs(pages.withColumnRenamed("crawl_no", "doc_id"), ["seed_no", "doc_id"])


def source_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms that best characterise each source, by mean TF-IDF."""
    return terms.top_terms_per_source(terms.term_scores(_usable_docs(spark, data_dir)), 10)


SOURCE_TOP_TERMS_SQL = r"""
WITH docs AS (
  SELECT seed_no, crawl_no AS doc_id,
         regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+') AS terms
  FROM crawl_pages WHERE status = 'SUCC'
), kept AS (SELECT * FROM docs WHERE len(terms) > 0),
n AS (SELECT seed_no, count(*) AS n_docs FROM kept GROUP BY seed_no),
tf AS (SELECT seed_no, doc_id, token, count(*) AS tf
       FROM (SELECT seed_no, doc_id, unnest(terms) AS token FROM kept) GROUP BY ALL),
df AS (SELECT seed_no, token, count(*) AS df FROM tf GROUP BY ALL),
sc AS (SELECT tf.seed_no, tf.token,
              avg(tf.tf * ln((n.n_docs + 1)::DOUBLE / (df.df + 1))) AS avg_tfidf,
              df.df::DOUBLE AS avg_df
       FROM tf JOIN df USING (seed_no, token) JOIN n USING (seed_no) GROUP BY ALL)
SELECT seed_no, token, avg_tfidf, avg_df, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no
                               ORDER BY round(avg_tfidf, 6) DESC, token) AS rnk FROM sc)
WHERE rnk <= 10
"""


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term in each usable page."""
    pages = corpus.usable_pages(read_pages(spark, data_dir))
    docs = pages.select(F.col("crawl_no").alias("doc_id"), tx.terms("page_text").alias("terms"))
    return terms.doc_term_frequency(docs, ["doc_id"])


TERM_FREQUENCY_SQL = r"""
SELECT doc_id, token, count(*) AS tf FROM (
  SELECT crawl_no AS doc_id,
         unnest(regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+')) AS token
  FROM crawl_pages WHERE status = 'SUCC') GROUP BY ALL
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, usable pages holding each term."""
    pages = corpus.usable_pages(read_pages(spark, data_dir))
    docs = pages.select("seed_no", tx.terms("page_text").alias("terms"))
    return terms.document_frequency(docs, ["seed_no"])


DOCUMENT_FREQUENCY_SQL = r"""
SELECT seed_no, token, count(*) AS df FROM (
  SELECT DISTINCT seed_no, crawl_no,
         unnest(regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+')) AS token
  FROM crawl_pages WHERE status = 'SUCC') GROUP BY ALL
"""


def tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised TF-IDF of every term of every usable page, per source."""
    return terms.tfidf_scores(_usable_docs(spark, data_dir))


TFIDF_SCORES_SQL = r"""
WITH kept AS (
  SELECT * FROM (SELECT seed_no, crawl_no AS doc_id,
                        regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+') AS terms
                 FROM crawl_pages WHERE status = 'SUCC') WHERE len(terms) > 0),
n AS (SELECT seed_no, count(*) AS n_docs FROM kept GROUP BY seed_no),
tf AS (SELECT seed_no, doc_id, token, count(*) AS tf
       FROM (SELECT seed_no, doc_id, unnest(terms) AS token FROM kept) GROUP BY ALL),
df AS (SELECT seed_no, token, count(*) AS df FROM tf GROUP BY ALL)
SELECT tf.seed_no, tf.doc_id, tf.token, tf.tf, df.df,
       ln((n.n_docs + 1)::DOUBLE / (df.df + 1)) AS idf,
       tf.tf * ln((n.n_docs + 1)::DOUBLE / (df.df + 1)) AS tfidf
FROM tf JOIN df USING (seed_no, token) JOIN n USING (seed_no)
"""


def term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and term, mean TF-IDF over the pages holding the term."""
    return terms.term_scores(_usable_docs(spark, data_dir))


TERM_SCORES_SQL = r"""
WITH kept AS (
  SELECT * FROM (SELECT seed_no, crawl_no AS doc_id,
                        regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+') AS terms
                 FROM crawl_pages WHERE status = 'SUCC') WHERE len(terms) > 0),
n AS (SELECT seed_no, count(*) AS n_docs FROM kept GROUP BY seed_no),
tf AS (SELECT seed_no, doc_id, token, count(*) AS tf
       FROM (SELECT seed_no, doc_id, unnest(terms) AS token FROM kept) GROUP BY ALL),
df AS (SELECT seed_no, token, count(*) AS df FROM tf GROUP BY ALL)
SELECT tf.seed_no, tf.token,
       avg(tf.tf * ln((n.n_docs + 1)::DOUBLE / (df.df + 1))) AS avg_tfidf,
       df.df::DOUBLE AS avg_df
FROM tf JOIN df USING (seed_no, token) JOIN n USING (seed_no) GROUP BY ALL
"""


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, occurrences of each term in headline and body of usable pages."""
    pages = corpus.usable_pages(read_pages(spark, data_dir))
    docs = pages.select("seed_no", tx.terms(tx.compose("anchor_text", "page_text", "\n")).alias("terms"))
    return terms.term_counts(docs, ["seed_no"])


TERM_COUNTS_SQL = r"""
SELECT seed_no, term, count(*) AS tf FROM (
  SELECT seed_no, unnest(regexp_extract_all(lower(concat_ws(chr(10), anchor_text, page_text)),
                                            '[\p{L}\p{N}]+')) AS term
  FROM crawl_pages WHERE status = 'SUCC') GROUP BY ALL
"""


def page_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's ten most frequent terms over the last three hours of pages."""
    pages = read_pages(spark, data_dir)
    lo = AS_OF - dt.timedelta(hours=3)
    recent = pages.where(corpus.is_usable() & (F.col("reg_date") >= F.lit(lo))
                         & (F.col("reg_date") < F.lit(AS_OF)))
    docs = recent.select("seed_no", tx.terms(tx.compose("anchor_text", "page_text", "\n")).alias("terms"))
    counts = terms.term_counts(docs, ["seed_no"], out="total")
    return (terms.top_counts_per_group(counts, "seed_no", "total", "term", 10)
            .select("seed_no", "rnk", "term", "total"))


PAGE_TRENDING_TERMS_SQL = r"""
WITH c AS (
  SELECT seed_no, term, count(*) AS total FROM (
    SELECT seed_no, unnest(regexp_extract_all(lower(concat_ws(chr(10), anchor_text, page_text)),
                                              '[\p{L}\p{N}]+')) AS term
    FROM crawl_pages
    WHERE status = 'SUCC' AND reg_date >= TIMESTAMPTZ '2026-11-30 21:00:00+00'
      AND reg_date < TIMESTAMPTZ '2026-12-01 00:00:00+00') GROUP BY ALL)
SELECT seed_no, rnk, term, total FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no ORDER BY total DESC, term) AS rnk FROM c)
WHERE rnk <= 10
"""


def learned_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that ever scored below 0.6 mean TF-IDF in a term-score snapshot."""
    return terms.learned_stop_words(read_table(spark, data_dir, "term_score_runs"), 0.6)


LEARNED_STOP_WORDS_SQL = """
SELECT DISTINCT token FROM term_score_runs WHERE avg_tfidf < 0.6
"""


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed (2^20 buckets) TF-IDF of every usable page."""
    pages = corpus.usable_pages(read_pages(spark, data_dir))
    docs = pages.select("crawl_no", tx.terms("page_text").alias("terms"))
    return terms.hashed_tfidf(docs, "crawl_no", 1 << 20, 0)


RUN_STAMP = 1796083200000  # 2026-12-01 00:00 UTC in epoch ms


def term_score_snapshot(pages: DataFrame, doc_limit: int = 5000, grp_ts: int = RUN_STAMP,
                        n_docs: int | None = None) -> DataFrame:
    """Per source: term scores over its ``doc_limit`` newest usable pages,
    stamped with ``doc_limit`` and ``grp_ts``."""
    newest = corpus.newest_usable_per_source(pages, doc_limit, columns=("seed_no", "crawl_no", "page_text"))
    docs = terms.nonempty_docs(newest.withColumnRenamed("crawl_no", "doc_id"), ["seed_no", "doc_id"])
    return (terms.term_scores(docs, n_docs)
            .select("token", "avg_tfidf", "avg_df", F.lit(doc_limit).cast("int").alias("doc_limit"),
                    "seed_no", F.lit(grp_ts).cast("bigint").alias("grp_ts")))


def term_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term scores of each source's 5,000 newest usable pages, appended to a
    term-score snapshot table under the source and run stamp."""
    from textmill.session import job_dir
    from textmill.sources import snapshots as store

    out = term_score_snapshot(read_pages(spark, data_dir))
    table = job_dir(spark, "term-scores", data_dir)
    store.append_snapshot(out, table)
    schema = "token string, avg_tfidf double, avg_df double, doc_limit int, seed_no bigint, grp_ts bigint"
    return spark.read.schema(schema).parquet(table).where(F.col("grp_ts") == RUN_STAMP)


TERM_SCORE_JOB_SQL = r"""
WITH newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seed_no ORDER BY crawl_no DESC) AS rn
                               FROM crawl_pages WHERE status = 'SUCC') WHERE rn <= 5000),
kept AS (SELECT * FROM (SELECT seed_no, crawl_no AS doc_id,
                               regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+') AS terms FROM newest)
         WHERE len(terms) > 0),
n AS (SELECT seed_no, count(*) AS n_docs FROM kept GROUP BY seed_no),
tf AS (SELECT seed_no, doc_id, token, count(*) AS tf
       FROM (SELECT seed_no, doc_id, unnest(terms) AS token FROM kept) GROUP BY ALL),
df AS (SELECT seed_no, token, count(*) AS df FROM tf GROUP BY ALL)
SELECT tf.token, avg(tf.tf * ln((n.n_docs + 1)::DOUBLE / (df.df + 1))) AS avg_tfidf,
       df.df::DOUBLE AS avg_df, 5000 AS doc_limit, tf.seed_no, 1796083200000::BIGINT AS grp_ts
FROM tf JOIN df USING (seed_no, token) JOIN n USING (seed_no) GROUP BY ALL
"""
