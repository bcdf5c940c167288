"""Jobs that read what earlier runs stored: where topics come from, what stands behind them, what a source is about.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the same
results in SQL over the tables as views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import corpus, snapshots, stories, terms
from textmill.plans.scoring import TERM_SCORES_SQL
from textmill.session import job_dir
from textmill.sources import snapshots as store
from textmill.sources.tables import read_pages, read_table

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
RUN_STAMP = 1796083200000  # 2026-12-01 00:00 UTC in epoch ms
STOP_SCORE = 0.6
_NEWEST_TOPICS_SQL = """(SELECT t.* FROM topic_runs t
   JOIN (SELECT seed_no, max(grp_ts) AS grp_ts FROM topic_runs GROUP BY seed_no) m USING (seed_no, grp_ts))"""


def topic_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell new stories from continuing ones: the parent, age and first run of every stored topic."""
    return stories.topic_lineage(read_table(spark, data_dir, "topic_runs"))


TOPIC_LINEAGE_JOB_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT seed_no, grp_ts, topic_no, term FROM topic_runs),
runs AS (SELECT seed_no, grp_ts, lag(grp_ts) OVER (PARTITION BY seed_no ORDER BY grp_ts) AS previous
         FROM (SELECT DISTINCT seed_no, grp_ts FROM m)),
pairs AS (SELECT a.seed_no, a.grp_ts, a.topic_no, b.grp_ts AS previous, b.topic_no AS parent_no, count(*) AS shared
          FROM m a JOIN runs r USING (seed_no, grp_ts)
          JOIN m b ON b.seed_no = a.seed_no AND b.grp_ts = r.previous AND b.term = a.term GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY seed_no, grp_ts, topic_no
                                                        ORDER BY shared DESC, parent_no) = 1),
t AS (SELECT seed_no, grp_ts, topic_no, previous, parent_no, coalesce(shared, 0) AS shared
      FROM (SELECT DISTINCT seed_no, grp_ts, topic_no FROM m) LEFT JOIN best USING (seed_no, grp_ts, topic_no)),
chain AS (SELECT seed_no, grp_ts, topic_no, parent_no, shared, 1::BIGINT AS age, grp_ts AS first_seen
          FROM t WHERE parent_no IS NULL
          UNION ALL
          SELECT t.seed_no, t.grp_ts, t.topic_no, t.parent_no, t.shared, c.age + 1, c.first_seen
          FROM t JOIN chain c ON c.seed_no = t.seed_no AND c.grp_ts = t.previous AND c.topic_no = t.parent_no)
SELECT * FROM chain
"""


def topic_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the ten usable pages that fit each current topic of a source best."""
    return stories.topic_pages(read_pages(spark, data_dir), read_table(spark, data_dir, "topic_runs"), 10)


TOPIC_PAGES_JOB_SQL = rf"""
WITH t AS (SELECT seed_no, topic_no, lower(term) AS term, max(score) AS score FROM {_NEWEST_TOPICS_SQL} GROUP BY ALL),
w AS (SELECT DISTINCT seed_no, crawl_no, term FROM (
        SELECT seed_no, crawl_no,
               unnest(regexp_extract_all(lower(concat_ws(' ', anchor_text, page_text)), '[\p{{L}}\p{{N}}]+')) AS term
        FROM crawl_pages WHERE status = 'SUCC')),
f AS (SELECT seed_no, topic_no, crawl_no, count(*) AS matched, round(sum(score), 6) AS fit
      FROM t JOIN w USING (seed_no, term) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY seed_no, topic_no ORDER BY fit DESC, crawl_no DESC) AS rnk FROM f)
SELECT seed_no, topic_no, rnk::INTEGER AS rnk, crawl_no, anchor_text, matched, fit
FROM r JOIN (SELECT crawl_no, anchor_text FROM crawl_pages) USING (crawl_no) WHERE rnk <= 10
"""


def stop_word_refresh_job(spark: SparkSession, data_dir: str, grp_ts: int = RUN_STAMP) -> DataFrame:
    """Score the terms of all usable pages, relearn stop words from all scores and clean the newest topics.

    The new scores are added to the job's own score table under the run stamp
    (``doc_limit`` 0: no limit), so a rerun replaces them.  The history that stop
    words are learned from is the stored scores and that table as it then stands.
    """
    pages = corpus.usable_pages(read_pages(spark, data_dir)).withColumnRenamed("crawl_no", "doc_id")
    scores = terms.term_scores(terms.nonempty_docs(pages, ["seed_no", "doc_id"]))
    table = job_dir(spark, "refreshed-term-scores", data_dir)
    store.append_snapshot(scores.select("token", "avg_tfidf", "avg_df", F.lit(0).alias("doc_limit"), "seed_no",
                                        F.lit(grp_ts).cast("long").alias("grp_ts")), table)
    stored = read_table(spark, data_dir, "term_score_runs")
    added = spark.read.schema("token string, avg_tfidf double, seed_no long, grp_ts long").parquet(table)
    earlier = stored.select("token", "avg_tfidf").unionByName(added.where(F.col("grp_ts") != grp_ts).select("token", "avg_tfidf"))
    history = (earlier.withColumn("new", F.lit(False))
               .unionByName(added.where(F.col("grp_ts") == grp_ts).select("token", "avg_tfidf", F.lit(True).alias("new"))))
    stops = (history.where(F.col("avg_tfidf") < STOP_SCORE)
             .groupBy(F.col("token").alias("term")).agg(F.min("new").alias("new")))
    return clean_topics(read_table(spark, data_dir, "topic_runs"), stops)


def clean_topics(topics: DataFrame, stops: DataFrame) -> DataFrame:
    """Part the terms of each newest topic into kept and dropped ones, best first.

    ``stops`` has each stop word (``term``) once, and whether it is ``new``.
    """
    held = (snapshots.latest_runs(topics).groupBy("seed_no", "grp_ts", "topic_no", "term").agg(F.max("score").alias("score"))
            .join(stops, "term", "left"))
    sorted_terms = F.sort_array(F.collect_list(F.struct(-F.col("score"), "term", "new")))
    pick = lambda keep: F.transform(F.filter("all", keep), lambda t: t["term"])
    return (held.groupBy("seed_no", "grp_ts", "topic_no").agg(sorted_terms.alias("all"))
            .select("seed_no", "grp_ts", "topic_no", pick(lambda t: t["new"].isNull()).alias("terms"),
                    pick(lambda t: t["new"].isNotNull()).alias("dropped"),
                    pick(lambda t: F.coalesce(t["new"], F.lit(False))).alias("newly_dropped")))


STOP_WORD_REFRESH_JOB_SQL = rf"""
WITH fresh AS ({TERM_SCORES_SQL}),
old AS (SELECT DISTINCT token FROM term_score_runs WHERE avg_tfidf < 0.6),
new AS (SELECT DISTINCT token FROM fresh WHERE avg_tfidf < 0.6),
t AS (SELECT seed_no, grp_ts, topic_no, term, max(score) AS score FROM {_NEWEST_TOPICS_SQL} GROUP BY ALL),
s AS (SELECT *, term IN (SELECT token FROM old) AS was, term IN (SELECT token FROM new) AS became FROM t)
SELECT seed_no, grp_ts, topic_no,
       coalesce(list(term ORDER BY score DESC, term) FILTER (NOT was AND NOT became), []) AS terms,
       coalesce(list(term ORDER BY score DESC, term) FILTER (was OR became), []) AS dropped,
       coalesce(list(term ORDER BY score DESC, term) FILTER (became AND NOT was), []) AS newly_dropped
FROM s GROUP BY ALL
"""


def _best_terms(counts: DataFrame, value: str, term: str, n: int, name: str) -> DataFrame:
    """``(seed_no, name)``: each source's ``n`` terms of largest value as a list, best first."""
    top = terms.top_counts_per_group(counts, "seed_no", value, term, n)
    return top.groupBy("seed_no").agg(F.sort_array(F.collect_list(F.struct("rnk", term)))[term].alias(name))


def source_report_job(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per source: fresh pages, hot terms, telling terms and current topics.

    Each of the four tables is cut down to one row per source before they meet.
    """
    since = lambda hours: F.lit(as_of - dt.timedelta(hours=hours))
    within = lambda column, hours: (F.col(column) >= since(hours)) & (F.col(column) < F.lit(as_of))
    usable = corpus.is_usable()
    sources = read_pages(spark, data_dir).groupBy("seed_no").agg(
        F.count_if(usable & within("reg_date", 24)).alias("pages"),
        F.coalesce(F.max(F.when(usable, F.col("crawl_no"))), F.lit(0)).alias("newest_page"))
    points = read_table(spark, data_dir, "term_series").where(within("window_start", 3))
    hot = points.select("seed_no", "term", "window_start", "tf").distinct().groupBy("seed_no", "term").agg(F.sum("tf").alias("n"))
    scores = read_table(spark, data_dir, "term_score_runs")
    telling = snapshots.latest_runs(scores).groupBy("seed_no", "token").agg(F.max("avg_tfidf").alias("score"))
    merged = snapshots.merge_topics(read_table(spark, data_dir, "topic_runs"), terms.learned_stop_words(scores, STOP_SCORE), 5, 5)
    in_order = F.sort_array(F.collect_list(F.struct(-F.round("score", 6), "topic_no", F.array_join("terms", "|").alias("terms"))))
    report = (sources.join(_best_terms(hot, "n", "term", 10, "hot_terms"), "seed_no", "left")
              .join(_best_terms(telling, "score", "token", 10, "key_terms"), "seed_no", "left")
              .join(merged.groupBy("seed_no").agg(in_order["terms"].alias("topics")), "seed_no", "left"))
    filled = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return report.select("seed_no", "pages", "newest_page", filled("hot_terms"), filled("key_terms"), filled("topics"))


SOURCE_REPORT_JOB_SQL = f"""
WITH s AS (SELECT seed_no,
                  count(*) FILTER (status = 'SUCC' AND reg_date >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
                                   AND reg_date < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS pages,
                  coalesce(max(crawl_no) FILTER (status = 'SUCC'), 0) AS newest_page FROM crawl_pages GROUP BY seed_no),
h AS (SELECT seed_no, term, sum(tf) AS n FROM (
        SELECT DISTINCT seed_no, term, window_start, tf FROM term_series
        WHERE window_start >= TIMESTAMPTZ '2026-11-30 21:00:00+00' AND window_start < TIMESTAMPTZ '2026-12-01 00:00:00+00')
      GROUP BY seed_no, term QUALIFY row_number() OVER (PARTITION BY seed_no ORDER BY sum(tf) DESC, term) <= 10),
k AS (SELECT r.seed_no, token, max(avg_tfidf) AS score FROM term_score_runs r
      WHERE grp_ts = (SELECT max(grp_ts) FROM term_score_runs m WHERE m.seed_no = r.seed_no)
      GROUP BY r.seed_no, token
      QUALIFY row_number() OVER (PARTITION BY r.seed_no ORDER BY max(avg_tfidf) DESC, token) <= 10),
kept AS (SELECT DISTINCT * FROM {_NEWEST_TOPICS_SQL}
         WHERE term NOT IN (SELECT token FROM term_score_runs WHERE avg_tfidf < 0.6)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed_no, topic_no ORDER BY score DESC, term) AS r FROM kept),
merged AS (SELECT seed_no, topic_no, string_agg(term, '|' ORDER BY r) AS terms, sum(score) AS score
           FROM ranked WHERE r <= 5 GROUP BY seed_no, topic_no
           QUALIFY row_number() OVER (PARTITION BY seed_no ORDER BY round(sum(score), 9) DESC, topic_no) <= 5)
SELECT seed_no, pages, newest_page,
       coalesce((SELECT list(term ORDER BY n DESC, term) FROM h WHERE h.seed_no = s.seed_no), []) AS hot_terms,
       coalesce((SELECT list(token ORDER BY score DESC, token) FROM k WHERE k.seed_no = s.seed_no), []) AS key_terms,
       coalesce((SELECT list(terms ORDER BY round(score, 6) DESC, topic_no) FROM merged m WHERE m.seed_no = s.seed_no), []) AS topics
FROM s
"""
