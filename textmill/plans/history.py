"""Jobs over stored snapshots: topics, term distances, term series, appends.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the
same results in SQL over the tables as views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import snapshots as snap
from textmill.operators import terms
from textmill.session import new_work_dir
from textmill.sources import snapshots as store
from textmill.sources.tables import TOPIC_SCHEMA, read_table

AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
STOP_SCORE = 0.6

# Stop words as SQL: tokens that ever scored below 0.6 mean TF-IDF.
_STOPS_SQL = "(SELECT DISTINCT token FROM term_score_runs WHERE avg_tfidf < 0.6)"
_LATEST_TOPICS_SQL = """(SELECT t.* FROM topic_runs t
   JOIN (SELECT seed_no, max(grp_ts) AS grp_ts FROM topic_runs GROUP BY seed_no) m
   USING (seed_no, grp_ts))"""


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.learned_stop_words(read_table(spark, data_dir, "term_score_runs"), STOP_SCORE)


def drop_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topic rows without learned stop words."""
    return snap.drop_stop_terms(read_table(spark, data_dir, "topic_runs"), _stop_words(spark, data_dir))


DROP_STOP_TERMS_SQL = f"""
SELECT seed_no, grp_ts, start_min_ago, topic_no, term, score FROM topic_runs
WHERE term NOT IN {_STOPS_SQL}
"""


def latest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each source's newest topic snapshot."""
    return snap.latest_topics(read_table(spark, data_dir, "topic_runs"))


LATEST_TOPICS_SQL = f"""
SELECT seed_no, grp_ts, start_min_ago, topic_no, term, score FROM {_LATEST_TOPICS_SQL}
ORDER BY seed_no, topic_no
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest topic-run stamp per source and overall."""
    return snap.latest_snapshot(read_table(spark, data_dir, "topic_runs"))


LATEST_SNAPSHOT_SQL = """
SELECT seed_no, max(grp_ts) AS grp_ts FROM topic_runs GROUP BY ROLLUP (seed_no)
"""


def latest_distance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest term-distance stamp per source and overall."""
    return snap.latest_snapshot(read_table(spark, data_dir, "term_dist_runs"))


LATEST_DISTANCE_SNAPSHOT_SQL = """
SELECT seed_no, max(grp_ts) AS grp_ts FROM term_dist_runs GROUP BY ROLLUP (seed_no)
"""


def merge_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's five strongest newest topics, condensed to five terms."""
    return snap.merge_topics(read_table(spark, data_dir, "topic_runs"), _stop_words(spark, data_dir), 5, 5)


def _merge_topics_sql(terms_per_topic: int, n_topics: int) -> str:
    return f"""
WITH kept AS (SELECT DISTINCT * FROM {_LATEST_TOPICS_SQL} WHERE term NOT IN {_STOPS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed_no, grp_ts, topic_no
                                        ORDER BY score DESC, term) AS rnk FROM kept),
merged AS (SELECT seed_no, grp_ts, topic_no, list(term ORDER BY rnk) AS terms, sum(score) AS score
           FROM ranked WHERE rnk <= {terms_per_topic} GROUP BY ALL)
SELECT seed_no, grp_ts, topic_no, terms, score FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no ORDER BY round(score, 9) DESC, topic_no) AS r
  FROM merged) WHERE r <= {n_topics}
"""


MERGE_TOPICS_SQL = _merge_topics_sql(5, 5)


def base_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct base terms of every term-distance snapshot."""
    return snap.base_terms(read_table(spark, data_dir, "term_dist_runs"))


BASE_TERMS_SQL = "SELECT DISTINCT seed_no, grp_ts, base_term FROM term_dist_runs"


def top_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best non-stop terms of every stored topic."""
    return snap.top_topic_terms(read_table(spark, data_dir, "topic_runs"), _stop_words(spark, data_dir), 10)


TOP_TOPIC_TERMS_SQL = f"""
SELECT seed_no, grp_ts, topic_no, term, score, rnk::INTEGER AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no, grp_ts, topic_no ORDER BY score DESC, term) AS rnk
  FROM (SELECT DISTINCT * FROM topic_runs WHERE term NOT IN {_STOPS_SQL}))
WHERE rnk <= 10
"""


def topic_lead_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lead terms of each source's newest topics."""
    return snap.topic_lead_terms(read_table(spark, data_dir, "topic_runs"), _stop_words(spark, data_dir), 1)


TOPIC_LEAD_TERMS_SQL = f"""
SELECT seed_no, term, count(DISTINCT topic_no) AS n_topics FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no, grp_ts, topic_no ORDER BY score DESC, term) AS rnk
  FROM (SELECT DISTINCT * FROM {_LATEST_TOPICS_SQL} WHERE term NOT IN {_STOPS_SQL}))
WHERE rnk <= 1 GROUP BY seed_no, term
"""


def rank_term_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored distance row ranked within its base term."""
    return snap.rank_term_distances(read_table(spark, data_dir, "term_dist_runs"))


RANK_TERM_DISTANCES_SQL = """
SELECT seed_no, grp_ts, base_term, comp_term, dist_val,
       CASE WHEN dist_val IS NOT NULL THEN
         (rank() OVER (PARTITION BY seed_no, grp_ts, base_term ORDER BY dist_val DESC NULLS LAST))::INTEGER
       END AS rnk
FROM term_dist_runs
"""


def term_distance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 21's newest term-distance snapshot sorted by base term."""
    return snap.term_distance_snapshot(read_table(spark, data_dir, "term_dist_runs"), 21)


TERM_DISTANCE_SNAPSHOT_SQL = """
SELECT seed_no, grp_ts, t_range_min_ago, base_term, comp_term, dist_val FROM term_dist_runs
WHERE seed_no = 21 AND grp_ts = (SELECT max(grp_ts) FROM term_dist_runs WHERE seed_no = 21)
ORDER BY base_term
"""


def closest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten closest compared terms of each base term in each snapshot."""
    return snap.closest_terms(read_table(spark, data_dir, "term_dist_runs"), 10)


CLOSEST_TERMS_SQL = """
SELECT seed_no, grp_ts, base_term, rnk::INTEGER AS rnk, comp_term, dist_val FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no, grp_ts, base_term
                               ORDER BY dist_val DESC, comp_term) AS rnk
  FROM (SELECT DISTINCT seed_no, grp_ts, base_term, comp_term, dist_val
        FROM term_dist_runs WHERE dist_val IS NOT NULL))
WHERE rnk <= 10
"""


def last_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of the newest stored term-distance run."""
    return snap.last_written(read_table(spark, data_dir, "term_dist_runs"))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten (source, term) pairs of the term series over the last 3 hours."""
    out = snap.trending_terms(read_table(spark, data_dir, "term_series"), AS_OF, dt.timedelta(hours=3), 10)
    return out.select("seed_no", "term", "total", F.col("rnk").cast("int"))


TRENDING_TERMS_SQL = """
SELECT seed_no, term, total, rnk::INTEGER AS rnk FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, seed_no, term) AS rnk FROM (
    SELECT seed_no, term, sum(tf) AS total FROM (
      SELECT DISTINCT seed_no, term, window_start, tf FROM term_series
      WHERE window_start >= TIMESTAMPTZ '2026-11-30 21:00:00+00'
        AND window_start < TIMESTAMPTZ '2026-12-01 00:00:00+00')
    GROUP BY ALL HAVING sum(tf) > 0))
WHERE rnk <= 10
"""

SNAPSHOT_STAMP = 1796083200000  # 2026-12-01 00:00 UTC in epoch ms


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp source 21's newest topics as a new run and append them, twice,
    to a copy of the topic table; the second append replaces the first."""
    topics = read_table(spark, data_dir, "topic_runs")
    table = new_work_dir(spark, "topic-snapshots")
    store.append_snapshot(topics, table)
    newest = snap.latest_runs(topics.where(F.col("seed_no") == 21)).drop("seed_no", "grp_ts", "start_min_ago")
    stamped = store.stamp(newest, seed_no=21, grp_ts=SNAPSHOT_STAMP, start_min_ago=60)
    for _ in range(2):
        store.append_snapshot(stamped, table)
    return spark.read.schema(TOPIC_SCHEMA).parquet(table).select(*TOPIC_SCHEMA.fieldNames())


SNAPSHOT_APPEND_SQL = f"""
SELECT seed_no, grp_ts, start_min_ago, topic_no, term, score FROM topic_runs
UNION ALL
SELECT 21::BIGINT, {SNAPSHOT_STAMP}::BIGINT, 60::INTEGER, topic_no, term, score FROM topic_runs
WHERE seed_no = 21 AND grp_ts = (SELECT max(grp_ts) FROM topic_runs WHERE seed_no = 21)
"""
