"""Queries over stored result snapshots (topics, term distances, term series).

A snapshot is the set of rows sharing ``(seed_no, grp_ts)``.  Every read is
keyed on both, so a stamp shared by two sources never mixes their rows.  The
"newest run per source" is a small aggregate (one row per source) joined back
with a semi join, which AQE broadcasts; no window spans a whole source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_stamps(runs: DataFrame) -> DataFrame:
    """``(seed_no, grp_ts)``: each source's newest run stamp."""
    return runs.groupBy("seed_no").agg(F.max("grp_ts").alias("grp_ts"))


def latest_snapshot(runs: DataFrame) -> DataFrame:
    """Newest stamp per source plus one row (``seed_no`` null) for the table.

    One ``rollup`` aggregation; an empty table gives no rows.
    """
    return (runs.rollup("seed_no").agg(F.max("grp_ts").alias("grp_ts"))
            .select("seed_no", "grp_ts"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Rows of each source's newest snapshot."""
    return runs.join(latest_stamps(runs), ["seed_no", "grp_ts"], "left_semi")


def latest_topics(topics: DataFrame) -> DataFrame:
    """Rows of each source's newest topic snapshot, by source and topic."""
    return latest_runs(topics).orderBy("seed_no", "topic_no")


def drop_stop_terms(topics: DataFrame, stop_words: DataFrame, term_col: str = "term") -> DataFrame:
    """Topic rows whose term is not a stop word (exact match), as an anti join."""
    stops = stop_words.select(F.col("token").alias(term_col))
    return topics.join(stops, term_col, "left_anti").select(*topics.columns)


def rank_topic_terms(topics: DataFrame, n: int) -> DataFrame:
    """Best ``n`` terms of each topic by score, ties by term; ``rnk`` 1..n."""
    w = Window.partitionBy("seed_no", "grp_ts", "topic_no").orderBy(F.col("score").desc(), F.col("term"))
    return topics.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= n)


def top_topic_terms(topics: DataFrame, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """Each stored topic's ``n`` best terms after removing stop words."""
    kept = drop_stop_terms(topics.distinct(), stop_words)
    return (rank_topic_terms(kept, n)
            .select("seed_no", "grp_ts", "topic_no", "term", "score", F.col("rnk").cast("int")))


def merge_topics(topics: DataFrame, stop_words: DataFrame, terms_per_topic: int = 5,
                 n_topics: int = 5) -> DataFrame:
    """Condense each source's newest topics: best terms in rank order, their
    summed score, and the ``n_topics`` strongest topics (ties: lower number).

    Scores are ranked after rounding to 9 places, so sums that are equal in
    decimal but differ in the last floating bit still tie.
    """
    kept = drop_stop_terms(latest_runs(topics).distinct(), stop_words)
    best = rank_topic_terms(kept, terms_per_topic)
    merged = (best.groupBy("seed_no", "grp_ts", "topic_no")
              .agg(F.sort_array(F.collect_list(F.struct("rnk", "term"))).alias("_t"),
                   F.sum("score").alias("score"))
              .select("seed_no", "grp_ts", "topic_no", F.col("_t.term").alias("terms"), "score"))
    w = Window.partitionBy("seed_no").orderBy(F.round("score", 9).desc(), F.col("topic_no"))
    return (merged.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n_topics)
            .drop("_r"))


def topic_lead_terms(topics: DataFrame, stop_words: DataFrame, n: int = 1) -> DataFrame:
    """Distinct lead terms of each source's newest topics, with how many
    topics each one leads."""
    kept = drop_stop_terms(latest_runs(topics).distinct(), stop_words)
    return (rank_topic_terms(kept, n).groupBy("seed_no", "term")
            .agg(F.countDistinct("topic_no").alias("n_topics")))


def base_terms(dists: DataFrame) -> DataFrame:
    """Distinct base terms of every distance snapshot."""
    return dists.select("seed_no", "grp_ts", "base_term").distinct()


def rank_term_distances(dists: DataFrame) -> DataFrame:
    """Every distance row with ``rnk`` = 1 + the number of strictly larger
    values of its base term; ties share a rank; null values get a null rank."""
    w = Window.partitionBy("seed_no", "grp_ts", "base_term").orderBy(F.col("dist_val").desc_nulls_last())
    return dists.withColumn(
        "rnk", F.when(F.col("dist_val").isNotNull(), F.rank().over(w)).cast("int")
    ).select("seed_no", "grp_ts", "base_term", "comp_term", "dist_val", "rnk")


def term_distance_snapshot(dists: DataFrame, seed_no: int, grp_ts: int | None = None) -> DataFrame:
    """One source's distance snapshot (default: its newest), sorted by base term."""
    mine = dists.where(F.col("seed_no") == seed_no)
    if grp_ts is None:
        stamp = mine.agg(F.max("grp_ts").alias("grp_ts"))
        mine = mine.join(stamp, "grp_ts", "left_semi")
    else:
        mine = mine.where(F.col("grp_ts") == grp_ts)
    return (mine.select("seed_no", "grp_ts", "t_range_min_ago", "base_term", "comp_term", "dist_val")
            .orderBy("base_term"))


def closest_terms(dists: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` closest compared terms of each base term in each snapshot."""
    rows = dists.where(F.col("dist_val").isNotNull()).select(
        "seed_no", "grp_ts", "base_term", "comp_term", "dist_val").distinct()
    w = Window.partitionBy("seed_no", "grp_ts", "base_term").orderBy(
        F.col("dist_val").desc(), F.col("comp_term"))
    return (rows.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= n)
            .select("seed_no", "grp_ts", "base_term", F.col("rnk").cast("int"), "comp_term", "dist_val"))


def last_written(dists: DataFrame) -> DataFrame:
    """One row with the largest stamp (a distributed top-1)."""
    return dists.orderBy(F.col("grp_ts").desc(), "seed_no", "base_term", "comp_term").limit(1)


def trending_terms(series: DataFrame, as_of: dt.datetime, lookback: dt.timedelta,
                   n: int = 10) -> DataFrame:
    """Top ``n`` (source, term) pairs by occurrences in ``[as_of - lookback, as_of)``.

    Identical points count once.  The top-k is a distributed ordered limit, so
    only ``n`` rows per task reach the final merge; the rank is numbered after.
    """
    lo = as_of - lookback
    pts = series.where((F.col("window_start") >= F.lit(lo)) & (F.col("window_start") < F.lit(as_of)))
    totals = (pts.select("seed_no", "term", "window_start", "tf").distinct()
              .groupBy("seed_no", "term").agg(F.sum("tf").alias("total"))
              .where(F.col("total") > 0))
    order = [F.col("total").desc(), F.col("seed_no"), F.col("term")]
    top = totals.orderBy(*order).limit(n)
    return top.withColumn("rnk", F.row_number().over(Window.orderBy(*order)))
