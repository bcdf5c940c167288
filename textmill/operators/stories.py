"""Topics across runs and across pages: where a topic comes from, and the pages behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions import text as tx
from textmill.operators import corpus, snapshots
from textmill.operators.lexicon import checked_broadcast
from textmill.session import work_root


def topic_parents(topics: DataFrame) -> DataFrame:
    """The topic of the source's previous run that each stored topic shares most terms with.

    One row per ``(seed_no, grp_ts, topic_no)`` with ``previous`` (the stamp of
    the run before), ``parent_no`` and ``shared``; without a common term these
    two are null and 0.  Topics meet through their terms, so only those that
    share one are ever compared.  Ties go to the smaller topic number.
    """
    members = topics.select("seed_no", "grp_ts", "topic_no", "term").distinct()
    before = F.lag("grp_ts").over(Window.partitionBy("seed_no").orderBy("grp_ts"))
    runs = members.select("seed_no", "grp_ts").distinct().withColumn("previous", before)
    mine = members.join(runs, ["seed_no", "grp_ts"])
    theirs = members.select("seed_no", F.col("grp_ts").alias("previous"), F.col("topic_no").alias("parent_no"), "term")
    shared = (mine.join(theirs, ["seed_no", "previous", "term"])
              .groupBy("seed_no", "grp_ts", "topic_no", "parent_no").agg(F.count(F.lit(1)).alias("shared"))
              .groupBy("seed_no", "grp_ts", "topic_no")
              .agg(F.max(F.struct("shared", -F.col("parent_no"))).alias("best")))
    all_topics = mine.select("seed_no", "grp_ts", "topic_no", "previous").distinct()
    return (all_topics.join(shared, ["seed_no", "grp_ts", "topic_no"], "left")
            .select("seed_no", "grp_ts", "topic_no", "previous", (-F.col("best.col2")).cast("int").alias("parent_no"),
                    F.coalesce("best.shared", F.lit(0)).cast("long").alias("shared")))


def topic_lineage(topics: DataFrame) -> DataFrame:
    """Every stored topic with its parent, its age in runs and the run in which its story began.

    Each topic points at its parent.  In every round it takes over the pointer
    of the topic it points at, which doubles the distance covered: a history of
    n runs takes log2(n) rounds instead of a join per run.
    """
    work_root(topics.sparkSession)
    parents = topic_parents(topics).checkpoint()
    longest = parents.groupBy("seed_no").agg(F.countDistinct("grp_ts").alias("n")).agg(F.max("n")).first()[0] or 1
    has_parent = F.col("parent_no").isNotNull()
    chains = parents.select(
        "seed_no", "grp_ts", "topic_no", "parent_no", "shared", F.when(has_parent, 1).otherwise(0).cast("long").alias("steps"),
        F.when(has_parent, F.col("previous")).otherwise(F.col("grp_ts")).alias("up_ts"),
        F.coalesce("parent_no", "topic_no").alias("up_no"))
    for _ in range((longest - 1).bit_length()):
        above = chains.select("seed_no", F.col("grp_ts").alias("up_ts"), F.col("topic_no").alias("up_no"),
                              F.col("steps").alias("more"), F.col("up_ts").alias("next_ts"), F.col("up_no").alias("next_no"))
        chains = (chains.join(above, ["seed_no", "up_ts", "up_no"])
                  .select("seed_no", "grp_ts", "topic_no", "parent_no", "shared", (F.col("steps") + F.col("more")).alias("steps"),
                          F.col("next_ts").alias("up_ts"), F.col("next_no").alias("up_no"))
                  .checkpoint())
    return chains.select("seed_no", "grp_ts", "topic_no", "parent_no", "shared", (F.col("steps") + 1).alias("age"),
                         F.col("up_ts").alias("first_seen"))


def _term_index(topics: DataFrame) -> DataFrame:
    """Per source, the terms of its newest topics and, for each, the topics that hold it with their scores."""
    best = (snapshots.latest_runs(topics).groupBy("seed_no", F.lower("term").alias("term"), "topic_no")
            .agg(F.max("score").alias("score")))
    entries = best.groupBy("seed_no", "term").agg(F.collect_list(F.struct("topic_no", "score")).alias("topics"))
    return entries.groupBy("seed_no").agg(F.map_from_entries(F.collect_list(F.struct("term", "topics"))).alias("index"))


def topic_pages(pages: DataFrame, topics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` usable pages that fit each topic of a source's newest run best.

    Every page looks its terms up in its source's index, which is as small as
    one run of topics, and scores only the topics that it finds there.  This
    happens within the page's row; each task passes on ``n`` pages per topic.
    """
    words = tx.terms(tx.compose("anchor_text", "page_text", " "))
    indexed = (pages.where(corpus.is_usable()).select("seed_no", "crawl_no", "anchor_text", words.alias("terms"))
               .join(checked_broadcast(_term_index(topics), 100_000), "seed_no"))
    found = F.flatten(F.transform(F.array_intersect("terms", F.map_keys("index")), lambda term: F.col("index")[term]))
    held = indexed.select("seed_no", "crawl_no", "anchor_text", found.alias("found")).where(F.size("found") > 0)

    def fit(topic_no):
        scores = F.transform(F.filter("found", lambda e: e["topic_no"] == topic_no), lambda e: e["score"])
        total = F.aggregate(F.array_sort(scores), F.lit(0.0), lambda a, b: a + b)
        return F.struct(topic_no.alias("topic_no"), F.size(scores).cast("long").alias("matched"), F.round(total, 6).alias("fit"))

    scored = held.select("seed_no", "crawl_no", "anchor_text",
                         F.inline(F.transform(F.array_distinct(F.col("found.topic_no")), fit)))
    best = Window.partitionBy("seed_no", "topic_no").orderBy(F.col("fit").desc(), F.col("crawl_no").desc())
    return (scored.withColumn("rnk", F.row_number().over(best)).where(F.col("rnk") <= n)
            .select("seed_no", "topic_no", "rnk", "crawl_no", "anchor_text", "matched", "fit"))
