"""Vector-search jobs over the saved word embedding and stored topics.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the
same results in SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions import text as tx
from textmill.operators import snapshots as snap
from textmill.operators import terms
from textmill.operators import vectors as vec
from textmill.session import job_dir, new_work_dir
from textmill.sources import snapshots as store
from textmill.sources import tables
from textmill.sources.tables import read_table

DIM = 100


def load_term_vectors_checked(spark: SparkSession, data_dir: str, dim: int = DIM):
    """``(valid, quarantined)`` rows of the saved embedding.

    Raises when a word is stored twice: searches key on the word.
    """
    raw = read_table(spark, data_dir, "term_vectors")
    tables.check_schema(raw, tables.VECTOR_SCHEMA, "term_vectors")
    dup = raw.groupBy("word").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"term_vectors: word {dup[0]['word']!r} is stored more than once")
    valid = vec.valid_vectors(raw, dim)
    quarantined = raw.join(valid.select("word"), "word", "left_anti")
    return valid, quarantined


def load_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved embedding; malformed vectors are written to a quarantine
    folder and left out."""
    valid, bad = load_term_vectors_checked(spark, data_dir)
    bad.write.mode("overwrite").parquet(new_work_dir(spark, "term-vectors-quarantine"))
    return valid


LOAD_TERM_VECTORS_SQL = """
SELECT word, vector FROM term_vectors
WHERE len(vector) = 100
  AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
"""


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_vectors").select("word", "vector")


def _cos_sql(a: str, b: str) -> str:
    return (f"list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a}))"
            f" * sqrt(list_dot_product({b}, {b})))")


def nearest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar other words of every word of the embedding."""
    return vec.nearest_terms(_vectors(spark, data_dir), 10)


def _nearest_sql(k: int) -> str:
    return f"""
WITH v AS (SELECT word, vector FROM term_vectors WHERE list_dot_product(vector, vector) > 0),
p AS (SELECT a.word AS base_term, b.word AS word, {_cos_sql('a.vector', 'b.vector')} AS similarity
      FROM v a JOIN v b ON a.word <> b.word)
SELECT base_term, rnk::INTEGER AS rnk, word, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY base_term ORDER BY similarity DESC, word) AS rnk FROM p)
WHERE rnk <= {k}
"""


NEAREST_TERMS_SQL = _nearest_sql(10)


def term_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel distances from every word to its 20 nearest words."""
    return vec.term_distances(_vectors(spark, data_dir), 20)


TERM_DISTANCES_SQL = f"""
WITH nn AS ({_nearest_sql(20)}),
s AS (SELECT base_term, stddev_samp(1 - similarity) AS sd FROM nn GROUP BY base_term)
SELECT base_term, word AS comp_term,
       CASE WHEN sd > 0 THEN exp(-((1 - similarity) * (1 - similarity)) / (10 * sd)) END AS dist_val
FROM nn JOIN s USING (base_term)
"""


def _latest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.latest_runs(read_table(spark, data_dir, "topic_runs")).distinct()


def _topic_members(topics: DataFrame, vectors: DataFrame, first_weight: float = 1.0) -> DataFrame:
    """Known members of each topic with a weight (the best member may count more)."""
    best = Window.partitionBy("seed_no", "topic_no").orderBy(F.col("score").desc(), F.col("term"))
    known = (topics.join(vectors.select(F.col("word").alias("term")), "term", "left_semi")
             .withColumn("_r", F.row_number().over(best)))
    members = (known.groupBy("seed_no", "topic_no", "term")
               .agg(F.min("_r").alias("_r"))
               .withColumn("w", F.when(F.col("_r") == 1, F.lit(float(first_weight))).otherwise(F.lit(1.0))))
    return members.join(vectors.select(F.col("word").alias("term"), "vector"), "term")


def centroid_neighbors_of(topics: DataFrame, vectors: DataFrame, k: int = 20,
                          first_weight: float = 1.0) -> DataFrame:
    """Nearest words to the centre of each topic; members may appear."""
    keys = ["seed_no", "topic_no"]
    centre = vec.centres(_topic_members(topics, vectors, first_weight), keys, "w")
    return vec.cosine_top_k(centre, vectors, k, keys).select(
        "seed_no", "topic_no", "rnk", "word", "similarity")


def centroid_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest words to the centre of each newest topic."""
    return centroid_neighbors_of(_latest_topics(spark, data_dir), _vectors(spark, data_dir), 20)


_LATEST_DISTINCT_TOPICS_SQL = """(SELECT DISTINCT t.* FROM topic_runs t
   JOIN (SELECT seed_no, max(grp_ts) AS grp_ts FROM topic_runs GROUP BY seed_no) m
   USING (seed_no, grp_ts))"""


def _centre_sql(members_sql: str) -> str:
    # Mean vector per (seed_no, topic_no) of the members' vectors.
    return f"""(
  SELECT seed_no, topic_no, list(s / n ORDER BY i) AS qvec FROM (
    SELECT seed_no, topic_no, i, sum(x) AS s, count(*) AS n FROM (
      SELECT m.seed_no, m.topic_no, unnest(range(len(v.vector))) AS i, unnest(v.vector) AS x
      FROM {members_sql} m JOIN term_vectors v ON v.word = m.term)
    GROUP BY ALL) GROUP BY seed_no, topic_no)"""


def _neighbours_sql(centre_sql: str, k: int, exclude_sql: str | None = None) -> str:
    excl = ""
    if exclude_sql:
        excl = (f"AND NOT EXISTS (SELECT 1 FROM {exclude_sql} x WHERE x.seed_no = c.seed_no"
                f" AND x.topic_no = c.topic_no AND x.term = v.word)")
    return f"""
WITH c AS {centre_sql},
p AS (SELECT c.seed_no, c.topic_no, v.word, {_cos_sql('c.qvec', 'v.vector')} AS similarity
      FROM c JOIN term_vectors v ON list_dot_product(v.vector, v.vector) > 0
      WHERE list_dot_product(c.qvec, c.qvec) > 0 {excl})
SELECT seed_no, topic_no, rnk::INTEGER AS rnk, word, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no, topic_no ORDER BY similarity DESC, word) AS rnk
  FROM p) WHERE rnk <= {k}
"""


_MEMBERS_SQL = f"(SELECT DISTINCT seed_no, topic_no, term FROM {_LATEST_DISTINCT_TOPICS_SQL})"
CENTROID_NEIGHBORS_SQL = _neighbours_sql(_centre_sql(_MEMBERS_SQL), 20)


def expand_terms_of(topics: DataFrame, vectors: DataFrame, k: int = 7, trim: bool = True,
                    keys=("seed_no", "topic_no")) -> DataFrame:
    """Up to ``k`` new words nearest each topic's centre, its own terms left out.

    ``trim=False`` keeps ``k + m`` candidates (``m`` known members) before
    dropping members, which can leave more than ``k`` rows.
    """
    keys = list(keys)
    centre = vec.centres(vec.member_vectors(topics, vectors, keys), keys)
    own = topics.groupBy(*keys).agg(F.collect_set("term").alias("own"))
    queries = centre.join(own, keys)
    if trim:
        return vec.cosine_top_k(queries, vectors, k, keys, "own")
    queries = queries.withColumn("k", F.col("n_members") + F.lit(k))
    near = vec.cosine_top_k(queries, vectors, k, keys, k_col="k")
    near = near.join(topics.select(*keys, F.col("term").alias("word")).distinct(), keys + ["word"], "left_anti")
    w = Window.partitionBy(*keys).orderBy("rnk")
    return near.withColumn("rnk", F.row_number().over(w)).select(*keys, "rnk", "word", "similarity")


def expand_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven new words nearest the centre of each newest topic."""
    out = expand_terms_of(_latest_topics(spark, data_dir), _vectors(spark, data_dir), 7)
    return out.select("seed_no", "topic_no", F.col("rnk").cast("int"), "word", "similarity")


EXPAND_TERMS_SQL = _neighbours_sql(_centre_sql(_MEMBERS_SQL), 7, _MEMBERS_SQL)


def midpoint_pairs(lexicon: DataFrame) -> DataFrame:
    """Distinct two-word names ``(word_a, word_b)`` of the user dictionary."""
    surface = tx.trim_space(F.col("surface"))
    parts = F.split(surface, " ", -1)
    return (lexicon.select(parts.alias("p"))
            .where((F.size("p") == 2) & (F.length(F.col("p")[0]) > 0) & (F.length(F.col("p")[1]) > 0))
            .select(F.col("p")[0].alias("word_a"), F.col("p")[1].alias("word_b")).distinct())


def midpoint_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest words to the midpoint of each two-word name's vectors."""
    vectors = _vectors(spark, data_dir)
    pairs = midpoint_pairs(read_table(spark, data_dir, "user_lexicon"))
    q = vec.linear_query(pairs, vectors, [("word_a", 0.5), ("word_b", 0.5)], [])
    return vec.cosine_top_k(q, vectors, 10, ["word_a", "word_b"])


MIDPOINT_NEIGHBORS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT split(trim(surface), ' ')[1] AS word_a, split(trim(surface), ' ')[2] AS word_b
  FROM user_lexicon
  WHERE len(split(regexp_replace(surface, '^\\s+|\\s+$', '', 'g'), ' ')) = 2
    AND split(regexp_replace(surface, '^\\s+|\\s+$', '', 'g'), ' ')[1] <> ''
    AND split(regexp_replace(surface, '^\\s+|\\s+$', '', 'g'), ' ')[2] <> ''),
q AS (SELECT p.word_a, p.word_b, list_transform(list_zip(a.vector, b.vector), lambda z: (z[1] + z[2]) * 0.5) AS qvec
      FROM pairs p JOIN term_vectors a ON a.word = p.word_a JOIN term_vectors b ON b.word = p.word_b),
s AS (SELECT q.word_a, q.word_b, v.word, {_cos_sql('q.qvec', 'v.vector')} AS similarity
      FROM q JOIN term_vectors v ON list_dot_product(v.vector, v.vector) > 0
      WHERE list_dot_product(q.qvec, q.qvec) > 0)
SELECT word_a, word_b, rnk::INTEGER AS rnk, word, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY word_a, word_b ORDER BY similarity DESC, word) AS rnk FROM s)
WHERE rnk <= 10
"""


def analogy_triples(topics: DataFrame) -> DataFrame:
    """``(seed_no, topic_no, a, b, c)``: each topic's three best terms."""
    w = Window.partitionBy("seed_no", "topic_no").orderBy(F.col("score").desc(), F.col("term"))
    top = topics.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 3)
    return (top.groupBy("seed_no", "topic_no")
            .agg(F.sort_array(F.collect_list(F.struct("_r", "term"))).alias("t"))
            .where(F.size("t") == 3)
            .select("seed_no", "topic_no", F.col("t")[0]["term"].alias("a"),
                    F.col("t")[1]["term"].alias("b"), F.col("t")[2]["term"].alias("c")))


def analogies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest words to ``a - b + c`` for each newest topic's three best terms."""
    vectors = _vectors(spark, data_dir)
    triples = analogy_triples(_latest_topics(spark, data_dir))
    q = vec.linear_query(triples, vectors, [("a", 1.0), ("b", -1.0), ("c", 1.0)], ["seed_no", "topic_no"])
    return vec.cosine_top_k(q, vectors, 10, ["seed_no", "topic_no"])


ANALOGIES_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY seed_no, topic_no ORDER BY score DESC, term) AS r
           FROM {_LATEST_DISTINCT_TOPICS_SQL}),
tr AS (SELECT seed_no, topic_no, max(CASE WHEN r = 1 THEN term END) AS a,
              max(CASE WHEN r = 2 THEN term END) AS b, max(CASE WHEN r = 3 THEN term END) AS c
       FROM t WHERE r <= 3 GROUP BY ALL HAVING count(*) = 3),
q AS (SELECT tr.seed_no, tr.topic_no,
             list_transform(list_zip(va.vector, vb.vector, vc.vector), lambda z: z[1] - z[2] + z[3]) AS qvec
      FROM tr JOIN term_vectors va ON va.word = tr.a JOIN term_vectors vb ON vb.word = tr.b
              JOIN term_vectors vc ON vc.word = tr.c),
s AS (SELECT q.seed_no, q.topic_no, v.word, {_cos_sql('q.qvec', 'v.vector')} AS similarity
      FROM q JOIN term_vectors v ON list_dot_product(v.vector, v.vector) > 0
      WHERE list_dot_product(q.qvec, q.qvec) > 0)
SELECT seed_no, topic_no, rnk::INTEGER AS rnk, word, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no, topic_no ORDER BY similarity DESC, word) AS rnk FROM s)
WHERE rnk <= 10
"""


def known_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of every stored topic that the embedding knows, with positions."""
    topics = read_table(spark, data_dir, "topic_runs").distinct()
    keys = ["seed_no", "grp_ts", "topic_no"]
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("term"))
    lists = topics.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
    return vec.known_terms(lists, _vectors(spark, data_dir), keys)


KNOWN_TERMS_SQL = """
SELECT l.seed_no, l.grp_ts, l.topic_no, l.pos::INTEGER AS pos, l.term, v.vector FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_no, grp_ts, topic_no ORDER BY score DESC, term) - 1 AS pos
  FROM (SELECT DISTINCT * FROM topic_runs)) l JOIN term_vectors v ON v.word = l.term
"""


def topic_neighbors_of(topics: DataFrame, stop_words: DataFrame, vectors: DataFrame,
                       terms_per_topic: int = 9, n_topics: int = 10, k: int = 7) -> DataFrame:
    """Merged newest topics with their nearest new words, pipe-joined."""
    merged = snap.merge_topics(topics, stop_words, terms_per_topic, n_topics)
    keys = ["seed_no", "grp_ts", "topic_no"]
    members = merged.select(*keys, F.explode("terms").alias("term"))
    near = expand_terms_of(members, vectors, k, keys=keys)
    lists = (near.groupBy(*keys)
             .agg(F.sort_array(F.collect_list(F.struct("rnk", "word"))).alias("_n")))
    return (merged.join(lists, keys)
            .select("seed_no", "grp_ts", F.array_join("terms", "|").alias("base_term"),
                    F.array_join(F.col("_n.word"), "|").alias("near_term"),
                    F.col("score").alias("topic_score")))


def topic_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest new words of each merged newest topic, appended to a
    topic-neighbour table under its source and stamp; returns these rows only."""
    topics = read_table(spark, data_dir, "topic_runs")
    stops = terms.learned_stop_words(read_table(spark, data_dir, "term_score_runs"), 0.6)
    out = topic_neighbors_of(topics, stops, _vectors(spark, data_dir))
    table = job_dir(spark, "topic-neighbours", data_dir)
    store.append_snapshot(out, table)
    schema = "base_term string, near_term string, topic_score double, seed_no bigint, grp_ts bigint"
    stored = spark.read.schema(schema).parquet(table)
    return (stored.join(snap.latest_stamps(topics), ["seed_no", "grp_ts"], "left_semi")
            .select("seed_no", "grp_ts", "base_term", "near_term", "topic_score"))
