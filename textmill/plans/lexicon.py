"""Dictionary jobs: stop-word removal, part-of-speech tags, multi-word names.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the
same results in SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import text as tx
from textmill.operators import lexicon as lx
from textmill.session import new_work_dir
from textmill.sources.export import write_delimited
from textmill.sources.tables import read_pages, read_table


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_pages(spark, data_dir)
    return pages.select("crawl_no", tx.terms("page_text").alias("terms"))


_TERMS_SQL = r"""(SELECT crawl_no, page_text,
   coalesce(regexp_extract_all(lower(page_text), '[\p{L}\p{N}]+'), []) AS terms FROM crawl_pages)"""
_STOPS_SQL = r"""(SELECT DISTINCT lower(regexp_replace(token, '^\s+|\s+$', '', 'g')) AS token FROM stop_list)"""
_TAGS_SQL = r"""(SELECT token, min(tag) AS tag FROM (
   SELECT lower(regexp_replace(surface, '^\s+|\s+$', '', 'g')) AS token, tag FROM user_lexicon
   WHERE tag IS NOT NULL)
 WHERE length(token) > 0 AND NOT regexp_matches(token, '\s') GROUP BY token)"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's terms without stop words, order and repeats kept."""
    stops = lx.stop_words(read_table(spark, data_dir, "stop_list"))
    return lx.remove_stop_words(_terms(spark, data_dir), stops)


REMOVE_STOP_WORDS_SQL = f"""
WITH t AS {_TERMS_SQL},
e AS (SELECT crawl_no, unnest(range(len(terms))) AS pos, unnest(terms) AS term FROM t),
k AS (SELECT crawl_no, list(term ORDER BY pos) AS terms FROM e
      WHERE term NOT IN {_STOPS_SQL} GROUP BY crawl_no)
SELECT t.crawl_no, coalesce(k.terms, []::VARCHAR[]) AS terms FROM t LEFT JOIN k USING (crawl_no)
"""


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term position of every page with its dictionary tag."""
    tags = lx.one_word_tags(read_table(spark, data_dir, "user_lexicon"))
    return lx.tag_tokens(_terms(spark, data_dir), tags)


TAG_TOKENS_SQL = f"""
SELECT p.crawl_no, p.pos::INTEGER AS pos, p.token, t.tag FROM (
  SELECT crawl_no, unnest(range(len(terms))) AS pos, unnest(terms) AS token FROM {_TERMS_SQL}) p
LEFT JOIN {_TAGS_SQL} t USING (token)
"""


def tagged_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tagged line per page with a body."""
    pages = read_pages(spark, data_dir).where(F.col("page_text").isNotNull())
    docs = pages.select("crawl_no", tx.terms("page_text").alias("terms"))
    tags = lx.one_word_tags(read_table(spark, data_dir, "user_lexicon"))
    return lx.render_tagged(lx.tag_tokens(docs, tags), docs)


def tagged_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged lines of every page, also exported as tab-separated text."""
    out = tagged_text(spark, data_dir)
    path = new_work_dir(spark, "tagged-text")
    write_delimited(out, path, "\t")
    back = spark.read.schema(out.schema).option("sep", "\t").option("quote", "").csv(path)
    return back.select("crawl_no", F.coalesce("tagged", F.lit("")).alias("tagged"))


TAGGED_TEXT_EXPORT_SQL = f"""
SELECT crawl_no, coalesce(string_agg(CASE WHEN tag IS NOT NULL THEN token || ':' || tag ELSE token END,
                                     ' ' ORDER BY pos), '') AS tagged
FROM (SELECT p.crawl_no, p.pos, p.token, t.tag FROM (
        SELECT crawl_no, unnest(range(len(terms))) AS pos, unnest(terms) AS token
        FROM {_TERMS_SQL} WHERE page_text IS NOT NULL) p
      LEFT JOIN {_TAGS_SQL} t USING (token)
      UNION ALL
      SELECT crawl_no, NULL, NULL, NULL FROM {_TERMS_SQL} WHERE page_text IS NOT NULL AND len(terms) = 0)
GROUP BY crawl_no
"""


def apply_user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's terms with multi-word dictionary names merged."""
    names = lx.multiword_names(read_table(spark, data_dir, "user_lexicon"))
    return lx.apply_user_dictionary(_terms(spark, data_dir), names)
