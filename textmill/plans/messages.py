"""Jobs over message files and raw export lines.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the
same results in SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import messages as msg
from textmill.operators import records as rec
from textmill.session import new_work_dir
from textmill.sources.export import write_lines
from textmill.sources.tables import read_pages, read_table

FIELDS = ["prod_id", "prod_name", "desc", "artist"]


def message_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per message file with a stable id."""
    return msg.message_corpus(read_pages(spark, data_dir, "news_posts"))


def strip_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lower-case body of each message."""
    return msg.strip_headers(read_pages(spark, data_dir, "news_posts"))


STRIP_HEADERS_SQL = """
WITH p AS (SELECT path, string_split(lower(text), chr(10) || chr(10)) AS parts FROM news_posts),
l AS (SELECT path, parts,
             coalesce(len(parts) - list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) + 1,
                      0) AS last FROM p)
SELECT path, CASE WHEN last >= 2 THEN array_to_string(list_slice(parts, 2, last), ' ') ELSE '' END AS body
FROM l
"""


def regex_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case ASCII word tokens of at least four characters per message."""
    return msg.regex_tokenize(read_pages(spark, data_dir, "news_posts"), 4)


REGEX_TOKENIZE_SQL = """
SELECT path, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9]+'), lambda x: length(x) >= 4) AS tokens
FROM news_posts
"""


def line_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export line split on single spaces."""
    return msg.line_corpus(read_table(spark, data_dir, "record_lines"))


LINE_CORPUS_SQL = """
SELECT line_no, string_split(line, ' ') AS tokens FROM record_lines
"""


def marked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records rebuilt from export lines, routed valid or rejected; both
    routes are also written to separate outputs."""
    return _routed_records(spark, data_dir, new_work_dir(spark, "records"))


def _routed_records(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the records once, write them to ``path`` with a folder for each route, and read them back."""
    out = rec.build_records(read_table(spark, data_dir, "record_lines"))
    out.write.partitionBy("valid").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


_RECORDS_SQL = """
WITH l AS (SELECT * FROM record_lines WHERE line_no > (SELECT min(line_no) FROM record_lines)),
m AS (SELECT line_no, line,
             max(CASE WHEN starts_with(line, 'H0') THEN line_no END)
               OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_line
      FROM l),
r AS (SELECT start_line, string_agg(line, ' ' ORDER BY line_no) AS raw FROM m
      WHERE start_line IS NOT NULL GROUP BY start_line),
f AS (SELECT start_line, raw, string_split(raw, '<,>') AS parts FROM r)
SELECT start_line, len(parts)::INTEGER AS n_fields, len(parts) = 4 AS valid,
       CASE WHEN len(parts) = 4 THEN regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') END AS prod_id,
       CASE WHEN len(parts) = 4 THEN regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g') END AS prod_name,
       CASE WHEN len(parts) = 4 THEN regexp_replace(parts[3], '^\\s+|\\s+$', '', 'g') END AS "desc",
       CASE WHEN len(parts) = 4 THEN regexp_replace(parts[4], '^\\s+|\\s+$', '', 'g') END AS artist,
       CASE WHEN len(parts) <> 4 THEN raw END AS raw
FROM f
"""
MARKED_RECORDS_SQL = _RECORDS_SQL


def record_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid product records, exported as lines joined by ``<|>``; rejected
    records go with their text and field count to a separate output."""
    base = new_work_dir(spark, "record-export")
    valid = _routed_records(spark, data_dir, f"{base}/records").where("valid").select(*FIELDS)
    write_lines(valid.select(F.concat_ws("<|>", *FIELDS).alias("value")), "value", f"{base}/lines")
    return valid


RECORD_EXPORT_JOB_SQL = f"""
SELECT prod_id, prod_name, "desc", artist FROM ({_RECORDS_SQL}) WHERE valid
"""
