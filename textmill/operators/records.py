"""Wrapped records in an exported text file, rebuilt from its numbered lines.

A record starts at each line that begins with a marker and runs to the line
before the next marker.  Finding "the last marker at or before each line" is a
running maximum over the whole file; to keep it distributed, lines are cut
into key-range buckets: a window inside each bucket finds the last marker
there, and a small table of one row per bucket carries the last marker across
bucket edges.  No task ever holds more than one bucket, and records are then
assembled with one ``groupBy`` on their start line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions import text as tx

BUCKET_LINES = 1 << 16


def assign_records(lines: DataFrame, marker: str = "H0", skip_first: bool = True,
                   bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """``(start_line, line_no, line)`` for every line inside a record."""
    df = lines.select("line_no", "line")
    if skip_first:
        first = df.agg(F.min("line_no").alias("_first"))
        df = df.join(first, df["line_no"] == first["_first"], "left_anti")
    df = df.withColumn("_b", F.floor(F.col("line_no") / F.lit(bucket_lines)))
    df = df.withColumn("_m", F.when(F.col("line").startswith(marker), F.col("line_no")))
    in_bucket = Window.partitionBy("_b").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_local", F.max("_m").over(in_bucket))
    per_bucket = df.groupBy("_b").agg(F.max("_m").alias("_bm"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_bm").over(before).alias("_carry"))
    return (df.join(carry, "_b", "left")
            .select(F.coalesce("_local", "_carry").alias("start_line"), "line_no", "line")
            .where(F.col("start_line").isNotNull()))


def build_records(lines: DataFrame, marker: str = "H0", sep: str = "<,>",
                  field_names=("prod_id", "prod_name", "desc", "artist")) -> DataFrame:
    """One row per record: start line, field count, validity, trimmed fields
    (valid records) or the joined raw text (rejected ones)."""
    owned = assign_records(lines, marker)
    recs = (owned.groupBy("start_line")
            .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_ls"))
            .select("start_line", F.array_join(F.col("_ls.line"), " ").alias("raw")))
    fields = F.split(F.col("raw"), _literal(sep), -1)
    n = len(field_names)
    recs = recs.withColumn("_f", fields).withColumn("n_fields", F.size("_f").cast("int"))
    valid = F.col("n_fields") == n
    cols = [F.when(valid, tx.trim_space(F.col("_f")[i])).alias(name) for i, name in enumerate(field_names)]
    return recs.select("start_line", "n_fields", valid.alias("valid"), *cols,
                       F.when(~valid, F.col("raw")).alias("raw"))


def _literal(sep: str) -> str:
    """A regex matching ``sep`` literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
