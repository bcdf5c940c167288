"""Exact duplicates by content sort.

Texts are range-partitioned by sampled splitters over their normalised bytes
and sorted, so equal texts stand next to each other; comparing neighbours in
full then finds the runs of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.frames import checkpointed, keep_rows, row_version, with_group

WHITESPACE = " \t\n\x0b\x0c\r"


def without_whitespace(text: Column) -> Column:
    """The text with every ASCII blank, tab and line break deleted."""
    for char in WHITESPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def exact_copies(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII whitespace.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns one row per input row:

    * ``doc_id``, and ``keep_id``: the document that stays for its group, the
      one with the most code points, then the smallest id;
    * ``group_size``, ``kept`` (true for exactly one row of each group);
    * ``text_sha256``: digest of the normalised text;
    * ``_row_id``, ``_row_text``: name the row for ``keep_rows``.

    A null text counts as empty, so null, empty and blank texts form one
    group.  A null id sorts last.  Of rows that repeat id and text one is kept.

    The splitters are drawn from a short prefix of the normalised bytes, then
    the digest, then a salt, so what the driver samples is small whatever the
    length of the texts, and a text copied into a third of all rows still
    spreads over ``salts`` runs, which small per-group rows then bring together.
    """
    norm = without_whitespace(F.coalesce("text", F.lit("")))
    keyed = (docs.select("doc_id", *row_version(), norm.alias("norm"),
                         F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"))
             .withColumn("head", F.substring(F.encode("norm", "UTF-8"), 1, 16))
             .withColumn("digest", F.sha2("norm", 256))
             .withColumn("salt", F.pmod(F.col("_row_text"), F.lit(salts))))
    run = (Window.partitionBy("head", "digest", "salt", "norm")
           .orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id")))
    placed = checkpointed(
        keyed.repartitionByRange("head", "digest", "salt")
        .withColumn("place", F.row_number().over(run))
        .select("doc_id", "_row_id", "_row_text", "n_chars", "digest", "salt", "place"))
    first = F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"),
                     "doc_id", "salt")
    best = F.min(F.when(F.col("place") == 1, first)).alias("best")
    return (with_group(placed, "digest", F.count("*").alias("group_size"), best)
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    ((F.col("place") == 1) & (F.col("salt") == F.col("best.salt"))).alias("kept"),
                    F.col("digest").alias("text_sha256"), "_row_id", "_row_text"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged."""
    return keep_rows(docs, exact_copies(docs).where("kept"))
