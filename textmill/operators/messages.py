"""Message files and plain-text lines as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions import text as tx


def message_corpus(files: DataFrame, check: bool = True) -> DataFrame:
    """One document per file: ``doc_id`` is a 64-bit hash of the path alone,
    so it is stable across runs and needs no global numbering pass.

    With ``check``, one aggregation verifies that no two distinct paths share
    an id and raises if they do.
    """
    out = files.select(F.xxhash64("path").alias("doc_id"), "path", "text")
    if check:
        clash = (out.groupBy("doc_id").agg(F.countDistinct("path").alias("n"))
                 .where(F.col("n") > 1).limit(1).collect())
        if clash:
            raise ValueError(f"document id {clash[0]['doc_id']} is shared by distinct paths")
    return out


def strip_headers(files: DataFrame) -> DataFrame:
    """The body of each message as one lower-case line."""
    return files.select("path", tx.message_body("text").alias("body"))


def regex_tokenize(files: DataFrame, min_len: int = 4) -> DataFrame:
    """Lower-case ASCII word tokens of at least ``min_len`` characters."""
    return files.select("path", tx.ascii_word_tokens("text", min_len).alias("tokens"))


def line_corpus(lines: DataFrame) -> DataFrame:
    """One document per line, split on every single space."""
    return lines.select("line_no", tx.split_on_space("line").alias("tokens"))
