"""Delimited text exports, each to a new folder: an existing one is an error."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Write ``df`` as delimited text lines; ``sep`` may be several characters."""
    (df.write.option("sep", sep).option("header", str(header).lower())
     .option("quote", "").option("escape", "").option("emptyValue", "").csv(path))


def write_lines(df, column: str, path: str) -> None:
    """Write one string column as plain text lines."""
    df.select(column).write.text(path)
