"""Table readers and the declared schemas of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType([
    T.StructField("crawl_no", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("anchor_text", T.StringType()),
    T.StructField("anchor_img", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("seed_no", T.LongType()),
    T.StructField("page_date", T.StringType()),
    T.StructField("reg_date", T.TimestampType()),
    T.StructField("upd_date", T.TimestampType()),
    T.StructField("page_text", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("parsed_page_date", T.TimestampType()),
])

VECTOR_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.DoubleType())),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("seed_no", T.LongType()),
    T.StructField("grp_ts", T.LongType()),
    T.StructField("start_min_ago", T.IntegerType()),
    T.StructField("topic_no", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_pages(spark: SparkSession, data_dir: str, name: str = "crawl_pages",
               partitions: int | None = None) -> DataFrame:
    """Read a text-heavy table (pages, messages).

    A small table stored as one row group scans as one task; ``partitions``
    deals its rows out for heavy work per row.  Leave it out for large tables,
    which would be shuffled whole.
    """
    df = read_table(spark, data_dir, name)
    return df.repartition(partitions) if partitions else df


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, what: str = "table") -> DataFrame:
    """Refuse a source whose columns or types differ from the declaration."""
    got, want = _shape(df.schema), _shape(declared)
    if got != want:
        raise ValueError(f"{what}: columns {got} differ from the declared {want}")
    return df


def split_valid(df: DataFrame, is_valid) -> tuple[DataFrame, DataFrame]:
    """Route rows to (valid, quarantined) by a boolean column (null = invalid)."""
    ok = F.coalesce(is_valid, F.lit(False))
    return df.where(ok), df.where(~ok)


def read_jdbc_by_key(spark: SparkSession, url: str, table: str, key: str,
                     num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel key ranges.

    The key bounds come from one ``min``/``max`` query in the database, so the
    ranges cover the table without reading it through one connection.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)
