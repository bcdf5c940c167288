"""Helpers shared by the corpus operators: checkpoints, scratch tables, row selection."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.session import new_work_dir, work_root


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside delete their shuffle files as they end.

    Otherwise these stay on the executors' disks until the driver happens to
    collect garbage, and a job of many steps holds the shuffles of all of them.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back from there.

    The copy survives the loss of executors, and later steps do not repeat the
    work behind it.
    """
    work_root(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint()


class ScratchTable:
    """A Parquet copy of a DataFrame in the shared work folder, dropped when done.

    Unlike a checkpoint, later reads fetch only the columns they use.
    """

    def __init__(self, df: DataFrame, name: str):
        self.spark: SparkSession = df.sparkSession
        self.path = new_work_dir(self.spark, name)
        with shuffles_freed(self.spark):
            df.select("*").write.parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the files that this object wrote."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows that need much work each over all shuffle partitions.

    Adaptive execution joins partitions of few bytes, however long they take.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_group(rows: DataFrame, key: str, *totals: Column) -> DataFrame:
    """Every row with the ``totals`` of all rows that share its ``key``.

    Rows are dealt out by key and a salt from 0 to 63.  The totals of a group are
    repeated for the salts that occur in it, so a group of a third of all rows is
    joined in 64 parts, and one of a single row costs one row.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(64)).cast("int"))
    groups = salted.groupBy(key).agg(*totals, F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"))
    occurring = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("_salts", i) == 1)
    return salted.join(groups.withColumn("_salt", F.explode(occurring)).drop("_salts"), [key, "_salt"]).drop("_salt")


def row_version(id_col: str = "doc_id", text_col: str = "text") -> list:
    """Two never-null columns that name a row by its id and its text.

    Rows that repeat both the id and the text are the same document; rows that
    repeat only the id are told apart by their text.
    """
    return [F.coalesce(F.col(id_col), F.lit(-(2 ** 63))).alias("_row_id"),
            F.xxhash64(id_col, text_col).alias("_row_text")]


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` named in ``kept`` (columns of ``row_version``), each once.

    All columns of ``docs`` come back unchanged, whatever their names.
    """
    row_id, row_text = row_version(id_col, text_col)
    packed = docs.select(row_id, row_text, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    same = Window.partitionBy("_row_id", "_row_text").orderBy("_row_id")
    return (packed.join(kept.select("_row_id", "_row_text"), ["_row_id", "_row_text"], "left_semi")
            .withColumn("_place", F.row_number().over(same)).where("_place = 1")
            .select("_row.*"))
