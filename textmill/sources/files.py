"""File sources and sinks: text corpora, libsvm count vectors, word vectors."""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import text as tx


def read_text_corpus(spark: SparkSession, pattern: str) -> DataFrame:
    """One document per file: ``(doc_id, path, text)``.

    ``doc_id`` is a 64-bit hash of the file path, so it is stable across runs
    without a global numbering pass.
    """
    files = spark.read.text(pattern, wholetext=True)
    path = F.col("_metadata.file_path")
    return files.select(F.xxhash64(path).alias("doc_id"), path.alias("path"), F.col("value").alias("text"))


def read_line_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One document per line, split on single spaces: ``(line, tokens)``."""
    lines = spark.read.text(path)
    return lines.select(F.col("value").alias("line"), tx.split_on_space("value").alias("tokens"))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Ready-made count vectors: ``(label, features)``."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def save_word_vectors(vectors: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save ``(word, vector array<double>)`` rows as Parquet to a new folder (optionally per source)."""
    writer = vectors.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Word vectors saved by :func:`save_word_vectors`."""
    return spark.read.parquet(path)


def load_word2vec_model(path: str) -> DataFrame:
    """``(word, vector)`` from a saved MLlib Word2Vec model folder."""
    model = Word2VecModel.load(path)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))
