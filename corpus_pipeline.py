"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the documents.

``STAGES`` lists the steps in order.  Each takes the session, the documents
left by the step before and the folder of the other tables, and returns the
documents to go on with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmill.llm import mixing
from textmill.llm.decontaminate import drop_contaminated
from textmill.llm.exact_dedup import drop_exact_copies
from textmill.llm.frames import shuffles_freed
from textmill.llm.near_dedup import drop_near_copies
from textmill.llm.queries import held_out
from textmill.llm.toxicity import drop_toxic
from textmill.session import new_work_dir
from textmill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the clause grammar finds toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels").where(~held_out()))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-copies."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources gain weight, in random order."""
    return mixing.poisson_mix(docs, mixing.tempered_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-stage-{number}")
        with shuffles_freed(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
