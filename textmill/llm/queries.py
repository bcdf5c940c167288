"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm import (archives, bpe, chat, decontaminate, exact_dedup, infilling, language_id, mixing, near_dedup,
                          passage_dedup, toxicity, whitening)
from textmill.session import new_work_dir
from textmill.sources.tables import read_table


def held_out() -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with weights learned from the labels not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         toxicity.toxicity_score(docs, labels.where(~held_out())).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document the one that stays for all texts equal to its own."""
    return exact_dedup.exact_copies(read_table(spark, data_dir, "documents")).drop("_row_id", "_row_text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its class of near-copies."""
    return near_dedup.near_copies(read_table(spark, data_dir, "documents")).drop("_row_id", "_row_text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that hold a benchmark item, with the item and the passage."""
    return decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix as large as the corpus, in which large sources weigh less than their size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.poisson_mix(docs, mixing.tempered_weights(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that repeat anywhere in the corpus."""
    cut = passage_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed.words", F.lit(0).cast("long"), lambda total, n: total + n)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"),
                      F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and list their records."""
    path = new_work_dir(spark, "archives")
    archives.write_archives(read_table(spark, data_dir, "pages"), path)
    records = archives.read_archives(spark, path, lambda payload: {
        "payload_bytes": F.octet_length(payload).cast("long"), "payload_sha1": archives.payload_digest(payload)})
    page = lambda name: F.regexp_extract(name, "page:(-?[0-9]+)>", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("http_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.col("payload_sha1")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def languages_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the language of every web page, with texts of the corpus as examples."""
    return language_id.page_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn half of all documents into fill-in-the-middle examples, with digests of the example and of the text in it."""
    example = infilling.infilling_example("doc_id", "text").alias("example")
    made = read_table(spark, data_dir, "documents").select("doc_id", example).select("doc_id", "example.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256(F.col("output")).alias("output_sha256"),
                       _sha256(infilling.original_text("form", "output")).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings, in steps of 1/64, and list up to 32 components of each vector."""
    steps = F.transform("embedding", lambda c: F.floor(F.lit(64.0) * c.cast("double")) + 1_000_000)
    rows = (read_table(spark, data_dir, "embeddings").where(whitening.is_finite_vector("embedding"))
            .select("vec_id", steps.alias("steps")))
    fit = whitening.fit_whitening(rows, "steps")
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], shape)
    apart = F.zip_with("steps", F.array(*(F.lit(int(s)).cast("long") for s in fit.sums)), lambda x, s: x * F.lit(fit.n) - s)
    # A sum of squares that no longer fits a long becomes null.
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    explained = F.array(*(F.lit(float(e / fit.variance)) for e in fit.values)).cast("array<double>")
    parts = F.arrays_zip(fit.apply("steps").alias("whitened"), explained.alias("explained"))
    return (rows.select("vec_id", deviation.alias("deviation"), F.posexplode(parts).alias("place", "part"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "part.whitened", "part.explained", F.lit(fit.identity_error(rows, "steps")).alias("identity_error")))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents as tokens and decode these again, with digests of both.

    ``vocabulary`` is the path of a tokenizer file; by default ``byte_bpe_50k.json``
    in the folder that ``TOKENIZER_DIR`` names.  It is read once, by the driver.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    coded = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode(spark, "text", definition).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                        _sha256(bpe.decode("ids", definition)).alias("decoded_sha256"))


def chat_digests(events: DataFrame) -> DataFrame:
    """Format the chats of an event log, read them back and give digests of what they say.

    ``events`` is what ``chat.fold_events`` takes.
    """
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(formatted, loss):
            turns = chat.read_chat(text)
            learned = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in spans)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                        hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    chats = chat.format_chats(chat.fold_events(events))
    return chats.select("conv_id", digest("formatted", "loss").alias("found")).select("conv_id", "found.*")
