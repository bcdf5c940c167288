"""Term statistics: term frequency, document frequency, TF-IDF, term scores.

Design for scale:

* The terms of a document are counted where it is read, without a shuffle.
* Joins and sums over rows per document and term get partitions in proportion
  to those rows, so a task needs the same memory however large the table.
* Document frequency and per-term totals are one ``groupBy`` with a map-side
  partial aggregate; a term present in every document collapses to one row per
  map task before the shuffle, so hot terms do not skew it.
* The documents of a source are counted in the same aggregate as its terms; that
  table of one row per source is broadcast after a check of its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textmill.functions import text as tx
from textmill.session import work_root

#: More sources than this are joined instead of broadcast.
BROADCAST_SOURCES = 100_000
#: Rows of one task in a shuffle of rows per document and term.
TASK_ROWS = 3_000_000
#: Terms of the documents that are counted together.
ROW_TERMS = 500_000


def doc_term_frequency(docs: DataFrame, keys: list[str], terms_col: str = "terms") -> DataFrame:
    """``keys + (token, tf)``: one row per distinct term of each document.

    ``docs`` has one row per document, so its terms are counted where they are
    read: nothing is shuffled, and a task holds one batch of documents at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct, parts = count_terms(batch.column(len(keys)))
            for doc, place, tf in parts:
                yield pa.record_batch([*[batch.column(i).take(pa.array(doc)) for i in range(len(keys))],
                                       distinct.take(pa.array(place)), pa.array(tf)], [*keys, "token", "tf"])

    rows = docs.select(*keys, F.col(terms_col).alias("terms"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("token", T.StringType()), T.StructField("tf", T.LongType())])
    return rows.mapInArrow(count, schema)


def count_terms(terms: pa.ListArray) -> tuple[pa.Array, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The distinct terms of these documents; and document, place of the term and count for each
    term of a document, a few documents at a time, so that the rows made from them stay small."""
    lengths = pc.fill_null(pc.list_value_length(terms), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    coded = terms.flatten().dictionary_encode(null_encoding="encode")
    places = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)

    def parts():
        for start, end in _slices(ends):
            first = ends[start - 1] if start else 0
            doc = np.repeat(np.arange(start, end), lengths[start:end])
            pairs, tf = np.unique(doc * len(coded.dictionary) + places[first:ends[end - 1]], return_counts=True)
            if len(pairs):
                yield *np.divmod(pairs, len(coded.dictionary)), tf.astype(np.int64)

    return coded.dictionary, parts()


def _slices(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of runs of documents with about ``ROW_TERMS`` terms together."""
    cuts = [0, *(np.flatnonzero(np.diff(ends // ROW_TERMS)) + 1).tolist(), len(ends)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def spread(rows: DataFrame, number: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over so many partitions that each has about ``TASK_ROWS``."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-number // TASK_ROWS)), *keys)


def nonempty_docs(pages: DataFrame, keys: list[str], text_col: str = "page_text") -> DataFrame:
    """Documents with their terms, dropping those without any term."""
    return (pages.select(*keys, tx.terms(text_col).alias("terms"))
            .where(F.size("terms") > 0))


def idf(n_docs: Column, df: Column) -> Column:
    """``ln((N + 1) / (df + 1))``."""
    return F.log((n_docs + 1).cast("double") / (df + 1).cast("double"))


def term_totals(docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """``(seed_no, token, df, total, n_docs)``: documents that hold a term, its
    occurrences, and the documents of its source (or the fixed ``n_docs``).

    An empty term, which no text holds, is added to every document, so one
    aggregate over one scan counts terms and documents alike.  Terms are sorted
    within the document, where each differing from the one before counts once.
    """
    ordered = docs.select("seed_no", F.sort_array(F.concat(F.array(F.lit("")), "terms")).alias("terms"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("terms", 1, F.size("terms") - 1))
    totals = (ordered.select("seed_no", F.inline(F.arrays_zip(F.col("terms").alias("token"), before.alias("before"))))
              .groupBy("seed_no", "token")
              .agg(F.count_if(~F.col("token").eqNullSafe(F.col("before"))).alias("df"),
                   F.count(F.lit(1)).alias("total")))
    if n_docs is not None:
        return totals.where("token <> ''").withColumn("n_docs", F.lit(n_docs).cast("bigint"))
    work_root(docs.sparkSession)
    totals = totals.checkpoint()
    sizes = totals.where("token = ''").select("seed_no", F.col("df").alias("n_docs"))
    if sizes.count() <= BROADCAST_SOURCES:
        sizes = F.broadcast(sizes)
    return totals.where("token <> ''").join(sizes, "seed_no")


def document_frequency(docs: DataFrame, group: list[str], terms_col: str = "terms") -> DataFrame:
    """``group + (token, df)``: documents holding each term at least once."""
    return (docs.select(*group, F.explode(F.array_distinct(terms_col)).alias("token"))
            .groupBy(*group, "token").agg(F.count(F.lit(1)).alias("df")))


def tfidf_scores(docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Unnormalised TF-IDF of each (source, document, term).

    ``docs``: ``(seed_no, doc_id, terms)`` with non-empty term lists.
    """
    keys = ["seed_no", "token"]
    totals = term_totals(docs, n_docs)
    if n_docs is not None:
        work_root(docs.sparkSession)
        totals = totals.checkpoint()
    number = totals.agg(F.coalesce(F.sum("df"), F.lit(0))).first()[0]
    tf = spread(doc_term_frequency(docs, ["seed_no", "doc_id"]), number, *keys)
    return (tf.join(spread(totals.drop("total"), number, *keys), keys)
            .select("seed_no", "doc_id", "token", "tf", "df",
                    idf(F.col("n_docs"), F.col("df")).alias("idf"))
            .withColumn("tfidf", F.col("tf") * F.col("idf")))


def term_scores(docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Per (source, term): mean TF-IDF over the documents holding the term.

    The mean of ``tf * idf`` over those documents is ``idf * sum(tf) / df``, so
    one aggregate of ``(df, sum(tf))`` per term is enough; no per-document
    TF-IDF row is materialised or joined.
    """
    return (term_totals(docs, n_docs)
            .select("seed_no", "token",
                    (idf(F.col("n_docs"), F.col("df")) * F.col("total") / F.col("df")).alias("avg_tfidf"),
                    F.col("df").cast("double").alias("avg_df")))


def top_terms_per_source(scores: DataFrame, n: int = 10, digits: int = 6) -> DataFrame:
    """The ``n`` best terms of each source by rounded score, ties by token."""
    w = Window.partitionBy("seed_no").orderBy(F.round("avg_tfidf", digits).desc(), F.col("token"))
    return (scores.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= n)
            .select("seed_no", "token", "avg_tfidf", "avg_df", "rnk"))


def term_counts(docs: DataFrame, group: list[str], terms_col: str = "terms",
                out: str = "tf") -> DataFrame:
    """``group + (term, count)``: occurrences over all documents of a group."""
    return (docs.select(*group, F.explode(terms_col).alias("term"))
            .groupBy(*group, "term").agg(F.count(F.lit(1)).alias(out)))


def top_counts_per_group(counts: DataFrame, group: str, value: str, key: str, n: int) -> DataFrame:
    """``n`` largest ``value`` per ``group``, ties by ``key``; ``rnk`` 1..n."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(key))
    return counts.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= n)


def learned_stop_words(scores: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Tokens that scored below ``min_score`` in any source or run."""
    return scores.where(F.col("avg_tfidf") < min_score).select("token").distinct()


def hashed_tfidf(docs: DataFrame, key: str, num_features: int = 1 << 20, min_doc_freq: int = 0,
                 terms_col: str = "terms") -> DataFrame:
    """``(key, bucket, tf, tfidf)``: hashed term counts weighted by
    ``ln((m + 1) / (df + 1))`` per bucket (0 below ``min_doc_freq``), with
    ``m`` the number of documents, empty ones included.

    MLlib hashes and weighs the terms; the sparse vectors are unpacked in place,
    so the pages are neither joined nor shuffled.
    """
    hashed = HashingTF(numFeatures=num_features, inputCol=terms_col, outputCol="_tf").transform(docs.select(key, terms_col))
    model = IDF(minDocFreq=min_doc_freq, inputCol="_tf", outputCol="_tfidf").fit(hashed)
    parts = model.transform(hashed).select(key, F.unwrap_udt("_tf").alias("t"), F.unwrap_udt("_tfidf").alias("w"))
    zipped = F.arrays_zip(F.col("t.indices").alias("bucket"), F.col("t.values").alias("tf"), F.col("w.values").alias("tfidf"))
    return parts.select(key, F.explode(zipped).alias("z")).select(key, "z.*")
