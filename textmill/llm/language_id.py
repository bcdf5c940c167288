"""Language of web pages by Bayesian fusion of text, markup, address and host."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.frames import checkpointed

BUCKETS = 2 ** 15
_NOT_TEXT = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def trigrams(text: str | None) -> np.ndarray:
    """Hash buckets of all byte trigrams of the lower-cased words."""
    raw = _NOT_LETTERS.sub(" ", f" {text or ''} ".lower()).encode("utf-8", "replace")
    codes = np.frombuffer(raw, np.uint8).astype(np.uint32)
    return ((codes[:-2] * 65599 + codes[1:-1]) * 65599 + codes[2:]) * np.uint32(2654435761) >> np.uint32(17)


def fit_text_model(labelled: DataFrame, max_labelled: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Log probabilities of trigrams per language, from rows with ``text`` and ``lang``.

    Uses at most ``max_labelled`` rows, those with the smallest hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found[lang] = found.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
            for lang, counts in found.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at, pa.int32()),
                                                  pa.array(counts[at], pa.int64())], names=["lang", "bucket", "n"])

    order = F.xxhash64("lang", "text")
    picked = (labelled.where("lang is not null and text is not null").select("lang", "text", order.alias("order")))
    limit = picked.select("order").orderBy("order").limit(max_labelled).agg(F.max("order")).first()[0]
    rows = (picked.where(F.col("order") <= F.lit(limit)).select("lang", "text")
            .mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[rows["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(int), rows["bucket"].to_numpy(int)] += rows["n"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def _softmax(logs: Column) -> Column:
    top = F.array_max(logs)
    odds = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def page_languages(pages: DataFrame, labelled: DataFrame, evidence: int = 60, strength: float = 5.0) -> DataFrame:
    """The language of every page of ``pages`` (``page_id``, ``url``, ``html``).

    ``labelled`` holds texts of known language, which teach a trigram model and
    name the languages to choose from.  Four kinds of evidence are multiplied:

    * the text, as the mean likelihood of its trigrams raised to ``evidence``
      or their number if smaller, because neighbouring trigrams repeat evidence;
    * the language that the markup declares, and the suffix of the host's
      address: how often each value occurs with each language is counted over
      all pages, so a suffix or declaration that says nothing weighs nothing;
    * the host: its languages so far, smoothed with ``strength`` pages' worth of
      those of its domain, and these likewise with those of all pages.

    Returns one row per input row: ``page_id``, ``host``, ``declared``,
    ``suffix``, ``text_lang`` (by the text alone, null without text), ``lang``
    and ``probability``.  A null or malformed address belongs to no host and
    shares the prior of all such pages; a null html has no text or declaration.
    Without labelled texts no language is known and ``lang`` is null.
    """
    langs, model = fit_text_model(labelled)
    known = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def text_evidence(htmls: pd.Series) -> pd.Series:
        def score(html: str | None) -> list[float]:
            found = trigrams(_NOT_TEXT.sub(" ", html or ""))
            return (known.value[:, found].mean(axis=1) * min(len(found), evidence)).tolist() if len(found) > 1 \
                else [0.0] * len(known.value)
        return htmls.map(score)

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    names = F.array(*map(F.lit, langs)).cast("array<string>")
    rows = checkpointed(
        pages.select("page_id", host.alias("host"),
                     F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
                     .alias("declared"), text_evidence("html").alias("text"))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("domain", F.substring_index("host", ".", -2)))
    if not langs:
        return rows.select("page_id", "host", "declared", "suffix", F.lit(None).cast("string").alias("text_lang"),
                           F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    rows = rows.withColumn("believed", _softmax(F.col("text")))
    sums = F.array(*[F.sum(F.col("believed")[i]) for i in range(len(langs))])
    total = F.broadcast(rows.agg(sums.alias("all"), F.count("*").alias("pages")))

    def share(counts: str, size: Column, prior: Column) -> Column:
        return F.zip_with(counts, prior, lambda n, p: (n + strength * p) / (size + strength))

    domains = (rows.groupBy("domain").agg(sums.alias("n"), F.count("*").alias("size")).join(total)
               .select("domain", share("n", F.col("size"), F.transform("all", lambda n: n / F.col("pages"))).alias("by_domain")))
    hosts = (rows.groupBy("host", "domain").agg(sums.alias("n"), F.count("*").alias("size")).join(domains, "domain")
             .select("host", share("n", F.col("size"), F.col("by_domain")).alias("by_host")))

    def likelihood(column: str) -> DataFrame:
        """P(value of the column | language), with one page's worth spread as in the corpus."""
        return (rows.groupBy(column).agg(sums.alias("n"), F.count("*").alias("size")).join(total)
                .select(column, F.zip_with("n", "all", lambda n, a: (n + F.col("size") / F.col("pages")) / (a + 1))
                        .alias(f"by_{column}")))

    fused = (rows.join(hosts, "host").join(likelihood("declared"), "declared").join(likelihood("suffix"), "suffix"))
    logs = F.col("text")
    for column in ("by_host", "by_declared", "by_suffix"):
        logs = F.zip_with(logs, F.col(column), lambda a, b: a + F.log(b))
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return (fused.withColumn("posterior", _softmax(logs))
            .select("page_id", "host", "declared", "suffix",
                    F.when(F.array_min("text") < 0, best(F.col("text"))).alias("text_lang"),
                    best(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability")))
