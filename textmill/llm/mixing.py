"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.frames import checkpointed

#: More sources than this are joined instead of broadcast.
BROADCAST_SOURCES = 10_000
#: Larger rates are drawn in parts, since exp(-rate) is 0 from about 745 on.
LARGEST_RATE = 500


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights per ``source`` that grow with its size to the power ``exponent``.

    1 keeps the sources' shares, 0 makes them equal.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, total: int | None = None) -> DataFrame:
    """How often each source's documents repeat on average, to reach its share of ``total`` rows.

    ``total`` is the size of the mix, by default that of ``docs``.  Sources
    without a positive weight are left out of the mix.  Null is a source.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("size"))
    joined = checkpointed(
        sizes.join(weights.where("weight > 0").select(F.col("source").alias("_source"), "weight"),
                   F.col("source").eqNullSafe(F.col("_source"))).select("source", "size", "weight"))
    sums = joined.agg(F.sum("weight"), F.sum("size")).first()
    rows = total if total is not None else docs.count()
    return joined.select("source", (F.col("weight") / F.lit(sums[0]) * rows / F.col("size")).alias("rate"))


def poisson_mix(docs: DataFrame, weights: DataFrame, total: int | None = None, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that each source gets its weight, in random order.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has one row
    per ``source`` with its ``weight``.  A document's number of copies is drawn
    from a Poisson distribution whose mean is its source's repetition rate, by
    inverting the distribution at a number hashed from the seed, the id and the
    text.  Rates above ``LARGEST_RATE`` are split into equal parts with a draw
    each, and the draws are added.  A rerun gives the same copies, and no
    counter is shared between tasks.  Rows that repeat id and text get equal
    counts.

    Returns the columns of ``docs``, one row per copy.  The rows are dealt out
    by a hash of document and copy and sorted by it, a random order that does
    not depend on the input's.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_RATE)).cast("int")
    rates = (repetition_rates(docs, weights, total).withColumn("parts", parts)
             .withColumn("rate", F.col("rate") / F.col("parts")))
    # steps[k] is the probability of at most k copies; the tail beyond them is below 1e-15.
    steps = F.expr("""
        aggregate(sequence(1, cast(ceil(rate + 12 * sqrt(rate) + 25) as int)),
                  struct(array(exp(-rate)) as steps, exp(-rate) as p),
                  (s, k) -> struct(concat(s.steps, array(element_at(s.steps, -1) + s.p * rate / k)) as steps,
                                   s.p * rate / k as p)).steps""")
    table = checkpointed(rates.select(F.col("source").alias("_source"), F.col("parts").alias("_parts"),
                                      steps.alias("_steps")))
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    uniform = lambda part: (F.shiftrightunsigned(F.xxhash64("_hash", part), 11) + 0.5) * 2.0 ** -53
    draws = F.transform(F.sequence(F.lit(1), F.col("_parts")), uniform)
    count = F.aggregate("_draws", F.lit(0), lambda n, u: n + F.size(F.filter("_steps", lambda p: p < u)))
    drawn = (docs.select(row, F.col("source").alias("_of"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_hash"))
             .join(table, F.col("_of").eqNullSafe(F.col("_source")))
             .withColumn("_draws", draws).withColumn("_copies", count))
    copies = drawn.select("_row", F.posexplode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy", "_"))
    order = F.xxhash64(F.lit(seed + 1), "_row.doc_id", "_row.text", "_copy")
    return (copies.select("_row", order.alias("_order")).repartition("_order")
            .sortWithinPartitions("_order").select("_row.*"))
