"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers rewrite the word classes of a clause: one marks insults and
threats that are negated, one those inside reported speech, one those aimed at
a person.  Composed into one transition table they read each clause once.  A
document's score weighs what its clauses were found to say, so an isolated word
counts differently from a clause that throws it at someone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of each class of the grammar; insults are learned from labelled texts.
WORD_CLASSES = {
    "negation": "not never no nobody isn't aren't wasn't don't doesn't didn't without nicht kein keine nie "
                "pas jamais aucun nunca ningún",
    "report": "said says wrote writes claimed claims called calls quoted quote alleged sagte schrieb nannte "
              "dit écrit appelé dijo escribió llamó",
    "target": "you your you're u he she they them him her du dich ihr sie tu te vous toi tú usted ustedes",
    "threat": "kill hurt destroy beat stab shoot burn hang töten schlagen tuer frapper matar golpear",
}
#: What a clause can be found to say, in the order of the feature columns.
KINDS = [f"{how}{what}" for what in ("insult", "threat")
         for how in ("", "aimed ", "reported ", "reported aimed ", "negated ", "negated aimed ",
                     "negated reported ", "negated reported aimed ")]
STEMS = (3, 4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]+")


@dataclass
class Transducer:
    """A finite-state transducer: (state, symbol) -> (next state, symbol written).

    Pairs without a rule leave the symbol as it is and move by ``rest``.
    """

    states: int
    rules: dict = field(default_factory=dict)
    rest: dict = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.rules.get((state, symbol), (self.rest.get(state, state), symbol))


def marker(trigger: str, mark: str, reach: int | None) -> Transducer:
    """Marks insults and threats that follow ``trigger``, within ``reach`` words or the whole clause."""
    last = reach or 1
    out = Transducer(last + 1, rest={s: s - 1 for s in range(1, last + 1)} if reach else {})
    for state in range(last + 1):
        out.rules[state, trigger] = (last, trigger)
        if state:
            for said in KINDS:
                out.rules[state, said] = (state, f"{mark} {said}")
    return out


def compose(*machines: Transducer) -> dict[tuple[int, str], tuple[int, str]]:
    """One transition table that does what the machines do in sequence."""
    states = {s: i for i, s in enumerate(product(*(range(m.states) for m in machines)))}
    table = {}
    for state, i in states.items():
        for symbol in [*WORD_CLASSES, "insult", "other"]:
            out, after = symbol, []
            for machine, at in zip(machines, state):
                to, out = machine.step(at, out)
                after.append(to)
            table[i, symbol] = (states[tuple(after)], out)
    return table


GRAMMAR = compose(marker("target", "aimed", None), marker("report", "reported", None),
                  marker("negation", "negated", 3))


class _Classes(dict):
    """Class and weight of every word met, found by the word itself or by its stem."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon
        self.fixed = {w: (c, 1.0) for c, words in WORD_CLASSES.items() for w in words.split()}

    def __missing__(self, word: str) -> tuple[str, float] | None:
        if len(self) > 500_000:
            self.clear()
        weight = max((self.lexicon.get(f, 0.0) for f in word_forms(word)), default=0.0)
        self[word] = found = ("insult", weight) if weight else self.fixed.get(word)
        return found


def word_forms(word: str) -> list[str]:
    """The word and its stems (``low*``), by which an inflected insult is known."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


def clause_features(text: str | None, classes: _Classes) -> list[float]:
    """Per kind of statement, the logarithm of its summed weight over all clauses."""
    sums = dict.fromkeys(KINDS, 0.0)
    lowered = (text or "").lower()
    said = {w for w in set(_WORD.findall(lowered)) if (c := classes[w]) and c[0] in ("insult", "threat")}
    if said:
        for clause in _CLAUSE_END.split(lowered):
            words = _WORD.findall(clause)
            if said.isdisjoint(words):
                continue
            state = 0
            for word in words:
                symbol, weight = classes[word] or ("other", 0.0)
                state, out = GRAMMAR[state, symbol]
                if out in sums:
                    sums[out] += weight
    return [float(np.log1p(v)) for v in sums.values()]


def _with_features(docs: DataFrame, lexicon: dict[str, float], text: str) -> Column:
    known = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = _Classes(known.value)
        for texts in batches:
            yield texts.map(lambda t: clause_features(t, classes))

    return features(F.col(text))


def learn_insults(labelled: DataFrame, min_odds: float = 3.0, min_share: float = 0.004) -> dict[str, float]:
    """Words and stems that mark toxic texts, with their log odds.

    ``labelled`` has ``text`` and ``toxic``.  A form counts once per text and
    has to occur in at least ``min_share`` of the toxic texts, and in 3.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                forms = list({f for w in words for f in word_forms(w)})
                yield pa.RecordBatch.from_arrays([pa.array(forms, pa.string()),
                                                  pa.array([int(toxic)] * len(forms), pa.int32())],
                                                 names=["form", "toxic"])

    texts = labelled.groupBy("toxic").count().collect()
    bad, good = (sum(r["count"] for r in texts if r["toxic"] == y) for y in (1, 0))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    found = (labelled.select("text", "toxic").mapInArrow(run, "form string, toxic int")
             .groupBy("form").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
             .where((F.col("bad") >= max(3, min_share * bad)) & (odds >= min_odds))
             .select("form", odds.alias("odds")))
    return {r["form"]: r["odds"] for r in found.collect()}


def toxicity_score(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
                   text: str = "text") -> Column:
    """A column expression that scores ``text`` of ``docs`` from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored).
    At most ``max_labelled`` labelled documents are used, those whose hashed
    ids are smallest: three quarters teach the insults, the rest the weights of
    the grammar's findings, so that weights are learned on texts whose words
    the lexicon has not seen.  A null, empty or wordless text gets the score of
    a text that says nothing.  If the labels hold one class only, every score
    is that class's share.
    """
    order = F.xxhash64("doc_id")
    picked = (labels.where("doc_id is not null and toxic in (0, 1)")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
              .orderBy(order, "doc_id").limit(max_labelled))
    sample = (docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(picked), "doc_id")
              .withColumn("part", F.pmod(order, F.lit(4))).persist())
    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        sample.unpersist()
        return F.lit(float(next(iter(classes), 0))) + F.lit(0.0)
    lexicon = learn_insults(sample.where("part > 0"))
    scored = sample.select("toxic", array_to_vector(_with_features(sample, lexicon, "text")).alias("features"),
                           "part").where("part = 0")
    if scored.select("toxic").distinct().count() < 2:
        scored = sample.select("toxic", array_to_vector(_with_features(sample, lexicon, "text")).alias("features"))
    model = LogisticRegression(labelCol="toxic", regParam=0.001, standardization=False).fit(scored)
    sample.unpersist()
    found = F.transform(F.arrays_zip(_with_features(docs, lexicon, text).alias("f"),
                                     F.array(*map(F.lit, model.coefficients.toArray().tolist())).alias("w")),
                        lambda x: x["f"] * x["w"])
    return 1 / (1 + F.exp(-(F.aggregate(found, F.lit(0.0), lambda a, b: a + b) + F.lit(model.intercept))))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns unchanged."""
    return docs.where(toxicity_score(docs, labels) < threshold)
