"""Find benchmark items inside training texts, also when edited or paraphrased.

The word n-grams of the benchmark are seeds: wherever one occurs in a text,
the passage around it is aligned with the item by Smith-Waterman.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.frames import checkpointed
from textmill.llm.hashing import WindowHasher, word_hashes

PUNCTUATION = b".,;:!?\"'()[]"
SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words without punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(None, PUNCTUATION).split())


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in ``text``."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - GAP * places) + GAP * places
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def score_bound(text: np.ndarray, item_words: np.ndarray) -> int:
    """A score that no alignment of ``text`` with an item of these (sorted) words exceeds.

    Every aligned word that the item does not hold costs at least one point.
    """
    known = item_words[np.minimum(np.searchsorted(item_words, text), len(item_words) - 1)] == text
    sums = np.zeros(len(text) + 1, np.int64)
    np.cumsum(np.where(known, MATCH, max(MISMATCH, GAP)), out=sums[1:])
    return int((sums - np.minimum.accumulate(sums)).max())


class SeedIndex:
    """Seeds of a block of benchmark items: which n-gram stands where in which item."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.item_words = [np.unique(words) for _, words in items]
        self.hasher = WindowHasher(SEED_WORDS)
        places = defaultdict(list)
        for i, (_, words) in enumerate(items):
            for j, gram in enumerate(self.hasher(words).tolist()):
                places[gram].append((i, j))
        self.places = dict(places)
        self.seeds = np.array(sorted(self.places), np.uint64)
        bits = max(16, math.ceil(math.log2(16 * len(self.seeds) + 1)))
        self.shift = np.uint64(64 - bits)
        self.filter = np.zeros(2 ** bits, bool)
        self.filter[self.seeds >> self.shift] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of seeds in a text, and the seeds found there."""
        grams = self.hasher(words)
        at = np.flatnonzero(self.filter[grams >> self.shift])
        found = grams[at]
        near = np.minimum(np.searchsorted(self.seeds, found), max(len(self.seeds) - 1, 0))
        same = self.seeds[near] == found if len(self.seeds) else np.zeros(0, bool)
        return at[same], found[same]

    def matches(self, text: str | None, similarity: float) -> list[dict]:
        words = words_of(text)
        spans = defaultdict(list)
        for at, seed in zip(*(x.tolist() for x in self.hits(words))):
            for i, offset in self.places[seed]:
                size = len(self.items[i][1])
                spans[i].append((max(0, at - offset - size // 2), at - offset + size + size // 2 + 1))
        out = {}
        for i, ranges in sorted(spans.items()):
            item_id, item = self.items[i]
            best = (0.0, 0, 0)
            ranges.sort()
            merged = [list(ranges[0])]
            for lo, hi in ranges[1:]:
                if lo <= merged[-1][1]:
                    merged[-1][1] = max(hi, merged[-1][1])
                else:
                    merged.append([lo, hi])
            for lo, hi in merged:
                if score_bound(words[lo:hi], self.item_words[i]) < similarity * MATCH * len(item):
                    continue
                score, end = align(words[lo:hi], item)
                if score / (MATCH * len(item)) > best[0]:
                    best = (score / (MATCH * len(item)), lo, lo + end)
            if best[0] >= similarity and (item_id not in out or best[0] > out[item_id]["similarity"]):
                _, length = align(words[best[1]:best[2]][::-1], item[::-1])
                out[item_id] = {"item_id": item_id, "similarity": best[0], "first_word": best[2] - length,
                                "words": length}
        return sorted(out.values(), key=lambda m: m["item_id"])


def _search(index: Broadcast, similarity: float) -> Callable[[str], Column]:
    @F.pandas_udf("array<struct<item_id:long,similarity:double,first_word:long,words:long>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: index.value.matches(t, similarity))

    return found


def _searches(benchmark: DataFrame, similarity: float, block_bytes: int) -> Iterator[Callable[[str], Column]]:
    """One search per block of the benchmark: a function from a text column to the items found in it.

    The driver holds one block at a time, and so does each Python worker.
    """
    context = benchmark.sparkSession.sparkContext
    items = (benchmark.where("item_id is not null and text is not null")
             .select("item_id", "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = context.broadcast(SeedIndex([(r["item_id"], words_of(r["text"])) for r in part]))
        yield _search(index, similarity)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.5, text: str = "text",
                      block_bytes: int = 4_000_000) -> DataFrame:
    """The benchmark items found in ``text``: one row per document and item.

    ``benchmark`` has ``item_id`` and ``text``; items without an id or text, or
    shorter than a seed of three words, match nothing, and nothing is found in a
    null text.  Returns ``doc_id``, ``item_id``, ``similarity`` (alignment score
    against that of a full copy; half of the item copied, or a third of its words
    replaced, gives 0.5), ``first_word`` and ``words``, the passage in the text.  Each item is reported once per
    text, where it fits best.  All texts that share an id are searched for, and
    the one that fits best is reported.  A repeated document has its own rows.

    Every n-gram of an item is a seed, so three unchanged words in a row are
    enough for a passage to be looked at.  It is aligned unless too few of its
    words are the item's to reach ``similarity``.  The benchmark is searched for
    in blocks of about ``block_bytes`` of text, which take some 50 times that in
    a worker; each block reads the documents once.
    """
    parts = [docs.select("doc_id", F.explode(found(text)).alias("match")).select("doc_id", "match.*")
             for found in _searches(benchmark, similarity, block_bytes)]
    return reduce(DataFrame.union, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.5,
                      block_bytes: int = 4_000_000) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; columns unchanged.

    With several blocks, what each leaves is written before the next one starts.
    """
    left = None
    for found in _searches(benchmark, similarity, block_bytes):
        left = (docs if left is None else checkpointed(left)).where(F.size(found("text")) == 0)
    return left
