"""Exact, near and passage deduplication against brute force; all texts are made up."""

import collections
import random

import numpy as np
import pytest

from textmill.llm import exact_dedup, near_dedup, passage_dedup
from textmill.llm.components import connected_components
from textmill.llm.hashing import WindowHasher, mix

SCHEMA = "doc_id long, text string, node string, _row string"


def documents(spark, texts, ids=None):
    """Rows with extra columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts)], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


ODD = ["a b", "ab", " a\tb\n", None, "", " \n", "c", "c", "a b", "x" * 200_000, "é b"]


def test_exact_copies(spark):
    got = {r.doc_id: r for r in exact_dedup.exact_copies(documents(spark, ODD)).collect()}
    groups = collections.defaultdict(list)
    for i, text in enumerate(ODD):
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append(i)
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(ODD[i] or ""), i))
        for i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(members), i == keep)


def test_a_repeated_row_is_kept_once(spark):
    docs = documents(spark, ["same", "same", "same", "other"], [1, 1, None, 1])
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["other", "same"]


@pytest.mark.parametrize("operator", [exact_dedup.drop_exact_copies, near_dedup.drop_near_copies,
                                      passage_dedup.remove_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_sketches_estimate_probability_jaccard():
    rng = np.random.default_rng(3)
    a = (np.arange(30, dtype=np.uint64), rng.integers(1, 5, 30))
    b = (np.arange(5, 40, dtype=np.uint64), rng.integers(1, 5, 35))
    x, y = (dict(zip(*map(list, s))) for s in (a, b))
    exact = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in x | y) for d in x.keys() & y.keys())
    assert near_dedup.probability_jaccard(a, b) == pytest.approx(exact)
    sketch = near_dedup.prob_min_hash(mix(np.concatenate([a[0], b[0]])), np.concatenate([a[1], b[1]]).astype(float),
                                      np.repeat([0, 1], [30, 35]), 2, 5000)
    assert (sketch[0] == sketch[1]).mean() == pytest.approx(exact, abs=0.03)


def test_near_copies_match_brute_force(spark):
    texts = []
    for group in range(12):
        base = words(group, 120)
        for copy in range(6):
            edited, rng = list(base), random.Random(100 * group + copy)
            for _ in range(copy):
                edited[rng.randrange(120)] = "edited"
            texts.append(" ".join(edited))
    texts += [None, "", "one two", "One, two!", "one"]
    hasher = WindowHasher(5)
    sets = [near_dedup.shingles(t, hasher) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.probability_jaccard(sets[i], sets[j]) >= 0.8 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = near_dedup.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))
    assert sum(r.kept for r in got) == len(set(label))


def test_links_in_a_dense_group_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 40_000)
    template, texts = words(50, 200), []
    for i in range(600):  # one template, many fillings: 0.77 to each other, pairs of neighbours above 0.8
        filling = words(1000 + i, 26)
        texts.append(" ".join(template + filling))
        if i % 10 == 0:
            texts.append(" ".join(template + filling[:7] + words(5000 + i, 19)))
    texts += [t + " again and again and again and again and again" for t in texts[:40]]
    hasher = WindowHasher(5)
    sets = [near_dedup.shingles(t, hasher) for t in texts]
    label = np.arange(len(texts))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and near_dedup.probability_jaccard(sets[i], sets[j]) >= 0.8:
                label[label == max(label[i], label[j])] = min(label[i], label[j])
    assert 300 < len(set(label.tolist())) < len(texts) - 60
    got = near_dedup.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label.tolist()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 51: 50} | {k: v for k, v in roots.items() if k == v}


def test_repeated_passages_match_brute_force(spark):
    shared = words(1, 50)
    texts = [" ".join(words(2, 30) + shared), " ".join(shared[:36] + words(3, 5) + shared[10:]), " ".join(words(4, 34)),
             " ".join(words(4, 34)), " ".join(words(5, 80)), "z " * 40, None, " \n"]
    width = 35
    counts = collections.Counter()
    split = [(t or "").encode().split() for t in texts]
    for w in split:
        counts.update(tuple(w[i:i + width]) for i in range(len(w) - width + 1))
    got = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(
        documents(spark, texts), width, unit_bytes=200, bucket_bytes=300).collect()}
    for i, w in enumerate(split):
        gone = set()
        for at in range(len(w) - width + 1):
            if counts[tuple(w[at:at + width])] > 1:
                gone |= set(range(at, at + width))
        assert got[i].n_words == len(w)
        assert {x for r in got[i].removed for x in range(r.start, r.start + r.words)} == gone
        assert got[i].kept_text == b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
