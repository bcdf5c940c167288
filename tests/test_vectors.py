import pytest
from textmill.plans import similarity as sim

VECS = [("a", [1.0, 0.0]), ("b", [4.0, 3.0]), ("c", [3.0, 4.0]), ("d", [0.0, 1.0]),
        ("e", [-1.0, 0.0]), ("f", [1.0, 1.0]), ("z", [0.0, 0.0])]


@pytest.fixture()
def words(spark):
    return spark.createDataFrame(VECS, "word string, vector array<double>")


def _topics(spark, rows):
    return spark.createDataFrame(
        [(1, 100, 0, 0, term, score) for term, score in rows],
        "seed_no long, grp_ts long, start_min_ago int, topic_no int, term string, score double")


def test_centroid_mean_and_first_weight(spark, words):
    topics = _topics(spark, [("a", 0.9), ("d", 0.5), ("unknown", 0.4)])
    out = sim.centroid_neighbors_of(topics, words, 3).orderBy("rnk").collect()
    assert [(r.word, round(r.similarity, 6)) for r in out] == [("f", 1.0), ("b", 0.989949), ("c", 0.989949)]
    out2 = sim.centroid_neighbors_of(topics, words, 2, first_weight=2).orderBy("rnk").collect()
    assert [(r.word, round(r.similarity, 6)) for r in out2] == [("b", 0.98387), ("f", 0.948683)]


def test_expand_terms_trim(spark, words):
    topics = _topics(spark, [("a", 0.9), ("d", 0.5)])
    out = sim.expand_terms_of(topics, words, 1).collect()
    assert [r.word for r in out] == ["f"]
    loose = sim.expand_terms_of(topics, words, 1, trim=False).orderBy("rnk").collect()
    assert [r.word for r in loose] == ["f", "b", "c"]
    none = sim.expand_terms_of(_topics(spark, [("nope", 1.0)]), words, 3)
    assert none.count() == 0
