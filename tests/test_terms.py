import pytest

from textmill.operators import terms
from textmill.streaming.pages import batch_term_counts


def _docs(spark):
    return spark.createDataFrame(
        [(1, 1, ["a", "a", "b"]), (1, 2, ["a", "c"]), (1, 3, ["b"])],
        "seed_no long, doc_id long, terms array<string>")


@pytest.mark.parametrize("n_docs,want", [
    (None, {"a": 0.431523, "b": 0.287682, "c": 0.693147}),
    (5000, {"a": 11.128171, "b": 7.418781, "c": 7.824246}),
])
def test_term_scores_example(spark, n_docs, want):
    got = {r.token: r.avg_tfidf for r in terms.term_scores(_docs(spark), n_docs).collect()}
    assert got == {k: pytest.approx(v, abs=1e-6) for k, v in want.items()}
    stops = terms.learned_stop_words(
        terms.term_scores(_docs(spark), n_docs).select("token", "avg_tfidf"), 0.6)
    expected = {"a", "b"} if n_docs is None else set()
    assert {r.token for r in stops.collect()} == expected


def test_tfidf_rows(spark):
    rows = {(r.doc_id, r.token): (r.tf, r.df) for r in terms.tfidf_scores(_docs(spark)).collect()}
    assert rows[(1, "a")] == (2, 2) and rows[(3, "b")] == (1, 2) and len(rows) == 5


def test_hashed_tfidf_matches_mllib(spark):
    from pyspark.ml.feature import IDF, HashingTF
    docs = spark.createDataFrame([(1, ["x", "y", "x"]), (2, ["y"]), (3, [])], "crawl_no long, terms array<string>")
    ours = {(r.crawl_no, r.bucket): (r.tf, r.tfidf) for r in terms.hashed_tfidf(docs, "crawl_no").collect()}
    tf = HashingTF(numFeatures=1 << 20, inputCol="terms", outputCol="tf").transform(docs)
    idf = IDF(inputCol="tf", outputCol="w").fit(tf).transform(tf).collect()
    want = {}
    for r in idf:
        for i, v, w in zip(r.tf.indices, r.tf.values, r.w.values):
            want[(r.crawl_no, int(i))] = (v, w)
    assert set(ours) == set(want)
    for k, (v, w) in want.items():
        assert ours[k][0] == v and ours[k][1] == pytest.approx(w)


def test_documents_are_counted_with_their_terms(spark, monkeypatch, capsys):
    docs = _docs(spark).union(spark.createDataFrame([(2, 4, ["b", "b"]), (2, 4, ["b", "b"])], _docs(spark).schema))
    want = {(1, "a"): (2, 3, 3), (1, "b"): (2, 2, 3), (1, "c"): (1, 1, 3), (2, "b"): (2, 4, 2)}
    for most, join in ((100, "BroadcastHashJoin"), (1, "SortMergeJoin")):
        monkeypatch.setattr(terms, "BROADCAST_SOURCES", most)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        totals = terms.term_totals(docs)
        totals.explain()
        assert join in capsys.readouterr().out
        assert {(r.seed_no, r.token): (r.df, r.total, r.n_docs) for r in totals.collect()} == want
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_terms_are_counted_without_a_shuffle(spark, capsys):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, None), (4, ["b"])], "doc_id long, terms array<string>")
    counts = terms.doc_term_frequency(docs, ["doc_id"])
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 2), (1, "b", 1), (4, "b", 1)]


def test_tasks_of_tfidf_scores_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(terms, "TASK_ROWS", 2)
    docs = spark.createDataFrame([(1, i, ["a", "b", "a"]) for i in range(30)], "seed_no long, doc_id long, terms array<string>")
    scores = terms.tfidf_scores(docs)
    assert scores.rdd.getNumPartitions() == 30 and scores.count() == 60


def test_tasks_of_streamed_counts_follow_the_batch(spark, monkeypatch):
    monkeypatch.setattr(terms, "TASK_ROWS", 2)
    pages = spark.sql("SELECT 1L AS seed_no, 'SUCC' AS status, timestamp_seconds(id) AS reg_date, 'a' AS anchor_text, 'b A' AS page_text FROM range(20)")
    counts = batch_term_counts(pages)
    assert counts.rdd.getNumPartitions() == 30
    assert sorted((r.term, r.tf) for r in counts.collect()) == [("a", 20), ("a", 20), ("b", 10), ("b", 10)]
