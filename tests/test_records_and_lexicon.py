from textmill.operators import records as rec


def test_records_edge_cases(spark):
    lines = [(0, "prod_id<,>prod_name<,>desc<,>artist"), (1, "stray line before any record"),
             (2, "H001<,>Name<,>first part"), (5, "second part <,>Artist  "),
             (7, "H002<,>only three<,>fields"), (8, ""), (9, "H003<,>a<,>b<,>c<,>d"),
             (10, "H004 <,> x <,> y <,>z")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    out = {r.start_line: r for r in rec.build_records(df).collect()}
    assert set(out) == {2, 7, 9, 10}
    assert out[2].valid and out[2].desc == "first part second part" and out[2].artist == "Artist"
    assert not out[7].valid and out[7].n_fields == 3 and out[7].raw == "H002<,>only three<,>fields "
    assert not out[9].valid and out[9].n_fields == 5
    # The last record has no marker after it and is still emitted.
    assert out[10].valid and (out[10].prod_id, out[10].prod_name, out[10].artist) == ("H004", "x", "z")


def test_records_across_buckets(spark):
    lines = [(0, "header")] + [(i * 7, f"H0{i}<,>n<,>d<,>a" if i % 3 == 0 else f"more {i}") for i in range(1, 60)]
    df = spark.createDataFrame(lines, "line_no long, line string")
    small = {r.start_line: r.desc for r in rec.build_records(df, ).collect()}
    owned = rec.assign_records(df, bucket_lines=16).collect()
    by_start = {}
    for r in owned:
        by_start.setdefault(r.start_line, []).append(r.line_no)
    assert sorted(by_start) == sorted(small)
    assert all(min(v) == k for k, v in by_start.items())


def test_load_checks_refuse_and_quarantine(spark, tmp_path):
    import pytest

    from textmill.plans import similarity
    from textmill.sources import tables
    # Made-up embedding rows: one good, one short, one with NaN, one repeated word.
    rows = [("a", [1.0, 2.0]), ("b", [1.0]), ("c", [float("nan"), 1.0]), ("z", [0.0, 0.0])]
    spark.createDataFrame(rows, "word string, vector array<double>").write.parquet(str(tmp_path / "term_vectors.parquet"))
    ok, bad = similarity.load_term_vectors_checked(spark, str(tmp_path), dim=2)
    assert sorted(r.word for r in ok.collect()) == ["a", "z"]
    assert sorted(r.word for r in bad.collect()) == ["b", "c"]
    dup = tmp_path / "dup"
    spark.createDataFrame(rows + [("a", [3.0, 4.0])], "word string, vector array<double>").write.parquet(
        str(dup / "term_vectors.parquet"))
    with pytest.raises(ValueError):
        similarity.load_term_vectors_checked(spark, str(dup), dim=2)
    wrong = spark.createDataFrame([(1, "x")], "crawl_no int, url string")
    with pytest.raises(ValueError):
        tables.check_schema(wrong, tables.PAGE_SCHEMA, "crawl_pages")


def test_documents_above_seed_count(spark, sf_small):
    from textmill.plans import selection
    rows, n = selection.documents_above_seed_with_count(spark, sf_small)
    assert n == rows.count() and n > 0
