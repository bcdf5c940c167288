"""Physical plans: filters reach the scan, no row-at-a-time Python, limits before shuffles."""


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_filters_reach_the_scan(spark, sf_small):
    from textmill.plans import selection
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(selection.topic_corpus(spark, sf_small))
    assert "PushedFilters: [IsNotNull(seed_no)" in plan and "EqualTo(seed_no,21)" in plan
    assert "EqualTo(status,SUCC)" in plan
    assert "ReadSchema: struct<crawl_no:bigint,anchor_text:string,status:string,seed_no:bigint" in plan


def test_term_scoring_stays_in_the_jvm(spark, sf_small):
    from textmill.plans import scoring
    for df in (scoring.source_top_terms(spark, sf_small), scoring.term_counts(spark, sf_small),
               scoring.tfidf_scores(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_source_cuts_before_the_shuffle(spark, sf_small):
    from textmill.plans import scoring, selection
    for df in (scoring.source_top_terms(spark, sf_small), selection.latest_documents(spark, sf_small)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_distributed(spark, sf_small):
    from textmill.plans import history, selection
    assert "TakeOrderedAndProject" in _plan(selection.documents_after(spark, sf_small))
    assert "TakeOrderedAndProject" in _plan(history.trending_terms(spark, sf_small))
