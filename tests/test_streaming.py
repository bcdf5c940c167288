import tempfile

from pyspark.sql import functions as F

from textmill.sources.tables import read_table
from textmill.streaming import pages as st


def _landing(spark, sf_small, parts):
    """Split the page table into ``parts`` files in key order (a landing folder)."""
    pages = read_table(spark, sf_small, "crawl_pages")
    root = tempfile.mkdtemp(prefix="landing-")
    keys = sorted(r.crawl_no for r in pages.select("crawl_no").collect())
    cuts = [keys[i * len(keys) // parts] for i in range(parts)] + [keys[-1] + 1]
    for i in range(parts):
        chunk = pages.where((F.col("crawl_no") >= cuts[i]) & (F.col("crawl_no") < cuts[i + 1]))
        chunk.coalesce(1).write.parquet(f"{root}/src/part{i}")
    return pages, root


def _publish(root, i):
    import glob
    import shutil
    for f in glob.glob(f"{root}/src/part{i}/*.parquet"):
        shutil.copy(f, f"{root}/in/part{i}.parquet")


def test_term_counts_survive_restart(spark, sf_small):
    import os
    pages, root = _landing(spark, sf_small, 4)
    os.makedirs(f"{root}/in")
    series, cp = f"{root}/series", f"{root}/cp"
    # First run sees two files, then stops; the restart sees the rest.
    for i in (0, 1):
        _publish(root, i)
    st.start_term_count_stream(st.page_stream(spark, f"{root}/in", 1), series, cp).awaitTermination()
    for i in (2, 3):
        _publish(root, i)
    st.start_term_count_stream(st.page_stream(spark, f"{root}/in", 1), series, cp).awaitTermination()
    # A third start with nothing new changes nothing.
    st.start_term_count_stream(st.page_stream(spark, f"{root}/in", 1), series, cp).awaitTermination()
    got = {(r.seed_no, r.term, r.window_start): r.tf for r in st.term_series_totals(spark, series).collect()}
    want = {(r.seed_no, r.term, r.window_start): r.tf for r in st.batch_term_counts(pages).collect()}
    assert got == want


def test_document_stream_once_and_versions(spark, sf_small):
    import os
    pages, root = _landing(spark, sf_small, 3)
    os.makedirs(f"{root}/in")
    docs, cp = f"{root}/docs", f"{root}/cp"
    for i in range(3):
        _publish(root, i)
        st.start_document_stream(st.page_stream(spark, f"{root}/in"), docs, cp, 0).awaitTermination()
    got = st.delivered_documents(spark, docs)
    assert got.count() == got.select("crawl_no").distinct().count()
    assert got.count() == pages.where("status = 'SUCC'").count()


def test_latest_version_wins(spark):
    import datetime as dt
    import os
    root = tempfile.mkdtemp(prefix="versions-")
    os.makedirs(f"{root}/in")
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    cols = ["crawl_no", "url", "anchor_text", "anchor_img", "status", "seed_no", "page_date",
            "reg_date", "upd_date", "page_text", "page_title", "parsed_page_date"]

    def row(key, status, upd, text):
        return (key, None, "h", None, status, 1, None, t0, upd, text, None, None)

    from textmill.sources.tables import PAGE_SCHEMA
    first = [row(1, "WAIT", None, "draft"), row(2, "SUCC", None, "kept")]
    later = [row(1, "SUCC", t0 + dt.timedelta(hours=1), "final"), row(2, "FAIL", t0 + dt.timedelta(hours=1), "x")]
    out, cp = f"{root}/out", f"{root}/cp"
    for i, rows in enumerate([first, later]):
        spark.createDataFrame(rows, PAGE_SCHEMA).select(*cols).coalesce(1).write.parquet(f"{root}/in/b{i}")
        st.start_version_stream(st.page_stream(spark, f"{root}/in/b*"), out, cp).awaitTermination()
    got = {r.crawl_no: r.text for r in st.current_usable_versions(spark, out).collect()}
    assert got == {1: "h\nfinal"}


def test_repeated_stream_jobs_continue(spark, sf_small):
    from textmill.plans import streams
    for job in (streams.stream_term_count_job, streams.document_stream, streams.document_stream_dedup):
        first = job(spark, sf_small).count()
        assert first > 0 and job(spark, sf_small).count() == first
