"""The topic refresh on made-up pages that land in several deliveries."""

import datetime as dt
import random

from textmill.plans import streams
from textmill.session import job_dir
from textmill.sources.tables import PAGE_SCHEMA, read_table, table_path

NOON = dt.datetime(2026, 11, 20, 12, tzinfo=dt.timezone.utc)
COLUMNS = ["crawl_no", "seed_no", "status", "page_text", "reg_date"]


def page(number, seed, minutes, status="SUCC", text=None):
    draw = random.Random(number)
    words = text or " ".join(draw.choices([f"w{seed}x{i}" for i in range(12)], k=40))
    stored = None if minutes is None else NOON + dt.timedelta(minutes=minutes)
    return number, seed, status, words, stored


def deliver(spark, folder, rows):
    filled = [tuple(dict(zip(COLUMNS, row)).get(f.name) for f in PAGE_SCHEMA) for row in rows]
    spark.createDataFrame(filled, PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(folder, "crawl_pages"))


def found(frame):
    return {r.seed_no: (r.as_of.replace(tzinfo=dt.timezone.utc), r.pages, r.status) for r in frame.collect()}


def test_refresh_follows_the_pages_and_survives_restarts(spark, sf_small, tmp_path):
    folder = str(tmp_path)
    for name in ("topic_runs", "term_score_runs"):
        read_table(spark, sf_small, name).limit(0).write.parquet(table_path(folder, name))
    stamps = lambda: [r[0] for r in spark.read.parquet(f"{job_dir(spark, 'topic-refresh', folder)}/report")
                      .select("grp_ts").distinct().orderBy("grp_ts").collect()]

    # Source 1 has enough pages, source 2 too few; one page is of another status, one exactly too old.
    first = [page(i, 1, -i) for i in range(12)] + [page(20 + i, 2, -i) for i in range(4)]
    deliver(spark, folder, [*first, page(30, 3, -600), page(31, 3, -5, "WAIT"), page(32, 4, None)])
    report = streams.topic_refresh_job(spark, folder)
    assert found(report) == {1: (NOON, 12, "fitted"), 2: (NOON, 4, "skipped"), 3: (NOON, 0, "skipped"), 4: (NOON, 0, "skipped")}
    topics = {r.seed_no: r.topics for r in report.collect()}
    assert topics[2] is None and len(topics[1]) == 10
    assert all(len(set(t.split("|"))) == 10 and all(w.startswith("w1x") for w in t.split("|")) for t in topics[1])

    # A restart without new pages repeats nothing.
    assert found(streams.topic_refresh_job(spark, folder)) == found(report) and len(stamps()) == 1

    # Late pages are counted without turning the clock back, under a run stamp of their own.
    deliver(spark, folder, [page(40 + i, 2, -100 - i) for i in range(8)])
    report = found(streams.topic_refresh_job(spark, folder))
    assert report[2] == (NOON, 12, "fitted") and report[1] == (NOON, 12, "fitted") and len(stamps()) == 2

    # A page of any status moves the clock; pages that have become too old drop out.
    deliver(spark, folder, [page(60, 3, 595, "FAIL")])
    later = NOON + dt.timedelta(minutes=595)
    report = found(streams.topic_refresh_job(spark, folder))
    assert report == {1: (later, 5, "skipped"), 2: (later, 4, "skipped"), 3: (later, 0, "skipped"), 4: (later, 0, "skipped")}
    stored = spark.read.parquet(f"{job_dir(spark, 'topic-refresh', folder)}/topics")
    assert {(r.seed_no, r.grp_ts) for r in stored.select("seed_no", "grp_ts").distinct().collect()} == {
        (1, stamps()[0]), (1, stamps()[1]), (2, stamps()[1])}
