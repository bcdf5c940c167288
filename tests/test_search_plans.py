"""Searches touch only what they need: the key range of a lookup, the words of a group."""

import numpy as np

from textmill.operators import corpus
from textmill.sources.tables import read_table


def test_key_range_of_a_lookup_reaches_the_scan(spark, sf_small, capsys):
    pages = read_table(spark, sf_small, "crawl_pages")
    some = [r[0] for r in pages.select("crawl_no").orderBy("crawl_no").limit(3).collect()]
    keys = spark.createDataFrame([(some[0],), (some[2],), (some[2],)], "crawl_no long")
    found = corpus.document_by_id(pages, keys)
    assert sorted(r["crawl_no"] for r in found.collect()) == [some[0], some[2]]
    capsys.readouterr()
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert f"GreaterThanOrEqual(crawl_no,{some[0]})" in plan
    assert f"LessThanOrEqual(crawl_no,{some[2]})" in plan
    assert corpus.document_by_id(pages, keys.where("false")).count() == 0
