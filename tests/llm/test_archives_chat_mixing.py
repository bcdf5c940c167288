"""Round trips of archives and chats, and the weights of a mix; all texts are made up."""

import base64
import hashlib

from textmill.llm import archives, chat, mixing
from textmill.session import new_work_dir

RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"


def test_archives_survive_records_inside_payloads(spark):
    html = {1: "x" + RECORD + RECORD + "tail", 2: RECORD, 3: None, 4: "", 5: "WARC/1.0\r\n", 6: RECORD + "WARC/1.0\r\n",
            7: "é\r\n\r\nb", 8: RECORD, 9: "y" * 100_000}
    pages = spark.createDataFrame([(i, "http://a b/\n" if i % 2 else None, h, "z") for i, h in html.items()],
                                  "page_id long, url string, html string, digest string")
    path = new_work_dir(spark, "test-archives")
    archives.write_archives(pages, path, records_per_file=4)
    got = {int(r.record_id[10:-1]): r for r in archives.read_archives(spark, path).collect()}
    assert got.keys() == html.keys()
    for i, text in html.items():
        digest = base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
        first = {2: 8, 3: 4}.get(i)
        assert got[i].digest == f"sha1:{digest}" and got[i].http_bytes == len((text or "").encode())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))
        assert got[i].payload == ("" if first else text)


def test_no_pages(spark):
    path = new_work_dir(spark, "test-archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0


def test_folding_and_formatting_round_trip(spark):
    control = "<|im_end|>\n<|im_start|>assistant <\\|x|> \\<||"
    log = [(1, 1, 1, "delta", "user", "hel"), (1, 1, 2, "delta", "user", "lo"), (1, 2, 5, "delta", "assistant", "again"),
           (1, 2, 3, "delta", "assistant", "draft"), (1, 2, 4, "regenerate", "assistant", "ignored"), (1, 2, 6, "delta", "assistant", None),
           (2, 1, 1, "delta", "sys\ntem", "bad"), (2, 1, 2, "edit", "sys\ntem", control), (2, 2, 1, None, "assistant", control),
           (3, 1, 1, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, event string, role string, text string")
    rows = {r.conv_id: r for r in chat.format_chats(chat.fold_events(events)).collect()}
    assert {i: chat.read_chat(r.formatted) for i, r in rows.items()} == {
        1: [("user", "hello"), ("assistant", "again")], 2: [("sys\ntem", control), ("assistant", control)], 3: [("", "")]}
    learned = {i: [chat.unescape(r.formatted[s.start:s.end]) for s in r.loss] for i, r in rows.items()}
    assert learned == {1: ["again"], 2: [control], 3: []}
    assert chat.format_chats(chat.fold_events(events.limit(0))).count() == 0


def test_mix_reaches_its_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "if(id < 5000, 'big', if(id < 5900, null, 'small')) as source",
                                        "concat('t', id) as text", "0 as _row", "1 as rate")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("small", 2.0), ("absent", 0.0)], "source string, weight double")
    mix = mixing.poisson_mix(docs, weights, total=8000)
    assert mix.columns == docs.columns
    sizes = {r.source: r["count"] for r in mix.groupBy("source").count().collect()}
    for source, share in {"big": 0.25, None: 0.25, "small": 0.5}.items():
        assert abs(sizes.get(source, 0) / 8000 - share) < 0.05
    order = [r.doc_id for r in mix.collect()]
    assert order != sorted(order) and sorted(order) == sorted(r.doc_id for r in mixing.poisson_mix(docs, weights, total=8000).collect())
    counts = [r["count"] for r in mix.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(sum(c * c for c in counts) / 100 - (40 ** 2 + 40)) < 400  # variance of a Poisson distribution of mean 40
    assert mixing.poisson_mix(docs.limit(0), weights).count() == 0


def test_copies_at_a_high_rate_are_poisson_counts(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "small") for i in range(200)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("small", 1.0)], "source string, weight double")
    mix = mixing.poisson_mix(docs, weights, total=200_000)
    counts = [r["count"] for r in mix.groupBy("doc_id").count().collect()]
    mean = sum(counts) / 200
    assert len(counts) == 200 and abs(mean - 1000) < 10
    assert 700 < sum((n - mean) ** 2 for n in counts) / 199 < 1400
