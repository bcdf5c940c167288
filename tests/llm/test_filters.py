"""Toxicity, decontamination, licences and languages on small made-up tables."""

import random

from pyspark.sql import functions as F

from textmill.llm import decontaminate, language_id, licenses, toxicity


def sentence(rng, n=12):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n)) + "."


def test_grammar_tells_what_is_said_about_an_insult():
    classes = toxicity._Classes({"grobnik": 1.0, "vlad*": 2.0})
    said = lambda text: {k for k, v in zip(toxicity.KINDS, toxicity.clause_features(text, classes)) if v}
    assert said("what a grobnik") == {"insult"}
    assert said("You are a grobnik!") == {"aimed insult"}
    assert said("you are not a grobnik") == {"negated aimed insult"}
    assert said("it said vladnost") == {"reported insult"}
    assert said("you. A grobnik") == {"insult"}
    assert said("I will hurt them") == {"threat"}
    assert said(None) == said("") == said("...") == set()


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(5)  # grobnik and its forms are an invented insult
    rows = [(i, (sentence(rng) + " grobnik" + rng.choice(["", "a", "ost"]) + " " if i % 4 == 0 else "") + sentence(rng),
             int(i % 4 == 0), "score") for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, 0, ""), (901, "", 0, "")], "doc_id long, text string, toxic int, score string")
    labels = docs.where("doc_id % 5 > 0").select("doc_id", "toxic")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, y, _ in rows if not y} | {900, 901}
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_alignment_matches_the_textbook_recurrence():
    import numpy as np
    rng = np.random.default_rng(2)
    for _ in range(30):
        text, item = rng.integers(0, 4, 25).astype(np.uint64), rng.integers(0, 4, 9).astype(np.uint64)
        table = np.zeros((10, 26), int)
        for i in range(1, 10):
            for j in range(1, 26):
                step = decontaminate.MATCH if item[i - 1] == text[j - 1] else decontaminate.MISMATCH
                table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert decontaminate.align(text, item)[0] == table.max()


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = [sentence(rng, 30) for _ in range(5)]
    edited = items[1].split()
    edited[5:6], edited[12], edited[20:22] = ["new", "words"], "other", []
    texts = [sentence(rng, 300) + " " + items[0].upper() + " " + sentence(rng), " ".join(edited), sentence(rng, 500),
             None, "", items[0] + " " + items[2]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, matches int")
    bench = spark.createDataFrame([*enumerate(items), (7, None), (None, "a b c d"), (8, "a b")], "item_id long, text string")
    for block in (32_000_000, 400):
        found = decontaminate.benchmark_matches(docs, bench, block_bytes=block)
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (5, 0), (5, 2)]
        kept = decontaminate.drop_contaminated(docs, bench, block_bytes=block)
        assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert decontaminate.drop_contaminated(docs, bench).columns == docs.columns
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 6


def test_a_copy_with_every_fifth_word_replaced_is_found(spark):
    rng = random.Random(9)
    items = [sentence(rng, n) for n in (15, 30, 60)]
    edited = [" ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item.split())) for item in items]
    docs = spark.createDataFrame([(i, sentence(rng, 50) + " " + t) for i, t in enumerate(edited + items)], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i % 3) for i in range(6)]


def test_matches_equal_aligning_every_item_with_every_text(spark):
    rng = random.Random(12)
    items = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(8, 20))) for _ in range(12)]
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=30)) + " " + " ".join(
        w if rng.random() < 0.85 else "zz" for w in rng.choice(items).split()) for _ in range(40)]
    expected = set()
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            a, b = decontaminate.words_of(text), decontaminate.words_of(item)
            shared = set(zip(a.tolist(), a[1:].tolist(), a[2:].tolist())) & set(zip(b.tolist(), b[1:].tolist(), b[2:].tolist()))
            if shared and decontaminate.align(a, b)[0] / (2 * len(b)) >= 0.6:
                expected.add((i, j))
    found = decontaminate.benchmark_matches(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                                            spark.createDataFrame([*enumerate(items)], "item_id long, text string"), 0.6)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) > 20


def test_all_texts_of_an_item_id_are_searched_for(spark):
    rng = random.Random(10)
    items = [sentence(rng, 20) for _ in range(3)]
    docs = spark.createDataFrame([*enumerate([*items, items[0] + " " + items[1]])], "doc_id long, text string")
    bench = spark.createDataFrame([(1, items[0]), (1, items[1]), (1, items[1]), (2, items[2])], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs, bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 1), (2, 2), (3, 1)]


def test_licences_come_from_notices_and_directories(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.txt", "plain"), (3, "a/b/d/COPYING", "Licensed under CC BY-NC 4.0."),
             (4, "a/b/d/e/f.txt", None), (5, "a/b/d/g.txt", "Text. Licensed under the Apache License, Version 2.0."),
             (6, "z/h.txt", "The licence of poets."), (7, None, ""), (8, "top.txt", "")]
    rows = licenses.file_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: (r.licence, r.origin, r.directory) for r in rows} == {
        1: ("MIT", "notice", None), 2: ("MIT", "directory", "a"), 3: ("CC-BY-NC-4.0", "notice", None),
        4: ("CC-BY-NC-4.0", "directory", "a/b/d"), 5: ("Apache-2.0", "notice", None), 6: (None, None, None),
        7: (None, None, None), 8: (None, None, None)}
    assert licenses.file_licences(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def test_licence_texts_and_headers_are_told_apart(spark):
    texts = licenses.licence_texts()
    files = [(name, f"{name}/LICENSE", "Copyright (c) 2020 Some Author\n\n" + found[0]) for name, found in texts.items()]
    comment = lambda text: "".join(f"# {line}\n" for line in text.replace(". ", ".\n").split("\n")) + "import this\n"
    files += [(name, f"src/{name}.py", comment(text)) for name, text in licenses.HEADERS.items()]
    files += [("BSD-2-Clause", "src/two.py", comment(texts["BSD-2-Clause"][0])),
              ("GPL-2.0", "src/a.txt", "GNU General Public License, version 2"),
              ("GPL-3.0", "src/b.txt", "GNU General Public License, version 3")]
    rows = licenses.file_licences(spark.createDataFrame(files, "doc_id string, path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {path: name for name, path, _ in files}


def test_licences_are_known_by_their_names(spark):
    files = [(name, f"src/{name}.c", f"// SPDX-License-Identifier: {name}\nint x;") for name in licenses.NOTICES]
    files += [("GPL-2.0", "src/later.c", "# SPDX-License-Identifier: GPL-2.0-or-later"),
              ("Apache-2.0", "a.md", "A tool. Released under Apache 2.0."), ("GPL-3.0", "b.md", "Released under GPLv3"),
              (None, "c.md", "Er kam mit dem Zug."), (None, "d.md", "SPDX-License-Identifier: LicenseRef-Own")]
    rows = licenses.file_licences(spark.createDataFrame(files, "doc_id string, path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {path: name for name, path, _ in files}


def test_a_very_long_licence_file(spark):
    rng = random.Random(8)
    long_text = licenses.licence_texts()["MIT"][0] + " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(50_000))
    files = [(1, "LICENSE", long_text), (2, "a.txt", None), (2, "a.txt", None), (None, None, "Released under the MIT License")]
    rows = licenses.file_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert len(rows) == len(files) and {r.licence for r in rows if r.doc_id is None} == {"MIT"}


def test_languages_fuse_text_and_context(spark):
    rng = random.Random(4)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    known = spark.createDataFrame([(lang, say(letters)) for lang, letters in (("aa", "abcde"), ("bb", "vwxyz")) for _ in range(20)],
                                  "lang string, text string")
    pages = [(i, f"http://h{i % 3}.site.{'aa' if i % 2 else 'bb'}/", f"<html lang='{'aa' if i % 2 else 'bb'}'><p>{say('abcde' if i % 2 else 'vwxyz')}</p>")
             for i in range(40)]
    pages += [(100, "http://h1.site.aa/x", ""), (101, None, None), (102, "http://h0.site.bb", "<html lang=aa>" + say("vwxyz"))]
    got = {r.page_id: r for r in language_id.page_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), known).collect()}
    assert len(got) == len(pages)
    assert all(got[i].lang == ("aa" if i % 2 else "bb") for i in range(40))
    assert got[100].lang == "aa" and got[100].text_lang is None and got[102].lang == "bb"
    none = language_id.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), known.limit(0))
    assert none.where(F.col("lang").isNull()).count() == len(pages)
