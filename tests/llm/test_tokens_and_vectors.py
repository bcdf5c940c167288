import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textmill.llm import bpe, infilling, whitening
from textmill.llm.queries import encoded_documents, infilling_examples, whitened_embeddings

# All texts here are made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n", "one", " one  two\t\n three ", "한국어 텍스트　전각", "a\x00b \x85\xa0 c", "x" * 100_000,
             "word " * 50_000, "it's 'sure <|endoftext|> twice  <|endoftext|>\"'ll", "holds <P> a marker", "same", "same",
             "🙂🙂 é é"]


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def odd_docs(spark):
    rows = [(i if i != 4 else None, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, n string")


def test_tokens_equal_those_of_the_library(definition):
    library = Tokenizer.from_str(definition)
    encoder = bpe.Encoder(bpe.Vocabulary(definition))
    draw = random.Random(5)
    pieces = [*" \n\t'\"abstdlm.rev19-()한국어ßé字　\xa0\x1c\x85", "'s", "'ll", "  ", "<|endoftext|>", "<|endof", "text|>", "the"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(5000)]
    texts += ["a" * 300, "abcdef" * 500, "-" * 1000, " " * 1000, *(t or "" for t in ODD_TEXTS)]
    found = encoder(pa.array(texts, pa.string())).to_pylist()
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_encoded_texts_decode_to_themselves(spark, definition):
    docs = odd_docs(spark).withColumn("ids", bpe.encode(spark, "text", definition))
    for row in docs.withColumn("back", bpe.decode("ids", definition)).collect():
        assert row["back"] == (row["text"] or "")
    library = Tokenizer.from_str(definition)
    lists = [[0, 255, 162], [], [50256, 400], list(range(120, 260))]
    frame = spark.createDataFrame([(x,) for x in [*lists, None]], "ids array<int>")
    got = [r[0] for r in frame.select(bpe.decode("ids", definition)).collect()]
    assert got == [*(library.decode(x, skip_special_tokens=False) for x in lists), ""]


def test_encoded_documents_of_an_empty_table(spark, definition, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert encoded_documents(spark, str(tmp_path)).count() == 0
    assert infilling_examples(spark, str(tmp_path)).count() == 0


def expected_example(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or doc_id is None or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_python_and_can_be_undone(spark):
    many = [(100 + i, f"  unit {i} and\nmore\t words {'<' * (i % 3)} ", "x") for i in range(200)]
    docs = odd_docs(spark).union(spark.createDataFrame(many, "doc_id long, text string, n string"))
    made = docs.withColumn("example", infilling.infilling_example("doc_id", "text"))
    rows = made.withColumn("back", infilling.original_text(F.col("example.form"), F.col("example.output"))).collect()
    assert {r["example"]["form"] for r in rows} == {"plain", "spm", "psm"}
    for row in rows:
        assert tuple(row["example"]) == expected_example(row["doc_id"], row["text"])
        assert row["back"] == (row["text"] or "")


def test_spectrum_equals_the_whole_decomposition():
    draw = np.random.default_rng(3)
    turn, _ = np.linalg.qr(draw.standard_normal((40, 40)))
    close = turn @ np.diag([5.0] * 10 + [5 - 1e-9, 5 - 1e-13] + [1e-3] * 28) @ turn.T
    for matrix in (np.cov(draw.standard_normal((500, 40)).T), np.eye(9), np.ones((7, 7)), np.diag([3.0, 3, 2, 2, 1, 0, 0]),
                   (close + close.T) / 2, np.array([[4.0]]), np.zeros((3, 3))):
        values, vectors = whitening.Spectrum(matrix).leading(32)
        expected = np.linalg.eigvalsh(matrix)[::-1][:32]
        assert np.allclose(values, expected[expected > 1e-12], rtol=1e-12)
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-12


def test_whitened_vectors_are_uncorrelated(spark, tmp_path):
    draw = np.random.default_rng(1)
    vectors = (draw.standard_normal((400, 5)) @ draw.standard_normal((5, 5)) + 100).tolist()
    vectors[3] = vectors[4]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 400 * 5 and (found["n"] == 400).all() and found["identity_error"].iloc[0] < 1e-9
    white = found["whitened"].to_numpy().reshape(400, 5)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-9)
    steps = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    assert (found["deviation"].to_numpy()[::5] == ((400 * steps - steps.sum(0)) ** 2).sum(1)).all()
    shares = np.linalg.eigvalsh(np.cov(steps.T.astype(float), bias=True))[::-1]
    assert np.allclose(found["explained"].iloc[:5], shares / shares.sum(), rtol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]], [[1.0], [1.0, 2.0], [3.0]]])
def test_whitening_of_few_vectors(spark, tmp_path, vectors):
    rows = [(i, v) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == (6 if len(vectors) == 3 and len(vectors[0]) == 1 else 0)
