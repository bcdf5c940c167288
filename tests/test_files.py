from pyspark.ml.feature import Word2Vec

from textmill.sources import files
from textmill.sources.export import write_delimited


def test_text_corpus_one_document_per_file(spark, tmp_path):
    # Made-up message files.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1").write_text("From: x\n\nbody one\n")
    (tmp_path / "a" / "2").write_text("From: y\n\nbody two\nmore\n")
    docs = files.read_text_corpus(spark, str(tmp_path / "a" / "*")).collect()
    assert len(docs) == 2 and len({d.doc_id for d in docs}) == 2
    again = {d.path: d.doc_id for d in files.read_text_corpus(spark, str(tmp_path / "a" / "*")).collect()}
    assert {d.path: d.doc_id for d in docs} == again
    assert {d.text for d in docs} == {"From: x\n\nbody one\n", "From: y\n\nbody two\nmore\n"}


def test_line_corpus_and_libsvm(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a b\n a  b \n\n")
    rows = [list(r.tokens) for r in files.read_line_corpus(spark, str(tmp_path / "lines.txt")).collect()]
    assert rows == [["a", "b"], ["", "a", "", "b", ""], [""]]
    (tmp_path / "c.libsvm").write_text("0 1:2 3:1\n1 2:4\n")
    lib = files.read_libsvm(spark, str(tmp_path / "c.libsvm"), 3).orderBy("label").collect()
    assert [list(r.features.toArray()) for r in lib] == [[2.0, 0.0, 1.0], [0.0, 4.0, 0.0]]


def test_word_vector_round_trips(spark, tmp_path):
    docs = spark.createDataFrame([(["x", "y", "z"] * 5,)] * 4, "terms array<string>")
    model = Word2Vec(vectorSize=4, minCount=1, seed=1, inputCol="terms").fit(docs)
    model.save(str(tmp_path / "model"))
    loaded = {r.word: list(r.vector) for r in files.load_word2vec_model(str(tmp_path / "model")).collect()}
    assert set(loaded) == {"x", "y", "z"}
    vecs = spark.createDataFrame([(w, v) for w, v in loaded.items()], "word string, vector array<double>")
    files.save_word_vectors(vecs, str(tmp_path / "vecs"))
    back = {r.word: list(r.vector) for r in files.load_word_vectors(spark, str(tmp_path / "vecs")).collect()}
    assert back == loaded


def test_delimited_export_multi_char_separator(spark, tmp_path):
    df = spark.createDataFrame([("a", "b c")], "x string, y string")
    write_delimited(df, str(tmp_path / "out"), "<|>")
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert text.strip() == "a<|>b c"
