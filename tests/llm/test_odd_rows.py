"""Every text operator on empty tables and on rows with nulls, blanks, repeats and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orrery.llm import (byte_bpe, code_search, language_id, outliers, packing, pitman_yor, ranking, simhash, toxicity,
                        wavelet)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, id long, part int"
LABELS = "doc_id long, quality int, toxic int"


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_files(docs, labels, folder):
    path = f"{folder}/shards"
    wavelet.write_token_files(docs, tokenizer_file("word_bpe_49k.json").decode(), path)
    return wavelet.read_token_files(docs.sparkSession, path)


OPERATORS = {
    "quality rules": lambda d, lab, tmp: outliers.judge_quality(d),
    "ranking": lambda d, lab, tmp: ranking.rank_quality(d, lab),
    "toxicity": lambda d, lab, tmp: toxicity.find_toxic_passages(d, lab),
    "token files": token_files,
    "languages": lambda d, lab, tmp: language_id.identify_languages(d, d),
    "near copies": lambda d, lab, tmp: simhash.find_near_copies(d),
    "perplexity": lambda d, lab, tmp: pitman_yor.score_texts(d, F.lit(True)),
    "byte tokens": lambda d, lab, tmp: byte_bpe.encode_round_trip(d, tokenizer_file("byte_bpe_50k.tiktoken")),
    "packing": lambda d, lab, tmp: packing.pack_sequences(d, packing.word_count(F.col("text")), F.col("lang")),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: null and blank texts, null attributes, a repeated row, one very long text."""
    texts = [None, "", " \n\t ", "one", "two words", "¿…? 42", "the same text here", "the same text here",
             "very long " * 20_000, "mixed\x0bspace\x0cand\rreturns é ß 漢字"]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "web", None, 0.5, "x", 7, 3)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(spark, name, tmp_path):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert OPERATORS[name](docs, labels, tmp_path).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_every_odd_row_gets_a_result(spark, odd_docs, name, tmp_path):
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (0, None, None), (1, 1, 1)], LABELS)
    rows = OPERATORS[name](odd_docs, labels, tmp_path).select("doc_id").collect()
    assert {r["doc_id"] for r in rows} == set(range(10))
    if name != "packing":  # a long document there has a row per piece
        assert len(rows) == 11


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_without_an_id_get_a_result(spark, name, tmp_path):
    rows = [(i, t, "en", "web", 1, 0.5, "x", 7, 3) for i, t in ((1, "some text"), (None, "some text"), (None, "other words"),
                                                                 (None, None), (2, "last one"))]
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1)], LABELS)
    found = OPERATORS[name](spark.createDataFrame(rows, SCHEMA), labels, tmp_path).select("doc_id").collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "2", "None", "None", "None"]


def test_near_copies_link_through_rows_without_an_id(spark):
    rows = [(5, "a b c"), (None, "a b c"), (None, "alone here now"), (9, "a b c")]
    found = simhash.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in found if r["component_id"]) == [("5", 5), ("9", 5), ("None", 5)]


def test_one_copy_of_a_repeated_row_stays_with_or_without_an_id(spark):
    rows = [(1, "one text of a few words"), (1, "one text of a few words"), (None, "quite another text it is"),
            (None, "quite another text it is")]
    kept = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["1", "None"]


def test_pipeline_stages_keep_columns_on_odd_and_empty_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()


def test_vectors_that_cannot_take_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [3.0, 4.0]),
            (6, [1.0]), (7, [1.0, 0.0]), (8, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = code_search.nearest_vectors(table, F.col("vec_id") < 5).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 7), (0, 2, 5)]
    assert [r["score"] for r in found] == [0.0, pytest.approx(20 ** 0.5)]
    assert code_search.nearest_vectors(table.where("false"), F.lit(True)).count() == 0
