"""Language identification on small texts built here and on documents held out of training."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from keyedflow.llm import corpus, language
from tests.conftest import data_dir

# Made up for the test: two languages that share one word and the letter a.
TRAINING = [(1, "bana bana nabo", "xx"), (2, "gula GULA a", "yy"), (3, "bana a", "xx"), (4, None, "xx"), (5, "gula", None)]


def model(spark, rows=TRAINING):
    return language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_known_words_count_with_their_frequency(spark):
    learned = model(spark)
    assert learned.languages == ["xx", "yy"]
    # xx has 5 words, three of them "bana"; yy has 3.
    expected = [math.log(3 / 6), math.log(language.UNSEEN / 4)]
    assert all(abs(a - b) < 1e-5 for a, b in zip(learned.word_scores("bana"), expected))
    name, score = learned.language_of("Bana!")
    assert name == "xx" and abs(score - 1 / (1 + math.exp(expected[1] - expected[0]))) < 1e-5


def test_unseen_words_back_off_to_the_longest_known_ngrams(spark):
    learned = model(spark)
    assert "gulab" not in learned.lines[0]
    known = [gram for gram in language.grams("gulab", 5) if gram in learned.lines[5]]
    assert known == ["^gula"]  # one of three; the others do not weigh in
    line = learned.lines[5]["^gula"]
    assert (learned.word_scores("gulab") == learned.tables[5][line]).all()
    assert learned.language_of("gulab")[0] == "yy"
    assert not learned.word_scores("щ").any()  # not even its letter is known


def test_texts_of_every_kind_get_a_result(spark):
    texts = ["bana", None, "", "12 + 3 = ½ Ⅷ", "щщ", "gula " * 300_000, "bana"]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang_pred string, score double")
    got = [tuple(r["found"]) for r in docs.select("doc_id", language.identify(docs, model(spark)).alias("found"))
           .orderBy("doc_id").collect()]
    assert [lang for lang, _ in got] == ["xx", "und", "und", "und", "xx", "yy", "xx"]
    assert got[1][1] == 0 and all(0 <= score <= 1 for _, score in got) and got[0] == got[6]
    nothing = model(spark, [(1, "bana", None)])
    assert nothing.language_of("bana") == ("und", 0.0)


def test_documents_held_out_of_training(spark):
    folder = data_dir("sf0.01")
    got = language.document_languages(spark, folder)
    docs = corpus.table(spark, folder, "documents").select("doc_id", "lang")
    right = got.filter("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert got.count() == docs.count() and right.first()[0] > 0.95


def test_documents_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    assert language.document_languages(spark, scratch).count() == 0
