"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_the_mix_keeps_rows_without_an_id_and_repeated_ones(spark):
    rows = [(None, "no id", "a"), (None, "no id", None), (1, "one", "a"), (1, "one", "a"), (1, "other", "b"), (2, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == [*docs.columns, "slot", "place"]
    assert Counter(tuple(row)[:3] for row in mixed.collect()) == Counter(rows)


def test_the_order_of_the_mix_outlives_writing(spark, scratch):
    rows = [(n, "some words " * (200 + 37 * n % 500), f"s{n % 3}") for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    mixed = corpus_pipeline.mixed(spark, docs, "")
    expected = [row.doc_id for row in mixed.orderBy("slot", "place").collect()]
    mixed.repartition(5).write.parquet(f"{scratch}/mixed")
    tokens = corpus_pipeline.encoded(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    assert [row.doc_id for row in tokens.orderBy("slot", "place").collect()] == expected
    assert expected != sorted(expected)


def test_texts_in_a_language_that_was_not_learned_go(spark, scratch):
    words = {"aa": "anna ala maja lana ", "bb": "böß zürn köln grün "}
    rows = [(n, words[lang] * (8 + n % 9), lang) for n, lang in enumerate(["aa", "bb"] * 200)]
    spark.createDataFrame([(n, 1) for n, *_ in rows], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    strange = [(1000, "漢字仮名交文 " * 20, None), (1001, "12 34 !? x 56 -- 78 " * 9, None), (1002, "123", None)]
    docs = spark.createDataFrame(rows + strange, "doc_id long, text string, lang string")
    kept = {row.doc_id for row in corpus_pipeline.known_languages(spark, docs, scratch).collect()}
    assert len(kept & set(range(400))) >= 396
    assert not kept & {1000, 1001, 1002}
