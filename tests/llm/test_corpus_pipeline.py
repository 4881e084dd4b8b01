"""Every stage of the corpus pipeline on small documents, all made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

RNG = random.Random(11)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(count: int) -> str:
    return " ".join("".join(RNG.choice("abdeiklmnorst") for _ in range(6)) for _ in range(count))


def table(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(k, t, "aa", None, None if t is None else len(t)) for k, t in texts.items()], SCHEMA)


def test_texts_without_letters_have_no_language(spark):
    texts = {k: sentence(60) for k in range(30)} | {30: None, 31: "", 32: "12 ?!"}
    kept = pipeline.known_languages(spark, table(spark, texts), "")
    assert kept.columns == table(spark, texts).columns
    assert {(r.doc_id, r.text, r.lang) for r in kept.collect()} == {(k, texts[k], "aa") for k in range(30)}


def test_the_first_of_near_copies_stays(spark):
    text = sentence(100)
    texts = {1: text, 2: text, 3: f"{text} more", 4: sentence(100), 5: None, 6: None}
    kept = pipeline.one_of_each(spark, table(spark, texts), "").collect()
    assert {r.doc_id: r.text for r in kept} == {k: texts[k] for k in (1, 4, 5, 6)}


def test_repeated_passages_and_emptied_documents_go(spark):
    passage, own = sentence(20), [sentence(10) for _ in range(2)]
    texts = {1: f"{own[0]} # {passage}", 2: f"{passage} ~ {own[1]}", 3: passage, 4: None}
    kept = {r.doc_id: r for r in pipeline.no_repeated_passages(spark, table(spark, texts), "").collect()}
    assert {k: r.text for k, r in kept.items()} == {1: texts[1], 2: f" ~ {own[1]}"}
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_documents_with_benchmark_text_go(spark, scratch):
    item = sentence(30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {1: f"{sentence(20)} {item.upper()}", 2: sentence(50), 3: None, 4: f"{item} {sentence(900)}"}
    kept = pipeline.no_benchmark_text(spark, table(spark, texts), scratch)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4}


def test_the_whole_run_returns_token_ids_of_what_is_kept(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    item, copy = sentence(30), sentence(80)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {k: sentence(60) for k in range(20)} | {20: copy, 21: copy, 22: item, 23: None}
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == {*range(21)}
    assert all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in rows)
