"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage gets the documents that the one before it kept and returns those to go on with. `run`
writes every stage's result as Parquet under the session's checkpoint folder and reads it again, so
a stage is never computed twice and a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casoflow.llm.decontaminate import mark_contamination
from casoflow.llm.language_id import UNDETERMINED, fit_language_filters, identify_languages
from casoflow.llm.near_duplicates import link_near_duplicates
from casoflow.llm.repeated_text import remove_repeated_text
from casoflow.llm.word_bpe import VOCABULARY, encode_texts
from casoflow.workspace import new_location


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language, which replaces the one they came with; texts without any letter go."""
    named = identify_languages(docs, fit_language_filters(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return named.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-equal ones."""
    first = link_near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; documents of which nothing is left go."""
    left = remove_repeated_text(docs, whole_characters=True).where("octet_length(kept) > 0")
    texts = left.select("doc_id", F.col("kept").cast("string").alias("text"))
    cut = docs.drop("text", "n_chars").join(texts, "doc_id")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    marked = mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where("not contaminated").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", one_of_each),
    ("suffix-array dedup", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_text),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = new_location(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
