"""Language identification with n-gram filters that hold one bit per language.

Training gathers the byte n-grams that are common in each language and stores them in one Bloom
filter whose slots are bit masks: bit l of a slot belongs to language l. Looking an n-gram up (the
AND of its slots) returns every language that has it at once. A text's score for a language is how
many of its n-grams carry that bit, less those expected to carry it by chance, and the largest
score decides.

Texts that are null or have no letter get `und` with score 0. Texts whose n-grams no language has
get the language with most training texts, with score 0. Ties go to the alphabetically first
language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casoflow.llm.text_bytes import mixed, text_slices

UNDETERMINED = "und"
GRAM = 5
HASHES = 2
#: Bytes looked up at once: every n-gram takes some 60 bytes meanwhile, in each Python process of an executor.
SLICE_BYTES = 1 << 20


@dataclass
class LanguageFilters:
    """slots: a row of 64-bit masks for each 64 languages; chance: how often a foreign n-gram has each bit."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray
    usual: int


def _codes(data: np.ndarray) -> np.ndarray:
    """The n-gram from each position on as one number: lower case, everything but letters a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    folded = table[data]
    # Capital accented Latin letters (C3 80 to C3 9E) lie 32 below their small forms.
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    folded[capital] += 32
    count = max(len(data) - GRAM + 1, 0)
    codes = np.zeros(count, np.uint64)
    for k in range(GRAM):
        codes = (codes << np.uint64(8)) | folded[k : k + count]
    return codes


def _inside(starts: np.ndarray, count: int) -> np.ndarray:
    """Which positions start an n-gram that ends in the same text."""
    inside = np.ones(count, bool)
    for back in range(1, GRAM):
        ends = starts[1:] - back
        inside[ends[(ends >= 0) & (ends < count)]] = False
    return inside


def _padded(text):
    return F.concat(F.lit(" "), text, F.lit(" "))


def _slot(codes: np.ndarray, which: int, size: int) -> np.ndarray:
    return (mixed(codes + np.uint64(which * 0x51ED27)) & np.uint64(size - 1)).astype(np.int64)


def fit_language_filters(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 1500,
    least_share: float = 2e-5,
) -> LanguageFilters:
    """Learn from about `texts_per_language` evenly drawn texts of each language (all, if fewer).

    An n-gram counts as one of the language's if it makes up `least_share` of its n-grams. Rows
    without text or language are passed over; no row at all gives filters that know no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((1, 2), np.uint64), np.zeros(0), 0)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, texts_per_language / sizes[name]))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count_grams(batches):
        for batch, data, starts in text_slices(batches, "text"):
            codes = _codes(data)
            inside = _inside(starts, len(codes))
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            of_text = np.repeat(np.arange(len(names)), np.diff(starts))[: len(codes)]
            for name in set(names):
                grams, n = np.unique(codes[inside & (names == name)[of_text]], return_counts=True)
                columns = [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    grams = (
        drawn.select("lang", _padded(F.col("text")).alias("text"))
        .repartition(8)
        .mapInArrow(count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(F.broadcast(totals), "lang").where(F.col("n") >= F.greatest(F.lit(2), F.col("total") * least_share))
    found = common.select("lang", "gram").toArrow()
    of_language = np.searchsorted(np.array(languages, dtype=object), np.array(found["lang"].to_pylist(), dtype=object))
    codes = found["gram"].to_numpy().astype(np.uint64)
    size = 1 << max(10, int(np.ceil(np.log2(max(len(codes), 1) * 16))))
    slots = np.zeros((-(-len(languages) // 64), size), np.uint64)
    for which in range(HASHES):
        at = _slot(codes, which, size)
        np.bitwise_or.at(slots, (of_language // 64, at), np.uint64(1) << (of_language % 64).astype(np.uint64))
    filled = [np.mean((slots[k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(languages))]
    usual = max(range(len(languages)), key=lambda k: sizes[languages[k]])
    return LanguageFilters(languages, slots, np.array(filled) ** HASHES, usual)


def identify_languages(df: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """df with `lang_pred`, `score` (the language's part of all languages' scores, 0 to 1) and
    `known` (the part of the text's n-grams that the language has)."""
    shared = df.sparkSession.sparkContext.broadcast(filters)
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("known", T.DoubleType())]
    kept = [f for f in df.schema if f.name not in {a.name for a in added}]
    names = [f.name for f in kept]
    unused = "_" * (1 + max(map(len, names), default=0))  # longer than any name there is
    padded, lettered = f"{unused}text", f"{unused}letter"
    rows = df.select(
        *[F.col(f"`{n}`") for n in names],
        F.coalesce(_padded(F.col(f"`{text}`")), F.lit("")).alias(padded),
        F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)).alias(lettered),
    )

    def predict(batches):
        model = shared.value
        known_to = len(model.languages)
        for batch, data, starts in text_slices(batches, padded, SLICE_BYTES):
            codes = _codes(data)
            inside = _inside(starts, len(codes))
            masks = [m[_slot(codes, 0, len(m))] for m in model.slots]
            for which in range(1, HASHES):
                masks = [a & m[_slot(codes, which, len(m))] for a, m in zip(masks, model.slots)]
            bounds = np.minimum(starts, len(codes))

            def per_text(flags):
                sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
                return np.diff(sums[bounds])

            total = np.maximum(per_text(inside), 1)
            scores = np.zeros((batch.num_rows, max(known_to, 1)))
            for k in range(known_to):
                hits = per_text(inside & ((masks[k // 64] >> np.uint64(k % 64)) & np.uint64(1)).astype(bool))
                scores[:, k] = np.maximum(hits - total * model.chance[k], 0) / (1 - model.chance[k] + 1e-12)
            best = scores.argmax(1)
            top, everything = scores.max(1), scores.sum(1)
            best[top == 0] = model.usual
            sure = np.divide(top, everything, out=np.zeros_like(top), where=everything > 0)
            lettered_text = batch.column(lettered).to_numpy(zero_copy_only=False) & bool(known_to)
            named = np.array([*model.languages, UNDETERMINED], dtype=object)[np.where(lettered_text, best, known_to)]
            columns = [batch.column(n) for n in names]
            columns += [pa.array(named, pa.string()), pa.array(sure * lettered_text), pa.array(np.minimum(top / total, 1) * lettered_text)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score", "known"])

    return rows.mapInArrow(predict, T.StructType([*kept, *added]))


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones.

    `held_out` marks the quarter that training never sees, so that accuracy can be measured on it.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    filters = fit_language_filters(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")
