"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

One sparse set of word weights gives a text its position on a line; ordered thresholds cut that line
into severity grades. All thresholds share the weights, so few severe examples suffice. The result
is the expected grade. Words count once per text, so long texts are not more severe for being long,
and weights shrink to zero unless the word tells grades apart.

Null, empty and wordless texts have expected severity 0 and are not toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casoflow.llm.text_bytes import mixed, text_slices

BITS = 18
#: Labelled texts that a model is fitted on, at most about so many; larger label tables are sampled evenly.
FITTED_TEXTS = 12_000
STEM_BYTES = 4

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[65:91] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_POWERS = np.array([pow(0x100000001B3, k, 1 << 64) for k in range(64)], np.uint64)


def word_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts and features of all words: a hash of the lower-case word, and one of its first letters.

    The first letters let forms of a word that no labelled text has count too.
    """
    letter = _LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begun = starts[:-1][np.diff(starts) > 0]
    first[begun] = letter[begun]
    begins = np.flatnonzero(first)
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    in_word = np.arange(len(data)) - begins[np.cumsum(first) - 1]
    codes = np.where(letter, (_LOWER[data] + np.uint64(1)) * _POWERS[in_word & 63], np.uint64(0))
    whole = np.add.reduceat(codes, begins)
    stems = np.add.reduceat(np.where(in_word < STEM_BYTES, codes, np.uint64(0)), begins) + np.uint64(1)
    hashes = np.concatenate([mixed(whole), mixed(stems)])
    texts = np.searchsorted(starts, begins, "right") - 1
    return np.concatenate([texts, texts]), (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _texts_of_words(texts: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same without repeated words of a text."""
    keys = np.unique((texts << BITS) | features)
    return keys >> BITS, keys & ((1 << BITS) - 1)


@dataclass
class SeverityModel:
    """weights of the word features, the thresholds between grades (rising), and how grades map to labels."""

    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and the chance of any grade above 0."""
        above = 1 / (1 + np.exp(np.clip(self.thresholds - positions[:, None], -50, 50)))
        return above.sum(1), above[:, 0] if above.shape[1] else np.zeros(len(positions))


def fit_severity(texts: np.ndarray, features: np.ndarray, grades: np.ndarray, penalty: float = 2e-4, steps: int = 200) -> SeverityModel:
    """Maximum likelihood with a penalty on the weights' absolute values, by accelerated proximal steps.

    texts and features are word_features without repeats; grades are 0, 1, ... for each text. One
    grade alone gives a model without thresholds, for which nothing is toxic.
    """
    count, top = len(grades), int(grades.max(initial=0))
    if not count or not top or not (grades == 0).any():
        return SeverityModel(np.zeros(1 << BITS), np.zeros(0))
    spread = np.bincount(features, minlength=1 << BITS)
    # Features in most texts or in hardly any tell no grades apart.
    told = (spread >= 3) & (spread <= 0.6 * count)
    used = np.flatnonzero(told)
    place = np.zeros(1 << BITS, np.int64)
    place[used] = np.arange(len(used))
    kept = told[features]
    texts, columns = texts[kept], place[features[kept]]
    values = np.log(1 + count / spread[used])  # rare words weigh more, which also evens the steps out
    values /= values.max(initial=1)
    entry = values[columns]

    above = np.clip([(grades > k).mean() for k in range(top)], 1e-6, 1 - 1e-6)
    thresholds = np.log(1 - above) - np.log(above)
    along = np.ones(len(used))
    for _ in range(20):  # the largest eigenvalue of the features' products bounds the step
        along /= np.linalg.norm(along) or 1
        along = np.bincount(columns, entry * np.bincount(texts, entry * along[columns], count)[texts], len(used))
    step = 4 * count / max(np.linalg.norm(along), 1e-9)
    weights = ahead = np.zeros(len(used))
    pace = 1.0
    for _ in range(steps):
        position = np.bincount(texts, entry * ahead[columns], count)
        bounds = np.concatenate([[-50.0], thresholds, [50.0]])
        low, high = (1 / (1 + np.exp(np.clip(position - bounds[grades + k], -60, 60))) for k in (0, 1))
        rise = low + high - 1  # of each text's log-likelihood with its position
        moved = ahead + step / count * np.bincount(columns, entry * rise[texts], len(used))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = moved + (pace - 1) / faster * (moved - weights), moved, faster
        chance = np.maximum(high - low, 1e-9)
        pull = np.bincount(grades + 1, high * (1 - high) / chance, top + 2) - np.bincount(grades, low * (1 - low) / chance, top + 2)
        thresholds = np.maximum.accumulate(thresholds + 2 * pull[1:-1] / count)
    full = np.zeros(1 << BITS)
    full[used] = weights * values
    return SeverityModel(full, thresholds)


def labelled_features(labelled: DataFrame, text: str, label: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts (numbered), features and labels of a bounded number of labelled texts."""

    def features(batches):
        for batch, data, starts in text_slices(batches, text):
            texts, words = _texts_of_words(*word_features(data, starts))
            bounds = np.searchsorted(texts, np.arange(batch.num_rows + 1))
            packed = [words[a:b].astype("<i4").tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(label), pa.array(packed, pa.binary())], ["label", "words"])

    rows = labelled.select(F.col(label).cast("int").alias(label), text)
    found = rows.mapInArrow(features, "label int, words binary").toArrow()
    words = [np.frombuffer(w, "<i4") for w in found["words"].to_pylist()]
    texts = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = np.concatenate(words).astype(np.int64) if words else np.zeros(0, np.int64)
    return texts, flat, np.array(found["label"].to_pylist(), np.int64)


def fit_from_flags(labelled: DataFrame, text: str = "text", flag: str = "toxic") -> SeverityModel:
    """Fit on texts that are only flagged 0 or 1.

    A first fit tells flagged texts from others. The half of the flagged texts that lies further out
    then becomes grade 2, the other half grade 1, and the model is fitted on all three grades.
    """
    texts, features, grades = labelled_features(labelled, text, flag)
    model = fit_severity(texts, features, grades)
    if len(model.thresholds):
        position = np.bincount(texts, model.weights[features], len(grades))
        flagged = grades > 0
        grades = flagged.astype(np.int64) + (flagged & (position > np.median(position[flagged])))
        model = fit_severity(texts, features, grades)
    return model


def score_severity(df: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """df without its text, with `severity` (expected grade) and `toxic` (any grade above 0 is likelier than not)."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    added = {"severity": T.DoubleType(), "toxic": T.BooleanType()}
    kept = [f for f in df.schema if f.name != text and f.name not in added]
    names = [f.name for f in kept]

    def score(batches):
        weights = shared.value.weights
        for batch, data, starts in text_slices(batches, text):
            texts, features = word_features(data, starts)
            counted = weights[features] != 0
            worded = np.bincount(texts, minlength=batch.num_rows) > 0
            texts, features = _texts_of_words(texts[counted], features[counted])
            severity, chance = shared.value.expected(np.bincount(texts, weights[features], batch.num_rows))
            columns = [pa.array(severity * worded), pa.array((chance >= 0.5) & worded)]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *columns], [*names, *added])

    rows = df.select(*[F.col(f"`{n}`") for n in names], F.col(f"`{text}`"))
    return rows.mapInArrow(score, T.StructType([*kept, *[T.StructField(n, t) for n, t in added.items()]]))


def document_severity(spark, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, FITTED_TEXTS / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    model = fit_from_flags(documents.join(F.broadcast(drawn), "doc_id").select("text", "toxic"))
    return score_severity(documents, model)
