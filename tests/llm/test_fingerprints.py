"""Fingerprints and their groups against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from casoflow.llm import simhash
from casoflow.llm.components import connected_components


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_ones(monkeypatch):
    draw = random.Random(3)
    texts = [None, "", " \n", "One", "ONE two", "É é x y z", "a\x0bb\x1fc d"]
    texts += [" ".join(draw.choices(["A", "b", "ñ", "dd", "e\t"], k=draw.randrange(1, 60))) for _ in range(50)]
    want = [_plain_fingerprint(t) for t in texts]
    assert simhash.fingerprints([t and t.encode() for t in texts]).tolist() == want
    monkeypatch.setattr(simhash, "_BLOCK", 16)  # so that long texts are counted in several blocks
    assert simhash.fingerprints([t and t.encode() for t in texts]).tolist() == want


def test_groups_equal_a_full_comparison(spark):
    draw = random.Random(5)
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 12)):
            values.add(value)
            value ^= sum(1 << bit for bit in draw.sample(range(64), draw.randrange(1, 5)))
    values = sorted(values)
    group = {v: v for v in values}
    for _ in values:
        for v in values:
            for w in values:
                if (v ^ w).bit_count() <= 2:
                    group[v] = group[w] = min(group[v], group[w])
        if all(group[v] == group[w] for v in values for w in values if (v ^ w).bit_count() <= 2):
            break
    prints = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long").repartition(4)
    found = {r["id"]: r["component"] for r in connected_components(simhash.fingerprint_links(prints).checkpoint()).collect()}
    parts, want = {}, {}
    for v in values:
        signed = int(np.uint64(v).astype(np.int64))
        parts.setdefault(found.get(signed, signed), set()).add(v)
        want.setdefault(group[v], set()).add(v)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, want.values()))


def test_copies_and_texts_without_words_are_grouped(spark, documents):
    texts = ["one two three four five six"] * 30 + [None, "", " "] + [f"other {k} text {k * k} here" for k in range(20)]
    rows = simhash.group_by_fingerprint(documents(texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    assert {r["component_id"] for r in rows[:30]} == {0}
    assert {(r["fingerprint"], r["component_id"]) for r in rows[30:33]} == {(0, 30)}
    assert simhash.group_by_fingerprint(documents(["x"]).where(F.lit(False))).collect() == []
