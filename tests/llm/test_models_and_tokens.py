"""Language, severity, page text, vector search, encoding and token files, on small rows made up for the test."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pytest

from casoflow.llm import word_bpe
from casoflow.llm.language_id import fit_language_filters, identify_languages
from casoflow.llm.main_text import extract_main_text, main_text
from casoflow.llm.token_files import document_lengths
from casoflow.llm.toxicity import fit_from_flags, score_severity
from casoflow.llm.vector_search import integer_vectors, top_inner_products
from casoflow.llm.word_bpe import VOCABULARY, encode_texts

RNG = random.Random(5)


def test_languages(spark):
    parts = {"aa": ["ba", "nu", "ti", "ko"], "bb": ["schr", "ung", "ölt", "ßen"]}

    def text(lang):
        return " ".join("".join(RNG.choice(parts[lang]) for _ in range(3)) for _ in range(60))

    labelled = spark.createDataFrame([(text(n), n) for n in ("aa", "bb") for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    asked = [("aa", text("aa")), ("bb", text("bb").upper()), ("und", None), ("und", ""), ("und", "12 ?!")]
    table = spark.createDataFrame(asked, "want string, text string").selectExpr("*", "1 as _padded_text", "2 as _has_letter")
    rows = identify_languages(table, fit_language_filters(labelled)).collect()
    assert all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in rows)
    none = fit_language_filters(labelled.where("false"))
    assert {r.lang_pred for r in identify_languages(labelled, none).collect()} == {"und"}


def test_severity(spark):
    neutral = ["".join(RNG.choice("abcdefgh") for _ in range(6)) for _ in range(200)]

    def text(bad):
        return " ".join(RNG.sample(neutral, 15) + RNG.sample(["zorgl", "zwumpf", "zyxxer"], bad))

    labelled = spark.createDataFrame([(text(k % 4), int(k % 4 > 0)) for k in range(400)], "text string, toxic int")
    asked = [(1, text(3)), (0, text(0)), (0, None), (0, ""), (0, "123")]
    rows = score_severity(spark.createDataFrame(asked, "want int, text string"), fit_from_flags(labelled)).collect()
    assert [r.toxic for r in rows] == [bool(r.want) for r in rows]
    single = fit_from_flags(labelled.where("toxic = 0"))
    assert not any(r.toxic for r in score_severity(labelled, single).collect())


def test_page_text(spark):
    body = "Words of the article that go on for a while, so that it is dense. " * 4
    page = f"""<html><head><title>T</title><script>x="<p>no</p>"</script></head><body><nav><a href="/">Home</a></nav>
    <div class="ad">Buy this now</div><article><h1>Head &amp; line</h1><p>{body}<br>more<p><b>{body}</p></article>
    <section class="comments"><p>First!</p></section><footer>&copy; me</footer>"""
    line = " ".join(body.split())
    assert main_text(page) == f"Head & line\n{line} more\n{line}"
    assert [main_text(p) for p in (None, "", "<", "<p>", "plain", "<p a='>x")] [:2] == ["", ""]
    rows = extract_main_text(spark.createDataFrame([(1, page), (2, None)], "page_id int, html string")).collect()
    assert [bool(r.text) for r in sorted(rows)] == [True, False]


def test_page_text_after_unclosed_elements_and_in_wrappers():
    body = "Words of the article that go on for a while, so that it is dense. " * 4
    line = body.strip()
    for odd in ("<svg/>", "<math />", "<div><select><option>x</div>", "<div><noscript><p>x</p></div>", "<div><object></div>"):
        assert main_text(f"<body>{odd}<article><p>{body}</p></article><svg></svg></body>") == line
    page = f'<body><div class="layout has-sidebar"><article><p>{body}</p></article><div class="sidebar">Other</div></div></body>'
    assert main_text(page) == line


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, rng.normal(0, 0.2, 8).tolist()) for k in range(300)] + [(k, [0.5] * 8) for k in range(300, 310)]
    odd = [(400, None), (401, [None, 1.0]), (402, [float("nan")]), (403, [float("inf")]), (404, [])]
    table = integer_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), "embedding", 64)
    numbers = {k: np.floor(64 * np.array(v)).astype(int) for k, v in vectors} | {404: np.zeros(8, int)}
    found = {}
    for r in top_inner_products(table.where("vec_id % 20 = 0"), table, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in (k for k in numbers if k % 20 == 0):
        scores = sorted(((-int(numbers[query] @ v), k) for k, v in numbers.items() if k != query))[:5]
        assert found[query] == [(k, -s) for s, k in scores]


def test_encoding_equals_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = ["", "Hello<|endoftext|>World", "ΑΣ İ ß don't WE'LL", "\x1c a\x85b", "é 12٣½ 🎉🎉", "x" * 5000, "日本語 한국어"]
    texts += ["".join(RNG.choice("aeinrst' ,É") for _ in range(300)) for _ in range(40)]
    rows = encode_texts(spark.createDataFrame([*enumerate(texts), (-1, None)], "k int, text string"), path).collect()
    for row in rows:
        ids = library.encode("" if row.k < 0 else texts[row.k], add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids)}I", row.token_ids)) == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_token_files(spark, scratch):
    expected = []
    for k in range(12):
        tokens = np.array([RNG.choice([9, 1, 2, 3]) for _ in range(RNG.choice([0, 1, 5, 60]))], "<u2")
        tokens.tofile(f"{scratch}/{k:02}.bin")
        first = number = 0
        for end in [*np.flatnonzero(tokens == 9), *([len(tokens)] if len(tokens) and tokens[-1] != 9 else [])]:
            expected.append((k, number, first, end - first, end < len(tokens)))
            first, number = end + 1, number + 1
    found = document_lengths(spark, [scratch], separator=9, block_bytes=14).collect()
    assert sorted((int(r.path[-6:-4]), r.document, r.first_token, r.n_tokens, r.complete) for r in found) == sorted(expected)


def test_words_in_use_stay_known(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        encoder = word_bpe.WordEncoder(file.read())
    texts = [" ".join(["common", "Words,", *(f"w{k}x{n}" for k in range(40))]) for n in range(4)]
    whole = encoder.encode(texts)
    monkeypatch.setattr(word_bpe, "KEPT_WORDS", 50)
    known = encoder.chunks["common"]
    assert [encoder.encode([t])[0] for t in texts] == whole
    assert encoder.chunks["common"] is known
    assert len(encoder.chunks) < 100 and len(encoder.words) < 100 + len(encoder.special)


def test_token_pairs_are_not_encoded_anew(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        encoder = word_bpe.WordEncoder(file.read())
    by_definition, encoded = encoder.merged, []
    monkeypatch.setattr(encoder, "merged", lambda symbols: encoded.append("".join(symbols)) or by_definition(symbols))
    words = {"".join(RNG.choice("aeinrstlh") for _ in range(RNG.randint(1, 12))) for _ in range(3000)}
    ids = encoder.encode(sorted(words))
    assert len(encoded) == len(set(encoded)) and set(encoded) <= encoder.tokens
    for word, found in zip(sorted(words), ids):
        assert found == b"".join(encoder.ids[t] for t in by_definition([*word[:-1], word[-1] + encoder.suffix]))
