"""BPE encoding of whole texts by walking the trie of their distinct words.

The last token of an encoded prefix, together with the encoding of what precedes it, is the whole
encoding of that prefix. So one number per trie node, its last token, is all that an encoding needs:
the words of a slice are visited depth first (sorted order is that order), each node's last token
follows from its ancestors' ones, and words that begin alike share the work for that beginning.
A word's tokens are read off by stepping back from its end.

A token can end a prefix if the token before it and it stay apart when BPE encodes their joint
string; exactly one of the tokens that are suffixes of a prefix passes that test.

Reads vocabulary files of the `tokenizers` library that hold a BPE model with an end-of-word suffix,
the word-splitting pattern and no decoder. Results equal that library's. Null and empty texts have
no tokens. Names of special tokens in a text become those tokens.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casoflow.llm.text_bytes import text_slices, utf8_bytes

VOCABULARY = "word_bpe_49k.json"
#: Words whose encodings a worker keeps from one slice to the next; beyond that only those in use stay.
KEPT_WORDS = 200_000
#: Texts are encoded in slices of about this many bytes: all words of a slice are in memory at once.
SLICE_BYTES = 1 << 20
#: Python's split() also parts texts at these, the library doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_NOT_SPACE = regex.compile(r"[^\s]+")
#: Characters that all Unicode versions class alike, in lower case too; texts with others are split by the library itself.
_UNUSUAL = re.compile("[^\t\n\r -įı-ſΑ-Ωά-ωА-я‐-‧ぁ-ゖ一-龥가-힣]")
#: Pairs of tokens that an encoder remembers at once.
_KEPT_PAIRS = 250_000


def _byte_characters() -> dict[int, str]:
    """The printable stand-in of each byte: itself if printable in Latin-1, else 256 and up in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with one vocabulary; `words` maps each known word to its packed ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("the vocabulary file must hold a BPE model with an end-of-word suffix and no decoder")
        self.library = Tokenizer.from_str(definition)
        self.pattern = regex.compile(f"{split['pattern']['Regex']}|\n")
        self.suffix = model["end_of_word_suffix"]
        self.ids = {t: struct.pack("<I", i) for t, i in model["vocab"].items()}
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in spec["added_tokens"]}
        text = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.text = pa.array([text.get(i) for i in range(max(text) + 1)], pa.string())
        self.special_names = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {m: k for k, m in enumerate(merges)}
        made = {a + b: (k, a, b) for (a, b), k in self.rank.items()}
        self.made = made if len(made) == len(self.rank) else None  # None if a token can be made in several ways
        # By the last token's text: tokens of one symbol need no merge.
        self.tokens = {t for t in self.ids if t in made or len(t.removesuffix(self.suffix)) == 1}
        self.longest: dict[str, int] = {}  # of the tokens that end in each symbol
        for token in self.tokens:
            plain = token.removesuffix(self.suffix)
            end = token[len(plain) - 1 :]
            self.longest[end] = max(self.longest.get(end, 0), len(plain))
        self.apart: dict[tuple[str, str], bool] = {}
        self.likely: dict[tuple[str, str], str] = {}  # by the last token before a symbol and that symbol: the last one met with it
        self.characters = _byte_characters()
        self.words = dict(self.special)
        self.chunks: dict[str, bytes] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """BPE by its definition: join the pair of lowest rank, leftmost first, until none is left."""
        while len(symbols) > 1:
            ranks = [self.rank.get(pair, 1 << 60) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == 1 << 60:
                break
            k = ranks.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.suffix):
            plain = token.removesuffix(self.suffix)
            return [*plain[:-1], plain[-1] + self.suffix]
        return list(token)

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether no merge joins two tokens that BPE makes when each stands alone.

        Their own merges are undone, latest first, to see if a pair across the border would have been joined earlier.
        """
        limit = len(self.rank)
        while self.rank.get((before, token), limit) >= limit:
            left, right = self.made.get(before), self.made.get(token)
            if left and (not right or left[0] > right[0]):
                limit, before = left[0], left[2]
            elif right:
                limit, token = right[0] + 1, right[1]
            else:
                return True
        return False

    def follows(self, before: str, token: str) -> bool:
        """Whether BPE leaves `token` whole after `before` (or at the start, if that is empty)."""
        known = self.apart.get((before, token))
        if known is None:
            if before and self.made:
                known = self.follows("", token) and self._stay_apart(before, token)
            else:
                parts = [before, token] if before else [token]
                known = self.merged([s for p in parts for s in self._symbols(p)]) == parts
            if len(self.apart) > _KEPT_PAIRS:
                self.apart.clear()
            self.apart[before, token] = known
        return known

    def _last(self, word: str, end: int, last: list[str], suffix: str) -> str:
        """The last token of word[:end], given those of all shorter prefixes."""
        tokens, apart = self.tokens, self.apart
        before, symbol = last[end - 1], word[end - 1] + suffix
        token = self.likely.get((before, symbol))
        if token and apart.get((last[end - len(token) + len(suffix)], token)):
            return token
        for start in range(max(0, end - self.longest.get(symbol, 0)), end):
            token = word[start:end] + suffix
            if token in tokens:
                known = apart.get((last[start], token))
                if known or known is None and self.follows(last[start], token):
                    if end - start <= len(before) + 1:  # then its text ends every prefix that these two end
                        self.likely[before, symbol] = token
                    return token
        raise ValueError(f"the vocabulary has no token for {word[end - 1 : end]!r}")

    def learn(self, words: set[str]) -> None:
        """Add the encodings of new words, visiting their trie depth first."""
        if len(self.likely) > _KEPT_PAIRS:
            self.likely.clear()
        spelled = sorted(
            (w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.characters), w)
            for w in words
        )
        previous, last = "", [""]  # last[k]: the last token of the first k symbols on the path
        for symbols, word in spelled:
            shared, most = 0, min(len(last) - 1, len(symbols))
            while shared < most and previous[shared] == symbols[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(len(last), len(symbols)):
                last.append(self._last(symbols, end, last, ""))
            token = self._last(symbols, len(symbols), last, self.suffix)
            tokens, at = [token], len(symbols) - len(token) + len(self.suffix)
            while at:
                token = last[at]
                tokens.append(token)
                at -= len(token)
            tokens.reverse()
            self.words[word] = b"".join([self.ids[t] for t in tokens])
            previous = symbols

    def split(self, chunk: str) -> list[str]:
        """The words of a text without white space; names of special tokens are words."""
        words = []
        for part in self.special_names.split(chunk):
            if part in self.special:
                words.append(part)
            elif part:
                text = self.library.normalizer.normalize_str(part)
                words += [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return words

    def split_all(self, chunks: list[str]) -> tuple[list[str], list[str]]:
        """The chunks in another order, and the words of all of them, those of each followed by a line break."""
        usual, others = [], []
        for chunk in chunks:
            (others if _UNUSUAL.search(chunk) or self.special_names.search(chunk) else usual).append(chunk)
        text = "".join([f"{chunk}\n" for chunk in usual])
        words = self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        for chunk in others:
            words += [*self.split(chunk), "\n"]
        return usual + others, words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers.

        No word reaches across white space, so what stands between white space is looked up whole.
        """
        parted = [_NOT_SPACE.findall(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        present = set().union(*parted)
        if len(self.chunks) > KEPT_WORDS:
            self.chunks = {c: self.chunks[c] for c in present & self.chunks.keys()}
        if len(self.words) > KEPT_WORDS:
            self.words = {w: known for w, known in self.words.items() if w in self.chunks or w in self.special}
        chunks, words = self.split_all(list(present - self.chunks.keys()))
        self.learn(set(words) - self.words.keys() - {"\n"})
        found, chunk = [], iter(chunks)
        for word in words:
            if word == "\n":
                self.chunks[next(chunk)] = b"".join(found)
                found = []
            else:
                found.append(self.words[word])
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in parted]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of encoded token ids: the tokens' own texts, parted by blanks."""
        data, starts = utf8_bytes(ids)
        tokens = self.text.take(pa.array(data.view("<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts // 4, pa.int32()), tokens), " ")


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """df without its text, with `token_ids` (little-endian unsigned 32-bit integers) and `decoded_text`.

    `vocabulary` is a local path on the driver; executors get its content from there.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    added = {"token_ids": T.BinaryType(), "decoded_text": T.StringType()}
    kept = [f for f in df.schema if f.name != text and f.name not in added]
    names = [f.name for f in kept]

    def encode(batches):
        encoder = WordEncoder(definition.value)
        for batch, _, _ in text_slices(batches, text, SLICE_BYTES):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            ids = pa.array(encoder.encode(texts), pa.binary())
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, ids, encoder.decode(ids)], [*names, *added])

    rows = df.select(*[F.col(f"`{n}`") for n in names], F.col(f"`{text}`"))
    return rows.mapInArrow(encode, T.StructType([*kept, *[T.StructField(n, t) for n, t in added.items()]]))


def document_tokens(spark, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every whole document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
