"""Repeated passages, near copies, benchmark runs and sharding, against plain versions. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from casoflow.llm import repeated_text
from casoflow.llm.decontaminate import mark_contamination
from casoflow.llm.near_duplicates import BINS, link_near_duplicates, runs_needed, split
from casoflow.llm.repeated_text import remove_repeated_text, sorted_strings
from casoflow.llm.sharding import assign_shards

RNG = random.Random(7)
VOCABULARY = ["".join(RNG.choice("abcdeéß") for _ in range(RNG.randint(1, 8))) for _ in range(400)]


def words(count: int) -> list[str]:
    return [RNG.choice(VOCABULARY) for _ in range(count)]


def odd_texts() -> list[str | None]:
    passage = " ".join(words(20))
    copies = [f"{' '.join(words(9))} {passage} {' '.join(words(9))}" for _ in range(30)]
    return [None, "", " ", "a", "a" * 49, "a" * 50, "a" * 120, *copies, *copies[:9], " ".join(words(9000)), passage]


def test_repeated_strings_match_a_plain_search(documents):
    texts = odd_texts()
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = {p + i for p, s in enumerate(strings) if s in seen for i in range(50)}
        seen.update(strings)
        spans = sum(p - 1 not in gone for p in gone)
        expected[k] = (len(data), len(gone), spans, bytes(b for p, b in enumerate(data) if p not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_text(documents(texts)).collect()}
    assert found == expected
    whole = remove_repeated_text(documents(texts), whole_characters=True).collect()
    assert all(bytes(r.kept).decode() is not None for r in whole)


def test_strings_are_sorted_by_their_first_50_bytes():
    passage = bytes(RNG.choice(b"ab") for _ in range(90))
    # Strings that differ in one byte only, at every depth, among repeats and runs of one byte.
    changed = [passage[:k] + b"\xff" + passage[k + 1 :] for k in range(0, 60, 3)]
    text = b"".join([passage, *changed, b"a" * 120, passage])
    places = np.array(RNG.sample(range(len(text) - 49), len(text) - 49))
    order, new = sorted_strings(np.frombuffer(text, np.uint8), places)
    strings = [text[p : p + 50] for p in places[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [k == 0 or s != strings[k - 1] for k, s in enumerate(strings)]


def test_anchors_do_not_depend_on_the_pieces_they_are_looked_for_in(monkeypatch):
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 1000, dtype=np.uint64)
    whole = repeated_text._anchor_places(hashes, 970)
    monkeypatch.setattr(repeated_text, "_PIECE", 64)
    assert (repeated_text._anchor_places(hashes, 970) == whole).all()
    assert all(hashes[p] >> np.uint64(28) == min(hashes[k : k + 31]) >> np.uint64(28) for k, p in enumerate(whole))


def test_near_copies_share_a_class(documents):
    originals = [words(120) for _ in range(25)]
    changed = [[*o[:50], "changed", *o[51:]] for o in originals]
    family = words(300)
    copies = [" ".join([*family[:k], f"new{k}", *family[k + 1 :]]) for k in range(0, 300, 15)]
    texts = [" ".join(t) for t in originals + changed] + copies + copies + [None, "", "?!", "one two", "One, two"]
    rows = {r.doc_id: r for r in link_near_duplicates(documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[k + 25].class_id == k and rows[k].n_links == 1 for k in range(25))
    assert {rows[k].class_id for k in range(50, 90)} == {50}
    alone = len(texts) - 5
    assert [rows[alone + k].class_id - alone for k in range(5)] == [0, 1, 2, 3, 3]


def test_links_near_the_threshold_match_a_plain_comparison(documents):
    texts = []
    for size in (30, 90, 300, 700):
        for _ in range(12):
            text = words(size)
            other = list(text)
            for place in RNG.sample(range(size), max(1, size // RNG.choice([38, 42, 46, 50]))):
                other[place] = "changed"
            texts += [" ".join(text), " ".join(other)]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    linked = [len(a & b) >= 0.8 * len(a | b) for a, b in zip(sets[::2], sets[1::2])]
    assert 5 < sum(linked) < 43
    rows = {r.doc_id: r for r in link_near_duplicates(documents(texts)).collect()}
    assert [rows[2 * k].class_id == rows[2 * k + 1].class_id for k in range(48)] == linked
    assert [rows[2 * k].n_links for k in range(48)] == [int(x) for x in linked]


def edited(text: list[str], places: list[int]) -> list[str]:
    """The text with a new word at each of the places."""
    return [f"new{RNG.randrange(10**12)}" if k in places else word for k, word in enumerate(text)]


def similarity(a: list[str], b: list[str]) -> float:
    a, b = ({tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in (a, b))
    return len(a & b) / len(a | b)


def test_edited_members_of_a_large_group_join_its_class(documents):
    family = words(280)
    copies = [edited(family, [k % 140]) for k in range(600)]
    further = [edited(copy, [160, 190, 220, 240, 260]) for copy in copies[:30]]
    assert similarity(copies[0], further[0]) > 0.8 > similarity(copies[20], further[0])
    texts = [" ".join(t) for t in copies + further]
    assert {r.class_id for r in link_near_duplicates(documents(texts)).collect()} == {0}


def test_all_links_of_a_group_are_counted(documents):
    family = words(120)
    texts = [edited(family, RNG.sample(range(5, 115), RNG.randint(0, 3))) for _ in range(60)]
    texts = list({" ".join(t): t for t in texts}.values())
    expected = [sum(similarity(a, b) >= 0.8 for b in texts) - 1 for a in texts]
    assert min(expected) < max(expected) and max(expected) > 12
    rows = link_near_duplicates(documents([" ".join(t) for t in texts])).collect()
    assert [r.n_links for r in sorted(rows)] == expected


def test_near_copies_among_texts_with_a_long_common_passage_are_found(documents):
    passage = words(200)
    texts = [passage + [f"own{k}x{n}" for n in range(70)] for k in range(2500)]
    copies = [edited(t, [30, 90, 150, 210]) for t in texts]
    assert similarity(texts[0], copies[0]) > 0.8 > 0.7 > similarity(texts[0], texts[1])
    rows = {r.doc_id: r.class_id for r in link_near_duplicates(documents([" ".join(t) for t in texts + copies])).collect()}
    assert sum(rows[k] != rows[k + 2500] for k in range(2500)) <= 2


def test_links_of_long_texts_just_over_the_threshold_are_found(documents):
    pairs = []
    for size, count in ((1200, 400), (9000, 16)):
        for k in range(count):
            text = [f"{k}x{RNG.randrange(10**12)}" for _ in range(size)]
            step = 44 + k % 4
            pairs.append((text, edited(text, range(9, size - 9, step))))
    linked = [similarity(a, b) >= 0.8 for a, b in pairs]
    assert 100 < sum(linked) < len(pairs) - 50
    texts = [" ".join(t) for pair in pairs for t in pair]
    rows = {r.doc_id: r.class_id for r in link_near_duplicates(documents(texts), recall=1 - 1e-9).collect()}
    assert [rows[2 * k] == rows[2 * k + 1] for k in range(len(pairs))] == linked


def test_pairs_at_the_threshold_stay_together_as_often_as_the_number_of_runs_assumes():
    rng = np.random.default_rng(8)
    tokens = rng.integers(1, 1 << 40, (2, BINS))
    tokens[1, : int(0.8 * BINS)] = tokens[0, : int(0.8 * BINS)]
    for depth in (3, 8):
        runs = 3000
        together = 0
        for run in range(runs):
            sets, buckets = np.arange(2), np.full(2, run * 7919 + 1, np.uint64)
            for _ in range(depth):
                sets, buckets = split(tokens, sets, buckets, 0.8)
            together += bool(set(buckets[sets == 0]) & set(buckets[sets == 1]))
        missed = (1 - together / runs) ** runs_needed(depth, 0.8, 0.999)
        assert missed < 0.002


def test_benchmark_runs_match_a_plain_search(spark, documents):
    items = [(1, " ".join(words(40))), (2, "Short item"), (3, None), (None, "no id here"), (10, " ".join(words(13)))]
    texts = [None, "", "...", "short ITEM", "xshort item", "a short, item!", "so no ID here", items[0][1].upper().replace(" ", ", "), items[4][1]]
    texts += [f"{' '.join(words(400))} {items[0][1][10:120]} {' '.join(words(30))}" for _ in range(20)]

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    expected = {}
    for k, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, content in items:
            run = split(content)
            for first in range(max(len(run) - 13, 0) + 1) if run else ():
                part = run[first : first + 13]
                for p in range(len(own) - len(part) + 1):
                    if own[p : p + len(part)] == part:
                        hit.update(range(p, p + len(part)))
                        found.update([] if item is None else [str(item)])
        expected[k] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = mark_contamination(documents(texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected


def test_shards_are_even_and_keep_copies_together(documents):
    texts = [" ".join(words(20)) for _ in range(80)] + ["the same"] * 40 + [None, "", ""]
    rows = assign_shards(documents(texts), 4).collect()
    counts = [sum(r.shard == s for r in rows) for s in range(4)]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(counts[s])) for s in range(4))
    assert len({r.shard for r in rows if 80 <= r.doc_id < 120}) <= 3
    assert assign_shards(documents([None]).where("false")).count() == 0


def test_texts_that_share_lines_mostly_share_a_shard(documents):
    topics = [[" ".join(words(6)) for _ in range(6)] for _ in range(60)]
    # Each text has four of its topic's six lines, lines of its own, a blank one, and one that all texts have.
    texts = ["\n".join(["all rights reserved", " ".join(words(8)), "", *RNG.sample(topics[k % 60], 4)]) for k in range(600)]
    shard = {r.doc_id: r.shard for r in assign_shards(documents(texts), 4).collect()}
    lines = [set(t.split("\n")) - {"", "all rights reserved"} for t in texts]
    links = [(a, b) for a in range(600) for b in range(a) if lines[a] & lines[b]]

    def cut(place) -> float:
        return sum(place(a) != place(b) for a, b in links) / len(links)

    even = [k % 4 for k in range(600)]
    RNG.shuffle(even)
    assert cut(shard.get) < cut(even.__getitem__) / 2


def test_empty_tables(spark, documents):
    none = documents(["x"]).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeated_text(none).count() == 0
    assert link_near_duplicates(none).count() == 0
    assert mark_contamination(none, benchmark).count() == 0
