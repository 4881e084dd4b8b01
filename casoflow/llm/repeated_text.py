"""Removal of repeated byte strings, found by a radix sort of the suffixes that stops after 50 bytes.

A string of 50 bytes that also starts in an earlier document is removed wherever it stands. Suffixes are
sorted by their first 50 bytes only, in passes of eight bytes from the front; a suffix that differs from all
others leaves at once, and the groups that are left after the last pass are exactly the repeated strings.

Tasks sort apart from each other, so equal strings have to meet in one. Every 50 bytes contain a 20-byte
string with the smallest hash (their anchor), and equal strings have equal anchors. Anchors are dealt out
first, which takes one position in about sixteen, and strings whose anchor stands in one document only are
done. What is left is dealt out by anchor once more, with its bytes, and sorted.

Documents are put into groups of bounded size. A group sends each anchor and each stretch of text
once, with the earliest of its documents that holds it, so a passage that stands in every document
costs one row per group. Nothing is compared pair by pair.

Null and empty texts, and texts of under 50 bytes, stay as they are. Document ids are unique integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casoflow.llm.packed import pack, parts, unpack
from casoflow.llm.text_bytes import utf8_bytes, window_hashes

LENGTH = 50
ANCHOR = 20
_REACH = LENGTH - ANCHOR + 1  # places of the anchor in a string
#: Text bytes of a group of documents.
GROUP_BYTES = 6 << 20


#: Anchors travel as the upper 48 bits of their hash; the few that differ only below are sorted out later.
_DIGIT = np.uint64(16)
#: Anchors are looked for in pieces of this many positions, which the lower 28 bits of a number can hold.
_PIECE = 1 << 24
_PLACE = np.uint64((1 << 28) - 1)


def sorted_strings(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in the order of the 50 bytes from each on, and for each in that order whether its string is a new one.

    Each pass looks at the next eight bytes of strings that were equal so far, and sorts the groups where they differ.
    """
    order, new = np.arange(len(places)), np.zeros(len(places), bool)
    new[:1] = True
    if len(places) < 2:
        return order, new
    eights = np.ndarray(len(data) - 7, ">u8", np.ascontiguousarray(data), strides=(1,))
    tied = order.copy()
    # The last pass goes back a little, over bytes known to be equal, to end with the string.
    for depth in (*range(0, LENGTH - 7, 8), LENGTH - 8):
        digits = eights[places[order[tied]] + depth].astype(np.uint64)
        group = np.cumsum(new[tied]) - 1
        unequal = np.zeros(group[-1] + 1, bool)
        unequal[group[1:][(digits[1:] != digits[:-1]) & (group[1:] == group[:-1])]] = True
        some = unequal[group]
        ranks, digits, group = tied[some], digits[some], group[some]
        by_digit = np.lexsort((digits, group))
        order[ranks] = order[ranks[by_digit]]
        digits = digits[by_digit]
        new[ranks[1:]] |= digits[1:] != digits[:-1]
        tied = tied[~(new[tied] & np.append(new[1:], True)[tied])]
        if not len(tied):
            break
    return order, new


def _anchor_places(hashes: np.ndarray, total: int) -> np.ndarray:
    """For each of the first `total` strings where its anchor begins."""
    places = np.empty(total, np.int64)
    for begin in range(0, total, _PIECE):
        size = min(_PIECE, total - begin)
        piece = hashes[begin : begin + size + _REACH - 1]
        # The hash's upper 36 bits and the place, so that the smallest one tells where it is.
        least = (piece & ~_PLACE) | np.arange(len(piece), dtype=np.uint64)
        width = 1
        while 2 * width <= _REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:size], least[_REACH - width : _REACH - width + size])
        places[begin : begin + size] = (least & _PLACE).astype(np.int64) + begin
    return places


class Stretches:
    """A group's texts cut into stretches: neighbouring strings with the same anchor.

    begin, count: the first string's place and the number of strings; anchor: the anchor's hash;
    doc: the document's place in `docs`. Documents are in the order of their ids.
    """

    def __init__(self, blobs: list[bytes]):
        table = pa.Table.from_batches([unpack(b) for b in blobs]).sort_by("doc_id").combine_chunks()
        self.docs = table["doc_id"].to_numpy()
        self.data, self.starts = utf8_bytes(table["text"].chunk(0) if len(table) else pa.array([], pa.binary()))
        total = len(self.data) - LENGTH + 1
        if total < 1:
            self.begin = self.count = self.doc = np.zeros(0, np.int64)
            self.anchor = np.zeros(0, np.uint64)
            return
        hashes = window_hashes(self.data, ANCHOR)
        place = _anchor_places(hashes, total)
        inside = np.zeros(total, bool)
        for first, last in zip(self.starts[:-1], self.starts[1:] - LENGTH + 1):
            inside[first : max(first, last)] = True
        change = np.ones(total, bool)
        change[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
        change[self.starts[:-1][self.starts[:-1] < total]] = True
        begin = np.flatnonzero(change)
        count = np.diff(np.append(begin, total))
        begin, self.count = begin[inside[begin]], count[inside[begin]]
        self.begin, self.anchor = begin, hashes[place[begin]]
        self.doc = np.searchsorted(self.starts, begin, "right") - 1

    def keep_repeated(self, elsewhere: np.ndarray) -> None:
        """Drop stretches whose anchor is in one document only; elsewhere: anchor digits that other groups have."""
        order = np.lexsort((self.doc, self.anchor))
        anchor, doc = self.anchor[order], self.doc[order]
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(anchor)) - 1
        kept = np.zeros(len(anchor), bool)
        kept[order] = np.repeat(doc[first] != doc[last], last - first + 1) if len(anchor) else False
        kept |= np.isin(self.anchor >> _DIGIT, elsewhere)
        self.begin, self.count, self.anchor, self.doc = (x[kept] for x in (self.begin, self.count, self.anchor, self.doc))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The first of each group of equal stretches, and for every stretch its place among those."""
        if not len(self.begin):
            return self.begin, self.begin
        # The first and the last 50 bytes cover a stretch, so they tell stretches of a length apart.
        order, new = sorted_strings(self.data, np.concatenate([self.begin, self.begin + self.count - 1]))
        string = np.empty(len(order), np.int64)
        string[order] = np.cumsum(new)
        first_string, last_string = np.split(string, 2)
        keys = (first_string * (len(string) + 1) + last_string) * (_REACH + 1) + self.count
        # Stretches stand in the order of their documents, so the first one is the earliest document's.
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        return first, which

    def bytes_of(self, chosen: np.ndarray) -> pa.Array:
        """The text of some stretches."""
        lengths = self.count[chosen] + LENGTH - 1
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths) + np.repeat(self.begin[chosen], lengths)
        return pa.Array.from_buffers(
            pa.large_binary(), len(chosen), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(self.data[at])]
        )


def _pack_digits(digits: np.ndarray) -> bytes:
    return pack(high=(digits >> np.uint64(32)).astype(np.uint16), low=digits.astype(np.uint32))


def _unpack_digits(value: bytes) -> np.ndarray:
    high, low = (c.to_numpy().astype(np.uint64) for c in unpack(value).columns)
    return high << np.uint64(32) | low


def _bucket(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchors >> _DIGIT) % np.uint64(buckets)).astype(np.int64)


def _repeated_anchors(batches: list[np.ndarray]) -> list[np.ndarray]:
    """Of each group's anchors those that another group has too."""
    anchors = np.sort(np.concatenate(batches))
    repeated = np.unique(anchors[1:][anchors[1:] == anchors[:-1]])
    return [a[np.isin(a, repeated, assume_unique=True)] for a in batches]


def _earliest_elsewhere(stretches: list[pa.RecordBatch]) -> list[dict[str, np.ndarray]]:
    """For each group the strings of its stretches that an earlier document of another group has."""
    texts = pa.concat_arrays([s.column("text") for s in stretches])
    owners = np.concatenate([s.column("doc").to_numpy() for s in stretches])
    data, starts = utf8_bytes(texts)
    counts = np.diff(starts) - LENGTH + 1
    stretch = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, new = sorted_strings(data, starts[stretch] + offset)
    first = np.flatnonzero(new)
    earliest = np.zeros(len(order), np.int64)
    docs = owners[stretch]
    earliest[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(order))))
    # Neighbouring strings with the same earliest document make one entry.
    told = np.flatnonzero(earliest < docs)
    new = np.ones(len(told), bool)
    new[1:] = (np.diff(told) != 1) | (np.diff(stretch[told]) != 0) | (np.diff(earliest[told]) != 0)
    lengths = np.diff(np.append(np.flatnonzero(new), len(told)))
    told = told[new]
    bounds = np.cumsum([0, *[len(s) for s in stretches]])
    cuts = np.searchsorted(stretch[told], bounds)
    return [
        {
            "stretch": (stretch[told[a:b]] - base).astype(np.uint32),
            "offset": offset[told[a:b]].astype(np.uint8),
            "strings": lengths[a:b].astype(np.uint8),
            "doc": earliest[told[a:b]],
        }
        for a, b, base in zip(cuts, cuts[1:], bounds)
    ]


def _removed(group: Stretches, first: np.ndarray, which: np.ndarray, buckets: int, replies: dict[int, pa.RecordBatch]) -> np.ndarray:
    """Which bytes of the group's texts are covered by strings of earlier documents."""
    earliest = np.repeat(group.docs[group.doc[first]][:, None], _REACH, 1) if len(first) else np.zeros((0, _REACH), np.int64)
    for bucket, chosen in enumerate(parts(_bucket(group.anchor[first], buckets), buckets)):
        if bucket in replies and len(chosen):
            told = replies[bucket]
            stretch, offset, strings, doc = (told.column(n).to_numpy().astype(np.int64) for n in ("stretch", "offset", "strings", "doc"))
            rows = np.repeat(chosen[stretch], strings)
            columns = np.repeat(offset, strings) + np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            earliest[rows, columns] = np.repeat(doc, strings)
    covered = np.zeros(len(group.data) + 1, np.int64)
    for some in np.array_split(np.arange(len(which)), max(1, len(which) // 100_000)):
        hit = (earliest[which[some]] < group.docs[group.doc[some]][:, None]) & (np.arange(_REACH) < group.count[some][:, None])
        rows, columns = np.nonzero(hit)
        places = group.begin[some][rows] + columns
        covered += np.bincount(places, minlength=len(covered)) - np.bincount(places + LENGTH, minlength=len(covered))[: len(covered)]
    return np.cumsum(covered[:-1]) > 0


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """The removed bytes and what is left of characters that lost a byte."""
    begins = np.flatnonzero(data & 0xC0 != 0x80)
    if not len(begins):
        return removed
    return np.repeat(np.logical_or.reduceat(removed, begins), np.diff(np.append(begins, len(data))))


def remove_repeated_text(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", whole_characters: bool = False
) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for every document.

    With whole_characters, a character that loses a byte goes too, so that `kept` is valid text.
    """
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = -(-size // GROUP_BYTES) or 1
    buckets = groups

    def put_together(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for group, chosen in enumerate(parts(batch.column("group").to_numpy(), groups)):
                if len(chosen):
                    rows = batch.take(pa.array(chosen))
                    blob = pack(doc_id=ids[chosen], text=rows.column("text").fill_null("").cast(pa.large_binary()))
                    yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([blob], pa.binary())], ["group", "texts"])

    # Ids are spread by their hash, so groups are of like size whatever the ids are.
    rows = df.select(F.pmod(F.xxhash64(doc_id), F.lit(groups)).alias("group"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    texts = rows.mapInArrow(put_together, "group long, texts binary").repartition(groups, "group")
    texts = texts.groupBy("group").agg(F.collect_list("texts").alias("texts")).persist(StorageLevel.DISK_ONLY)

    def send_anchors(batches):
        for row in (r for b in batches for r in b.to_pylist()):
            anchors = np.unique(Stretches(row["texts"]).anchor)
            for bucket, chosen in enumerate(parts(_bucket(anchors, buckets), buckets)):
                if len(chosen):
                    yield _row(bucket=bucket, group=row["group"], content=_pack_digits(np.unique(anchors[chosen] >> _DIGIT)))

    def find_repeated(table: pa.Table) -> pa.Table:
        sent = [_unpack_digits(v) for v in table["content"].to_pylist()]
        found = [_pack_digits(a) for a in _repeated_anchors(sent)]
        return pa.table({"group": table["group"], "anchors": pa.array(found, pa.binary())})

    sent = texts.mapInArrow(send_anchors, "bucket long, group long, content binary")
    repeated = sent.groupBy("bucket").applyInArrow(find_repeated, "group long, anchors binary")
    repeated = repeated.groupBy("group").agg(F.collect_list("anchors").alias("anchors")).persist(StorageLevel.DISK_ONLY)
    known = texts.join(repeated, "group", "left")

    def left_over(row) -> tuple[Stretches, np.ndarray, np.ndarray]:
        group = Stretches(row["texts"])
        elsewhere = [_unpack_digits(a) for a in row["anchors"] or ()]
        group.keep_repeated(np.concatenate(elsewhere) if elsewhere else np.zeros(0, np.uint64))
        return group, *group.distinct()

    def send_stretches(batches):
        for row in (r for b in batches for r in b.to_pylist()):
            group, first, _ = left_over(row)
            for bucket, chosen in enumerate(parts(_bucket(group.anchor[first], buckets), buckets)):
                if len(chosen):
                    chosen = first[chosen]
                    content = pack(doc=group.docs[group.doc[chosen]], text=group.bytes_of(chosen))
                    yield _row(bucket=bucket, group=row["group"], content=content)

    def sort_strings(table: pa.Table) -> pa.Table:
        replies = [pack(**r) for r in _earliest_elsewhere([unpack(v) for v in table["content"].to_pylist()])]
        return pa.table({"group": table["group"], "reply": pa.array(replies, pa.binary()), "bucket": table["bucket"]})

    stretches = known.mapInArrow(send_stretches, "bucket long, group long, content binary")
    replies = stretches.groupBy("bucket").applyInArrow(sort_strings, "group long, reply binary, bucket long")
    replies = replies.groupBy("group").agg(F.collect_list(F.struct("bucket", "reply")).alias("replies"))

    def cut(batches):
        for row in (r for b in batches for r in b.to_pylist()):
            group, first, which = left_over(row)
            removed = _removed(group, first, which, buckets, {r["bucket"]: unpack(r["reply"]) for r in row["replies"] or ()})
            if whole_characters:
                removed = _whole_characters(group.data, removed)
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            inner = group.starts[:-1][np.diff(group.starts) > 0]
            begins[inner] = removed[inner]
            sums = [np.concatenate([[0], np.cumsum(x)])[group.starts] for x in (removed, begins)]
            kept = group.data[~removed]
            ends = group.starts - sums[0]
            content = pa.Array.from_buffers(
                pa.large_binary(), len(group.docs), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kept)]
            )
            columns = [pa.array(group.docs), pa.array(np.diff(group.starts)), *[pa.array(np.diff(s)) for s in sums], content.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return known.join(replies, "group", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _row(bucket: int, group: int, content: bytes) -> pa.RecordBatch:
    columns = [pa.array([bucket]), pa.array([group]), pa.array([content], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "group", "content"])


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    left = remove_repeated_text(documents)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
