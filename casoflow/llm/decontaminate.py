"""Benchmark decontamination: find benchmark word windows in documents with Wu-Manber search.

Texts become lower-case words (ASCII letters, digits and everything outside ASCII) with one space
between them. Each benchmark item gives all its runs of 13 words; an item of fewer words gives one
run of them all. The runs are searched for together: the last block of the search window is looked
up in a shift table, which says how far the window can move without missing a run; where it can't
move, the block's bucket holds the runs to compare. Many stretches of text are searched in step, so
that each step is one array operation.

Null texts have no words. Items without words or without an id match nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casoflow.llm.text_bytes import mixed, text_slices, utf8_bytes

WINDOW = 13
#: Benchmark bytes that are searched for at once; larger benchmarks are searched for in several parts.
PART_BYTES = 16 << 20
_STRETCH = 1024
_BLOCK = 8
_TABLE_BITS = 18

_FOLD = np.full(256, 32, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def folded_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text as a 0 and its words with single spaces, end to end; and where each text starts in that."""
    padded = np.insert(_FOLD[data], starts[:-1], 0) if len(starts) > 1 else _FOLD[data]
    begins = starts[:-1] + np.arange(len(starts) - 1)
    space = padded <= 32
    kept = np.ones(len(padded), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    kept[begins] = True
    places = np.concatenate([[0], np.cumsum(kept)])
    return padded[kept], np.append(places[begins], places[-1])


class RunSearch:
    """Finds every occurrence of each of the given byte strings that begins and ends at a word's ends."""

    def __init__(self, runs: list[bytes]):
        self.runs = runs
        lengths = np.array([len(r) for r in runs])
        self.groups = []
        for low, high in ((1, 16), (16, 40), (40, 1 << 60)):
            chosen = np.flatnonzero((lengths >= low) & (lengths < high))
            if len(chosen):
                self.groups.append(self._group(chosen, int(lengths[chosen].min())))

    def _group(self, chosen: np.ndarray, least: int) -> tuple:
        """Shift table and buckets for runs of at least `least` bytes, by those first bytes."""
        block = min(_BLOCK, least)
        mask = np.uint64((1 << 8 * block) - 1)
        heads = np.frombuffer(b"".join(self.runs[k][:least] for k in chosen) + bytes(_BLOCK), np.uint8)
        shift = np.full(1 << _TABLE_BITS, least - block + 1, np.int64)
        for end in range(block, least + 1):
            slots = self._slots(self._eights(heads)[np.arange(len(chosen)) * least + end - block] & mask)
            shift[slots] = np.minimum(shift[slots], least - end)
        order = np.argsort(slots, kind="stable")
        return least, block, mask, shift, slots[order], chosen[order]

    @staticmethod
    def _eights(data: np.ndarray) -> np.ndarray:
        """The 8 bytes from each position on as one number."""
        return np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))

    @staticmethod
    def _slots(blocks: np.ndarray) -> np.ndarray:
        return (mixed(blocks) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where runs occur in data (from folded_words), and which ones."""
        text = np.concatenate([data, np.zeros(_BLOCK, np.uint8)])
        eights, raw = self._eights(text), text.tobytes()
        places, which = [], []
        for least, block, mask, shift, slots, runs in self.groups:
            count = max(len(data) - least + 1, 0)
            at = np.arange(0, count, _STRETCH)
            stop = np.minimum(at + _STRETCH, count)
            while len(at):
                slot = self._slots(eights[at + least - block] & mask)
                step = shift[slot]
                halted = step == 0
                for place, first, last in zip(
                    at[halted], np.searchsorted(slots, slot[halted]), np.searchsorted(slots, slot[halted], "right")
                ):
                    if raw[place - 1] > 32:
                        continue
                    for k in runs[first:last]:
                        run = self.runs[k]
                        if raw.startswith(run, place) and raw[place + len(run)] <= 32:
                            places.append(place)
                            which.append(k)
                at = at + np.maximum(step, 1)
                live = at < stop
                at, stop = at[live], stop[live]
        return np.array(places, np.int64), np.array(which, np.int64)


def word_runs(items: pa.Table, window: int = WINDOW) -> dict[bytes, list[str]]:
    """Each distinct run of words with the ids of its items; an item without an id adds its runs only."""
    runs: dict[bytes, set[str]] = {}
    for batch in items.to_batches():
        data, starts = folded_words(*utf8_bytes(batch.column("text")))
        for k, item in enumerate(batch.column("item_id").to_pylist()):
            words = data[starts[k] : starts[k + 1]].tobytes().strip(b"\0 ").split()
            if not words:
                continue
            for first in range(max(len(words) - window, 0) + 1):
                runs.setdefault(b" ".join(words[first : first + window]), set()).update([] if item is None else [str(item)])
    return {run: sorted(ids) for run, ids in runs.items()}


def mark_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """df with n_words, n_hit (words inside a benchmark run), items (ids of the items found, sorted) and
    contaminated (at least one word in 20 is hit).

    `benchmark` has item_id and text, and is shared with all tasks in parts of bounded size. Words of an item
    without an id are hit like any others, but `items` can't name it.
    """
    context = df.sparkSession.sparkContext
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // PART_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    parts = [context.broadcast(word_runs(items.where(part == k).toArrow(), window)) for k in range(count)]

    added = {"n_words": T.LongType(), "n_hit": T.LongType(), "items": T.ArrayType(T.StringType()), "contaminated": T.BooleanType()}
    kept = [f for f in df.schema if f.name not in added]
    names = [f.name for f in kept]

    def search(batches):
        ready = {}
        for batch, data, starts in text_slices(batches, text):
            words, starts = folded_words(data, starts)
            begins = np.flatnonzero((words[1:] > 32) & (words[:-1] <= 32)) + 1
            of_text = np.searchsorted(begins, starts)
            change = np.zeros(len(begins) + 1, np.int64)
            found = [set() for _ in range(batch.num_rows)]
            for k, shared in enumerate(parts):
                if k not in ready:
                    ready.clear()
                    runs = shared.value
                    ready[k] = RunSearch(list(runs)), list(runs.values()), np.array([r.count(b" ") + 1 for r in runs])
                search_runs, ids, lengths = ready[k]
                places, which = search_runs.find(words)
                if len(places):
                    first = np.searchsorted(begins, places)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + lengths[which], -1)
                    for row, run in {*zip(np.searchsorted(starts, places, "right") - 1, which)}:
                        found[row].update(ids[run])
            hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
            n_words, n_hit = np.diff(of_text), np.diff(hit[of_text])
            columns = [batch.column(n) for n in names] + [
                pa.array(n_words),
                pa.array(n_hit),
                pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                pa.array((n_hit > 0) & (20 * n_hit >= n_words)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    return df.select(*[F.col(f"`{n}`") for n in names]).mapInArrow(
        search, T.StructType([*kept, *[T.StructField(n, t) for n, t in added.items()]])
    )


def document_contamination(spark, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
