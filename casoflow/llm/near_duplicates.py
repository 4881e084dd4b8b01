"""Join of near-equal texts: sets are split on sampled tokens until few are left to compare.

A text is the set of its runs of five words (lower case, letters and digits); a text of fewer words
is one run. Two texts are linked if the Jaccard similarity of their sets is 0.8 or more.

Sets are split recursively on sampled tokens. A run starts with all sets in one bucket; every bucket samples one
token place or more, 1 / 0.8 on average, and sends its sets to a smaller bucket for the token they have at each.
Two sets at the threshold so stay together in one bucket on average, however deep it lies, while others part.
A bucket is no longer split once it is small, or if its sets are so alike that further tokens wouldn't part
them. Runs are repeated until a pair at the threshold has met with the target probability. Deeper buckets take
more runs, but only of sets that were in a large bucket: any other pair has met in a small one by then.

All sets in a last bucket are compared by one-permutation sketches: 256 bins with the smallest hash of each, whose
equal part estimates the similarity (standard error 0.025 at 0.8, less for short texts). Sets whose estimate is at
most four standard errors below the threshold belong to one possible class.

In a possible class the whole sets of every pair are compared, which gives the links and their number.
Large buckets and classes are cut into blocks, and each two blocks are compared in a task of their own. It
returns a row per set and never one per pair, so the time grows with the square of a group's size, but the
rows only with the square over the size of a block.

Equal sets are joined as one, so copies cost nothing more. Links make classes by connected components.
Null and wordless texts are linked to nothing.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casoflow.llm.components import connected_components
from casoflow.llm.decontaminate import folded_words
from casoflow.llm.frequent_keys import with_labels
from casoflow.llm.text_bytes import mixed, text_slices, utf8_bytes
from casoflow.workspace import checkpoint_root

BINS = 256
RUN_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Splits before buckets are first counted (more for over 16 million sets), and the most there can be.
FIRST_DEPTH = 3
LAST_DEPTH = 12
#: Sets in a bucket that is not split again.
SMALL = 2048
#: Sketches by which a bucket is judged to be of one kind.
SAMPLES = 8
#: Four standard errors of an estimate from sketches.
MARGIN = 0.1
#: Sets in a block, and hashes in a block of whole sets. Groups of over 512 sets take up to four blocks anyway.
BLOCK_SETS = 2048
BLOCK_HASHES = 1 << 20

_POWERS = np.array([pow(0x100000001B3, k, 1 << 64) for k in range(64)], np.uint64)


def word_run_hashes(data: np.ndarray, starts: np.ndarray, length: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each run of words its text and its hash; texts of fewer words have one run of them all."""
    words, starts = folded_words(data, starts)
    inside = words > 32
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place = np.arange(len(words)) - np.repeat(np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(words)]])))
    hashes = mixed(np.add.reduceat(np.where(inside, (words + np.uint64(1)) * _POWERS[place & 63], np.uint64(0)), begins))
    bounds = np.searchsorted(begins, starts)
    counts = np.diff(bounds)
    texts = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(begins))  # words from this one to the text's end
    total = np.zeros(len(begins), np.uint64)
    for k in range(length):
        part = np.zeros_like(total)
        part[: len(part) - k] = hashes[k:]
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, part, np.uint64(0))
    whole = (left >= length) | ((np.repeat(counts, counts) < length) & (left == np.repeat(counts, counts)))
    return texts[whole], mixed(total[whole])


def sketches(texts: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Each text's smallest hash per bin, as a number from 1 to 255; 0 for bins without any."""
    keys = np.unique((texts.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    cells = (keys >> np.uint64(40)).astype(np.int64)
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    bins = np.zeros(count * BINS, np.uint64)
    bins[cells[first]] = (keys[first] & np.uint64((1 << 40) - 1)) | np.uint64(1)
    return np.where(bins > 0, mixed(bins) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).reshape(count, BINS)


def tokens_of(sketch: np.ndarray) -> np.ndarray:
    """A token for every bin of each sketch; an empty bin takes the next one's that has a hash, and the way there."""
    twice = np.where(np.concatenate([sketch, sketch], 1) > 0, np.arange(2 * BINS, dtype=np.int32), 2 * BINS - 1)
    following = np.minimum.accumulate(twice[:, ::-1], 1)[:, ::-1][:, :BINS]
    return np.take_along_axis(sketch, following % BINS, 1) + (following - np.arange(BINS, dtype=np.int32)) * 256


def split(tokens: np.ndarray, sets: np.ndarray, buckets: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Sends each set (a row of `tokens`) in a bucket to smaller ones: the sets, and their new buckets.

    The bucket's number decides which places are sampled, so all its sets are split by the same ones. There are
    1 / similarity places on average.
    """
    places, part = divmod(1 / similarity, 1)
    found = []
    for k in range(int(places) + 1):
        draw = mixed(buckets + np.uint64(k + 1))
        chosen = draw < np.uint64(part * (1 << 63)) * np.uint64(2) if k == places else slice(None)
        owners, draw = sets[chosen], draw[chosen]
        found.append((owners, mixed(draw + tokens[owners, draw % np.uint64(BINS)].astype(np.uint64))))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def runs_needed(depth: int, similarity: float, recall: float) -> int:
    """Runs after which two sets of this similarity have shared a bucket after `depth` splits, with this probability."""
    places, part = divmod(1 / similarity, 1)
    met = 1.0
    for _ in range(depth):
        met = 1 - (1 - similarity * met) ** places * (1 - part * similarity * met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _sketched(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, set_key (equal for equal sets), n_hashes and sketch of every text with words."""

    def sketch(batches):
        for batch, data, starts in text_slices(batches, text, 2 << 20):
            texts, hashes = word_run_hashes(data, starts)
            short = sketches(texts, hashes, batch.num_rows)
            order = np.lexsort((hashes, texts))
            texts, hashes = texts[order], hashes[order]
            new = np.ones(len(texts), bool)
            new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
            sums = np.zeros((batch.num_rows, 2), np.uint64)
            for k in range(2):
                np.add.at(sums[:, k], texts[new], mixed(hashes[new] + np.uint64(k)))
            worded = np.bincount(texts, minlength=batch.num_rows) > 0
            columns = [
                batch.column(doc_id).filter(pa.array(worded)),
                pa.array([row.tobytes() for row in sums[worded]], pa.binary()),
                pa.array(np.bincount(texts[new], minlength=batch.num_rows)[worded], pa.int64()),
                pa.array([row.tobytes() for row in short[worded]], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "n_hashes", "sketch"])

    kind = df.schema[doc_id].dataType.simpleString()
    return df.select(doc_id, text).mapInArrow(sketch, f"doc_id {kind}, set_key binary, n_hashes long, sketch binary")


def _split_rows(rows: DataFrame, similarity: float, runs: range | None = None, depth: int = 1) -> DataFrame:
    """id and group, a bucket `depth` splits below, for rows of id, sketch and, unless `runs` start here, group."""

    def work(batches):
        for whole in batches:
            for first in range(0, whole.num_rows, 4096):
                batch = whole.slice(first, 4096)
                data, _ = utf8_bytes(batch.column("sketch"))
                tokens, sets = tokens_of(data.reshape(-1, BINS)), np.arange(batch.num_rows)
                if runs is None:
                    buckets = batch.column("group").to_numpy().view(np.uint64)
                else:
                    buckets = np.repeat(mixed(np.array(runs, np.uint64) + np.uint64(1)), len(sets))
                    sets = np.tile(sets, len(runs))
                for _ in range(depth):
                    sets, buckets = split(tokens, sets, buckets, similarity)
                columns = [batch.column("id").take(pa.array(sets)), pa.array(buckets.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "group"])

    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, group long")


def _alike(rows: DataFrame, least: float) -> DataFrame:
    """The groups in rows (group, id, sketch) whose sets have at least this similarity on average, by a few of each."""

    def judge(batches):
        for batch in batches:
            data, _ = utf8_bytes(batch.column("samples").flatten())
            sampled = data.reshape(-1, SAMPLES, BINS)
            means = np.array([(_estimates(s, s).sum() - SAMPLES) / (SAMPLES * (SAMPLES - 1)) for s in sampled])
            yield pa.RecordBatch.from_arrays([batch.column("group").filter(pa.array(means >= least))], ["group"])

    samples = F.array(*[F.min_by("sketch", F.xxhash64("id", F.lit(k))) for k in range(SAMPLES)])
    return rows.groupBy("group").agg(samples.alias("samples")).mapInArrow(judge, "group long")


def _last_buckets(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """group, id and n (the group's sets) of all buckets with several sets that are not split again."""
    sketched = sets.select("id", "sketch")
    first_depth = max(FIRST_DEPTH, math.ceil(math.log(max(sets.count(), 1), 255)))
    deepest, done, last = first_depth, 0, []
    asked = sketched
    while done < (runs := runs_needed(deepest, similarity, recall)):
        rows, depth = _split_rows(asked, similarity, range(done, runs), first_depth).checkpoint(), first_depth
        while True:
            sizes = rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
            placed = rows.join(sizes, "group").select("group", "id", "n").checkpoint()
            large = placed.where(F.col("n") > SMALL)
            if depth >= LAST_DEPTH or large.isEmpty():
                last.append(placed)
                break
            if not done:
                done = runs
                asked = sketched.join(large.select("id").distinct(), "id", "left_semi").checkpoint()
            last.append(placed.where(F.col("n") <= SMALL))
            large = large.join(asked, "id")
            alike = _alike(large, similarity - MARGIN).checkpoint()
            last.append(placed.join(alike, "group", "left_semi"))
            rows, depth = _split_rows(large.join(alike, "group", "left_anti"), similarity).checkpoint(), depth + 1
            deepest = max(deepest, depth)
        done = runs
    return functools.reduce(DataFrame.unionByName, last)


def _estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity of the sets behind each sketch of a and each of b, less the bins that agree by chance."""
    empty_a, empty_b = a == 0, b == 0
    both_empty = empty_a.astype(np.float32) @ empty_b.astype(np.float32).T
    if len(a) * len(b) <= 1024:
        equal = (a[:, None] == b).sum(-1)
    else:
        equal = np.zeros((len(a), len(b)), np.uint16)
        columns = np.ascontiguousarray(b.T)
        for first in range(0, len(a), 32):
            part = np.ascontiguousarray(a[first : first + 32].T)
            for low in range(0, BINS, 128):
                total = np.zeros((part.shape[1], len(b)), np.uint8)
                for k in range(low, low + 128):
                    total += part[k][:, None] == columns[k]
                equal[first : first + 32] += total
    either = BINS - both_empty
    equal = equal - both_empty
    return (equal - (either - equal) / 254) / np.maximum(either, 1)


def similarities(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of each set of a and each of b; sets are arrays of different hashes."""
    sides = [a] if a is b else [a, b]
    sizes = [np.array([len(s) for s in side]) for side in sides]
    hashes, places = np.unique(np.concatenate([s for side in sides for s in side]), return_inverse=True)
    cut = int(sizes[0].sum())
    held = [np.bincount(p, minlength=len(hashes)) for p in ([places] if a is b else [places[:cut], places[cut:]])]
    shared = held[0] > 1 if a is b else (held[0] > 0) & (held[1] > 0)
    numbers = np.cumsum(shared) - 1  # hashes that only one set has add nothing to what two have in common
    entries = []
    for size, part in zip(sizes, [places] if a is b else [places[:cut], places[cut:]]):
        owners, kept = np.repeat(np.arange(len(size)), size), shared[part]
        owners, part = owners[kept], numbers[part[kept]]
        order = np.argsort(part, kind="stable")
        entries.append((owners[order], part[order]))
    common = np.zeros((len(a), len(b)))
    count = int(shared.sum())
    for first in range(0, count, 8192):
        width = min(8192, count - first)
        blocks = []
        for size, (owners, part) in zip(sizes, entries):
            chosen = slice(*np.searchsorted(part, [first, first + width]))
            block = np.zeros((len(size), width), np.float32)
            block[owners[chosen], part[chosen] - first] = 1
            blocks.append(block)
        common += blocks[0] @ blocks[-1].T
    return common / np.maximum(sizes[0][:, None] + sizes[-1] - common, 1)


def _roots(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column the first row that it hangs together with, or -1."""
    rows, columns = np.full(similar.shape[0], -1), np.full(similar.shape[1], -1)
    for root in np.flatnonzero(similar.any(1)):
        reached = np.array([root]) if rows[root] < 0 else []
        rows[reached] = root
        while len(reached):
            found = np.flatnonzero(similar[reached].any(0) & (columns < 0))
            columns[found] = root
            reached = np.flatnonzero(similar[:, found].any(1) & (rows < 0))
            rows[reached] = root
    return rows, columns


def _cells(batches):
    """Batches whose rows are in the order of their cells, and the bounds of the cells that are complete."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        parts = [b for b in (rest, batch) if b is not None and b.num_rows]
        if not parts:
            continue
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        cells = rows.column("cell").to_numpy()
        bounds = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        if batch is not None:
            bounds.pop()
            rest = rows.slice(bounds[-1])
        yield rows, bounds


def _similar_sketches(data: np.ndarray, starts: np.ndarray, a: slice, b: slice) -> np.ndarray:
    sketches = data.reshape(-1, BINS)
    return _estimates(sketches[a], sketches[b])


def _similar_sets(data: np.ndarray, starts: np.ndarray, a: slice, b: slice) -> np.ndarray:
    hashes, starts = data.view(np.uint64), starts // 8
    first = [hashes[starts[k] : starts[k + 1]] for k in range(a.start, a.stop)]
    return similarities(first, first if a == b else [hashes[starts[k] : starts[k + 1]] for k in range(b.start, b.stop)])


def _compare_blocks(members: DataFrame, compare, least: float) -> DataFrame:
    """Compares all members (group, blocks, id, value) of each group, which is cut into so many blocks.

    For each two blocks and each set in them that is similar to others: id, root (a set that it hangs
    together with) and n, the number of sets that it is similar to.
    """

    def work(batches):
        for rows, bounds in _cells(batches):
            sides, (data, starts) = rows.column("side").to_numpy(), utf8_bytes(rows.column("value"))
            found, roots, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, last in zip(bounds, bounds[1:]):
                middle = first + int(np.searchsorted(sides[first:last], 0))
                within = middle == first and sides[first] == 0
                a, b = (slice(first, last),) * 2 if within else (slice(first, middle), slice(middle, last))
                if a.start == a.stop or b.start == b.stop or last - first < 2:
                    continue
                similar = compare(data, starts, a, b) >= least - 1e-9
                if within:
                    np.fill_diagonal(similar, True)
                for side, root, n in zip((a, b), _roots(similar), (similar.sum(1) - within, similar.sum(0))):
                    linked = np.flatnonzero(n > 0)
                    found.append(side.start + linked)
                    roots.append(a.start + root[linked])
                    counts.append(n[linked])
                    if within:
                        break
            ids = rows.column("id")
            columns = [ids.take(pa.array(np.concatenate(found))), ids.take(pa.array(np.concatenate(roots)))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(counts), pa.int64())], ["id", "root", "n"])

    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    cells = dealt.select(cell.alias("cell"), F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "id", "value")
    kind = members.schema["id"].dataType.simpleString()
    return cells.repartition("cell").sortWithinPartitions("cell", "side").mapInArrow(work, f"id {kind}, root {kind}, n long")


def _blocks(sets):
    """The number of blocks for a group of so many sets, so that no task gets a large part of all."""
    return F.ceil(F.greatest(sets / BLOCK_SETS, F.least(sets / 512, F.lit(4))))


def _whole_sets(members: DataFrame, text: str) -> DataFrame:
    """members (group, blocks, id and text) with the hashes of their texts' word runs as `value`."""

    def hashed(batches):
        for batch, data, starts in text_slices(batches, text, 2 << 20):
            texts, hashes = word_run_hashes(data, starts)
            order = np.lexsort((hashes, texts))
            texts, hashes = texts[order], hashes[order]
            new = np.ones(len(texts), bool)
            new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
            texts, hashes = texts[new], hashes[new]
            bounds = np.searchsorted(texts, np.arange(batch.num_rows + 1))
            values = pa.array([hashes[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], values], [*names, "value"])

    names = ["group", "blocks", "id"]
    return members.select(*names, text).mapInArrow(hashed, members.select(*names).schema.add("value", "binary"))


def link_near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """doc_id, class_id (smallest id of the class) and n_links for every document.

    n_links counts the other texts in the class that the document's text is linked to; equal sets count as one.
    """
    checkpoint_root(df.sparkSession)
    documents = _sketched(df, doc_id, text).checkpoint()
    first = [F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("n_hashes").alias("n_hashes")]
    sets = documents.groupBy("set_key").agg(*first, F.first("sketch").alias("sketch")).checkpoint()

    buckets = _last_buckets(sets, similarity, recall).select("group", _blocks(F.col("n")).alias("blocks"), "id")
    met = buckets.join(sets.select("id", F.col("sketch").alias("value")), "id")
    near = _compare_blocks(met, _similar_sketches, similarity - MARGIN).where("id != root")
    possible = connected_components(near.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct().checkpoint())

    possible = possible.join(sets.select("id", "n_hashes"), "id").select("id", "n_hashes", F.xxhash64("component").alias("group"))
    blocks = F.greatest(_blocks(F.count("*")), F.ceil(F.sum("n_hashes") / BLOCK_HASHES))
    members = possible.join(possible.groupBy("group").agg(blocks.alias("blocks")), "group").select("group", "blocks", "id")
    texts = df.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(members, "id")
    linked = _compare_blocks(_whole_sets(texts, "text"), _similar_sets, similarity).checkpoint()

    counts = linked.groupBy("id").agg(F.sum("n").alias("n_links"))
    links = linked.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    classes = sets.select("set_key", "copies", "id").join(connected_components(links), "id", "left").join(counts, "id", "left")
    classes = classes.select("set_key", "copies", F.coalesce("component", "id").alias("class_id"), "n_links").checkpoint()
    known = with_labels(documents.select("doc_id", "set_key"), classes, "set_key").drop("set_key")
    every = df.select(F.col(doc_id).alias("doc_id")).join(known, "doc_id", "left")
    return every.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """The class of near-equal documents that each document belongs to."""
    return link_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
