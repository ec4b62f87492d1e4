"""Documents that contain benchmark items, also with some words changed.

An item is found if some stretch of a document is within a word edit distance of it. Comparing
each stretch with each item is far too much, so:

1. An item with few edits keeps some run of words intact (pigeonhole). Only where a document has
   such a run of an item is there a window to look at: as long as the item, placed so
   that the runs lie on each other.
2. Windows and items go through a CGK embedding: a random walk copies each word once or
   twice, so that after an insertion or deletion the two copies soon fall into step again and
   edit distance becomes Hamming distance. Sampled positions of the walk form a hash key, and
   a window meets the items with an equal key. Walks are repeated until edited copies of the
   items themselves meet their originals at the target recall, in each class of lengths. If a class
   misses it, its windows meet all items of their length.
3. The pairs that met are confirmed with the exact edit distance.

The items are read in blocks of a fixed size. Each block is one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import documents, map_batches
from logweave.llm.words import mix, sequence_hashes, split_words, text_slices, text_words

EDIT_SHARE = 0.2
TARGET_RECALL = 0.99
SAMPLED = 3
MOST_WALKS = 128
EDITED_COPIES = 200
# In place of a walk: the key is the length alone.
BY_LENGTH = -1
LONGEST_RUN = 4
BLOCK_WORDS = 200_000
# Values that one embedding may hold at once.
EMBEDDED = 1 << 22


def _edits(n: int) -> int:
    return int(EDIT_SHARE * n)


def _run_length(n: int) -> int:
    """Words that stay together in some place of an ``n``-word item after the allowed edits."""
    k = _edits(n)
    return min(LONGEST_RUN, -(-(n - k) // (k + 1)))


def walk_keys(windows: np.ndarray, sizes: np.ndarray, walk: int) -> np.ndarray:
    """The bit-sampled key of each window under one random walk.

    ``windows`` has a row of word hashes per window, zero after its size and at least one column
    longer than the largest size.
    """
    if walk == BY_LENGTH:
        return mix(sizes.astype(np.uint64), 9000)
    rows, steps = np.arange(len(windows)), 2 * int(sizes.max(initial=0))
    copied = np.zeros((steps + 1, len(windows)), dtype=np.uint64)
    at = np.zeros(len(windows), dtype=np.int64)
    turns = mix(np.arange(steps, dtype=np.uint64), 1000 + walk) | np.uint64(1)
    for step in range(steps):
        word = windows[rows, at]
        copied[step] = word
        at += ((word * turns[step] >> np.uint64(63)) == 1) & (at < sizes)
    places = mix(np.arange(SAMPLED, dtype=np.uint64), 5000 + walk) >> np.uint64(11)
    key = np.full(len(windows), walk, dtype=np.uint64)
    for place in places:
        step = (place / 2.0**53 * 1.5 * sizes).astype(np.int64)
        key = mix(key * np.uint64(3) + copied[step, rows])
    return key


def _length_class(sizes: np.ndarray) -> np.ndarray:
    """Lengths between the same two powers of two are a class."""
    return np.frexp(sizes)[1]


def _padded(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of words per window, zero beyond its end."""
    column = np.arange(int(sizes.max(initial=0)) + 1)
    place = np.minimum(starts[:, None] + column, max(0, len(hashes) - 1))
    return np.where(column < sizes[:, None], hashes[place], np.uint64(0))


@dataclass
class ItemIndex:
    """A block of items, ready for lookup.

    ``runs`` maps each run length to the sorted run hashes with the offset and size of their
    item. ``walks`` are those of each class of lengths. ``keys`` and ``owners`` list every item's
    key in every walk of its class, sorted.
    """

    ids: list
    words: list[np.ndarray]
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    walks: dict[int, Sequence[int]]
    keys: np.ndarray
    owners: np.ndarray


def _needed_walks(items: list[np.ndarray]) -> Sequence[int]:
    """Walks in which edited copies of the items meet their originals at the target recall."""
    rng = np.random.default_rng(0)
    originals, copies = [], []
    items = items[:: max(1, len(items) // EDITED_COPIES)]
    for words in items * -(-EDITED_COPIES // len(items)):
        copy = list(words)
        for _ in range(_edits(len(words))):
            place, kind = rng.integers(len(copy)), rng.integers(3)
            if kind < 2:
                copy[place] = rng.integers(1, 1 << 63, dtype=np.uint64)
            if kind == 1:
                copy.insert(place, rng.integers(1, 1 << 63, dtype=np.uint64))
            if kind == 2 and len(copy) > 1:
                del copy[place]
        originals.append(words)
        copies.append(np.resize(np.array(copy + [0] * len(words), dtype=np.uint64), len(words)))
    sizes = np.array([len(x) for x in originals])
    starts = np.cumsum(sizes) - sizes
    a, b = (_padded(np.concatenate(x), starts, sizes) for x in (originals, copies))
    met = np.zeros(len(sizes), dtype=bool)
    for walk in range(MOST_WALKS):
        met |= walk_keys(a, sizes, walk) == walk_keys(b, sizes, walk)
        if met.mean() >= TARGET_RECALL:
            return range(walk + 1)
    return [BY_LENGTH]


def index_items(ids: list, texts: list[str]) -> ItemIndex:
    """Index one block of items; items without words must be left out."""
    words = [w.hashes[w.bounds[i] : w.bounds[i + 1]] for _, _, w in text_words(pa.array(texts, pa.string()), lower=True) for i in range(len(w.bounds) - 1)]
    runs: dict[int, list] = {}
    for item in words:
        length = _run_length(len(item))
        found = sequence_hashes(item, length)
        runs.setdefault(length, []).append((found, np.arange(len(found)), np.full(len(found), len(item))))
    tables = {}
    for length, parts in runs.items():
        table = np.unique(np.column_stack([np.concatenate(x).astype(np.uint64) for x in zip(*parts)]), axis=0)
        tables[length] = (table[:, 0].copy(), table[:, 1].astype(np.int64), table[:, 2].astype(np.int64))
    sizes = np.array([len(x) for x in words])
    starts, classes = np.cumsum(sizes) - sizes, _length_class(sizes)
    joined, walks, keys, owners = np.concatenate(words), {}, [], []
    for kind in np.unique(classes).tolist():
        own = np.flatnonzero(classes == kind)
        walks[kind] = _needed_walks([words[i] for i in own])
        padded = _padded(joined, starts[own], sizes[own])
        keys += [walk_keys(padded, sizes[own], walk) for walk in walks[kind]]
        owners += [own] * len(walks[kind])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(keys, kind="stable")
    return ItemIndex(ids, words, tables, walks, keys[order], owners[order])


def _matches(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``values`` and in the sorted ``table`` that hold equal values, every pair once."""
    first = np.searchsorted(table, values, side="left")
    count = np.searchsorted(table, values, side="right") - first
    where = np.repeat(np.arange(len(values)), count)
    return where, np.repeat(first, count) + np.arange(len(where)) - np.repeat(np.cumsum(count) - count, count)


def closest_stretch(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The least edit distance of ``item`` to a stretch of ``words``, and where that starts and ends."""
    width = len(words) + 1
    place = np.arange(width)
    # Cost and start in one number; of equal costs the latest start, so the shortest stretch, wins.
    best = width - 1 - place
    for word in item:
        row = best + width
        row[1:] = np.minimum(row[1:], best[:-1] + np.where(words == word, 0, width))
        best = np.minimum.accumulate(row - place * width) + place * width
    end = int(best.argmin())
    return int(best[end]) // width, width - 1 - int(best[end]) % width, end


def find_items(texts: pa.Array, index: ItemIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (row, item number, first word, end word, edits) for the best place of each item in each text."""
    present = np.zeros(1 << 20, dtype=bool)
    for hashes, _, _ in index.runs.values():
        present[hashes & np.uint64((1 << 20) - 1)] = True
    for first, _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, lower=True)
        windows = [np.zeros((0, 3), dtype=np.int64)]
        for length, (hashes, begins, sizes) in index.runs.items():
            here = sequence_hashes(words.hashes, length)
            near = np.flatnonzero(present[here & np.uint64((1 << 20) - 1)])
            where, entry = _matches(hashes, here[near])
            at = near[where]
            text = np.searchsorted(words.bounds, at, side="right") - 1
            start = np.maximum(at - begins[entry], words.bounds[text])
            windows.append(np.column_stack([text, start, sizes[entry]])[at + length <= words.bounds[text + 1]])
        windows = np.unique(np.concatenate(windows), axis=0)
        pairs = set()
        classes = _length_class(windows[:, 2])
        for kind, walks in index.walks.items():
            own = windows[classes == kind]
            chunk = max(1, EMBEDDED // (2 * int(own[:, 2].max(initial=1)) + 1))
            for i in range(0, len(own), chunk):
                text, start, size = own[i : i + chunk].T
                padded = _padded(words.hashes, start, np.minimum(size, words.bounds[text + 1] - start))
                padded = np.pad(padded, ((0, 0), (0, int(size.max()) + 1 - padded.shape[1])))
                for walk in walks:
                    where, entry = _matches(index.keys, walk_keys(padded, size, walk))
                    pairs.update(zip(text[where].tolist(), index.owners[entry].tolist(), start[where].tolist()))
        # Stretches of one text that overlap are compared with an item at once.
        stretches: list[list[int]] = []
        for text, owner, start in sorted(pairs):
            size = len(index.words[owner])
            begin = max(words.bounds[text], start - _edits(size))
            end = min(words.bounds[text + 1], start + size + _edits(size))
            if stretches and stretches[-1][:2] == [text, owner] and begin <= stretches[-1][3]:
                stretches[-1][3] = end
            else:
                stretches.append([text, owner, begin, end])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, owner, begin, end in stretches:
            edits, left, right = closest_stretch(index.words[owner], words.hashes[begin:end])
            shift = int(begin - words.bounds[text])
            found = (edits, shift + left, shift + right)
            if edits <= _edits(len(index.words[owner])):
                best[text, owner] = min(found, best.get((text, owner), found))
        for (text, owner), (edits, left, right) in sorted(best.items()):
            yield first + text, owner, left, right, edits


def _item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Index the items in blocks of about ``BLOCK_WORDS`` words, so the driver holds one at a time."""
    filled = items.select("item_id", "text").where(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")))
    ids, texts, size = [], [], 0
    for row in filled.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text.split())
        if size >= BLOCK_WORDS:
            yield index_items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield index_items(ids, texts)


FOUND = "doc_id long, item_id long, first_word long, end_word long, edits long"


def contaminations(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every benchmark item found in every document, at its best place.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Words are
    compared after lower-casing A to Z. Returns ``doc_id``, ``item_id``, ``first_word``,
    ``end_word`` (exclusive) and ``edits``, at most a fifth of the item's words.

    Null and empty texts match nothing, on either side. Each row of ``docs`` is searched by
    itself, so repeated rows give repeated results.
    """

    def search(index: ItemIndex):
        def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            found = list(find_items(batch.column("text"), index))
            ids = batch.column("doc_id").take(pa.array([x[0] for x in found], pa.int64()))
            named = pa.array([index.ids[x[1]] for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, named, *(pa.array([x[i] for x in found], pa.int64()) for i in (2, 3, 4))], ["doc_id", "item_id", "first_word", "end_word", "edits"])

        return rows

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parts = [map_batches(texts, search(index), FOUND) for index in _item_blocks(items)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], FOUND)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the rows that contain no benchmark item, with all their columns and without a shuffle."""

    def clean(index: ItemIndex):
        def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            keep = np.ones(batch.num_rows, dtype=bool)
            keep[[x[0] for x in find_items(batch.column("text"), index)]] = False
            yield batch.filter(pa.array(keep))

        return rows

    return reduce(lambda kept, index: map_batches(kept, clean(index), docs.schema), _item_blocks(items), docs)


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def document_contaminations(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminations(documents(spark, folder), benchmark(spark, folder))
