"""Passages that occur more than once in a corpus, found with full-text indexes.

Every window of ``WINDOW`` words is looked up in a compressed index of the text that could hold it
again. One index of the whole corpus would not fit a task, and streaming the corpus past many
indexes would not scale, so the text is dealt to shards by content: a window belongs to the
smallest hash among its ``ANCHOR``-word sequences, its anchor. Equal windows have equal anchors
and meet in one shard. Neighbouring windows mostly share the place of their anchor and travel as one
run of words.

1. Anchors are counted. A run whose anchor is at one place only has no repeated window and stays behind.
2. Equal runs are joined into one, with their number as its weight.
3. A passage in very many documents gives its anchors as many different runs, which together could
   outgrow a shard. Such runs are cut into their windows, which are dealt by their whole content, and
   equal ones are joined in turn.
4. Each shard indexes its runs and searches the windows of those runs that stand for one place.
5. The repeated windows go back to all documents of their run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.fm_index import WordIndex
from logweave.llm.tables import documents, map_batches, stored
from logweave.llm.words import Words, mix, sequence_hashes, text_words

WINDOW = 35
ANCHOR = 8
SHARD_WORDS = 200_000

RUNS = "key long, anchor long, digest long, first int, windows int"


def _places_of_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first smallest of each ``width`` consecutive values is."""
    best, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        done += step
    return best


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of every run in some texts."""
    if len(words.hashes) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    hashes = sequence_hashes(words.hashes, ANCHOR)
    anchors = _places_of_minimum(hashes, WINDOW - ANCHOR + 1)
    ends = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(ends, words.bounds[1:-1], 1)
    text = np.cumsum(ends[:-1])
    inside = text[: len(anchors)] == text[WINDOW - 1 :]
    new = np.ones(len(anchors), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1 : len(anchors)] != text[: len(anchors) - 1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    stops = np.concatenate([np.flatnonzero(new | ~inside), [len(anchors)]])
    return starts, stops[np.searchsorted(stops, starts, side="right")] - starts, hashes[anchors[starts]]


def _run_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    keys = batch.column("key").to_numpy()
    for first, _, words in text_words(batch.column("text")):
        starts, windows, anchors = _runs(words)
        # A rolling sum of the words, each times a power for its place, tells equal runs apart.
        powers = np.cumprod(np.full(len(words.hashes) + 1, 0xD1342543DE82EF95, dtype=np.uint64))
        inverse = np.cumprod(np.full(len(words.hashes) + 1, pow(0xD1342543DE82EF95, -1, 1 << 64), dtype=np.uint64))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * powers[:-1])])
        digests = mix((total[starts + windows + WINDOW - 1] - total[starts]) * inverse[starts] + windows.astype(np.uint64))
        text = np.searchsorted(words.bounds, starts, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys[first + text]), pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64)),
                pa.array((starts - words.bounds[text]).astype(np.int32)), pa.array(windows.astype(np.int32)),
            ],
            ["key", "anchor", "digest", "first", "windows"],
        )


def _run_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The words of the wanted runs of each document."""
    wanted = batch.column("runs").to_pylist()
    for first, end, words in text_words(batch.column("text")):
        rows = [
            (run["anchor"], run["digest"], run["copies"], words.hashes[begin + run["first"] : begin + run["first"] + run["windows"] + WINDOW - 1].tobytes())
            for runs, begin in zip(wanted[first:end], words.bounds) for run in runs
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["anchor", "digest", "copies", "words"],
        )


def _single_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Every window of each run, with its place ``low`` in the run and a hash of its words."""
    for anchor, digest, copies, run in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "copies", "words"))):
        hashes = sequence_hashes(np.frombuffer(run, dtype=np.uint64), WINDOW).view(np.int64)
        n, size = len(hashes), 8 * WINDOW
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([anchor] * n, pa.int64()), pa.array([digest] * n, pa.int64()), pa.array([copies] * n, pa.int64()),
                pa.array(range(n), pa.int32()), pa.array(hashes), pa.array([run[8 * i : 8 * i + size] for i in range(n)], pa.binary()),
            ],
            ["anchor", "digest", "copies", "low", "window", "words"],
        )


def _search_shard(shard: pa.Table) -> pa.Table:
    """Which windows of the shard's runs occur again, as stretches ``low`` to ``high`` (exclusive)."""
    words = [np.frombuffer(w, dtype=np.uint64) for w in shard.column("words").to_pylist()]
    copies = shard.column("copies").to_numpy()
    index = WordIndex(words, copies, WINDOW)
    windows = np.array([len(w) for w in words]) - WINDOW + 1
    run = np.repeat(np.arange(len(words)), windows)
    place = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    again = copies[run] > 1
    again[~again] = index.repeated(index.starts[run[~again]] + place[~again], WINDOW)
    begins = again & np.concatenate([[True], ~again[:-1] | (run[1:] != run[:-1])])
    stops = again & np.concatenate([~again[1:] | (run[1:] != run[:-1]), [True]])
    found = run[begins]
    return pa.table({
        "anchor": shard.column("anchor").take(pa.array(found)), "digest": shard.column("digest").take(pa.array(found)),
        "low": pa.array(place[begins], pa.int32()), "high": pa.array(place[stops] + 1, pa.int32()),
    })


def _remove(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its repeated windows cover."""
    repeats = batch.column("repeats").to_pylist()
    for first, end, words in text_words(batch.column("text")):
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        for found, begin in zip(repeats[first:end], words.bounds):
            for stretch in found or ():
                change[begin + stretch["low"]] += 1
                change[begin + stretch["high"] + WINDOW - 1] -= 1
        kept = np.cumsum(change[:-1]) == 0
        count = np.diff(words.bounds)
        before = np.concatenate([[0], np.cumsum(kept)])
        left = np.diff(before[words.bounds])
        # Kept words side by side, each followed by a space.
        starts, sizes = words.starts[kept], words.ends[kept] - words.starts[kept] + 1
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        joined = np.append(words.data, np.uint8(32))[source]
        joined[offsets[1:] - 1] = 32
        edges = offsets[before[words.bounds]]
        texts = [joined[a : max(a, b - 1)].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id")[first:end], pa.array(count, pa.int64()), pa.array(count - left, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _repeated_windows(sequences: DataFrame, shard_words: int) -> DataFrame:
    """The repeated windows of all runs, as stretches ``low`` to ``high`` of a run."""
    sizes = sequences.groupBy("anchor").agg(F.sum(F.length("words")).alias("size"))
    large = stored(sizes.where(F.col("size") > 8 * shard_words).select("anchor"), "large")
    schema = "anchor long, digest long, copies long, low int, window long, words binary"
    windows = stored(map_batches(sequences.join(large, "anchor", "left_semi"), _single_windows, schema), "windows")
    joined = windows.groupBy("window", "words").agg(F.sum("copies").alias("copies"))
    indexed = sequences.join(large, "anchor", "left_anti").unionByName(
        joined.select(F.col("window").alias("anchor"), F.col("window").alias("digest"), "copies", "words")
    )
    shards = 1 + (indexed.agg(F.sum(F.length("words"))).first()[0] or 0) // (8 * shard_words)
    found = stored(
        indexed.withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy("shard")
        .applyInArrow(_search_shard, "anchor long, digest long, low int, high int"),
        "repeated",
    )
    single = found.select(F.col("anchor").alias("window")).distinct()
    cut = windows.join(single, "window", "left_semi").select("anchor", "digest", "low", (F.col("low") + 1).alias("high"))
    return found.unionByName(cut)


def remove_repeated_passages(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Remove every word that is in a window of 35 words which occurs anywhere else in ``docs``.

    Words are compared as they are. A repetition within one document counts, and all its places
    are removed. Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by single spaces. Null texts count as empty; texts of
    fewer than 35 words are kept whole. Repeated rows are repetitions like any other.
    ``shard_words`` is about how many words one task indexes.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    runs = map_batches(texts.select("key", "text"), _run_rows, RUNS)
    repeated = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    runs = stored(runs.join(repeated, "anchor", "left_semi"), "runs")

    groups = runs.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "windows")).alias("place")
    )
    wanted = groups.groupBy("place.key").agg(
        F.collect_list(F.struct("anchor", "digest", "copies", "place.first", "place.windows")).alias("runs")
    )
    sources = texts.select("key", "text").join(wanted, "key").dropDuplicates(["key"])
    sequences = stored(map_batches(sources, _run_words, "anchor long, digest long, copies long, words binary"), "sequences")
    found = _repeated_windows(sequences, shard_words)
    repeats = (
        runs.join(found, ["anchor", "digest"]).select("key", (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))
        .distinct().groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("repeats"))
    )
    return map_batches(
        texts.join(repeats, "key", "left").select("doc_id", "text", "repeats"), _remove,
        "doc_id long, n_words long, n_removed long, kept_text string",
    )


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in the ``documents`` table without its repeated passages, with a digest of the text."""
    kept = remove_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
