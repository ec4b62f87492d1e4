"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A window of text
that compresses better with the toxic dictionary resembles toxic text. A document is scored by
its best window and by its total gain, calibrated on labelled documents.

Plain letters compress too evenly for a few insults in a long text to show, so each word is
written as two 8-byte codes before compression: one for its first four bytes, which catches
endings never seen in training, and one for the whole word. Zstandard's own trainer makes three
dictionaries from such codes: one from windows of ordinary text, and one per class from the words
of its texts that are typical of it. A class dictionary is put before the first, which so lies at
the same distance in both, and ordinary words cost the same with either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import documents, labels, map_batches, stored
from logweave.llm.training import held_out, labelled_sample
from logweave.llm.words import Words, prefix_hashes, text_words

STEM_BYTES = 4
WINDOW_WORDS = 16
# The trainer sees this many windows of ordinary text, 256 bytes each.
SHARED_WINDOWS = 32_768
CLASS_CODES = 4096
# Bytes of each trained dictionary, and of the segments that the trainer picks for it.
SHARED_SIZE, SHARED_SEGMENT = 65_536, 64
CLASS_SIZE, CLASS_SEGMENT = 2048, 16
# A code is typical of a class if it is in 2% of its documents and 30 times as frequent as in the other.
TYPICAL_SHARE = 0.02
TYPICAL_LIFT = 30
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries of toxic and ordinary text, and weights for (1, best gain, total gain)."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float]


def _codes(words: Words) -> np.ndarray:
    return np.stack([prefix_hashes(words, STEM_BYTES), words.hashes], axis=1)


def _document_codes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary documents of the batch each code occurs."""
    label = batch.column("label").to_numpy()
    found, toxic = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, words in text_words(batch.column("text"), lower=True):
        codes = _codes(words)
        for i, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            own = np.unique(codes[start:stop])
            found.append(own)
            toxic.append(np.full(len(own), label[first + i], dtype=np.int64))
    codes, where = np.unique(np.concatenate(found), return_inverse=True)
    marked = np.bincount(where, np.concatenate(toxic), minlength=len(codes)).astype(np.int64)
    both = np.bincount(where, minlength=len(codes))
    yield pa.RecordBatch.from_arrays(
        [pa.array(codes.view(np.int64)), pa.array(marked), pa.array(both - marked)], ["code", "toxic", "ordinary"]
    )


def _ordinary_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The codes of each full window of the batch's texts."""
    for _, _, words in text_words(batch.column("text"), lower=True):
        codes = _codes(words)
        windows = [
            codes[at : at + WINDOW_WORDS].tobytes()
            for start, stop in zip(words.bounds[:-1], words.bounds[1:])
            for at in range(start, stop - WINDOW_WORDS + 1, WINDOW_WORDS)
        ]
        yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary())], ["sample"])


def _trained(samples: list[bytes], size: int, segment: int) -> bytes:
    """A dictionary trained on the samples; empty if they are too few for the trainer."""
    try:
        return zstandard.train_dictionary(size, sorted(samples), k=segment, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _train_dictionaries(training: DataFrame, typical: dict[int, np.ndarray]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary; each of their parts is trained in a task of its own.

    ``typical`` has the typical codes of each label.
    """

    def typical_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        label, kinds, samples = batch.column("label").to_numpy(), [], []
        for first, _, words in text_words(batch.column("text"), lower=True):
            codes = _codes(words)
            known = {kind: np.isin(codes.view(np.int64), own).any(axis=1) for kind, own in typical.items()}
            for i, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                kind = int(label[first + i])
                found = codes[start:stop][known[kind][start:stop]]
                if len(found):
                    kinds.append(kind)
                    samples.append(np.unique(found, axis=0).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(samples, pa.binary())], ["part", "sample"])

    def train(samples: pa.Table) -> pa.Table:
        part = samples.column("part")[0].as_py()
        size, segment = (CLASS_SIZE, CLASS_SEGMENT) if part in typical else (SHARED_SIZE, SHARED_SEGMENT)
        return pa.table({"part": pa.array([part], pa.int32()), "content": [_trained(samples.column("sample").to_pylist(), size, segment)]})

    windows = (
        map_batches(training.where("label = 0").select("text"), _ordinary_windows, "sample binary")
        .orderBy(F.xxhash64("sample"), "sample").limit(SHARED_WINDOWS).select(F.lit(-1).alias("part"), "sample")
    )
    samples = map_batches(training, typical_words, "part int, sample binary").union(windows)
    parts = {r.part: bytes(r.content) for r in samples.groupBy("part").applyInArrow(train, "part int, content binary").collect()}
    # zstandard ignores dictionaries of under 8 bytes; zeros never match a code.
    toxic, ordinary = (bytes(8) + parts.get(kind, b"") + parts.get(-1, b"") for kind in (1, 0))
    return toxic, ordinary


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=18, chain_log=17, search_log=4, min_match=6, target_length=0,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def compression_gains(texts: pa.Array, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text: the most bytes the toxic dictionary saves in a window, and the log of all its savings."""
    by_toxic, by_ordinary = _compressor(toxic), _compressor(ordinary)
    gains = np.zeros((len(texts), 2))
    for first, end, words in text_words(texts, lower=True):
        if not len(words.starts):
            continue
        counts = np.diff(words.bounds)
        windows = -(-counts // WINDOW_WORDS)
        owner = np.repeat(np.arange(len(counts)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = words.bounds[:-1][owner] + place * WINDOW_WORDS
        stop = np.minimum(start + WINDOW_WORDS, words.bounds[1:][owner])
        width = 2 * 8
        pieces = zstandard.BufferWithSegments(
            _codes(words).tobytes(), np.stack([start * width, (stop - start) * width], axis=1).astype(np.uint64).tobytes()
        )
        sizes = [np.array([len(x) for x in c.multi_compress_to_buffer(pieces, threads=0)]) for c in (by_ordinary, by_toxic)]
        saved = sizes[0] - sizes[1]
        np.maximum.at(gains[first:end, 0], owner, saved)
        gains[first:end, 1] = np.log1p(np.bincount(owner, np.maximum(saved - 2, 0), minlength=end - first))
    return gains


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + 0.1 * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_toxicity(docs: DataFrame, marks: DataFrame, rows: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model on about ``rows`` documents with a ``label`` of 1 (toxic) or 0 in ``marks``.

    Dictionaries come from three quarters of the sample, the calibration from the rest. Without
    toxic or ordinary documents every text gets the same score.
    """
    sample = labelled_sample(docs, marks, rows)
    calibrating = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    training = sample.where(~calibrating)
    counts = stored(
        map_batches(training, _document_codes, "code long, toxic long, ordinary long")
        .groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "codes",
    )
    size = {r.label: r["count"] for r in training.groupBy("label").count().collect()}

    def typical(own: str, other: str, n_own: int, n_other: int) -> np.ndarray:
        lift = (F.col(own) / max(1, n_own)) / ((F.col(other) + 0.5) / max(1, n_other))
        found = counts.where(F.col(own) >= max(3, TYPICAL_SHARE * n_own)).where(lift >= TYPICAL_LIFT)
        rows = found.orderBy(F.col(own).desc(), "code").limit(CLASS_CODES).select("code").collect()
        return np.array([r.code for r in rows], dtype=np.int64)

    contents = _train_dictionaries(training, {
        1: typical("toxic", "ordinary", size.get(1, 0), size.get(0, 0)),
        0: typical("ordinary", "toxic", size.get(0, 0), size.get(1, 0)),
    })

    def gains(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = compression_gains(batch.column("text"), *contents).round(1)
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["label", "best", "total"])

    points = (
        map_batches(sample.where(calibrating), gains, "label int, best double, total double")
        .groupBy("label", "best", "total").count().collect()
    )
    table = np.array([tuple(r) for r in points], dtype=float).reshape(-1, 4)
    weights = _fit_logistic(table[:, 1:3], table[:, 0], table[:, 3])
    return ToxicityModel(*contents, tuple(float(w) for w in weights))


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    gains = compression_gains(texts, model.toxic, model.ordinary)
    return 1 / (1 + np.exp(-np.clip(model.weights[0] + gains @ np.array(model.weights[1:]), -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores as an empty one."""

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch.column("text"), model))], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns, in one pass."""

    def clean(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch.filter(pa.array(_scores(batch.column("text"), model) < threshold))

    return map_batches(docs, clean, docs.schema)


def toxic_marks(marks: DataFrame) -> DataFrame:
    """Toxicity labels of the documents that may be learned from."""
    return marks.where(~held_out(F.col("doc_id"), 4, 2)).select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; ids with a CRC-32 of 2 modulo 4 are held out from training."""
    docs = documents(spark, folder)
    scored = score_toxicity(docs, train_toxicity(docs, toxic_marks(labels(spark, folder))))
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
