"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of statistics about its letters, words and repetition, changed
to scales on which they spread evenly. Each class is a Gaussian over these statistics. Its
covariance is shrunk towards its diagonal, so that few or nearly constant samples stay
well-conditioned. The score compares the two log densities, with Mahalanobis distances from the
Cholesky factors computed once in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import documents, labels, map_batches
from logweave.llm.training import held_out, labelled_sample
from logweave.llm.words import sequence_hashes, text_words

SHRINKAGE = 0.1
FLOOR = 1e-3
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.5

_UPPER, _LOWER, _DIGIT, _MARK, _SYMBOL, _OTHER = range(6)
_KIND = np.full(256, _OTHER)
_KIND[65:91] = _UPPER
_KIND[97:123] = _LOWER
_KIND[48:58] = _DIGIT
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = _MARK
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = _SYMBOL
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = -1


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 and 1): mean, inverse Cholesky factor, and log prior less half the log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The log odds of a share, with one half added to each side; 0 for an empty text."""
    return np.log((part + 0.5) / (whole - part + 0.5))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    rows = [np.zeros((0, 10))]
    for _, _, words in text_words(texts):
        bounds, count = words.bounds, np.diff(words.bounds).astype(float)
        n = len(count)
        owner = np.repeat(np.arange(n), np.diff(bounds))
        per_text = lambda values: np.bincount(owner, values, minlength=n)[:n]
        kinds = _KIND[words.data]
        counted = {}
        for kind in (_UPPER, _LOWER, _DIGIT, _MARK, _SYMBOL):
            running = np.concatenate([[0], np.cumsum(kinds == kind)])
            counted[kind] = per_text(running[words.ends] - running[words.starts])
        length = per_text(words.ends - words.starts)
        repeats = np.zeros(len(owner))
        repeats[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        triples = sequence_hashes(words.hashes, 3)
        distinct, distinct_triples = np.zeros(n), np.zeros(n)
        for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
            distinct[i] = len(np.unique(words.hashes[start:stop]))
            distinct_triples[i] = len(np.unique(triples[start : max(start, stop - 2)]))
        letters = counted[_UPPER] + counted[_LOWER]
        rows.append(np.column_stack([
            np.log1p(count),
            np.log1p(length / np.maximum(count, 1)),
            _share(counted[_UPPER], letters),
            _share(counted[_DIGIT], length),
            _share(counted[_MARK], length),
            _share(counted[_SYMBOL], length),
            _share(letters, length),
            _share(per_text(repeats), count),
            np.log((distinct + 1) / (np.sqrt(count) + 1)),
            _share(np.maximum(count - 2, 0) - distinct_triples, np.maximum(count - 2, 0)),
        ]))
    return np.concatenate(rows)


def _statistic_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    values = pa.array(list(text_statistics(batch.column("text"))), pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([batch.column("label"), values], ["label", "statistics"])


def train_quality(docs: DataFrame, marks: DataFrame, rows: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit the two Gaussians on about ``rows`` documents with a ``label`` of 1 (good) or 0 in ``marks``.

    A class without samples takes the other's shape, so that only the priors decide.
    """
    sample = map_batches(labelled_sample(docs, marks, rows), _statistic_rows, "label int, statistics array<double>").collect()
    label = np.array([r.label for r in sample], dtype=int)
    values = np.array([r.statistics for r in sample]).reshape(-1, text_statistics(pa.array([""])).shape[1])
    if not len(values):
        label, values = np.array([0, 1]), text_statistics(pa.array(["", ""]))
    means, factors, offsets = [], [], []
    for kind in (0, 1):
        own = values[label == kind] if (label == kind).any() else values
        centred = own - own.mean(axis=0)
        covariance = centred.T @ centred / len(own)
        spread = np.diag(np.diag(covariance) + FLOOR)
        lower = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * spread + FLOOR * np.eye(len(spread)))
        means.append(own.mean(axis=0))
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(((label == kind).sum() + 1) / (len(label) + 2)) - np.log(np.diag(lower)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(offsets))


def quality_scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The probability that each text is good."""
    values = text_statistics(texts)
    density = [
        offset - 0.5 * (((values - mean) @ factor.T) ** 2).sum(axis=1)
        for mean, factor, offset in zip(model.means, model.factors, model.offsets)
    ]
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores as an empty one."""

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality_scores(batch.column("text"), model))], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; ids with a CRC-32 of 1 modulo 3 are held out from training."""
    docs, marks = documents(spark, folder), labels(spark, folder)
    known = marks.where(~held_out(F.col("doc_id"), 3, 1)).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, train_quality(docs, known)).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
