"""Embedding whitening: decorrelated components of unit variance.

The distinct vectors are gathered once. Spark sums them and then the products of their centred
entries, task by task, so the session only receives a covariance matrix. Its leading eigenvectors
come from spectral divide and conquer, and are broadcast to whiten every row in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.spectral import EPSILON, leading_eigenvectors
from logweave.llm.tables import embeddings, map_batches, stored
from logweave.llm.vectors import extent, matrix, whole_vectors

SCALE = 256
COMPONENTS = 4


def _totals(vectors: DataFrame, width: int, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum ``values``, an array for each batch of vectors, over all batches."""

    def sums(batches):
        total = None
        for batch in batches:
            part = values(matrix(batch.column("x"), width)).reshape(-1)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    places = vectors.select("x").mapInArrow(sums, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return places.orderBy("place").toPandas()["value"].to_numpy()


def _covariance(vectors: DataFrame, width: int, n: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of vectors that ``project`` centres."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = project(x)
        return centred.T @ centred

    flat = _totals(vectors, width, products, "double")
    side = round(len(flat) ** 0.5)
    return flat.reshape(side, side) / n


def whitened(vectors: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vectors`` (``vec_id``, ``embedding``) after scaling entries and rounding them down.

    Mean and covariance are those of the distinct vectors, so copies have no weight. Returns a row
    for each vector and each of the leading ``components``: ``vec_id``, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (the squared distance of n times the vector from the sum
    of all), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (the largest entry by which the covariance of the whitened vectors differs
    from the identity).

    Vectors that are null or have a null, infinite or NaN entry are left out. Shorter vectors are
    followed by zeros. There are never more components than entries. A component in which the
    vectors don't vary has null for ``whitened`` and takes no part in ``identity_error``.
    """
    rows = whole_vectors(vectors, scale)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    n, width = extent(distinct)
    # With no vectors, or only empty ones, there is nothing to sum and the result has no rows.
    total = _totals(distinct, width, lambda x: x.sum(axis=0), "long") if width else np.zeros(0, np.int64)
    mean = total / max(1, n)
    covariance = _covariance(distinct, width, n, lambda x: x - mean) if width else np.zeros((0, 0))
    axes = leading_eigenvectors(covariance, min(components, width))
    variance = np.einsum("ij,ik,kj->j", axes, covariance, axes)
    varies = variance > 8 * width * EPSILON * np.trace(covariance)
    weights = axes[:, varies] / np.sqrt(variance[varies])
    error = 0.0
    if varies.any():
        error = float(np.abs(_covariance(distinct, width, n, lambda x: (x - mean) @ weights) - np.eye(varies.sum())).max())
    explained = np.where(varies, variance, 0) / (np.trace(covariance) or 1)

    shared = vectors.sparkSession.sparkContext.broadcast((total, mean, weights, varies))

    def whiten(batch: pa.RecordBatch):
        total, mean, weights, varies = shared.value
        x = matrix(batch.column("x"), width)
        apart = x * n - total
        if width * int(np.abs(apart).max(initial=0)) ** 2 >= 1 << 63:
            apart = apart.astype(object)
        deviation = [int(d) for d in (apart * apart).sum(axis=1)]
        values = np.full((len(x), len(varies)), np.nan)
        values[:, varies] = (x - mean) @ weights
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(values), pa.list_(pa.float64()))],
            ["vec_id", "deviation", "values"],
        )

    found = map_batches(rows, whiten, "vec_id long, deviation decimal(38,0), values array<double>")
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("values").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.nanvl("value", F.lit(None)).alias("whitened"), F.get(shares, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of the ``embeddings`` table; a deviation beyond 64 bits is null."""
    return whitened(embeddings(spark, folder)).withColumn("deviation", F.col("deviation").try_cast("long"))
