"""Exact nearest vectors by inner product, over a bit-sliced index.

The index cuts the vectors into blocks. In a block, every entry is quantised to its leading bits,
and bit i of all rows' entry j is one bitmap. For a query, bitmap arithmetic adds up these slices
for all rows at once, each shifted by the bits of the query's entry. The sums are bit-sliced too,
so the best rows are read off from the most significant slice downward. What the quantisation left
out bounds how wrong a sum can be. All rows within that bound of the best ones are compared by
their exact products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.config import session_settings
from logweave.llm.tables import embeddings, map_batches, stored
from logweave.llm.vectors import extent, matrix, whole_vectors

SCALE = 1024
SLICES = 8
# Vectors in a block of the index, and queries that are compared with it together.
BLOCK = 10_000
QUERY_BLOCK = 1000


def _index_blocks(width: int):
    def index(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not len(batch):
            return
        x = matrix(batch.column("x"), width)
        lowest = x.min(axis=0)
        above = x - lowest
        dropped = max(0, int(above.max(initial=0)).bit_length() - SLICES)
        above >>= dropped
        words = -(-len(x) // 64)
        slices = np.zeros((SLICES, width, words * 8), dtype=np.uint8)
        for i in range(SLICES):
            packed = np.packbits((above >> i & 1).astype(bool), axis=0, bitorder="little")
            slices[i, :, : len(packed)] = packed.T
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([dropped], pa.int32()),
                pa.array([lowest], pa.list_(pa.int64())),
                pa.array([slices.tobytes()], pa.binary()),
                pa.array([x.astype(np.int32).tobytes()], pa.binary()),
            ],
            ["ids", "dropped", "lowest", "slices", "entries"],
        )

    return index


def bit_sliced_index(vectors: DataFrame) -> DataFrame:
    """Store the index of ``vectors`` (``vec_id``, ``x``), one row per block of vectors.

    Vectors without an id are left out.
    """
    n, width = extent(vectors)
    schema = "ids array<long>, dropped int, lowest array<long>, slices binary, entries binary"
    rows = vectors.where("vec_id is not null").coalesce(1 + n // BLOCK)
    return stored(map_batches(rows, _index_blocks(width), schema), "bit-slices")


def _query_blocks(queries: DataFrame) -> DataFrame:
    """Queries in blocks: their ids and entries."""
    n, width = extent(queries)

    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), QUERY_BLOCK):
            part = batch.slice(start, QUERY_BLOCK)
            entries = matrix(part.column("x"), width).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([entries], pa.binary())],
                ["query_ids", "queries"],
            )

    rows = queries.where("vec_id is not null").coalesce(1 + n // BLOCK)
    return stored(map_batches(rows, pack, "query_ids array<long>, queries binary"), "queries")


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add numbers held as bitmaps; ``columns[i]`` has stacks of bitmaps that count 2^i each.

    A full adder turns three bitmaps into one of the same weight and one of the next, for
    a third of a stack at a time. Returns one bitmap per bit of the sums, the least significant first.
    """
    sums, i = [], 0
    while i < len(columns):
        stack = np.concatenate(columns[i]) if columns[i] else None
        while stack is not None and len(stack) > 1:
            if i + 1 == len(columns):
                columns.append([])
            third = max(1, len(stack) // 3)
            a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
            either = a ^ b
            if len(c):
                columns[i + 1].append(a & b | either & c)
                stack = np.concatenate([either ^ c, stack[3 * third :]])
            else:
                columns[i + 1].append(a & b)
                stack = either
        sums.append(stack)
        i += 1
    return sums


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def kth_largest(sums: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among ``rows``, found from the most significant slice downward."""
    value = 0
    for i in reversed(range(len(sums))):
        if sums[i] is None:
            continue
        ones = rows & sums[i]
        n = _count(ones)
        if n >= k:
            rows, value = ones, value | 1 << i
        else:
            rows, k = rows & ~sums[i], k - n
    return value


def at_least(sums: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Which of ``rows`` have a sum of ``value`` or more."""
    if value <= 0:
        return rows
    if value >> len(sums):
        return np.zeros_like(rows)
    more, equal = np.zeros_like(rows), rows
    for i in reversed(range(len(sums))):
        ones = np.zeros_like(rows) if sums[i] is None else sums[i]
        if value >> i & 1:
            equal = equal & ones
        else:
            more, equal = more | equal & ones, equal & ~ones
    return more | equal


class _Block:
    """One block of the index, ready to be searched."""

    def __init__(self, row: dict):
        self.ids = np.array(row["ids"], dtype=np.int64)
        self.lowest = np.array(row["lowest"], dtype=np.int64)
        self.dropped = row["dropped"]
        self.slices = np.frombuffer(row["slices"], dtype=np.uint64).reshape(SLICES, len(self.lowest), -1)
        self.entries = np.frombuffer(row["entries"], dtype=np.int32).reshape(len(self.ids), -1)
        self.every = np.packbits(np.arange(-(-len(self.ids) // 64) * 64) < len(self.ids), bitorder="little").view(np.uint64)

    def _sums(self, query: np.ndarray) -> list[np.ndarray | None]:
        """The quantised scores of all rows, bit-sliced.

        Entries under a negative weight count downward from the top, so that every summand is positive.
        """
        size = np.abs(query)
        flipped = np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None]
        weights = [np.flatnonzero(size >> b & 1) for b in range(int(size.max(initial=0)).bit_length())]
        columns = [[] for _ in range(SLICES + len(weights))]
        for i in range(SLICES):
            terms = self.slices[i] ^ flipped
            for b, used in enumerate(weights):
                if len(used):
                    columns[i + b].append(terms[used])
        return add_slices(columns)

    def best(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all rows that may be among the ``k`` best, without those below a score of ``least``."""
        rows = self.every.copy()
        for own in np.flatnonzero(self.ids == query_id):
            rows[own // 64] &= ~np.uint64(1 << int(own) % 64)
        # A score is start + 2^dropped * sum, or at most ``under`` less or ``over`` more.
        positive, negative = int(query[query > 0].sum()), -int(query[query < 0].sum())
        start = int(query @ self.lowest) - (negative * ((1 << SLICES) - 1) << self.dropped)
        over, under = positive * ((1 << self.dropped) - 1), negative * ((1 << self.dropped) - 1)
        sums = self._sums(query)
        floor = kth_largest(sums, rows, k) - (over + under >> self.dropped)
        if least is not None:
            floor = max(floor, -(start + over - least >> self.dropped))
        found = np.flatnonzero(np.unpackbits(at_least(sums, rows, floor).view(np.uint8), bitorder="little"))
        return self.entries[found] @ query, self.ids[found]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                block = _Block(row)
                queries = np.frombuffer(row["queries"], dtype=np.int64).reshape(len(row["query_ids"]), -1)
                # Entries that only one side has count as zero on the other.
                padded = np.zeros((len(queries), len(block.lowest)), dtype=np.int64)
                shared = min(padded.shape[1], queries.shape[1])
                padded[:, :shared] = queries[:, :shared]
                for query_id, query in zip(row["query_ids"], padded):
                    scores, ids = best.get(query_id, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    more = block.best(query_id, query, k, int(scores[-1]) if len(scores) == k else None)
                    scores, ids = np.concatenate([scores, more[0]]), np.concatenate([ids, more[1]])
                    order = np.lexsort((ids, -scores))[:k]
                    best[query_id] = scores[order], ids[order]
        for query_id, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"]
            )

    return search


def nearest(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of an index with the largest inner product with each query.

    ``queries`` has ``vec_id`` and ``x``; vectors with a query's own id are no candidates for it.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Where fewer than ``k`` vectors are left, all are returned. Of queries that repeat an
    id one is answered, the one with the smallest vector; queries without an id are left out.
    """
    blocks = _query_blocks(queries.groupBy("vec_id").agg(F.min("x").alias("x")))
    # A pair of blocks is some megabytes large. This join makes them one by one, and tasks take them so.
    pairs = index.hint("shuffle_replicate_nl").crossJoin(blocks)
    with session_settings(index.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        found = stored(pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long"), "nearest")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of the ``embeddings`` table."""
    vectors = whole_vectors(embeddings(spark, folder), SCALE)
    return nearest(bit_sliced_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)
