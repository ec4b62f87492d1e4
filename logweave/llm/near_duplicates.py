"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

Two documents are linked when the sets of their five-word shingles have a Jaccard similarity of
at least a threshold. A document's signature holds 64 MinHash values cut to 16 bits. Linked
documents differ in few of these symbols, so signatures are joined by Hamming distance:

1. The signature is cut into chunks. If two signatures differ in at most ``max_distance``
   symbols, then, by the pigeonhole principle, some chunk differs in at most one. Each chunk is
   indexed once per symbol with that symbol left out, so such a pair always shares a key.
2. Documents that share a key with another text get their full shingle sets. If too many of a
   document's shingles occur in no other such document, no partner can reach the threshold, and
   it leaves the join. In a large family of edited copies this removes the strongly edited ones
   in linear time.
3. Under each key every document is compared with one hub, the document whose signature agrees most
   with those of all others. It is nearest to the common original, and connects a family with one
   comparison per member. A member that is still apart from the hub shares too little with it. It
   stays only if what it shares with any other document leaves room for a link with the smallest
   document under the key. It is then compared with the others by how both differ from the hub,
   which tells exactly what they share.
4. Groups are the connected components of all links.

Texts with equal shingle sets are joined as one text, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.tables import documents, map_batches, stored
from logweave.llm.words import mix, sequence_hashes, text_words

SHINGLE_WORDS = 5
SYMBOLS = 64
SYMBOL_BITS = 16
# At a similarity of 0.85, 9.6 of 64 symbols differ on average, with a deviation of 2.9.
MAX_DISTANCE = 21

_MULTIPLIERS = mix(np.arange(SYMBOLS, dtype=np.uint64), 7) | np.uint64(1)
_ROWS = 4096

INDEX_SCHEMA = "doc_id long, n_shingles long, digest binary, keys array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle of all its words."""
    for first, end, words in text_words(texts, lower=True):
        shingles = sequence_hashes(words.hashes, SHINGLE_WORDS)
        for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
            count = stop - start
            if count >= SHINGLE_WORDS:
                yield np.unique(shingles[start : stop - SHINGLE_WORDS + 1])
            else:
                yield sequence_hashes(words.hashes[start:stop], int(count)) if count else shingles[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash symbols of one set."""
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), _ROWS):
        values = shingles[i : i + _ROWS, None] * _MULTIPLIERS
        values ^= values >> np.uint64(32)
        np.minimum(lowest, values.min(axis=0), out=lowest)
    return mix(lowest) & np.uint64((1 << SYMBOL_BITS) - 1)


def chunk_keys(signatures: np.ndarray, max_distance: int) -> np.ndarray:
    """One key per symbol: its chunk with that symbol left out, so one error in a chunk is allowed."""
    chunks = max_distance // 2 + 1
    values = mix(signatures + (np.arange(SYMBOLS, dtype=np.uint64) << np.uint64(32)), 11)
    keys = np.empty_like(values)
    for columns in np.array_split(np.arange(SYMBOLS), chunks):
        rest = values[:, columns].sum(axis=1, dtype=np.uint64)[:, None] - values[:, columns]
        keys[:, columns] = mix(rest + columns.astype(np.uint64), 13)
    return keys


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values.reshape(-1).view(np.int64))


def index_rows(max_distance: int):
    """A function that describes a batch of texts by the columns of ``INDEX_SCHEMA``."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            digests.append(
                int(shingles.sum(dtype=np.uint64)).to_bytes(8, "little")
                + int(np.bitwise_xor.reduce(mix(shingles, 17))).to_bytes(8, "little")
            )
            signatures.append(_signature(shingles))
        keys = chunk_keys(np.array(signatures, dtype=np.uint64).reshape(-1, SYMBOLS), max_distance)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys)],
            ["doc_id", "n_shingles", "digest", "keys"],
        )

    return rows


def _set_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sets = list(shingle_sets(batch.column("text")))
    packed = np.array([_signature(s) for s in sets], dtype=np.uint64).reshape(len(sets), -1, 4)
    packed = (packed << (np.arange(4, dtype=np.uint64) * np.uint64(SYMBOL_BITS))).sum(axis=2, dtype=np.uint64)
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
    yield pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values), _lists(packed)],
        ["doc_id", "shingles", "signature"],
    )


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare documents with their hubs: ``common`` shingles, those the document lacks and its ``further`` ones."""
    left = sets.select("doc_id", F.col("shingles").alias("own_set"))
    right = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_set"))
    further = F.array_except("own_set", "hub_set").alias("further")
    return pairs.join(left, "doc_id").join(right, "hub").select(
        "doc_id", "hub", F.array_except("hub_set", "own_set").alias("lacking"), further,
        F.size("own_set").alias("size"), F.size("hub_set").alias("hub_size"),
    ).withColumn("common", F.col("size") - F.size("further"))


def _similar(common: Column, total: Column, percent: int) -> Column:
    """Whether two sets with ``common`` shared members and ``total`` in both reach the similarity."""
    return common * 100 >= (total - common) * percent


def _linkable(sets: DataFrame, percent: int) -> DataFrame:
    """Leave out documents with too many shingles of their ``own`` to be linked with any other."""
    own = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("documents"), F.min("doc_id").alias("doc_id"))
        .where("documents = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    size = F.size("shingles")
    return stored(
        sets.join(own, "doc_id", "left").na.fill(0, ["own"]).where((size - F.col("own")) * 100 >= size * percent),
        "linkable",
    )


def _central(sets: DataFrame) -> DataFrame:
    """How many parts of each document's signature agree with those of all documents, in total."""
    parts = sets.select("doc_id", F.posexplode("signature").alias("place", "part"))
    counts = parts.groupBy("place", "part").agg(F.count("*").alias("agreeing"))
    return parts.join(counts, ["place", "part"]).groupBy("doc_id").agg(F.sum("agreeing").alias("central"))


def near_duplicate_links(docs: DataFrame, texts: DataFrame, percent: int, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every pair of different shingle sets above the similarity.

    ``texts`` has one row per distinct shingle set: ``doc_id`` and its index ``keys``. Documents
    that are linked through others get no link of their own.
    """
    indexed = texts.select("doc_id", F.explode("keys").alias("key"))
    shared = indexed.groupBy("key").count().where("count > 1").select("key")
    members = stored(indexed.join(shared, "key", "left_semi"), "members")
    near = docs.select("doc_id", "text").join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(map_batches(near, _set_rows, "doc_id long, shingles array<long>, signature array<long>"), "sets")
    # What only a removed document shared is a document's own in the second count.
    linkable = _linkable(_linkable(sets, percent).drop("own"), percent)

    size = F.size("shingles")
    profile = linkable.select("doc_id", "own", size.alias("size"))
    buckets = members.join(profile.select("doc_id", "size").join(_central(linkable), "doc_id"), "doc_id")
    hubs = buckets.groupBy("key").agg(F.max(F.struct("central", "doc_id"))["doc_id"].alias("hub"), F.min("size").alias("smallest"))
    placed = stored(buckets.join(hubs, "key").select("key", "doc_id", "hub", "smallest"), "placed")
    to_hub = placed.where("doc_id != hub").select("doc_id", "hub").distinct()
    compared = stored(_compared(to_hub, linkable), "compared")
    linked = compared.where(_similar(F.col("common"), F.col("size") + F.col("hub_size"), percent))
    links = linked.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))

    labels = connected_components(links).withColumnRenamed("node", "doc_id")
    labelled = stored(
        profile.join(labels, "doc_id", "left").select("doc_id", "own", F.coalesce("component", "doc_id").alias("label")), "labelled"
    )
    homes = labelled.select(F.col("doc_id").alias("hub"), F.col("label").alias("home"))
    # Shingles that a document shares with others, but not with the hub.
    other = F.greatest(F.lit(0), F.size("further") - F.col("own"))
    differences = stored(compared.join(labelled, "doc_id").join(homes, "hub").withColumn("other", other), "differences")
    away = differences.where("label != home").select("doc_id", "hub", "label", "size", "common", "other")
    apart = placed.join(away, ["doc_id", "hub"]).where(
        _similar(F.least("size", F.col("common") + F.col("other")), F.col("size") + F.col("smallest"), percent)
    )
    apart = stored(apart.select("key", "doc_id", "hub"), "apart")
    near_apart = placed.join(apart.select("key").distinct(), "key", "left_semi").select("key", "doc_id", "hub")
    x = apart.join(differences, ["doc_id", "hub"]).alias("x")
    y = near_apart.join(differences, ["doc_id", "hub"]).alias("y")
    # Two documents share what neither lacks of the hub, and what both have besides.
    both = F.col("x.common") + F.col("y.common") - F.col("x.hub_size")
    shared = both + F.size(F.array_intersect("x.lacking", "y.lacking")) + F.size(F.array_intersect("x.further", "y.further"))
    most = F.least("x.common", "y.common") + F.least("x.other", "y.other")
    total = F.col("x.size") + F.col("y.size")
    rest = x.join(
        y,
        (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label"))
        & _similar(F.least(most, "x.size", "y.size"), total, percent) & _similar(shared, total, percent),
    )
    return links.union(rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))


def near_duplicates(docs: DataFrame, percent: int = 85, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group the documents whose five-word shingles overlap by at least ``percent``.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links reach, itself
    included) and ``kept`` (the document with that id). ``max_distance`` is the number of
    differing signature symbols up to which no pair is missed.

    Null and empty texts and texts of white space have no shingles and link with nothing. Equal
    texts are linked. Rows that repeat a doc_id count as one document with all their texts. Rows
    without a doc_id link with nothing; they are kept, with a null component.
    """
    index = stored(
        map_batches(
            docs.select(F.col("doc_id").cast("long"), "text"),
            index_rows(max_distance),
            INDEX_SCHEMA,
        ),
        "signatures",
    )
    filled = index.where("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    texts = filled.join(
        sets.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"], "left_semi"
    )
    links = near_duplicate_links(docs, texts, percent, max_distance)
    components = connected_components(links).select(F.col("node").alias("first"), F.col("component").alias("reached"))
    groups = sets.join(components, "first", "left").where("copies > 1 or reached is not null")
    found = groups.select("digest", F.coalesce("reached", "first").alias("group_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("group_id"))
    return (
        index.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    A lower ``percent`` needs a larger ``max_distance``, as linked documents then differ in more symbols.
    """
    dropped = near_duplicates(docs, percent, max_distance).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(documents(spark, folder))
