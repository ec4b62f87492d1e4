"""Mixing sources to target weights by temperature.

Natural token shares favour the largest source. Raising them to an exponent between 0 and 1 and
normalising again flattens them: 1 keeps the natural shares, 0 gives every source the same. The
exponent is bisected until the weights reach a target entropy, unless a small source would then be
repeated too often; in that case the repetition limit sets it.

The weights are realised as block permutations. The documents of a source are dealt into blocks
by hash, and each pass over the source visits its blocks in another order. A source
that is due 2.4 passes gets two whole passes and 0.4 of a third, which ends inside one
block. No task sees more than one block of documents or the list of blocks of one source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tables import documents, stored

BLOCKS = 4096
STEPS = 32

WORDS = r"[^\x20\x09-\x0D]+"


def _spread(tokens: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float]]:
    """For each exponent: the entropy of the weights, and the log of the most repetitions of a source.

    Repetitions assume a budget of all tokens; another budget shifts the log by a constant.
    """
    share = F.log(F.col("tokens") / F.col("all"))
    sums = (
        tokens.withColumn("exponent", F.explode(F.array(*[F.lit(float(e)) for e in exponents])))
        .withColumn("power", F.exp(share * F.col("exponent")))
        .groupBy("exponent").agg(
            F.sum("power").alias("total"),
            F.sum(share * F.col("exponent") * F.col("power")).alias("moment"),
            F.max(share * (F.col("exponent") - 1)).alias("most"),
        )
    )
    return {r.exponent: (math.log(r.total) - r.moment / r.total, r.most - math.log(r.total)) for r in sums.collect()}


def temperature(tokens: DataFrame, evenness: float, most_repeats: float, budget_share: float = 1.0) -> float:
    """The exponent that gives the sources the target entropy within the repetition limit.

    ``tokens`` has one row per source: ``tokens`` (over 0) and ``all``, their total. ``evenness``
    is the target entropy as a share of its maximum. Both measures fall as the exponent rises,
    so the answer is the largest exponent that is even enough, or the smallest
    that repeats no source too often if that is larger. Each step measures several exponents in
    one small aggregate.
    """
    target = evenness * math.log(max(1, tokens.count()))

    def largest(reached) -> float:
        """The end of the stretch from 0 on which ``reached`` holds."""
        low, high = 0.0, 1.0
        for _ in range(5):
            grid = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
            measured = _spread(tokens, grid)
            passed = [e for e in grid if reached(*measured[e])]
            if not passed or passed[-1] == high:
                return passed[-1] if passed else low
            low, high = passed[-1], passed[-1] + (high - low) / STEPS
        return low

    even = largest(lambda entropy, most: entropy >= target - 1e-9)
    repeated = largest(lambda entropy, most: most + math.log(budget_share) > math.log(most_repeats))
    return max(even, repeated)


def _digest() -> Column:
    """Tells apart rows that share an id but not their text or source."""
    return F.xxhash64(F.coalesce("source", F.lit("")), F.coalesce("text", F.lit("")))


def _reads(docs: DataFrame, evenness: float = 0.95, most_repeats: float = 4.0, budget_share: float = 1.0, seed: int = 0) -> DataFrame:
    """The reads of ``mix_sources``, with ``digest`` and ``copies``; equal rows of one id are a single read."""
    sized = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("mix_source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORDS)).cast("long").alias("tokens"),
        _digest().alias("digest"),
    )
    sized = sized.groupBy("doc_id", "digest").agg(F.min("mix_source").alias("mix_source"), F.sum("tokens").alias("tokens"), F.count("*").alias("copies"))
    block = F.pmod(F.xxhash64("doc_id", "digest", F.lit(seed)), F.lit(BLOCKS)).alias("block")
    sized = stored(sized.where("tokens > 0").select("*", block), "sized")

    blocks = stored(sized.groupBy("mix_source", "block").agg(F.sum("tokens").alias("block_tokens")), "blocks")
    tokens = blocks.groupBy("mix_source").agg(F.sum("block_tokens").alias("tokens"))
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    tokens = stored(tokens.withColumn("all", F.lit(total)), "source-tokens")
    exponent = temperature(tokens, evenness, most_repeats, budget_share) if total else 1.0
    power = F.pow(F.col("tokens") / F.col("all"), F.lit(exponent))
    scale = tokens.agg(F.sum(power)).first()[0] or 1.0
    due = tokens.select("mix_source", "tokens", (power / scale * total * budget_share).alias("due"))

    # Where each block of each pass begins, in tokens read from the source so far.
    visits = (
        blocks.join(due, "mix_source")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.floor(F.col("due") / F.col("tokens")).cast("int"))))
    )
    order = Window.partitionBy("mix_source", "mix_pass").orderBy(F.xxhash64("block", "mix_pass", F.lit(seed)), "block")
    before = F.sum("block_tokens").over(order) - F.col("block_tokens") + F.col("mix_pass") * F.col("tokens")
    visits = visits.withColumn("begin", before).where("begin < due").drop("tokens")

    read = sized.join(visits, ["mix_source", "block"])
    inside = Window.partitionBy("mix_source", "block", "mix_pass").orderBy(F.xxhash64("doc_id", "digest", "mix_pass", F.lit(seed)), "doc_id", "digest")
    at = F.col("begin") + F.sum("tokens").over(inside) - F.col("tokens")
    return (
        read.withColumn("at", at)
        # The last document may pass the end of the budget by up to half its length.
        .where(F.col("at") + F.col("tokens") / 2 <= F.col("due"))
        .select("doc_id", "digest", "copies", "mix_source", "mix_pass", (F.col("at") / F.col("due")).alias("mix_order"))
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """Choose and order documents so that the sources reach their weights.

    Tokens are words. The budget is ``budget_share`` times the tokens of ``docs``. Returns a row
    for each time that a document is read: ``doc_id``, ``mix_source``, ``mix_pass`` (0 for its
    first use) and ``mix_order`` (0 to 1). Reading in ``mix_order`` interleaves the sources in
    proportion. A source misses its share of the budget by less than one document.

    A null source is the source ''. Rows that share a doc_id but not their text or source are documents of
    their own; equal rows are read together. Documents without words use no budget and are left out.

    Settings are ``evenness`` (the target entropy as a share of its maximum, 0.95), ``most_repeats`` (how
    often a source may be read, 4), ``budget_share`` (1) and ``seed`` (0).
    """
    reads = _reads(docs, **settings).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return reads.select("doc_id", "mix_source", "mix_pass", "mix_order")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with ``mix_pass`` and ``mix_order``; these replace columns so named."""
    mix = _reads(docs, **settings).select(F.col("doc_id").alias("mix_id"), F.col("digest").alias("mix_digest"), "mix_pass", "mix_order")
    own = [c for c in docs.columns if c not in ("mix_pass", "mix_order")]
    kept = docs.select(F.struct(*own).alias("row"), F.col("doc_id").cast("long").alias("id"), _digest().alias("digest"))
    return kept.join(mix, F.col("id").eqNullSafe(F.col("mix_id")) & (F.col("digest") == F.col("mix_digest"))).select("row.*", "mix_pass", "mix_order")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed to 95% of the largest entropy, repeating no source over 4 times."""
    return mix_sources(documents(spark, folder))
