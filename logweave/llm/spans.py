"""Where patterns match in texts.

Matches are found text by text, and then become rows. Windows over each text's rows add up their
positions and tell which overlap, so the work grows with the number of matches, also in one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How much of the text before a match is kept.
CONTEXT = 41


def matches(text: Column, patterns: dict[str, tuple[str, Column]]) -> Column:
    """All leftmost, non-overlapping matches of each kind of pattern, as an array.

    ``patterns`` gives each kind's pattern and a cheap test that every text with a match passes. The
    text between the matches and the matches themselves alternate, so their lengths (``step``) add
    up to positions. ``before`` is the end of the text between a match and the one before it.
    """

    def of_kind(rank: int, kind: str, pattern: str, possible: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
        found = F.transform(
            # The text after the last match has no match beside it.
            F.filter(pairs, lambda pair: pair["value"].isNotNull()),
            lambda pair, nth: F.struct(
                F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), nth.alias("nth"), pair["value"].alias("value"),
                (F.length(pair["gap"]) + F.length(pair["value"])).cast("long").alias("step"),
                F.right(pair["gap"], F.lit(CONTEXT)).alias("before"),
            ),
        )
        return F.when(possible, found)

    kinds = [of_kind(rank, kind, pattern, possible) for rank, (kind, (pattern, possible)) in enumerate(patterns.items())]
    return F.flatten(F.array_compact(F.array(*kinds)))


def placed(found: DataFrame, *keep: str) -> DataFrame:
    """One row per match of the texts in ``found`` (``row``, ``matches``), with its ``start`` and ``end``.

    Positions count code points; the end is exclusive. ``before`` reaches back over the previous match.
    """
    items = found.select("row", *keep, F.inline("matches")).repartition("row")
    each = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum("step").over(each.rowsBetween(Window.unboundedPreceding, 0))
    before = F.right(F.concat(F.coalesce(F.lag("value").over(each), F.lit("")), "before"), F.lit(CONTEXT))
    return items.withColumns({"end": end, "before": before}).withColumn("start", F.col("end") - F.length("value")).drop("nth", "step")


def with_overlap(items: DataFrame, known: Column) -> DataFrame:
    """Add ``inside``: of the ``known`` spans that overlap a match which is not known, the one that ends last."""
    rows = items.withColumn("known", known)
    # Spans that begin before a match ends come before it.
    order = Window.partitionBy("row").orderBy(F.when(F.col("known"), F.col("start")).otherwise(F.col("end")), "known")
    last = F.max(F.when(F.col("known"), F.struct("end", "start", "kind"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("last", last).withColumn("inside", F.when(F.col("last.end") > F.col("start"), F.col("last"))).drop("last")


def listing(spans: Column, by_start: bool = False) -> Column:
    """``kind:start:end`` for each span, comma-joined, by kind and start or by start and kind; empty for null."""
    first, second = ("start", "rank") if by_start else ("rank", "start")
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s[first].cast("bigint").alias("a"), s[second].cast("bigint").alias("b"), s["end"].alias("end"), s["start"].alias("start"), s["kind"].alias("kind")))
    )
    return F.coalesce(F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","), F.lit(""))
