"""URL block lists as they were when each page was fetched.

A list changes over time: entries are added, removed and added again. Its dated changes become
validity intervals, one row per entry and stretch of time. Each capture is then joined with the
entries that were active when it was fetched, so a page fetched before its host was listed stays.

An entry is a domain, which covers its subdomains (``example.com``), or a domain with the start of
a path (``example.com/ads``), which covers that path and all below it, but not ``/adsense``. A capture looks up each suffix of its host, with and without the
first part of its path, so the join is on equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import stored


def _normal(url: Column) -> Column:
    """Host in lower case and path, without scheme, user, port, query and fragment."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*+://", ""), r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@", ""), r":[0-9]*$|\.$", ""))
    path = F.when(F.contains(bare, F.lit("/")), F.substring(bare, F.length(F.substring_index(bare, "/", 1)) + 1, F.length(bare))).otherwise("")
    return F.struct(host.alias("host"), F.coalesce(path, F.lit("")).alias("path"))


def _key(host: Column, path: Column) -> Column:
    """A host with the first part of a path; the host alone if there is none."""
    return F.concat(host, F.lit("/"), F.substring_index(F.substring(path, 2, 1 << 30), "/", 1))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was active, from its dated changes.

    ``changes`` has ``entry``, ``listed`` (true when added, false when removed) and ``changed_at``.
    A change holds until the next one of its entry; of changes at one time, an addition wins.
    Returns ``entry``, ``valid_from`` and ``valid_to`` (exclusive; null if still active). Rows with a
    null in any of the three columns say nothing and are left out.
    """
    known = changes.select("entry", "listed", "changed_at").dropna()
    at_once = known.groupBy("entry", "changed_at").agg(F.max("listed").alias("listed"))
    later = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    return at_once.withColumn("valid_to", later).where("listed").select("entry", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge each capture by the entries that were active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns one row per row of it:
    ``page_id``, ``url``, ``fetched_at``, ``blocked``, and the longest active entry that covers the
    URL with the start of its validity (``entry``, ``listed_since``; null if there is none). A capture
    with a null url or time matches nothing. Repeated rows are judged one by one.
    """
    rows = stored(captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "fetched_at"), "captures")
    labels = F.split("part.host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keys = F.flatten(F.transform(suffixes, lambda s: F.array(s, _key(s, F.col("part.path")))))
    lookups = (
        rows.where("url is not null and fetched_at is not null").withColumn("part", _normal(F.col("url")))
        .select("row", "fetched_at", "part.path", F.explode(F.array_distinct(keys)).alias("key"))
    )
    entry = _normal(F.col("entry"))
    intervals = entry_intervals(changes).withColumn("part", entry).select(
        "entry", "valid_from", "valid_to", F.col("part.path").alias("prefix"),
        F.when(F.length("part.path") > 1, _key(F.col("part.host"), F.col("part.path"))).otherwise(F.col("part.host")).alias("key"),
    )
    below = F.concat(F.regexp_replace("prefix", "/$", ""), F.lit("/"))
    active = lookups.join(
        intervals,
        (lookups.key == intervals.key)
        & (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
        & ((F.length("prefix") <= 1) | (F.col("path") == F.col("prefix")) | F.startswith("path", below)),
    )
    best = active.groupBy("row").agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "valid_from")).alias("best"))
    return rows.join(best, "row", "left").select(
        "page_id", "url", "fetched_at", F.col("best").isNotNull().alias("blocked"),
        F.col("best.entry").alias("entry"), F.col("best.valid_from").alias("listed_since"),
    )
