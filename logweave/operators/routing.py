"""Route lines to document collections by the markers they contain.

Routing runs in one pass over the lines: every route is a literal in one
array expression, so a line matching two routes yields two rows and a line
matching none yields nothing, without a join or a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.specs import DEFAULT_ROUTES, Route


def load_routes(routes_df: DataFrame) -> tuple[Route, ...]:
    """Read a route table (route, filter_text, split_regex, collection)."""
    rows = routes_df.select("route", "filter_text", "split_regex", "collection").collect()
    return tuple(Route(r.route, r.filter_text, r.split_regex, r.collection) for r in sorted(rows, key=lambda r: r.route))


def routes_frame(spark: SparkSession, routes: Sequence[Route] = DEFAULT_ROUTES) -> DataFrame:
    return spark.createDataFrame([(r.route, r.filter_text, r.split_regex, r.collection) for r in routes],
                                 "route string, filter_text string, split_regex string, collection string")


def _spelled_text(regex: Column) -> Column:
    """The literal text that a regular expression spells, or null if it is more than that."""
    symbol = r"[\x00-/:-@\[-`{-\x7f]"
    literal = regex.rlike(rf"\A(?:\\{symbol}|[^\\^$.|?*+()\[{{])*+\z")
    return F.when(literal, F.regexp_replace(regex, rf"\\({symbol})", "$1"))


def check_route_tables(drafts: DataFrame) -> DataFrame:
    """Find the faults of route tables; the rows of one ``draft_id`` form one table.

    Adds ``duplicate_route`` (another row has the same route), ``splitter_differs`` (``split_regex``
    does not spell ``filter_text``), ``marker_inside`` (``filter_text`` occurs in that of another row)
    and ``draft_ok`` (no row of the table has a fault). Texts are compared exactly.
    """
    draft = Window.partitionBy("draft_id")
    others = F.filter(F.collect_list(F.struct("position", "route", "filter_text")).over(draft),
                      lambda r: r["position"] != F.col("position"))
    checked = (
        drafts.withColumn("_others", others)
        .withColumn("duplicate_route", F.exists("_others", lambda r: r["route"] == F.col("route")))
        .withColumn("splitter_differs", ~F.coalesce(_spelled_text(F.col("split_regex")) == F.col("filter_text"), F.lit(False)))
        .withColumn("marker_inside", F.exists("_others", lambda r: F.contains(r["filter_text"], F.col("filter_text"))))
    )
    faulty = F.col("duplicate_route") | F.col("splitter_differs") | F.col("marker_inside")
    return checked.withColumn("draft_ok", ~F.bool_or(faulty).over(draft)).drop("_others")


def require_sound_routes(spark: SparkSession, routes: Sequence[Route]) -> None:
    """Raise an error that names the faults of a route table, if it has any."""
    draft = spark.createDataFrame(
        [(0, i, r.route, r.filter_text, r.split_regex) for i, r in enumerate(routes, 1)],
        "draft_id long, position long, route string, filter_text string, split_regex string",
    )
    names = ["duplicate_route", "splitter_differs", "marker_inside"]
    rows = check_route_tables(draft).where(~F.col("draft_ok")).orderBy("position").collect()
    faults = [f"{r.route!r} (row {r.position}): {', '.join(n for n in names if r[n])}" for r in rows if any(r[n] for n in names)]
    if faults:
        raise ValueError("faulty route table: " + "; ".join(faults))


def any_marker(line: Column, routes: Sequence[Route]) -> Column:
    """True when the line contains the filter text of at least one route."""
    cond = F.lit(False)
    for r in routes:
        cond = cond | line.contains(F.lit(r.filter_text))
    return F.coalesce(cond, F.lit(False))


def route_lines(lines: DataFrame, routes: Sequence[Route], line_col: str = "line") -> DataFrame:
    """One row per line and matching route, with ``route`` and ``collection`` added."""
    line = F.col(line_col)
    matches = F.array_compact(
        F.array(
            *[
                F.when(
                    line.contains(F.lit(r.filter_text)),
                    F.struct(F.lit(r.route).alias("route"), F.lit(r.collection).alias("collection")),
                )
                for r in routes
            ]
        )
    )
    others = [c for c in lines.columns]
    return lines.select(*others, F.explode(matches).alias("_route")).select(
        F.col("_route.route").alias("route"), F.col("_route.collection").alias("collection"), *others
    )


def split_envelope(routed: DataFrame, routes: Sequence[Route], line_col: str = "line") -> DataFrame:
    """Add ``prefix`` (text before the route's marker) and ``payload``.

    The payload is '{' followed by the text after the first marker up to the
    next one, or to the end: the marker consumes the brace that opens the JSON
    object, so it is put back. Each route's splitter is a literal regular
    expression, compiled once.
    """
    line = F.col(line_col)
    parts = None
    for r in routes:
        cut = F.split(line, r.split_regex, 3)
        parts = F.when(F.col("route") == F.lit(r.route), cut) if parts is None else parts.when(
            F.col("route") == F.lit(r.route), cut
        )
    return routed.withColumn("_parts", parts).withColumn("prefix", F.get(F.col("_parts"), 0)).withColumn(
        "payload", F.concat(F.lit("{"), F.coalesce(F.get(F.col("_parts"), 1), F.lit("")))
    ).drop("_parts")
