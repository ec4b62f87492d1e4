"""Typed tables from schemaless documents, without losing any value.

Analysts want columns, but documents of one collection differ in keys and types. Every common key
gets a column of the type that most of its values have. Values of other types, nulls and rare keys
stay in ``rest``, an object of their own, so a document can be put together again exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.functions.json import as_entries, type_name

# A key with a column is in at least this share of a collection's documents.
COMMON_SHARE = 0.01

# Fractions, arrays and objects stay variants: any other column type would change some of them.
COLUMN_TYPES = {"string": "string", "integer": "bigint", "boolean": "boolean", "timestamp": "timestamp"}
WIDE_INTEGER = "decimal(38,0)"
REST = "rest"


@dataclass(frozen=True)
class TypedColumn:
    """A top-level ``key`` with values of one JSON ``type``, and the column that holds them."""

    key: str
    type: str
    name: str
    column_type: str


def typed_columns(docs: DataFrame, taken: list[str]) -> list[TypedColumn]:
    """Choose the columns for the documents in ``doc``; there are at most 100 for each key of a mean document.

    Column names ignore case and must not be ``taken``, so a key that clashes gets a number added.
    """
    n = docs.count()
    entries = docs.select(F.explode(as_entries(F.col("doc"))).alias("key", "value"))
    typed = entries.select("key", type_name(F.col("value")).alias("type"), F.try_variant_get("value", "$", "bigint").isNull().alias("wide"))
    types = typed.groupBy("key", "type").agg(F.count(F.lit(1)).alias("n"), F.bool_or("wide").alias("wide"))
    best = F.min(F.when(F.col("type") != "null", F.struct((-F.col("n")).alias("n"), "type", "wide"))).alias("best")
    common = types.groupBy("key").agg(F.sum("n").alias("n"), best).where((F.col("n") >= COMMON_SHARE * n) & F.col("best").isNotNull())
    names, columns = {t.lower() for t in taken}, []
    for row in common.orderBy("key").collect():
        name, number = row.key, 2
        while name.lower() in names:
            name, number = f"{row.key}_{number}", number + 1
        names.add(name.lower())
        wide = row.best.type == "integer" and row.best.wide
        columns.append(TypedColumn(row.key, row.best.type, name, WIDE_INTEGER if wide else COLUMN_TYPES.get(row.best.type, "variant")))
    return columns


def typed_table(docs: DataFrame, columns: list[TypedColumn]) -> DataFrame:
    """Replace ``doc`` by the given columns and ``rest``; each column's metadata names its key and type."""
    rows = docs.withColumn("_entries", as_entries(F.col("doc")))
    if not columns:
        return rows.withColumn(REST, F.col("doc")).drop("doc", "_entries")
    types = F.create_map(*[F.lit(text) for c in columns for text in (c.key, c.type)])

    def value(c: TypedColumn) -> Column:
        v = F.try_element_at("_entries", F.lit(c.key))
        typed = v if c.column_type == "variant" else F.try_variant_get(v, "$", c.column_type)
        return F.when(type_name(v) == c.type, typed).alias(c.name, metadata={"key": c.key, "type": c.type})

    rest = F.map_filter("_entries", lambda k, v: ~F.coalesce(F.try_element_at(types, k) == type_name(v), F.lit(False)))
    kept = [c for c in docs.columns if c != "doc"]
    return rows.select(*kept, *[value(c) for c in columns], F.when(F.size(rest) > 0, F.to_variant_object(rest)).alias(REST))


def _as_variant(name: str, column_type: str) -> Column:
    column = F.col(f"`{name.replace('`', '``')}`")
    if column_type == "variant":
        return column
    if column_type == WIDE_INTEGER:
        return F.coalesce(column.try_cast("bigint").cast("variant"), column.cast("variant"))
    return column.cast("variant")


def documents_of(table: DataFrame) -> Column:
    """The whole documents of a typed table; the columns are known by their metadata."""
    schema: StructType = table.schema
    fields = [(f.metadata["key"], _as_variant(f.name, f.dataType.simpleString())) for f in schema if "key" in f.metadata]
    rest = F.coalesce(as_entries(F.col(REST)), F.create_map().cast("map<string,variant>"))
    if not fields:
        return F.to_variant_object(rest)
    columns = F.create_map(*[part for key, value in fields for part in (F.lit(key), value)])
    return F.to_variant_object(F.map_concat(F.map_filter(columns, lambda _, v: v.isNotNull()), rest))
