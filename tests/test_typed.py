"""Typed tables hold common keys in columns and give back every document unchanged."""

import json

from pyspark.sql import functions as F

from logweave.operators.typed import documents_of, typed_columns, typed_table


def texts(df, *columns):
    """Variants as JSON with the types of their values."""
    shown = [F.struct(F.to_json(c), F.schema_of_variant(c)).alias(c) for c in columns]
    return {tuple(r[:-len(columns)]): [tuple(v) for v in r[-len(columns) :]] for r in df.select(*[c for c in df.columns if c not in columns], *shown).collect()}


def test_columns_follow_from_the_documents(spark, tmp_path):
    # Made-up documents: clashing names, mixed types, wide integers, nested values and rare keys.
    docs = [{"id": i, "ID": f"t{i}", "Rest": i % 2 == 0, "mixed": i if i % 3 else str(i), "a.b`c": [i, {"x": None}]} for i in range(300)]
    docs[0] = {"rare": 1, "id": None, "mixed": 1.5, "never": None}
    docs[1] = {"id": 10**25, "ID": 5, "Rest": None}
    docs[2] = {}
    rows = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "offset long, text string")
    parsed = rows.select("offset", F.parse_json("text").alias("doc"))
    columns = typed_columns(parsed, ["offset", "rest"])
    assert {(c.key, c.name, c.type, c.column_type) for c in columns} == {
        ("ID", "ID", "string", "string"), ("id", "id_2", "integer", "decimal(38,0)"), ("Rest", "Rest_2", "boolean", "boolean"),
        ("mixed", "mixed", "integer", "bigint"), ("a.b`c", "a.b`c", "array", "variant"),
    }
    typed_table(parsed, columns).write.parquet(f"{tmp_path}/typed")
    stored = spark.read.parquet(f"{tmp_path}/typed")
    again = stored.select("offset", documents_of(stored).alias("doc"))
    assert texts(again, "doc") == texts(parsed, "doc")
    rest = {r.offset: r.rest and json.loads(r.rest) for r in stored.select("offset", F.to_json("rest").alias("rest")).collect()}
    assert rest[0] == docs[0] and rest[1] == {"ID": 5, "Rest": None} and rest[2] is None
    assert rest[3] == {"mixed": "3"} and rest[4] is None
