"""Decoding JSON with an inferred schema: the schema is the union of the fields of every JSON
object in the text (widest type wins, nested objects and arrays kept), and each document's
values are those Python's json module reads from it."""

import json

import pytest
from pyspark.sql import types as T

from rillet.operators.decode import decode_json_inferred
from rillet.plans import messages

# Made-up car documents, with odd ones: a number that widens a field to double, a line
# break between tokens, nested objects and arrays, cut-off text, a bare scalar, empty text,
# a null and an exact repeat.
DOCS = [
    (1, '{"Name":"falcon","Horsepower":130,"Origin":"USA"}'),
    (2, '{"Name":"corolla","Miles_per_Gallon":31.5,"Parts":{"engine":"i4","valves":[1,2]}}'),
    (3, '{"Name":"beetle",\n "Horsepower": 46.5}'),
    (4, '{"Name":"cut'),
    (5, "42"),
    (6, ""),
    (7, None),
    (8, '{"Name":"falcon","Horsepower":130,"Origin":"USA"}'),
    (9, '{"Name":"café","Parts":{"valves":[]}}'),
]


def test_schema_is_the_union_of_all_fields(spark, tmp_path):
    df = spark.createDataFrame(DOCS, "id long, text string")
    got = decode_json_inferred(df, "text", str(tmp_path / "docs"), keep=["id"])
    parts = T.StructType([T.StructField("engine", T.StringType()),
                          T.StructField("valves", T.ArrayType(T.LongType()))])
    assert [(f.name, f.dataType) for f in got.schema.fields] == [
        ("id", T.LongType()), ("Horsepower", T.DoubleType()),
        ("Miles_per_Gallon", T.DoubleType()), ("Name", T.StringType()),
        ("Origin", T.StringType()), ("Parts", parts)]


def _expected(text):
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def test_values_match_a_json_parser(spark, tmp_path):
    df = spark.createDataFrame(DOCS, "id long, text string")
    got = {r["id"]: r.asDict(recursive=True) for r in
           decode_json_inferred(df, "text", str(tmp_path / "docs"), keep=["id"]).collect()}
    assert sorted(got) == [d[0] for d in DOCS]
    for key, text in DOCS:
        doc = _expected(text) or {}
        row = got[key]
        assert row["Name"] == doc.get("Name")
        assert row["Origin"] == doc.get("Origin")
        hp = doc.get("Horsepower")
        assert row["Horsepower"] == (None if hp is None else float(hp))
        assert row["Miles_per_Gallon"] == doc.get("Miles_per_Gallon")
        parts = doc.get("Parts")
        want = None if parts is None else {"engine": parts.get("engine"),
                                           "valves": parts.get("valves")}
        assert row["Parts"] == want


def test_car_topic_keeps_every_message(spark, sf001):
    got = messages.car_messages_inferred(spark, sf001)
    assert got.columns[:2] == ["partition", "offset"]
    assert "Name" in got.columns and "Horsepower" in got.columns
    cars = spark.read.parquet(f"{sf001}/messages.parquet").where("topic = 'cars'")
    assert got.count() == cars.count()
    declared = messages.cars_of(cars).select("partition", "offset", "name")
    assert got.select("partition", "offset", "Name").exceptAll(declared).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "not json"), (2, ""), (3, "[1, 2]")]])
def test_text_without_objects_keeps_every_row(spark, tmp_path, rows):
    # Made-up text with no JSON object in it.
    df = spark.createDataFrame(rows, "id long, text string")
    got = decode_json_inferred(df, "text", str(tmp_path / "docs"), keep=["id"])
    assert got.columns == ["id"]
    assert sorted(r["id"] for r in got.collect()) == [r[0] for r in rows]


def test_staged_text_is_removed_after_inference(spark, tmp_path):
    df = spark.createDataFrame(DOCS, "id long, text string")
    decode_json_inferred(df, "text", str(tmp_path / "docs"), keep=["id"])
    assert list((tmp_path / "docs").iterdir()) == []
