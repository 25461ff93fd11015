"""Fields and objects must end where the text ends."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.numbers import integer_part, parse_decimal, parse_long
from rillet.operators.decode import decode_json


def test_a_number_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("5",), ("5\n",), ("5 x",)], "v string")
    got = rows.select(parse_long("v").alias("a"), integer_part("v").alias("b")).collect()
    assert [tuple(r) for r in got] == [(5, 5), (None, None), (None, None)]
    assert rows.select(parse_decimal(F.lit("1.5\n1"))).first()[0] is None


def test_text_after_a_json_object_gives_nulls(spark):
    # Made-up messages, most of them damaged on purpose.
    texts = ['{"name": "a", "n": 1}', ' {"name": "b"} ', '{"name": "c"} xx', '{"name": "d"}, {"n": 2}',
             '{"name": "e"', "[]", "", None]
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r["i"]: (r["name"], r["n"]) for r in decode_json(rows, "v", schema, ["i"]).collect()}
    assert got == {0: ("a", 1), 1: ("b", None), **{i: (None, None) for i in range(2, 8)}}
