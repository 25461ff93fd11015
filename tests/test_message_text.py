"""Message keys and values read as text: each byte string is decoded as UTF-8 with invalid
sequences replaced, as Python's ``bytes.decode(errors="replace")`` does, nulls stay null,
and the republished value is the Unicode full upper case of that text."""

from pyspark.sql import functions as F

from rillet.functions.text import full_upper, utf8_text
from rillet.plans import messages
from rillet.schemas import MESSAGES

# Made-up message payloads, with odd ones: a lone invalid byte, a multi-byte character cut
# off at the end, an empty key, a null key, a null value, characters whose upper case is
# longer than themselves, and an exact repeat.
PAYLOADS = [
    (b"k1", "plain value".encode()),
    (b"\xff", b"before\xffafter"),
    (b"", "café".encode()[:-1]),
    (None, "straße".encode()),
    (b"k5", None),
    (b"k6", "ﬁne été".encode()),
    (b"k6", "ﬁne été".encode()),
]


def _rows(spark):
    rows = [("cars", 0, offset, key, value) for offset, (key, value) in enumerate(PAYLOADS)]
    extra = [f for f in MESSAGES.fieldNames() if f not in ("topic", "partition", "offset",
                                                            "msg_key", "value")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                     "msg_key binary, value binary")
    for name in extra:
        df = df.withColumn(name, F.lit(None).cast(MESSAGES[name].dataType))
    return df


def _text(data):
    return None if data is None else data.decode("utf-8", errors="replace")


def test_pairs_decode_like_python(spark):
    got = {r["offset"]: (r["key"], r["value"])
           for r in messages.pairs_of(_rows(spark)).collect()}
    assert got == {i: (_text(k), _text(v)) for i, (k, v) in enumerate(PAYLOADS)}


def test_upper_case_is_full_case_mapping(spark):
    got = {r["offset"]: r["up"] for r in _rows(spark).select(
        "offset", full_upper(utf8_text("value")).alias("up")).collect()}
    want = {i: None if v is None else _text(v).upper() for i, (_, v) in enumerate(PAYLOADS)}
    assert got == want
    assert got[3] == "STRASSE"
