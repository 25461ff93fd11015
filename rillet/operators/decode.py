"""Turn raw lines and message payloads into typed rows.

One schema-driven decoder serves all the delimited feeds: split the line, check the field
count and the form of every field, and cast with ``try_cast`` so that a bad value becomes a
quarantined line instead of a failed job. Every decoder returns a :class:`Decoded` pair of
lazy DataFrames over the same parse: the valid rows and the quarantined ones. They work the
same on tables and on streams.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import numbers, text, time

OK = "_ok"


class Decoded(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def _split(parsed: DataFrame, out: list[str], bad: list[str]) -> Decoded:
    return Decoded(parsed.where(F.col(OK)).select(*out),
                   parsed.where(~F.col(OK)).select(*bad))


def fields(value: str | Column, sep: str, limit: int = -1) -> Column:
    """``value`` split on the literal ``sep``; with ``limit`` the last field keeps the rest."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep, limit)


def decode_json(df: DataFrame, column: str, schema: T.StructType,
                keep: list[str] | None = None, rename: dict[str, str] | None = None) -> DataFrame:
    """Parse JSON text in ``column`` with a declared schema and flatten it.

    Absent fields are null; text that is not one complete JSON object, and nothing else, gives all
    fields null.
    ``keep`` columns are carried in front; ``rename`` maps JSON names to output names.
    """
    rename = rename or {}
    # Read as a list, which must have one member: text after the object then breaks the list.
    listed = F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")), T.ArrayType(schema))
    parsed = (df.select(*(keep or []), listed.alias("_l"))
              .select(*(keep or []), F.when(F.size("_l") == 1, F.get("_l", F.lit(0))).alias("_r")))
    return parsed.select(*(keep or []), *[F.col(f"_r.{f.name}").alias(rename.get(f.name, f.name))
                                          for f in schema.fields])


CORRUPT = "_corrupt_record"


def infer_json_schema(df: DataFrame, column: str, folder: str,
                      sampling_ratio: float = 1.0) -> T.StructType:
    """The schema Spark's JSON reader infers from the JSON text in ``column``, nested
    objects and arrays included; fields are sorted by name and a field seen with several
    types takes the widest one.

    The text is written once, one document per line, as a text table in a new subfolder of
    ``folder``; the reader then infers the schema with a distributed pass over it (over a
    ``sampling_ratio`` share of the lines when below 1), so no document passes through the
    driver. Inference is finished when this returns, so the subfolder is removed again. A
    raw line break in JSON can only be whitespace between tokens, so line breaks are turned
    into spaces first. Lines that are not JSON objects add nothing to the schema.
    """
    spark = df.sparkSession
    staged = f"{folder.rstrip('/')}/json-text-{uuid.uuid4().hex[:12]}"
    docs = df.select(F.regexp_replace(F.col(column), "[\r\n]", " ").alias("value"))
    docs.where(F.col("value").isNotNull()).write.text(staged)
    try:
        reader = spark.read.option("samplingRatio", sampling_ratio)
        inferred = reader.option("columnNameOfCorruptRecord", CORRUPT).json(staged).schema
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return T.StructType([f for f in inferred.fields if f.name != CORRUPT])


def decode_json_inferred(df: DataFrame, column: str, folder: str,
                         keep: list[str] | None = None,
                         sampling_ratio: float = 1.0) -> DataFrame:
    """As :func:`decode_json`, with the schema inferred from the text itself
    (:func:`infer_json_schema`, staged under ``folder``)."""
    return decode_json(df, column, infer_json_schema(df, column, folder, sampling_ratio), keep)


def decode_json_like(df: DataFrame, column: str, like: DataFrame,
                     keep: list[str] | None = None) -> DataFrame:
    """As :func:`decode_json`, borrowing the schema of another (static) table."""
    return decode_json(df, column, like.schema, keep)


def decode_people(lines: DataFrame, value: str = "value") -> DataFrame:
    """Colon-separated persons ``id:first:middle:last:gender:birth:ssn:salary``.

    At most eight fields (the last keeps any further colons); missing trailing fields are
    null, an empty text field stays empty, text is kept as written. ``id`` must be ASCII
    digits, ``birth_date`` a real ``yyyy-MM-dd`` date, ``salary`` a 32-bit integer; otherwise
    they are null. Nothing is dropped.
    """
    f = fields(value, ":", 8)
    birth = F.get(f, 5)
    others = [c for c in lines.columns if c != value]
    return lines.select(
        *others,
        numbers.parse_long(F.get(f, 0), numbers.DIGITS).alias("id"),
        F.get(f, 1).alias("first_name"),
        F.get(f, 2).alias("middle_name"),
        F.get(f, 3).alias("last_name"),
        F.get(f, 4).alias("gender"),
        F.when(birth.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
               F.try_to_date(birth, "yyyy-MM-dd")).alias("birth_date"),
        F.get(f, 6).alias("ssn"),
        numbers.parse_int(F.get(f, 7)).alias("salary"),
    )


MONTH_DAY_YEAR = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{4}\z"


def decode_stocks(lines: DataFrame, value: str = "value") -> Decoded:
    """``company,MMM d yyyy,price`` with an English three-letter month; the price may carry
    surrounding spaces. Other lines are quarantined with their raw value."""
    f = fields(value, ",")
    date_text = F.get(f, 1)
    date = F.when(date_text.rlike(MONTH_DAY_YEAR), F.try_to_date(date_text, "MMM d yyyy"))
    price = numbers.parse_decimal(F.get(f, 2))
    others = [c for c in lines.columns if c != value]
    parsed = lines.select(
        *others, F.col(value),
        F.get(f, 0).alias("company"), date.alias("date"), price.alias("value_num"),
        F.coalesce((F.size(f) == 3) & (F.get(f, 0) != "") & date.isNotNull()
                   & price.isNotNull(), F.lit(False)).alias(OK))
    valid = parsed.where(F.col(OK)).select(*others, "company", "date",
                                            F.col("value_num").alias("value"))
    return Decoded(valid, parsed.where(~F.col(OK)).select(*others, value))


def parse_timed_events(lines: DataFrame, value: str = "value", name: str = "colour") -> DataFrame:
    """``epochMillis,name``: milliseconds as ASCII digits, a non-empty name kept as written. Every
    line stays, with its raw value; one that does not parse has no event time and no name."""
    f = fields(value, ",")
    event_time = time.millis_to_time(numbers.parse_long(F.get(f, 0), numbers.DIGITS))
    ok = F.coalesce((F.size(f) == 2) & event_time.isNotNull() & (F.get(f, 1) != ""), F.lit(False))
    return lines.select("*", F.when(ok, event_time).alias("event_time"), F.when(ok, F.get(f, 1)).alias(name))


def decode_timed_events(lines: DataFrame, value: str = "value",
                        name: str = "colour") -> Decoded:
    """The lines that :func:`parse_timed_events` can read, and the others with their raw value."""
    others = [c for c in lines.columns if c != value]
    parsed = parse_timed_events(lines, value, name).withColumn(OK, F.col("event_time").isNotNull())
    return _split(parsed, [*others, "event_time", name], [*others, value])


def decode_post_usage(lines: DataFrame, value: str = "value") -> Decoded:
    """``postType,count,storageUsed``: a non-empty type kept as written, a 32-bit count and a
    64-bit storage, both an optional minus and ASCII digits without spaces."""
    f = fields(value, ",")
    count = numbers.parse_int(F.get(f, 1))
    storage = numbers.parse_long(F.get(f, 2))
    others = [c for c in lines.columns if c != value]
    parsed = lines.select(
        *others, F.col(value), F.get(f, 0).alias("post_type"),
        count.alias("post_count"), storage.alias("storage_used"),
        F.coalesce((F.size(f) == 3) & (F.get(f, 0) != "") & count.isNotNull()
                   & storage.isNotNull(), F.lit(False)).alias(OK))
    return _split(parsed, [*others, "post_type", "post_count", "storage_used"], [*others, value])


def decode_clicks(messages: DataFrame, value: str = "value") -> Decoded:
    """Message bytes ``sessionId,durationMillis``: valid UTF-8, a non-empty session and a
    duration of ASCII digits that fits 64 bits."""
    s = F.col(value).cast("string")
    f = fields(s, ",")
    duration = numbers.parse_long(F.get(f, 1), numbers.DIGITS)
    others = [c for c in messages.columns if c != value]
    parsed = messages.select(
        *others, F.col(value), F.get(f, 0).alias("session_id"),
        duration.alias("click_duration"),
        F.coalesce(text.is_utf8(F.col(value)) & (F.size(f) == 2) & (F.get(f, 0) != "")
                   & duration.isNotNull(), F.lit(False)).alias(OK))
    return _split(parsed, [*others, "session_id", "click_duration"], [*others, value])


def decode_readings(readings: DataFrame, time_text: str = "reading_time") -> Decoded:
    """Device readings whose event-time text is a real UTC time (see
    :func:`rillet.functions.time.parse_event_time`); others are quarantined whole."""
    event_time = time.parse_event_time(time_text)
    others = [c for c in readings.columns if c != time_text]
    parsed = readings.select("*", event_time.alias("event_time"))
    parsed = parsed.withColumn(OK, F.col("event_time").isNotNull())
    out = [c if c != time_text else "event_time" for c in readings.columns]
    return _split(parsed, [c for c in out if c in others or c == "event_time"],
                  readings.columns)
