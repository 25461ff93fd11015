"""Message-queue captures: key/value pairs, car records in JSON, reaction-time clicks, their
rolling averages and quantiles, and republishing of upper-cased values.

The stored capture has the columns a Kafka source yields (topic, partition, offset, binary
key and value, broker time), so the same jobs run on a live subscription through
:func:`rillet.sources.kafka.read_topics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import full_upper, utf8_text
from rillet.operators.decode import decode_clicks, decode_json, decode_json_inferred
from rillet.operators.rolling import mean_of_last
from rillet.operators.state import ROLLING_OUT, live_rolling_average
from rillet.plans.common import appended_result, land_decoded, replayed_result
from rillet.schemas import CAR_JSON
from rillet.session import run_folder, use_utc
from rillet.sources.tables import read_stream, read_table
from rillet.streaming.delivery import publish_recorded

CAR_FIELDS = {"Name": "name", "Miles_per_Gallon": "miles_per_gallon", "Cylinders": "cylinders",
              "Horsepower": "horsepower", "Weight_in_lbs": "weight_in_lbs",
              "Acceleration": "acceleration", "Year": "year", "Origin": "origin"}


def pairs_of(messages: DataFrame) -> DataFrame:
    """Key and value bytes read as UTF-8 text (invalid bytes as U+FFFD), with positions."""
    return messages.select("topic", "partition", "offset", utf8_text("msg_key").alias("key"),
                           utf8_text("value").alias("value"))


def message_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics as string key/value pairs, read as a stream into a table."""
    return appended_result(spark, "message_pairs", pairs_of(read_stream(spark, folder, "messages")))


def cars_of(messages: DataFrame) -> DataFrame:
    """Car records of the 'cars' topic parsed with the declared car schema."""
    cars = messages.where(F.col("topic") == "cars").withColumn("_text", utf8_text("value"))
    return decode_json(cars, "_text", CAR_JSON, keep=["partition", "offset"], rename=CAR_FIELDS)


def car_messages_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The 'cars' topic read as a stream and parsed into car rows."""
    return appended_result(spark, "car_messages_decode",
                           cars_of(read_stream(spark, folder, "messages")))


def car_messages_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The 'cars' topic parsed with a schema inferred from the JSON text itself: one row per
    car message with its partition and offset, then one column per JSON field ever seen,
    named as in the JSON and sorted by name. Text that is not a JSON object gives nulls."""
    cars = (read_table(spark, folder, "messages").where(F.col("topic") == "cars")
            .select("partition", "offset", utf8_text("value").alias("_text")))
    staged = f"{run_folder(spark, 'car_messages_inferred_schema')}/json_text"
    return decode_json_inferred(cars, "_text", staged, keep=["partition", "offset"])


def clicks_of(messages: DataFrame):
    return decode_clicks(messages.where(F.col("topic") == "responses")
                         .select("topic", "partition", "offset", "value"))


def response_decode(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Valid reaction-time messages as session and click duration; the others land in a quarantine
    table beside them (see :func:`rillet.plans.common.land_decoded`)."""
    valid, _ = land_decoded(spark, "response_messages_decode", read_stream(spark, folder, "messages"),
                            clicks_of, run)
    return valid.drop("topic")


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Reaction-time messages that do not decode, with topic, position and raw value."""
    return clicks_of(read_table(spark, folder, "messages")).quarantine


def rolling_average(spark: SparkSession, folder: str, n: int = 3, run: str | None = None) -> DataFrame:
    """Per session, the mean of its last ``n`` click durations for every click from the
    ``n``-th on, streamed in order of arrival with per-session state across batches. With a fixed
    folder ``run`` a later call goes on with the sessions' last clicks."""
    use_utc(spark)
    return replayed_result(spark, "response_time_rolling_average", read_table(spark, folder, "messages"),
                           "msg_time", lambda stream: live_rolling_average(clicks_of(stream).valid, n),
                           ROLLING_OUT, run)


def rolling_average_backfill(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The same rolling means over the stored capture, in one distributed pass."""
    clicks = clicks_of(read_table(spark, folder, "messages")).valid
    return mean_of_last(clicks, "session_id", ["partition", "offset"], "click_duration", n,
                        ["partition", "offset"], "avg_duration")


def response_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of click duration per session, with the exact
    click count; the sketch merges across tasks."""
    clicks = clicks_of(read_table(spark, folder, "messages")).valid
    q = F.percentile_approx("click_duration", [0.5, 0.9], accuracy)
    return (clicks.groupBy("session_id").agg(F.count("*").alias("clicks"), q.alias("q"))
            .select("session_id", "clicks", F.col("q")[0].cast("double").alias("approx_median"),
                    F.col("q")[1].cast("double").alias("approx_p90")))


def upper_publish(spark: SparkSession, folder: str,
                  bootstrap_servers: str | None = None) -> DataFrame:
    """Every message value upper-cased and republished with no key; returns what was sent,
    with the position of the message it came from."""
    stream = read_stream(spark, folder, "messages").select(
        "topic", "partition", "offset", F.lit(None).cast("string").alias("key"),
        full_upper(utf8_text("value")).alias("value"))
    return publish_recorded(stream, topic="messages_upper", folder=run_folder(spark, "messages_upper_publish"),
                            bootstrap_servers=bootstrap_servers).drop("key")


# Reference SQL (DuckDB dialect) over the stored feeds.
DECODED_CLICKS_SQL = """
SELECT partition, "offset", f[1] AS session_id, TRY_CAST(f[2] AS BIGINT) AS click_duration
FROM (SELECT partition, "offset", string_split(try(decode(value)), ',') AS f
      FROM messages WHERE topic = 'responses')
WHERE f IS NOT NULL AND len(f) = 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL"""
ROLLING_MEAN_OF_LAST_THREE_CLICKS_SQL = f"""
SELECT session_id, partition, "offset", avg_duration FROM (
  SELECT session_id, partition, "offset",
    avg(click_duration) OVER w AS avg_duration, row_number() OVER w2 AS k
  FROM ({DECODED_CLICKS_SQL})
  WINDOW w AS (PARTITION BY session_id ORDER BY partition, "offset"
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY session_id ORDER BY partition, "offset"))
WHERE k >= 3"""
