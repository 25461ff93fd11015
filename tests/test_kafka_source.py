"""The Kafka reader's options and column mapping; no broker is needed for either."""

import datetime

import pytest

from rillet.sources.kafka import as_capture, subscription_options


def test_one_subscription_mode_with_group_and_offsets():
    opts = subscription_options("b1:9092,b2:9092", topics=["cars", "responses"],
                                starting_offsets="earliest", group_id="rillet")
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092",
                    "startingOffsets": "earliest", "subscribe": "cars,responses",
                    "kafka.group.id": "rillet"}
    assert subscription_options("b:9092", pattern="ca.*")["subscribePattern"] == "ca.*"
    assert subscription_options("b:9092", assign='{"cars":[0,1]}')["assign"] == '{"cars":[0,1]}'
    with pytest.raises(ValueError):
        subscription_options("b:9092", topics=["cars"], pattern="ca.*")
    with pytest.raises(ValueError):
        subscription_options("b:9092")


def test_source_rows_take_the_capture_columns(spark):
    # Made-up records shaped like the Kafka source's rows, one with a null key.
    when = datetime.datetime(2024, 3, 4, 12, 0)
    rows = [(b"s1", b"s1,250", "responses", 3, 7, when, 0),
            (None, b"{}", "cars", 0, 0, when, 0)]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    got = as_capture(records)
    assert got.columns == ["topic", "partition", "offset", "msg_key", "value", "msg_time"]
    assert [tuple(r) for r in got.collect()] == [
        ("responses", 3, 7, bytearray(b"s1"), bytearray(b"s1,250"), when),
        ("cars", 0, 0, None, bytearray(b"{}"), when)]
