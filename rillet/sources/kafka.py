"""Subscribe to Kafka topics as a stream shaped like the stored message capture.

The stored capture and a live subscription carry the same columns (topic, partition,
offset, binary key and value, broker time), so every message job runs on either. The Kafka
connector must be on the class path of the session for :func:`read_topics` to start; the
option builder and the column mapping are plain functions and need no broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def subscription_options(bootstrap_servers: str, *, topics: list[str] | None = None,
                         pattern: str | None = None, assign: str | None = None,
                         starting_offsets: str = "latest", group_id: str | None = None,
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka stream: exactly one of ``topics`` (a list), ``pattern`` (a regular
    expression over topic names) or ``assign`` (JSON of topic to partitions).

    Offsets are tracked in the query's checkpoint, not committed to the brokers, so a
    restarted query resumes exactly where its last committed batch ended.
    """
    chosen = [m for m in (topics, pattern, assign) if m]
    if len(chosen) != 1:
        raise ValueError("give exactly one of topics, pattern or assign")
    options = {"kafka.bootstrap.servers": bootstrap_servers,
               "startingOffsets": starting_offsets}
    if topics:
        options["subscribe"] = ",".join(topics)
    elif pattern:
        options["subscribePattern"] = pattern
    else:
        options["assign"] = assign
    if group_id:
        options["kafka.group.id"] = group_id
    options.update(extra or {})
    return options


def as_capture(records: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the capture's columns: ``msg_key`` for the key and
    ``msg_time`` for the broker time."""
    return records.select("topic", "partition", "offset", F.col("key").alias("msg_key"),
                          "value", F.col("timestamp").alias("msg_time"))


def read_topics(spark: SparkSession, bootstrap_servers: str, **kwargs) -> DataFrame:
    """A stream of the chosen topics with the capture's columns; ``kwargs`` as in
    :func:`subscription_options`."""
    options = subscription_options(bootstrap_servers, **kwargs)
    return as_capture(spark.readStream.format("kafka").options(**options).load())
