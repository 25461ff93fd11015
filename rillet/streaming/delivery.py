"""Delivery of rows to message topics, keyed stores and remote receivers.

* :func:`publish` sends key/value rows to a Kafka topic, or, without brokers, to a topic
  folder with the same columns (an exactly-once Parquet sink).
* :func:`publish_recorded` does so batch by batch and keeps a record of what was sent.
* :class:`RowWriter` is a per-partition writer for ``writeStream.foreach``: Spark opens it
  once per partition and epoch on the executors, feeds it every row and closes it.
* :func:`push_partitions` sends each partition of a batch to a receiver through one client
  per partition, always closed.

The folder-backed store and receiver write to the file system that their folder's URI names,
which every executor must reach; other stores plug in through the client factory.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from rillet.sources.folders import read_or_empty
from rillet.streaming.run import start_foreach_batch, start_query


def publish(rows: DataFrame, *, topic: str, checkpoint: str,
            bootstrap_servers: str | None = None, topic_folder: str | None = None,
            kafka_options: dict[str, str] | None = None, wait: bool = True) -> StreamingQuery:
    """Publish a stream of ``key`` (nullable) and ``value`` text columns to ``topic``.

    With ``bootstrap_servers`` the Kafka sink is used (the connector must be on the class
    path). Otherwise rows land in ``topic_folder`` as Parquet with ``topic``, ``key`` and
    ``value`` columns.
    """
    if bootstrap_servers:
        options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
                   **(kafka_options or {})}
        return start_query(rows.select("key", "value"), checkpoint=checkpoint, sink="kafka",
                           options=options, wait=wait)
    if topic_folder is None:
        raise ValueError("give bootstrap_servers or topic_folder")
    from pyspark.sql import functions as F
    out = rows.select(F.lit(topic).alias("topic"), "key", "value")
    return start_query(out, checkpoint=checkpoint, sink="parquet", path=topic_folder,
                       wait=wait)


def publish_recorded(rows: DataFrame, *, topic: str, folder: str, bootstrap_servers: str | None = None,
                     send: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Publish a stream's ``key`` (nullable) and ``value`` to ``topic`` and return all rows sent so far,
    with any further columns that they have.

    Each batch is recorded under ``folder`` and then sent from that record, through one producer per
    partition. A batch that runs again after a failure replaces its record and is sent again, so
    brokers see every message at least once. Without brokers messages land in ``folder``/topic.
    ``send`` takes a batch of keys and values and its id to another kind of topic.
    """
    spark = rows.sparkSession

    def to_topic(batch: DataFrame, batch_id: int) -> None:
        if bootstrap_servers:
            batch.write.format("kafka").options(**{
                "kafka.bootstrap.servers": bootstrap_servers, "topic": topic}).save()
        else:
            batch.write.mode("overwrite").parquet(f"{folder}/topic/batch_id={batch_id}")

    def handler(batch: DataFrame, batch_id: int) -> None:
        record = f"{folder}/sent/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(record)
        (send or to_topic)(spark.read.schema(batch.schema).parquet(record).select("key", "value"), batch_id)

    start_foreach_batch(rows, handler, checkpoint=f"{folder}/checkpoint")
    return read_or_empty(spark, f"{folder}/sent", rows.schema).drop("batch_id")


class FolderStore:
    """A keyed store kept as JSON-lines files, one per partition and epoch.

    A file is written under a temporary name and renamed when the writer closes without
    error, so a failed attempt leaves nothing and a retried one replaces its file.
    """

    def __init__(self, folder: str, partition_id: int, epoch_id: int):
        self.files, base = fs.FileSystem.from_uri(folder)
        inside = f"{base}/epoch={epoch_id}"
        self.files.create_dir(inside, recursive=True)
        self.final = f"{inside}/part-{partition_id:05d}.json"
        self.tmp = f"{inside}/_part-{partition_id:05d}.{uuid.uuid4().hex}"
        self.handle = self.files.open_output_stream(self.tmp)

    def put(self, record: dict) -> None:
        self.handle.write((json.dumps(record, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error: BaseException | None) -> None:
        self.handle.close()
        if error is None:
            self.files.move(self.tmp, self.final)
        else:
            self.files.delete_file(self.tmp)


class RowWriter:
    """Writer object for ``writeStream.foreach``.

    ``client_factory(partition_id, epoch_id)`` opens a client with ``put(record)`` and
    ``close(error)``; ``fields`` are the row fields written, missing numbers as null.
    """

    def __init__(self, client_factory: Callable[[int, int], object], fields: list[str]):
        self.client_factory, self.fields, self.client = client_factory, fields, None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.client = self.client_factory(partition_id, epoch_id)
        return True

    def process(self, row: Row) -> None:
        self.client.put({f: row[f] for f in self.fields})

    def close(self, error: BaseException | None) -> None:
        if self.client is not None:
            self.client.close(error)
            self.client = None


class FolderReceiver:
    """A receiver that keeps what it is sent as one JSON-lines file per batch and partition."""

    def __init__(self, folder: str, batch_id: int, partition_id: int):
        self.store = FolderStore(f"{folder}/batch={batch_id}", partition_id, 0)

    def send(self, record: dict) -> None:
        self.store.put(record)

    def close(self, error: BaseException | None) -> None:
        self.store.close(error)


def push_partitions(batch: DataFrame, batch_id: int,
                    client_factory: Callable[[int, int], object], fields: list[str]) -> None:
    """Send every row of ``batch`` from the executors, one client per partition; the client
    is closed even when sending fails."""

    def push(rows: Iterable[Row]) -> None:
        client = client_factory(batch_id, TaskContext.get().partitionId())
        error = None
        try:
            for row in rows:
                client.send({f: row[f] for f in fields})
        except BaseException as exc:
            error = exc
            raise
        finally:
            client.close(error)

    batch.select(*fields).foreachPartition(push)
