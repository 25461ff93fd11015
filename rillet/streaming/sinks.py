"""Batch handlers that land streaming output in tables and folders.

Every handler here is idempotent per batch id: a batch that Spark hands over again after a
failure replaces what its first attempt wrote instead of adding to it.

* :class:`ResultTable` keeps the whole result of a complete-mode query.
* :class:`KeyedTable` keeps one row per key for update-mode queries and upserts. A write touches
  only the rows that changed, and a retried batch simply replaces its own changes.
* :func:`batch_folder_writer` writes each batch to its own folder (text or JSON).
* :class:`RelationalTable` appends batches to a SQL table, one partition per batch.
* :func:`jdbc_append_writer` appends batches to an external database over JDBC.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.sources.folders import delete_folder, finished_folders

EPOCH = "epoch"


class ResultTable:
    """The current full result of a complete-mode query, replaced by every batch.

    Each batch is a version in a folder of its own, and readers take the newest finished one, so a
    write that fails leaves the result as it was. The last two versions stay; older ones go when the
    object that wrote them writes again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self._written: list[int] = []

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{int(batch_id)}")
        self._written.append(int(batch_id))
        while len(self._written) > 2:
            delete_folder(self.spark, f"{self.path}/{self._written.pop(0)}")

    def read(self) -> DataFrame:
        versions = [int(name) for name in finished_folders(self.spark, self.path)]
        if not versions and self.schema is not None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(f"{self.path}/{max(versions, default=0)}")


class KeyedTable:
    """A table with one live row per key, kept as a log of changes and now and then written whole.

    ``upsert`` writes the batch's rows (reduced to the newest per key by ``order``) into the
    folder of its batch id, replacing an earlier attempt of the same batch. Every
    ``compact_every`` batches the live rows of all keys are written as a new base. ``read`` takes
    the newest finished base and the changes since, and keeps for every key the row of the highest
    batch id, then the highest ``order``; so its cost does not grow with the number of batches.

    A base that fails is ignored: the one before it and all changes since are still there. What two
    bases have replaced goes when the object that wrote it writes again.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order: Sequence[str] = (), schema: T.StructType | None = None, compact_every: int = 16):
        self.spark, self.path = spark, path
        self.keys, self.order, self.schema = list(keys), list(order), schema
        self.compact_every = compact_every
        self._written: list[tuple[int, str]] = []

    def _newest(self, df: DataFrame, rank: list[str]) -> DataFrame:
        values = [c for c in df.columns if c not in self.keys]
        newest = F.max_by(F.struct(*[F.col(c) for c in values]),
                          F.struct(*[F.col(c) for c in rank]))
        return (df.groupBy(*self.keys).agg(newest.alias("_row"))
                .select(*self.keys, "_row.*"))

    def _finished(self, kind: str) -> list[int]:
        return sorted(int(name) for name in finished_folders(self.spark, f"{self.path}/{kind}"))

    def _live(self, bases: list[int], changes: list[int]) -> DataFrame | None:
        """The newest row of every key, with the batch that wrote it."""
        base = max(bases, default=-1)
        folders = [f"{self.path}/base/{base}"] if bases else []
        folders += [f"{self.path}/changes/{i}" for i in changes if i > base]
        return self._newest(self.spark.read.parquet(*folders), [EPOCH, *self.order]) if folders else None

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{kind}/{batch_id}")
        self._written.append((batch_id, kind))

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        rows = self._newest(batch, self.order) if self.order else batch
        self._write(rows.withColumn(EPOCH, F.lit(batch_id).cast("bigint")), "changes", batch_id)
        if (batch_id + 1) % self.compact_every:
            return
        bases = [i for i in self._finished("base") if i < batch_id]
        self._write(self._live(bases, [i for i in self._finished("changes") if i <= batch_id]), "base", batch_id)
        replaced = max(bases, default=-1)
        outdated = [(i, kind) for i, kind in self._written if i < replaced + (kind == "changes")]
        for i, kind in outdated:
            delete_folder(self.spark, f"{self.path}/{kind}/{i}")
        self._written = [w for w in self._written if w not in outdated]

    def read(self) -> DataFrame:
        live = self._live(self._finished("base"), self._finished("changes"))
        if live is None:
            if self.schema is None:
                raise FileNotFoundError(f"nothing was written to {self.path}")
            return self.spark.createDataFrame([], self.schema)
        return live.drop(EPOCH) if self.schema is None else live.select(*self.schema.fieldNames())


def batch_folder_writer(path: str, fmt: str = "json",
                        partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A batch handler writing batch ``n`` to ``path/batch_id=n`` as ``fmt`` (json, text,
    parquet, csv). A rerun of batch ``n`` replaces that folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{path}/batch_id={int(batch_id)}")

    return write


class RelationalTable:
    """Append each batch to a SQL table, one partition per batch id.

    The table is created on first use at ``location``. A batch written again replaces its own
    partition and no other, so retries leave no copies and earlier batches stay. Readers see the
    table's rows without the batch column.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark, self.name, self.location = spark, name, location

    def append(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(EPOCH, F.lit(int(batch_id)).cast("bigint"))
        if not self.spark.catalog.tableExists(self.name):
            (rows.limit(0).write.format("parquet").partitionBy(EPOCH)
             .option("path", self.location).saveAsTable(self.name))
        columns = [c for c in self.spark.table(self.name).columns if c != EPOCH]
        # A micro-batch belongs to the query's own session, which alone knows it by name.
        batch.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION ({EPOCH} = {int(batch_id)}) "
            "SELECT * FROM {rows}", rows=rows.select(*columns))

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(EPOCH)


def jdbc_append_writer(url: str, table: str, properties: dict[str, str] | None = None,
                       batch_column: str | None = None) -> Callable[[DataFrame, int], None]:
    """A batch handler appending each batch to ``table`` over JDBC; the table is created
    when missing. Delivery is at least once unless ``batch_column`` is set: then the batch id
    is stored in that column so that a reader (or a unique key on it and the row key) can
    discard a retried batch's second copy."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if batch_column is None else batch.withColumn(
            batch_column, F.lit(int(batch_id)).cast("bigint"))
        rows.write.jdbc(url, table, mode="append", properties=properties or {})

    return write
