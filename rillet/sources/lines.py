"""A user-defined, offset-based line feed for Structured Streaming.

``LineFeed`` is a Python data source (``spark.readStream.format("line_feed")``) over a folder
of Parquet files (or a single file) that each hold a column of text lines. Its offset is the number of row
groups handed out so far, counting files in the order in which they were found. That order is
kept in a log folder, so new files extend the feed whatever their age, and a restarted query
resumes from the offset in its checkpoint. Each row
group of a batch is one input partition, read on an executor with Arrow, so a batch spreads
over as many tasks as it has row groups and no line passes through the driver.

The driver only reads the footers of files it has not seen before, to learn their row
groups. Files must be complete when they appear and must not change afterwards, the same
rule Spark's own file source has.

Each row carries ``offset``, the line's position in the whole feed (rows of earlier row
groups plus its index in its own), and ``value``, the line.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "line_feed"
SCHEMA = "offset bigint, value string"


@dataclass
class RowGroupSplit(InputPartition):
    path: str
    group: int
    first_offset: int
    column: str


def _filesystem(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(root)


class LineFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root = options["path"].rstrip("/")
        self.column = options.get("column", "value")
        self.suffix = options.get("suffix", ".parquet")
        self.log = options["log"].rstrip("/")
        self._groups: list[tuple[str, int, int]] = []
        self._known: set[str] = set()
        self._next_offset = 0
        self._entries = 0

    def _add(self, path: str, row_counts: list[int]) -> None:
        self._known.add(path)
        for group, n in enumerate(row_counts):
            self._groups.append((path, group, self._next_offset))
            self._next_offset += n

    def _discover(self) -> None:
        """Append the row groups of files not seen before; the log has those of earlier runs.

        The files found together are one entry of the log, oldest first. An entry is written
        under another name and then renamed, so it is whole or absent.
        """
        import pyarrow.parquet as pq
        from pyarrow import fs

        logs, log = _filesystem(self.log)
        logs.create_dir(log, recursive=True)
        entries = sorted(i.path for i in logs.get_file_info(fs.FileSelector(log))
                         if i.base_name.endswith(".json"))
        for entry in entries[self._entries:]:
            with logs.open_input_file(entry) as handle:
                for path, row_counts in json.loads(handle.read()):
                    self._add(path, row_counts)
        self._entries = len(entries)
        filesystem, base = _filesystem(self.root)
        top = filesystem.get_file_info(base)
        infos = ([top] if top.type == fs.FileType.File
                 else filesystem.get_file_info(fs.FileSelector(base, recursive=True)))
        fresh = sorted((i for i in infos if i.type == fs.FileType.File
                        and i.base_name.endswith(self.suffix)
                        and not i.base_name.startswith(("_", "."))
                        and i.path not in self._known),
                       key=lambda i: (i.mtime_ns, i.path))
        found = []
        for info in fresh:
            with filesystem.open_input_file(info.path) as handle:
                meta = pq.ParquetFile(handle).metadata
            found.append((info.path, [meta.row_group(g).num_rows for g in range(meta.num_row_groups)]))
        if found:
            entry = f"{log}/{self._entries:012d}.json"
            with logs.open_output_stream(f"{entry}.part") as handle:
                handle.write(json.dumps(found).encode("utf-8"))
            logs.move(f"{entry}.part", entry)
            self._entries += 1
            for path, row_counts in found:
                self._add(path, row_counts)

    def initialOffset(self) -> dict:
        return {"groups": 0}

    def latestOffset(self) -> dict:
        self._discover()
        return {"groups": len(self._groups)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if end["groups"] > len(self._groups):
            self._discover()
        chosen = self._groups[start["groups"]:end["groups"]]
        return [RowGroupSplit(path, group, first, self.column) for path, group, first in chosen]

    def commit(self, end: dict) -> None:
        return None

    def read(self, partition: RowGroupSplit):
        import pyarrow as pa
        import pyarrow.parquet as pq

        filesystem, _ = _filesystem(self.root)
        with filesystem.open_input_file(partition.path) as handle:
            table = pq.ParquetFile(handle).read_row_group(partition.group,
                                                          columns=[partition.column])
        position = partition.first_offset
        for batch in table.to_batches():
            offsets = pa.array(range(position, position + batch.num_rows), pa.int64())
            position += batch.num_rows
            values = batch.column(0).cast(pa.string())
            yield pa.RecordBatch.from_arrays([offsets, values], names=["offset", "value"])


class LineFeed(DataSource):
    """Stream of text lines from a folder of Parquet files, one row group per task."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LineFeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("line_feed")`` known to the session."""
    spark.dataSource.register(LineFeed)


def read_line_feed(spark: SparkSession, path: str, log: str, column: str = "value",
                   suffix: str = ".parquet") -> DataFrame:
    """The line feed under ``path`` as a stream of (offset, value). ``log`` is a shared folder of
    this query alone, like its checkpoint, and must be given again when it restarts."""
    register(spark)
    return (spark.readStream.format(FORMAT).option("path", path).option("log", log).option("column", column)
            .option("suffix", suffix).load())


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as a stream of single-column ``value`` rows.

    The connection is opened by the driver when the query starts, so the socket source
    neither replays after a failure nor spreads over executors; keep it to trials and
    demos, and land production feeds in files or a message topic first.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .load())
