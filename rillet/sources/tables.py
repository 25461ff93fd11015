"""Read the stored feeds as tables or as streams.

A feed ``name`` inside a folder of feeds is either one Parquet file ``<name>.parquet`` or a
directory of Parquet part files, ``<name>.parquet/`` or ``<name>/``, which is how a large
feed is stored. A directory is streamed as it is, and files added to it later extend the
stream. Spark streams only directories, so a single-file feed is streamed from its folder
narrowed to that file by a file-name filter. Both readers apply the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rillet.schemas import TABLES


def feed_path(spark: SparkSession, folder: str, name: str) -> tuple[str, bool]:
    """Where the feed ``name`` under ``folder`` is stored, and whether that is a directory:
    ``<name>.parquet`` (a file or a directory) if it exists, else the directory ``<name>``.
    Asks the folder's Hadoop file system, so any storage Spark reads works."""
    sc = spark.sparkContext
    base = folder.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        path = sc._jvm.org.apache.hadoop.fs.Path(candidate)
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if fs.exists(path):
            return candidate, fs.getFileStatus(path).isDirectory()
    return f"{base}/{name}.parquet", False


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The feed ``name`` under ``folder`` as a static table."""
    path, _ = feed_path(spark, folder, name)
    return spark.read.schema(TABLES[name]).parquet(path)


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed ``name`` under ``folder`` as a stream of appended rows."""
    path, is_directory = feed_path(spark, folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


#: How JSON lines hold times: ISO 8601 with microseconds and the offset.
JSON_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream over a folder of files with one JSON object per line, read with ``schema``;
    times are in the form of ``JSON_TIMES``."""
    return spark.readStream.schema(schema).option("timestampFormat", JSON_TIMES).json(path)


def stage_text_files(lines: DataFrame, file_col: str, value_col: str, path: str) -> str:
    """Write stored lines back out as text files under ``path``, one folder
    ``<file_col>=<name>`` per source file; returns ``path``.

    The rows are rebalanced on the file name, so a file holding a large share of the lines
    is written by several tasks and small files are merged into few tasks.
    """
    (lines.select(file_col, value_col).hint("rebalance", file_col)
     .write.partitionBy(file_col).text(path))
    return path


def read_csv_stream(spark: SparkSession, path: str, schema: T.StructType,
                    date_format: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a folder of headerless CSV files read with ``schema``.

    Spaces around fields are ignored and blank lines skipped. A field that does not parse as
    its type is null; the rest of its line is kept, and a line with fewer fields than the
    schema has nulls for the missing ones. Folders named ``<column>=<value>`` fill the
    schema column of that name.
    """
    reader = (spark.readStream.schema(schema).option("header", False)
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True))
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)
