"""Look into folders of any storage that Spark reads, through its own file systems."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a write has finished, sorted; none if there is no
    such path. Spark leaves an empty file ``_SUCCESS`` in a folder once all of it is there."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/_SUCCESS")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


#: How many tasks at most list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_many_folders(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    """The table at ``path``, which has a folder for each of very many partitions.

    Spark lists the folders when it opens the table. By default it starts a task for each, which
    costs far more than to list one; here each core gets a few tasks that list many."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)
