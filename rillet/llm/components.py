"""Connected components of a graph whose links fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import run_folder


#: Lets Spark delete shuffled data as soon as the query that needed it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read back, which ends its lineage. What was
    shuffled to make it leaves the disks at once, not when the driver next collects garbage."""
    path, conf = f"{run_folder(frame.sparkSession, 'llm')}/{name}", frame.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _to_smallest(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link each node's larger neighbours, or else its smaller ones and itself, to the smallest
    node it knows."""
    if all_neighbours:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if not all_neighbours:
        links = links.unionByName(smallest.select("a", F.col("a").alias("b")))
    moved = links.join(smallest, "a")
    if all_neighbours:
        moved = moved.where("b > a")
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _unsettled(links: DataFrame) -> DataFrame:
    """Nodes that hang on several others, or on one while others hang on them."""
    ends = links.select("a").unionByName(links.select(F.col("b").alias("a")).distinct())
    return ends.groupBy("a").count().where("count > 1")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``, ``b`` (numbers, not null).

    ``component`` is the smallest node that can be reached. Two kinds of rounds alternate until
    every node hangs on exactly one that hangs on no other: in one, every node hangs its larger
    neighbours on the smallest node it knows, in the other its smaller ones. Each round is a
    grouping and a join; the links, never more than at the start, are all that is kept.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    while not _unsettled(links).isEmpty():
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return hung.unionByName(roots)
