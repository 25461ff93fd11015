"""Exact medians per group, where a group may hold any share of the rows.

No task sorts a group. Equal values are counted together first. Then each round cuts the range that
holds a group's median into buckets, counts them and keeps one, until few enough different values
are left to rank. A round is a grouping with map-side sums; the rows themselves never move again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets that a range is cut into, and different values that a task may rank for one group.
BUCKETS, RANKED_AT_ONCE = 1024, 10_000


def _middle_range(values: DataFrame, group: str, ranked_at_once: int) -> DataFrame:
    """Per group the number ``n`` of its values, and a range ``low`` to ``high`` with at most
    ``ranked_at_once`` different values, whose ``rank``-th value is the lower median."""
    ranges = values.groupBy(group).agg(F.sum("times").alias("n"), F.min("value").alias("low"),
                                       F.max("value").alias("high"))
    ranges = ranges.withColumn("rank", F.floor((F.col("n") + 1) / 2)).checkpoint()
    while True:
        inside = values.join(ranges, group).where(F.col("value").between(F.col("low"), F.col("high")))
        most = inside.groupBy(group).count().agg(F.max("count")).first()[0]
        if most is None or most <= ranked_at_once:
            return ranges
        # Halved, so that no difference of two finite numbers overflows.
        half = lambda name: F.col(name) / 2 - F.col("low") / 2
        share = F.coalesce(F.try_divide(half("value"), half("high")), F.lit(0.0))
        buckets = (inside.groupBy(group, "n", "rank", F.floor(share * (BUCKETS - 1)).alias("bucket"))
                   .agg(F.sum("times").alias("times"), F.min("value").alias("low"), F.max("value").alias("high")))
        up_to = F.sum("times").over(Window.partitionBy(group).orderBy("bucket"))
        ranges = (buckets.withColumn("rank", F.col("rank") - (up_to - F.col("times")))
                  .where((F.col("rank") >= 1) & (F.col("rank") <= F.col("times")))
                  .select(group, "n", "low", "high", "rank").checkpoint())


def medians(rows: DataFrame, group: str, value: str, ranked_at_once: int = RANKED_AT_ONCE) -> DataFrame:
    """``group`` and its exact ``median``: the middle value, or the mean of the two middle ones.

    ``value`` must be finite and not null. A null group is a group. The rows are read several
    times, so hand over a stored table.
    """
    key = F.struct(F.col(group).isNull().alias("absent"), F.coalesce(group, F.lit("")).alias("name"))
    # A struct that is never null joins a null group to itself.
    values = (rows.groupBy(key.alias("group"), F.col(value).cast("double").alias("value"))
              .agg(F.count("*").alias("times")).checkpoint())
    ranges = _middle_range(values, "group", ranked_at_once)
    inside = values.join(ranges, "group").where(F.col("value").between(F.col("low"), F.col("high")))
    up_to = F.sum("times").over(Window.partitionBy("group").orderBy("value"))
    lower = (inside.withColumn("up_to", up_to).where(F.col("up_to") >= F.col("rank"))
             .groupBy("group", "n").agg(F.min("value").alias("lower")))
    after = F.col("value") > F.col("lower")
    found = (values.join(lower, "group").groupBy("group", "n", "lower")
             .agg(F.sum(F.when(~after, F.col("times"))).alias("up_to"), F.min(F.when(after, F.col("value"))).alias("next")))
    alone = (F.col("n") % 2 == 1) | (F.col("up_to") > F.col("n") / 2)
    return found.select(F.when(~F.col("group.absent"), F.col("group.name")).alias(group),
                        F.when(alone, F.col("lower")).otherwise((F.col("lower") + F.col("next")) / 2).alias("median"))
