"""Row-frame aggregates over ordered keys without putting a key's rows in one task.

A window function partitioned by a key sorts all of that key's rows in one task, which
stalls when one key holds a large share of the data. Here a row's position within its key
is found with a two-level count (per block of the order column, then a running total over
the few blocks of each key), and the frame of the last ``n`` rows becomes an ordinary
aggregate: each row is copied to the ``n`` positions whose frame it belongs to, and rows are
grouped by ``(key, position)``, which spreads a hot key over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, key: str, order: list[str], block_size: int = 1 << 16,
              out: str = "position") -> DataFrame:
    """Adds the 1-based position of every row within ``key`` by ``order`` (unique within
    a key). The last order column must be an integer; blocks are ranges of it."""
    *major, minor = order
    rows = df.withColumn("_block", F.floor(F.col(minor) / block_size))
    block_cols = [*major, "_block"]
    before = (rows.groupBy(key, *block_cols).agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(
                  F.sum("_n").over(Window.partitionBy(key).orderBy(*block_cols)
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_n"))
    inside = Window.partitionBy(key, *block_cols).orderBy(minor)
    return (rows.withColumn("_rn", F.row_number().over(inside))
            .join(before, [key, *block_cols])
            .withColumn(out, F.col("_before") + F.col("_rn"))
            .drop("_block", "_rn", "_before"))


def mean_of_last(df: DataFrame, key: str, order: list[str], value: str, n: int,
                 carry: list[str], out: str = "avg") -> DataFrame:
    """For every row from the ``n``-th of its key on, the mean of ``value`` over it and the
    ``n - 1`` rows before it; ``carry`` columns are taken from the row itself."""
    ranked = positions(df, key, order)
    copies = ranked.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    own = F.col("_j") == 0
    return (copies.groupBy(key, (F.col("position") + F.col("_j")).alias("_at"))
            .agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"),
                 *[F.max(F.when(own, F.col(c))).alias(c) for c in carry])
            .where(F.col("_n") == n)
            .select(key, *carry, (F.col("_sum") / F.lit(n)).cast("double").alias(out)))
