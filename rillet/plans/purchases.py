"""Purchase leaderboards and totals over event-time windows.

Purchases are streamed from the stored feed with the declared schema. Daily windows are
tumbling UTC days; sliding windows are 24 hours long and start every hour. Sliding results
are kept per one-hour pane in the stream's state and widened to 24-hour windows when read,
so each purchase is aggregated once instead of 24 times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.ranking import best_per_group
from rillet.operators.windows import widen_panes as widen
from rillet.plans.common import appended_result, complete_result, replayed_result, updated_result
from rillet.session import run_folder, use_utc
from rillet.sources.folders import finished_folders
from rillet.sources.replay import SLICE_HOURS
from rillet.schemas import PURCHASES
from rillet.sources.tables import read_json_stream, read_stream, read_table
from rillet.streaming.sinks import ResultTable

def leaderboard_order() -> list:
    """Window start, then total quantity (largest first, nulls last), then item (a null
    item first, as in any ascending Spark order)."""
    return [F.col("window_start").asc(), F.col("total_quantity").desc_nulls_last(),
            F.col("item").asc()]


def daily_item_totals(purchases: DataFrame) -> DataFrame:
    """Sum of non-null quantities per UTC day and exact item (null item is a group).
    Rows without event time fall in no day. Works on a table or a stream."""
    return (purchases.where(F.col("time").isNotNull())
            .groupBy(F.window("time", "1 day").alias("w"), "item")
            .agg(F.sum("quantity").alias("total_quantity"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "item", "total_quantity"))


def hourly_item_panes(purchases: DataFrame) -> DataFrame:
    """Quantity per item and hour pane: the state a sliding 24-hour leaderboard keeps."""
    return (purchases.where(F.col("time").isNotNull())
            .groupBy(F.window("time", "1 hour").start.alias("pane"), "item")
            .agg(F.sum("quantity").alias("total_quantity")))


def widen_panes(panes: DataFrame, keys: list[str]) -> DataFrame:
    """Hour panes to 24-hour windows starting every hour."""
    return widen(panes, "pane", "24 hours", "1 hour", keys, {"total_quantity": "sum"})


def daily_leaderboard_run(spark: SparkSession, stream: DataFrame,
                          folder: str | None = None) -> DataFrame:
    """The daily leaderboard as a complete-mode stream; each batch replaces the result."""
    result = complete_result(spark, "purchases_daily_leaderboard", daily_item_totals(stream),
                             folder)
    return result.orderBy(*leaderboard_order())


def daily_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity per UTC day and item over the purchase stream, ordered by day, then
    quantity (largest first), then item."""
    use_utc(spark)
    return daily_leaderboard_run(spark, read_stream(spark, folder, "purchases"))


def sliding_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity per item over 24-hour windows sliding every hour."""
    use_utc(spark)
    panes = updated_result(spark, "purchases_sliding_leaderboard",
                           hourly_item_panes(read_stream(spark, folder, "purchases")),
                           ["pane", "item"])
    return widen_panes(panes, ["item"]).orderBy(*leaderboard_order())


def best_seller_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The item with the largest daily total (ties to the smallest item) per UTC day."""
    use_utc(spark)
    totals = daily_item_totals(read_table(spark, folder, "purchases"))
    return best_seller(totals)


def best_seller_per_24h(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling item in each 24-hour window sliding every hour."""
    use_utc(spark)
    panes = hourly_item_panes(read_table(spark, folder, "purchases"))
    return best_seller(widen_panes(panes, ["item"]))


def best_seller(totals: DataFrame) -> DataFrame:
    ranked = totals.where(F.col("item").isNotNull() & F.col("total_quantity").isNotNull())
    return best_per_group(ranked, ["window_start", "window_end"],
                          [("total_quantity", True), ("item", False)],
                          ["item", "total_quantity"])


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity of all purchases per UTC day of event time, kept by a stream."""
    use_utc(spark)
    stream = (read_stream(spark, folder, "purchases").where(F.col("time").isNotNull())
              .groupBy(F.window("time", "1 day").alias("w"))
              .agg(F.sum("quantity").alias("total_quantity"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "total_quantity"))
    return updated_result(spark, "purchases_daily_totals", stream, ["window_start"])


def sliding_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity of all purchases per 24-hour window sliding every hour."""
    use_utc(spark)
    stream = (read_stream(spark, folder, "purchases").where(F.col("time").isNotNull())
              .groupBy(F.window("time", "1 hour").start.alias("pane"))
              .agg(F.sum("quantity").alias("total_quantity")))
    panes = updated_result(spark, "purchases_sliding_totals", stream, ["pane"])
    return widen_panes(panes, [])


def daily_distinct_items(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct items per UTC day (HyperLogLog++, relative standard
    deviation ``rsd``); a mergeable sketch, so each task sends one small sketch per day."""
    use_utc(spark)
    purchases = read_table(spark, folder, "purchases")
    return (purchases.where(F.col("time").isNotNull() & F.col("item").isNotNull())
            .groupBy(F.window("time", "1 day").start.alias("window_start"))
            .agg(F.approx_count_distinct("item", rsd).cast("double").alias("approx_items")))


def from_json_files(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Purchases streamed from the JSON-lines files in ``path``, each line landed once. With a
    fixed ``folder`` a later run goes on with the files that it has not read yet."""
    use_utc(spark)
    return appended_result(spark, "purchases_json_files", read_json_stream(spark, path, PURCHASES),
                           folder)


def replay_backfill(spark: SparkSession, folder: str, run: str | None = None,
                    slice_hours: int = SLICE_HOURS) -> DataFrame:
    """Replay the stored purchases as a stream, arrival hours in ascending order, and land every
    row once, with the start of its arrival hour, in a Parquet table. With a fixed folder ``run`` a
    later call adds the hours that have come since, and no copies."""
    use_utc(spark)
    purchases = read_table(spark, folder, "purchases")
    return replayed_result(spark, "purchases_replay_backfill", purchases, "received", lambda stream: stream,
                           T.StructType([*PURCHASES, T.StructField("batch_hour", T.TimestampType())]), run, slice_hours=slice_hours)


def unusable() -> Column:
    """Whether no item total can use a purchase: its time, quantity or item is missing."""
    return F.col("time").isNull() | F.col("quantity").isNull() | F.coalesce(F.trim("item") == "", F.lit(True))


def with_one_spelling(purchases: DataFrame) -> DataFrame:
    """Usable purchases with each item in its most frequent spelling, then the smallest one. Names
    that differ in case or outer spaces mean the same item."""
    named = purchases.withColumn("item", F.trim("item")).withColumn("_item", F.lower("item"))
    spellings = named.groupBy("_item", "item").count()
    best = spellings.groupBy("_item").agg(F.min_by("item", F.struct(-F.col("count"), "item")).alias("_spelling"))
    return (named.join(best, "_item").withColumn("item", F.col("_spelling")).select(*purchases.columns))


def land_ledger(purchases: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Write every purchase once, to a clean table or to a quarantine table with its original
    columns, and read both back. Another run into the same folder replaces both tables."""
    spark = purchases.sparkSession
    once = purchases.dropDuplicates(["purchase_id"])
    landed = []
    for name, rows in (("clean", with_one_spelling(once.where(~unusable()))), ("quarantine", once.where(unusable()))):
        table = ResultTable(spark, f"{work}/{name}", purchases.schema)
        table.write(rows, 1 + max(map(int, finished_folders(spark, f"{work}/{name}")), default=-1))
        landed.append(table.read())
    return landed[0], landed[1]


def clean_ledger(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Every usable purchase once, with one spelling per item; the others go to quarantine."""
    use_utc(spark)
    return land_ledger(read_table(spark, folder, "purchases"), run or run_folder(spark, "purchases_clean_ledger"))[0]


# Reference SQL (DuckDB dialect) over the stored feeds.
_TIMED_PURCHASES = ("SELECT time AT TIME ZONE 'UTC' AS t, item, quantity FROM purchases "
                    "WHERE time IS NOT NULL")
DAILY_ITEM_TOTALS_SQL = f"""
SELECT date_trunc('day', t) AS window_start, date_trunc('day', t) + INTERVAL 1 DAY AS window_end,
       item, sum(quantity)::BIGINT AS total_quantity
FROM ({_TIMED_PURCHASES}) GROUP BY 1, 2, 3
ORDER BY window_start, total_quantity DESC NULLS LAST, item NULLS FIRST"""
_HOURLY_WINDOWS = f"""
SELECT date_trunc('hour', t) - INTERVAL (j) HOUR AS window_start,
       date_trunc('hour', t) - INTERVAL (j) HOUR + INTERVAL 24 HOUR AS window_end, item, quantity
FROM ({_TIMED_PURCHASES}), range(0, 24) r(j)"""
SLIDING_ITEM_TOTALS_SQL = f"""
SELECT window_start, window_end, item, sum(quantity)::BIGINT AS total_quantity
FROM ({_HOURLY_WINDOWS}) GROUP BY 1, 2, 3
ORDER BY window_start, total_quantity DESC NULLS LAST, item NULLS FIRST"""


def best_seller_sql(totals_sql: str) -> str:
    """The top item per window of ``totals_sql``: largest total, then smallest item."""
    return f"""
SELECT window_start, window_end, item, total_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY total_quantity DESC, item) AS rn
  FROM ({totals_sql}) WHERE item IS NOT NULL AND total_quantity IS NOT NULL)
WHERE rn = 1"""


DAILY_BEST_SELLER_SQL = best_seller_sql(DAILY_ITEM_TOTALS_SQL)
SLIDING_BEST_SELLER_SQL = best_seller_sql(SLIDING_ITEM_TOTALS_SQL)
DAILY_TOTALS_SQL = f"""
SELECT date_trunc('day', t) AS window_start, date_trunc('day', t) + INTERVAL 1 DAY AS window_end,
       sum(quantity)::BIGINT AS total_quantity
FROM ({_TIMED_PURCHASES}) GROUP BY 1, 2"""
SLIDING_TOTALS_SQL = f"""
SELECT window_start, window_end, sum(quantity)::BIGINT AS total_quantity
FROM ({_HOURLY_WINDOWS}) GROUP BY 1, 2"""
REPLAYED_PURCHASES_SQL = """
SELECT purchase_id, time AT TIME ZONE 'UTC' AS time, item, quantity,
       received AT TIME ZONE 'UTC' AS received,
       date_trunc('hour', received AT TIME ZONE 'UTC') AS batch_hour
FROM purchases"""
CLEAN_LEDGER_SQL = """
WITH once AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
usable AS (SELECT * REPLACE (trim(item, ' ') AS item) FROM once
           WHERE time IS NOT NULL AND quantity IS NOT NULL AND trim(item, ' ') <> ''),
spelled AS (SELECT lower(item) AS same, item, count(*) AS times FROM usable GROUP BY 1, 2),
best AS (SELECT DISTINCT ON (same) same, item FROM spelled ORDER BY same, times DESC, item)
SELECT purchase_id, time AT TIME ZONE 'UTC' AS time, best.item, quantity, received AT TIME ZONE 'UTC' AS received
FROM usable JOIN best ON lower(usable.item) = best.same"""
