"""Delimited text feeds: post usage lines with a running average storage per type, and
monthly stock price lines.

Decoding jobs return the valid rows; the lines that do not parse are available from the
matching ``*_quarantine`` job, and the decoding jobs land both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.decode import decode_post_usage, decode_stocks
from rillet.plans.common import appended_result, land_decoded, updated_result
from rillet.session import run_folder, use_utc
from rillet.sources.lines import read_line_feed
from rillet.sources.tables import (feed_path, read_csv_stream, read_stream, read_table,
                                  stage_text_files)


def usage_decode(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Post usage lines decoded into type, count and storage; bad lines land in a quarantine table
    beside them."""
    valid, _ = land_decoded(spark, "usage_lines_decode", read_stream(spark, folder, "usage_lines"),
                            decode_post_usage, run)
    return valid.drop("arrived")


def usage_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Post usage lines that do not decode, with their raw value."""
    return decode_post_usage(read_table(spark, folder, "usage_lines")).quarantine.drop("arrived")


def usage_totals(usage: DataFrame) -> DataFrame:
    """Per post type: total count, total storage (64-bit) and storage per post (null for a
    zero count). Works on a stream in update mode."""
    return (usage.groupBy("post_type")
            .agg(F.sum(F.col("post_count").cast("bigint")).alias("total_count"),
                 F.sum("storage_used").alias("total_storage"))
            .withColumn("average_storage",
                        F.try_divide(F.col("total_storage").cast("double"), F.col("total_count"))))


def usage_running_average(spark: SparkSession, folder: str) -> DataFrame:
    """Usage lines streamed; every batch upserts the types it touched with their totals so
    far, kept in the stream's state."""
    stream = usage_totals(decode_post_usage(read_stream(spark, folder, "usage_lines")).valid)
    return updated_result(spark, "post_usage_running_average", stream, ["post_type"])


def stocks_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Stock price lines, read as a stream, decoded into company, date and price; bad lines
    are landed in a quarantine table beside them."""
    use_utc(spark)
    valid, _ = land_decoded(spark, "stock_lines_decode", read_stream(spark, folder, "stock_lines"),
                            decode_stocks)
    return valid


def stocks_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stock price lines that do not decode, with file, line number and raw value."""
    return decode_stocks(read_table(spark, folder, "stock_lines")).quarantine


STOCK_CSV = T.StructType([T.StructField("company", T.StringType()),
                          T.StructField("date", T.DateType()),
                          T.StructField("value", T.DoubleType()),
                          T.StructField("file_name", T.StringType())])


def stock_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stock lines written back as their headerless CSV files and read by a file stream
    with the CSV reader (dates as ``MMM d yyyy``): every non-blank line once, with its file
    name, company, date and price; a field that does not parse is null."""
    use_utc(spark)
    work = run_folder(spark, "stock_csv_files")
    files = stage_text_files(read_table(spark, folder, "stock_lines"), "file_name", "value",
                             f"{work}/files")
    stream = read_csv_stream(spark, files, STOCK_CSV, date_format="MMM d yyyy")
    return appended_result(spark, "stock_csv_files",
                           stream.select("file_name", "company", "date", "value"),
                           f"{work}/landed")


def custom_line_source(spark: SparkSession, folder: str) -> DataFrame:
    """The post usage lines streamed through the user-defined line feed
    (:mod:`rillet.sources.lines`) and landed once each with their position in the feed."""
    work = run_folder(spark, "custom_line_source")
    feed = read_line_feed(spark, feed_path(spark, folder, "usage_lines")[0], f"{work}/found")
    return appended_result(spark, "custom_line_source", feed, f"{work}/landed")


# Reference SQL (DuckDB dialect) over the stored feeds.
DECODED_USAGE_SQL = """
SELECT line_id, f[1] AS post_type, TRY_CAST(f[2] AS INTEGER) AS post_count,
       TRY_CAST(f[3] AS BIGINT) AS storage_used
FROM (SELECT line_id, string_split(value, ',') AS f FROM usage_lines WHERE value IS NOT NULL)
WHERE len(f) = 3 AND f[1] <> ''
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL"""
USAGE_TOTALS_BY_TYPE_SQL = f"""
SELECT post_type, sum(post_count)::BIGINT AS total_count, sum(storage_used)::BIGINT AS total_storage,
       CASE WHEN sum(post_count) = 0 THEN NULL
            ELSE sum(storage_used)::DOUBLE / sum(post_count) END AS average_storage
FROM ({DECODED_USAGE_SQL}) GROUP BY post_type"""
DECODED_STOCKS_SQL = """
SELECT file_name, line_no, f[1] AS company, try_strptime(f[2], '%b %d %Y')::DATE AS date,
       CAST(trim(f[3]) AS DOUBLE) AS value
FROM (SELECT file_name, line_no, string_split(value, ',') AS f FROM stock_lines)
WHERE len(f) = 3 AND f[1] <> ''
  AND regexp_full_match(f[2], '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2} [0-9]{4}')
  AND try_strptime(f[2], '%b %d %Y') IS NOT NULL
  AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"""
STOCK_CSV_ROWS_SQL = """
SELECT file_name, nullif(trim(f[1]), '') AS company,
       try_strptime(trim(f[2]), '%b %d %Y')::DATE AS date, TRY_CAST(trim(f[3]) AS DOUBLE) AS value
FROM (SELECT file_name, string_split(value, ',') AS f FROM stock_lines WHERE trim(value) <> '')"""
