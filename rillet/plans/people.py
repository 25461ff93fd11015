"""Person lines: decoding, ages, name expansion, filters, per-arrival-minute batch counts and
JSON folders per batch.

A *batch* here is one whole UTC minute of arrival, the fixed interval a person feed is
collected in. Counts per batch reset every batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.decode import decode_people
from rillet.plans.common import appended_result
from rillet.schemas import PERSON
from rillet.session import run_folder, use_utc
from rillet.sources.folders import read_many_folders
from rillet.sources.tables import read_stream, read_table

PERSON_COLUMNS = ["line_id", *PERSON.fieldNames()]
AS_OF = dt.date(2024, 3, 31)


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode_people(read_table(spark, folder, "people_lines")).select(
        *PERSON_COLUMNS, "arrived")


def lines_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The person feed read as a stream and decoded into typed person rows."""
    use_utc(spark)
    stream = decode_people(read_stream(spark, folder, "people_lines")).select(*PERSON_COLUMNS)
    return appended_result(spark, "people_lines_decode", stream)


def completed_years(birth: str, as_of: dt.date) -> F.Column:
    """Whole years from ``birth`` to ``as_of``: it rises on each birthday, and for a
    29 February birth on 1 March of common years."""
    return F.expr(f"timestampdiff(YEAR, {birth}, DATE'{as_of.isoformat()}')").cast("int")


def ages(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Full name and completed years of age on ``as_of`` for persons with a birth date."""
    people = decoded(spark, folder).where(F.col("birth_date").isNotNull())
    full_name = F.concat(F.coalesce("first_name", F.lit("null")), F.lit(" "),
                         F.coalesce("last_name", F.lit("null")))
    return people.select("line_id", full_name.alias("full_name"),
                         completed_years("birth_date", as_of).alias("age"))


def first_middle_names(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per person: kind 'first' with the first name, 'middle' with the middle."""
    people = decoded(spark, folder)
    pairs = F.array(F.struct(F.lit("first").alias("kind"), F.col("first_name").alias("name")),
                    F.struct(F.lit("middle").alias("kind"), F.col("middle_name").alias("name")))
    return people.select("line_id", F.inline(pairs))


def high_income(spark: SparkSession, folder: str, threshold: int = 80000) -> DataFrame:
    """Decoded persons earning more than ``threshold``."""
    return decoded(spark, folder).where(F.col("salary") > threshold).select(*PERSON_COLUMNS)


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per arrival minute, from the first line's minute to the last's, with 0 for a
    minute without lines. The minute grid is generated by a distributed range."""
    use_utc(spark)
    lines = read_table(spark, folder, "people_lines").select(
        F.unix_seconds(F.date_trunc("minute", "arrived")).alias("m"))
    counts = lines.groupBy("m").agg(F.count("*").alias("lines"))
    bounds = counts.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "batch_minute timestamp, lines bigint")
    grid = spark.range(bounds["lo"], bounds["hi"] + 60, 60).withColumnRenamed("id", "m")
    return (grid.join(counts, "m", "left")
            .select(F.timestamp_seconds("m").alias("batch_minute"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def batch_first_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each non-null first name within each arrival minute."""
    use_utc(spark)
    people = decoded(spark, folder).where(F.col("first_name").isNotNull())
    return (people.groupBy(F.date_trunc("minute", "arrived").alias("batch_minute"), "first_name")
            .count())


def batch_salary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the known salaries within each arrival minute: a whole-batch reduce, so a
    minute with no salary gives no row (there is nothing to reduce)."""
    use_utc(spark)
    people = decoded(spark, folder).where(F.col("salary").isNotNull())
    return (people.groupBy(F.date_trunc("minute", "arrived").alias("batch_minute"))
            .agg(F.sum("salary").alias("total_salary")))


def batch_salary_by_last_name(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the known salaries per last name within each arrival minute: a reduce by key
    that restarts every batch."""
    use_utc(spark)
    people = decoded(spark, folder).where(
        F.col("last_name").isNotNull() & F.col("salary").isNotNull())
    return (people.groupBy(F.date_trunc("minute", "arrived").alias("batch_minute"), "last_name")
            .agg(F.sum("salary").alias("total_salary")))


def json_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decoded persons written as JSON lines, one folder per arrival minute
    (``batch_minute=...``). A rerun replaces the folders of the minutes it writes."""
    use_utc(spark)
    out = out or f"{run_folder(spark, 'people_json_batches')}/batches"
    people = decoded(spark, folder).withColumn("batch_minute", F.date_trunc("minute", "arrived"))
    (people.drop("arrived").hint("rebalance", "batch_minute").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_minute").json(out))
    schema = T.StructType([*PERSON.fields, T.StructField("line_id", T.LongType()),
                           T.StructField("batch_minute", T.TimestampType())])
    return read_many_folders(spark, out, schema, "json").select(*PERSON_COLUMNS, "batch_minute")


# Reference SQL (DuckDB dialect) over the stored feeds.
DECODED_PEOPLE_SQL = """
SELECT line_id, arrived AT TIME ZONE 'UTC' AS arrived,
  CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
  f[2] AS first_name, f[3] AS middle_name, f[4] AS last_name, f[5] AS gender,
  CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(f[6] AS DATE) END AS birth_date,
  f[7] AS ssn,
  CASE WHEN regexp_full_match(f8, '-?[0-9]+') THEN TRY_CAST(f8 AS INTEGER) END AS salary
FROM (SELECT *, CASE WHEN len(f) >= 8 THEN array_to_string(f[8:], ':') END AS f8
      FROM (SELECT line_id, arrived, string_split(value, ':') AS f FROM people_lines))"""
PERSON_ROWS_SQL = ("SELECT line_id, id, first_name, middle_name, last_name, gender, birth_date, "
                   f"ssn, salary FROM ({DECODED_PEOPLE_SQL})")
PERSON_AGES_SQL = f"""
SELECT line_id,
  coalesce(first_name, 'null') || ' ' || coalesce(last_name, 'null') AS full_name,
  (2024 - year(birth_date)
   - CASE WHEN 331 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END)::INTEGER AS age
FROM ({DECODED_PEOPLE_SQL}) WHERE birth_date IS NOT NULL"""
FIRST_AND_MIDDLE_NAMES_SQL = f"""
SELECT line_id, 'first' AS kind, first_name AS name FROM ({DECODED_PEOPLE_SQL})
UNION ALL
SELECT line_id, 'middle' AS kind, middle_name AS name FROM ({DECODED_PEOPLE_SQL})"""
HIGH_INCOME_PEOPLE_SQL = f"SELECT * FROM ({PERSON_ROWS_SQL}) WHERE salary > 80000"
LINES_PER_MINUTE_SQL = """
WITH counts AS (
  SELECT date_trunc('minute', arrived AT TIME ZONE 'UTC') AS m, count(*) AS lines
  FROM people_lines GROUP BY 1),
grid AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MINUTE)) AS m FROM counts)
SELECT grid.m AS batch_minute, coalesce(counts.lines, 0)::BIGINT AS lines
FROM grid LEFT JOIN counts USING (m)"""
FIRST_NAMES_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', arrived) AS batch_minute, first_name, count(*) AS count
FROM ({DECODED_PEOPLE_SQL}) WHERE first_name IS NOT NULL GROUP BY 1, 2"""
SALARY_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', arrived) AS batch_minute, sum(salary)::BIGINT AS total_salary
FROM ({DECODED_PEOPLE_SQL}) WHERE salary IS NOT NULL GROUP BY 1"""
SALARY_PER_MINUTE_AND_LAST_NAME_SQL = f"""
SELECT date_trunc('minute', arrived) AS batch_minute, last_name,
       sum(salary)::BIGINT AS total_salary
FROM ({DECODED_PEOPLE_SQL}) WHERE salary IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2"""
PEOPLE_WITH_BATCH_MINUTE_SQL = f"""
SELECT line_id, id, first_name, middle_name, last_name, gender, birth_date, ssn, salary,
       date_trunc('minute', arrived) AS batch_minute
FROM ({DECODED_PEOPLE_SQL})"""
