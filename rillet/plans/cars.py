"""Car records: typed projections, filters, table aggregates, running aggregates over the
car stream, and delivery of cars to topics, keyed stores, relational tables and receivers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.text import full_upper
from rillet.plans.common import complete_result, delivered
from rillet.schemas import CARS
from rillet.session import run_folder
from rillet.sources.tables import read_stream, read_table
from rillet.streaming.delivery import (FolderReceiver, FolderStore, RowWriter, publish_recorded,
                                       push_partitions)
from rillet.streaming.run import start_foreach_batch, start_foreach_writer
from rillet.streaming.sinks import KeyedTable, RelationalTable

# Names of American cars, over a view registered under the name given to the job.
USA_CARS_SQL = "SELECT car_id, name FROM {view} WHERE origin = 'USA'"

POUNDS_PER_KG = 2.2


def car_names(spark: SparkSession, folder: str) -> DataFrame:
    """Rows bound to the car record type, then the id and name of each."""
    return read_table(spark, folder, "cars").to(CARS).select("car_id", "name")


def usa_cars_sql(spark: SparkSession, folder: str, view: str = "cars") -> DataFrame:
    """American cars chosen with SQL over a registered view."""
    read_table(spark, folder, "cars").createOrReplaceTempView(view)
    return spark.sql(USA_CARS_SQL.format(view=view))


def not_usa(spark: SparkSession, folder: str) -> DataFrame:
    """Cars whose origin is known and is not exactly 'USA'."""
    return (read_table(spark, folder, "cars").where(F.col("origin") != F.lit("USA"))
            .select("car_id", "name", "origin"))


def horsepower_over(spark: SparkSession, folder: str, threshold: int = 140) -> DataFrame:
    """Cars with more than ``threshold`` horsepower; missing horsepower reads as 0."""
    return (read_table(spark, folder, "cars")
            .where(F.coalesce(F.col("horsepower"), F.lit(0)) > threshold)
            .select("car_id", "name", "horsepower"))


def horsepower_stats(cars: DataFrame) -> DataFrame:
    return cars.agg(F.avg("horsepower").alias("avg_horsepower"),
                    F.min("horsepower").alias("min_horsepower"),
                    F.max("horsepower").alias("max_horsepower"),
                    F.sum("horsepower").alias("sum_horsepower"))


def average_horsepower(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, least, largest and total horsepower over the whole table (nulls skipped)."""
    return horsepower_stats(read_table(spark, folder, "cars"))


def count_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per exact origin value; null is its own group."""
    return read_table(spark, folder, "cars").groupBy("origin").count()


def weight_kg(spark: SparkSession, folder: str) -> DataFrame:
    """Weight in pounds and in kilograms (pounds / 2.2)."""
    return read_table(spark, folder, "cars").select(
        "car_id", "name", "weight_in_lbs",
        (F.col("weight_in_lbs").cast("double") / F.lit(POUNDS_PER_KG)).alias("weight_in_kg"))


def running_average_horsepower(spark: SparkSession, folder: str) -> DataFrame:
    """Mean horsepower over the car stream so far, refreshed every batch (complete mode)."""
    stream = read_stream(spark, folder, "cars").agg(
        F.avg("horsepower").alias("avg_horsepower"),
        F.count("horsepower").alias("cars_counted"))
    return complete_result(spark, "cars_running_average_horsepower", stream)


def running_count_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per exact origin over the stream so far, refreshed every batch."""
    stream = read_stream(spark, folder, "cars").groupBy("origin").count()
    return complete_result(spark, "cars_running_count_by_origin", stream)


def upsert_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """A keyed table of name to horsepower; each write replaces the row of its name, so the
    newest car (largest id) of each name wins."""
    work = run_folder(spark, "cars_upsert_by_name")
    table = KeyedTable(spark, f"{work}/table", ["name"], order=["car_id"])
    stream = read_stream(spark, folder, "cars").select("name", "horsepower", "car_id")
    start_foreach_batch(stream, table.upsert, checkpoint=f"{work}/checkpoint")
    return table.read().select("name", "horsepower")


def row_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Each car row written by a per-partition writer, opened and closed every epoch, into a
    keyed store of name to horsepower; read back as the newest row per name."""
    work = run_folder(spark, "cars_row_writer")
    store = f"{work}/store"
    writer = RowWriter(lambda p, e: FolderStore(store, p, e), ["car_id", "name", "horsepower"])
    stream = read_stream(spark, folder, "cars").select("car_id", "name", "horsepower")
    start_foreach_writer(stream, writer, checkpoint=f"{work}/checkpoint")
    schema = T.StructType([T.StructField("car_id", T.LongType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("horsepower", T.LongType()),
                           T.StructField("epoch", T.LongType())])
    written = delivered(spark, store, schema, read_table(spark, folder, "cars"))
    newest = F.max_by(F.col("horsepower"), F.struct("epoch", "car_id"))
    return written.groupBy("name").agg(newest.alias("horsepower"))


def partition_push(spark: SparkSession, folder: str) -> DataFrame:
    """Every car row pushed from the executors to a receiver, one client per partition."""
    work = run_folder(spark, "cars_partition_push")
    inbox = f"{work}/receiver"
    fields = ["car_id", "name", "horsepower", "origin"]

    def handler(batch: DataFrame, batch_id: int) -> None:
        push_partitions(batch, batch_id, lambda b, p: FolderReceiver(inbox, b, p), fields)

    start_foreach_batch(read_stream(spark, folder, "cars"), handler,
                        checkpoint=f"{work}/checkpoint")
    schema = T.StructType([T.StructField("car_id", T.LongType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("horsepower", T.LongType()),
                           T.StructField("origin", T.StringType())])
    return delivered(spark, inbox, schema, read_table(spark, folder, "cars")).select(*fields)


def names_publish_keyed(spark: SparkSession, folder: str,
                        bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each car name keyed by its upper-cased form; returns the published messages."""
    cars = read_stream(spark, folder, "cars")
    rows = cars.select(full_upper("name").alias("key"), F.col("name").alias("value"))
    return publish_recorded(rows, topic="car_names_publish_keyed", folder=run_folder(spark, "car_names_publish_keyed"),
                            bootstrap_servers=bootstrap_servers)


def car_json(cars: DataFrame) -> DataFrame:
    """Key = name, value = JSON object of Name, Horsepower and Origin; null fields left out."""
    body = F.to_json(F.struct(F.col("name").alias("Name"), F.col("horsepower").alias("Horsepower"),
                              F.col("origin").alias("Origin")))
    return cars.select(F.col("name").alias("key"), body.alias("value"))


def publish_json(spark: SparkSession, folder: str,
                 bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each car as a JSON message keyed by name; returns the published messages."""
    rows = car_json(read_stream(spark, folder, "cars"))
    return publish_recorded(rows, topic="cars_publish_json", folder=run_folder(spark, "cars_publish_json"),
                            bootstrap_servers=bootstrap_servers)


def append_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Append each batch of car records to a SQL table created on first use; a retried batch
    replaces its own partition, so the table holds every car once."""
    work = run_folder(spark, "cars_append_relational")
    table = RelationalTable(spark, f"cars_{uuid.uuid4().hex[:10]}", f"{work}/table")
    start_foreach_batch(read_stream(spark, folder, "cars"), table.append,
                        checkpoint=f"{work}/checkpoint")
    return table.read()


def from_literal_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A car table from literal rows, typed by the declared car schema."""
    return spark.createDataFrame(rows, CARS)


# Reference SQL (DuckDB dialect) over the stored feeds, one statement per job above.
CAR_NAMES_SQL = "SELECT car_id, name FROM cars"
USA_CAR_NAMES_SQL = "SELECT car_id, name FROM cars WHERE origin = 'USA'"
CARS_NOT_USA_SQL = "SELECT car_id, name, origin FROM cars WHERE origin <> 'USA'"
CARS_OVER_140_HP_SQL = ("SELECT car_id, name, horsepower FROM cars "
                        "WHERE coalesce(horsepower, 0) > 140")
HORSEPOWER_STATS_SQL = """
SELECT avg(horsepower) AS avg_horsepower, min(horsepower) AS min_horsepower,
       max(horsepower) AS max_horsepower, sum(horsepower)::BIGINT AS sum_horsepower
FROM cars"""
CARS_PER_ORIGIN_SQL = "SELECT origin, count(*) AS count FROM cars GROUP BY origin"
CAR_WEIGHT_KG_SQL = """
SELECT car_id, name, weight_in_lbs, weight_in_lbs::DOUBLE / 2.2::DOUBLE AS weight_in_kg
FROM cars"""
RUNNING_AVERAGE_HORSEPOWER_SQL = """
SELECT avg(horsepower) AS avg_horsepower, count(horsepower) AS cars_counted FROM cars"""
NEWEST_HORSEPOWER_BY_NAME_SQL = """
SELECT name, horsepower FROM (
  SELECT name, horsepower, row_number() OVER (PARTITION BY name ORDER BY car_id DESC) AS rn
  FROM cars) WHERE rn = 1"""
PUSHED_CARS_SQL = "SELECT car_id, name, horsepower, origin FROM cars"
UPPER_KEYED_NAMES_SQL = "SELECT upper(name) AS key, name AS value FROM cars"
CAR_JSON_MESSAGES_SQL = """
SELECT name AS key,
       '{' || concat_ws(',', '"Name":' || to_json(name),
                        CASE WHEN horsepower IS NOT NULL THEN '"Horsepower":' || horsepower END,
                        CASE WHEN origin IS NOT NULL THEN '"Origin":' || to_json(origin) END)
       || '}' AS value
FROM cars"""
ALL_CARS_SQL = "SELECT * FROM cars"
