"""Batches appended over JDBC land once each, with their batch id, in a relational table;
the database is an in-memory Derby database inside the test's own JVM."""

import uuid

from pyspark.sql import functions as F

from rillet.streaming.run import start_foreach_batch
from rillet.streaming.sinks import jdbc_append_writer

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_batches_append_once_with_their_id(spark, tmp_path):
    url = f"jdbc:derby:memory:rillet_{uuid.uuid4().hex[:8]};create=true"
    feed = tmp_path / "feed"
    # Made-up cars in two arrivals, one with a null horsepower and a repeated row.
    first = [(1, "falcon", 130), (2, "corolla", None)]
    second = [(3, "beetle", 46), (3, "beetle", 46)]
    schema = "car_id long, name string, horsepower long"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(feed))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(feed))
    writer = jdbc_append_writer(url, "CARS", DRIVER, batch_column="batch_id")
    start_foreach_batch(stream, writer, checkpoint=str(tmp_path / "ckpt"))
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(str(feed))
    start_foreach_batch(stream, writer, checkpoint=str(tmp_path / "ckpt"))
    table = spark.read.jdbc(url, "CARS", properties=DRIVER)
    got = sorted(tuple(r) for r in table.select(
        F.col("car_id").cast("long"), F.col("name").cast("string"),
        F.col("horsepower").cast("long"), F.col("batch_id").cast("long")).collect())
    assert got == sorted([(*r, 0) for r in first] + [(*r, 1) for r in second],
                         key=lambda r: (r[0], r[1]))
