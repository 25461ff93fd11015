"""An outer join of two watermarked streams emits matched pairs, and each row without a
partner exactly once after the watermark has passed its time bound: over all runs the
output equals the same outer join of the whole input as tables."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rillet.operators.joins import outer_stream_join, time_bounded
from rillet.streaming.run import start_query

LEFT = "key long, left_value string, left_time timestamp"
RIGHT = "right_key long, right_value string, right_time timestamp"
T0 = dt.datetime(2024, 1, 1, 0, 0)
T1 = dt.datetime(2024, 1, 1, 10, 0)

# Made-up rows: key 1 only on the left, key 3 only on the right, key 2 on both sides but
# arriving five hours apart (outside the one-hour bound), key 9 on both sides in time.
FIRST_LEFT = [(1, "a", T0), (2, "b", T0)]
FIRST_RIGHT = [(3, "x", T0), (2, "late", T0 + dt.timedelta(hours=5))]
SECOND_LEFT = [(9, "c", T1)]
SECOND_RIGHT = [(9, "y", T1), (None, "no key", T1)]


def _append(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _joined(left, right, how):
    return outer_stream_join(left, right, F.col("key") == F.col("right_key"),
                             left_time="left_time", right_time="right_time",
                             delay="1 minute", tolerance="1 hour", how=how)


def test_outer_rows_after_watermark(spark):
    root = tempfile.mkdtemp(prefix="outer-join-")
    left_in, right_in, out = f"{root}/left", f"{root}/right", f"{root}/out"
    checkpoint = f"{root}/checkpoint"
    for left_rows, right_rows in [(FIRST_LEFT, FIRST_RIGHT), (SECOND_LEFT, SECOND_RIGHT)]:
        _append(spark, left_rows, LEFT, left_in)
        _append(spark, right_rows, RIGHT, right_in)
        left = spark.readStream.schema(LEFT).parquet(left_in)
        right = spark.readStream.schema(RIGHT).parquet(right_in)
        start_query(_joined(left, right, "full_outer"), checkpoint=checkpoint, path=out)

    got = spark.read.parquet(out).select("key", "left_value", "right_key", "right_value")
    left_all = spark.createDataFrame(FIRST_LEFT + SECOND_LEFT, LEFT)
    right_all = spark.createDataFrame(FIRST_RIGHT + SECOND_RIGHT, RIGHT)
    want = (left_all.join(right_all, (F.col("key") == F.col("right_key"))
                          & time_bounded("left_time", "right_time", "1 hour"), "full_outer")
            .select("key", "left_value", "right_key", "right_value"))
    # The rows of the last input are still inside their bound: the pair of key 9 is out,
    # but the unkeyed right row waits in state for a watermark that has not yet come.
    want = want.where(F.col("right_value").isNull() | (F.col("right_value") != "no key"))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
