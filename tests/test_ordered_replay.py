"""Stored history is replayed in order of arrival, in several batches, and never twice."""

import datetime as dt

from pyspark.sql import functions as F

from rillet.plans import purchases
from rillet.sources.replay import HOUR, arrival_slices, replay
from rillet.streaming.run import start_foreach_batch


def test_slices_are_runs_of_hours():
    hours = [h * HOUR for h in (0, 1, 5, 6, 30, 31, 100)]
    assert arrival_slices(hours, 6) == [(0, 5 * HOUR), (6 * HOUR, 6 * HOUR), (30 * HOUR, 31 * HOUR),
                                        (100 * HOUR, 100 * HOUR)]
    assert arrival_slices([], 6) == []


def _purchase(i, hour):
    received = None if hour is None else dt.datetime(2024, 3, 4) + dt.timedelta(hours=hour, minutes=i % 60)
    return (f"p{i}", None, "x", i, received)


SCHEMA = "purchase_id string, time timestamp, item string, quantity int, received timestamp"


def test_hours_arrive_in_order_and_once(spark, tmp_path):
    rows = [_purchase(i, h) for i, h in enumerate([9, 0, 30, 2, 2, 31, 0, None, 77])]
    seen = []

    def run(stream):
        note = lambda batch, _: seen.append(sorted(r.quantity for r in batch.collect()))
        start_foreach_batch(stream, note, checkpoint=f"{tmp_path}/checkpoint")

    deliver = lambda rows: replay(spark.createDataFrame(rows, SCHEMA), "received", f"{tmp_path}/slices", run,
                                  slice_hours=10)
    deliver(rows)
    assert seen == [[7], [0, 1, 3, 4, 6], [2, 5], [8]]
    deliver(rows)
    assert len(seen) == 4
    deliver([*rows, _purchase(9, 78), _purchase(10, 200)])
    assert seen[4:] == [[9], [10]]


def test_purchases_land_once_however_they_are_sliced(spark, tmp_path, odd):
    once = purchases.replay_backfill(spark, odd, f"{tmp_path}/a", slice_hours=24 * 10)
    rows = once.count()
    again = purchases.replay_backfill(spark, odd, f"{tmp_path}/a", slice_hours=24 * 10)
    other = purchases.replay_backfill(spark, odd)
    assert again.count() == rows == spark.read.parquet(f"{odd}/purchases.parquet").count()
    assert other.exceptAll(again).isEmpty()
    assert again.where(F.date_trunc("hour", "received") != F.col("batch_hour")).isEmpty()
