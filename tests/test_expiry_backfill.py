"""Bucket expiry streamed over stored history equals a plain replay, however it is sliced: per device, arrival hours
are taken in order; each hour's readings are summed per 5-minute bucket (a bucket whose
metrics are all null counts 0) and added to the open buckets; then every open bucket that a
bucket of this hour follows by more than one bucket width is emitted, with that hour."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rillet.operators.state import BUCKET_MS, expiry_step
from rillet.plans import devices
from rillet.session import use_utc


def _readings(seed: int, n: int = 400):
    """Made-up readings: a hot device, a null device, null metrics, readings that arrive
    late or out of order, and exact repeats."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if rows and rng.random() < 0.05:
            rows.append(rows[-1])
            continue
        device = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05
                                                   else f"d{rng.randrange(6)}")
        event = 1_700_000_000 + rng.randrange(0, 6 * 3600)
        received = event + rng.choice([0, 30, 600, 3600, 7200, -1200])
        metric = None if rng.random() < 0.1 else float(rng.randrange(-20, 100))
        rows.append((i, device, event, metric, received))
    return rows


def _brute_force(rows):
    by_device = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    for _, device, event, metric, received in rows:
        bucket = event * 1000 - (event * 1000) % BUCKET_MS
        by_device[device][received - received % 3600][bucket] += metric or 0.0
    out = set()
    for device, hours in by_device.items():
        open_buckets: dict = {}
        for hour in sorted(hours):
            for bucket, total in hours[hour].items():
                open_buckets[bucket] = open_buckets.get(bucket, 0.0) + total
            latest = max(hours[hour])
            for b in sorted(open_buckets):
                if latest > b + BUCKET_MS:
                    out.add((device, b, b + BUCKET_MS - 1, open_buckets.pop(b), hour))
    return out


@pytest.mark.parametrize("seed, slice_hours", [(3, 3), (3, 1000), (11, 5)])
def test_streamed_expiry_equals_replay(spark, tmp_path, seed, slice_hours):
    use_utc(spark)
    rows = _readings(seed)
    (spark.createDataFrame(rows, "reading_id long, device_id string, event_s long, metric double, received_s long")
     .select("reading_id", "device_id",
             F.date_format(F.timestamp_seconds("event_s"), "yyyy-MM-dd HH:mm:ss").alias("reading_time"),
             "metric", F.timestamp_seconds("received_s").alias("received"))
     .write.parquet(f"{tmp_path}/readings.parquet"))
    got = devices.expiry(spark, str(tmp_path), slice_hours=slice_hours).select(
        "device_id", "window_start", "window_end", "sum", F.unix_seconds("batch_hour").alias("hour"))
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) == len(set(got_rows))
    assert set(got_rows) == _brute_force(rows)
    assert got_rows


def test_expiry_takes_plain_rows():
    open_buckets = {0: 1.0}
    assert expiry_step(open_buckets, [(0, 2.0), (2 * BUCKET_MS, 5.0), (BUCKET_MS, 4.0)]) == [(0, 3.0)]
    assert open_buckets == {BUCKET_MS: 4.0, 2 * BUCKET_MS: 5.0}
