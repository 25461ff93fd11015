"""Sliding windows merged from panes equal Spark's own sliding windows, and the jobs built
from built-in expressions keep all their work in the JVM (no Python evaluation in the plan)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.windows import sliding_aggregate, widen_panes
from rillet.plans import devices, messages, posts, purchases

START = dt.datetime(2024, 3, 4)


def _rows(seed, n=400, span_s=3 * 86_400):
    """Made-up timed rows: a hot key, a null key, null times and values, negative values and
    times exactly on window edges."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if rng.random() < 0.05:
            t = None
        elif rng.random() < 0.2:
            t = START + dt.timedelta(seconds=rng.randrange(0, span_s // 30) * 30)
        else:
            t = START + dt.timedelta(microseconds=rng.randrange(0, span_s * 1_000_000))
        key = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.1 else f"k{rng.randrange(8)}")
        value = None if rng.random() < 0.1 else rng.randrange(-5, 50)
        rows.append((i, t, key, value))
    return rows


def _measures():
    return {"total": ("sum", F.col("v")), "n": ("count", F.col("v")),
            "low": ("min", F.col("v")), "high": ("max", F.col("v"))}


def _direct(df, length, slide):
    w = F.window("t", length, slide) if slide else F.window("t", length)
    return (df.where(F.col("t").isNotNull()).groupBy(w.alias("w"), "k")
            .agg(F.sum("v").alias("total"), F.count("v").alias("n"),
                 F.min("v").alias("low"), F.max("v").alias("high"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "k", "total", "n", "low", "high"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("seed, length, slide", [(1, "60 seconds", "30 seconds"),
                                                 (2, "10 seconds", None),
                                                 (3, "24 hours", "1 hour"),
                                                 (4, "1 hour", "10 minutes")])
def test_panes_equal_direct_windows(spark, seed, length, slide):
    df = spark.createDataFrame(_rows(seed), "id long, t timestamp, k string, v long")
    got = sliding_aggregate(df, "t", length, slide, ["k"], _measures())
    assert _sorted(got) == _sorted(_direct(df, length, slide))


def test_widening_ready_panes_equals_widening_rows(spark):
    df = spark.createDataFrame(_rows(7), "id long, t timestamp, k string, v long")
    panes = (df.where(F.col("t").isNotNull())
             .groupBy(F.window("t", "1 hour").start.alias("pane"), "k")
             .agg(F.sum("v").alias("total"), F.count("v").alias("n"),
                  F.min("v").alias("low"), F.max("v").alias("high")))
    got = widen_panes(panes, "pane", "24 hours", "1 hour", ["k"],
                      {"total": "sum", "n": "count", "low": "min", "high": "max"})
    want = sliding_aggregate(df, "t", "24 hours", "1 hour", ["k"], _measures())
    assert _sorted(got) == _sorted(want)


BUILT_IN_JOBS = [posts.formatted_posts, posts.post_count_hour_window,
                 purchases.best_seller_per_24h, purchases.daily_distinct_items,
                 devices.late_readings, messages.response_decode, messages.rolling_average_backfill]


@pytest.mark.parametrize("job", BUILT_IN_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, capsys, job):
    job(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "== Physical Plan ==" in plan
    for node in ("EvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
