"""Result tables survive failed and repeated writes, and jobs resume where they stopped.

The rows are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from rillet.plans import colours
from rillet.plans.common import appended_result, complete_result, updated_result
from rillet.operators.state import live_rolling_average
from rillet.session import use_utc
from rillet.streaming.lateness import KEPT, LATE, PROGRESS, UNUSABLE
from rillet.streaming.sinks import KeyedTable, ResultTable


def _files(path):
    return sum(name.startswith("part-") for _, _, names in os.walk(path) for name in names)


def test_a_failed_write_leaves_the_last_result(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path))
    for i in range(4):
        table.write(spark.range(i), i)
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        table.write(broken, 4)
    assert table.read().count() == 3
    assert sorted(os.listdir(tmp_path))[:2] == ["2", "3"]


def test_keyed_table_stays_small_and_takes_repeated_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=4)
    want = {}
    for i in range(22):
        rows = [(i % 5, i), (100 + i % 3, -i)]
        want.update(rows)
        batch = spark.createDataFrame(rows, "key long, value long").coalesce(1)
        table.upsert(batch, i)
        if i % 4 == 3:  # handed over again after its base was written
            table.upsert(batch, i)
        if i == 12:
            assert {r.key: r.value for r in table.read().collect()} == want
    assert {r.key: r.value for r in table.read().collect()} == want
    assert len(table.read().inputFiles()) <= 4 and _files(tmp_path) <= 14


def test_an_unfinished_base_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for i in range(4):
        table.upsert(spark.createDataFrame([(i % 3, i)], "key long, value long"), i)
    os.remove(f"{tmp_path}/base/3/_SUCCESS")
    assert {r.key: r.value for r in table.read().collect()} == {0: 3, 1: 1, 2: 2}


PLANS = {
    "append": lambda spark, s, run: appended_result(spark, "job", s, run),
    "complete": lambda spark, s, run: complete_result(spark, "job", s.groupBy("session_id").count(), run),
    "update": lambda spark, s, run: updated_result(spark, "job", s.groupBy("session_id").count(),
                                                   ["session_id"], run),
    "stateful": lambda spark, s, run: appended_result(spark, "job", live_rolling_average(s, 2), run),
}


@pytest.mark.parametrize("kind", PLANS)
def test_every_kind_of_job_goes_on_where_it_stopped(spark, tmp_path, kind):
    schema = "session_id string, partition int, offset long, click_duration long"
    rows = [("ab"[i % 2], 0, i, i * i) for i in range(9)]

    def run(folder, *parts):
        for part in parts:
            spark.createDataFrame(part, schema).write.mode("append").parquet(f"{folder}/inbox")
            stream = spark.readStream.schema(schema).parquet(f"{folder}/inbox")
            result = PLANS[kind](spark, stream, f"{folder}/job")
        return sorted(map(tuple, result.collect()))

    assert run(f"{tmp_path}/twice", rows[:5], rows[5:]) == run(f"{tmp_path}/once", rows)


def test_judged_lines_hold_every_line_once_and_resume(spark, tmp_path, odd):
    use_utc(spark)
    gate, lines = colours.judge_lines(spark, odd, str(tmp_path))
    count = lambda: {o: gate.read(o, lines).count() for o in (LATE, UNUSABLE, PROGRESS)} | {
        KEPT: gate.read(KEPT, lines).agg(F.sum("count")).first()[0]}
    found = count()
    stored = spark.read.parquet(f"{odd}/colour_lines.parquet")
    assert found[LATE] + found[UNUSABLE] + found[KEPT] == stored.count()
    assert found[UNUSABLE] == colours.quarantine(spark, odd).count() > 0
    gate, lines = colours.judge_lines(spark, odd, str(tmp_path))
    assert count() == found
    last = max(int(name) for name in os.listdir(f"{tmp_path}/judged/{PROGRESS}"))
    again = gate.read(UNUSABLE, lines).limit(3)
    gate.take(again, last + 1)
    assert gate.read(PROGRESS, lines).agg(F.countDistinct("watermark")).first()[0] <= found[PROGRESS]
    assert gate.read(UNUSABLE, lines).count() == found[UNUSABLE] + 3
