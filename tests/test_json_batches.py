"""Persons are written as JSON, one folder per arrival minute, and read back from all folders."""

import datetime as dt
import os

from rillet.plans import people
from rillet.sources.folders import LISTING_TASKS

LINES = "line_id long, arrived timestamp, value string"


def _lines(spark, path, rows):
    """Store made-up person lines as (line, minute of arrival or None, text)."""
    start = dt.datetime(2031, 3, 9, 12)
    arrived = lambda minute: None if minute is None else start + dt.timedelta(minutes=minute, seconds=7)
    (spark.createDataFrame([(i, arrived(minute), text) for i, minute, text in rows], LINES).coalesce(1)
     .write.parquet(f"{path}/people_lines.parquet"))
    return str(path)


def test_a_rerun_replaces_its_minutes_and_keeps_the_others(spark, tmp_path):
    out = str(tmp_path / "out")
    first = _lines(spark, tmp_path / "a", [(1, 0, "1:Ada::L:F:1990-01-02:x:5"), (2, 0, ""), (3, None, "3:Bo"),
                                           (3, None, "3:Bo"), (4, 2, None)])
    again = _lines(spark, tmp_path / "b", [(5, 0, "5:Cy")])
    assert sorted(r.line_id for r in people.json_batches(spark, first, out).collect()) == [1, 2, 3, 3, 4]
    got = people.json_batches(spark, again, out).collect()
    assert sorted((r.line_id, r.first_name, r.batch_minute and r.batch_minute.minute) for r in got) == [
        (3, "Bo", None), (3, "Bo", None), (4, None, 2), (5, "Cy", 0)]
    assert sum(name.startswith("batch_minute=") for name in os.listdir(out)) == 3


def test_folders_are_listed_by_few_tasks(spark, tmp_path):
    folder = _lines(spark, tmp_path, [(i, i, f"{i}:Ada") for i in range(80)])
    before, context = spark.conf.get(LISTING_TASKS), spark.sparkContext
    context.setJobGroup("batches", "write and list 80 folders")
    try:
        written = people.json_batches(spark, folder)
    finally:
        context.setJobGroup("others", "")
    status = context.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup("batches")
              for stage in status.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 4 * context.defaultParallelism < 80
    assert spark.conf.get(LISTING_TASKS) == before
    assert written.count() == 80
