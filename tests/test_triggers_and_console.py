"""Run options: the console sink previews batches, and a continuous-trigger query passes
rows through without micro-batches until it is stopped."""

import time

from rillet.streaming.run import start_query


def test_console_sink_runs_to_completion(spark, tmp_path):
    # Made-up lines written as a small text feed.
    feed = tmp_path / "feed"
    spark.createDataFrame([("red",), ("blue",), ("a" * 80,)], "value string") \
        .coalesce(1).write.text(str(feed))
    stream = spark.readStream.text(str(feed))
    query = start_query(stream, checkpoint=str(tmp_path / "ckpt"), sink="console",
                        options={"truncate": "false", "numRows": "2"})
    assert query.exception() is None
    assert sum(p["numInputRows"] for p in query.recentProgress) == 3


def test_continuous_trigger_passes_rows_through(spark, tmp_path):
    # Continuous mode keeps one long-running task per source partition; one partition
    # leaves the other cores free for the checking query.
    rate = (spark.readStream.format("rate").option("rowsPerSecond", 20)
            .option("numPartitions", 1).load())
    query = start_query(rate, checkpoint=str(tmp_path / "ckpt"), sink="memory",
                        query_name="continuous_rate", continuous="1 second", wait=False)
    try:
        deadline = time.time() + 60
        seen = 0
        while time.time() < deadline and seen == 0:
            time.sleep(2)
            seen = spark.sql("SELECT count(*) FROM continuous_rate").first()[0]
        assert seen > 0
        values = [r[0] for r in spark.sql("SELECT value FROM continuous_rate").collect()]
        assert len(values) == len(set(values))
    finally:
        query.stop()
    assert query.exception() is None
