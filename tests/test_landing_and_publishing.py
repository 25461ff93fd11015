"""Decoding jobs land every row once, valid or in quarantine; publishing keeps a record of what was sent."""

import os

import pytest

from rillet.plans import colours, devices, feeds, messages
from rillet.sources.tables import read_stream, read_table
from rillet.streaming.delivery import publish_recorded


@pytest.mark.parametrize("job, quarantine, table", [
    (feeds.usage_decode, feeds.usage_quarantine, "usage_lines"),
    (colours.lines_decode, colours.quarantine, "colour_lines"),
    (devices.readings_decode, devices.readings_quarantine, "readings"),
    (messages.response_decode, messages.response_quarantine, "messages")])
def test_every_row_lands_once_and_a_later_run_adds_none(spark, odd, tmp_path, job, quarantine, table):
    rows = read_table(spark, odd, table)
    n_rows = rows.where("topic = 'responses'").count() if table == "messages" else rows.count()
    run = str(tmp_path)
    for _ in range(2):
        n_valid = job(spark, odd, run=run).count()
        set_aside = spark.read.parquet(os.path.join(run, "quarantine")).drop("batch_id")
        assert n_valid + set_aside.count() == n_rows and n_valid > 0
        wanted = quarantine(spark, odd)
        assert sorted(map(repr, set_aside.select(wanted.columns).collect())) == sorted(map(repr, wanted.collect()))


def test_upper_case_messages_reach_the_topic_without_keys(spark, odd):
    sent = messages.upper_publish(spark, odd)
    stored = read_table(spark, odd, "messages").collect()
    wanted = [(r.topic, r.partition, r.offset, None if r.value is None else
               bytes(r.value).decode("utf-8", "replace").upper()) for r in stored]
    assert sorted(map(repr, map(tuple, sent.collect()))) == sorted(map(repr, wanted))


def test_what_is_recorded_is_what_was_sent(spark, odd, tmp_path):
    taken = []
    rows = read_stream(spark, odd, "cars").selectExpr("car_id", "cast(null as string) AS key", "name AS value")
    for _ in range(2):
        sent = publish_recorded(rows, topic="names", folder=str(tmp_path),
                                send=lambda batch, batch_id: taken.extend(batch.collect()))
    assert sorted(repr((None, r.value)) for r in sent.collect()) == sorted(repr(tuple(r)) for r in taken)
    assert len(taken) == read_table(spark, odd, "cars").count() and sent.columns == ["car_id", "key", "value"]
