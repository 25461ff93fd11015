"""Small worked examples run through the live streaming forms, one micro-batch per run with
state carried between runs through the checkpoint: watermarked window counts, the running
average storage per post type and the rolling mean of the last three clicks."""

import datetime as dt

import pytest

from rillet.operators.decode import decode_clicks, decode_post_usage
from rillet.operators.state import live_expiry, live_rollover, live_rolling_average
from rillet.plans.colours import watermarked_window_counts
from rillet.plans.feeds import usage_totals
from rillet.streaming.run import start_foreach_batch, start_query
from rillet.streaming.sinks import batch_folder_writer


def _run_batches(spark, tmp_path, schema, batches, build, mode="append"):
    """Append each batch as a new file and run the query once over it; every micro-batch's
    output lands in ``out/batch_id=N``. Returns (batch id, row) pairs."""
    inbox, out, ckpt = (str(tmp_path / d) for d in ("inbox", "out", "ckpt"))
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        stream = build(spark.readStream.schema(schema).parquet(inbox))
        start_foreach_batch(stream, batch_folder_writer(out, "parquet"), checkpoint=ckpt,
                            mode=mode)
    return [(r["batch_id"], r) for r in spark.read.parquet(out).collect()]


# Made-up colour events as (second, colour), one bracket per batch; the windows and the
# watermark delay are both 2 seconds. Expected: (window start, colour, count).
SEQUENCES = [
    # Each later event closes the windows that end 2 s before it; the event at 5 s is late.
    ([[(3, "amber")], [(4, "teal")], [(11, "amber")], [(5, "rust")], [(20, "teal")]],
     [(2, "amber", 1), (4, "teal", 1), (10, "amber", 1)]),
    # At a watermark of 5 s the window up to 4 s is gone and the one up to 6 s still open.
    ([[(6, "amber"), (6, "teal"), (7, "amber")], [(3, "rust"), (5, "jade")], [(15, "coral")]],
     [(4, "jade", 1), (6, "amber", 2), (6, "teal", 1)]),
]


@pytest.mark.parametrize("batches, emitted", SEQUENCES)
def test_watermarked_windows_emit_closed_windows_once(spark, tmp_path, batches, emitted):
    lines = [[(f"{sec * 1000},{colour}",) for sec, colour in batch] for batch in batches]
    got = _run_batches(spark, tmp_path, "value string", lines, watermarked_window_counts)
    rows = sorted((int(r["window_start"].timestamp()), r["colour"], r["count"])
                  for _, r in got)
    assert rows == emitted


def test_running_average_storage_emits_touched_types(spark, tmp_path):
    # Made-up usage lines: type, count and storage in bytes.
    batches = [[("poll,2,900",), ("story,4,1000",), ("poll,1,300",)], [("poll,3,1800",)]]
    got = _run_batches(spark, tmp_path, "value string", batches,
                       lambda s: usage_totals(decode_post_usage(s).valid), mode="update")
    by_batch = {}
    for batch_id, r in got:
        by_batch.setdefault(batch_id, {})[r["post_type"]] = r["average_storage"]
    assert by_batch == {0: {"poll": 400.0, "story": 250.0}, 1: {"poll": 500.0}}


def test_rolling_mean_of_last_three_spans_batches(spark, tmp_path):
    # Made-up click durations of one session, in two batches.
    first = [300, 600, 900, 1200]
    second = [150, 450]
    offsets = iter(range(100))
    batches = [[(0, next(offsets), f"s1,{d}".encode()) for d in part] for part in (first, second)]
    got = _run_batches(spark, tmp_path, "partition int, offset long, value binary", batches,
                       lambda s: live_rolling_average(decode_clicks(s).valid, 3))
    means = {batch_id: [] for batch_id, _ in got}
    for batch_id, r in sorted(got, key=lambda p: (p[0], p[1]["offset"])):
        means[batch_id].append(round(r["avg_duration"], 2))
    assert means == {0: [600.0, 900.0], 1: [750.0, 600.0]}


def test_no_mean_before_a_sessions_third_click(spark, tmp_path):
    # Made-up clicks: two sessions, one with fewer than three clicks.
    batches = [[(0, 0, b"a,100"), (0, 1, b"b,5"), (0, 2, b"a,200")], [(0, 3, b"a,300")]]
    got = _run_batches(spark, tmp_path, "partition int, offset long, value binary", batches,
                       lambda s: live_rolling_average(decode_clicks(s).valid, 3))
    assert [(b, r["session_id"], r["avg_duration"]) for b, r in got] == [(1, "a", 200.0)]


CLICKS = "session_id string, partition int, offset long, click_duration long"


def test_clicks_without_a_place_come_last_and_repeats_count(spark, tmp_path):
    # Made-up clicks: missing sessions and places, a repeated click, a duration beyond 2^53.
    long = 2**53 + 1
    batches = [[("a", 1, None, 7), ("a", None, 4, long), ("a", 1, 8, 2), ("a", 0, 9, 4), ("a", 0, 9, 4),
                (None, 0, 1, 5)], [(None, None, None, 7), ("", 0, 3, 1)]]
    got = _run_batches(spark, tmp_path, CLICKS, batches, lambda s: live_rolling_average(s, 2))
    assert sorted(((b, *r[:4]) for b, r in got), key=str) == sorted([
        (0, "a", 0, 9, 4.0), (0, "a", 1, 8, 3.0), (0, "a", 1, None, 4.5), (0, "a", None, 4, (7 + long) / 2),
        (1, None, None, None, 6.0)], key=str)


def test_a_click_is_handed_over_as_one_column(spark, tmp_path):
    means = live_rolling_average(spark.readStream.schema(CLICKS).parquet(str(tmp_path)))
    step = means._jdf.queryExecution().analyzed().functionExpr()
    assert step.children().size() == 2



def _reading(rid, device, day, hh, mm, metric):
    """A made-up reading half a minute past the minute, on 2031-03-``day``."""
    return (device, rid, dt.datetime(2031, 3, day, hh, mm, 30), metric)


READINGS = "device_id string, reading_id long, event_time timestamp, metric double"
# Two made-up devices; readings of the fan straddle midnight.
EIGHT_READINGS = [_reading(1, "pump", 9, 10, 2, 4.0), _reading(2, "pump", 9, 10, 4, 6.0),
                  _reading(3, "fan", 9, 23, 58, 2.0), _reading(4, "pump", 9, 10, 7, 1.5),
                  _reading(5, "fan", 10, 0, 3, 3.0), _reading(6, "fan", 10, 0, 4, 5.0),
                  _reading(7, "pump", 9, 10, 31, 8.0), _reading(8, "fan", 10, 0, 20, 1.0)]


def _bucket(day, hh, mm):
    return int(dt.datetime(2031, 3, day, hh, mm, tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.mark.parametrize("cut", [8, 3, 6])
def test_rollover_emits_a_bucket_when_a_later_one_opens(spark, tmp_path, cut):
    batches = [EIGHT_READINGS[:cut], EIGHT_READINGS[cut:]] if cut < 8 else [EIGHT_READINGS]
    got = _run_batches(spark, tmp_path, READINGS, batches, live_rollover)
    rows = sorted((r["device_id"], r["window_start"], r["window_end"] - r["window_start"], r["sum"])
                  for _, r in got)
    assert rows == [("fan", _bucket(9, 23, 55), 299_999, 2.0), ("fan", _bucket(10, 0, 0), 299_999, 8.0),
                    ("pump", _bucket(9, 10, 0), 299_999, 10.0), ("pump", _bucket(9, 10, 5), 299_999, 1.5)]


def test_expiry_emits_buckets_two_or_more_later(spark, tmp_path):
    hour = dt.datetime(2031, 3, 9, 12)
    # Made-up readings: the pump's first bucket is far behind its latest; the fan has only
    # neighbouring buckets, so nothing of it is emitted.
    rows = [(d, t, m, hour) for d, _, t, m in
            [_reading(1, "pump", 9, 8, 10, 12.0), _reading(2, "fan", 9, 11, 1, 7.0),
             _reading(3, "pump", 9, 8, 12, 5.0), _reading(4, "fan", 9, 11, 6, 9.0),
             _reading(5, "pump", 9, 9, 40, 3.0)]]
    got = _run_batches(spark, tmp_path,
                       "device_id string, event_time timestamp, metric double, "
                       "batch_hour timestamp", [rows], live_expiry)
    assert [(r["device_id"], r["window_start"], r["sum"]) for _, r in got] == [
        ("pump", _bucket(9, 8, 10), 17.0)]


SUMMED = "device_id string, event_time timestamp, metric double, batch_hour timestamp"


def test_expiry_of_missing_metrics_devices_and_hours(spark, tmp_path):
    first, second = dt.datetime(2031, 3, 9, 12), dt.datetime(2031, 3, 9, 13)
    # Made-up readings: a device without a name, metrics that are missing or no number, a reading
    # without an arrival hour, which counts for nothing, and two hours in one batch.
    rows = [(d, t, m, hour) for (d, _, t, m), hour in [
        (_reading(1, None, 9, 8, 10, float("nan")), first), (_reading(2, None, 9, 8, 11, None), first),
        (_reading(3, "fan", 9, 8, 10, 2.5), first), (_reading(4, "fan", 9, 8, 40, 9.0), None),
        (_reading(5, None, 9, 8, 40, 3.0), second), (_reading(5, None, 9, 8, 40, 3.0), second)]]
    late = [(d, t, m, second) for d, _, t, m in [_reading(6, "fan", 9, 8, 20, None), _reading(7, None, 9, 8, 50, 1.0)]]
    got = _run_batches(spark, tmp_path, SUMMED, [rows, late], live_expiry)
    assert sorted(((b, r["device_id"], r["window_start"], r["sum"], r["batch_hour"]) for b, r in got), key=str) == [
        (0, None, _bucket(9, 8, 10), 0.0, second), (1, "fan", _bucket(9, 8, 10), 2.5, second),
        (1, None, _bucket(9, 8, 40), 6.0, second)]


def test_expiry_hands_over_no_times(spark, tmp_path):
    """Times cost more to move into Python and back than all other columns together."""
    expired = live_expiry(spark.readStream.schema(SUMMED).parquet(str(tmp_path)))
    columns = expired._jdf.queryExecution().analyzed().child().functionExpr().children()
    assert [columns.apply(i).dataType().typeName() for i in range(columns.size())] == [
        "string", "long", "double", "long"]


def test_live_progress_reports_event_times_and_watermark(spark, tmp_path):
    inbox, ckpt = str(tmp_path / "inbox"), str(tmp_path / "ckpt")
    progress = []
    # Made-up colour events at 3 s, 5 s and 12 s, one batch each.
    for sec, colour in [(3, "amber"), (5, "teal"), (12, "rust")]:
        spark.createDataFrame([(f"{sec * 1000},{colour}",)], "value string").coalesce(1) \
            .write.mode("append").parquet(inbox)
        stream = watermarked_window_counts(spark.readStream.schema("value string").parquet(inbox))
        query = start_query(stream, checkpoint=ckpt, sink="noop")
        progress.extend(p for p in query.recentProgress if p["numInputRows"] > 0)
    times = [(p["eventTime"]["min"], p["eventTime"]["max"]) for p in progress]
    assert times == [("1970-01-01T00:00:03.000Z", "1970-01-01T00:00:03.000Z"),
                     ("1970-01-01T00:00:05.000Z", "1970-01-01T00:00:05.000Z"),
                     ("1970-01-01T00:00:12.000Z", "1970-01-01T00:00:12.000Z")]
    # The watermark in force for each batch is the largest earlier event time minus 2 s.
    assert [p["eventTime"]["watermark"] for p in progress] == [
        "1970-01-01T00:00:00.000Z", "1970-01-01T00:00:01.000Z", "1970-01-01T00:00:03.000Z"]
