"""Device readings: validation, 5-minute bucket sums (running, closed by a 1-day watermark,
rolled over per device, expired per device), daily quantiles and a keyed landing table.

Buckets are epoch-aligned 5-minute spans of UTC event time, reported in epoch milliseconds
with an inclusive end (``start + 299999``). Repeated deliveries count each time. Jobs that
depend on how the feed was cut into batches use one batch per arrival hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import bucket_start_ms, parse_event_time
from rillet.operators.decode import decode_readings
from rillet.operators.selection import medians
from rillet.operators.state import BUCKET_MS, BUCKET_SUMS, EXPIRY_OUT, live_expiry, live_rollover
from rillet.operators.watermarks import running_max_before
from rillet.plans.common import appended_result, land_decoded, replayed_result, updated_result
from rillet.session import checkpoint_root, run_folder, use_utc
from rillet.sources.replay import ARRIVAL_HOUR, SLICE_HOURS, replay
from rillet.sources.tables import read_stream, read_table
from rillet.streaming.lateness import LATE, LatenessGate
from rillet.streaming.run import start_foreach_batch
from rillet.streaming.sinks import KeyedTable

DELAY_SECONDS = 86_400
BUCKET_COLUMNS = ["device_id", "window_start", "window_end", "sum"]


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return decode_readings(read_table(spark, folder, "readings")).valid


def readings_decode(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Readings whose event-time text is a real UTC time, with that time parsed; the others land in a
    quarantine table beside them."""
    use_utc(spark)
    valid, _ = land_decoded(spark, "device_readings_decode", read_stream(spark, folder, "readings"),
                            decode_readings, run)
    return valid


def readings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Readings set aside because their event-time text is missing or unusable."""
    use_utc(spark)
    return decode_readings(read_table(spark, folder, "readings")).quarantine


def with_bucket(readings: DataFrame) -> DataFrame:
    return readings.withColumn("window_start", bucket_start_ms("event_time", BUCKET_MS))


def bucket_sums(readings: DataFrame) -> DataFrame:
    """Sum of non-null metrics per device and bucket (null when all are null)."""
    return (with_bucket(readings).groupBy("device_id", "window_start")
            .agg(F.sum("metric").alias("sum"))
            .select("device_id", "window_start",
                    (F.col("window_start") + F.lit(BUCKET_MS - 1)).alias("window_end"), "sum"))


def running_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Readings streamed in update mode: every batch upserts the buckets it touched with
    their sums so far into a keyed table. No watermark, so late rows still count."""
    use_utc(spark)
    stream = bucket_sums(decode_readings(read_stream(spark, folder, "readings")).valid)
    return updated_result(spark, "device_bucket_running_sums", stream,
                          ["device_id", "window_start"])


def parsed_readings(readings: DataFrame) -> DataFrame:
    """Every reading with the hour of its arrival; those without a usable time have no event time."""
    return (readings.withColumn("event_time", parse_event_time("reading_time"))
            .withColumn(ARRIVAL_HOUR, F.date_trunc("hour", "received")))


def sums_in_time(readings: DataFrame) -> DataFrame:
    """Metric sums per device and bucket, with the largest event time in each."""
    return (with_bucket(readings).groupBy("device_id", "window_start")
            .agg(F.max("event_time").alias("event_time"), F.sum("metric").alias("sum")).drop("window_start"))


def judge_readings(spark: SparkSession, folder: str, work: str) -> tuple[LatenessGate, DataFrame]:
    """Stream the stored readings in order of arrival through a 1-day watermark that moves every
    arrival hour. One pass lands the sums of readings in time, the late and the unusable ones."""
    use_utc(spark)
    table = read_table(spark, folder, "readings")
    gate = LatenessGate(spark, f"{work}/judged", ARRIVAL_HOUR, DELAY_SECONDS,
                        F.col("event_time") < F.col("watermark_in_force"), sums_in_time)
    replay(table, "received", f"{work}/slices", lambda stream: start_foreach_batch(
        parsed_readings(stream), gate.take, checkpoint=f"{work}/judging"))
    return gate, parsed_readings(table)


def closed_buckets(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """A stream of bucket sums, each emitted once and forgotten when the watermark passes it."""
    gate, readings = judge_readings(spark, folder, work)
    start = F.unix_millis("w.start")
    return (gate.kept_stream(readings).withWatermark("event_time", f"{DELAY_SECONDS} seconds")
            .groupBy(F.window("event_time", f"{BUCKET_MS // 1000} seconds").alias("w"), "device_id")
            .agg(F.sum("sum").alias("sum"))
            .select("device_id", start.alias("window_start"), (start + BUCKET_MS - 1).alias("window_end"), "sum"))


def closed_sums(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Per device and bucket, the sum emitted once when a 1-day watermark passes it."""
    work = run or run_folder(spark, "device_bucket_closed_sums")
    return appended_result(spark, "device_bucket_closed_sums", closed_buckets(spark, folder, work),
                           f"{work}/closed")


def late_readings(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The readings a 1-day watermark drops as too late: their event time is below the
    watermark in force when their arrival hour came, so they never reach their bucket.
    Each row keeps its reading, the watermark it missed and its bucket; repeated deliveries
    are listed each time."""
    gate, readings = judge_readings(spark, folder, run or run_folder(spark, "device_bucket_closed_sums_late"))
    return (with_bucket(gate.read(LATE, readings))
            .select("reading_id", "device_id", "event_time", "metric", "received",
                    F.col("watermark_in_force").alias("watermark"), "window_start",
                    (F.col("window_start") + F.lit(BUCKET_MS - 1)).alias("window_end")))


def rollover_of(readings: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Rollover over stored readings: taking each device's rows by ``reading_id``, a row is
    kept unless an earlier row was in a later bucket; every kept bucket but the last open one
    of each device is emitted. The running maximum is a two-level scan (see
    :func:`rillet.operators.watermarks.running_max_before`), so a busy device is spread over
    many tasks."""
    rows = with_bucket(readings)
    scanned = running_max_before(rows, ["device_id"], "reading_id", "window_start",
                                 F.floor(F.col("reading_id") / block_size))
    kept = scanned.where(F.col("max_before").isNull()
                         | (F.col("window_start") >= F.col("max_before")))
    sums = bucket_sums(kept.drop("max_before", "window_start"))
    last = sums.groupBy("device_id").agg(F.max("window_start").alias("_last"))
    return (sums.join(last, "device_id").where(F.col("window_start") < F.col("_last"))
            .select(*BUCKET_COLUMNS))


def rollover(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Readings streamed in order of arrival through a per-device state that holds the open
    bucket; a reading in a later bucket emits the open one."""
    use_utc(spark)
    return replayed_result(spark, "device_bucket_rollover", read_table(spark, folder, "readings"), "received",
                           lambda stream: live_rollover(decode_readings(stream).valid), BUCKET_SUMS, run)


def rollover_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The rollover result computed over the stored readings in one distributed pass."""
    return rollover_of(valid_readings(spark, folder))


def hourly_bucket_sums(readings: DataFrame) -> DataFrame:
    """Valid readings summed per device, arrival hour and bucket, 0 where all metrics are null."""
    bucket = F.timestamp_millis(bucket_start_ms("event_time", BUCKET_MS))
    return (decode_readings(readings).valid
            .groupBy("device_id", ARRIVAL_HOUR, bucket.alias("event_time"))
            .agg(F.coalesce(F.sum("metric"), F.lit(0.0)).alias("metric")))


def expiry(spark: SparkSession, folder: str, run: str | None = None, slice_hours: int = SLICE_HOURS) -> DataFrame:
    """Per device, buckets emitted and evicted two or more buckets later, by arrival hour. Slices
    are summed before they are streamed, so a busy device brings no more rows than it has buckets."""
    use_utc(spark)
    return replayed_result(spark, "device_bucket_expiry", read_table(spark, folder, "readings"), "received",
                           live_expiry, EXPIRY_OUT, run, prepare=hourly_bucket_sums, slice_hours=slice_hours)


def daily_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each device's metric per UTC day. The
    quantile sketch merges across tasks, so a busy device costs no more than a quiet one;
    ``accuracy`` bounds the rank error by 1 / accuracy of the group size."""
    readings = valid_readings(spark, folder).where(F.col("metric").isNotNull())
    q = F.percentile_approx("metric", [0.5, 0.95], accuracy)
    return (readings.groupBy("device_id", F.to_date("event_time").alias("day"))
            .agg(q.alias("q"), F.count("*").alias("readings"))
            .select("device_id", "day", F.col("q")[0].alias("approx_median"),
                    F.col("q")[1].alias("approx_p95"), "readings"))


def metric_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far outside what their own device usually reports: more than 10 times as far from
    its median as half of its readings are. Each reading counts once."""
    checkpoint_root(spark)
    metric = F.col("metric")
    readings = (valid_readings(spark, folder).where(metric.isNotNull() & ~F.isnan(metric) & (F.abs(metric) < float("inf")))
                .select("reading_id", "device_id", "event_time", "metric").dropDuplicates(["reading_id"]).checkpoint())
    by_device = lambda rows, found: rows.join(
        found.withColumnRenamed("device_id", "_device"), F.col("device_id").eqNullSafe(F.col("_device"))).drop("_device")
    usual = by_device(readings, medians(readings, "device_id", "metric").withColumnRenamed("median", "usual"))
    distances = usual.withColumn("distance", F.abs(metric - F.col("usual"))).checkpoint()
    spread = medians(distances, "device_id", "distance").withColumnRenamed("median", "spread")
    return (by_device(distances, spread).where(F.col("distance") > 10 * F.col("spread"))
            .select("reading_id", "device_id", "event_time", "metric", "usual", "spread"))


def closed_sums_keyed_store(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Closed bucket sums landed per batch in a table keyed by device and bucket; a batch
    written again replaces its rows, so the table holds one row per key."""
    work = run or run_folder(spark, "device_bucket_sums_keyed_store")
    closed = closed_buckets(spark, folder, work)
    table = KeyedTable(spark, f"{work}/table", ["device_id", "window_start"], schema=closed.schema)
    start_foreach_batch(closed, table.upsert, checkpoint=f"{work}/checkpoint")
    return table.read().select(*BUCKET_COLUMNS)


# Reference SQL (DuckDB dialect) over the stored feeds.
VALID_READINGS_SQL = """
SELECT reading_id, device_id, TRY_CAST(replace(reading_time, 'T', ' ') AS TIMESTAMP) AS event_time,
       metric, received AT TIME ZONE 'UTC' AS received
FROM readings
WHERE regexp_full_match(reading_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,6})?')
  AND TRY_CAST(replace(reading_time, 'T', ' ') AS TIMESTAMP) IS NOT NULL"""
_BUCKETED = f"""
SELECT *, epoch_ms(event_time) - epoch_ms(event_time) % 300000 AS window_start
FROM ({VALID_READINGS_SQL})"""
BUCKET_RUNNING_SUMS_SQL = f"""
SELECT device_id, window_start, window_start + 299999 AS window_end, sum(metric) AS sum
FROM ({_BUCKETED}) GROUP BY device_id, window_start"""
CLOSED_BUCKET_SUMS_SQL = f"""
WITH rows AS (SELECT *, date_trunc('hour', received) AS batch_hour FROM ({_BUCKETED})),
batches AS (SELECT batch_hour, max(event_time) AS max_event FROM rows GROUP BY batch_hour),
marks AS (
  SELECT batch_hour,
    max(max_event) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 1 DAY AS wm_in_force,
    max(max_event) OVER (ORDER BY batch_hour ROWS UNBOUNDED PRECEDING) - INTERVAL 1 DAY AS watermark
  FROM batches),
kept AS (
  SELECT r.* FROM rows r JOIN marks m USING (batch_hour)
  WHERE m.wm_in_force IS NULL OR r.event_time >= m.wm_in_force)
SELECT device_id, window_start, window_start + 299999 AS window_end, sum(metric) AS sum
FROM kept GROUP BY device_id, window_start
HAVING (window_start + 299999) * 1000 < (SELECT epoch_us(max(watermark)) FROM marks)"""
LATE_READINGS_SQL = f"""
WITH rows AS (SELECT *, date_trunc('hour', received) AS batch_hour FROM ({_BUCKETED})),
batches AS (SELECT batch_hour, max(event_time) AS max_event FROM rows GROUP BY batch_hour),
marks AS (
  SELECT batch_hour,
    max(max_event) OVER (ORDER BY batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 1 DAY AS wm_in_force
  FROM batches)
SELECT r.reading_id, r.device_id, r.event_time, r.metric, r.received, m.wm_in_force AS watermark,
       r.window_start, r.window_start + 299999 AS window_end
FROM rows r JOIN marks m USING (batch_hour)
WHERE r.event_time < m.wm_in_force"""
BUCKET_ROLLOVER_SQL = f"""
WITH scanned AS (
  SELECT *, max(window_start) OVER (PARTITION BY device_id ORDER BY reading_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM ({_BUCKETED})),
sums AS (
  SELECT device_id, window_start, sum(metric) AS sum FROM scanned
  WHERE max_before IS NULL OR window_start >= max_before GROUP BY device_id, window_start)
SELECT device_id, window_start, window_start + 299999 AS window_end, sum FROM sums s
WHERE window_start < (SELECT max(window_start) FROM sums t WHERE t.device_id = s.device_id)"""
METRIC_SPIKES_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (reading_id) reading_id, device_id, event_time, metric FROM ({VALID_READINGS_SQL})
  WHERE metric IS NOT NULL AND isfinite(metric)),
usual AS (SELECT *, median(metric) OVER (PARTITION BY device_id) AS usual FROM once),
spread AS (SELECT *, median(abs(metric - usual)) OVER (PARTITION BY device_id) AS spread FROM usual)
SELECT * FROM spread WHERE abs(metric - usual) > 10 * spread"""
