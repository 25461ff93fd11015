"""Timed colour lines: decoding, 2-second event-time window counts under a 2-second
watermark, the late lines that watermark drops, and per-batch event-time progress.

The feed is collected in one batch per arrival second. The watermark in force for a batch is
the largest event time of all earlier batches minus 2 s; a line whose window has ended by
then is dropped as late, and a window is emitted once the final watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.decode import decode_timed_events, parse_timed_events
from rillet.plans.common import appended_result, land_decoded
from rillet.session import run_folder, use_utc
from rillet.sources.replay import ARRIVAL_HOUR, replay
from rillet.sources.tables import read_stream, read_table
from rillet.streaming.lateness import LATE, PROGRESS, LatenessGate
from rillet.streaming.run import start_foreach_batch

WINDOW = "2 seconds"
DELAY_SECONDS = 2


def lines_decode(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Valid colour lines with their event time and colour as written; bad lines land in a quarantine
    table beside them."""
    use_utc(spark)
    valid, _ = land_decoded(spark, "colour_lines_decode", read_stream(spark, folder, "colour_lines"),
                            decode_timed_events, run)
    return valid


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Colour lines that do not decode, with their raw value."""
    return decode_timed_events(read_table(spark, folder, "colour_lines")).quarantine


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with the second of its arrival; lines that don't parse have no event time."""
    return parse_timed_events(lines).withColumn("batch_second", F.date_trunc("second", "arrived"))


def counts_in_time(lines: DataFrame) -> DataFrame:
    """Lines per window and colour, with the largest event time in each."""
    return (lines.groupBy(F.window("event_time", WINDOW).alias("w"), "colour")
            .agg(F.max("event_time").alias("event_time"), F.count("*").alias("count")).drop("w"))


def judge_lines(spark: SparkSession, folder: str, work: str) -> tuple[LatenessGate, DataFrame]:
    """Stream the stored lines in order of arrival through a 2-second watermark. One pass lands the
    counts of lines in time, the late and the unusable lines and the progress under ``work``."""
    use_utc(spark)
    table = read_table(spark, folder, "colour_lines")
    late = F.window("event_time", WINDOW).end <= F.col("watermark_in_force")
    gate = LatenessGate(spark, f"{work}/judged", "batch_second", DELAY_SECONDS, late, counts_in_time)
    replay(table, "arrived", f"{work}/slices", lambda stream: start_foreach_batch(
        parsed_lines(stream), gate.take, checkpoint=f"{work}/judging"))
    return gate, parsed_lines(table.withColumn(ARRIVAL_HOUR, F.col("arrived")))


def window_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Lines per colour and 2-second window, each window emitted once when the watermark
    passes its end; late lines are not counted."""
    work = run or run_folder(spark, "colour_window_counts")
    gate, lines = judge_lines(spark, folder, work)
    w = F.window("event_time", WINDOW)
    closed = (gate.kept_stream(lines).withWatermark("event_time", f"{DELAY_SECONDS} seconds")
              .groupBy(w.alias("w"), "colour").agg(F.sum("count").alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "colour", "count"))
    return appended_result(spark, "colour_window_counts", closed, f"{work}/closed")


def late_rows(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The lines dropped as too late, with the start of the window they missed."""
    gate, lines = judge_lines(spark, folder, run or run_folder(spark, "colour_late_rows"))
    return gate.read(LATE, lines).select("line_id", "event_time", "colour",
                                         F.window("event_time", WINDOW).start.alias("window_start"))


def event_time_progress(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """One metrics row per arrival second: valid lines, least and greatest event time, and the
    watermark after it (unchanged by a second without valid lines). The rows are stored by the
    micro-batch that held the lines."""
    gate, lines = judge_lines(spark, folder, run or run_folder(spark, "colour_event_time_progress"))
    return gate.read(PROGRESS, lines).drop("watermark_in_force")


def watermarked_window_counts(lines: DataFrame, window: str = WINDOW,
                              delay: str = f"{DELAY_SECONDS} seconds") -> DataFrame:
    """The live form: decoded colour lines (a stream) counted per window and colour under an
    event-time watermark; run in append mode, each window is emitted once, when closed."""
    decoded = decode_timed_events(lines).valid
    w = F.window("event_time", window)
    return (decoded.withWatermark("event_time", delay).groupBy(w.alias("w"), "colour").count()
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "colour", "count"))


def live_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The colour feed as a stream through :func:`watermarked_window_counts`."""
    use_utc(spark)
    stream = watermarked_window_counts(read_stream(spark, folder, "colour_lines"))
    return appended_result(spark, "colour_window_counts_live", stream)


# Reference SQL (DuckDB dialect) over the stored feeds.
DECODED_COLOURS_SQL = """
SELECT line_id, arrived AT TIME ZONE 'UTC' AS arrived,
       make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS event_time, f[2] AS colour
FROM (SELECT line_id, arrived, string_split(value, ',') AS f FROM colour_lines
      WHERE value IS NOT NULL)
WHERE len(f) = 2 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[1] AS BIGINT) <= 9223372036854775 AND f[2] <> ''"""
_COLOUR_BATCHES = f"""
WITH valid AS ({DECODED_COLOURS_SQL}),
lines AS (
  SELECT l.line_id, date_trunc('second', l.arrived AT TIME ZONE 'UTC') AS batch_second,
         v.event_time, v.colour
  FROM colour_lines l LEFT JOIN valid v USING (line_id)),
batches AS (
  SELECT batch_second, count(event_time) AS rows, min(event_time) AS min_event,
         max(event_time) AS max_event
  FROM lines GROUP BY batch_second),
marks AS (
  SELECT *,
    max(max_event) OVER (ORDER BY batch_second ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 2 SECOND AS wm_in_force,
    max(max_event) OVER (ORDER BY batch_second ROWS UNBOUNDED PRECEDING)
      - INTERVAL 2 SECOND AS watermark
  FROM batches),
judged AS (
  SELECT l.line_id, l.event_time, l.colour, m.wm_in_force,
    make_timestamp((epoch_us(l.event_time) // 2000000) * 2000000) AS window_start,
    make_timestamp((epoch_us(l.event_time) // 2000000) * 2000000 + 2000000) AS window_end
  FROM lines l JOIN marks m USING (batch_second) WHERE l.event_time IS NOT NULL)"""
COLOUR_WINDOW_COUNTS_SQL = f"""{_COLOUR_BATCHES}
SELECT window_start, window_end, colour, count(*) AS count FROM judged
WHERE NOT coalesce(window_end <= wm_in_force, false)
  AND window_end <= (SELECT max(watermark) FROM marks)
GROUP BY 1, 2, 3"""
LATE_COLOUR_LINES_SQL = f"""{_COLOUR_BATCHES}
SELECT line_id, event_time, colour, window_start FROM judged WHERE window_end <= wm_in_force"""
COLOUR_BATCH_PROGRESS_SQL = f"""{_COLOUR_BATCHES}
SELECT batch_second, rows, min_event, max_event, watermark FROM marks"""
