"""Guitar players and their bands: static joins of every kind, stream-static enrichment and
a stream-stream join.

Both sides carry ``id`` and ``name``, so joined output prefixes them: ``player_id``,
``player_name``, ``band_id``, ``band_name``. No join is hinted: Spark broadcasts the band
table when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
shuffles both sides, with adaptive execution splitting a skewed band key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.decode import decode_json_like
from rillet.operators.joins import outer_stream_join
from rillet.plans.common import appended_result
from rillet.sources.tables import read_stream, read_table

JOINED = ["player_id", "player_name", "band_id", "band_name", "hometown", "year"]


def player_side(players: DataFrame, *more: str) -> DataFrame:
    return players.select(F.col("id").alias("player_id"), F.col("name").alias("player_name"),
                          "band", *more)


def band_side(bands: DataFrame, *more: str) -> DataFrame:
    return bands.select(F.col("id").alias("band_id"), F.col("name").alias("band_name"),
                        "hometown", "year", *more)


def join_players_bands(players: DataFrame, bands: DataFrame, how: str) -> DataFrame:
    """Players joined to bands on ``band = id`` with prefixed columns; ``how`` is any Spark
    join type. A null band matches nothing."""
    p, b = player_side(players), band_side(bands)
    return p.join(b, p["band"] == b["band_id"], how).select(*JOINED)


def _static(how: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return join_players_bands(read_table(spark, folder, "players"),
                                  read_table(spark, folder, "bands"), how)
    job.__name__ = f"players_bands_{how}"
    job.__doc__ = f"Players and bands, {how} join on the band id."
    return job


inner = _static("inner")
left = _static("left")
right = _static("right")
full = _static("full")


def with_band(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose band exists (semi join); player columns only."""
    players = read_table(spark, folder, "players").select("id", "name", "band")
    bands = read_table(spark, folder, "bands").select(F.col("id").alias("band_id"))
    return players.join(bands, players["band"] == bands["band_id"], "left_semi")


def without_band(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose band is null or unknown (anti join); player columns only."""
    players = read_table(spark, folder, "players").select("id", "name", "band")
    bands = read_table(spark, folder, "bands").select(F.col("id").alias("band_id"))
    return players.join(bands, players["band"] == bands["band_id"], "left_anti")


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of players, each batch joined on its own to the static band table."""
    joined = join_players_bands(read_stream(spark, folder, "players"),
                                read_table(spark, folder, "bands"), "inner")
    return appended_result(spark, "players_stream_bands_enrich", joined)


def stream_left(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of players left-joined to the static band table; unmatched players kept."""
    joined = join_players_bands(read_stream(spark, folder, "players"),
                                read_table(spark, folder, "bands"), "left")
    return appended_result(spark, "players_stream_bands_left", joined)


def stream_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Players and bands both read as streams and joined across batches. Neither side has
    an event time, so both sides stay in the join state for the life of the query."""
    joined = join_players_bands(read_stream(spark, folder, "players"),
                                read_stream(spark, folder, "bands"), "inner")
    return appended_result(spark, "players_bands_stream_join", joined)


def stream_outer(spark: SparkSession, players: DataFrame, bands: DataFrame,
                 how: str = "full_outer", delay: str = "10 minutes", tolerance: str = "1 hour",
                 folder: str | None = None) -> DataFrame:
    """Players and bands as two watermarked streams, outer-joined on the band id where the two
    rows arrived within ``tolerance`` of each other; each stream has the time in ``arrived``.

    Matched pairs are emitted as soon as both sides are seen. A row with no partner is emitted,
    with nulls on the other side, once the watermark shows no partner can still arrive; rows
    still waiting when the run ends stay in the join state. A later run in the same ``folder``
    emits them after newer rows have moved the watermark.
    """
    p = player_side(players.withColumnRenamed("arrived", "player_arrived"), "player_arrived")
    b = band_side(bands.withColumnRenamed("arrived", "band_arrived"), "band_arrived")
    joined = outer_stream_join(p, b, p["band"] == b["band_id"], left_time="player_arrived",
                               right_time="band_arrived", delay=delay, tolerance=tolerance,
                               how=how)
    return appended_result(spark, "players_bands_stream_outer",
                           joined.select(*JOINED, "player_arrived", "band_arrived"), folder)


def guitars_from_json(spark: SparkSession, lines: str, folder: str, run: str | None = None) -> DataFrame:
    """Players streamed from the JSON lines in the folder ``lines``, decoded with the stored player
    table's schema, with every guitar that they play: one row per entry of a player's list, in place.
    An unknown or null guitar has no type, make and model."""
    players = decode_json_like(spark.readStream.text(lines), "value", read_table(spark, folder, "players"))
    entries = players.select(F.col("id").alias("player_id"), F.col("name").alias("player_name"),
                             F.posexplode("guitars").alias("position", "guitar_id"))
    guitars = read_table(spark, folder, "guitars").withColumnRenamed("id", "guitar_id")
    found = entries.join(guitars, "guitar_id", "left").select(
        "player_id", "player_name", (F.col("position") + 1).alias("position"), "guitar_id", "guitar_type", "make", "model")
    return appended_result(spark, "player_guitars_json_stream", found, run)


# Reference SQL (DuckDB dialect) over the stored feeds.
_PLAYER_BAND_COLUMNS = ("p.id AS player_id, p.name AS player_name, b.id AS band_id, "
                        "b.name AS band_name, b.hometown, b.year")
PLAYERS_BANDS_INNER_SQL = (f"SELECT {_PLAYER_BAND_COLUMNS} FROM players p "
                           "JOIN bands b ON p.band = b.id")
PLAYERS_BANDS_LEFT_SQL = (f"SELECT {_PLAYER_BAND_COLUMNS} FROM players p "
                          "LEFT JOIN bands b ON p.band = b.id")
PLAYERS_BANDS_RIGHT_SQL = (f"SELECT {_PLAYER_BAND_COLUMNS} FROM players p "
                           "RIGHT JOIN bands b ON p.band = b.id")
PLAYERS_BANDS_FULL_SQL = (f"SELECT {_PLAYER_BAND_COLUMNS} FROM players p "
                          "FULL JOIN bands b ON p.band = b.id")
PLAYERS_WITH_BAND_SQL = ("SELECT id, name, band FROM players p "
                         "WHERE EXISTS (SELECT 1 FROM bands b WHERE b.id = p.band)")
PLAYERS_WITHOUT_BAND_SQL = ("SELECT id, name, band FROM players p "
                            "WHERE NOT EXISTS (SELECT 1 FROM bands b WHERE b.id = p.band)")
PLAYED_GUITARS_SQL = """
WITH entries AS (SELECT id, name, unnest(guitars) AS guitar_id, generate_subscripts(guitars, 1) AS position FROM players)
SELECT e.id AS player_id, e.name AS player_name, e.position::INTEGER AS position, e.guitar_id, g.guitar_type, g.make,
       g.model
FROM entries e LEFT JOIN guitars g ON g.id = e.guitar_id"""
