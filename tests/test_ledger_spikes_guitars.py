"""Medians of large groups, the purchase ledger and the players' guitars, on made-up and stored rows."""

import random
import statistics

from pyspark.sql import functions as F

from rillet.operators.selection import medians
from rillet.plans import players, purchases
from tests.compare import assert_same


def test_medians_are_exact_however_few_values_a_task_may_rank(spark):
    rng = random.Random(7)
    groups = {"hot": [rng.gauss(0, 1) for _ in range(3000)] + [1e300, -1e300],
              "ties": [5.0] * 500 + [7.0] * 500, None: [1.5, -2.0, 1e-300], "": [4.0], "even": [1.0, 2.0, 4.0, 9.0]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "device string, metric double")
    for ranked_at_once in (3, 10_000):
        got = {r.device: r.median for r in medians(rows, "device", "metric", ranked_at_once).collect()}
        assert got == {g: statistics.median(vs) for g, vs in groups.items()}
    assert medians(rows.limit(0), "device", "metric").count() == 0


def test_ledger_holds_every_purchase_once_and_keeps_itself(spark, tmp_path, odd):
    stored = spark.read.parquet(f"{odd}/purchases.parquet")
    clean, quarantine = purchases.land_ledger(stored, str(tmp_path))
    ids = clean.select("purchase_id").unionByName(quarantine.select("purchase_id"))
    assert ids.count() == ids.distinct().count() == stored.select("purchase_id").distinct().count()
    again, rest = purchases.land_ledger(clean, f"{tmp_path}/again")
    assert rest.isEmpty() and again.exceptAll(clean).isEmpty() and again.count() == clean.count()


def test_items_take_their_most_frequent_spelling(spark):
    names = ["Tea", "tea ", "tea", "CAFÉ", "café", " Tea", "te  a"]
    rows = spark.createDataFrame([(str(i), name) for i, name in enumerate(names)], "purchase_id string, item string")
    got = {int(r.purchase_id): r.item for r in purchases.with_one_spelling(rows).collect()}
    assert [got[i] for i in range(7)] == ["Tea", "Tea", "Tea", "CAFÉ", "CAFÉ", "Tea", "te  a"]


def test_players_read_from_json_lines_have_their_guitars(spark, tmp_path, odd):
    stored = spark.read.parquet(f"{odd}/players.parquet")
    stored.select(F.to_json(F.struct("*")).alias("value")).write.text(f"{tmp_path}/lines")
    assert_same(players.guitars_from_json(spark, f"{tmp_path}/lines", odd), odd, players.PLAYED_GUITARS_SQL)
