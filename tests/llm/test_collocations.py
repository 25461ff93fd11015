"""Collocations equal those of plain counting over the same made-up and stored texts."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rillet.llm import collocations, jobs
from rillet.llm.texts import UPPER

LOWER = str.maketrans(UPPER, UPPER.lower())


def _counted(rows, least, k):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        stood_for = {q[i:i + n] for q, b in candidates.items() for n in range(2, len(q))
                     for i in range(len(q) - n + 1) if 100 * b >= 80 * f[q[i:i + n]]}
        found = []
        for p in candidates.keys() - stood_for:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:i]] + f[p[i:]]), i, f[p[:i]], f[p[i:]])
                                        for i in range(1, len(p)))
            found.append((" ".join(p), f[p], left, right, sizes[lang], score))
        found.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, i + 1, *r) for i, r in enumerate(found[:k])]
    return sorted(out)


def _texts():
    rng = random.Random(4)
    words = ["red", "Red", "tea", "pot", "été", "x\x00y", "l'eau", "-", "ok", "日本"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ? "]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "fr", None])) for _ in range(400)]
    return [*rows, *rows[:30], (None, "en"), ("", None), (".,", "de"), ("echo " * 20_000, "en")]


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rows = _texts()
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "text string, lang string, word string")
    found = collocations.strongest(collocations.collocations(docs, 5), 40)
    got = found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, got)) == _counted(rows, 5, 40)


def test_a_crowded_table_and_full_stripes_change_nothing(spark):
    rows = _texts()
    batches = spark.createDataFrame(rows, "text string, lang string").fillna({"lang": "und"}).toArrow().to_batches()
    crowded = collocations.np.full(1 << collocations.TABLE_BITS - 3, 255, "uint8")
    stripes = list(collocations.fill_stripes(iter(batches), crowded))
    total = sum(sum(stripe.values()) for part in stripes for (_, prefix), stripe in part.items() if not prefix)
    assert total == sum(r[6] for r in {r[0]: r for r in _counted(rows, 1, 1)}.values())


def test_tasks_that_share_a_phrase_name_it_once(spark):
    docs = spark.createDataFrame([("Green tea pot", "en"), ("green tea", "fr")] * 8, "text string, lang string").repartition(8)
    phrases, sizes = collocations.frequent_phrases(docs, 8)
    assert sorted(map(tuple, phrases.collect())) == sorted(
        [("en", " ".join(w[:-1]), " ".join(w), 8) for w in (["green"], ["tea"], ["pot"], ["green", "tea"], ["tea", "pot"],
                                                            ["green", "tea", "pot"])]
        + [("fr", "", "green", 8), ("fr", "", "tea", 8), ("fr", "green", "green tea", 8)])
    assert sorted(map(tuple, sizes.collect())) == [("en", 24), ("fr", 16)]


def test_scores_are_exact_beyond_64_bits(spark):
    docs = spark.createDataFrame([("a b", "en")] * 3, "text string, lang string")
    assert [tuple(r) for r in collocations.collocations(docs, 3).collect()] == [("en", "a b", 3, 3, 3, 6, 1_000_000)]
    huge = spark.range(1).select(collocations.score(*[F.lit(x).cast("long") for x in (
        9_000_000_000_000_000, 9_000_000_000_000_001, 9_000_000_000_000_000)]))
    assert huge.first()[0] == 2_000_000 * 9_000_000_000_000_000 // 18_000_000_000_000_001


def test_no_rows_give_no_phrases(spark):
    assert not collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect()


def test_job_equals_plain_counts_on_odd_tables(spark, odd):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.phrase_collocations(spark, odd).collect())) == _counted(rows, 30, 2000)
