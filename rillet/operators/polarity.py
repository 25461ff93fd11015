"""Learn how positive or negative words are from the company they keep.

A few words of known polarity are the seeds. A post that holds more positive than negative seeds is a
cheerful one, and the other way round a gloomy one. A word's polarity is by how much it prefers
cheerful posts over gloomy ones (a log odds ratio), if that preference is no accident. No labelled
posts are needed, so the model learns the words of the feed that it will label.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS

#: Standard errors from which a preference counts.
LEAST_CERTAINTY = 4.0
#: Words in a model at most, the most certain ones, so that it can be sent to every task.
MODEL_WORDS = 5_000
MODEL = "word string, polarity double, certainty double"

NOT_IN_WORDS = r"[^\p{L}\p{N}\s]"


def learn_polarity(posts: DataFrame, text: str = "text") -> DataFrame:
    """``word``, ``polarity`` (-1 to 1) and ``certainty`` (in standard errors, null for seeds).

    Each post counts a word once. Posts without seeds, or with as many of both kinds, teach nothing.
    """
    words = F.array_distinct(F.split(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), NOT_IN_WORDS, "")), r"\s+"))
    held = lambda seeds: F.size(F.array_intersect("words", F.array(*map(F.lit, seeds))))
    posts = (posts.select(words.alias("words")).select("words", F.sign(held(POSITIVE_WORDS) - held(NEGATIVE_WORDS)).alias("mood"))
             .where("mood <> 0"))
    count = lambda mood: F.count(F.when(F.col("mood") == mood, 1))
    sizes = posts.agg(count(1).alias("all_up"), count(-1).alias("all_down"))
    found = (posts.select("mood", F.explode("words").alias("word")).where("word <> ''")
             .groupBy("word").agg(count(1).alias("up"), count(-1).alias("down")))
    odds = lambda n, total: F.ln((F.col(n) + 0.5) / (F.col(total) - F.col(n) + 0.5))
    ratio = odds("up", "all_up") - odds("down", "all_down")
    spread = lambda n, total: 1 / (F.col(n) + 0.5) + 1 / (F.col(total) - F.col(n) + 0.5)
    error = F.sqrt(spread("up", "all_up") + spread("down", "all_down"))
    seeds = [*POSITIVE_WORDS, *NEGATIVE_WORDS]
    # One row of sizes, so this join only adds columns.
    learned = (found.where(~F.col("word").isin(seeds)).join(F.broadcast(sizes))
               .select("word", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)).alias("polarity"),
                       F.abs(ratio / error).alias("certainty"))
               .where(F.col("certainty") >= LEAST_CERTAINTY)
               .orderBy(F.desc("certainty"), "word").limit(MODEL_WORDS - len(seeds)))
    known = [(w, 1.0, None) for w in POSITIVE_WORDS] + [(w, -1.0, None) for w in NEGATIVE_WORDS]
    return learned.unionByName(posts.sparkSession.createDataFrame(known, MODEL))


def scorer(model: DataFrame) -> Callable[[], Callable[[pd.Series], list[float]]]:
    """A factory for :func:`rillet.functions.sentiment.score_with_model`: the mean over a text's
    sentences of 2 plus the polarity of its words, kept within 0 to 4; -1 without a sentence."""
    polarity = {row.word: row.polarity for row in model.limit(MODEL_WORDS).collect()}

    def score(text: str | None) -> float:
        sentences = [s for s in re.split(r"[.!?]+", text or "") if s.strip(" ")]
        totals = [sum(polarity.get(re.sub(r"[^\w]|_", "", word), 0.0) for word in s.lower().split()) for s in sentences]
        return sum(min(4.0, max(0.0, 2 + t)) for t in totals) / len(totals) if totals else -1.0

    return lambda: lambda texts: [score(text) for text in texts]
