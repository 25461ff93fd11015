"""Sentiment of post text: a per-sentence score averaged over the post, and its label.

The scorer is a lexicon model computed entirely with built-in expressions: the text is cut
into sentences at '.', '!' and '?'; each sentence gets a class from 0 (very negative) to 4
(very positive), 2 plus the balance of positive and negative words it holds, clamped; the
post's score is the mean class over its sentences, or -1 when it has none. A caller can
plug in a trained model instead through :func:`score_with_model`, which runs it once per
Arrow batch on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that push a sentence toward positive (+1) or negative (-1).
POSITIVE_WORDS = ["good", "great", "best", "love", "happy", "awesome", "excellent", "nice",
                  "wonderful", "amazing", "fantastic", "glad", "like", "win", "beautiful"]
NEGATIVE_WORDS = ["bad", "worst", "hate", "sad", "horrible", "awful", "terrible", "poor",
                  "angry", "ugly", "fail", "lose", "boring", "wrong", "annoying"]

# Label of a score: [0,1) very negative, [1,2) negative, [2,3) neutral, [3,4) positive,
# [4,5) very positive; anything else, including -1 for no sentence, is not understood.
LABELS = ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]
NOT_UNDERSTOOD = "NOT_UNDERSTOOD"


def sentiment_label(score: str | Column) -> Column:
    """The label of a score; scores are floored, never rounded."""
    s = F.col(score) if isinstance(score, str) else score
    expr = F.when(s.isNull(), F.lit(NOT_UNDERSTOOD))
    for i, label in enumerate(LABELS):
        expr = expr.when((s >= i) & (s < i + 1), F.lit(label))
    return expr.otherwise(F.lit(NOT_UNDERSTOOD))


def _polarity() -> Column:
    pairs = [x for w in POSITIVE_WORDS for x in (F.lit(w), F.lit(1))]
    pairs += [x for w in NEGATIVE_WORDS for x in (F.lit(w), F.lit(-1))]
    return F.create_map(*pairs)


def lexicon_score(text: str | Column) -> Column:
    """Mean sentence class of ``text`` (0 to 4), or -1 when it has no sentence."""
    t = F.col(text) if isinstance(text, str) else text
    polarity = _polarity()
    sentences = F.filter(F.split(F.coalesce(t, F.lit("")), r"[.!?]+"),
                         lambda s: F.trim(s) != F.lit(""))

    def sentence_class(sentence: Column) -> Column:
        tokens = F.split(F.lower(F.regexp_replace(sentence, r"[^\p{L}\p{N}\s]", "")), r"\s+")
        balance = F.aggregate(tokens, F.lit(0),
                              lambda acc, w: acc + F.coalesce(F.element_at(polarity, w), F.lit(0)))
        return F.least(F.greatest(balance + F.lit(2), F.lit(0)), F.lit(4))

    classes = F.transform(sentences, sentence_class)
    total = F.aggregate(classes, F.lit(0), lambda acc, c: acc + c)
    return F.when(F.size(classes) > 0, total / F.size(classes)).otherwise(F.lit(-1.0))


def score_with_model(df: DataFrame, text: str, model_factory: Callable[[], Callable],
                     out: str = "score") -> DataFrame:
    """Score ``text`` with a caller's model. ``model_factory()`` is called once per task on
    the executors and returns a function from a pandas Series of texts to scores."""
    schema = f"{', '.join(f'`{c}` {t}' for c, t in df.dtypes)}, `{out}` double"

    def run(batches):
        model = model_factory()
        for batch in batches:
            yield batch.assign(**{out: pd.Series(model(batch[text]), dtype="float64")})

    return df.mapInPandas(run, schema)
