"""Score texts for quality with a logistic regression over hashed word n-grams.

Words are runs of letters and digits; runs of other marks are words too. Single words and pairs
are hashed into a table of fixed size, and a word that repeats one of the two before it counts as
a repetition, whichever word it is. The weights are trained with follow-the-regularised-leader
updates on a bounded sample; a score is one sparse dot product per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.hashing import BASE, BYTE_VALUES, IS_BLANK, mix, place_powers, slices

N_WEIGHTS = 1 << 18
#: Labelled rows that training uses at most, chosen by the hash of their ids.
SAMPLE_ROWS = 8_000
EPOCHS = 3
#: Learning rate, its damping, and the weights of the absolute and squared penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
BIAS, REPETITION = 0, 1

_codes = np.arange(256)
_is_word = (np.isin(_codes, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            | (_codes >= 128))
KIND = np.where(IS_BLANK, 0, np.where(_is_word, 1, 2)).astype(np.uint8)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the places of its features in the weights, and their values.

    A value is the square root of the feature's count; together they have length 1, beside a
    constant one. An empty text has only the constant.
    """
    for _, data, starts in slices(texts):
        kind = KIND[data]
        begins = kind > 0
        begins[1:] &= kind[1:] != kind[:-1]
        heads = starts[:-1][starts[:-1] < starts[1:]]
        begins[heads] = kind[heads] > 0
        at = np.flatnonzero(begins)
        before = np.searchsorted(at, starts)
        powers, inverse = place_powers(len(data))
        words = (mix(np.add.reduceat(BYTE_VALUES[data] * powers, at) * inverse[at]) if len(at)
                 else np.zeros(0, np.uint64))
        for a, b in zip(before[:-1], before[1:]):
            own = words[a:b]
            pairs = mix(own[:-1] * BASE + own[1:])
            again = int((own[1:] == own[:-1]).sum() + (own[2:] == own[:-2]).sum())
            places = np.concatenate([own, pairs]) % np.uint64(N_WEIGHTS - 2) + np.uint64(2)
            found, counts = np.unique(places.astype(np.int64), return_counts=True)
            found = np.concatenate([[REPETITION], found])
            values = np.sqrt(np.concatenate([[again], counts]))
            values /= max(1.0, np.sqrt(again + counts.sum()))
            yield np.concatenate([[BIAS], found]), np.concatenate([[1.0], values])


def _probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train(samples: pa.Table) -> np.ndarray:
    """The weights after training on ``text`` and ``label`` (0 or 1), row by row.

    No rows give weights of zero.
    """
    labels = samples.column("label").to_numpy()
    rows = list(features(samples.column("text").combine_chunks())) if len(labels) else []
    z, n = np.zeros(N_WEIGHTS), np.zeros(N_WEIGHTS)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at])
                        / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for (at, values), label in zip(rows, labels):
            w = weights(at)
            gradient = (_probability(w @ values) - label) * values
            squared = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / ALPHA * w
            n[at] = squared
    return weights(slice(None)).astype(np.float32)


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of ``rows`` labelled ids at most, the same ones every time.

    ``labels`` has ``doc_id`` and ``label``; ids that are null or labelled both ways are left out.
    """
    clear = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
             .agg(F.min("label").alias("label"), F.max("label").alias("other"))
             .where("label = other").select("doc_id", "label"))
    chosen = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.select("doc_id", "text", F.col("label").cast("double"))


def learned_weights(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """The weights learned from a sample of the labelled documents.

    One task trains on the sample, ordered by id and text, so the driver sees the weights alone.
    """
    def learn(batches):
        samples = pa.Table.from_batches(batches, schema=pa.schema(
            [("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.float64())]))
        ordered = samples.sort_by([("doc_id", "ascending"), ("text", "ascending")]).slice(0, rows)
        yield pa.RecordBatch.from_pydict({"weights": [train(ordered).tobytes()]})

    found = labelled_sample(documents, labels, rows).withColumn("doc_id", F.col("doc_id").cast("long"))
    trained = found.repartition(1).mapInArrow(learn, "weights binary").first()
    return np.frombuffer(trained["weights"], np.float32) if trained else np.zeros(N_WEIGHTS, np.float32)


def quality_score(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """The probability, 0 to 1, that a text has label 1. Null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([_probability(shared.value[at] @ values) for at, values in features(texts)],
                        pa.float64())

    return score(text.cast("string"))
