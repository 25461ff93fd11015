"""Prepare a training corpus: five stages from raw documents to a mix.

Each stage takes the documents that the one before kept, with their columns ``doc_id``, ``text``,
``lang``, ``source`` and ``n_chars``, and returns those that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import exact_copies, leaks, mixing, near_copies, quality
from rillet.llm.components import stored
from rillet.llm.texts import read


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, does not reject."""
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.learned_weights(docs, labels)
    return docs.where(quality.quality_score(spark, F.col("text"), weights) >= 0.5)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts differ in blanks at most."""
    return exact_copies.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return near_copies.without_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return leaks.without_leaks(docs, read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights; a document may be left out or repeated."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored before the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
