"""Exact duplicates: texts that are equal once their blanks are deleted.

Rows are grouped by a 128-bit hash of the text without blanks. The text itself is part of the
grouping key, so the bytes of a group are compared while it forms and two texts whose hashes
collide stay apart. The grouping is a hash aggregate with a map-side step: thousands of copies
leave each task as one row, and no task ever holds a group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.texts import BLANKS, whole


def _hashed(documents: DataFrame, content_hash: Callable[[Column], Column]) -> DataFrame:
    text = whole(F.col("text"))
    return (documents.select(F.col("doc_id"), F.length(text).alias("n_chars"),
                             F.translate(text, BLANKS, "").alias("bare"))
            .select("doc_id", "n_chars", "bare", content_hash(F.col("bare")).alias("content_hash"),
                    F.sha2("bare", 256).alias("text_sha256")))


def copy_groups(documents: DataFrame,
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the most characters stays, then the one with the smallest
    ``doc_id``. A null text counts as empty, and all empty texts are one group. A null
    ``doc_id`` is chosen only where a group has no other. Rows that repeat a ``doc_id`` with
    the same text are the same document and get the same answer; ``group_size`` counts them
    all. Other columns are ignored. An empty table gives an empty result.
    """
    rows = _hashed(documents, content_hash)
    # Copies of one text and one length first: a hash aggregate, since its results are numbers.
    lengths = (rows.groupBy("content_hash", "bare", "n_chars")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.min("doc_id").alias("first_id"))
               .select("content_hash", F.sha2("bare", 256).alias("text_sha256"), "n_chars",
                       "n_rows", "first_id"))
    best = F.struct(F.col("first_id").isNull(), -F.col("n_chars"), F.col("first_id"))
    groups = (lengths.groupBy("content_hash", "text_sha256")
              .agg(F.sum("n_rows").alias("group_size"), F.min(best)["first_id"].alias("keep_id")))
    return (rows.select("doc_id", "content_hash", "text_sha256")
            .join(groups, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all their columns kept.

    Which row stays is as in :func:`copy_groups`; of rows that repeat that ``doc_id`` and text,
    one stays. A text whose only copies have a null ``doc_id`` keeps one of them.
    """
    marked = documents.withColumn(
        "_sha256", F.sha2(F.translate(whole(F.col("text")), BLANKS, ""), 256))
    kept = (copy_groups(documents).where("kept")
            .select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha256"))
            .distinct())
    return (marked.join(kept, (F.col("_sha256") == F.col("_keep_sha256"))
                        & F.col("doc_id").eqNullSafe(F.col("_keep_id")), "left_semi")
            .dropDuplicates(["doc_id", "_sha256"]).drop("_sha256"))
