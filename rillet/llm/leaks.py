"""Find benchmark items inside documents.

An item leaks into a document that holds at least 80% of its five-word shingles. Documents are
far longer than items, so the search asks for containment, not for likeness. Items are
partitioned by size, and each partition keeps a MinHash sketch of its items: their smallest
shingle hashes, one more than a document may miss. A document that holds 80% of an item must
hold one of them, so looking the sketches up loses nothing. The few candidates are then
verified by counting the item's shingles that the document really has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.texts import words

SHINGLE_WORDS = 5
MIN_CONTAINED = 80
#: Sketches of up to this many rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def shingle_hashes(word_list: Column) -> Column:
    """The distinct hashes of all runs of five words; none in a shorter text."""
    last = F.size(word_list) - SHINGLE_WORDS
    hashes = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        *[F.get(word_list, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(last >= 0, F.array_distinct(hashes))


def _shingled(table: DataFrame, *keys: str) -> DataFrame:
    return (table.select(*keys, words(F.col("text")).alias("words"))
            .select(*keys, shingle_hashes(F.col("words")).alias("shingles")))


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_found``, ``n_shingles``: one row per document and leaked item.

    Case and punctuation are ignored. Texts and items that are null or have fewer than five
    words share nothing. Rows that repeat an id count as one text holding what each of them
    has; rows without an id are left out. Other columns are ignored.
    """
    items = (_shingled(benchmark.where("item_id is not null"), "item_id")
             .select("item_id", F.explode_outer("shingles").alias("shingle")).distinct()
             .groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
             .withColumn("n_shingles", F.size("shingles")))
    # Items of 2^k to 2^(k+1) - 1 shingles share a partition; its largest sets the sketch's size.
    partition_top = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    sketch_size = F.floor(partition_top * (100 - MIN_CONTAINED) / 100).cast("int") + 1
    sketches = items.select("item_id", F.explode_outer(F.slice("shingles", F.lit(1), sketch_size))
                            .alias("shingle"))
    item_shingles = items.select("item_id", "n_shingles", F.explode_outer("shingles").alias("shingle"))
    if sketches.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    with_id = documents.where("doc_id is not null").select("doc_id", "text")
    candidates = (_shingled(with_id, "doc_id")
                  .select("doc_id", F.explode_outer("shingles").alias("shingle"))
                  .join(sketches, "shingle").select("doc_id", "item_id").distinct())
    suspects = with_id.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    found = (_shingled(suspects, "doc_id")
             .select("doc_id", F.explode_outer("shingles").alias("shingle"))
             .join(item_shingles, "shingle").join(candidates, ["doc_id", "item_id"], "left_semi")
             .groupBy("doc_id", "item_id", "n_shingles")
             .agg(F.count_distinct("shingle").alias("n_found")))
    return (found.where(F.col("n_found") * 100 >= F.col("n_shingles") * MIN_CONTAINED)
            .select("doc_id", "item_id", "n_found", F.col("n_shingles").cast("long")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    return documents.join(leaked_items(documents, benchmark).select("doc_id").distinct(),
                          "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns])
