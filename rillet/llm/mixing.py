"""Mix sources to target weights by systematic sampling.

Each document of a source is expected in the mix ``target / source size`` times. The expected
copies are summed up along the source's documents, one random offset is added, and a document
is taken once for every whole number its own share of that line crosses. Documents lie on the
line by size, the longest first. After each class of sizes the rest shares what is left of the
target, so a few long documents don't throw a small source off it.

The running sum never needs a whole source in one task: a source is cut into blocks of similar
size and equal hash, blocks are counted, and a document's place is where its class begins plus
the count of the class's blocks before its own plus its place inside the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import stored
from rillet.llm.texts import BLANK_SEPARATED, set_aside, whole

#: Weights of the sources in the order of their names, repeated for further sources.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: A source's target stops at this many times its size.
MAX_COPIES = 3
#: Blocks of equal hash within each class of sizes; more keep the blocks of a huge source small.
HASH_BLOCKS = 16


def source_targets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``target`` for a table of ``source``, ``source_size``.

    The targets share the sum of all sizes by weight. A target above ``max_copies`` times its
    source's size stops there, and what is left is shared by weight among the others. That
    fills a common level: sorted by the level at which a source is full, the first source that
    the level of the rest does not fill sets it for all that follow. One row per source is
    ordered in one task, since the level depends on every source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    full_at = Window.orderBy("full_level", F.col("source").asc_nulls_last())
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    cap = max_copies * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weight_left = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
            .withColumn("full_level", cap / F.col("weight"))
            .withColumn("level", left / weight_left)
            .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("full_level"),
                                                 F.col("level")),
                                          F.when(F.col("level") <= F.col("full_level"),
                                                 F.col("full_level"))).over(everything))
            .select("source", "source_size",
                    F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _size_class(size: Column) -> Column:
    """Sizes within about 9% of each other share a class; classes rise with the size."""
    return F.floor(F.log2(size + F.lit(1.0)) * 8).cast("int")


def _class_places(classes: Column, offset: Column) -> Column:
    """For each class of sizes, longest first: the ``rate`` at which its documents are expected and the
    place ``begin`` where it starts. Documents longer than all that the target still misses are left
    out if shorter ones can make it up. ``classes`` has ``class``, ``rows``, ``words``, and ``target``
    and ``source_size`` of the source."""
    fields = "array<struct<class:int,begin:double,rate:double>>"
    start = F.struct(offset.alias("at"), F.lit(0.0).alias("taken"), F.lit(0).cast("long").alias("seen"),
                     F.array().cast(fields).alias("places"))

    def step(done: Column, own: Column) -> Column:
        left, missing = own["source_size"] - done["seen"], own["target"] - done["taken"]
        spared = (own["words"] > missing * own["rows"]) & ((left - own["words"]) * MAX_COPIES >= missing)
        rate = F.when((left > 0) & ~spared, F.greatest(F.lit(0.0), F.least(
            F.lit(float(MAX_COPIES)), missing / left))).otherwise(0.0)
        end = done["at"] + own["rows"] * rate
        copies = F.floor(end) - F.floor(done["at"])
        place = F.struct(own["class"].alias("class"), done["at"].alias("begin"), rate.alias("rate"))
        return F.struct(end.alias("at"), (done["taken"] + copies * own["words"] / own["rows"]).alias("taken"),
                        (done["seen"] + own["words"]).alias("seen"),
                        F.concat(done["places"], F.array(place)).alias("places"))

    return F.aggregate(classes, start, step, lambda done: done["places"])


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies`` added.

    ``size`` counts the words of the whole text, 0 for a null one. ``copies`` says how often
    the mix takes the document, from 0 to ``MAX_COPIES``. Null sources are one source, the last.
    Reruns give the same copies: a document's place depends on its size, id and text alone, so
    only exact repeats can swap places, and those are alike. An empty table gives no rows.
    Columns named like the added ones are replaced; all others stay.
    """
    text = whole(F.col("text"))
    renamed, old = set_aside(documents.drop("size", "source_size", "target", "copies"), "_hash", "_class",
                             "_block", "_of_source", "_of_class", "_of_block", "_begin", "_rate", "_before")
    sized = (renamed.withColumn("size", F.regexp_count(text, F.lit(BLANK_SEPARATED)).cast("long"))
             .withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id", text))
             .withColumn("_class", _size_class(F.col("size")))
             .withColumn("_block", F.pmod(F.col("_hash"), F.lit(HASH_BLOCKS)).cast("int")))
    # Stored, since three plans use it: each would count the words of all texts again.
    counted = stored(sized.groupBy("source", "_class", "_block")
                     .agg(F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_words")), "blocks")
    targets = source_targets(counted.groupBy("source").agg(F.sum("_words").alias("source_size")))
    same_source = F.col("source").eqNullSafe(F.col("_of_source"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 30)) / (1 << 30)
    # A source has at most some hundred classes, since they grow with the logarithm of the size.
    classes = (counted.groupBy("source", "_class").agg(F.sum("_rows").alias("rows"), F.sum("_words").alias("words"))
               .join(targets.withColumnRenamed("source", "_of_source"), same_source)
               .groupBy("source", "source_size", "target")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col("_class").alias("class"), "rows", "words", "target", "source_size")), asc=False)
                   .alias("classes"))
               .select(F.col("source").alias("_of_source"), "source_size", "target",
                       F.inline(_class_places(F.col("classes"), offset)).alias("_of_class", "_begin", "_rate")))
    same_class = same_source & (F.col("_class") == F.col("_of_class"))
    earlier = Window.partitionBy("source", "_class").orderBy("_block")
    starts = (counted.withColumn("_before", F.sum("_rows").over(earlier) - F.col("_rows"))
              .join(classes, same_class)
              .select("_of_source", "_of_class", F.col("_block").alias("_of_block"), "_before", "_begin", "_rate",
                      "source_size", "target"))
    inside = Window.partitionBy("source", "_class", "_block").orderBy("_hash", "doc_id")
    place = F.col("_before") + F.row_number().over(inside)
    crossed = (F.floor(F.col("_begin") + place * F.col("_rate"))
               - F.floor(F.col("_begin") + (place - 1) * F.col("_rate")))
    return (sized.join(starts, same_class & (F.col("_block") == F.col("_of_block")))
            .withColumn("copies", F.least(crossed, F.ceil("_rate")).cast("long"))
            .drop("_hash", "_class", "_block", "_of_source", "_of_class", "_of_block", "_before", "_begin", "_rate")
            .withColumnsRenamed(old))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as :func:`mix` takes it, in its own columns."""
    renamed, old = set_aside(documents, "size", "source_size", "target", "copies", "_copy")
    taken = mix(renamed, seed).where("copies > 0")
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col(f"`{c}`") for c in renamed.columns]).withColumnsRenamed(old))
