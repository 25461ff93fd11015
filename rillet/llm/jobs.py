"""The operators of this package over whole stored tables; each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (collocations, credentials, exact_copies, language_model, leaks, licences,
                        mixing, near_copies, page_text, quality, subwords, whitening)
from rillet.llm.texts import read

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its equal texts."""
    return exact_copies.copy_groups(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that stand inside documents."""
    return leaks.leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixing.mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name or grant, and where they name them."""
    starts = F.col("name_starts")
    return licences.scan_licences(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join("name_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets that stand in documents, by kind and place."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    ratios = credentials.train_ratios(credentials.labelled_samples(documents))
    count = lambda spans: F.size(spans).cast("long")
    return credentials.find_secrets(documents, ratios).select(
        "doc_id", count("assigned").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(credentials.span_list(credentials.KINDS[:3]), 256).alias("base_sha256"),
        credentials.span_list().alias("spans"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest document among its near copies."""
    return near_copies.near_copy_groups(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return page_text.extract_pages(read(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled documents."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = (read(spark, folder, "labels").where(~held_out)
              .select("doc_id", F.col("quality").alias("label")))
    weights = quality.learned_weights(documents, labels)
    return (documents.select("doc_id", held_out.alias("held_out"),
                             quality.quality_score(spark, F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability, learned from nine tenths of the documents."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return language_model.score_texts(documents.withColumn("held_out", held_out))


def subword_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's subword ids and the text that they decode to, as digests."""
    vocabulary = subwords.load_vocabulary()
    encoded = read(spark, folder, "documents").select(
        "doc_id", subwords.encode(spark, F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(subwords.decode(spark, F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four leading components, one row for each."""
    grid = whitening.on_grid(read(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    fitted, identity_error = whitening.fit(grid, 4)
    if fitted is None:
        return spark.createDataFrame([], WHITENED)
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances])
    rows = whitening.whiten(grid, fitted).select("vec_id", "deviation", F.posexplode("whitened"))
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(int(fitted.n)).cast("long").alias("n"),
                       "deviation", F.col("col").alias("whitened"),
                       F.get(shares, F.col("pos")).alias("explained"),
                       F.lit(identity_error).alias("identity_error"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of every language."""
    found = collocations.collocations(read(spark, folder, "documents").select("text", "lang"))
    return collocations.strongest(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
