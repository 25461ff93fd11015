"""Social posts: English post streams, rendering, words and hashtags, windowed counts and
money, running aggregates over the post lines, and sentiment.

Time is the post's ``created`` time unless stated. Sliding windows are aggregated per
slide-wide pane and widened afterwards (see :mod:`rillet.operators.windows`). A post line
is a post's text; "lines" jobs take every post with text, whatever its language.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.numbers import integer_part
from rillet.functions.sentiment import score_with_model, sentiment_label
from rillet.functions.text import code_points, hashtags, words
from rillet.operators.polarity import learn_polarity, scorer
from rillet.operators.ranking import top_k_per_group
from rillet.operators.windows import sliding_aggregate, widen_panes, window_rows
from rillet.plans.common import appended_result, complete_result, read_or_empty, updated_result
from rillet.session import run_folder, use_utc
from rillet.sources.folders import finished_folders
from rillet.sources.tables import read_stream, read_table
from rillet.streaming.run import start_foreach_batch
from rillet.streaming.sinks import ResultTable, batch_folder_writer

EXPENSIVE_LENGTH = 10
WORD_PRICE = 2


def english(posts: DataFrame) -> DataFrame:
    """Posts in English ('en' exactly) that have text, empty text included."""
    return (posts.where((F.col("lang") == "en") & F.col("text").isNotNull())
            .select("post_id", "created", "user_name", "followers", "text"))


def lines(posts: DataFrame) -> DataFrame:
    """Every post with text, any language."""
    return posts.where(F.col("text").isNotNull())


def english_posts(spark: SparkSession, folder: str) -> DataFrame:
    """English posts with text, read as a stream with the declared schema."""
    use_utc(spark)
    return appended_result(spark, "english_posts", english(read_stream(spark, folder, "posts")))


def rendered_line() -> F.Column:
    """'User <name> (<followers> followers) says: <text>'; a null count reads 'null'."""
    followers = F.coalesce(F.col("followers").cast("string"), F.lit("null"))
    return F.concat(F.lit("User "), F.col("user_name"), F.lit(" ("), followers,
                    F.lit(" followers) says: "), F.col("text"))


def render(posts: DataFrame) -> DataFrame:
    """Each post as its rendered line."""
    return posts.select("post_id", rendered_line().alias("line"))


def formatted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each English post rendered as one line."""
    return render(english(read_table(spark, folder, "posts")))


def short_lines(spark: SparkSession, folder: str, max_chars: int = 5) -> DataFrame:
    """Post texts of at most ``max_chars`` code points, empty text included."""
    posts = lines(read_table(spark, folder, "posts"))
    return posts.where(code_points("text") <= max_chars).select("post_id", "text")


def words_of(posts: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per word with its 1-based position (see :func:`rillet.functions.text.words`)."""
    return posts.select(*keep, F.posexplode(words("text")).alias("position", "word")).select(
        *keep, (F.col("position") + 1).cast("int").alias("position"), "word")


def post_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every post text split into words, one row per word."""
    return words_of(lines(read_table(spark, folder, "posts")))


def word_counts_window(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over 60-second windows sliding every 30 seconds."""
    use_utc(spark)
    w = words_of(lines(read_table(spark, folder, "posts")), ("created",))
    return sliding_aggregate(w, "created", "60 seconds", "30 seconds", ["word"],
                             {"count": ("count", F.lit(1))})


def expensive_words(spark: SparkSession, folder: str) -> DataFrame:
    w = words_of(lines(read_table(spark, folder, "posts")), ("created",))
    return w.where(code_points("word") >= EXPENSIVE_LENGTH)


def long_word_value_window(spark: SparkSession, folder: str) -> DataFrame:
    """Money at 2 per word of ten or more code points, over 30-second windows sliding
    every 10 seconds."""
    use_utc(spark)
    counts = sliding_aggregate(expensive_words(spark, folder), "created", "30 seconds",
                               "10 seconds", [], {"n": ("count", F.lit(1))})
    return counts.select("window_start", "window_end",
                         (F.col("n") * WORD_PRICE).cast("bigint").alias("money"))


def word_value_by_class_window(spark: SparkSession, folder: str) -> DataFrame:
    """Money per word class over 30-second windows sliding every 10 seconds. Only words of
    ten or more code points are priced, so 'expensive' is the only class that occurs."""
    use_utc(spark)
    priced = expensive_words(spark, folder).withColumn(
        "word_class", F.when(code_points("word") >= EXPENSIVE_LENGTH, F.lit("expensive"))
        .otherwise(F.lit("cheap")))
    money = sliding_aggregate(priced, "created", "30 seconds", "10 seconds", ["word_class"],
                              {"n": ("count", F.lit(1))})
    return money.select("window_start", "window_end", "word_class",
                        (F.col("n") * WORD_PRICE).cast("bigint").alias("money"))


def _rows_window(length: str, slide: str | None):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        use_utc(spark)
        return window_rows(lines(read_table(spark, folder, "posts")), "created", length, slide,
                           ["post_id", "text"])
    return job


post_rows_trailing = _rows_window("10 seconds", "1 second")
post_rows_trailing.__doc__ = "Every post line in each 10-second window starting every second."
post_rows_sliding = _rows_window("10 seconds", "5 seconds")
post_rows_sliding.__doc__ = "Every post line in each 10-second window starting every 5 seconds."
post_rows_tumbling = _rows_window("10 seconds", None)
post_rows_tumbling.__doc__ = "Post lines grouped into disjoint 10-second windows."


def post_count_hour_window(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines per 60-minute window sliding every 30 seconds (120 windows per line,
    aggregated per 30-second pane first)."""
    use_utc(spark)
    return sliding_aggregate(lines(read_table(spark, folder, "posts")), "created", "60 minutes",
                             "30 seconds", [], {"count": ("count", F.lit(1))})


def post_chars_window(spark: SparkSession, folder: str) -> DataFrame:
    """Total code points of post lines per 10-second window sliding every 5 seconds."""
    use_utc(spark)
    posts = lines(read_table(spark, folder, "posts"))
    sums = sliding_aggregate(posts, "created", "10 seconds", "5 seconds", [],
                             {"total_chars": ("sum", code_points("text").cast("bigint"))})
    return sums


def post_length_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and mean text length of English posts per tumbling 5-second window."""
    use_utc(spark)
    posts = english(read_table(spark, folder, "posts"))
    agg = sliding_aggregate(posts, "created", "5 seconds", None, [],
                            {"posts": ("count", F.lit(1)),
                             "chars": ("sum", code_points("text").cast("bigint"))})
    return agg.select("window_start", "window_end", "posts",
                      (F.col("chars") / F.col("posts")).alias("avg_length"))


HASHTAG_PANE = "10 seconds"


def hashtag_panes(posts: DataFrame) -> DataFrame:
    """Hashtag occurrences of English posts per 10-second pane: the state kept by the
    streaming hashtag counts."""
    tags = english(posts).select("created", F.explode(hashtags("text")).alias("hashtag"))
    return (tags.groupBy(F.window("created", HASHTAG_PANE).start.alias("pane"), "hashtag")
            .agg(F.count("*").alias("count")))


def widen_hashtags(panes: DataFrame) -> DataFrame:
    return widen_panes(panes, "pane", "60 seconds", HASHTAG_PANE, ["hashtag"], {"count": "sum"})


def hashtag_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags of English posts counted over 60-second windows sliding every 10 seconds.
    The stream keeps counts per 10-second pane; windows are widened from the panes."""
    use_utc(spark)
    panes = updated_result(spark, "hashtag_window_counts",
                           hashtag_panes(read_stream(spark, folder, "posts")), ["pane", "hashtag"])
    return widen_hashtags(panes)


def hashtag_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags per window, ties broken by hashtag."""
    use_utc(spark)
    counts = widen_hashtags(hashtag_panes(read_table(spark, folder, "posts")))
    ranked = top_k_per_group(counts, ["window_start"],
                             [F.col("count").desc(), F.col("hashtag").asc()], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "hashtag",
                         "count")


def hashtag_daily_heavy_hitters(spark: SparkSession, folder: str,
                                share: float = 0.01) -> DataFrame:
    """Hashtags making up at least ``share`` of a UTC day's hashtag occurrences, with their
    counts. Counts are exact (a distributed aggregate with map-side combining), which meets
    any error bound an estimate would be held to."""
    use_utc(spark)
    posts = english(read_table(spark, folder, "posts"))
    tags = posts.select(F.to_date("created").alias("day"),
                        F.explode(hashtags("text")).alias("hashtag"))
    counts = tags.groupBy("day", "hashtag").agg(F.count("*").alias("n"))
    totals = counts.groupBy("day").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "day").where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("day", "hashtag", F.col("n").cast("double").alias("approx_count")))


def running_post_count(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines seen so far on the stream, refreshed every batch."""
    stream = read_stream(spark, folder, "posts").agg(F.count("*").alias("line_count"))
    return complete_result(spark, "running_post_count", stream)


def running_numeric_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of post lines that are whole or decimal numbers, read as 32-bit
    integers with the fraction cut; other lines are ignored."""
    stream = read_stream(spark, folder, "posts").agg(
        F.sum(integer_part("text").cast("bigint")).alias("agg_so_far"))
    return complete_result(spark, "running_numeric_sum", stream)


def running_count_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences so far of each distinct post line, compared exactly."""
    stream = lines(read_stream(spark, folder, "posts")).groupBy("text").count()
    return complete_result(spark, "running_count_by_text", stream)


def train_sentiment(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Learn the polarity of words from the English posts, each post once, and save the model under
    the folder ``run``; another training replaces it when it is finished."""
    posts = english(read_table(spark, folder, "posts").dropDuplicates(["post_id"]))
    path = f"{run or run_folder(spark, 'sentiment_model_training')}/model"
    model = ResultTable(spark, path)
    model.write(learn_polarity(posts), 1 + max(map(int, finished_folders(spark, path)), default=-1))
    return model.read()


def with_sentiment(posts: DataFrame, model: DataFrame) -> DataFrame:
    """English posts with the model's sentiment score, its label and the rendered line."""
    scored = score_with_model(english(posts), "text", scorer(model))
    return (scored.withColumn("sentiment", sentiment_label("score"))
            .withColumn("line", rendered_line()))


def _sentiment_model(spark: SparkSession, folder: str, saved: str | None) -> DataFrame:
    """The model saved under the folder ``saved``, or one trained on the posts themselves."""
    return ResultTable(spark, f"{saved}/model").read() if saved else train_sentiment(spark, folder)


def posts_with_sentiment(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Each English post, streamed, tagged with its sentiment label and rendered."""
    use_utc(spark)
    tagged = with_sentiment(read_stream(spark, folder, "posts"), _sentiment_model(spark, folder, saved)).select(
        "post_id", "created", "score", "sentiment", "line")
    return appended_result(spark, "posts_with_sentiment", tagged)


def sentiment_label_counts(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Sentiment labels of English posts counted per one-minute window."""
    use_utc(spark)
    tagged = with_sentiment(read_table(spark, folder, "posts"), _sentiment_model(spark, folder, saved))
    return sliding_aggregate(tagged, "created", "1 minute", None, ["sentiment"],
                             {"count": ("count", F.lit(1))})


def processing_time_char_count(spark: SparkSession, folder: str) -> DataFrame:
    """Characters of post lines per 10-second window of processing time: the window is
    taken over the time each batch is processed, not over the post's own time."""
    stream = (lines(read_stream(spark, folder, "posts"))
              .withColumn("processed", F.current_timestamp())
              .groupBy(F.window("processed", "10 seconds").alias("w"))
              .agg(F.sum(code_points("text")).alias("char_count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "char_count"))
    return complete_result(spark, "processing_time_char_count", stream)


def text_file_words(spark: SparkSession, text_folder: str, out: str, checkpoint: str,
                    processing_time: str = "1 second", new_files_only: bool = True,
                    since: datetime.datetime | None = None) -> StreamingQuery:
    """Start a long-running stream over the text files appearing in ``text_folder``: each
    line is split into words (:func:`rillet.functions.text.words`) and each micro-batch's
    words land in their own folder ``out/batch_id=N``, one word per line. Returns the
    running query; stop it when done. A retried batch replaces its own folder.

    With ``new_files_only`` the files already in the folder at the start are skipped: only
    files modified from ``since`` (default: now) on are read. A query restarted from its
    checkpoint should be given its first start as ``since``, so that files that arrived
    while it was stopped are still read.
    """
    text_lines = spark.readStream.text(text_folder)
    if new_files_only:
        started = since or datetime.datetime.now(datetime.timezone.utc)
        modified = F.col("_metadata.file_modification_time")
        text_lines = text_lines.where(modified >= F.lit(started))
    batch_words = text_lines.select(F.explode(words("value")).alias("word"))
    return start_foreach_batch(batch_words, batch_folder_writer(out, "text"),
                               checkpoint=checkpoint, processing_time=processing_time,
                               wait=False)


def read_batch_words(spark: SparkSession, out: str) -> DataFrame:
    """The words written by :func:`text_file_words`, with the id of the batch of each."""
    return read_or_empty(spark, out, T.StructType([T.StructField("value", T.StringType())]),
                         "text").select(F.col("batch_id").cast("bigint"),
                                        F.col("value").alias("word"))


# Reference SQL (DuckDB dialect) over the stored feeds.
ENGLISH_POSTS_SQL = """
SELECT post_id, created AT TIME ZONE 'UTC' AS created, user_name, followers, text
FROM posts WHERE lang = 'en' AND text IS NOT NULL"""
RENDERED_POSTS_SQL = f"""
SELECT post_id, 'User ' || user_name || ' (' || coalesce(followers::VARCHAR, 'null')
       || ' followers) says: ' || text AS line
FROM ({ENGLISH_POSTS_SQL})"""
SHORT_POST_LINES_SQL = """
SELECT post_id, text FROM posts WHERE text IS NOT NULL AND length(text) <= 5"""
_WORD_LISTS = """
SELECT post_id, created AT TIME ZONE 'UTC' AS created, lang,
  CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(text, ' '), ' ') END AS words
FROM posts WHERE text IS NOT NULL"""
POST_WORDS_SQL = f"""
SELECT post_id, generate_subscripts(words, 1)::INTEGER AS position, unnest(words) AS word
FROM ({_WORD_LISTS})"""
_TIMED_WORDS = f"SELECT post_id, created, lang, unnest(words) AS word FROM ({_WORD_LISTS})"


def sliding_windows_sql(rows_sql: str, length_s: int, slide_s: int) -> str:
    """Each row of ``rows_sql`` (with ``created``) once per window of ``length_s`` seconds
    starting every ``slide_s`` seconds that holds it, as ``window_start``/``window_end``."""
    return f"""
SELECT make_timestamp((epoch_us(created) // {slide_s * 1_000_000} - j) * {slide_s * 1_000_000})
         AS window_start,
       make_timestamp((epoch_us(created) // {slide_s * 1_000_000} - j) * {slide_s * 1_000_000}
                      + {length_s * 1_000_000}) AS window_end, r.*
FROM ({rows_sql}) r, range(0, {length_s // slide_s}) t(j)"""


WORD_COUNTS_60S_SQL = f"""
SELECT window_start, window_end, word, count(*) AS count
FROM ({sliding_windows_sql(_TIMED_WORDS, 60, 30)}) GROUP BY 1, 2, 3"""
LONG_WORD_MONEY_SQL = f"""
SELECT window_start, window_end, 2 * count(*) AS money
FROM ({sliding_windows_sql(_TIMED_WORDS, 30, 10)}) WHERE length(word) >= 10
GROUP BY 1, 2"""
WORD_CLASS_MONEY_SQL = f"""
SELECT window_start, window_end, 'expensive' AS word_class, 2 * count(*) AS money
FROM ({sliding_windows_sql(_TIMED_WORDS, 30, 10)}) WHERE length(word) >= 10
GROUP BY 1, 2"""
_POST_LINES = ("SELECT post_id, created AT TIME ZONE 'UTC' AS created, text "
               "FROM posts WHERE text IS NOT NULL")
POST_ROWS_TRAILING_SQL = ("SELECT window_start, window_end, post_id, text FROM "
                          f"({sliding_windows_sql(_POST_LINES, 10, 1)})")
POST_ROWS_SLIDING_SQL = ("SELECT window_start, window_end, post_id, text FROM "
                         f"({sliding_windows_sql(_POST_LINES, 10, 5)})")
POST_ROWS_TUMBLING_SQL = ("SELECT window_start, window_end, post_id, text FROM "
                          f"({sliding_windows_sql(_POST_LINES, 10, 10)})")
POST_LINES_PER_HOUR_SQL = f"""
SELECT window_start, window_end, count(*) AS count
FROM ({sliding_windows_sql(_POST_LINES, 3600, 30)}) GROUP BY 1, 2"""
POST_CHARS_10S_SQL = f"""
SELECT window_start, window_end, sum(length(text))::BIGINT AS total_chars
FROM ({sliding_windows_sql(_POST_LINES, 10, 5)}) GROUP BY 1, 2"""
ENGLISH_LENGTH_5S_SQL = f"""
SELECT window_start, window_end, count(*) AS posts, avg(length(text)) AS avg_length
FROM ({sliding_windows_sql(ENGLISH_POSTS_SQL, 5, 5)}) GROUP BY 1, 2"""
_HASHTAGS = f"SELECT created, word AS hashtag FROM ({_TIMED_WORDS}) WHERE lang = 'en' AND starts_with(word, '#')"
HASHTAG_COUNTS_60S_SQL = f"""
SELECT window_start, window_end, hashtag, count(*) AS count
FROM ({sliding_windows_sql(_HASHTAGS, 60, 10)}) GROUP BY 1, 2, 3"""
TOP_TEN_HASHTAGS_SQL = f"""
SELECT window_start, window_end, rank::INTEGER AS rank, hashtag, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, hashtag) AS rank
  FROM ({HASHTAG_COUNTS_60S_SQL}))
WHERE rank <= 10"""
DAILY_HEAVY_HASHTAGS_SQL = f"""
WITH c AS (SELECT created::DATE AS day, hashtag, count(*) AS n FROM ({_HASHTAGS}) GROUP BY 1, 2),
t AS (SELECT day, sum(n) AS total FROM c GROUP BY day)
SELECT day, hashtag, n::DOUBLE AS approx_count FROM c JOIN t USING (day)
WHERE n >= 0.01 * total"""
POST_LINE_COUNT_SQL = "SELECT count(*) AS line_count FROM posts"
NUMERIC_LINE_SUM_SQL = """
SELECT sum(TRY_CAST(regexp_extract(text, '^(-?[0-9]+)', 1) AS INTEGER))::BIGINT AS agg_so_far
FROM posts WHERE regexp_full_match(text, '-?[0-9]+(\\.[0-9]+)?')"""
COUNT_BY_TEXT_SQL = "SELECT text, count(*) AS count FROM posts WHERE text IS NOT NULL GROUP BY text"
