"""The sentiment model learns words that the fixed list lacks. All posts are made up for the test."""

import random

from pyspark.sql import functions as F

from rillet.functions.sentiment import lexicon_score, score_with_model, sentiment_label
from rillet.operators.polarity import learn_polarity, scorer
from rillet.plans import posts

CHEERFUL, GLOOMY, PLAIN = ["zesty", "brisk", "sunlit"], ["soggy", "murky", "stale"], ["tea", "bus", "été", "the", "of"]


def _post(rng, own, seeds):
    words = rng.sample(own, 2) + rng.choices(PLAIN, k=5) + seeds
    rng.shuffle(words)
    return " ".join(words) + rng.choice([".", "!", ""])


def test_model_beats_the_word_list_on_posts_without_its_words(spark):
    rng = random.Random(6)
    read = [_post(rng, CHEERFUL, ["Great!"]) for _ in range(300)] + [_post(rng, GLOOMY, ["awful"]) for _ in range(300)]
    model = learn_polarity(spark.createDataFrame([(t,) for t in [*read, None, "", "good bad"]], "text string"))
    learned = {r.word: r.polarity for r in model.collect()}
    assert all(learned[w] > 0.9 for w in CHEERFUL) and all(learned[w] < -0.9 for w in GLOOMY)
    assert not set(PLAIN) & learned.keys() and learned["great"] == 1 and learned["awful"] == -1

    held_out = [(_post(rng, words, []), sign) for words, sign in [(CHEERFUL, 1), (GLOOMY, -1)] for _ in range(50)]
    rows = spark.createDataFrame([*held_out, (None, 0), (" . ", 0)], "text string, sign int")
    scored = score_with_model(rows, "text", scorer(model)).withColumn("listed", lexicon_score("text")).collect()
    right = lambda column: sum((r[column] - 2) * r.sign > 0 for r in scored)
    assert right("score") == 100 and right("listed") == 0
    assert [r.score for r in scored if not r.sign] == [-1.0, -1.0]


def test_labels_change_at_whole_scores(spark):
    scores = [-1.0, 0.0, 0.99, 1.0, 2.0, 2.99, 3.0, 4.0, 4.99, 5.0, None]
    rows = spark.createDataFrame(list(enumerate(scores)), "i int, score double").orderBy("i")
    assert [r[0] for r in rows.select(sentiment_label("score")).collect()] == [
        "NOT_UNDERSTOOD", "VERY_NEGATIVE", "VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "NEUTRAL", "POSITIVE",
        "VERY_POSITIVE", "VERY_POSITIVE", "NOT_UNDERSTOOD", "NOT_UNDERSTOOD"]


def test_label_jobs_load_the_saved_model(spark, tmp_path, odd):
    model = posts.train_sentiment(spark, odd, str(tmp_path))
    assert model.count() >= 30
    english = posts.english(spark.read.parquet(f"{odd}/posts.parquet")).count()
    tagged = posts.posts_with_sentiment(spark, odd, str(tmp_path))
    counts = posts.sentiment_label_counts(spark, odd, str(tmp_path))
    assert tagged.count() == english == counts.agg(F.sum("count")).first()[0]
    by_label = lambda df, n: {r.sentiment: r.n for r in df.groupBy("sentiment").agg(n.alias("n")).collect()}
    assert by_label(tagged, F.count("*")) == by_label(counts, F.sum("count"))
