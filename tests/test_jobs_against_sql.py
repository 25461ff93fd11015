"""Every job with a reference SQL statement gives the same rows as DuckDB over the stored
feeds at scale 0.01 and over the small copy with odd rows, streaming jobs included (they run
to completion first)."""

import pytest

from rillet.plans import (cars, colours, devices, feeds, messages, people, players, posts,
                          purchases)
from tests.compare import assert_same

CASES = [
    (cars.car_names, cars.CAR_NAMES_SQL),
    (cars.usa_cars_sql, cars.USA_CAR_NAMES_SQL),
    (cars.not_usa, cars.CARS_NOT_USA_SQL),
    (cars.horsepower_over, cars.CARS_OVER_140_HP_SQL),
    (cars.average_horsepower, cars.HORSEPOWER_STATS_SQL),
    (cars.count_by_origin, cars.CARS_PER_ORIGIN_SQL),
    (cars.weight_kg, cars.CAR_WEIGHT_KG_SQL),
    (cars.running_average_horsepower, cars.RUNNING_AVERAGE_HORSEPOWER_SQL),
    (cars.running_count_by_origin, cars.CARS_PER_ORIGIN_SQL),
    (cars.upsert_by_name, cars.NEWEST_HORSEPOWER_BY_NAME_SQL),
    (cars.row_writer, cars.NEWEST_HORSEPOWER_BY_NAME_SQL),
    (cars.partition_push, cars.PUSHED_CARS_SQL),
    (cars.names_publish_keyed, cars.UPPER_KEYED_NAMES_SQL),
    (cars.publish_json, cars.CAR_JSON_MESSAGES_SQL),
    (cars.append_relational, cars.ALL_CARS_SQL),
    (players.inner, players.PLAYERS_BANDS_INNER_SQL),
    (players.left, players.PLAYERS_BANDS_LEFT_SQL),
    (players.right, players.PLAYERS_BANDS_RIGHT_SQL),
    (players.full, players.PLAYERS_BANDS_FULL_SQL),
    (players.with_band, players.PLAYERS_WITH_BAND_SQL),
    (players.without_band, players.PLAYERS_WITHOUT_BAND_SQL),
    (players.stream_enrich, players.PLAYERS_BANDS_INNER_SQL),
    (players.stream_left, players.PLAYERS_BANDS_LEFT_SQL),
    (players.stream_stream, players.PLAYERS_BANDS_INNER_SQL),
    (people.lines_decode, people.PERSON_ROWS_SQL),
    (people.ages, people.PERSON_AGES_SQL),
    (people.first_middle_names, people.FIRST_AND_MIDDLE_NAMES_SQL),
    (people.high_income, people.HIGH_INCOME_PEOPLE_SQL),
    (people.batch_counts, people.LINES_PER_MINUTE_SQL),
    (people.batch_first_name_counts, people.FIRST_NAMES_PER_MINUTE_SQL),
    (people.batch_salary_totals, people.SALARY_PER_MINUTE_SQL),
    (people.batch_salary_by_last_name, people.SALARY_PER_MINUTE_AND_LAST_NAME_SQL),
    (people.json_batches, people.PEOPLE_WITH_BATCH_MINUTE_SQL),
    (feeds.usage_decode, feeds.DECODED_USAGE_SQL),
    (feeds.usage_running_average, feeds.USAGE_TOTALS_BY_TYPE_SQL),
    (feeds.stock_csv_files, feeds.STOCK_CSV_ROWS_SQL),
    (feeds.stocks_decode, feeds.DECODED_STOCKS_SQL),
    (colours.lines_decode, colours.DECODED_COLOURS_SQL),
    (colours.window_counts, colours.COLOUR_WINDOW_COUNTS_SQL),
    (colours.late_rows, colours.LATE_COLOUR_LINES_SQL),
    (colours.event_time_progress, colours.COLOUR_BATCH_PROGRESS_SQL),
    (devices.readings_decode, devices.VALID_READINGS_SQL),
    (devices.running_sums, devices.BUCKET_RUNNING_SUMS_SQL),
    (devices.closed_sums, devices.CLOSED_BUCKET_SUMS_SQL),
    (devices.late_readings, devices.LATE_READINGS_SQL),
    (devices.rollover, devices.BUCKET_ROLLOVER_SQL),
    (devices.rollover_backfill, devices.BUCKET_ROLLOVER_SQL),
    (devices.closed_sums_keyed_store, devices.CLOSED_BUCKET_SUMS_SQL),
    (devices.metric_spikes, devices.METRIC_SPIKES_SQL),
    (messages.response_decode, messages.DECODED_CLICKS_SQL),
    (messages.rolling_average, messages.ROLLING_MEAN_OF_LAST_THREE_CLICKS_SQL),
    (messages.rolling_average_backfill, messages.ROLLING_MEAN_OF_LAST_THREE_CLICKS_SQL),
    (posts.english_posts, posts.ENGLISH_POSTS_SQL),
    (posts.formatted_posts, posts.RENDERED_POSTS_SQL),
    (posts.short_lines, posts.SHORT_POST_LINES_SQL),
    (posts.post_words, posts.POST_WORDS_SQL),
    (posts.word_counts_window, posts.WORD_COUNTS_60S_SQL),
    (posts.long_word_value_window, posts.LONG_WORD_MONEY_SQL),
    (posts.word_value_by_class_window, posts.WORD_CLASS_MONEY_SQL),
    (posts.post_rows_trailing, posts.POST_ROWS_TRAILING_SQL),
    (posts.post_rows_sliding, posts.POST_ROWS_SLIDING_SQL),
    (posts.post_rows_tumbling, posts.POST_ROWS_TUMBLING_SQL),
    (posts.post_count_hour_window, posts.POST_LINES_PER_HOUR_SQL),
    (posts.post_chars_window, posts.POST_CHARS_10S_SQL),
    (posts.post_length_window_average, posts.ENGLISH_LENGTH_5S_SQL),
    (posts.hashtag_window_counts, posts.HASHTAG_COUNTS_60S_SQL),
    (posts.hashtag_top_k, posts.TOP_TEN_HASHTAGS_SQL),
    (posts.hashtag_daily_heavy_hitters, posts.DAILY_HEAVY_HASHTAGS_SQL),
    (posts.running_post_count, posts.POST_LINE_COUNT_SQL),
    (posts.running_numeric_sum, posts.NUMERIC_LINE_SUM_SQL),
    (posts.running_count_by_text, posts.COUNT_BY_TEXT_SQL),
    (purchases.best_seller_per_day, purchases.DAILY_BEST_SELLER_SQL),
    (purchases.best_seller_per_24h, purchases.SLIDING_BEST_SELLER_SQL),
    (purchases.daily_totals, purchases.DAILY_TOTALS_SQL),
    (purchases.sliding_totals, purchases.SLIDING_TOTALS_SQL),
    (purchases.clean_ledger, purchases.CLEAN_LEDGER_SQL),
    (purchases.replay_backfill, purchases.REPLAYED_PURCHASES_SQL),
]

ORDERED = [
    (purchases.daily_leaderboard, purchases.DAILY_ITEM_TOTALS_SQL),
    (purchases.sliding_leaderboard, purchases.SLIDING_ITEM_TOTALS_SQL),
]


def _id(case):
    job, _ = case
    return f"{job.__module__.rsplit('.', 1)[-1]}.{job.__name__}"


# The scale 0.01 tables, and the small copy with nulls, repeated rows and repeated keys.
FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", CASES, ids=_id)
def test_same_rows_as_sql(spark, request, folder, case):
    job, sql = case
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("case", ORDERED, ids=_id)
def test_same_rows_in_order_as_sql(spark, request, folder, case):
    job, sql = case
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql, ordered=True)
