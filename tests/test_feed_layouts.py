"""A feed stored as a directory of part files reads the same as a feed stored as one file,
as a table and as a stream."""

import pytest

from rillet.plans import cars, purchases
from tests.compare import assert_same


@pytest.mark.parametrize("directory", ["cars.parquet", "cars"])
def test_directory_feed_reads_like_a_file_feed(spark, sf001, tmp_path, directory):
    feeds = tmp_path / "feeds"
    spark.read.parquet(f"{sf001}/cars.parquet").repartition(3) \
        .write.parquet(str(feeds / directory))
    assert_same(cars.count_by_origin(spark, str(feeds)), sf001, cars.CARS_PER_ORIGIN_SQL)
    assert_same(cars.running_count_by_origin(spark, str(feeds)), sf001,
                cars.CARS_PER_ORIGIN_SQL)


def test_directory_feed_streams_every_part(spark, sf001, tmp_path):
    feeds = tmp_path / "feeds"
    spark.read.parquet(f"{sf001}/purchases.parquet").repartition(4) \
        .write.parquet(str(feeds / "purchases"))
    assert_same(purchases.daily_leaderboard(spark, str(feeds)), sf001,
                purchases.DAILY_ITEM_TOTALS_SQL, ordered=True)
