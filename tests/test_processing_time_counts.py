"""Character counts per processing-time window: whichever windows the batches fall in, the
counts add up to the code points of every post text, and each window is 10 seconds wide and
aligned to the epoch."""

import os

import pyarrow.parquet as pq

from rillet.plans import posts


def test_char_counts_cover_every_text(spark, odd):
    texts = pq.read_table(os.path.join(odd, "posts.parquet"), columns=["text"])
    want = sum(len(t) for t in texts.column("text").to_pylist() if t is not None)
    rows = posts.processing_time_char_count(spark, odd).collect()
    assert rows
    assert sum(r["char_count"] for r in rows) == want
    for r in rows:
        assert (r["window_end"] - r["window_start"]).total_seconds() == 10
        assert r["window_start"].timestamp() % 10 == 0
