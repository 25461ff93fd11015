"""The user-defined line feed hands out every line once, with its position in the feed, and
a restarted query continues after the last line it committed."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rillet.plans import feeds
from rillet.sources.lines import read_line_feed
from rillet.streaming.run import start_query


def test_feed_matches_file_rows(spark, sf001):
    got = sorted(tuple(r) for r in feeds.custom_line_source(spark, sf001).collect())
    values = pq.read_table(os.path.join(sf001, "usage_lines.parquet"),
                           columns=["value"]).column("value").to_pylist()
    assert got == list(enumerate(values))


def test_restart_continues_after_committed_lines(spark):
    root = tempfile.mkdtemp(prefix="line-feed-")
    inbox, out, checkpoint = f"{root}/inbox", f"{root}/out", f"{root}/checkpoint"
    os.makedirs(inbox)
    # Made-up lines; the second file arrives between two runs of the query, with a null
    # line, an empty line and a line with an inner newline among them.
    first = ["alpha", "beta", None]
    second = ["", "gamma\ndelta", "épsilon"]
    # The file that arrives second carries the older time.
    for name, lines, changed in [("a.parquet", first, 2_000_000_000), ("b.parquet", second, 1_000_000_000)]:
        pq.write_table(pa.table({"value": pa.array(lines, pa.string())}),
                       os.path.join(inbox, name), row_group_size=2)
        os.utime(os.path.join(inbox, name), (changed, changed))
        start_query(read_line_feed(spark, inbox, f"{root}/found"), checkpoint=checkpoint, path=out)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == list(enumerate(first + second))
