"""The text-file word stream reads only files that appear after it starts, unless asked to
read the folder's earlier files too."""

import time

from rillet.plans import posts


def _run(spark, tmp_path, new_files_only):
    inbox, out = tmp_path / "inbox", tmp_path / "words"
    # Made-up lines: one file present before the start, one arriving while it runs.
    spark.createDataFrame([("old words here",)], "value string").coalesce(1) \
        .write.text(str(inbox))
    time.sleep(1.5)
    query = posts.text_file_words(spark, str(inbox), str(out), str(tmp_path / "ckpt"),
                                  new_files_only=new_files_only)
    try:
        spark.createDataFrame([("new  words",)], "value string").coalesce(1) \
            .write.mode("append").text(str(inbox))
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.exception() is None
    return sorted(r["word"] for r in posts.read_batch_words(spark, str(out)).collect())


def test_only_new_files_are_read(spark, tmp_path):
    assert _run(spark, tmp_path, True) == ["", "new", "words"]


def test_earlier_files_can_be_read_too(spark, tmp_path):
    assert _run(spark, tmp_path, False) == ["", "here", "new", "old", "words", "words"]
