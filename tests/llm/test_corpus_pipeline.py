"""Every stage of the corpus pipeline on rows made up for the test, odd ones included."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def _prose(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    """Labels say that shouting is bad; the benchmark holds one passage."""
    docs = [(i, _prose(i, 80)) for i in range(60)]
    docs += [(100 + i, _prose(i + 100, 80).replace(" ", "!! ")) for i in range(60)]
    docs += [(200, _prose(3, 80)), (201, _prose(4, 80) + " more"), (202, _prose(500, 40) + " " + _prose(900, 30)),
             (203, None), (204, ""), (None, _prose(7000, 60))]
    rows = [(i, t, None if i == 5 else "en", "abc"[j % 3] if j % 7 else None, None if t is None else len(t), "kept")
            for j, (i, t) in enumerate(docs)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, _ in docs[:50] + docs[60:110]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _prose(900, 30)), (2, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_out_its_own_and_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "_"))
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.collect()}
    assert {*range(60), 200, 201, 202, None} <= kept["quality"] and not kept["quality"] & set(range(100, 160))
    assert kept["quality"] - kept["exact copies"] <= {200, 3, 203, 204}
    assert len({3, 200} & kept["exact copies"]) == 1
    assert kept["exact copies"] - kept["near copies"] == {201}
    assert kept["near copies"] - kept["benchmark"] == {202}
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in mixed.collect()} <= kept["benchmark"] and mixed.count() > 30


def test_no_documents_give_no_mix(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
