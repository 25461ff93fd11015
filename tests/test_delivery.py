"""What is delivered in several batches, or to a folder named by a URI, is all there."""

from rillet.streaming.delivery import FolderReceiver, FolderStore, RowWriter, push_partitions
from rillet.streaming.run import start_foreach_batch, start_foreach_writer
from rillet.streaming.sinks import RelationalTable


def _rows(spark, first, last):
    return spark.range(first, last).selectExpr("id", "concat('car ', id) AS name")


def test_appended_batches_stay_and_a_retry_adds_no_copy(spark, tmp_path):
    table = RelationalTable(spark, "appended_cars", f"{tmp_path}/table")
    for batch_id in (0, 1, 2, 3, 2):
        table.append(_rows(spark, 25 * batch_id, 25 * batch_id + 25), batch_id)
    got = sorted(r["id"] for r in table.read().collect())
    spark.sql("DROP TABLE appended_cars")
    assert got == list(range(100))


def test_rows_written_to_a_uri_folder_are_read_back(spark, tmp_path):
    inbox, store = str(tmp_path / "inbox"), f"file://{tmp_path}/store"
    _rows(spark, 0, 50).repartition(3).write.parquet(inbox)
    stream = spark.readStream.schema("id long, name string").parquet(inbox)
    writer = RowWriter(lambda part, epoch: FolderStore(store, part, epoch), ["id", "name"])
    start_foreach_writer(stream, writer, checkpoint=str(tmp_path / "written"))
    assert sorted(r["id"] for r in spark.read.json(store).collect()) == list(range(50))


def test_partitions_pushed_to_a_uri_folder_are_read_back(spark, tmp_path):
    inbox, received = str(tmp_path / "inbox"), f"file://{tmp_path}/received"
    _rows(spark, 0, 50).repartition(3).write.parquet(inbox)

    def push(batch, batch_id):
        push_partitions(batch, batch_id, lambda b, p: FolderReceiver(received, b, p), ["id", "name"])

    start_foreach_batch(spark.readStream.schema("id long, name string").parquet(inbox), push,
                        checkpoint=str(tmp_path / "pushed"))
    assert sorted(r["id"] for r in spark.read.json(received).collect()) == list(range(50))
