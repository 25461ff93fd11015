"""Car tables built from literal rows keep the declared types, and the socket reader
declares a one-column text stream without connecting before the query starts."""

from rillet.plans import cars
from rillet.schemas import CARS
from rillet.sources.lines import read_socket_lines


def test_literal_rows_take_the_car_schema(spark):
    # Made-up cars, one with every optional field missing.
    rows = [(1, "marlin", 21.5, 6, 198.0, 97, 2930, 15.5, "1974-01-01", "Europe"),
            (2, "heron", None, None, None, None, None, None, None, None)]
    got = cars.from_literal_rows(spark, rows)
    assert got.schema == CARS
    assert [tuple(r) for r in got.orderBy("car_id").collect()] == rows


def test_socket_stream_is_one_text_column(spark):
    lines = read_socket_lines(spark, "localhost", 9)
    assert lines.isStreaming
    assert lines.schema.simpleString() == "struct<value:string>"
