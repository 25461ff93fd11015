"""Declared schemas of the raw feeds and of the decoded records.

Streams are always read with a declared schema: inference would scan the data on every
start and could change the types between runs.
"""

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("purchase_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("item", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("received", T.TimestampType()),
])

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("reading_time", T.StringType()),
    T.StructField("metric", T.DoubleType()),
    T.StructField("received", T.TimestampType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("msg_time", T.TimestampType()),
])

LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

STOCK_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

CARS = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("miles_per_gallon", T.DoubleType()),
    T.StructField("cylinders", T.LongType()),
    T.StructField("displacement", T.DoubleType()),
    T.StructField("horsepower", T.LongType()),
    T.StructField("weight_in_lbs", T.LongType()),
    T.StructField("acceleration", T.DoubleType()),
    T.StructField("year", T.StringType()),
    T.StructField("origin", T.StringType()),
])

# The car record as it travels in JSON messages; field names are matched exactly.
CAR_JSON = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Miles_per_Gallon", T.DoubleType()),
    T.StructField("Cylinders", T.LongType()),
    T.StructField("Horsepower", T.LongType()),
    T.StructField("Weight_in_lbs", T.LongType()),
    T.StructField("Acceleration", T.DoubleType()),
    T.StructField("Year", T.StringType()),
    T.StructField("Origin", T.StringType()),
])

BANDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("hometown", T.StringType()),
    T.StructField("year", T.LongType()),
])

GUITARS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("guitar_type", T.StringType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
])

PLAYERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("band", T.LongType()),
    T.StructField("guitars", T.ArrayType(T.LongType())),
])

PERSON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("middle_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("ssn", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])

TABLES = {
    "purchases": PURCHASES,
    "readings": READINGS,
    "posts": POSTS,
    "messages": MESSAGES,
    "usage_lines": LINES,
    "colour_lines": LINES,
    "people_lines": LINES,
    "stock_lines": STOCK_LINES,
    "cars": CARS,
    "bands": BANDS,
    "guitars": GUITARS,
    "players": PLAYERS,
}
