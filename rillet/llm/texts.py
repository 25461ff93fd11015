"""Column expressions over whole texts that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: Everything in ASCII but letters and digits separates words; other characters belong to them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Runs of anything but blanks.
BLANK_SEPARATED = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, one Parquet file or a directory of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole(text: Column) -> Column:
    """The text as it is, with null as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; other letters stay, so no character changes its length."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order, in lower case; punctuation and blanks separate them."""
    return F.array_remove(F.split(lower_ascii(whole(text)), BETWEEN_WORDS), "")


def set_aside(documents: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns called like ``names`` renamed, and the old name of each; give these
    to ``withColumnsRenamed`` to have them back."""
    taken, old = {c.lower() for c in documents.columns} | {n.lower() for n in names}, {}
    for column in documents.columns:
        if column.lower() in {n.lower() for n in names}:
            free = column
            while free.lower() in taken:
                free += "_"
            taken.add(free.lower())
            old[free] = column
    return documents.withColumnsRenamed({column: free for free, column in old.items()}), old
