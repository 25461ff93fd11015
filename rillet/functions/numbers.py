"""Strict number parsing for text feeds: a field either is a number written in the
expected form or decodes to null, never to a guess. All are built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^-?[0-9]+\z"
DIGITS = r"^[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
WHOLE_OR_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(field: str | Column, pattern: str = SIGNED_DIGITS) -> Column:
    """A 32-bit integer if the field matches ``pattern`` and fits, else null."""
    f = _col(field)
    return F.when(f.rlike(pattern), f.try_cast("int"))


def parse_long(field: str | Column, pattern: str = SIGNED_DIGITS) -> Column:
    """A 64-bit integer if the field matches ``pattern`` and fits, else null."""
    f = _col(field)
    return F.when(f.rlike(pattern), f.try_cast("bigint"))


def parse_decimal(field: str | Column) -> Column:
    """A double if the field, without surrounding spaces, is a decimal number, else null."""
    f = F.trim(_col(field))
    return F.when(f.rlike(DECIMAL), f.try_cast("double"))


def integer_part(field: str | Column) -> Column:
    """For a whole or decimal number written as text ('-1.9'), its integer part as a 32-bit
    integer, the fraction cut toward zero; null for other text or when it does not fit."""
    f = _col(field)
    whole = F.regexp_extract(f, r"^(-?[0-9]+)", 1)
    return F.when(f.rlike(WHOLE_OR_DECIMAL), whole.try_cast("int"))
