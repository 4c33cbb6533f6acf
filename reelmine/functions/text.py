"""Strict parsers for delimited text fields. Each parser returns null for malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, btrim, concat, lit, when

from reelmine.functions.numbers import as_column

_ASCII_WHITE_SPACE = " \t\n\r\f\v"
_INTEGER = r"\A\s*+[+-]?\d++\s*\z"
_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def trimmed(field: Column) -> Column:
    """Strip leading and trailing ASCII whitespace, including carriage returns."""
    return btrim(field, lit(_ASCII_WHITE_SPACE))


def parse_id(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint: 007 becomes 7; 7.5 and u7 become null."""
    return when(field.rlike(_INTEGER), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a finite decimal with an optional exponent. NaN, infinities and 1d become null."""
    number = field.try_cast("double")
    return when(field.rlike(_NUMBER) & (F.abs(number) < math.inf), number)


def format_itemset(items: Column | str) -> Column:
    """Format an array of IDs as a string, e.g. (9,110)."""
    ids = as_column(items).cast("array<string>")
    return concat(lit("("), array_join(ids, ","), lit(")"))
