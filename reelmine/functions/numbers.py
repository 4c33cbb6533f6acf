"""Numeric column helpers: finiteness checks, rounding, clamping and decimal formatting."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    greatest,
    length,
    lit,
    printf,
    regexp_extract,
    repeat,
    rint,
    sequence,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

_MAX_SIGNIFICANT_DIGITS = 17


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite values. Uses a range check to allow predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def round9(value: Column | str) -> Column:
    """Round to nine decimal places so floating-point error does not affect comparisons or ties.

    Unlike `round`, this avoids allocating a decimal per row. Adding zero normalizes -0.0 to 0.0.
    """
    return rint(as_column(value) * 1e9) / 1e9 + 0.0


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to the range `[low, high]`, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def plain_decimal(value: Column | str) -> Column:
    """Format a double as the shortest decimal string that round-trips, e.g. 5.0 or 0.00025."""
    value = as_column(value)
    text = value.cast("string")
    # JVM formatting can use scientific notation and may add a redundant digit to long numbers.
    return when(~text.contains("E") & (length(text) <= 16), text).otherwise(
        transform(array(_format_shortest_scientific(value)), _scientific_to_decimal)[0]
    )


def _format_shortest_scientific(value: Column) -> Column:
    candidates = transform(
        sequence(lit(0), lit(_MAX_SIGNIFICANT_DIGITS)),
        lambda precision: printf(format_string("%%.%de", precision), value),
    )
    return F.filter(candidates, lambda text: text.cast("double") == value)[0]


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = translate(substring_index(scientific, "e", 1), "-.", "")
    exponent = substring_index(scientific, "e", -1).cast("int")
    zero, one = lit("0"), lit(1)
    padded = concat(
        repeat(zero, -exponent), digits, repeat(zero, exponent + 2 - length(digits))
    )
    n_integer_digits = greatest(exponent + 1, one)
    return concat(
        regexp_extract(scientific, "^-?", 0),
        padded.substr(one, n_integer_digits),
        lit("."),
        substr(padded, n_integer_digits + 1),
    )
