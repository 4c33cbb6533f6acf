import math
import random
from datetime import date, datetime, timezone

import numpy as np
from pyspark.sql.functions import col

from reelmine.functions.numbers import clamp, is_finite, plain_decimal, round9
from reelmine.functions.text import format_itemset, parse_id, parse_number, trimmed
from reelmine.functions.times import utc_day, utc_month, utc_year
from reelmine.functions.vectors import dot, is_finite_vector, squared_distance
from tests.support import to_arrow_table, collect_rows


def evaluate(spark, values, data_type, *expressions):
    df = spark.createDataFrame(
        to_arrow_table([(value,) for value in values], f"x {data_type}")
    )
    rows = collect_rows(df.select(*expressions))
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def test_parse_id_accepts_only_signed_64_bit_ascii_integers(spark):
    valid = {
        "007": 7,
        " +7\r": 7,
        "\v-3\f": -3,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        "",
        "7.5",
        "7.0",
        "u7",
        "1e3",
        "7L",
        "٣",
        "7 ",
        "\x017",
        "7 7",
        str(2**63),
        None,
    ]
    parsed = evaluate(spark, [*valid, *invalid], "string", parse_id(col("x")))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"3": 3.0, " -.5\r": -0.5, "4.": 4.0, "+35E-1": 3.5}
    invalid = [
        "",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "4d",
        "0x1p3",
        "n/a",
        "1e",
        None,
    ]
    parsed = evaluate(spark, [*valid, *invalid], "string", parse_number(col("x")))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_trimming_removes_only_ascii_whitespace(spark):
    assert evaluate(spark, [" a b\t\r", "\xa0a"], "string", trimmed(col("x"))) == [
        "a b",
        "\xa0a",
    ]


def test_plain_decimal_uses_shortest_positional_notation(spark):
    rng = random.Random(1)
    values = [
        5.0,
        3.125,
        0.0,
        -0.0,
        1e-5,
        -2.5e-7,
        1e7,
        2e23,
        0.1 + 0.2,
        1.7e308,
        123456789.125,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-20, 16) for _ in range(300)]
    formatted = evaluate(spark, values, "double", plain_decimal("x"))
    assert formatted == [
        np.format_float_positional(value, trim="0") for value in values
    ]


def test_clamp_preserves_null(spark):
    assert evaluate(spark, [-1, 2.5, 6, None], "double", clamp("x", 0.0, 5.0)) == [
        0,
        2.5,
        5,
        None,
    ]


def test_round9_normalises_negative_zero(spark):
    rounded = evaluate(spark, [-1e-12, 0.1234567896], "double", round9("x"))
    assert list(map(repr, rounded)) == ["0.0", "0.12345679"]


def test_is_finite_for_scalars_and_vectors(spark):
    values = [0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, values, "double", is_finite("x")) == [
        True,
        False,
        False,
        False,
        None,
    ]
    vectors = [[1.0, x] for x in values] + [None, [], [1.0], [1.0] * 3]
    results = evaluate(spark, vectors, "array<double>", is_finite_vector("x", 2))
    assert list(map(bool, results)) == [True] + [False] * 8


def test_vector_arithmetic(spark):
    expressions = dot("x", "x", 2), squared_distance("x", "array(1D, 1D)", 2)
    assert evaluate(spark, [[3.0, 4.0]], "array<double>", *expressions) == [
        (25.0, 13.0)
    ]


def test_format_itemset(spark):
    formatted = evaluate(
        spark, [[9], [-5, 9, 110]], "array<bigint>", format_itemset("x")
    )
    assert formatted == ["(9)", "(-5,9,110)"]


def test_date_parts_use_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 5, timezone.utc) for year in (2022, 1969)
    ]
    assert evaluate(
        spark, timestamps, "timestamp", utc_day("x"), utc_month("x"), utc_year("x")
    ) == [
        (date(2022, 12, 31), "2022-12", 2022),
        (date(1969, 12, 31), "1969-12", 1969),
    ]
