import math

import numpy as np
from pyspark.sql import functions as F

from lodgemart.functions.numbers import (
    floor_div,
    ceil_div,
    parse_integer,
    parse_price,
    round_cents,
)
from tests.support.compare import evaluate


def test_parse_price_accepts_valid_input(spark):
    inputs = [
        "350",
        " 350.10  ",
        "-0.5",
        "+.5",
        "7.",
        "1e3",
        "2.5E-1",
        "007",
        "0.1" + "0" * 400,
    ]
    assert evaluate(spark, parse_price("value"), inputs) == [
        float(text) for text in inputs
    ]


def test_parse_price_returns_null_for_invalid_input(spark):
    # Synthetic values that some parsers would accept as numbers.
    inputs = [
        "",
        " ",
        ".",
        "N/A",
        "1.234,56",
        "NaN",
        "-Infinity",
        "inf",
        "1e999",
        "1e",
        "12f",
    ]
    inputs += ["12D", "0x10", "0x1p3", "\t5", "5\n", "1 000", "1_0", "--1", "٣", None]
    assert set(evaluate(spark, parse_price("value"), inputs)) == {None}


def test_parse_integer_rejects_int64_overflow_and_whitespace(spark):
    expected = {"+5": 5, "007": 7, str(-(2**63)): -(2**63), str(2**63): None}
    expected |= {" 5": None, "5.0": None, "5\n": None, "": None}
    assert evaluate(spark, parse_integer("value"), expected) == list(expected.values())


def test_round_cents_rounds_scaled_value_half_to_even(spark):
    expected = {
        0.125: 0.12,
        1.005: 1.0,
        2.675: 2.68,
        -0.125: -0.12,
        1e300: 1e300,
        None: None,
    }
    assert evaluate(spark, round_cents("value"), expected, "double") == list(
        expected.values()
    )
    assert math.isnan(evaluate(spark, round_cents("value"), [math.nan], "double")[0])


def test_round_cents_matches_numpy(spark):
    amounts = np.arange(-5000, 5000) / 1000
    actual = evaluate(spark, round_cents("value"), amounts.tolist(), "double")
    assert actual == amounts.round(2).tolist()


def test_integer_division_is_exact_beyond_double_precision(spark):
    numbers = [0, 1, 7, 8, 2**62 + 1]
    signed_numbers = numbers + [-number for number in numbers] + [-(2**63)]
    ceil_results = evaluate(spark, ceil_div(F.col("value"), 7), numbers, "long")
    floor_results = evaluate(
        spark, floor_div(F.col("value"), 7), signed_numbers, "long"
    )
    assert ceil_results == [-(-number // 7) for number in numbers]
    assert floor_results == [number // 7 for number in signed_numbers]
