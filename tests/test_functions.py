"""Tests for column expressions, using Python's exact arithmetic and parsers as the reference."""

import json
import math
import unicodedata
from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import to_decimal_rows
from tests.planning import spark_settings
from tillbook import schemas
from tillbook.functions import dates, money, text
from tillbook.functions.numbers import parse_number


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in to_decimal_rows(df.select(expression(F.col("value"))))]


def total(spark, lines, partitions=1):
    return sum_line_amounts(
        make_df(spark, lines, "quantity int, price double").repartition(partitions)
    )


def sum_line_amounts(df):
    return to_decimal_rows(
        df.agg(money.sum_of_lines().alias("total")).transform(money.with_amounts)
    )[0][0]


@given(
    st.lists(
        st.tuples(st.integers(-999, 999), st.decimals(-999_999, 999_999, places=4)),
        min_size=40,
    )
)
def test_sum_of_lines_is_exact_regardless_of_partitioning(spark, lines):
    float_lines = [(quantity, float(price)) for quantity, price in lines]
    expected = sum(quantity * price for quantity, price in lines)
    assert (
        total(spark, float_lines) == total(spark, float_lines, partitions=5) == expected
    )


@pytest.mark.parametrize(
    "lines, expected",
    [
        ([], None),
        ([(None, 1.0), (1, None), (1, math.nan), (0, math.inf)], None),
        ([(3, 0.1), (1, math.nan)], "0.3"),
        ([(0, 1e300)], "0"),
        ([(3, 0.123456789012), (-1, 1e-9)], "0.370370366036"),
        ([(2, 1e20), (1, 0.01)], "200000000000000000000.01"),
        ([(2_000_001, 1000.015), (7, 123456789012.345)], "866197554086.43"),
        ([(3, 0.1 + 0.2), (1, 1e-13)], "0.90000000000010012"),
        ([(1, 1e30), (1, 5.25), (-1, 1e30)], "5.25"),
        ([(2, 1e-300)], "2e-300"),
    ],
)
def test_sum_of_lines_handles_edge_case_prices(spark, lines, expected):
    assert total(spark, lines) == (expected and Decimal(expected))


def test_sum_of_lines_is_exact_beyond_int64_micro_units(spark):
    lines = spark.range(100_000).select(
        F.lit(999).alias("quantity"), F.lit(999_999.9999).alias("price")
    )
    assert sum_line_amounts(lines) == 100_000 * 999 * Decimal("999999.9999")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_falls_back_to_double_on_decimal_overflow(spark, ansi):
    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert total(spark, [(1, 1e300)]) == Decimal("1e300")
        assert total(spark, [(4, 2e17)] * 1000) == Decimal("8e20")
        assert total(spark, [(2, 1.7e308)]) == math.inf


def test_sum_of_lines_is_exact_for_fractional_quantities(spark):
    lines = make_df(
        spark,
        [(2.5, 0.1), (0.001, 0.000001), (2.0, 0.3)],
        "quantity double, price double",
    )
    assert sum_line_amounts(lines) == Decimal("0.850000001")


def test_line_total_returns_nearest_double(spark):
    prices = [0.1, 1299.99, 1e300, None, math.nan, -math.inf]
    totals = evaluate(
        spark, lambda price: money.line_total(F.lit(3), price), prices, "double"
    )
    assert totals == [0.3, 3899.97, 3e300, None, None, None]


def evaluate_on_amounts(spark, expression, amounts):
    df = make_df(spark, zip(amounts), "text string").select(
        money.from_number(F.col("text")).alias("amount")
    )
    return [row[0] for row in to_decimal_rows(df.select(expression("amount")))]


def test_times_preserves_decimal_precision(spark):
    amounts = ["1e-18", "-1234567.333333333333333333", "2e17", "1e-30", None]
    products = evaluate_on_amounts(
        spark, lambda amount: money.times(amount, F.lit(2**36)), amounts
    )
    with localcontext(prec=50):
        assert products[:2] == [Decimal(amount) * 2**36 for amount in amounts[:2]]
    assert [product and float(product) for product in products[2:]] == [
        2e17 * 2**36,
        1e-30 * 2**36,
        None,
    ]


def test_mean_remainder_breaks_rounding_ties(spark):
    def rounded_mean(amount):
        return F.transform(F.array(money.mean(amount, F.lit(1000))), money.round_money)[
            0
        ]

    amounts = [
        "125",
        "125.000000000000000001",
        "134.999999999999999999",
        "135",
        "-125.000000000000000001",
    ]
    assert evaluate_on_amounts(spark, rounded_mean, amounts) == [
        *map(Decimal, ["0.12", "0.13", "0.13", "0.14", "-0.13"])
    ]


def test_format_money_rounds_half_to_even(spark):
    formatted = evaluate_on_amounts(
        spark,
        money.format_money,
        ["0.125", "0.135", "2.675", "-0.004", "-7", "1234567.5", "1e30"],
    )
    assert formatted == [
        "0.12€",
        "0.14€",
        "2.68€",
        "0.00€",
        "-7.00€",
        "1234567.50€",
        f"1{'0' * 30}.00€",
    ]


INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "+",
    "e5",
    "1e",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "1_0",
]
INVALID_NUMBERS += ["\t2", "2\n", "1 2"]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            schemas.DOUBLE,
            {" 2 ": 2.0, "+.5": 0.5, "5.": 5.0, "1.2E+02": 120.0, "1e-999999999": 0.0},
        ),
        (
            schemas.INT,
            {
                "3.7": 3,
                "-3.7": -3,
                "2147483647.9": 2**31 - 1,
                "-2147483648.9": -(2**31),
                "2147483648": None,
            },
        ),
        (
            schemas.INT,
            {
                "0." + "9" * 40: 0,
                "0" * 50 + "7": 7,
                "1e-999999999": 0,
                "1e30": None,
                " 12e-1 ": 1,
            },
        ),
        (
            schemas.LONG,
            {
                "9007199254740993": 2**53 + 1,
                f"{2**63 - 1}.9": 2**63 - 1,
                str(2**63): None,
            },
        ),
        (
            schemas.MONEY,
            {
                "1234567890123456.789": Decimal("1234567890123456.789"),
                "Infinity": math.inf,
            },
        ),
        (
            schemas.MONEY,
            {
                "1e30": Decimal("1e30"),
                "0E-12": 0,
                "1e-999999999": 0,
                "Infinity": math.inf,
            },
        ),
    ],
)
def test_parse_number(spark, ansi, data_type, cases):
    cases = dict.fromkeys(INVALID_NUMBERS) | cases
    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                zip(
                    cases,
                    evaluate(
                        spark, lambda value: parse_number(value, data_type), cases
                    ),
                )
            )
            == cases
        )


def test_date_parsing_accepts_only_valid_dates_in_exact_format(spark):
    rejected = [
        None,
        "",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00:00",
    ]
    assert evaluate(spark, dates.parse_day, ["2024-02-29", *rejected]) == [
        date(2024, 2, 29)
    ] + [None] * len(rejected)
    months = evaluate(spark, dates.month_or_unknown, ["0001-01-01", "29/02/2024", None])
    assert months == ["0001-01", "unknown", "unknown"]


def test_status_timestamp_accepts_fixed_time(spark):
    timestamp = dates.status_timestamp(datetime(2024, 5, 6, 7, 8))
    assert spark.range(1).select(timestamp).collect() == [("2024-05-06T07:08:00",)]


def test_whitespace_matches_unicode_definition(spark):
    separators = {
        chr(code)
        for code in range(0x110000)
        if unicodedata.category(chr(code)).startswith("Z")
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")
    padded = f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"
    assert evaluate(
        spark, text.strip_white_space, [padded, "\N{ZERO WIDTH SPACE}"]
    ) == ["a b", "\N{ZERO WIDTH SPACE}"]


def test_fold_spelling_strips_combining_marks_and_preserves_other_letters(spark):
    names = [" NÎMES\t\n sud ", "Łódź", "İzmir", "서울", "ﬁn", "ΒΌΛΟΣ", ""]

    def normalize(name):
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", name)
            if unicodedata.category(char) != "Mn"
        )
        return " ".join(unaccented.lower().split())

    assert evaluate(spark, text.fold_spelling, [*names, None]) == [
        *map(normalize, names),
        None,
    ]


def test_remove_char_at_indexes_by_code_point(spark):
    shortened = evaluate(
        spark,
        lambda position: text.remove_char_at(F.lit("a😀c"), position),
        range(4),
        "int",
    )
    assert shortened == ["a😀c", "😀c", "ac", "a😀"]


json_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
nested_json_values = st.recursive(
    json_scalars,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=4,
)
