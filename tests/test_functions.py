"""Tests for the money, date and text functions and for job parameters."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from daybook import Params
from daybook.functions.dates import (
    in_date_range,
    seconds_to_date,
    month_end,
    format_month,
    month_number_col,
    parse_iso_date,
)
from daybook.functions.money import convert, convert_to_cents, percent, ratio, whole
from daybook.functions.text import contains_ignore_case
from daybook.params import shift_months
from tests.builders import to_stored_seconds

AMOUNTS = st.decimals(-(10**10), 10**10, places=4)
FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def _round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


def _evaluate(spark, rows, schema, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.tuples(AMOUNTS, st.decimals("0.00000001", 50_000, places=8)), min_size=40
    )
)
@example(
    [
        (Decimal("1.005"), Decimal(1)),
        (Decimal("-0.15"), Decimal("1.1")),
        (Decimal("2.675"), Decimal("0.2")),
    ]
)
def test_conversion_rounds_exact_product(spark, pairs):
    rows = [(amount, float(rate)) for amount, rate in pairs]
    converted = _evaluate(
        spark, rows, "amount decimal(18,4), fx_rate double", convert_to_cents("amount")
    )
    assert converted == [
        _round_half_away_from_zero(Fraction(amount) * Fraction(rate), 2)
        for amount, rate in pairs
    ]


def test_conversion_with_17_digit_rates_avoids_double_rounding(spark):
    rates = [1 / 6, 1 / 3, 2 / 3, 1 / 15_000, 10 / 3, 1000 / 3, 500 / 3]
    amounts = [
        "10.05",
        "-10.05",
        "3",
        "0.015",
        "75",
        "1.5",
        "0.0015",
        "3000000000.03",
        "7500000075",
    ]
    rows = [(Decimal(amount), rate) for amount in amounts for rate in rates]
    for places, expression in (
        (2, convert_to_cents("amount")),
        (0, whole(convert("amount"))),
    ):
        expected = [
            _round_half_away_from_zero(Fraction(amount) * Fraction(repr(rate)), places)
            for amount, rate in rows
        ]
        assert (
            _evaluate(spark, rows, "amount decimal(28,4), fx_rate double", expression)
            == expected
        )


@FEW_LARGE_EXAMPLES
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=40))
@example(
    [
        (Decimal(105), Decimal(400)),
        (Decimal("-2624999.9999"), Decimal(10**7)),
        (Decimal(1), Decimal(0)),
    ]
)
def test_percent_avoids_double_rounding(spark, pairs):
    percentages = _evaluate(
        spark,
        pairs,
        "part decimal(38,4), total decimal(38,4)",
        percent("part", "total"),
    )
    assert percentages == [
        _round_half_away_from_zero(100 * Fraction(a) / Fraction(b), 1) if b else None
        for a, b in pairs
    ]


def test_ratio_uses_true_division_without_overflow(spark):
    rows = [(Decimal(100), Decimal(3)), (Decimal(-(10**13)), Decimal("0.000003"))]
    quotients = _evaluate(
        spark,
        rows,
        "cost decimal(18,4), units decimal(18,8)",
        ratio("cost", "units", 4),
    )
    assert quotients == [Decimal("33.3333"), Decimal("-3333333333333333333.3333")]


def test_conversion_handles_extreme_rates_and_nulls(spark):
    rows = [
        (Decimal(2), 4e12),
        (Decimal(10**13), 1e-12),
        (Decimal(5), None),
        (None, 1.0),
    ]
    converted = _evaluate(
        spark, rows, "amount decimal(18,4), fx_rate double", convert_to_cents("amount")
    )
    assert converted == [8 * 10**12, 10, None, None]


def test_float_error_in_derived_rate_does_not_affect_half_cent_rounding(spark):
    rows = [(Decimal("3000000.015"), 1 / 3)]
    expression = convert_to_cents("amount", derived_rate=True)
    assert _evaluate(
        spark, rows, "amount decimal(18,4), fx_rate double", expression
    ) == [Decimal("1000000.01")]


def test_seconds_to_date_uses_utc_and_supports_pre_epoch_values(spark):
    dates = _evaluate(
        spark,
        [(0.0,), (86_399.9,), (-0.5,), (None,), (1e30,)],
        "s double",
        seconds_to_date("s"),
    )
    assert dates == [date(2001, 1, 1), date(2001, 1, 1), date(2000, 12, 31), None, None]


def test_date_range_includes_start_and_end_dates(spark):
    timestamps = [
        (to_stored_seconds("2024-01-01", 0) - 1,),
        (to_stored_seconds("2024-01-01", 0),),
        (to_stored_seconds("2024-02-01", 0) - 1,),
        (to_stored_seconds("2024-02-01", 0),),
    ]
    in_range = _evaluate(
        spark,
        timestamps,
        "entered_secs long",
        in_date_range(date(2024, 1, 1), date(2024, 1, 31)),
    )
    assert in_range == [False, True, True, False]


def test_month_number_round_trip(spark):
    dates_df = spark.createDataFrame(
        [(date(1999, 12, 31),), (date(2024, 2, 1),)], "day date"
    )
    months_df = dates_df.select(month_number_col("day").alias("month_no")).select(
        format_month(), month_end()
    )
    assert months_df.collect() == [
        ("1999-12", date(1999, 12, 31)),
        ("2024-02", date(2024, 2, 29)),
    ]


def test_parse_iso_date_returns_null_for_invalid_or_malformed_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "0000-01-01",
        None,
    ]
    assert (
        _evaluate(spark, [(text,) for text in texts], "t string", parse_iso_date("t"))
        == [date(2024, 2, 29)] + [None] * 7
    )


@pytest.mark.parametrize(
    ("search", "found"),
    [("ÉPI", "épicerie"), ("%", "50% off"), (".", "a.b"), ("\\E (", "x\\e (y")],
)
def test_contains_ignores_case_and_treats_wildcards_as_literals(spark, search, found):
    names_df = spark.createDataFrame(
        [("épicerie",), ("epic",), ("50% off",), ("a.b",), ("x\\e (y",), (None,)],
        "name string",
    )
    assert names_df.filter(contains_ignore_case("name", search)).collect() == [(found,)]


def test_default_period_is_last_twelve_months():
    params = Params(today=date(2024, 2, 29), base="eur")
    assert (params.base, params.period) == (
        "EUR",
        (date(2023, 2, 28), date(2024, 2, 29)),
    )
    assert params.full_months(2) == (date(2023, 12, 1), date(2024, 1, 31))
    assert shift_months(date(2024, 1, 31), 1) == date(2024, 2, 29)


@pytest.mark.parametrize(
    "wrong", [{"base": ""}, {"base": "US'D"}, {"start": date(2030, 1, 1)}]
)
def test_invalid_params_are_rejected(wrong):
    with pytest.raises(ValueError, match=r"currency code|period"):
        Params(**wrong)
