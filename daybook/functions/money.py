"""Decimal arithmetic for monetary amounts.

Values stay decimal until presentation, so totals don't depend on task completion order. Rounding
is half away from zero. Values with more than 20 integer digits are assumed to be data entry
errors and become null instead of failing the job for all books.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    signum,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from daybook.functions import ColumnOrName, column

# Spark reduces the scale when a result's precision would exceed 38. These types leave
# enough headroom to multiply, add and rescale while retaining 12 decimal places.
EXACT_TYPE = "decimal(32,12)"
CENTS_TYPE = "decimal(22,2)"
FACTOR_TYPE = "decimal(32,16)"
RATE_TYPE = "decimal(27,18)"

# (amount, rate) type pairs whose exact product fits in 38 digits. The first pair that fits both
# operands also preserves all 17 significant digits that a rate of that magnitude can have.
EXACT_OPERAND_TYPES = (
    ("decimal(13,4)", "decimal(24,22)"),
    ("decimal(17,4)", "decimal(20,20)"),
    ("decimal(15,4)", "decimal(22,16)"),
)

# Inverse and cross rates have floating-point error in their last digits. Rounding the product
# to this scale first prevents that error from changing how a half cent is rounded.
DERIVED_RATE_PLACES = 8


def whole(amount: ColumnOrName) -> Column:
    """Round to whole units."""
    return F.round(amount)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimal places."""
    return F.round(amount, 2)


def convert(
    amount: ColumnOrName, rate: ColumnOrName = "fx_rate", derived_rate: bool = False
) -> Column:
    """Multiply an amount by an exchange rate. Return null if either is null.

    The exact product is truncated to 12 decimal places to avoid double rounding: rounding here could
    create a tie that a later rounding step would resolve in the wrong direction.
    """
    return _apply_exchange_rate(column(amount), column(rate), derived_rate, EXACT_TYPE)


def convert_to_cents(
    amount: ColumnOrName, rate: ColumnOrName = "fx_rate", derived_rate: bool = False
) -> Column:
    """Convert an amount as in ``convert`` and round the result to cents."""
    return _apply_exchange_rate(column(amount), column(rate), derived_rate, CENTS_TYPE)


def convert_value(value: ColumnOrName, rate: ColumnOrName = "fx_rate") -> Column:
    """Apply an exchange rate to a value of any magnitude or with a higher scale than money, such as units * price."""
    value, rate = column(value), column(rate)
    return coalesce(
        (value.try_cast(FACTOR_TYPE) * rate.try_cast(RATE_TYPE)).try_cast(EXACT_TYPE),
        (value * rate).try_cast(EXACT_TYPE),
    )


def _apply_exchange_rate(
    amount: Column, rate: Column, derived_rate: bool, result_type: str
) -> Column:
    """Multiply by the rate's shortest decimal representation.

    Rows already in the target currency skip the high-precision arithmetic.
    """
    products = (
        F.abs(amount).try_cast(amount_type) * rate.try_cast(rate_type)
        for amount_type, rate_type in EXACT_OPERAND_TYPES
    )
    truncated = coalesce(
        *(floor(product, 12).try_cast(EXACT_TYPE) for product in products)
    )
    product = coalesce(
        truncated * signum(amount).cast("decimal(1,0)"), convert_value(amount, rate)
    )
    if derived_rate:
        product = F.round(product, DERIVED_RATE_PLACES)
    return when(rate == 1, amount.try_cast(result_type)).otherwise(
        product.try_cast(result_type)
    )


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum converted amounts and cast to ``EXACT_TYPE`` so that sums can be added without losing scale."""
    return F.sum(amount).try_cast(EXACT_TYPE)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(amount, lit(0))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` rounded to ``scale`` places, or null for a zero denominator.

    Decimal division rounds implicitly, which can cause a double-rounding error. Subtracting the
    remainder first truncates the quotient at one extra decimal place, so it is rounded only once.
    """
    scaled = column(numerator).try_cast(EXACT_TYPE) * (factor * 10 ** (scale + 1))
    quotient = F.round(try_divide(scaled - try_mod(scaled, denominator), denominator))
    return F.round(quotient * expr(f"1E-{scale + 1}BD"), scale)


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return ratio(part, total, scale, factor=100)


def percent_of_positive(
    part: ColumnOrName, total: ColumnOrName, scale: int = 1
) -> Column:
    """Compute ``percent`` for metrics that are only defined for a positive total. Return null otherwise."""
    return when(column(total) > 0, percent(part, total, scale))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double for use in charts and notebooks."""
    fields = df.schema.fields
    exprs = (
        f"double(_{i})" if isinstance(field.dataType, DecimalType) else f"_{i}"
        for i, field in enumerate(fields)
    )
    return (
        df.toDF(*(f"_{i}" for i in range(len(fields))))
        .selectExpr(*exprs)
        .toDF(*df.columns)
    )
