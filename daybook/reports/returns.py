"""All-time returns per security, with cash flows converted at transaction-date exchange rates.

Sales are not matched to lots, so a gain is treated as realized only once the security is no longer held.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, datediff, expr, lit, signum, when

from daybook.functions.money import exact_sum, zero_if_null, percent_of_positive
from daybook.ledger import Ledger
from daybook.model.holdings import NEGLIGIBLE_UNITS, holdings
from daybook.model.trades import (
    ADD_SHARES_ACTION,
    INCOME_ACTIONS,
    PURCHASE_ACTIONS,
    SALE_ACTIONS,
    trades,
    with_action,
)
from daybook.rates.convert import to_base_amount

# Search interval and convergence tolerance for the annual rate solver.
RATE_BOUNDS = (-0.99, 10.0)
RATE_TOLERANCE = 1e-8
DAYS_PER_YEAR = 365


def _get_cash_flows(ledger: Ledger) -> DataFrame:
    """Return the ``invested``, ``proceeds`` and ``income`` amounts of each security transaction."""
    action = col("action")
    amount = when(action == ADD_SHARES_ACTION, -zero_if_null("cost_basis")).otherwise(
        col("amount")
    )
    flow = col("flow")
    components = {
        "invested": when(
            action.isin(*PURCHASE_ACTIONS, ADD_SHARES_ACTION), -flow
        ).otherwise(0),
        "proceeds": when(action.isin(*SALE_ACTIONS), flow).otherwise(0),
        "income": when(action.isin(*INCOME_ACTIONS), flow).otherwise(0),
    }
    security_trades = with_action(
        trades(ledger).filter("security_id IS NOT NULL"),
        ledger,
        "security_id",
        "cost_basis",
    )
    return security_trades.withColumn(
        "flow", to_base_amount(amount, ledger)
    ).withColumns(components)


def _with_current_value(df: DataFrame, ledger: Ledger) -> DataFrame:
    current_holdings = holdings(ledger).groupBy("security_id")
    current_holdings = current_holdings.agg(
        expr("sum(units) AS units_now"), exact_sum("value_base").alias("value_now")
    )
    return df.join(current_holdings, "security_id", "left").withColumn(
        "value_now", zero_if_null("value_now")
    )


def security_return(ledger: Ledger) -> DataFrame:
    """Return the amount invested, proceeds, income, current value and simple total gain per security.

    A net short position is treated as closed.
    """
    totals = (
        _get_cash_flows(ledger)
        .groupBy("security_id", "book_id", "security", "ticker")
        .agg(
            expr("min(txn_date) AS first_trade"),
            expr("max(txn_date) AS last_trade"),
            *(
                exact_sum(name).alias(name)
                for name in ("invested", "proceeds", "income")
            ),
        )
    )
    return (
        _with_current_value(totals, ledger)
        .withColumn("gain", expr("value_now + proceeds + income - invested"))
        .withColumn("gain_pct", percent_of_positive("gain", "invested"))
        .selectExpr(
            "security_id",
            "book_id",
            "security",
            "ticker",
            f"if(units_now > {NEGLIGIBLE_UNITS}, 'open', 'closed') AS status",
            "first_trade",
            "last_trade",
            "round(invested) AS invested_base",
            "round(proceeds) AS proceeds_base",
            "round(income) AS income_base",
            "round(value_now) AS value_now_base",
            "round(gain) AS total_gain_base",
            "gain_pct",
        )
    )


def realized_gains(ledger: Ledger) -> DataFrame:
    """Return the realized gain on each security that is no longer held."""
    closed_securities = (
        security_return(ledger)
        .filter("status = 'closed'")
        .drop("status", "value_now_base")
    )
    return closed_securities.withColumnRenamed("total_gain_base", "realized_gain_base")


def annualized_return(ledger: Ledger) -> DataFrame:
    """Compute each security's money-weighted annual return (XIRR) from its cash flows and current value.

    Flows are netted per day before being collected, so the array size is bounded by the number of days
    rather than the number of trades. The rate is then found by bisection in the JVM.
    """
    daily_flows = (
        _get_cash_flows(ledger)
        .withColumn("flow", expr("proceeds + income - invested"))
        .groupBy("security_id", "book_id", "txn_date")
        .agg(
            expr("count_if(flow != 0) AS flows"),
            expr("double(coalesce(sum(flow), 0)) AS amount"),
        )
        .withColumn(
            "years", datediff(lit(ledger.params.today), "txn_date") / DAYS_PER_YEAR
        )
    )
    flows_by_security = daily_flows.groupBy("security_id").agg(
        expr("min(book_id) AS book_id"),
        expr("sum(flows) AS flows"),
        expr(
            "sort_array(collect_list(struct(years, amount)) FILTER (WHERE amount != 0)) AS dated_flows"
        ),
    )
    lower_sign, upper_sign = (
        signum(_compute_net_value_today(lit(bound))) for bound in RATE_BOUNDS
    )
    return (
        _with_current_value(flows_by_security, ledger)
        .withColumns(
            {"flows": expr("flows + int(value_now != 0)"), "sign_at_lowest": lower_sign}
        )
        .withColumn("solved", col("sign_at_lowest") * upper_sign == -1)
        .select(
            "security_id",
            "book_id",
            "flows",
            "solved",
            when(col("solved"), _root()).alias("annual_rate"),
        )
    )


def _compute_net_value_today(rate: Column) -> Column:
    """Return the current value plus all cash flows compounded to today at the annual ``rate``."""
    current_value = col("value_now").cast("double")
    return aggregate(
        "dated_flows",
        current_value,
        lambda acc, flow: acc + flow.amount * F.pow(1 + rate, flow.years),
    )


def _root() -> Column:
    """Find the rate by bisection, advancing from the lower bound by each halved step that doesn't cross the root."""
    lower_bound, upper_bound = RATE_BOUNDS
    num_iterations = math.ceil(math.log2((upper_bound - lower_bound) / RATE_TOLERANCE))
    steps = expr(
        f"transform(sequence(1, {num_iterations}), n -> {upper_bound - lower_bound}D / pow(2, n))"
    )

    def advance_lower_bound(rate: Column, step: Column) -> Column:
        return when(
            signum(_compute_net_value_today(rate + step)) == col("sign_at_lowest"),
            rate + step,
        ).otherwise(rate)

    return aggregate(steps, lit(lower_bound), advance_lower_bound)
