"""Project account balances from today's cash and the scheduled entries.

A recurrence is JSON such as ``{"every": 2, "unit": "week", "until": "2027-01-31"}`` or
``{"unit": "month", "days": [1, 15]}``. The unit is day, week, month or year. Days past the end of a
month are clamped to its last day. An entry with an unparseable recurrence occurs once, on its next
date. Entries due today or overdue have not been posted, so they are not in today's cash: all their
occurrences up to today count in the first month. Future-dated posted rows count in their own month.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, greatest, least, lit

from daybook.functions.dates import (
    in_date_range,
    format_month,
    month_number,
    month_number_col,
)
from daybook.ledger import Ledger
from daybook.model.accounts import open_accounts, posted
from daybook.model.transactions import entries, schedules
from daybook.operators.running import with_running_total
from daybook.params import shift_months

RECURRENCE_SCHEMA = "every int, unit string, days array<int>, until string"


def expand_due_dates(
    scheduled: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Return one row per entry and ``due_date``, from ``start_date`` (or the entry's next date) through ``end_date``."""
    start_sql = (
        f"DATE '{start_date}'" if start_date else f"least(next_date, DATE '{end_date}')"
    )
    month_span = f"int(months_between(DATE '{end_date.replace(day=1)}', trunc({start_sql}, 'month')))"
    every_n_days = f"""transform(
        sequence(0, datediff(DATE '{end_date}', {start_sql}) div day_step),
        n -> date_add({start_sql}, try_cast(pmod(datediff(next_date, {start_sql}), day_step) + n * day_step AS int)))"""
    due_months = f"""filter(
        transform(sequence(0, {month_span}), n -> add_months(trunc({start_sql}, 'month'), n)),
        month -> pmod(int(months_between(month, trunc(next_date, 'month'))), month_step) = 0)"""
    every_n_months = f"""flatten(transform(
        {due_months},
        month -> transform(month_days, day -> least(date_add(month, day - 1), last_day(month)))))"""
    valid_days = "array_distinct(filter(rule.days, day -> day BETWEEN 1 AND 31))"
    interval = "if(rule.every <= 0, NULL, bigint(coalesce(rule.every, 1)))"
    step_columns = {
        "day_step": expr(
            f"{interval} * CASE rule.unit WHEN 'day' THEN 1 WHEN 'week' THEN 7 END"
        ),
        "month_step": expr(
            f"{interval} * CASE rule.unit WHEN 'month' THEN 1 WHEN 'year' THEN 12 END"
        ),
        "month_days": expr(
            f"if(size({valid_days}) > 0, {valid_days}, array(day(next_date)))"
        ),
    }
    candidate_dates = f"""CASE
        WHEN day_step IS NOT NULL THEN {every_n_days}
        WHEN month_step IS NOT NULL THEN {every_n_months}
        ELSE array(next_date) END"""
    min_date = greatest("next_date", lit(start_date))
    max_date = least(expr("try_cast(rule.until AS date)"), lit(end_date))
    return (
        scheduled.withColumn("rule", from_json("recurrence_json", RECURRENCE_SCHEMA))
        .withColumns(step_columns)
        .withColumn("due_date", expr(f"explode({candidate_dates})"))
        .filter(col("due_date").between(min_date, max_date))
        .drop("rule", *step_columns)
    )


def project_balances(ledger: Ledger, months: int = 6) -> DataFrame:
    """Project each open account's scheduled flows and closing balance for this month and ``months`` more.

    Amounts are in the account's currency. ``overdue`` is the net amount of the flows due before
    today, and ``posted_ahead`` is the sum of future-dated posted rows. ``overdrawn`` flags
    a negative balance in a non-liability account.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    today = ledger.params.today
    horizon = shift_months(today.replace(day=1), months + 1) - timedelta(days=1)
    first_month = lit(month_number(today))
    scheduled_flows = expand_due_dates(schedules(ledger), None, horizon).select(
        "account_id",
        greatest(month_number_col("due_date"), first_month).alias("month_no"),
        "due_date",
        "amount",
    )
    month_no = greatest(month_number_col("txn_date"), first_month).alias("month_no")
    entry_totals = (
        entries(ledger)
        .filter(in_date_range(None, horizon))
        .groupBy(
            "account_id",
            "entity_no",
            month_no,
            (col("txn_date") > today).alias("is_ahead"),
        )
        .agg(expr("sum(amount) AS cash"))
    )
    month_spine_sql = (
        f"explode(sequence({month_number(today)}, {month_number(horizon)})) AS month_no"
    )
    all_flows = (
        open_accounts(ledger)
        .selectExpr("account_id", month_spine_sql)
        .unionByName(posted(entry_totals, ledger), allowMissingColumns=True)
        .unionByName(scheduled_flows, allowMissingColumns=True)
    )
    monthly_totals = all_flows.groupBy("account_id", "month_no").agg(
        expr("count(amount) AS entries"),
        expr("sum(greatest(amount, 0)) AS inflow"),
        expr("sum(greatest(-amount, 0)) AS outflow"),
        expr(
            f"coalesce(sum(amount) FILTER (WHERE due_date < DATE '{today}'), 0) AS overdue"
        ),
        expr("coalesce(sum(cash) FILTER (WHERE is_ahead), 0) AS posted_ahead"),
        expr("sum(coalesce(cash, amount, 0)) AS change"),
    )
    return (
        with_running_total(monthly_totals, ["account_id"], "change", "balance")
        .join(open_accounts(ledger), "account_id")
        .withColumns(
            {
                "month": format_month(),
                "overdrawn": expr("balance < 0 AND NOT is_liability"),
            }
        )
        .selectExpr(
            "account_id",
            "month",
            "book_id",
            "account",
            "currency",
            "entries",
            "inflow",
            "outflow",
            "overdue",
            "posted_ahead",
            "balance",
            "overdrawn",
        )
    )
