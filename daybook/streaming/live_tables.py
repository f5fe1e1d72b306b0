"""Streaming jobs that each incrementally maintain one stored table.

Ledger entries can be backdated by months, so the jobs use no watermark and never drop late data.
Every update is a sum, minimum or maximum, so results are independent of arrival order and batch
boundaries. Checkpoints and state are stored under the job's folder: a job restarted on the same
folder resumes where it stopped, and a replayed batch overwrites its own output.

Jobs that need no other table are streaming aggregations. Spark runs those without adaptive query
execution, so a join there could not handle skew from a hot account or payee. Jobs that need joins
therefore aggregate each micro-batch using the batch views, then merge the result into the affected
partitions of their table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.dates import format_month, month_number_col
from daybook.functions.text import top_category
from daybook.ledger import Ledger
from daybook.model.accounts import join_live_accounts, posted
from daybook.model.categories import category_tree, filter_by_category
from daybook.model.lines import (
    is_reportable,
    join_posted_transactions,
    with_base_amount,
)
from daybook.model.quotes import latest_quotes
from daybook.model.transactions import entries, transaction_parts, with_payee
from daybook.operators.joins import apply_bloom_filter
from daybook.operators.parts import id_block_expr
from daybook.operators.running import with_running_total
from daybook.params import Params
from daybook.rates.table import PAIR_COLUMNS
from daybook.reports.spending import IS_EXPENSE, aggregate_by_category
from daybook.snapshots.loading import open_balance_table
from daybook.sources.rate_feeds import parse_observations
from daybook.sources.storage import held_on_disk, write_table
from daybook.sources.upsert_table import UpsertTable

SPENDING_SCHEMA = "book_id bigint, month string, top_category string, lines bigint, spent_base decimal(38,2)"
ALERTS_SCHEMA = """first_txn_id bigint, last_txn_id bigint, book_id bigint, account_id bigint, txn_date date, payee string,
    amount decimal(18,4), copies bigint"""
BALANCES_SCHEMA = """account_id bigint, month_no int, month string, book_id bigint, currency string, transactions bigint,
    net_change decimal(38,4), balance decimal(38,4)"""

# Spark does not prune columns across foreachBatch, so streams select the required columns first.
_TRANSACTION_COLUMNS = ("book_id", "account_id", "entity_no", "txn_date", "amount")

# Transaction columns that posted lines inherit but the spending aggregates never read.
_SPENDING_EXCLUDED_COLUMNS = ("payee_id", "entered_secs", "status")

# Two months share a partition only if they are a multiple of four years apart.
_MONTH_PARTITIONING = ("coalesce(12 * year(txn_date) + month(txn_date), 0)", 48)


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame, its target table, and the function that applies each micro-batch."""

    updates: DataFrame
    table: UpsertTable
    apply: Callable[[DataFrame, int], None]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, for example with ``processingTime="5 minutes"``."""
        writer = self.updates.writeStream.outputMode("update").foreachBatch(self.apply)
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the stored table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def _build_upsert_live_table(
    updates: DataFrame, key: Sequence[str], folder: str, name: str
) -> LiveTable:
    """Build a live table that upserts a streaming aggregation, whose batches contain only the changed keys."""
    table = UpsertTable(updates.sparkSession, f"{folder}/{name}", updates.schema, key)
    return LiveTable(
        updates,
        table,
        lambda batch_df, batch_id: table.write(batch_id, batch_df),
        folder,
    )


def _prefilter_ledger(ledger: Ledger, rows: DataFrame, **ids: str) -> Ledger:
    """Bloom-filter each named table on its join key in ``rows`` to avoid shuffling the full table per batch."""
    return ledger.with_tables(
        **{
            name: apply_bloom_filter(ledger.table(name), rows, f"bigint({key})")
            for name, key in ids.items()
        }
    )


def _merge_aggregates(
    new_df: DataFrame, stored_df: DataFrame, key: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Evaluate ``agg_exprs`` over the union of new and stored rows, keeping only the keys in ``new_df``."""
    combined_df = new_df.withColumn("_new", lit(True)).unionByName(
        stored_df, allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*key)
        .agg(expr("bool_or(_new) AS _new"), *map(expr, agg_exprs))
        .filter("_new")
        .drop("_new")
    )


def latest_prices(quotes: DataFrame, folder: str) -> LiveTable:
    """Maintain each security's highest close on its latest quote date. Late quotes for older dates have no effect."""
    latest_df = latest_quotes(Ledger.of({"security_quotes": quotes}))
    prices_df = latest_df.selectExpr(
        "book_id", "security_id", "quote_date AS price_date", "close_price AS price"
    )
    return _build_upsert_live_table(
        prices_df, ["security_id", "book_id"], folder, "latest_prices"
    )


def provider_rates(feeds: DataFrame, params: Params, folder: str) -> LiveTable:
    """Maintain each provider's rate per currency pair and day, from the most recently fetched feed that has one."""
    key = [*PAIR_COLUMNS, "provider", "rate_date"]
    latest_rate_expr = expr(
        "max(struct(fetched_at, feed_id, precedence, rate)) AS newest"
    )
    rates_df = (
        parse_observations(feeds, params)
        .groupBy(*key)
        .agg(latest_rate_expr)
        .selectExpr(*key, "newest.rate", "newest.feed_id")
    )
    return _build_upsert_live_table(rates_df, key, folder, "provider_rates")


def monthly_spending(lines: DataFrame, ledger: Ledger, folder: str) -> LiveTable:
    """Maintain spending totals per book, month and top-level category, to the cent.

    Lines in the same batch tend to have nearby transaction ids, so the batch's id range is pushed down
    to the transaction scan for file skipping. The remaining transactions, plus the accounts, categories
    and stored totals, are prefiltered on the batch's keys before the shuffle. The lines and their
    transactions are each scanned once and persisted for reuse by the batch's Bloom filters and joins.
    """
    key = ["book_id", "month", "top_category"]
    table = UpsertTable(
        lines.sparkSession,
        f"{folder}/monthly_spending",
        SPENDING_SCHEMA,
        key,
        part_by="hash(book_id)",
    )
    agg_exprs = ("sum(lines) AS lines", "sum(spent_base) AS spent_base")

    def get_transaction_headers(batch_df: DataFrame) -> DataFrame:
        in_range = col("txn_id").between(
            *batch_df.agg(F.min("txn_id"), F.max("txn_id")).first()
        )
        headers_df = apply_bloom_filter(
            apply_bloom_filter(
                entries(ledger).filter(in_range), batch_df, id_block_expr("txn_id")
            ),
            batch_df,
            "bigint(txn_id)",
        )
        return headers_df.select(
            "txn_id", "entity_no", "account_id", "txn_date", "excluded"
        )

    def build_batch_ledger(batch_df: DataFrame, headers_df: DataFrame) -> Ledger:
        views = {
            entries: headers_df.withColumns(
                dict.fromkeys(_SPENDING_EXCLUDED_COLUMNS, lit(None))
            ),
            category_tree: apply_bloom_filter(
                category_tree(ledger), batch_df, "bigint(category_id)"
            ),
        }
        return _prefilter_ledger(ledger, headers_df, accounts="account_id").with_views(
            views
        )

    def aggregate_spending(batch_df: DataFrame, batch_ledger: Ledger) -> DataFrame:
        # Spark estimates persisted data by its compressed size, so it would broadcast too much of a large ledger.
        lines_df = (
            batch_df.hint("merge") if transaction_parts(batch_ledger) else batch_df
        )
        reportable_df = with_base_amount(
            join_posted_transactions(lines_df, batch_ledger).filter(is_reportable()),
            ledger,
        )
        expenses_df = filter_by_category(
            aggregate_by_category(reportable_df, "month_no"), batch_ledger, IS_EXPENSE
        )
        labelled_df = expenses_df.withColumns(
            {"month": format_month(), "top_category": top_category()}
        )
        return labelled_df.groupBy(*key).agg(*map(expr, agg_exprs))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held_on_disk(batch_df), held_on_disk(
            get_transaction_headers(batch_df)
        ) as headers_df:
            # Materialise the headers first, or each branch of the query below would compute them concurrently.
            headers_df.count()
            changes_df = write_table(
                aggregate_spending(batch_df, build_batch_ledger(batch_df, headers_df)),
                folder,
                "last_batch",
            )
        table.write(
            batch_id,
            _merge_aggregates(
                changes_df,
                table.read(before=batch_id, around=changes_df, matching=key),
                key,
                *agg_exprs,
            ),
        )

    active_lines_df = lines.filter("deletion_count = 0").select(
        "book_id", "txn_id", "category_id", "amount", "transfer_ref"
    )
    return LiveTable(active_lines_df, table, process_batch, folder)


def duplicate_alerts(txns: DataFrame, ledger: Ledger, folder: str) -> LiveTable:
    """Maintain one alert per group of suspected duplicate cash-flow transactions, updated as more arrive.

    A duplicate can arrive at any time, so all groups are stored in ``seen``, a state table partitioned by month.
    A batch reads only the partitions for its own months, so a backdated row adds one partition rather than every
    later one. Those partitions are prefiltered, so little beyond the groups matching the batch is shuffled.
    """
    key = ["account_id", "txn_date", "payee", "amount"]
    group_key = [*key, "book_id", "entity_no"]
    table = UpsertTable(
        txns.sparkSession,
        f"{folder}/duplicate_alerts",
        ALERTS_SCHEMA,
        key,
        *_MONTH_PARTITIONING,
    )
    state_table = UpsertTable(
        txns.sparkSession,
        f"{folder}/seen",
        f"{ALERTS_SCHEMA}, entity_no int",
        group_key,
        *_MONTH_PARTITIONING,
    )
    agg_exprs = (
        "min(first_txn_id) AS first_txn_id",
        "max(last_txn_id) AS last_txn_id",
        "sum(copies) AS copies",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_ledger = _prefilter_ledger(
            ledger, batch_df, payees="payee_id", accounts="account_id"
        )
        stored_df = state_table.read(
            before=batch_id,
            around=batch_df,
            matching=["account_id", "txn_date", "amount"],
        )
        updated_df = write_table(
            _merge_aggregates(
                with_payee(batch_df, batch_ledger), stored_df, group_key, *agg_exprs
            ),
            folder,
            "last_groups",
        )
        state_table.write(batch_id, updated_df)
        alerts_df = join_live_accounts(
            updated_df.filter("copies > 1"), batch_ledger
        ).filter("kind = 'cashflow'")
        table.write(
            batch_id,
            alerts_df.selectExpr(
                "first_txn_id", "last_txn_id", "book_id", *key, "copies"
            ),
        )

    singleton_groups_df = entries(ledger.with_tables(txns=txns)).selectExpr(
        *_TRANSACTION_COLUMNS,
        "payee_id",
        "txn_id AS first_txn_id",
        "txn_id AS last_txn_id",
        "1 AS copies",
    )
    return LiveTable(singleton_groups_df, table, process_batch, folder)


def account_balances(txns: DataFrame, ledger: Ledger, folder: str) -> LiveTable:
    """Maintain each account's net change and closing balance for every month in which it has a transaction.

    A backdated row also changes all later balances, so each batch's monthly totals are merged with
    the full stored history of the affected accounts.
    """
    key = ["account_id", "month_no"]
    table = UpsertTable(
        txns.sparkSession,
        f"{folder}/account_balances",
        BALANCES_SCHEMA,
        key,
        part_by="hash(account_id)",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = write_table(
            _aggregate_monthly_changes(batch_df, ledger), folder, "last_batch"
        )
        table.write(
            batch_id,
            _recompute_monthly_balances(
                table.read(before=batch_id, around=changes_df), changes_df
            ),
        )

    return LiveTable(
        entries(ledger.with_tables(txns=txns)).selectExpr(*_TRANSACTION_COLUMNS),
        table,
        process_batch,
        folder,
    )


def _aggregate_monthly_changes(batch_df: DataFrame, ledger: Ledger) -> DataFrame:
    totals_df = batch_df.groupBy(
        "account_id",
        "book_id",
        "entity_no",
        month_number_col("txn_date").alias("month_no"),
    ).agg(
        expr("count(*) AS transactions"), expr("coalesce(sum(amount), 0) AS net_change")
    )
    return posted(totals_df, ledger).selectExpr(
        "account_id", "month_no", "book_id", "currency", "transactions", "net_change"
    )


def _recompute_monthly_balances(
    stored_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Recompute the balances of each affected account from its earliest changed month onwards."""
    history_df = stored_df.join(
        changes_df.select("account_id"), "account_id", "left_semi"
    ).select(*changes_df.columns)
    monthly_df = (
        changes_df.withColumn("touched", lit(True))
        .union(history_df.withColumn("touched", lit(False)))
        .repartition("account_id")
        .groupBy("account_id", "month_no", "book_id", "currency")
        .agg(
            expr("sum(transactions) AS transactions"),
            expr("sum(net_change) AS net_change"),
            expr("bool_or(touched) AS touched"),
        )
    )
    return (
        with_running_total(monthly_df, ["account_id"], "net_change", "balance")
        .withColumn(
            "moved",
            expr("bool_or(touched) OVER (PARTITION BY account_id ORDER BY month_no)"),
        )
        .filter("moved")
        .withColumn("month", format_month())
        .drop("touched", "moved", "next_month_no")
    )


def store_balances(files: DataFrame, params: Params, folder: str) -> LiveTable:
    """Maintain the account balances from each store's latest accepted snapshot. Rejected files are quarantined."""
    balance_table = open_balance_table(files.sparkSession, folder, params)
    return LiveTable(files, balance_table.rows, balance_table.merge, folder)
