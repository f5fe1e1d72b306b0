"""Bucket transactions and split lines on their join key so they can be joined without a shuffle.

That join is the only large shuffle in every line-level report. Bucketing incurs the cost once per load
instead of once per report.
"""

from __future__ import annotations

from daybook.ledger import Ledger

BUCKETED_TABLES = ("txns", "split_lines")


def bucket_by_transaction(ledger: Ledger, database: str, buckets: int) -> Ledger:
    """Copy both tables into a catalog database, bucketed by ``txn_id``, and return a ledger that reads the copies.

    Choose ``buckets`` so that one bucket of lines is a few hundred megabytes. A later session can rebuild
    the same ledger with ``ledger.with_tables(txns=spark.table(...), split_lines=spark.table(...))``.
    """
    bucketed_dfs = {}
    for name in BUCKETED_TABLES:
        df = ledger.table(name)
        target_table = f"{database}.{name}_by_transaction"
        writer = (
            df.repartition(buckets, "txn_id")
            .write.bucketBy(buckets, "txn_id")
            .sortBy("txn_id")
        )
        writer.saveAsTable(target_table, format="parquet", mode="overwrite")
        bucketed_dfs[name] = df.sparkSession.table(target_table)
    return ledger.with_tables(**bucketed_dfs)
