"""Jobs that process uploaded ledger databases. Rows are identified by file-local keys such as ``txn_no``."""
