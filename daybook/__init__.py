"""Multi-currency ledger analytics on Spark, for any number of books in one job."""

from daybook.ledger import Ledger
from daybook.params import Params
from daybook.session import build_session

__all__ = ["Ledger", "Params", "build_session"]
