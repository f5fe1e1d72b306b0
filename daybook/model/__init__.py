"""The normalised views that all reports are built on.

Each ``with_*`` function adds columns with a single join, without adding or dropping rows. Reports
apply only the joins they need, as late as possible: after an aggregation or a top-k.
"""
