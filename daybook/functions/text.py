"""String expressions for names, category paths and label arrays."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_join, size, sort_array, substring_index, when

from daybook.functions import ColumnOrName, column

PATH_SEPARATOR = ":"


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether ``text`` contains a literal substring, ignoring case. Wildcards are not interpreted."""
    return column(text).rlike(f"(?iu){re.escape(substring)}")


def top_category(path: ColumnOrName = "category") -> Column:
    """Extract the top-level category from a category path."""
    return substring_index(path, PATH_SEPARATOR, 1)


def join_sorted_labels(labels: Column, separator: str) -> Column:
    """Sort an array of labels and join them with ``separator``. Return null for an empty array."""
    return when(size(labels) > 0, array_join(sort_array(labels), separator))
