"""Column expressions shared by the operators. All of them run inside the JVM."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (column(col).isNotNull() for col in cols))
