"""Column helpers for strings, numbers and monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)


def is_nonempty(col_name: str) -> Column:
    """Check that a string column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def is_finite(col_name: str) -> Column:
    """Check that a numeric column is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(col_name) < math.inf


def round_to_cents(col_name: str) -> Column:
    """Round a finite amount half up to cents, as a decimal so that sums are exact.

    Amounts of 1e36 or more raise regardless of ANSI mode, so a sum never silently omits them.
    """
    overflow_error = raise_error(
        concat(lit(f"{col_name} is too large to sum: "), col(col_name))
    )
    return coalesce(
        col(col_name).try_cast("decimal(38,2)"),
        when(isnotnull(col_name), overflow_error),
    )


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum ``col_name`` over a group's rows that match ``condition``; return 0 if none match."""
    return F.sum(when(condition, col(col_name)).otherwise(0))
