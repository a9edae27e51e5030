"""Monetary conversions. Amounts are summed as whole cents so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint

from reachline.functions.clock import ColumnOrSql, as_column


def cents(amount: ColumnOrSql) -> Column:
    """Convert a euro amount below 1e34 to whole cents as ``decimal(36,0)``; null becomes 0."""
    rounded_cents = rint(as_column(amount) * 100)
    # Casting double to decimal goes through a string, which is slow. Try long first as a fast path.
    candidates = [rounded_cents.try_cast("long"), rounded_cents, lit(0)]
    return coalesce(*[value.cast("decimal(36,0)") for value in candidates])


def cents_to_euros(amount: ColumnOrSql) -> Column:
    """Convert an amount in cents to euros."""
    return as_column(amount).cast("double") / 100
