"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator to block predicate pushdown.

    Spark pushes down a filter on a computed column by inlining the expression at every reference,
    which repeats the computation. Filters on a generator's output are not pushed down.
    """
    return explode(array(expr))
