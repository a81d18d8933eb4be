"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expr: Column) -> Column:
    """Evaluate ``expr`` in its own plan node so that it is never inlined downstream.

    Predicate pushdown inlines a column's expression at every reference in the filter, which would
    reparse a string for each of its fields. Wrapping the expression in a generator blocks this.
    """
    return explode(array(expr))
