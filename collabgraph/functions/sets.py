"""Set operations on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, concat, size, transform


def non_empty_subsets(elements: Column | str) -> Column:
    """Return all 2^n - 1 non-empty subsets of a short array, preserving element order within each."""
    initial_subsets = array(F.slice(elements, 1, 0))

    def extend_subsets(acc: Column, element: Column) -> Column:
        return concat(
            acc, transform(acc, lambda subset: concat(subset, array(element)))
        )

    return F.filter(
        aggregate(elements, initial_subsets, extend_subsets),
        lambda subset: size(subset) > 0,
    )
