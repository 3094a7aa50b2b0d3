"""Exact order statistics. Spark's built-in ``percentile`` and ``median`` hold all of a group's values in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import with_running_totals


def get_values_at_ranks(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    get_ranks: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return each group's values at the given ascending ranks, ignoring nulls.

    ``get_ranks`` takes the group's value count and returns a mapping of output column name to rank.
    Ranks are 1-based, and fractional ranks are rounded up.
    """
    histogram = df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    cumulative = with_running_totals(histogram, ["count"], order=[value_col], by=by)
    return cumulative.groupBy(*by).agg(
        *(
            F.min(F.when(F.col("running_count") >= rank, F.col(value_col))).alias(name)
            for name, rank in get_ranks(F.col("overall_count")).items()
        )
    )
