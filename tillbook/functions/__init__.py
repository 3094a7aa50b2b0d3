"""Column expressions composed from Spark's built-in functions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def built_once(expression: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder when all arguments are column names. Each node costs several JVM calls."""
    cached_builder = cache(expression)

    @wraps(expression)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = all(isinstance(arg, str) for arg in (*args, *kwargs.values()))
        return (cached_builder if is_cacheable else expression)(*args, **kwargs)

    return wrapper
