"""Helpers for creating and transforming DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions import money


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows and the DDL schema ``columns``, without starting Python workers."""
    values = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{columns}>") for row in rows)
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_by_name``, adding each DataFrame's mapping key as a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def sum_of(rows: DataFrame, col_name: str, window: WindowSpec | None = None) -> Column:
    """Sum a numeric or money column, as an aggregate or over ``window``, preserving the column name."""
    if money.is_money(rows.schema[col_name].dataType):
        return money.total(col_name, window).alias(col_name)
    return (F.sum(col_name).over(window) if window else F.sum(col_name)).alias(col_name)


def add_up(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` (the first column by default) and sum all other columns."""
    keys = keys or rows.columns[:1]
    return rows.groupBy(*keys).agg(
        *(sum_of(rows, name) for name in rows.columns if name not in keys)
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through their expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parsed
    field would be parsed again for each condition. Filters on a generator's output are not pushed down.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def money_as_doubles(df: DataFrame) -> DataFrame:
    """Convert money columns to the nearest doubles. Use only as the final step before output."""
    money_cols = [field.name for field in df.schema if money.is_money(field.dataType)]
    return df.withColumns({name: money.as_double(name) for name in money_cols})
