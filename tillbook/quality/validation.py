"""Validation rules for sales and customers. Only null counts as missing; empty strings do not."""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_day
from tillbook.functions.money import line_total
from tillbook.operators.frames import union_with_label, with_columns_no_pushdown
from tillbook.sources.store import Store

# Exclusive bounds for a valid age.
MIN_AGE = 0
MAX_AGE = 120


def sale_checks() -> dict[str, Column]:
    """Return the sale validation predicates, keyed by field name, in reporting order."""
    return {
        # Spark sorts NaN above infinity, so the upper bound rejects both.
        "price": (F.col("price") > 0) & (F.col("price") < math.inf),
        "quantity": F.col("quantity") > 0,
        "product": F.col("product").isNotNull(),
        "customer_id": F.col("customer_id").isNotNull(),
    }


def customer_checks() -> dict[str, Column]:
    """Return the customer validation predicates, keyed by field name, in reporting order."""
    return {
        "age": (F.col("age") > MIN_AGE) & (F.col("age") < MAX_AGE),
        "city": F.col("city").isNotNull(),
        "id": F.col("id").isNotNull(),
    }


def is_valid_sale() -> Column:
    """Return a predicate that is true if a sale passes every check, and false or null otherwise."""
    return reduce(operator.and_, sale_checks().values())


def is_valid_customer() -> Column:
    """Return a predicate that is true if a customer passes every check, and false or null otherwise."""
    return reduce(operator.and_, customer_checks().values())


def valid_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that pass validation."""
    return sales.filter(is_valid_sale())


def filter_valid_customers(customers: DataFrame) -> DataFrame:
    """Return the customers that pass validation."""
    return customers.filter(is_valid_customer())


def dated_sales(sales: DataFrame) -> DataFrame:
    """Return the valid sales with a parseable date, adding the parsed date as ``day``."""
    return with_columns_no_pushdown(valid_sales(sales), day=parse_day()).filter(
        F.col("day").isNotNull()
    )


def reject_reason(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check a row fails, or null if all checks pass."""
    return F.coalesce(
        *(F.when(predicate, None).otherwise(name) for name, predicate in checks.items())
    )


def validate_sales(sales: DataFrame) -> DataFrame:
    """Add ``total_amount`` to valid sales and ``reject_reason`` to invalid ones, keeping all rows."""
    return sales.withColumns(
        {
            "total_amount": F.when(is_valid_sale(), line_total()),
            "reject_reason": reject_reason(sale_checks()),
        }
    )


def validate_customers(customers: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to invalid customers, keeping all rows."""
    return customers.withColumn("reject_reason", reject_reason(customer_checks()))


def with_verdict(df: DataFrame, is_accepted: Column) -> DataFrame:
    """Add ``verdict`` ('accepted' or 'rejected'), the partition column used when writing validated rows."""
    return df.withColumn(
        "verdict", F.when(is_accepted, "accepted").otherwise("rejected")
    )


def quarantine(
    df: DataFrame, is_accepted: Column, store: Store, table_name: str
) -> DataFrame:
    """Overwrite a table partitioned by verdict in a single pass, then read both partitions back."""
    table = store.table(table_name, partition_by=["verdict"])
    table.replace(with_verdict(df, is_accepted))
    return table.read().drop("verdict")


def compute_validation_counts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count input rows, valid rows and valid rows with an id (as the validation job reports) per collection."""

    def count_rows(df: DataFrame, is_valid: Column) -> DataFrame:
        return df.agg(
            F.count("*").alias("input_count"),
            F.count_if(is_valid).alias("valid_count"),
            F.count_if(is_valid & F.col("id").isNotNull()).alias("reported_count"),
        )

    return union_with_label(
        "collection",
        {
            "sales": count_rows(sales, is_valid_sale()),
            "customers": count_rows(customers, is_valid_customer()),
        },
    )
