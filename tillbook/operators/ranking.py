"""Top-k, row numbering and running totals that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName, as_column, money
from tillbook.operators.frames import add_up, sum_of
from tillbook.operators.joins import join_on
from tillbook.scratch import checkpoint

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_NUMBER_BITS = 33


def ranking_order(measure: ColumnOrName, name: ColumnOrName) -> list[Column]:
    """Return the standard ranking order: measure descending, then name in code point order, with nulls last."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(name)]


def leader(measure: ColumnOrName, name: ColumnOrName) -> Column:
    """Aggregate to the name ranked first by ``ranking_order``, ignoring rows with a null measure."""
    return _min_name_by_key(-as_column(measure), as_column(name))


def top_name_by_amount(amount: ColumnOrName, name: ColumnOrName) -> Column:
    """Aggregate to the name with the largest money amount, breaking ties as ``leader`` does."""
    return _min_name_by_key(money.negate(amount), as_column(name))


def _min_name_by_key(key: Column, name: Column) -> Column:
    return F.min(
        F.when(key.isNotNull(), F.struct(key, name.isNull(), name.alias("name")))
    )["name"]


def row_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS


def top_k(df: DataFrame, k: int, order: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, k: int, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark applies the window group limit both before and after the shuffle, so skewed groups are trimmed map-side.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_position(
    df: DataFrame, order: Sequence[ColumnOrName], data_type: str = "int"
) -> DataFrame:
    """Sort by ``order`` and add a global 1-based row number as ``position``.

    A distributed sort range-partitions the rows. Each partition numbers its own rows, offset by the
    row count of the preceding partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_NUMBER_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    position = F.lit(offsets)[partition_id] + F.col("position") % 2**_ROW_NUMBER_BITS
    return sorted_df.withColumn("position", position.cast(data_type))


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>`` (including the current row) and ``overall_<column>`` within each ``by`` group.

    Rows are range-partitioned by group and order, so a skewed group spans many partitions. A window computes
    running totals within each partition, which are then offset by the group's subtotals from preceding partitions.
    ``order`` must be unique within a group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    keys = [*by, "_slice"]

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = add_up(partitioned.select(*keys, *columns), *keys)
    offsets = subtotals.select(
        *keys,
        *(
            sum_of(subtotals, name, preceding_window).alias(f"_earlier_{name}")
            for name in columns
        ),
        *(
            sum_of(subtotals, name, full_window).alias(f"overall_{name}")
            for name in columns
        ),
    )
    if not by:
        # Safe to broadcast: there is one row per shuffle partition, regardless of data size.
        offsets = F.broadcast(offsets)

    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = join_on(partitioned, offsets, keys, nulls_match=True)

    def add_offset(name: str) -> Column:
        local_total = F.col(f"running_{name}")
        offset = F.col(f"_earlier_{name}")
        if money.is_money(df.schema[name].dataType):
            return money.add_amounts(
                money.amount_or_zero(local_total), money.amount_or_zero(offset)
            )
        return money.null_to_zero(local_total) + money.null_to_zero(offset)

    return (
        joined.withColumns(
            {f"running_{name}": sum_of(joined, name, local_window) for name in columns}
        )
        .withColumns({f"running_{name}": add_offset(name) for name in columns})
        .drop("_slice", *(f"_earlier_{name}" for name in columns))
    )
