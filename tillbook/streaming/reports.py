"""Streaming queries that update the stored reports incrementally instead of recomputing them in full.

The queries reuse the batch reports' aggregations, so streaming and batch results match. A query that
starts from a new checkpoint reprocesses all input, and its first micro-batch overwrites the stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import money
from tillbook.operators.frames import add_up, union_by_name
from tillbook.operators.narrowing import prefilter_by_keys
from tillbook.operators.ranking import top_k
from tillbook.operators.versions import get_new_documents
from tillbook.quality.validation import dated_sales
from tillbook.reports import dashboard, revenue
from tillbook.reports.rules import CLEAN_RULES
from tillbook.scratch import checkpoint
from tillbook.sources.store import IncrementalTable, Partitioned, PartitionPatch, Table
from tillbook.streaming.schedule import StreamConfig

TOP_CUSTOMERS_LIMIT = 10
LATE_THRESHOLD_DAYS = 7


def keep_product_report(
    sales: DataFrame, table: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Overwrite the product report after each micro-batch. The state is one row of aggregates per product."""
    return schedule.start(
        revenue.product_report(sales),
        lambda report, _: table.replace(report),
        "complete",
    )


def keep_sales_summary(
    sales: DataFrame, customers: DataFrame, table: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Overwrite the sales KPIs after each micro-batch from either stream.

    Returns can reduce the top product's revenue, so the state tracks revenue for every product.
    """
    events = union_by_name(
        [
            sales.select("product", "quantity", "price"),
            customers.select(F.lit(True).alias("is_customer")),
        ]
    )
    totals = (
        events.groupBy("product")
        .agg(
            F.count_if(F.isnull("is_customer")).alias("sale_count"),
            money.sum_of_lines().alias("revenue"),
            F.count("is_customer").alias("customer_count"),
        )
        .transform(money.with_amounts)
    )
    return schedule.start(
        totals,
        lambda batch_df, _: table.replace(dashboard.compute_kpis(batch_df)),
        "complete",
    )


def keep_top_customers(
    sales: DataFrame, table: Table, schedule: StreamConfig, k: int = TOP_CUSTOMERS_LIMIT
) -> StreamingQuery:
    """Overwrite the top ``k`` customers by revenue from valid sales after each micro-batch.

    Valid amounts are positive, so totals never decrease: the new top ``k`` can only come from the previous
    top ``k`` and the customers updated in the micro-batch. No other state is read.
    """

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        sort_order = revenue.revenue_order(updates)
        candidates = updates.orderBy(*sort_order).limit(k)
        if batch_id > 0:
            max_aggs = [
                F.max(col_name).alias(col_name)
                for col_name in ("purchase_count", "customer_total")
            ]
            candidates = (
                union_by_name([candidates, table.read()])
                .groupBy("customer_id")
                .agg(*max_aggs)
            )
        table.replace(
            top_k(candidates, k, sort_order).select("position", *updates.columns)
        )

    return schedule.start(
        revenue.compute_customer_report(sales, CLEAN_RULES), process_batch, "update"
    )


def daily_revenue(
    sales: DataFrame, days_until_late: int = LATE_THRESHOLD_DAYS
) -> DataFrame:
    """Aggregate sale count and revenue by product and sale date.

    Sales recorded more than ``days_until_late`` days after the sale date are reported separately as late.
    """
    is_late = F.datediff(F.col("created_at").cast("date"), "day") > days_until_late
    quantity = F.col("quantity")
    return (
        dated_sales(sales)
        .groupBy("product", "day")
        .agg(
            F.count_if(~is_late).alias("sale_count"),
            money.sum_of_lines(F.when(is_late, 0).otherwise(quantity)).alias("revenue"),
            F.count_if(is_late).alias("late_count"),
            money.sum_of_lines(F.when(is_late, quantity).otherwise(0)).alias(
                "late_revenue"
            ),
        )
        .transform(money.with_amounts)
    )


def keep_daily_revenue(
    sales: DataFrame,
    table: Table,
    schedule: StreamConfig,
    days_until_late: int = LATE_THRESHOLD_DAYS,
) -> StreamingQuery:
    """Upsert ``daily_revenue`` as sales arrive, including for past dates. Only affected month partitions are rewritten."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            return table.replace(Partitioned.by_month(updates, "day"))
        updates = checkpoint(updates)
        existing, affected_months = table.touched_by(updates)
        table.replace(
            PartitionPatch(
                existing.join(updates, ["product", "day"], "left_anti").unionByName(
                    updates
                ),
                affected_months,
            )
        )

    return schedule.start(
        daily_revenue(sales, days_until_late), process_batch, "update"
    )


def keep_city_report(
    sales: DataFrame,
    customers: DataFrame,
    table: IncrementalTable,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Incrementally update the city report with exact distinct buyer counts; ``customers`` must not change.

    A stream-static join would send all sales for a skewed customer key to one task, so each micro-batch is
    pre-aggregated by buyer. The table's state holds the customer-to-city mapping, its ledger tracks the
    buyers already counted, and its batch ID makes replaying a micro-batch idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buyers = checkpoint(
            revenue.compute_buyer_totals(batch_df).dropna(subset=["customer_id"])
        )
        if batch_id == 0:
            customer_cities = revenue.count_customer_cities(
                customers
            ).sortWithinPartitions("customer_id")
            report = revenue.build_city_report(buyers, customer_cities)
            return table.rebuild(
                report, buyers.select("customer_id"), state=customer_cities, batch_id=0
            )
        if table.batch_id == batch_id:
            return
        if table.batch_id != batch_id - 1:
            raise RuntimeError(
                f"another job has replaced {table.path}; start this stream from a new checkpoint"
            )
        new_buyers = checkpoint(
            get_new_documents(
                buyers.select("customer_id"), table.ledger(), ["customer_id"]
            )
        )
        city_deltas = (
            buyers.join(
                new_buyers.withColumn("is_new", F.lit(True)), "customer_id", "left"
            )
            .join(
                prefilter_by_keys(table.state(), buyers, "customer_id"), "customer_id"
            )
            .groupBy("city")
            .agg(*revenue.city_measures(), F.count("is_new").alias("unique_customers"))
        )
        table.advance(
            add_up(table.read().unionByName(city_deltas)),
            absorbed=new_buyers,
            batch_id=batch_id,
        )

    return schedule.start(
        sales.select("customer_id", "quantity", "price"), process_batch
    )
