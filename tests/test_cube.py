"""Tests for task memory usage and skew handling in the revenue cube."""

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    customer,
    make_customers_df,
    sale,
    make_sales_df,
    write_data_folder,
)
from tests.comparison import Result, assert_matches_sql
from tests.planning import collect_task_metrics, spark_settings
from tillbook.analytics import breakdowns, queries
from tillbook.catalog import equivalent_sql


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_task_memory_does_not_grow_with_input_partition_size(spark, broadcast_limit):
    customers = make_customers_df(spark, customer(1))
    oid = F.col("oid")
    overrides = {
        "customer_id": F.concat(F.lit("c"), F.floor(oid / 4)),
        "product": (oid % 50).cast("string"),
    }

    def measure_task_memory(row_count: int) -> int:
        oids = spark.range(0, row_count, numPartitions=1).toDF("oid")
        sales = oids.crossJoin(
            F.broadcast(make_sales_df(spark, sale(1)).drop("oid"))
        ).withColumns(overrides)
        return collect_task_metrics(
            spark, lambda: breakdowns.revenue_cube(sales, customers).collect()
        ).task_memory

    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with spark_settings(spark, settings):
        assert measure_task_memory(500_000) < 1.5 * measure_task_memory(125_000)


def test_buyers_are_counted_once_per_cell_with_skewed_keys(spark, tmp_path, large_run):
    buyers = ["c1"] * 200 + ["unknown"] * 100 + [f"c{2 + n % 30}" for n in range(150)]
    sales = [
        sale(n, customer_id=c, product=f"p{n % 7}", date=f"2024-0{1 + n % 4}-15")
        for n, c in enumerate(buyers)
    ]
    customers = [customer(n, city=("Lille", "Metz", None)[n % 3]) for n in range(1, 25)]
    data_dir = write_data_folder(
        tmp_path, sale_docs=sales, customer_docs=[*customers, customer(99, id="c1")]
    )
    assert_matches_sql(
        Result.of(queries.revenue_cube(spark, data_dir)),
        equivalent_sql(queries.revenue_cube),
        data_dir,
    )
