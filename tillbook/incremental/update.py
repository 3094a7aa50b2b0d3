"""Propagate sale corrections and customer city changes to three reports between full runs.

The five target tables commit independently, so all changes are first computed and staged under a
batch id. Each table records that id when it commits its changes, and a restart applies any pending
changes before reading the inboxes again.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions import money
from tillbook.incremental import latest
from tillbook.operators.frames import (
    add_up,
    create_empty_df,
    union_by_name,
    union_with_label,
)
from tillbook.operators.narrowing import filter_by_keys
from tillbook.scratch import checkpoint
from tillbook.session import run_concurrently
from tillbook.sources.store import Partitioned, PartitionPatch, Store


class CurrentReports:
    """Maintains the latest sale and customer document per id and the derived product, city and customer reports.

    Each report has ``name``, ``sale_count`` and ``revenue``. Sales are attributed to the buyer's current city.
    """

    def __init__(self, store: Store):
        self.spark = store.spark
        self.sales = store.incremental_table("current_sale_documents")
        self.customers = store.incremental_table("current_customer_documents")
        self.reports = {
            name: store.table(f"current_{name}_report")
            for name in ("product", "city", "customer")
        }
        self.changes = store.table(
            "current_changes", schemas.make_schema(target=schemas.TEXT)
        )

    @property
    def is_built(self) -> bool:
        """Whether a ``build`` has been completed."""
        return self.changes.batch_id is not None

    def read(self) -> DataFrame:
        """Return the union of all three reports, labelled by a ``report`` column."""
        return union_with_label(
            "report", {name: table.read() for name, table in self.reports.items()}
        )

    def build(self, sales: DataFrame, customers: DataFrame) -> None:
        """Rebuild all tables from the full collections."""
        self.changes.clear()
        collections = ((self.sales, sales), (self.customers, customers))
        run_concurrently(
            self.spark,
            [
                partial(latest.build, *collection, batch_id=0)
                for collection in collections
            ],
        )
        self.recompute(batch_id=0)

    def recompute(self, batch_id: int) -> None:
        """Recompute the reports from the stored documents, which must be current as of ``batch_id``."""
        sales = self.sales.read().withColumn("sign", F.lit(1))
        buyer_totals = checkpoint(_aggregate_totals(sales, "customer_id"))
        report_dfs = (
            _aggregate_totals(sales, "product"),
            add_up(_key_by_city(buyer_totals, self.customers.read())),
            buyer_totals,
        )
        writes = zip(
            self.reports.values(),
            (Partitioned.by_hash(df, "name") for df in report_dfs),
        )
        run_concurrently(
            self.spark,
            [partial(table.replace, rows, batch_id) for table, rows in writes],
        )
        self.changes.replace(create_empty_df(self.spark, self.changes.schema), batch_id)

    def update(self, sale_inbox: DataFrame, customer_inbox: DataFrame) -> None:
        """Merge both inboxes, retracting superseded versions from the reports."""
        self.finish()
        inboxes = ((self.sales, sale_inbox), (self.customers, customer_inbox))
        sale_changes, customer_changes = run_concurrently(
            self.spark, [partial(latest.contest, *inbox) for inbox in inboxes]
        )
        if not (sale_changes.isEmpty() and customer_changes.isEmpty()):
            changes_by_target = {
                "sales": sale_changes,
                "customers": customer_changes,
                **self._report_changes(sale_changes, customer_changes),
            }
            self.changes.replace(
                union_with_label("target", changes_by_target), self.changes.batch_id + 1
            )
            self.finish()

    def finish(self) -> None:
        """Apply the staged changes to each table that has not yet committed the current batch."""
        batch_id = self.changes.batch_id
        changes = self.changes.read()
        if batch_id is None:
            raise RuntimeError(
                "the current reports are not built; build them before updating them"
            )

        def get_changes(target: str) -> DataFrame:
            return changes.filter(F.col("target") == target)

        def apply_report_deltas(name: str) -> None:
            stored, partitions = self.reports[name].touched_by(get_changes(name))
            updated = add_up(
                stored.unionByName(get_changes(name).select(*stored.columns))
            ).filter(F.col("sale_count") > 0)
            self.reports[name].replace(PartitionPatch(updated, partitions), batch_id)

        writes = {
            table: partial(apply_report_deltas, name)
            for name, table in self.reports.items()
        }
        for name, table in (("sales", self.sales), ("customers", self.customers)):
            writes[table] = partial(latest.apply, table, get_changes(name), batch_id)
        run_concurrently(
            self.spark,
            [write for table, write in writes.items() if table.batch_id != batch_id],
        )

    def _report_changes(
        self, sale_changes: DataFrame, customer_changes: DataFrame
    ) -> dict[str, DataFrame]:
        """Compute each report's deltas, subtracting affected buyers from their old city and adding them to the new."""
        is_replaced = F.col("action") == latest.REPLACED
        sign = F.when(is_replaced, -1).otherwise(1)
        signed_sales = sale_changes.filter(
            F.col("action") != latest.OUTDATED
        ).withColumn("sign", sign)
        buyer_deltas = checkpoint(_aggregate_totals(signed_sales, "customer_id"))
        affected_ids = buyer_deltas.select("name").union(customer_changes.select("id"))
        old_totals = checkpoint(
            filter_by_keys(self.reports["customer"].read(), affected_ids, "name")
        )
        old_cities = checkpoint(
            filter_by_keys(
                self.customers.read().select("oid", "id", "city"),
                affected_ids.toDF("id"),
                "id",
            )
        )
        unchanged_cities = old_cities.join(
            customer_changes.filter(is_replaced), "oid", "left_anti"
        )
        new_cities = union_by_name(
            [unchanged_cities, latest.get_newly_current(customer_changes)]
        )

        retractions = old_totals.withColumns(
            {"sale_count": -F.col("sale_count"), "revenue": money.negate("revenue")}
        )
        city_deltas = add_up(
            union_by_name(
                [
                    _key_by_city(retractions, old_cities),
                    _key_by_city(union_by_name([old_totals, buyer_deltas]), new_cities),
                ]
            )
        )
        return {
            "product": _aggregate_totals(signed_sales, "product"),
            "city": city_deltas,
            "customer": buyer_deltas,
        }


def _aggregate_totals(signed_sales: DataFrame, key: str) -> DataFrame:
    line_total = money.sum_of_lines(F.col("quantity").cast("long") * F.col("sign"))
    totals = (
        signed_sales.groupBy(key)
        .agg(F.sum("sign"), line_total.alias("lines"))
        .toDF("name", "sale_count", "revenue")
    )
    return money.with_amounts(totals).withColumn(
        "revenue", money.amount_or_zero("revenue")
    )


def _key_by_city(buyer_totals: DataFrame, customers: DataFrame) -> DataFrame:
    customer_cities = customers.select(F.col("id").alias("name"), "city")
    return buyer_totals.join(customer_cities, "name").select(
        F.col("city").alias("name"), "sale_count", "revenue"
    )
