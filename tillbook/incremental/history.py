"""Track each customer's city history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.versions import get_latest_per_key, get_new_documents
from tillbook.scratch import checkpoint
from tillbook.sources.store import IncrementalTable, Partitioned, PartitionPatch, Store


def city_history(store: Store) -> IncrementalTable:
    """Return the history table: ``id``, ``version``, ``city``, ``valid_from``, ``valid_to`` (exclusive, null if open).

    Its state holds the latest document per id and day, because a late-arriving document can split a period.
    """
    return store.incremental_table("customer_city_history")


def build_city_history(store: Store, customers: DataFrame) -> None:
    """Rebuild the history from a full collection, overwriting the existing table."""
    daily_cities = checkpoint(_latest_per_day(_city_observations(customers)))
    periods, state = (
        Partitioned.by_hash(df, "id")
        for df in (_build_validity_periods(daily_cities), daily_cities)
    )
    city_history(store).rebuild(periods, absorbed=customers.select("oid"), state=state)


def extend_city_history(store: Store, inbox: DataFrame) -> None:
    """Apply pending documents, recomputing validity periods for the affected ids only."""
    table = city_history(store)
    new_docs = checkpoint(get_new_documents(inbox, table.ledger()))
    if new_docs.isEmpty():
        return
    observations = _city_observations(new_docs)
    affected_ids = observations.select("id").distinct()
    stored_periods = table.touched_by(affected_ids)
    stored_state = table.touched_by(affected_ids, "state")
    updated_state = checkpoint(
        _latest_per_day(
            stored_state.rows.join(affected_ids, "id", "left_semi").unionByName(
                observations
            )
        )
    )

    def replace_affected_rows(
        stored: PartitionPatch, updated: DataFrame
    ) -> PartitionPatch:
        return PartitionPatch(
            stored.rows.join(affected_ids, "id", "left_anti").unionByName(updated),
            stored.partitions,
        )

    table.advance(
        replace_affected_rows(stored_periods, _build_validity_periods(updated_state)),
        new_docs.select("oid"),
        state=replace_affected_rows(stored_state, updated_state),
    )


def _city_observations(documents: DataFrame) -> DataFrame:
    day = F.col("created_at").cast("date").alias("day")
    return documents.dropna(subset=["id", "city"]).select(
        "id", day, "created_at", "oid", "city"
    )


def _latest_per_day(observations: DataFrame) -> DataFrame:
    return get_latest_per_key(observations, ["id", "day"], ["city"])


def _build_validity_periods(daily_cities: DataFrame) -> DataFrame:
    # With one row per id and day, the date range bounds the window size however many documents an id has.
    window = Window.partitionBy("id").orderBy("day")
    city_changes = daily_cities.withColumn(
        "moved", ~F.col("city").eqNullSafe(F.lag("city").over(window))
    ).filter("moved")
    return city_changes.select(
        "id",
        F.row_number().over(window).alias("version"),
        "city",
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
    )
