"""Streaming ingestion of text lines and documents into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.incremental.appends import append_new
from tillbook.operators.frames import create_empty_df
from tillbook.operators.versions import (
    get_latest_per_key,
    merge_by_key,
    get_new_documents,
)
from tillbook.quality.validation import validate_sales, with_verdict
from tillbook.scratch import checkpoint
from tillbook.sources.delimited import parse_lines
from tillbook.sources.store import Partitioned, PartitionPatch, Table
from tillbook.streaming.schedule import StreamConfig


def ingest_sales_csv(
    lines: DataFrame, path: str, schedule: StreamConfig
) -> StreamingQuery:
    """Append valid sales to ``<path>/verdict=accepted``, and invalid lines with their raw text to ``verdict=rejected``.

    A single file sink writes both partitions, so its metadata log commits them atomically and exactly once.
    """
    return (
        schedule.writer(_validate_lines(lines))
        .partitionBy("verdict")
        .start(path, format="parquet")
    )


def read_ingested(
    spark: SparkSession, path: str, line_schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted sales and quarantined lines that ``ingest_sales_csv`` wrote for input with ``line_schema``."""
    df = spark.read.schema(
        _validate_lines(create_empty_df(spark, line_schema)).schema
    ).parquet(path)
    is_accepted = F.col("verdict") == "accepted"
    accepted_df = df.filter(is_accepted).drop("line", "reject_reason", "verdict")
    return accepted_df, df.filter(~is_accepted).select(
        *line_schema.names, "reject_reason"
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    validated_df = validate_sales(parse_lines(lines, schemas.SALE_FIELDS))
    is_valid = F.isnull("reject_reason")
    return with_verdict(
        validated_df.withColumn("line", F.when(~is_valid, F.col("line"))), is_valid
    )


def deduplicate_documents(
    deliveries: DataFrame, table: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Append each document exactly once, no matter how often or how late it is redelivered.

    Retries can be arbitrarily late, so streaming state would have to retain every oid indefinitely.
    The table already stores them, so each batch is deduplicated against it instead.
    """
    return schedule.start(deliveries, lambda batch_df, _: append_new(table, batch_df))


def upsert_latest_customers(
    arrivals: DataFrame, collection: DataFrame, table: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert the latest full document per customer id into a table initialized from ``collection``.

    Incoming documents whose oid is already in the collection are retries and are ignored. Selecting the
    latest document is order-independent and idempotent, so no additional state is needed.
    """

    def get_latest(documents_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            documents_df.dropna(subset=["id"]), ["id"], ["name", "email", "city", "age"]
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changes_df = checkpoint(get_latest(get_new_documents(batch_df, collection)))
        customers_df, partitions = table.touched_by(changes_df)
        table.replace(
            PartitionPatch(
                merge_by_key(customers_df, changes_df, ["id"], get_latest), partitions
            )
        )

    if table.version == 0:
        table.replace(Partitioned.by_hash(get_latest(collection), "id"))
    return schedule.start(arrivals, upsert_batch)
