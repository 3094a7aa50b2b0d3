"""Readers for a data directory, which stores each input table as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.filesystem import Folder
from tillbook.operators.frames import create_empty_df

TABLE_SCHEMAS = {
    "sale_docs": schemas.SALE_DOCUMENT,
    "customer_docs": schemas.CUSTOMER_DOCUMENT,
    "sale_inbox": schemas.SALE_DOCUMENT,
    "customer_inbox": schemas.CUSTOMER_DOCUMENT,
    "sales_csv": schemas.CSV_LINE,
    "customers_csv": schemas.CSV_LINE,
    "json_files": schemas.JSON_FILE,
    "default_files": schemas.DEFAULT_FILE,
    "result_lines": schemas.RESULT_LINE,
    "erasure_requests": schemas.ERASURE_REQUEST,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist. Intended for audits."""
    if Folder(spark, data_dir).exists(f"{name}.parquet"):
        return read_table(spark, data_dir, name)
    return create_empty_df(spark, TABLE_SCHEMAS[name])


def read_collections(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the sale documents and the customer documents."""
    return read_table(spark, data_dir, "sale_docs"), read_table(
        spark, data_dir, "customer_docs"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of about ``batch_bytes``."""
    # A glob can match a single file, whereas a plain path would have to be a directory.
    path = f"{data_dir}/{name}.{{parquet}}"
    # By default Spark skips files over a week older than the newest, which could drop moved or restored files.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=f"{2**62}ms"
    )
    return reader.schema(TABLE_SCHEMAS[name]).parquet(path)
