"""Queries that apply the source readers to the file tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.frames import union_with_label
from tillbook.sources import outside, result_files
from tillbook.sources.dataset import read_table
from tillbook.sources.delimited import parse_lines
from tillbook.sources.inference import infer_fields


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the sales CSV files into typed columns; unparseable values become null."""
    return parse_lines(
        read_table(spark, data_dir, "sales_csv"), schemas.SALE_FIELDS
    ).drop("line")


def read_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the customer CSV files into typed columns; unparseable values become null."""
    return parse_lines(
        read_table(spark, data_dir, "customers_csv"), schemas.CUSTOMER_FIELDS
    ).drop("line")


def read_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both collections from an external source with lenient parsing, listing each document's extra fields."""
    source = outside.json_files_location(data_dir)
    collections = {
        name: outside.read_collection(spark, source, name)
        for name in schemas.COLLECTION_FIELDS
    }
    extra_fields = F.array_join(F.sort_array(F.map_keys("extra")), ",")
    return (
        union_with_label("collection", collections)
        .withColumn("extra_fields", extra_fields)
        .drop("extra")
    )


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in each collection's JSON files and report type conflicts."""
    return infer_fields(read_table(spark, data_dir, "json_files"))


def read_first_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the highest-priority non-blank result location for each previous run and report."""
    lines_df = result_files.select_first_available(
        read_table(spark, data_dir, "result_lines")
    )
    return lines_df.select(
        "run_id", "report", "candidate", "folder", "file_name", "line_no", "line"
    )


def parse_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product report lines of all previous runs into typed rows."""
    return _parse_results(spark, data_dir, result_files.PRODUCT_FILES).drop("folder")


def parse_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the city report lines of all previous runs into typed rows."""
    return _parse_results(spark, data_dir, result_files.CITY_FILES)


def _parse_results(
    spark: SparkSession, data_dir: str, spec: result_files.ReportFiles
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "result_lines").filter(
        F.col("folder").isin(*spec.folders)
    )
    return result_files.parse_report_lines(lines_df, spec)
