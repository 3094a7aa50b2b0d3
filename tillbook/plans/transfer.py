"""Export the collections to the data directory, as JSON arrays or as input for the validated report job."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.filesystem import Folder
from tillbook.session import run_concurrently
from tillbook.sources.delimited import (
    contains_separator,
    parse_lines,
    read_lines,
    write_delimited,
    write_lines,
)
from tillbook.sources.json_arrays import write_json_arrays
from tillbook.sources.output import make_overwrite_writer


class ExportFailed(RuntimeError):
    """Raised when an export produces no files or a zero-byte file."""


def export_collections(
    spark: SparkSession, collections: Mapping[str, DataFrame], data_dir: str
) -> None:
    """Overwrite ``<data_dir>/<collection>.json`` with JSON array files for each collection and verify the output."""

    def export_collection(name: str, documents: DataFrame) -> None:
        write_json_arrays(documents, f"{data_dir}/{name}.json")
        check_export(spark, f"{data_dir}/{name}.json")

    run_concurrently(
        spark,
        [
            partial(export_collection, name, documents)
            for name, documents in collections.items()
        ],
    )


def check_export(spark: SparkSession, path: str) -> None:
    """Raise ``ExportFailed`` if the export at ``path`` is missing or contains an empty part file."""
    file_count = Folder(spark, path).count("part-*")
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
    if (
        not file_count
        or reader.load(path).filter(F.col("length") > 0).count() < file_count
    ):
        raise ExportFailed(
            f"the export at {path} is missing or has a file of zero bytes"
        )


def stage_csv(
    spark: SparkSession, collections: Mapping[str, DataFrame], data_dir: str
) -> None:
    """Overwrite ``<data_dir>/<collection>.csv`` with delimited files that have a header and no quoting.

    Documents with a comma or line break in a field would be parsed incorrectly, so they are
    quarantined unchanged, as Parquet, in ``<data_dir>/set-aside/<collection>``.
    """
    write_tasks = []
    for name, documents in collections.items():
        schema = schemas.COLLECTION_FIELDS[name]
        has_separator = contains_separator(schema)
        staged_df = documents.filter(~has_separator).select(*schema.names)
        quarantine_path = f"{data_dir}/set-aside/{name}"
        write_tasks.append(
            partial(write_delimited, staged_df, f"{data_dir}/{name}.csv", header=True)
        )
        write_tasks.append(
            partial(
                make_overwrite_writer(
                    documents.filter(has_separator), quarantine_path
                ).parquet,
                quarantine_path,
            )
        )
    run_concurrently(spark, write_tasks)


def read_staged(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    """Read the output of ``stage_csv``. Filtering headers by value is safe: numeric fields never equal their names."""
    schema = schemas.COLLECTION_FIELDS[collection]
    lines = read_lines(spark, f"{data_dir}/{collection}.csv").filter(
        F.col("line") != ",".join(schema.names)
    )
    return parse_lines(lines, schema).drop("line")


def land_csv_lines(
    spark: SparkSession, lines: Mapping[str, DataFrame], data_dir: str
) -> None:
    """Overwrite ``<data_dir>/<collection>.csv`` with each collection's lines, unchanged."""
    run_concurrently(
        spark,
        [
            partial(write_lines, df, f"{data_dir}/{name}.csv")
            for name, df in lines.items()
        ],
    )
