"""I/O for collections and reports in external Spark data sources, such as files or a database connector.

External documents are schemaless: store ids are optional, and fields may be missing, extra or of
mixed types. Each document is first converted to a string map, from which the known fields are
parsed leniently, so a malformed document cannot fail the read.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tillbook import schemas
from tillbook.functions.json_values import (
    last_entries,
    parse_objects,
    plain_text,
    untag,
)
from tillbook.functions.numbers import parse_number
from tillbook.operators.frames import with_columns_no_pushdown
from tillbook.operators.sizing import repartition_if_small
from tillbook.sources.delimited import read_csv, write_csv
from tillbook.sources.output import make_overwrite_writer

_COLLECTION_PLACEHOLDER = "{collection}"


@dataclass(frozen=True)
class Location:
    """Data source configuration for reading collections or writing reports.

    Attributes:
        format: The Spark data source format.
        options: Data source options. ``{collection}`` in a value is replaced with the collection or report
            name. A source without the placeholder holds both collections, distinguished by a ``collection`` column.
        arrays_in: The JSON string column, for sources where each row holds a JSON array of documents.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    arrays_in: str | None = None

    @property
    def separates_names(self) -> bool:
        return any(_COLLECTION_PLACEHOLDER in value for value in self.options.values())

    def options_for(self, name: str) -> dict[str, str]:
        return {
            key: value.replace(_COLLECTION_PLACEHOLDER, name)
            for key, value in self.options.items()
        }


def json_files_location(data_dir: str) -> Location:
    """Return a ``Location`` for reading collections from the table of JSON array files in ``data_dir``."""
    return Location(
        "parquet", {"path": f"{data_dir}/json_files.parquet"}, arrays_in="body"
    )


def read_collection(
    spark: SparkSession, source: Location, collection: str
) -> DataFrame:
    """Read the 'sales' or 'customers' collection, with numeric fields as doubles and all others as strings.

    Numeric strings such as "2" are parsed too. Missing or unparseable values become null. Non-null fields
    outside the schema, except ``_id``, are returned as strings in the ``extra`` map.
    """
    schema = schemas.COLLECTION_FIELDS[collection]

    def parse_field(schema_field: StructField) -> Column:
        text = F.col("document")[schema_field.name]
        return (
            text
            if schema_field.dataType == schemas.TEXT
            else parse_number(text, schemas.DOUBLE)
        ).alias(schema_field.name)

    extra = F.map_filter(
        "document",
        lambda key, value: value.isNotNull() & ~key.isin("_id", *schema.names),
    )
    return _read_documents(spark, source, collection).select(
        *map(parse_field, schema), extra.alias("extra")
    )


def conform_to_store_schema(documents_df: DataFrame, schema: StructType) -> DataFrame:
    """Conform the output of ``read_collection`` to the store's ``schema``, where quantities and ages are integers.

    A missing ``oid`` defaults to a negative id that increases in read order, and a missing ``created_at``
    defaults to the epoch, so that any document arriving later through an inbox counts as the newer version.
    """
    extra = F.col("extra")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    store_cols = {
        "oid": F.coalesce(
            parse_number(extra["oid"], schemas.LONG),
            F.monotonically_increasing_id() + -(2**63),
        ),
        "created_at": F.coalesce(extra["created_at"].try_cast("timestamp_ntz"), epoch),
    }
    for column in schema:
        if column.dataType == schemas.INT:
            store_cols[column.name] = F.when(
                F.col(column.name) % 1 == 0, F.col(column.name).try_cast(schemas.INT)
            )
    return documents_df.withColumns(store_cols).select(*schema.names)


def write_report(df: DataFrame, target: Location, name: str) -> None:
    """Overwrite the named report. CSV output is quoted so that any string round-trips."""
    if not target.separates_names:
        raise ValueError(
            f"the target's options need {_COLLECTION_PLACEHOLDER}, or each report would replace the one before"
        )
    options = target.options_for(name)
    if target.format == "csv":
        return write_csv(df, options["path"])
    writer = (
        make_overwrite_writer(df, options["path"])
        if "path" in options
        else df.write.mode("overwrite")
    )
    writer.format(target.format).options(**options).save()


def read_report(
    spark: SparkSession, target: Location, name: str, schema: StructType
) -> DataFrame:
    """Read a report written by ``write_report``."""
    options = target.options_for(name)
    if target.format == "csv":
        return read_csv(spark, options["path"], schema)
    # File sources may not carry a schema, while database connectors may reject a user-specified one.
    reader = spark.read.schema(schema) if "path" in options else spark.read
    return reader.format(target.format).options(**options).load().to(schema)


def _read_documents(
    spark: SparkSession, source: Location, collection: str
) -> DataFrame:
    # Schema inference would widen an id of 7 to 7.0 if another document's id is 7.5.
    default_options = {"primitivesAsString": "true"} if source.format == "json" else {}
    df = (
        spark.read.format(source.format)
        .options(**default_options | source.options_for(collection))
        .load()
    )
    if not source.separates_names and "collection" in df.columns:
        df = df.filter(F.col("collection") == collection).drop("collection")

    if source.arrays_in:
        arrays_df = repartition_if_small(df.select(source.arrays_in))
        objects_df = arrays_df.select(
            F.explode(parse_objects(F.col(source.arrays_in))).alias("object")
        )
        entries = F.transform(
            last_entries(F.col("object")),
            lambda entry: F.struct(untag(entry["key"]), plain_text(entry["value"])),
        )
        return with_columns_no_pushdown(
            objects_df, document=F.map_from_entries(entries)
        )

    # Reference columns by position, since their names may contain dots or differ only in case.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    entries = []
    for column, alias in zip(df.schema, positional_df.columns):
        is_nested = isinstance(column.dataType, (ArrayType, MapType, StructType))
        entries += [
            F.lit(column.name),
            F.to_json(alias) if is_nested else F.col(alias).cast("string"),
        ]
    return positional_df.select(
        F.create_map(*entries).cast("map<string, string>").alias("document")
    )
