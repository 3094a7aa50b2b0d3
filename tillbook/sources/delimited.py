"""Readers and writers for two comma-separated formats.

*Delimited* text is positional and unquoted: every comma is a field separator. *CSV* has a header
and uses RFC 4180 quoting, so any string round-trips.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillbook.functions import money
from tillbook.functions.numbers import parse_number
from tillbook.functions.text import empty_to_null, split_fields
from tillbook.operators.frames import with_columns_no_pushdown
from tillbook.operators.ranking import row_in_partition
from tillbook.schemas import TEXT, make_schema
from tillbook.sources.output import make_overwrite_writer

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CSV_DIALECT = {"escape": '"', "lineSep": "\n"}


def read_lines(
    spark: SparkSession, paths: str | list[str], line_end: str | None = None
) -> DataFrame:
    """Read text files into a ``line`` column. Without ``line_end``, lines are split on LF, CR or CRLF."""
    return spark.read.text(paths, lineSep=line_end).toDF("line")


def write_lines(lines: DataFrame, path: str, header: str | None = None) -> None:
    """Overwrite ``path`` with the ``line`` column as text files, optionally with a header in each file."""
    # Readers strip a byte order mark (BOM) at the start of a file, so a first line that starts with one needs a second.
    extra_bom = F.when(F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK)
    file_prefix = F.when(
        row_in_partition() == 0, f"{header}\n" if header else extra_bom
    )
    make_overwrite_writer(
        lines.select(F.concat_ws("", file_prefix, "line")), path
    ).option("maxRecordsPerFile", 0).text(path)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each delimited ``line`` and add the columns of ``schema``. Malformed lines are kept and never raise.

    Empty, missing and unparseable fields become null, extra fields are ignored and strings are not trimmed.
    A header therefore parses as a row with null numeric fields, which validation later rejects.
    """
    parsed_cols = {}
    for index, field in enumerate(schema):
        raw_value = F.get("_fields", index)
        is_string = isinstance(field.dataType, StringType)
        parsed_cols[field.name] = (
            empty_to_null(raw_value)
            if is_string
            else parse_number(raw_value, field.dataType)
        )
    return with_columns_no_pushdown(
        lines.withColumn("_fields", split_fields("line")), **parsed_cols
    ).drop("_fields")


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read a delimited file, or a directory of them, into the columns of ``schema``."""
    return parse_lines(read_lines(spark, path, line_end), schema).drop("line")


def contains_separator(schema: StructType, separators: str = ",\r\n") -> Column:
    """Return a condition that is true when any string column contains one of ``separators``."""
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return F.concat_ws("", *string_cols).rlike(f"[{separators}]")


def write_delimited(df: DataFrame, path: str, header: bool = False) -> None:
    """Overwrite ``path`` with delimited text, preserving row order, optionally with a header in each file.

    Nulls become empty fields. A value containing a comma or line feed fails the job to avoid misaligned fields.
    """
    line = F.concat_ws(
        ",", *(F.coalesce(_as_text(field), F.lit("")) for field in df.schema)
    )
    separator_error = F.raise_error(
        F.concat(F.lit("delimited text cannot hold this row: "), line)
    )
    lines = df.select(
        F.when(contains_separator(df.schema, ",\n"), separator_error)
        .otherwise(line)
        .alias("line")
    )
    write_lines(lines, path, ",".join(df.columns) if header else None)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV, preserving row order. Nulls become empty fields and empty strings become ``""``."""
    string_df = df.select(*(_as_text(field).alias(field.name) for field in df.schema))
    make_overwrite_writer(string_df, path).csv(
        path,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_DIALECT,
    )


def read_csv_fields(
    spark: SparkSession,
    paths: str | list[str],
    column_names: Sequence[str],
    header: bool,
) -> DataFrame:
    """Read the leading fields of each CSV record as strings, exactly as they were passed to ``write_csv``."""
    reader = spark.read.options(
        **_CSV_DIALECT,
        # An unquoted empty field is always null; so is "", unless nullValue is a string that never occurs.
        nullValue=uuid.uuid4().hex,
        # The default is NUL, which the parser would strip from quoted values.
        charToEscapeQuoteEscaping='"',
    )
    return reader.csv(
        paths,
        make_schema(**dict.fromkeys(column_names, TEXT)),
        header=header,
        multiLine=True,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` and cast it to ``schema``."""
    raw_df = read_csv_fields(spark, path, schema.names, header=True)
    return raw_df.select(*(_from_text(field).alias(field.name) for field in schema))


def _from_text(field: StructField) -> Column:
    raw_value = F.col(field.name)
    return (
        money.from_number(raw_value)
        if money.is_money(field.dataType)
        else raw_value.cast(field.dataType)
    )


def _as_text(field: StructField) -> Column:
    if money.is_money(field.dataType):
        return money.as_text(field.name)
    if isinstance(field.dataType, DoubleType):
        return money.finite_or_null(field.name).cast("string")
    return F.col(field.name).cast("string")
