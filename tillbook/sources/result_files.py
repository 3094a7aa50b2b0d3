"""Lenient readers for report files written by previous runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillbook import schemas
from tillbook.filesystem import Folder
from tillbook.functions.money import is_money
from tillbook.functions.numbers import parse_number
from tillbook.functions.text import is_blank, split_fields, strip_white_space
from tillbook.operators.frames import create_empty_df, with_columns_no_pushdown
from tillbook.operators.joins import salted_join
from tillbook.sources.delimited import read_csv_fields, read_lines

RAW_OUTPUT = "raw-output"
CLEAN_OUTPUT = "clean-output"


@dataclass(frozen=True)
class ReportFiles:
    """Location and record layout of a report's files. Each line holds a name followed by numeric fields."""

    report: str
    folders: tuple[str, ...]
    schema: StructType
    min_fields: int


PRODUCT_FILES = ReportFiles(
    "product", ("product-analysis",), schemas.PRODUCT_REPORT, min_fields=4
)
CITY_FILES = ReportFiles(
    "city", ("city-analysis", "city-revenue"), schemas.CITY_REPORT, min_fields=2
)

# Candidate result locations as (output root, file name glob), in priority order.
SOURCE_CANDIDATES = (
    (RAW_OUTPUT, "*.csv"),
    (RAW_OUTPUT, "part-*"),
    (CLEAN_OUTPUT, "part-r-*"),
    (CLEAN_OUTPUT, "part-m-*"),
)
# MapReduce jobs name their files part-r or part-m. This matches the output of this package's validation job.
_SPARK_TEXT_FILES = (CLEAN_OUTPUT, "part-*.txt")


def select_first_available(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines of the highest-priority candidate that has any, per archived run and report.

    Adds ``report`` and the 1-based ``candidate`` number. Candidates are never combined, and one is selected
    even if it contains only a header or malformed lines.
    """
    report = F.coalesce(
        *(
            F.when(F.col("folder").isin(*spec.folders), spec.report)
            for spec in (PRODUCT_FILES, CITY_FILES)
        )
    )
    candidate = F.coalesce(
        *(
            F.when(
                (F.col("root_dir") == root)
                & F.col("file_name").like(pattern.replace("*", "%")),
                priority,
            )
            for priority, (root, pattern) in enumerate(SOURCE_CANDIDATES, start=1)
        )
    )
    candidates_df = (
        lines_df.withColumns({"report": report, "candidate": candidate})
        .filter(F.col("report").isNotNull() & F.col("candidate").isNotNull())
        .filter(~is_blank("line"))
    )
    selected_df = candidates_df.groupBy("run_id", "report").agg(
        F.min("candidate").alias("candidate")
    )
    return salted_join(
        candidates_df,
        selected_df,
        ["run_id", "report", "candidate"],
        spread_by=["file_name", "line_no"],
    )


def parse_report_lines(
    lines_df: DataFrame, spec: ReportFiles, money_type: DataType = schemas.DOUBLE
) -> DataFrame:
    """Replace each delimited ``line`` with the report's columns, dropping headers and malformed lines.

    Whitespace around fields is trimmed and extra fields are ignored. Empty or missing numbers default to 0;
    lines with an unparseable number are dropped. Monetary amounts are parsed as ``money_type``.
    """
    split_df = with_columns_no_pushdown(lines_df, _fields=split_fields("line")).filter(
        F.size("_fields") >= spec.min_fields
    )
    trimmed_cols = {
        name: strip_white_space(F.get("_fields", index))
        for index, name in enumerate(spec.schema.names)
    }
    return _cast_rows(
        split_df.withColumns(trimmed_cols).drop("line", "_fields"),
        spec.schema,
        money_type,
    )


def read_report_files(
    spark: SparkSession, output_root: str, spec: ReportFiles
) -> DataFrame:
    """Read the report from the first non-blank candidate under ``output_root``, or return an empty DataFrame.

    Directories with in-progress or incomplete writes are skipped.
    """
    for root, pattern in (*SOURCE_CANDIDATES, _SPARK_TEXT_FILES):
        folders = [
            Folder(spark, f"{output_root}/{root}/{name}") for name in spec.folders
        ]
        paths = [
            f"{f.path}/{pattern}"
            for f in folders
            if f.count(pattern) and not f.exists("_temporary")
        ]
        if not paths:
            continue
        lines_df = read_lines(spark, paths, line_end="\n")
        if lines_df.filter(~is_blank("line")).isEmpty():
            continue
        if root == CLEAN_OUTPUT:
            return parse_report_lines(lines_df, spec, schemas.MONEY)
        raw_df = read_csv_fields(spark, paths, spec.schema.names, header=False)
        # The CSV reader pads short records with nulls; a record with no count is not a valid report row.
        return _cast_rows(
            raw_df.filter(F.col(spec.schema.names[1]).isNotNull()),
            spec.schema,
            schemas.MONEY,
        )
    return create_empty_df(spark, spec.schema)


def _is_header(schema: StructType) -> Column:
    """Detect headers by comparing only the first two fields to their column names, so 'Mexico City' does not match."""
    first_matches, second_matches = (
        F.lower(name).eqNullSafe(name) for name in schema.names[:2]
    )
    return first_matches & second_matches


def _cast_rows(
    raw_df: DataFrame, schema: StructType, money_type: DataType
) -> DataFrame:
    numeric_cols = {}
    for field in schema[1:]:
        data_type = money_type if is_money(field.dataType) else field.dataType
        raw_value = F.col(f"_{field.name}")
        numeric_cols[field.name] = parse_number(
            F.when(raw_value != "", raw_value).otherwise("0"), data_type
        )
    temp_names = {name: f"_{name}" for name in numeric_cols}
    parsed_df = with_columns_no_pushdown(
        raw_df.filter(~_is_header(schema)).withColumnsRenamed(temp_names),
        **numeric_cols,
    )
    return parsed_df.drop(*temp_names.values()).dropna(subset=list(numeric_cols))
