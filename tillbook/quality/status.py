"""Availability checks for the data required by the jobs and the dashboard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import status_timestamp
from tillbook.functions.text import is_blank
from tillbook.operators.frames import union_by_name, union_with_label


def verify_load(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``doc_count`` per collection and ``load_ok``, true if both are non-empty. Reads no columns."""
    collections = {"sales": sales, "customers": customers}
    counts = union_with_label(
        "collection", {name: df.groupBy().count() for name, df in collections.items()}
    )
    count_rows = F.collect_list(
        F.struct("collection", F.col("count").alias("doc_count"))
    )
    return counts.agg(
        count_rows.alias("rows"), F.bool_and(F.col("count") > 0).alias("load_ok")
    ).select(F.inline("rows"), "load_ok")


def check_data_availability(
    *,
    sales: DataFrame,
    customers: DataFrame,
    stored_reports: Sequence[DataFrame],
    staged_lines: DataFrame,
    clean_output_lines: DataFrame,
    raw_output_lines: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Return one timestamped row flagging which inputs, stored reports and output directories contain data.

    A text dataset needs at least one non-blank line. Each scan task stops at its first row.
    """
    text_datasets = {
        "staged": staged_lines,
        "clean": clean_output_lines,
        "raw": raw_output_lines,
    }
    datasets = {
        "sales": sales,
        "customers": customers,
        "reports": union_by_name(report.select() for report in stored_reports),
        **{
            name: lines.filter(~is_blank("line"))
            for name, lines in text_datasets.items()
        },
    }
    non_empty_datasets = union_with_label(
        "dataset", {name: df.select().limit(1) for name, df in datasets.items()}
    )
    has_data = {name: F.count_if(F.col("dataset") == name) > 0 for name in datasets}
    return non_empty_datasets.agg(
        (has_data["sales"] & has_data["customers"]).alias("raw_data_available"),
        has_data["reports"].alias("processed_data_available"),
        has_data["staged"].alias("staged_data_available"),
        has_data["clean"].alias("clean_output_available"),
        has_data["raw"].alias("raw_output_available"),
        status_timestamp(now).alias("analysis_timestamp"),
    )
