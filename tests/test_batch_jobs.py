"""Test batch job output on disk after a first run, a rerun and a failure. Invalid inputs are synthetic."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    customer,
    make_customers_df,
    make_df,
    read_part_files,
    sale,
    make_sales_df,
    write_files,
)
from tests.comparison import assert_same_rows, to_decimal_rows
from tests.stops import InjectedFailure, stop_at_write
from tillbook import schemas
from tillbook.plans import all_jobs, clean_reports, raw_reports, serving, transfer
from tillbook.plans.publishing import IncompleteRun
from tillbook.quality import reconciliation, validation
from tillbook.reports.revenue import product_report
from tillbook.sources.dataset import read_collections, read_table
from tillbook.sources.delimited import write_csv

SALES_CSV = "id,product,quantity,price,date,customer_id\ns1,Desk,2,10.5,,c1\ns2,Lamp,1,99,,c2\ns3,Lamp,0,99,,c1\n"
CUSTOMERS_CSV = "id,name,email,city,age\nc1,,,Lille,30\nc2,,,Metz,120\n"


def read_published_text(folder) -> str:
    return "".join(read_part_files(folder))


def test_clean_reports_write_headerless_csv_by_descending_revenue(spark, workspace):
    write_files(
        workspace.data, {"sales.csv": SALES_CSV, "customers.csv": CUSTOMERS_CSV}
    )
    for _ in range(2):
        assert clean_reports.run(spark, workspace.data, workspace.clean_output) == {
            "sales": 2,
            "customers": 1,
        }
        assert {
            name: read_published_text(f"{workspace.clean_output}/{name}")
            for name in clean_reports.REPORT_SCHEMAS
        } == {
            "product-analysis": "Lamp,1,1,99.0,99.0\nDesk,1,2,10.5,21.0\n",
            "city-revenue": "Lille,1,21.0\n",
            "top-customers": "c2,1,99.0\nc1,1,21.0\n",
        }
    source, report_df = serving.resolve_city_report(
        workspace, make_sales_df(spark), make_customers_df(spark)
    )
    assert (source, to_decimal_rows(report_df)) == ("files", [("Lille", 1, 21)])


def test_raw_reports_are_sorted_across_part_files(
    spark, workspace, awkward_dir, large_run
):
    sales, customers = read_collections(spark, awkward_dir)
    counts = raw_reports.run(sales, customers, workspace.store, workspace.raw_output)
    assert counts == {"sales": sales.count(), "customers": customers.count()}
    texts = read_part_files(f"{workspace.raw_output}/customer-analysis")
    files = [list(csv.DictReader(text.splitlines())) for text in texts]
    totals = [float(row["customer_total"] or "-inf") for rows in files for row in rows]
    assert len(files) > 1 and totals == sorted(totals, reverse=True)
    assert_same_rows(workspace.store.product_analysis.read(), product_report(sales))


def test_incomplete_run_is_unreadable_until_resumed(spark, workspace):
    customers = make_customers_df(spark, customer(1))
    output_dir = workspace.raw_output
    raw_reports.run(
        make_sales_df(spark, sale(1, product="Old")),
        customers,
        workspace.store,
        output_dir,
    )

    def run_on_new_sales():
        raw_reports.run(
            make_sales_df(spark, sale(2, quantity=3)),
            customers,
            workspace.store,
            output_dir,
            run_id="second",
        )

    with stop_at_write(3), pytest.raises(InjectedFailure):
        run_on_new_sales()
    with pytest.raises(IncompleteRun):
        raw_reports.read(spark, output_dir)
    committed_dirs = [
        marker.parent
        for marker in Path(output_dir).glob("*/_RUN")
        if marker.read_text() == "second"
    ]
    files_before = [set(folder.iterdir()) for folder in committed_dirs]

    run_on_new_sales()
    assert (
        committed_dirs
        and [set(folder.iterdir()) for folder in committed_dirs] == files_before
    )
    assert [
        to_decimal_rows(report_df)
        for report_df in raw_reports.read(spark, output_dir).values()
    ] == [
        [("Desk", 1, 3, 10, 30)],
        [("Lille", 1, 30, 1)],
        [("c1", 1, 30)],
    ]


def test_export_overwrites_previous_output_and_is_validated(spark, workspace):
    for oids in ([1, 2, 3], [4]):
        transfer.export_collections(
            spark, {"sales": make_sales_df(spark, *map(sale, oids))}, workspace.data
        )
    exported = [
        entry["oid"]
        for text in read_part_files(f"{workspace.data}/sales.json")
        for entry in json.loads(text)
    ]
    assert exported == [4]

    write_files(workspace.data, {"sales.json/part-99": ""})
    for name in ("sales.json", "customers.json"):
        with pytest.raises(transfer.ExportFailed):
            transfer.check_export(spark, f"{workspace.data}/{name}")


def test_staged_and_quarantined_counts_sum_to_input_count(
    spark, workspace, awkward_dir
):
    sales = read_table(spark, awkward_dir, "sale_docs")
    for _ in range(2):
        transfer.stage_csv(spark, {"sales": sales}, workspace.data)
    quarantined_df = spark.read.parquet(f"{workspace.data}/set-aside/sales")
    assert quarantined_df.schema == sales.schema
    assert (
        0
        < quarantined_df.count()
        == sales.count() - transfer.read_staged(spark, workspace.data, "sales").count()
    )


def test_rejected_sales_are_written_to_separate_partition(spark, store):
    validated_df = validation.validate_sales(
        make_sales_df(spark, sale(1), sale(2, price=0.0, quantity=0))
    )
    validation.quarantine(
        validated_df, validated_df.reject_reason.isNull(), store, "screened"
    )
    [partition_dir] = Path(store.root).glob("screened/*/verdict=rejected")
    assert spark.read.parquet(str(partition_dir)).select(
        "oid", "reject_reason"
    ).collect() == [(2, "price")]


def test_failed_stage_skips_only_downstream_stages_and_rerun_succeeds(
    spark, workspace, monkeypatch
):
    json_df = make_df(
        spark, [(1, "sales", '[{"quantity": 2, "price": 4}]')], schemas.JSON_FILE
    )
    csv_dfs = [
        make_df(spark, zip(text.splitlines()), "line string")
        for text in (SALES_CSV, CUSTOMERS_CSV)
    ]

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        all_jobs.StagesFailed
    ) as exc_info:
        patch.setattr(all_jobs, "land_csv_lines", fail)
        all_jobs.run(workspace, json_df, *csv_dfs)
    assert list(exc_info.value.outcomes.values()) == [
        "succeeded",
        "failed",
        "skipped",
        "succeeded",
        "skipped",
    ]

    metrics = {
        output: tuple(rest)
        for output, *rest in to_decimal_rows(all_jobs.run(workspace, json_df, *csv_dfs))
    }
    assert metrics["clean/product-analysis"] == (2, 2, 120)
    assert (
        metrics["raw/product-analysis"]
        == metrics["store/product_analysis"]
        == (1, 1, 8)
    )


def test_serves_first_non_empty_tier_even_if_stale(spark, workspace):
    def make_report(product):
        return product_report(
            make_sales_df(spark, sale(1, product=product, price=0.125))
        )

    def get_served_report():
        live_sales = make_sales_df(spark, sale(1, product="Live", price=0.125))
        source, report_df = serving.resolve_product_report(workspace, live_sales)
        return source, *(
            (row.product, row.total_revenue.nearest) for row in report_df.collect()
        )

    assert get_served_report() == ("live", ("Live", 0.12))
    write_csv(make_report(' File, "1"\n'), f"{workspace.raw_output}/product-analysis")
    workspace.store.product_analysis.clear()
    assert get_served_report() == ("files", (' File, "1"\n', 0.12))
    workspace.store.product_analysis.replace(
        make_report("Stored").selectExpr("7 AS _id", "*")
    )
    assert get_served_report() == ("stored", ("Stored", 0.12))


def test_corrupt_tier_raises_instead_of_falling_back(spark, workspace):
    sales = make_sales_df(spark, sale(1))
    workspace.store.product_analysis.replace(product_report(sales))
    for path in Path(workspace.store.product_analysis.path).glob("*/part-*"):
        path.write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        serving.resolve_product_report(workspace, sales)


def test_dashboard_prefers_stored_report_and_drift_check_flags_staleness(
    spark, workspace
):
    workspace.store.product_analysis.replace(
        product_report(make_sales_df(spark, sale(1)))
    )
    sales = make_sales_df(spark, sale(1), sale(2), sale(3, product="Lamp", price=50.0))
    serving.refresh_dashboard(workspace, sales, make_customers_df(spark, customer(1)))

    assert (
        json.loads(read_published_text(f"{workspace.dashboard}/product-analysis"))[
            "total_sales"
        ]
        == 1
    )
    assert json.loads(read_published_text(f"{workspace.dashboard}/sales-summary"))[
        "top_product"
    ] == {"name": "Lamp"}
    assert_same_rows(
        reconciliation.compute_report_drift(
            workspace.store.product_analysis.read(), sales
        ),
        [
            ("Desk", 1, 2, 10.0, 20.0, 1, 2, "stale"),
            ("Lamp", 0, 1, 0.0, 50.0, None, 1, "missing"),
        ],
    )


def test_availability_requires_non_empty_data(spark, workspace):
    now = datetime(2025, 1, 2)
    write_files(
        workspace.root,
        {
            "raw-output/city-analysis/part-0": " \n",
            "clean-output/city-revenue/_SUCCESS": "",
        },
    )
    workspace.store.sales.replace(make_sales_df(spark, sale(1)))
    workspace.store.city_analysis.clear()
    assert workspace.availability(now).collect() == [
        (False, False, False, False, False, now.isoformat())
    ]

    write_files(
        workspace.root,
        {"data/sales.csv": SALES_CSV, "clean-output/city-revenue/part-0": "city"},
    )
    workspace.store.customers.replace(make_customers_df(spark, customer(1)))
    workspace.store.product_analysis.replace(
        product_report(workspace.store.sales.read())
    )
    assert workspace.availability(now).collect() == [
        (True, True, True, True, False, now.isoformat())
    ]
