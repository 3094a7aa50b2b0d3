"""End-to-end CLI tests, from input files to exit codes. The customer data is synthetic."""

import json

import pytest

from tests.builders import (
    customer,
    read_part_files,
    sale,
    make_sales_df,
    write_data_folder,
    write_files,
)
from tests.comparison import to_decimal_rows
from tillbook.cli import continuous, main

INPUT_FILES = {
    "sales.json": json.dumps(
        [
            {
                "id": "s1",
                "product": "Desk",
                "quantity": 2,
                "price": 10.5,
                "customer_id": "c1",
            }
        ]
    ),
    "customers.json": json.dumps([{"id": "c1", "city": "Lille", "age": 30}]),
    "sales.csv": "id,product,quantity,price,date,customer_id\r\ns1,Lamp,1,99,2024-01-15,c1\r\n",
    "customers.csv": "id,name,email,city,age\r\nc1,,,Metz,30\r\n",
}


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def input_dir(spark, tmp_path):
    write_files(tmp_path / "input", INPUT_FILES)
    return tmp_path / "input"


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("tables"),
        sale_docs=[sale(1)],
        sale_inbox=[sale(2, id="s1")],
        customer_docs=[customer(1)],
        customer_inbox=[customer(2)],
        sales_csv=[(1, 1, "s1,Lamp,1,99,,c1")],
    )


def test_pipeline_runs_from_input_files_to_dashboard(input_dir, workspace, capsys):
    assert run_cli("run-all", "--input", input_dir, "--workspace", workspace.root) == 0
    assert run_cli("dashboard", "--workspace", workspace.root) == 0
    assert run_cli("panels", "--workspace", workspace.root) == 0
    assert run_cli("status", "--workspace", workspace.root) == 0
    assert run_cli("verify", "--store", workspace.store.root) == 0

    assert read_part_files(f"{workspace.clean_output}/city-revenue") == [
        "Metz,1,99.0\n"
    ]
    [record] = map(json.loads, read_part_files(f"{workspace.dashboard}/city-analysis"))
    assert record == {"city": "Lille", "total_transactions": 1, "city_revenue": 21}
    stdout = capsys.readouterr().out
    assert (
        "products: stored, cities: files" in stdout
        and "21.00€" in stdout
        and "false" not in stdout
    )


def test_export_import_and_csv_staging_produce_reports(input_dir, workspace, store):
    source_store = workspace.store.root
    assert (
        run_cli(
            "init-store",
            "--input",
            input_dir.parent,
            "--defaults",
            input_dir,
            "--store",
            source_store,
        )
        == 0
    )
    assert run_cli("export", "--store", source_store, "--data", workspace.data) == 0
    assert (
        run_cli(
            "import",
            "--input",
            workspace.data,
            "--store",
            store.root,
            "--unique-emails",
        )
        == 0
    )
    assert run_cli("stage-csv", "--store", store.root, "--data", workspace.data) == 0
    assert (
        run_cli(
            "clean-reports",
            "--input",
            workspace.data,
            "--output",
            workspace.clean_output,
        )
        == 0
    )
    assert (
        run_cli("raw-reports", "--store", store.root, "--output", workspace.raw_output)
        == 0
    )

    assert read_part_files(f"{workspace.clean_output}/product-analysis") == [
        "Desk,1,2,10.5,21.0\n"
    ]
    assert to_decimal_rows(store.product_analysis.read()) == [("Desk", 1, 2, 10.5, 21)]


@pytest.mark.parametrize(
    "arguments",
    [
        "verify --store {0}/missing",
        "raw-reports --store {0}/missing --output {0}/output",
        "clean-reports --input {0}/missing --output {0}/output",
        "import --input {0}/missing --store {0}/output",
    ],
)
def test_missing_input_fails_without_writing(spark, tmp_path, arguments):
    assert run_cli(*arguments.format(tmp_path).split()) == 1
    assert not (tmp_path / "output").exists()


def test_all_inbox_jobs_run_on_imported_store(input_dir, tables_dir, store):
    assert run_cli("import", "--input", input_dir, "--store", store.root) == 0
    for job in reversed(continuous.INBOX_JOBS):
        assert run_cli("apply", job, "--tables", tables_dir, "--store", store.root) == 0
    assert store.sales.read().select("oid").collect() == [(2,)]
    assert to_decimal_rows(
        store.product_analysis.read().select("total_sales", "total_revenue")
    ) == [(2, 31)]

    assert (
        run_cli(
            "apply",
            "product-report",
            "--rebuild",
            "--tables",
            tables_dir,
            "--store",
            store.root,
        )
        == 0
    )
    assert to_decimal_rows(
        store.product_analysis.read().select("total_sales", "total_revenue")
    ) == [(1, 10)]


def test_all_streams_process_available_data_and_terminate(tables_dir, store):
    source_option = f"path={tables_dir}/sale_docs.parquet"
    assert (
        run_cli("load", "sales", "--option", source_option, "--store", store.root) == 0
    )
    for job in continuous.STREAM_JOBS:
        assert (
            run_cli("stream", job, "--tables", tables_dir, "--store", store.root) == 0
        )
    assert store.sales.read().count() == 2
    assert to_decimal_rows(store.table("sales_summary").read()) == [(1, 1, 10, "Desk")]


def test_drift_lists_product_missing_from_stored_report(spark, store, capsys):
    store.sales.replace(make_sales_df(spark, sale(1)))
    assert run_cli("drift", "--store", store.root) == 0
    assert "missing" in capsys.readouterr().out


def test_collection_round_trips_through_data_source(tables_dir, store, tmp_path):
    json_args = (
        "--format",
        "json",
        "--option",
        f"path={tmp_path}/sales",
        "--store",
        store.root,
    )
    assert (
        run_cli(
            "load",
            "sales",
            "--option",
            f"path={tables_dir}/sale_docs.parquet",
            "--store",
            store.root,
        )
        == 0
    )
    assert (
        run_cli("save", "sales", *json_args),
        run_cli("save", "sales", *json_args),
    ) == (0, 1)
    assert run_cli("load", "sales", *json_args) == 0
    assert [row.asDict() for row in store.sales.read().collect()] == [sale(1)]


def test_query_is_listed_and_does_not_overwrite_output(
    spark, tables_dir, tmp_path, capsys
):
    assert run_cli("queries") == 0 and "sales_summary" in capsys.readouterr().out
    args = (
        "query",
        "sales_summary",
        "--tables",
        tables_dir,
        "--output",
        tmp_path / "result",
    )
    assert (run_cli(*args), run_cli(*args)) == (0, 1)
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        (1, 1, 10.0, "Desk")
    ]


def test_external_documents_can_be_loaded_or_queried_in_place(
    input_dir, workspace, tmp_path
):
    source = (
        "--format",
        "json",
        "--option",
        "multiLine=true",
        "--option",
        f"path={input_dir}/{{collection}}.json",
    )
    store = workspace.store
    assert (
        run_cli(
            "source-reports",
            *source,
            "--target-format",
            "csv",
            "--target-option",
            f"path={tmp_path}/out",
        )
        == 1
    )
    assert (
        run_cli(
            "source-reports",
            *source,
            "--target-option",
            f"path={tmp_path}/out/{{collection}}",
        )
        == 0
    )
    assert (
        run_cli(
            "raw-reports",
            *source,
            "--store",
            store.root,
            "--output",
            workspace.raw_output,
        )
        == 0
    )
    assert store.sales.version == 0 and to_decimal_rows(
        store.product_analysis.read()
    ) == [("Desk", 1, 2, 10.5, 21)]
    assert run_cli("load", "sales", *source, "--store", store.root) == 0
    assert store.sales.read().select("id", "quantity", "date").collect() == [
        ("s1", 2, None)
    ]
