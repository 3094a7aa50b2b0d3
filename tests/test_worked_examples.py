"""Query tests with hand-computed expected results.

These catch cases where a query and its reference SQL share the same misreading of the requirements.
All customers and files are synthetic.
"""

import math
from datetime import date, datetime

import pytest

from tests.builders import customer, sale, write_data_folder
from tests.comparison import assert_same_rows
from tillbook import catalog

LATER = datetime(2024, 6, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: catalog.queries()[name](
        spark, write_data_folder(tmp_path, **tables)
    )


def sales(*overrides: dict) -> list[dict]:
    return [sale(oid, **fields) for oid, fields in enumerate(overrides, start=1)]


def customers(*overrides: dict) -> list[dict]:
    return [customer(oid, **fields) for oid, fields in enumerate(overrides, start=1)]


def test_clean_counts(run):
    sale_docs = sales(
        {},
        {"id": None},
        {"product": ""},
        {"price": math.inf},
        {"quantity": 0},
        {"customer_id": None},
    )
    customer_docs = customers({"age": 1}, {"age": 120}, {"city": ""}, {"id": None})
    counts = run("clean_counts", sale_docs=sale_docs, customer_docs=customer_docs)
    assert_same_rows(counts, [("sales", 6, 3, 2), ("customers", 4, 2, 2)])


def test_clean_customers(run):
    customer_docs = customers(
        {"age": 119, "city": " "},
        {"age": 0, "id": None},
        {"age": None},
        {"city": None, "id": None},
        {"id": None},
    )
    reasons = run("clean_customers", customer_docs=customer_docs).select(
        "oid", "reject_reason"
    )
    assert_same_rows(
        reasons, [(1, None), (2, "age"), (3, "age"), (4, "city"), (5, "id")]
    )


def test_read_first_available(run):
    lines = [
        (1, "raw-output", "product-analysis", "part-0.csv", 1, "\N{NO-BREAK SPACE}"),
        (1, "raw-output", "product-analysis", "part-1", 1, "junk"),
        (1, "clean-output", "product-analysis", "part-r-0", 1, "Desk,1,1,1,1"),
        (1, "clean-output", "city-revenue", "part-m-0", 2, " Lille,1"),
        (1, "clean-output", "city-analysis", "part-m-1", 1, "Metz,1"),
        (2, "raw-output", "city-analysis", "A.CSV", 1, "Pau,1"),
        (2, "raw-output", "logs", "a.csv", 1, "started"),
    ]
    assert_same_rows(
        run("read_first_available", result_lines=lines),
        [
            (1, "product", 2, "product-analysis", "part-1", 1, "junk"),
            (1, "city", 4, "city-revenue", "part-m-0", 2, " Lille,1"),
            (1, "city", 4, "city-analysis", "part-m-1", 1, "Metz,1"),
        ],
    )


def test_infer_document_schema(run):
    body = '[{"n": 1, "x": "1", "z": 1, "z": null}, {"n": 1e0, "x": [1]}, {"n": 9223372036854775808, "N": true}]'
    assert_same_rows(
        run(
            "infer_document_schema",
            json_files=[(1, "sales", body), (2, "sales", '[{"n": "a"}, 2]')],
        ),
        [
            ("sales", "n", 0, 0, 3, "double,long", "double"),
            ("sales", "x", 1, 0, 2, "array,string", "string"),
            ("sales", "z", 2, 1, 0, "", "null"),
            ("sales", "N", 2, 0, 1, "boolean", "boolean"),
        ],
    )


def test_read_collection(run):
    body = '[{"id": 0, "quantity": "2", "price": "1e999", "age": 3, "Z": [], "_id": 1}, {"price": 1, "price": null}]'
    files = [
        (1, "sales", body),
        (2, "customers", '[{"age": 2.5, "city": false, "x": null}]'),
        (3, "sales", "[{},]"),
    ]
    assert_same_rows(
        run("read_collection", json_files=files).drop(
            "product", "date", "customer_id", "name", "email"
        ),
        [
            ("sales", "0", 2.0, None, None, None, "Z,age"),
            ("sales", None, None, None, None, None, ""),
            ("customers", None, None, None, "false", 2.5, ""),
        ],
    )


def test_profile_columns(run):
    sale_docs = sales(
        {"product": "😀é", "price": 0.0},
        {"product": "\t", "price": -0.0},
        {"product": None, "price": math.nan},
    )
    profile = run("profile_columns", sale_docs=sale_docs)
    assert profile.count() == 11
    assert_same_rows(
        profile.filter("field IN ('product', 'price', 'age')"),
        [
            ("sales", "product", 3, 1, 2, 1, 1, 1.0, 2.0),
            ("sales", "price", 3, 1, 1, 2, 0, 0.0, 0.0),
            ("customers", "age", 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_reconcile_csv_with_store(run):
    lines = [
        "id,product",
        "s1,Desk,1.9,1e1,2024-01-15,c1,x",
        "s1,Desk,1,10,2024-01-15,c1",
        "s2,,1,NaN,2024-01-15,c1",
    ]
    lines += ["s3, Desk,1,10,2024-01-15,c1", "s9", ",Desk"]
    sale_docs = sales({}, {"product": "", "price": math.inf}, {}, {}, {"id": ""})
    assert_same_rows(
        run(
            "reconcile_csv_with_store",
            sales_csv=[(1, *line) for line in enumerate(lines, 1)],
            sale_docs=sale_docs,
        ),
        [("s1", 2, 1, "same"), ("s2", 1, 1, "same"), ("s3", 1, 1, "different")]
        + [("s4", 0, 1, "store_only"), ("s9", 1, 0, "csv_only")],
    )


def test_orphan_sales(run):
    sale_docs = sales(
        {},
        {"customer_id": "C1", "quantity": -3, "price": 0.1},
        {"customer_id": "C1", "product": None},
        {"customer_id": "", "price": math.nan},
        {"customer_id": None},
    )
    orphans = run(
        "orphan_sales",
        sale_docs=sale_docs,
        customer_docs=customers({"age": -1}, {"id": None}),
    )
    assert_same_rows(orphans, [("C1", 2, 1, 9.7), ("", 1, 1, None), (None, 1, 1, 10.0)])


def test_customers_without_sales(run):
    tied_fields = {"id": "c2", "created_at": LATER}
    customer_docs = customers(
        {},
        {},
        {**tied_fields, "city": "Metz"},
        {**tied_fields, "city": None},
        {"id": None},
    )
    sale_docs = sales({"quantity": 0}, {"customer_id": "c2 "})
    inactive_customers = run(
        "customers_without_sales", sale_docs=sale_docs, customer_docs=customer_docs
    )
    assert inactive_customers.collect() == [
        ("c2", "Buyer 4", "buyer4@shop.example", None, 30, date(2024, 1, 1))
    ]


def test_repeated_customer_ids(run):
    customer_docs = customers(
        {},
        {"id": "c1", "city": None},
        {"id": "c1", "city": "lille"},
        {},
        {"id": "c4"},
        {"id": None},
        {"id": None},
    )
    duplicates = run(
        "repeated_customer_ids",
        sale_docs=sales({"price": 0.15}, {"price": None}),
        customer_docs=customer_docs,
    )
    assert_same_rows(duplicates, [("c1", 3, 2, 2, 4, 0.3), ("c4", 2, 1, 0, 0, 0.0)])


def test_merge_city_spellings(run):
    customer_docs = customers(
        {"city": "Nîmes"},
        {"id": "c1", "city": " NIMES\t"},
        {"city": "Le  Puy"},
        {"city": " "},
        {"city": None},
    )
    merged = run(
        "merge_city_spellings",
        sale_docs=sales({}, {"customer_id": "c4"}),
        customer_docs=customer_docs,
    )
    assert_same_rows(
        merged, [("nimes", " NIMES\t", 2, 2, 20.0), ("le puy", "Le  Puy", 1, 0, 0.0)]
    )


def test_monthly_product_revenue(run):
    date_overrides = (
        {"date": day} for day in ("2023-12-31", "2024-03-01", "2024-02-30")
    )
    sale_docs = sales({"id": None, "quantity": 3}, {"product": "Lamp"}, *date_overrides)
    assert_same_rows(
        run("monthly_product_revenue", sale_docs=sale_docs),
        [
            ("Desk", "2023-12", 1, 1, 10.0, 1.0, None),
            ("Desk", "2024-01", 1, 3, 30.0, 0.75, 3.0),
            ("Lamp", "2024-01", 1, 1, 10.0, 0.25, None),
            ("Desk", "2024-03", 1, 1, 10.0, 1.0, None),
        ],
    )


def test_cohort_retention(run):
    december = {"date": "2023-12-31"}
    customer_3 = {"customer_id": "c3"}
    sale_docs = sales(
        december,
        {},
        {},
        {**december, "customer_id": "c2"},
        {**december, **customer_3, "price": 0.0},
        customer_3,
    )
    assert_same_rows(
        run("cohort_retention", sale_docs=sale_docs),
        [
            ("2023-12", 0, 2, 2, 1.0, 20.0),
            ("2023-12", 1, 2, 1, 0.5, 20.0),
            ("2024-01", 0, 1, 1, 1.0, 10.0),
        ],
    )


def test_revenue_cube(run):
    sale_docs = sales(
        {}, {"date": "2024-02-01", "quantity": 2}, {"customer_id": "unknown"}
    )
    cube = run(
        "revenue_cube",
        sale_docs=sale_docs,
        customer_docs=customers({"city": "Metz"}, {"id": "c1"}),
    )
    expected = [
        (False, False, None, None, 3, 4, 40.0, 2),
        (True, False, "Lille", None, 2, 3, 30.0, 1),
        (True, False, None, None, 1, 1, 10.0, 1),
        (False, True, None, "2024-01", 2, 2, 20.0, 2),
        (False, True, None, "2024-02", 1, 2, 20.0, 1),
        (True, True, "Lille", "2024-01", 1, 1, 10.0, 1),
        (True, True, "Lille", "2024-02", 1, 2, 20.0, 1),
        (True, True, None, "2024-01", 1, 1, 10.0, 1),
    ]
    assert_same_rows(
        cube,
        [
            (bool(name), *row[:2], name, *row[2:])
            for name in ("Desk", None)
            for row in expected
        ],
    )


def test_top_products_per_city(run):
    lines = [
        ("a", 3, 0.1),
        ("B", 1, 0.3),
        ("c", 1, 0.2),
        ("d", 1, 0.1),
        ("f", 1, 0.05),
        ("e", 1, 0.05),
    ]
    sale_docs = sales(
        *({"product": name, "quantity": n, "price": price} for name, n, price in lines),
        {"customer_id": "c2"},
    )
    top_products = run(
        "top_products_per_city",
        sale_docs=sale_docs,
        customer_docs=customers({}, {}, {"id": "c2", "city": None}),
    )
    expected = [
        (1, "B", 0.3),
        (2, "a", 0.3),
        (3, "c", 0.2),
        (4, "d", 0.1),
        (5, "e", 0.05),
    ]
    assert_same_rows(
        top_products,
        [
            ("Lille", rank, name, 1, revenue, revenue)
            for rank, name, revenue in expected
        ],
    )


def test_age_band_revenue(run):
    customer_docs = customers(
        {"age": 39}, {}, {"age": 9}, {"age": 119}, {"id": "c4", "age": 120}
    )
    excluded_sales = {"customer_id": "c4"}, {"customer_id": "c2", "price": 0.0}
    sale_docs = sales(
        {"product": "lamp"}, {"product": "Lamp", "id": None}, *excluded_sales
    )
    bands = run("age_band_revenue", sale_docs=sale_docs, customer_docs=customer_docs)
    assert_same_rows(bands, [(0, 1, 0, 0, 0.0, None), (30, 2, 1, 2, 20.0, "Lamp")])


def test_customer_visits(run):
    times = [
        "01 23:40:00",
        "02 00:10:00",
        "02 00:10:00",
        "02 00:40:00.000001",
        "05 00:00:00",
    ]
    sale_docs = sales(
        *(
            {"created_at": datetime.fromisoformat(f"2024-01-{ts}"), "product": ts[:2]}
            for ts in times
        )
    )
    sale_docs += [sale(9, created_at=datetime(2024, 1, 2, 0, 20), quantity=0)]
    assert_same_rows(
        run("customer_visits", sale_docs=sale_docs),
        [
            ("c1", 1, date(2024, 1, 1), 3, 2, 30.0, None),
            ("c1", 2, date(2024, 1, 2), 1, 1, 10.0, 1),
            ("c1", 3, date(2024, 1, 5), 1, 1, 10.0, 3),
        ],
    )


def test_run_incremental_update(run):
    reports = run(
        "run_incremental_update",
        sale_docs=sales({}, {"id": None, "price": 1.0, "customer_id": "c2"}),
        sale_inbox=[
            sale(2, price=99.0),
            *[sale(3, id="s1", product="Lamp", price=7.0)] * 2,
        ],
        customer_docs=customers({}),
        customer_inbox=[customer(2, city=None), customer(3, id="c1", city="Metz")],
    )
    assert_same_rows(
        reports,
        [
            ("product", "Desk", 2, 11.0, 1, 1.0),
            ("product", "Lamp", 0, 0.0, 1, 7.0),
            ("customer", "c1", 1, 10.0, 1, 7.0),
            ("customer", "c2", 1, 1.0, 1, 1.0),
            ("city", "Lille", 1, 10.0, 0, 0.0),
            ("city", "Metz", 0, 0.0, 1, 7.0),
            ("city", None, 0, 0.0, 1, 1.0),
        ],
    )


def test_repeated_sale_ids(run):
    sale_docs = sales(
        {"created_at": LATER, "price": 1.0},
        *[{"id": "s1"}] * 2,
        {},
        {"id": "s4"},
        *[{"id": None}] * 2,
    )
    assert_same_rows(
        run("repeated_sale_ids", sale_docs=sale_docs),
        [("s1", 3, 2, 1, 20.0), ("s4", 2, 1, 5, 10.0)],
    )


def test_undated_revenue(run):
    sale_docs = sales(
        {},
        *(
            {"date": text}
            for text in ("31/01/2024", "2024-02-01T10:00", "2024-02-30", None)
        ),
    )
    assert_same_rows(
        run("undated_revenue", sale_docs=sale_docs),
        [
            ("2024-01", 1, 10.0, 1, 10.0),
            ("2024-02", 0, 0.0, 1, 10.0),
            ("unknown", 0, 0.0, 2, 20.0),
        ],
    )


def test_revenue_arrival_delay(run):
    arrival_dates = [(1, 31), (2, 7), (2, 8), (3, 1), (3, 2)]
    sale_docs = sales(
        *(
            {"created_at": datetime(2024, month, day, 23, 59)}
            for month, day in arrival_dates
        )
    )
    assert run("revenue_arrival_delay", sale_docs=sale_docs).collect() == [
        ("2024-01", 5, 50, 0.2, 0.4, 0.8, 31)
    ]


def test_product_returns(run):
    sale_docs = sales(
        {"quantity": 4},
        {"quantity": -1, "price": 9.0},
        {"product": "Lamp", "quantity": -(2**31)},
        {"price": -1.0},
    )
    assert_same_rows(
        run("product_returns", sale_docs=sale_docs),
        [("Desk", 4, 1, 40.0, 9.0, 0.25), ("Lamp", 0, 2**31, 0.0, 10.0 * 2**31, None)],
    )
