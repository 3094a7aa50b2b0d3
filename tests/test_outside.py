"""Test reading schemaless collections from external sources and writing reports back. All documents are synthetic."""

import json
from datetime import datetime

import pytest

from tests.builders import write_files
from tests.comparison import assert_same_rows
from tillbook import schemas
from tillbook.plans import source_reports
from tillbook.sources.outside import Location, conform_to_store_schema, read_collection

SALES = [
    {
        "_id": {"$oid": "65a0"},
        "id": 0,
        "product": 'Desk, "XL"\n',
        "quantity": " 2 ",
        "price": 0.1,
        "customer_id": "c1",
    },
    {
        "id": 7.5,
        "product": "",
        "quantity": 2.5,
        "price": "1e1",
        "customer_id": "c1",
        "a.b": {"x": "~y"},
        "gift": None,
    },
    {
        "id": "s3",
        "quantity": "two",
        "price": True,
        "oid": 9,
        "created_at": "2024-01-02T03:04:05",
    },
]
CUSTOMERS = [{"id": "c1", "city": "Lille"}, {"id": "c1", "age": "thirty"}]


@pytest.fixture(params=["lines", "arrays"])
def source(request, tmp_path) -> Location:
    serialize = (
        json.dumps
        if request.param == "arrays"
        else lambda documents: "\n".join(map(json.dumps, documents))
    )
    write_files(
        tmp_path,
        {"sales.json": serialize(SALES), "customers.json": serialize(CUSTOMERS)},
    )
    path = f"{tmp_path}/{{collection}}.json"
    if request.param == "arrays":
        return Location("text", {"path": path, "wholetext": "true"}, arrays_in="value")
    return Location("json", {"path": path})


def test_missing_mistyped_and_extra_fields(spark, source):
    assert_same_rows(
        read_collection(spark, source, "sales"),
        [
            ("0", 'Desk, "XL"\n', 2.0, 0.1, None, "c1", {}),
            ("7.5", "", 2.5, 10.0, None, "c1", {"a.b": '{"x":"~y"}'}),
            (
                "s3",
                None,
                None,
                None,
                None,
                None,
                {"oid": "9", "created_at": "2024-01-02T03:04:05"},
            ),
        ],
    )


def test_conform_to_store_schema_fills_missing_fields(spark, source):
    rows = (
        conform_to_store_schema(
            read_collection(spark, source, "sales"), schemas.SALE_DOCUMENT
        )
        .orderBy("oid")
        .collect()
    )
    assert [(row.oid < 0, row.id, row.quantity, row.created_at) for row in rows] == [
        (True, "0", 2, datetime(1970, 1, 1)),
        (True, "7.5", None, datetime(1970, 1, 1)),
        (False, "s3", None, datetime(2024, 1, 2, 3, 4, 5)),
    ]


@pytest.mark.parametrize(
    "source, data_source", [("lines", "csv"), ("arrays", "json")], indirect=["source"]
)
def test_reports_round_trip_and_overwrite_previous_output(
    spark, source, data_source, tmp_path
):
    write_files(tmp_path, {"out/city_analysis/part-0": "left by an earlier run"})
    target = Location(data_source, {"path": f"{tmp_path}/out/{{collection}}"})
    assert source_reports.run(spark, source, target) == {"sales": 3, "customers": 2}
    products, cities, customers = source_reports.read(spark, target).values()
    assert_same_rows(
        products,
        [
            ("", 1, 2.5, 10.0, 25.0),
            ('Desk, "XL"\n', 1, 2.0, 0.1, 0.2),
            (None, 1, None, None, None),
        ],
    )
    assert_same_rows(cities, [("Lille", 2, 25.2, 1), (None, 2, 25.2, 1)])
    assert_same_rows(customers, [("c1", 2, 25.2), (None, 1, None)])
