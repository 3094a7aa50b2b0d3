"""Round-trip tests for the file formats. The malformed files are synthetic."""

import json
import math
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.awkward_shop import PRODUCTS
from tests.builders import make_df, read_part_files, sale, write_files
from tests.comparison import assert_same_rows, to_decimal_rows
from tests.planning import spark_settings
from tillbook import schemas
from tillbook.functions import money
from tillbook.sources import delimited, result_files


def test_delimited_files_are_read_by_position_with_mixed_line_endings(spark, tmp_path):
    text = (
        'id,name,email,city,age\r\nc1,"Doe, J",,Lille,30\r\nc2\n\nc3,,, X ,119.9,more'
    )
    write_files(tmp_path, {"people.csv": text})
    assert delimited.read_delimited(
        spark, f"{tmp_path}/people.csv", schemas.CUSTOMER_FIELDS
    ).collect() == [
        ("id", "name", "email", "city", None),
        ("c1", '"Doe', ' J"', None, None),
        ("c2", None, None, None, None),
        (None, None, None, None, None),
        ("c3", None, None, " X ", 119),
    ]


def test_leading_byte_order_mark_in_data_is_preserved(spark, tmp_path):
    lines = make_df(
        spark,
        [("\N{BYTE ORDER MARK}a",), ("\N{BYTE ORDER MARK}b",), ("",)],
        "line string",
    ).coalesce(1)
    delimited.write_lines(lines, str(tmp_path))
    assert_same_rows(delimited.read_lines(spark, str(tmp_path)), lines)


def test_write_delimited_adds_header_to_every_part_file(spark, tmp_path):
    values = [(' "a"', Decimal("1200.50")), (None, Decimal(0)), ("", None)]
    df = make_df(spark, values, "name string, total decimal(38,12)")
    df = df.withColumn("total", money.from_number(df.total))
    with spark_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        delimited.write_delimited(df.repartition(2, "name"), str(tmp_path), header=True)
    files = [text.splitlines() for text in read_part_files(tmp_path) if text]
    assert {lines[0] for lines in files} == {"name,total"}
    assert sorted(line for lines in files for line in lines[1:]) == [
        ' "a",1200.5',
        ",",
        ",0.0",
    ]


def test_write_delimited_rejects_values_containing_delimiter(spark, tmp_path):
    with pytest.raises(Exception, match="cannot hold this row"):
        delimited.write_delimited(
            make_df(spark, [("a,b", 1)], "name string, n int"), str(tmp_path)
        )


@given(
    st.lists(
        st.text(st.sampled_from(",\"\\\r\n \t#\x00'aé"), max_size=6) | st.text(),
        min_size=60,
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, names):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    df = make_df(
        spark,
        [(name, n) for n, name in enumerate([*PRODUCTS, "name", *names])],
        "name string, n long",
    )
    delimited.write_csv(df, output_dir)
    assert_same_rows(delimited.read_csv(spark, output_dir, df.schema), df)


def test_write_does_not_overwrite_unrelated_files_or_its_input(spark, tmp_path):
    write_files(tmp_path, {"notes/plan.txt": "keep", "lines of text/part-0": "a"})
    lines = delimited.read_lines(spark, f"{tmp_path}/lines of text")
    with pytest.raises(FileExistsError):
        delimited.write_lines(lines, f"{tmp_path}/notes")
    with pytest.raises(ValueError, match="read from it"):
        delimited.write_lines(lines, f"{tmp_path}/lines of text")
    assert (tmp_path / "notes/plan.txt").exists() and lines.count() == 1


@pytest.mark.parametrize(
    "files, lines, expected",
    [
        (
            result_files.PRODUCT_FILES,
            ["Desk,2.9,3,10.5", "Lamp,,,"],
            [("Desk", 2, 3, 10.5, 0), ("Lamp", 0, 0, 0, 0)],
        ),
        (
            result_files.PRODUCT_FILES,
            ["Desk,x,3,1,3", "Desk,1,2", " Product,TOTAL_SALES,,", ""],
            [],
        ),
        (
            result_files.CITY_FILES,
            ["\tLille ,4", "Mexico City,3,9.5,x"],
            [("Lille", 4, 0), ("Mexico City", 3, 9.5)],
        ),
    ],
)
def test_report_lines_are_parsed_leniently(spark, files, lines, expected):
    assert (
        result_files.parse_report_lines(
            make_df(spark, zip(lines), "line string"), files
        ).collect()
        == expected
    )


@pytest.mark.parametrize(
    "files, expected",
    [
        ({}, []),
        (
            {
                "raw-output/city-analysis/a.csv": 'city,total_transactions\n"A, B",1,2\nERROR'
            },
            [("A, B", 1, 2)],
        ),
        (
            {
                "raw-output/city-analysis/part-0": "A,1,",
                "clean-output/city-revenue/part-r-0": "B,1,1",
            },
            [("A", 1, 0)],
        ),
        (
            {
                "raw-output/city-analysis/a.csv": " \n",
                "clean-output/city-revenue/part-m-0": "B,1,1",
            },
            [("B", 1, 1)],
        ),
        (
            {
                "raw-output/city-analysis/a.csv": "city,total_transactions",
                "clean-output/city-revenue/part-r-0": "B,1",
            },
            [],
        ),
        (
            {
                "raw-output/city-analysis/a.csv": "A,1,1",
                "raw-output/city-analysis/_temporary/0/b.csv": "B,1,1",
            },
            [],
        ),
    ],
)
def test_only_first_non_blank_report_location_is_read(spark, tmp_path, files, expected):
    write_files(tmp_path, files)
    assert (
        to_decimal_rows(
            result_files.read_report_files(
                spark, str(tmp_path), result_files.CITY_FILES
            )
        )
        == expected
    )
