"""Test failure and resumption of a multi-stage pipeline."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import collect_sorted_by_id, documents
from tillbook.llm.stages import run_resumably


def with_text(spark, docs, data_dir):
    return docs.dropna(subset=["text"])


def in_capitals(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def failing(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("stopped").cast("string"))


@pytest.fixture
def data_dir(spark, tmp_path):
    documents(spark, ["a", None, "b"]).write.parquet(
        f"{tmp_path}/my tables/documents.parquet"
    )
    return f"{tmp_path}/my tables"


def test_rerun_resumes_from_failed_stage(spark, data_dir, tmp_path):
    output_dir = f"{tmp_path}/my output"
    with pytest.raises(PySparkException, match="stopped"):
        run_resumably(
            spark, [("first", with_text), ("second", failing)], data_dir, output_dir
        )
    outputs = run_resumably(
        spark, [("first", failing), ("second", in_capitals)], data_dir, output_dir
    )
    assert [(output.name, output.n_rows) for output in outputs] == [
        ("first", 2),
        ("second", 2),
    ]
    assert [
        row.text for row in collect_sorted_by_id(spark.read.parquet(outputs[-1].path))
    ] == ["A", "B"]
    assert (
        run_resumably(
            spark, [("first", failing), ("second", failing)], data_dir, output_dir
        )
        == outputs
    )


def test_rejects_stage_output_built_from_different_input(spark, data_dir, tmp_path):
    run_resumably(spark, [("second", in_capitals)], data_dir, f"{tmp_path}/output")
    with pytest.raises(ValueError, match="was made from"):
        run_resumably(
            spark,
            [("first", with_text), ("second", in_capitals)],
            data_dir,
            f"{tmp_path}/output",
        )


def test_cli_reports_every_stage_when_all_rows_are_filtered_out(
    spark, data_dir, tmp_path, capsys
):
    corpus_pipeline.main(["--tables", data_dir, "--output", f"{tmp_path}/output"])
    reported = [
        line.split(" rows in ")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert reported == [f"{name}: 0" for name, _ in corpus_pipeline.STAGES]
