"""Test every operator and pipeline stage with nulls, duplicate rows, conflicting column names and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import make_df
from tests.comparison import Result, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    replace_random_words,
    generate_text,
)
from tests.llm.operators import OPERATORS

LONG_TEXT = generate_text(1, 9000)
ROWS = [
    *((doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[
        (20, LONG_TEXT, "web"),
        (20, LONG_TEXT, "web"),
        (20, generate_text(2, 80), None),
        (21, replace_random_words(LONG_TEXT, 1, 5), ""),
    ],
    *[
        (None, generate_text(3, 80), "web"),
        (None, generate_text(4, 80), "web"),
        (None, None, None),
        (None, None, None),
    ],
]
# Output and intermediate column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMNS = """
    document content _spare kept Size copies copy ids decoded n_tokens n_words removed_lines removed_spans kept_bytes
    pii_spans keep_id component_id target name label line words owner data others count a.b c`d
""".split()
STAGES = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in corpus_pipeline.STAGES
}


@pytest.fixture(scope="module")
def outcome(spark):
    """Return a result lookup by step and input table. Steps run concurrently, which is faster on small inputs."""
    base_df = make_df(spark, ROWS, SCHEMA).coalesce(2)
    conflicting_df = base_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    tables = {"plain": base_df, "clashing": conflicting_df, "empty": base_df.limit(0)}
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, table): pool.submit(
                lambda step, docs: Result.of(step(docs)), step, docs
            )
            for name, step in (OPERATORS | STAGES).items()
            for table, docs in tables.items()
        }
    return lambda name, table: futures[name, table].result()


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_each_input_row_exactly_once(outcome, name):
    assert_same_rows(
        [(row.doc_id,) for row in outcome(name, "plain").rows],
        [row[:1] for row in ROWS],
    )


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_empty_input_returns_empty_result(outcome, name):
    assert outcome(name, "empty") == (outcome(name, "plain").dtypes, [])


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_extra_columns_pass_through_without_affecting_results(outcome, name):
    baseline = outcome(name, "plain")
    conflicting = outcome(name, "clashing")
    base_columns = list(dict(baseline.dtypes))
    columns = [column for column, _ in conflicting.dtypes]
    assert len({column.lower() for column in columns}) == len(columns)
    assert_same_rows(
        [[row[column] for column in base_columns] for row in conflicting.rows],
        baseline.rows,
    )
    assert {
        row[column]
        for row in conflicting.rows
        for column in columns
        if column not in base_columns
    } <= {"mine"}
    if "text" in base_columns:
        assert {column.lower() for column in columns} >= {
            column.lower() for column in CONFLICTING_COLUMNS
        }


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [20, 20, 20, 21, None, None]),
        ("exact_dedup", [*range(2, len(EDGE_CASE_TEXTS)), 20, 20, 21, None, None]),
        ("near_dedup", [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, None, None]),
        ("encode_tokens", [row[0] for row in ROWS]),
    ],
)
def test_stages_retain_expected_doc_ids(outcome, name, ids):
    assert_same_rows([(row.doc_id,) for row in outcome(name, "plain").rows], zip(ids))
