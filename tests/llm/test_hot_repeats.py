"""Tests for skewed tables where most rows share an id and text, so hash partitioning cannot spread them."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import SCHEMA, replace_random_words, generate_text
from tests.llm.operators import OPERATORS
from tests.planning import like_a_large_run
from tillbook.llm.token_counts import count_tokens

TEXT = generate_text("repeated", 120)
N_REPEATS = 200
ROWS = [
    *((7, TEXT, "web" if i % 50 else "books") for i in range(N_REPEATS)),
    *[(None, None, None)] * N_REPEATS,
    *[
        (7, generate_text(7, 60), "web"),
        (8, TEXT, "web"),
        (9, replace_random_words(TEXT, 1, 1), "web"),
        (None, "", "web"),
    ],
    *(
        (doc_id, f"Back to top\n{generate_text(doc_id, 60)}", "web")
        for doc_id in [10, *range(10, 20)]
    ),
]
SHUFFLE_OPERATORS = [
    "quality",
    "exact copies",
    "near copies",
    "templates",
    "token files",
    "mixing",
    "passages",
]


@pytest.fixture(scope="module")
def outcomes(spark):
    """Collect each operator's rows and partition ids from a run too small to detect skew and a simulated large run."""
    colliding_columns = dict.fromkeys(
        ["_spare", "document", "copies", "count", "repeat", "a.b"], F.lit("mine")
    )
    docs = make_df(spark, ROWS, SCHEMA).withColumns(colliding_columns)

    def run_operator(name):
        return (
            OPERATORS[name](docs).withColumn("task", F.spark_partition_id()).collect()
        )

    def run_all():
        with ThreadPoolExecutor(6) as pool:
            return dict(
                zip(SHUFFLE_OPERATORS, pool.map(run_operator, SHUFFLE_OPERATORS))
            )

    small_results = run_all()
    with like_a_large_run(spark):
        return small_results, run_all()


@pytest.mark.parametrize("name", SHUFFLE_OPERATORS)
def test_skew_handling_does_not_change_results(outcomes, name):
    assert_same_rows(*([row[:-1] for row in results[name]] for results in outcomes))


@pytest.mark.parametrize("name", SHUFFLE_OPERATORS)
def test_duplicates_are_spread_across_partitions(outcomes, name):
    _, large_results = outcomes
    assert (
        max(Counter((row.doc_id, row.task) for row in large_results[name]).values())
        < N_REPEATS / 2
    )


def test_counts_tokens_for_every_duplicate_of_multi_chunk_text(
    spark, large_run, byte_file
):
    reference = Tokenizer.from_file(byte_file)
    counts_df = count_tokens(
        make_df(spark, ROWS, SCHEMA), byte_file, chunk_chars=300, overlap=64
    )
    assert_same_rows(
        counts_df, [(*row, len(reference.encode(row[1] or ""))) for row in ROWS]
    )
