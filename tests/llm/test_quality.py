"""Test text statistics and per-host line frequency on inputs small enough to verify by hand."""

import re

import duckdb
from pyspark.sql import functions as F

from corpus_pipeline import quality_rules
from tests.comparison import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, documents, generate_text
from tests.planning import physical_plan
from tillbook.catalog import equivalent_sql
from tillbook.llm.quality import apply_quality_rules, text_statistics
from tillbook.llm.queries import document_quality


def test_text_statistics(spark):
    expected = {
        "": (0, 0, 0, 0, 0),
        "a b": (2, 2, 0, 0, 0),
        "é😀 x\x0b#1 <b>": (3, 9, 3, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y A b c": (11, 11, 0, 0, 6),
        "x\n\n \n\n \nx\nx \nx": (4, 4, 0, 2, 4),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "la " * 200_000: (200_000, 400_000, 0, 0, 200_000),
    }
    rows = collect_sorted_by_id(
        documents(spark, expected).withColumn(
            "statistics", text_statistics(F.col("text"))
        )
    )
    assert [tuple(row.statistics) for row in rows] == list(expected.values())


def test_base_rules_at_thresholds(spark):
    repeated = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    texts = [
        None,
        generate_text(2, 49),
        generate_text(3, 50),
        f"{repeated} {generate_text(4, 30)}",
        f"{repeated} {generate_text(5, 29)}",
    ]
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert (
        [row.kept for row in rows]
        == [not row.base_failed for row in rows]
        == [False, False, True, True, False]
    )
    assert [row.text for row in rows] == texts


def test_boilerplate_is_detected_per_host(spark, large_run):
    bodies = [generate_text(seed, 60) for seed in range(9)]
    footers = [
        f"Page  {page} of the SITE" if page % 4 else f" page {page}1 of the site"
        for page in range(9)
    ]
    texts = [f"{footer}\n{body}\n\n{footer}" for body, footer in zip(bodies, footers)]
    rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, texts, [None, "small"]))
    )
    assert [
        (row.text, row.removed_lines, row.n_removed_words) for row in rows[::2]
    ] == [(f"{body}\n", [0, 3], 10) for body in bodies[::2]]
    assert [(row.text, row.removed_lines) for row in rows[1::2]] == [
        (text, []) for text in texts[1::2]
    ]
    assert all(row.kept for row in rows)


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    notice = generate_text("notice", 40)
    texts = [
        f"{generate_text(seed, n_words)}\n{notice}"
        for seed, n_words in enumerate([39, 40, 41, 90, 90])
    ] + [generate_text(9, 60)] * 20
    assert [
        row.kept
        for row in collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    ] == [False] + [True] * 24
    assert (
        apply_quality_rules(documents(spark, texts), max_share=0.9)
        .filter("n_removed_words > 0")
        .isEmpty()
    )


def test_unrelated_documents_on_same_host_do_not_affect_results(spark, tmp_path):
    target_texts = [
        f"{generate_text(i, 20)}\n{generate_text('in five' if i < 5 else 'in four', 60)}"
        for i in range(9)
    ]
    texts = target_texts * 2 + [
        generate_text(f"unrelated {i}", 3) for i in range(12_000)
    ]
    docs = documents(spark, texts, ["small"] * 9 + ["large"] * 12_009)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_sorted_by_id(document_quality(spark, str(tmp_path)))
    results = [(row.n_removed_words, row.kept) for row in rows]
    assert results[:9] == results[9:18] == [(60, False)] * 5 + [(0, True)] * 4
    assert [
        row.text for row in collect_sorted_by_id(quality_rules(spark, docs, ""))
    ] == target_texts[5:] * 2
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        assert_same_rows(
            rows, connection.sql(equivalent_sql(document_quality)).fetchall()
        )


def test_kept_flag_plan_has_no_python_udfs_or_text_shuffle(spark, test_data, large_run):
    docs = spark.read.parquet(str(test_data / "sf0.001" / "documents.parquet"))
    plan = physical_plan(apply_quality_rules(docs).select("doc_id", "kept"))
    assert not re.search("Python|Arrow", plan)
    assert not re.search(r"Exchange\nInput \[\d+\]: .*\btext#", plan)
