"""Corpus pipeline from raw documents to token ids: quality filters, exact and near dedup, source mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full text of every row output by the previous
stage. All but the last preserve their input columns, regardless of name, and empty input produces
empty output. Null and empty texts fail the quality rules, duplicate rows are removed by exact
deduplication, null ids rank last in tie-breaks, and a null source is treated as a separate source.

When run as a script, it persists each stage's output, and a rerun resumes after the last completed stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, mixing
from tillbook.llm.block_naming import mark_exact_copies
from tillbook.llm.documents import read_documents, materialize
from tillbook.llm.near_duplicates import mark_near_copies
from tillbook.llm.quality import apply_quality_rules
from tillbook.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER
from tillbook.llm.stages import run_resumably
from tillbook.llm.vocabulary import get_tokenizer_path
from tillbook.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, strip per-source boilerplate and update ``n_chars`` if present."""
    passed_df = _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )
    return (
        passed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else passed_df
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of identical texts, ignoring whitespace."""
    return _apply_preserving_columns(
        docs, lambda df: mark_exact_copies(df).filter("kept")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, linking texts that share at least 80% of their five-word shingles."""
    return _apply_preserving_columns(
        docs, lambda df: mark_near_copies(df).filter("kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, keeping its id, to match round-robin source weights of 5, 2 and 1."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return _apply_preserving_columns(
        docs, lambda df: mixing.explode_copies(mixing.plan_mix(df, weights))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return ``doc_id``, ``source``, ``n_tokens``, ``ids`` and the ``decoded`` text."""
    encoded_df = bpe.encode_and_decode(docs, get_tokenizer_path(WORD_TOKENIZER))
    return encoded_df.select(
        "doc_id",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's number of rows and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--tables", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the stages, or that of a stopped run",
    )
    args = parser.parse_args(arguments)
    for output in run_resumably(
        build_session("corpus pipeline"), STAGES, args.tables, args.output
    ):
        print(f"{output.name}: {output.n_rows} rows in {output.path}")


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows and texts from ``operator`` with the columns of ``docs``, even if column names collide."""
    result_df = operator(
        docs.select(
            "doc_id", "text", "source", F.struct("*").dropFields("text").alias("others")
        )
    )
    original = F.col("others")
    return result_df.select(
        *(
            F.col("text") if name == "text" else original[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
