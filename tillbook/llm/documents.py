"""Shared Spark helpers for working with words, lines and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.scratch import checkpoint_as_parquet

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def explode_nonblank_lines(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per non-blank line, with its ``words`` and zero-based line ``number``.

    Select keys beforehand: an expression projected alongside a generator is re-evaluated for every output row.
    """
    lines = texts.select(
        "*", F.posexplode(split_lines(F.col("text"))).alias("number", "line")
    )
    return (
        lines.filter(F.col("line").rlike(WORD))
        .withColumn("words", split_words(F.col("line")))
        .drop("text", "line")
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. Null text stays null."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, let(split_lines(text), join_remaining)
    ).otherwise(text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a top-level column."""
    name = unused_column_name(docs)
    # Use a generator so the struct is evaluated once; a projection would be duplicated into a downstream filter.
    docs = docs.withColumn(name, F.explode(F.array(struct_col)))
    return docs.withColumns(
        {field: F.col(name)[field] for field in docs.schema[name].dataType.names}
    ).drop(name)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return checkpoint_as_parquet(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each write within the context.

    Otherwise every shuffled copy of the corpus would stay on executor disks until garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name
