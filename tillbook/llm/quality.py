"""Quality rules based on per-document statistics and per-host line frequencies.

Uses only built-in Spark functions. Lines are hashed and counted with map-side aggregation, and
texts are shuffled only if the cleaned text is selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    WORD,
    let,
    split_lines,
    materialize,
    text_or_empty,
    with_struct_fields,
    remove_lines,
    explode_nonblank_lines,
    split_words,
)
from tillbook.llm.keys import KeyedDocuments
from tillbook.operators.joins import salted_join

_SYMBOL_PATTERN = "[#*$%&|<>]"


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_documents: int = 4,
    max_share: float | None = None,
    max_removed_percent: int = 50,
) -> DataFrame:
    """Remove per-host boilerplate lines from ``text`` and flag documents that pass the quality rules as ``kept``.

    A line is boilerplate if it appears in more than ``max_documents`` documents from the same host, ignoring
    case, whitespace and numeric values. The threshold is independent of host size, so unrelated documents
    never affect the result. If ``max_share`` is set, the line must also appear in more than that fraction of
    the host's documents. Duplicate texts count as one document, so that deduplication can still keep
    one of them. Null is treated as a regular host value.

    Adds the ``text_statistics`` columns for the original text; ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeat_percent`` of them repeated); ``removed_lines`` (zero-based line numbers)
    and ``n_removed_words``; and ``kept``, which is false if the base rules fail or more than
    ``max_removed_percent`` of the words were removed. Null and empty texts are left unchanged, have all-zero
    counts, and fail the rules. Duplicate rows get identical results.
    Long texts are not truncated, empty input yields empty output, and existing columns of the same name are overwritten.
    """
    keyed = KeyedDocuments(docs, F.col(host))
    texts = keyed.texts(F.xxhash64(host).alias("host"))
    boilerplate = _find_boilerplate(texts, max_documents, max_share)
    docs_with_stats = keyed.attach(
        boilerplate, onto=with_struct_fields(docs, text_statistics(text_or_empty()))
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return docs_with_stats.withColumns(
        {
            "text": remove_lines(F.col("text"), F.col("removed_lines")),
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "n_removed_words": n_removed,
            "base_failed": base_failed,
            "kept": ~base_failed & (100 * n_removed <= max_removed_percent * n_words),
        }
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of five text statistics.

    - ``n_words``: number of words.
    - ``word_chars``: total length of the words in code points.
    - ``n_symbols``: number of symbol characters such as ``#`` and ``$``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated word trigram.
    """

    def compute_statistics(words: Column) -> Column:
        nonblank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), compute_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes duplicate trigrams adjacent, so the cost for a long text is O(n log n) rather than O(n^2).
    """

    def build_trigram(word: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", word, words[start + 1], words[start + 2]).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            return trigram["words"].isin(
                F.get(sorted_trigrams, index - 1)["words"],
                F.get(sorted_trigrams, index + 1)["words"],
            )

        starts = F.filter(sorted_trigrams, is_repeated)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda start: F.sequence(start, start + 2))
                )
            )
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        F.sort_array(F.transform(first_words, build_trigram)), count_covered_words
    )


def _find_boilerplate(
    texts: DataFrame, max_documents: int, max_share: float | None
) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for each document that contains boilerplate."""
    normalised = F.regexp_replace(F.lower(F.concat_ws(" ", "words")), "[0-9]+", "0")
    line_hash = F.xxhash64("host", normalised).alias("line")
    lines = materialize(
        explode_nonblank_lines(texts).select(
            "document", "host", "number", line_hash, F.size("words").alias("n")
        )
    )
    n_documents = F.count_distinct("document.content")
    frequent_lines = materialize(
        lines.groupBy("host", "line")
        .agg(n_documents.alias("documents"))
        .filter(F.col("documents") > max_documents)
    )
    if max_share is not None:
        host_counts = lines.groupBy("host").agg(n_documents.alias("host_documents"))
        frequent_lines = salted_join(
            frequent_lines, host_counts, ["host"], spread_by=["line"]
        ).filter(F.col("documents") > max_share * F.col("host_documents"))
    boilerplate_lines = salted_join(
        lines,
        frequent_lines.select("line"),
        ["line"],
        "left_semi",
        spread_by=["document", "number"],
    )
    return materialize(
        boilerplate_lines.select("document", "number", "n")
        .distinct()
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("n").alias("n_removed_words"),
        )
    )
