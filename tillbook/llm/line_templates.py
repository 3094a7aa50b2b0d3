"""Remove lines that match a recurring template, such as log messages, banners and bylines.

Lines are routed through a fixed-depth parse tree as in Drain (He et al., ICWS 2017): first by token count,
then by each leading token. Drain then clusters each leaf's lines sequentially, which is order-dependent
and would send a hot leaf to a single task. This module derives templates from document frequencies instead:
a token is constant if it occurs at the same position in the leaf in enough documents, and is not much
rarer than the rest of its line. Other tokens are variable fields, even if each of their values recurs
in a large corpus. Every step is either an aggregation with a map-side combine or a salted join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import (
    let,
    split_lines,
    materialize,
    remove_lines,
    explode_nonblank_lines,
    split_words,
)
from tillbook.llm.keys import KeyedDocuments
from tillbook.operators.frames import with_columns_no_pushdown
from tillbook.operators.joins import salted_join

WILDCARD = "<*>"

# Tokens treated as variable at any position: numbers, times, ids, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings: tree depth (``leading_tokens``) and minimum document frequency (``min_documents``).

    Duplicate texts count as one document. A line is generalised only if a ``min_agreement`` fraction of its tokens,
    including the leading ones, match other lines and at least one token stays constant. Otherwise it is its own
    template, so prose with a shared prefix and all-numeric lines recur only on an exact match.
    A token is constant if its document frequency is at least ``min_support_share`` of the rarest matching token's.
    """

    leading_tokens: int = 2
    min_documents: int = 5
    min_agreement: float = 0.6
    min_support_share: float = 0.25


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove lines matching a recurring template from ``text``, adding ``removed_lines`` and their ``template_ids``.

    Line numbers are zero-based. Blank lines, null texts and empty texts are unchanged. A document with
    all its lines removed is kept with empty text, and duplicate rows get identical results.
    Texts are not truncated, empty input gives empty output, and output columns overwrite those of the same name.
    """
    keyed = KeyedDocuments(docs)
    lines, _ = _mine_templates(keyed.texts(), tree)
    removals = (
        lines.groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "template_id"))).alias("all")
        )
        .select(
            "document",
            F.col("all.number").alias("removed_lines"),
            F.col("all.template_id").alias("template_ids"),
        )
    )
    return keyed.attach(removals).withColumns(
        {
            "text": remove_lines(F.col("text"), F.col("removed_lines")),
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "template_ids": F.coalesce("template_ids", F.array()),
        }
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``template_id``, ``template`` and ``n_documents`` for each template ``drop_template_lines`` removes."""
    lines, templates = _mine_templates(KeyedDocuments(docs).texts(), tree)
    counts = lines.groupBy("template_id").agg(
        F.count_distinct("document.content").alias("n_documents")
    )
    return (
        templates.select("template_id", "template")
        .distinct()
        .join(counts, "template_id")
    )


def _mine_templates(
    texts: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the lines matching recurring templates, and the template of each distinct line in a recurring leaf."""
    lines = _lines_of_recurring_leaves(texts, tree)
    recurring_fields = _find_recurring_keys(_fields(lines, "document"), "field", tree)
    distinct_lines = materialize(lines.select("leaf", "line", "spelling").distinct())
    fields = salted_join(
        _fields(distinct_lines, "line"),
        recurring_fields,
        ["field"],
        "left",
        spread_by=["line"],
    )
    templates = materialize(_build_templates(fields, tree))
    parsed_lines = materialize(
        salted_join(
            lines.select("document", "number", "line"),
            templates.select("line", "template_id"),
            ["line"],
            spread_by=["document", "number"],
        ).drop("line")
    )
    return _filter_recurring(parsed_lines, "template_id", tree), templates


def _lines_of_recurring_leaves(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return lines in recurring leaves. Counting hashes first avoids shuffling tokens of prose, which rarely recurs."""
    leaf = F.xxhash64(
        F.size("words"),
        F.transform(F.slice("words", 1, tree.leading_tokens), _mask_variable_token),
    )
    line_leaves = materialize(
        explode_nonblank_lines(texts).select("document", "number", leaf.alias("leaf"))
    )
    candidates = (
        _filter_recurring(line_leaves, "leaf", tree)
        .groupBy("document")
        .agg(F.collect_set(F.struct("number", "leaf")).alias("wanted"))
    )

    def with_normalised_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField(
                "spelling", F.concat_ws(" ", split_words(lines[line["number"]]))
            ),
        )

    return materialize(
        texts.join(candidates, "document")
        .select(
            "document", F.inline(let(split_lines(F.col("text")), with_normalised_text))
        )
        .withColumn("line", F.xxhash64("spelling"))
    )


def _fields(lines: DataFrame, id_col: str) -> DataFrame:
    """Explode lines into one row per token, with ``field`` as a hash of the leaf, position and masked token."""
    tokens = lines.select(
        id_col, "leaf", F.posexplode(F.split("spelling", " ")).alias("place", "token")
    )
    return tokens.select(
        id_col,
        "place",
        "token",
        F.xxhash64("leaf", "place", _mask_variable_token(F.col("token"))).alias(
            "field"
        ),
    )


def _build_templates(fields: DataFrame, tree: TemplateTree) -> DataFrame:
    field = F.struct(
        "place", "token", F.coalesce("n_documents", F.lit(0)).alias("n_documents")
    )
    lines = fields.groupBy("line").agg(
        F.sort_array(F.collect_list(field)).alias("fields")
    )

    def build_template(support: Column) -> Column:
        threshold = F.greatest(
            tree.min_support_share * support, F.lit(tree.min_documents)
        )
        generalised = F.transform(
            "fields",
            lambda x: F.when(
                x["n_documents"] >= threshold, _mask_variable_token(x["token"])
            ).otherwise(WILDCARD),
        )
        return F.concat_ws(
            " ",
            F.when(support >= tree.min_documents, generalised).otherwise(
                F.col("fields.token")
            ),
        )

    templates = with_columns_no_pushdown(
        lines, template=let(_support(F.col("fields"), tree), build_template)
    )
    return templates.select(
        "line", "template", F.xxhash64("template").alias("template_id")
    )


def _support(fields: Column, tree: TemplateTree) -> Column:
    """Return the highest document frequency met by ``min_agreement`` of a line's tokens and by a non-variable token."""
    counts = F.sort_array(fields["n_documents"], asc=False)
    n_required = F.ceil(tree.min_agreement * F.size(fields)).cast("int")
    literal_counts = F.filter(
        fields, lambda x: ~x["token"].rlike(_VARIABLE_TOKEN_PATTERN)
    )["n_documents"]
    return F.least(
        F.get(counts, n_required - 1), F.coalesce(F.array_max(literal_counts), F.lit(0))
    )


def _mask_variable_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _find_recurring_keys(df: DataFrame, key: str, tree: TemplateTree) -> DataFrame:
    counts = df.groupBy(key).agg(
        F.count_distinct("document.content").alias("n_documents")
    )
    return materialize(counts.filter(F.col("n_documents") >= tree.min_documents))


def _filter_recurring(lines: DataFrame, key: str, tree: TemplateTree) -> DataFrame:
    recurring_keys = _find_recurring_keys(lines, key, tree).select(key)
    return salted_join(
        lines, recurring_keys, [key], "left_semi", spread_by=["document", "number"]
    )
