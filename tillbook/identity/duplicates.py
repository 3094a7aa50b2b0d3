"""Fuzzy matching of duplicate customers registered under different ids.

A *typo* is a single character deletion, insertion, substitution or transposition. Two documents match if

* their names are similar: they differ by at most a typo in one word, or by one extra word with at least
  two words in common. Case, accents, punctuation, word order and quoted nicknames are ignored; and
* they have the same mailbox (normalized email), or ages at most a year apart and a mailbox or city
  within one typo.

Each condition is encoded as blocking keys that are equal exactly when it holds, so matching is a group-by
with no pairwise candidate comparison. Each document is linked only to the first document in its block,
which yields the same connected components as linking all pairs, with one edge per member.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import empty_to_null, fold_spelling, remove_char_at
from tillbook.operators.components import connected_components
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import salted_join
from tillbook.operators.sizing import (
    disable_broadcast,
    get_shuffle_partitions,
    repartition_if_small,
)
from tillbook.quality.validation import customer_checks
from tillbook.scratch import checkpoint_as_parquet, checkpoint

_DISPLAY_COLUMNS = ("name", "email", "city", "age")
# Per-field score weights, as (exact match, similar match).
_MATCH_WEIGHTS = {
    "name_match": (0.3, 0.2),
    "mailbox_match": (0.4, 0.2),
    "city_match": (0.15, 0.1),
}
_AGE_MATCH_WEIGHT = 0.15


def match_similar_customers(customers: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Return one row per matched id with its ``group_id`` (the group's minimum id) and best match.

    ``score`` is at most 1, for documents that agree on every field. Mailboxes shared by many names are
    down-weighted, so placeholder emails contribute little. Matches scoring below ``min_score`` are dropped.
    """
    normalized_df = checkpoint(
        _normalize_customers(
            repartition_if_small(customers.dropna(subset=["id", "name"]), "oid")
        )
    )
    pairs_df = checkpoint_as_parquet(
        _score_matches(
            checkpoint_as_parquet(_find_matches(normalized_df)), normalized_df
        ).filter(F.col("score") >= min_score)
    )

    components_df = checkpoint_as_parquet(
        connected_components(
            pairs_df.select("id", "matched_id").toDF("node", "neighbour")
        )
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members_df = salted_join(
        components_df.withColumnRenamed("node", "id"),
        groups_df,
        ["component"],
        spread_by=["id"],
    )
    best_matches_df = pairs_df.groupBy("id").agg(
        F.max(F.struct(*pairs_df.drop("id").columns)).alias("best")
    )
    return members_df.join(best_matches_df, "id").select(
        "id", "group_id", "group_size", "best.*"
    )


def _normalize_customers(customers: DataFrame) -> DataFrame:
    without_nickname = F.regexp_replace("name", r'(?<=\s)"[^"]*"', " ")
    words = F.regexp_extract_all(
        fold_spelling(without_nickname), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    # Normalize aliases such as 'ann+shop@' and 'ann.7@' to 'ann@', since they are used for duplicate accounts.
    mailbox = F.regexp_replace(
        F.lower(F.trim("email")), r"(?:\+[^@]*|[._-][0-9]+)@", "@"
    )
    return customers.select(
        "oid",
        "id",
        *_DISPLAY_COLUMNS,
        empty_to_null(F.array_join(F.sort_array(words), " ")).alias("words"),
        F.when(mailbox.like("_%@_%"), mailbox).alias("mailbox"),
        empty_to_null(fold_spelling("city")).alias("plain_city"),
        F.when(customer_checks()["age"], F.col("age")).alias("real_age"),
    )


def _find_matches(normalized_df: DataFrame) -> DataFrame:
    """Return matching document pairs: each ``oid`` with the ``first_oid`` of every block it belongs to."""
    name_keys_df = normalized_df.select(
        "oid", F.col("words").alias("text"), "mailbox", "plain_city", "real_age"
    )
    name_keys_df = checkpoint_as_parquet(
        _explode_blocking_keys(
            name_keys_df, _name_blocking_keys(F.split("text", " "))
        ).drop("text")
    )

    # Ages at most a year apart share a bucket: 'age' or 'age + 1'. Only the few name and age matches need more keys.
    age_buckets = F.explode(F.array("real_age", F.col("real_age") + 1))
    candidates_df = checkpoint_as_parquet(
        _filter_shared_keys(
            name_keys_df.withColumn("age", age_buckets), ["name", "age"]
        )
    )
    attributes_df = candidates_df.select(
        "oid",
        "name",
        "partial",
        "age",
        F.explode(F.array("mailbox", "plain_city")).alias("text"),
    )
    typo_keys = F.transform(
        _typo_hashes(F.col("text")),
        lambda typo_hash: F.struct(typo_hash.alias("detail")),
    )
    match_dfs = (
        _filter_shared_keys(name_keys_df, ["name", "mailbox"]),
        _filter_shared_keys(
            _explode_blocking_keys(attributes_df, typo_keys), ["name", "age", "detail"]
        ),
    )
    return (
        union_by_name(match_dfs)
        .filter(F.col("oid") != F.col("first_oid"))
        .select("oid", "first_oid")
        .distinct()
    )


def _typo_hashes(text: Column) -> Column:
    """Generate hashes such that two strings share one if and only if they differ by at most one typo."""

    def build_hashes_at(position: Column) -> Column:
        char, next_char = (F.substring(text, position + offset, 1) for offset in (0, 1))
        prefix_and_suffix = F.substring(text, 1, position - 1), F.substr(
            text, position + 2
        )
        transposition_hash = F.xxhash64(
            *prefix_and_suffix,
            F.least(char, next_char),
            F.greatest(char, next_char),
            -position,
        )
        return F.array(
            F.xxhash64(remove_char_at(text, position), position),
            F.xxhash64(text, position),
            transposition_hash,
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(text) + 1), build_hashes_at)
    )


def _name_blocking_keys(words: Column) -> Column:
    """Build blocking keys for the full name, its single-typo variants and, as ``partial`` keys, the name minus one word."""

    def build_key(*parts: Column, partial: bool = False) -> Column:
        return F.struct(
            F.xxhash64(*parts).alias("name"), F.lit(partial).alias("partial")
        )

    def build_word_keys(word: Column, index: Column) -> Column:
        other_words = F.concat(
            F.slice(words, 1, index), F.slice(words, index + 2, F.size(words))
        )
        typo_keys = F.transform(
            _typo_hashes(word), lambda typo_hash: build_key(other_words, typo_hash)
        )
        return F.when(
            F.size(words) > 2,
            F.array_append(typo_keys, build_key(other_words, partial=True)),
        ).otherwise(typo_keys)

    return F.array_prepend(
        F.flatten(F.transform(words, build_word_keys)), build_key(words)
    )


def _explode_blocking_keys(df: DataFrame, keys: Column) -> DataFrame:
    """Explode each row by its blocking ``keys``, keeping the first key and any shared with a different ``text``.

    Each key is a struct whose first field is its hash. Keys are generated per distinct text, and most are pruned.
    """
    distinct_texts_df = (
        df.select("text")
        .dropna()
        .repartition(get_shuffle_partitions(df), "text")
        .distinct()
    )
    all_keys_df = checkpoint_as_parquet(
        distinct_texts_df.select("text", F.posexplode(keys).alias("number", "key"))
    )
    all_keys_df = all_keys_df.withColumn(
        "hash", F.col("key")[all_keys_df.schema["key"].dataType.names[0]]
    )
    is_needed = (F.min("number") == 0) | (
        F.min(F.xxhash64("text")) < F.max(F.xxhash64("text"))
    )
    needed_hashes_df = (
        all_keys_df.groupBy("hash")
        .agg(is_needed.alias("needed"))
        .filter("needed")
        .select("hash")
    )
    filtered_keys_df = checkpoint_as_parquet(
        salted_join(
            all_keys_df, needed_hashes_df, ["hash"], "left_semi", spread_by=["text"]
        ).select("text", "key.*")
    )
    return salted_join(df, filtered_keys_df, ["text"], spread_by=["oid"])


def _filter_shared_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows that share ``keys`` with another document, adding the ``first_oid`` of their block.

    Partial keys match the corresponding full name, but not each other.
    """
    df = df.dropna(subset=list(keys))
    blocks_df = df.groupBy(*keys).agg(
        F.when(
            F.min("oid") < F.max("oid"), F.min(F.when(~F.col("partial"), F.col("oid")))
        ).alias("first_oid")
    )
    return salted_join(
        disable_broadcast(df),
        checkpoint_as_parquet(blocks_df.dropna()),
        keys,
        spread_by=["oid"],
    )


def _score_matches(matches_df: DataFrame, normalized_df: DataFrame) -> DataFrame:
    """Score each match between distinct ids, returning both directions with per-field comparison results."""
    name_counts_df = normalized_df.groupBy("mailbox").agg(
        F.count_distinct("words").alias("mailbox_names")
    )
    matched_customers_df = normalized_df.join(
        matches_df.select("oid").union(matches_df.select("first_oid")).distinct(),
        "oid",
        "left_semi",
    )
    matched_customers_df = salted_join(
        matched_customers_df, name_counts_df, ["mailbox"], "left", spread_by=["oid"]
    )
    attributes_df = checkpoint(
        matched_customers_df.select(
            "oid", F.struct(*matched_customers_df.drop("oid").columns)
        )
    )
    pairs_df = salted_join(
        matches_df,
        attributes_df.toDF("first_oid", "a"),
        ["first_oid"],
        spread_by=["oid"],
    )
    pairs_df = pairs_df.join(attributes_df.toDF("oid", "b"), "oid").filter(
        F.col("a.id") != F.col("b.id")
    )

    a, b = F.col("a"), F.col("b")

    def compare_field(field: str) -> Column:
        is_similar = F.levenshtein(a[field], b[field], 2) > 0
        return (
            F.when(a[field] == b[field], "same")
            .when(is_similar, "similar")
            .otherwise("different")
        )

    comparisons = {
        "name_match": F.when(a["words"] == b["words"], "same").otherwise("similar"),
        "mailbox_match": compare_field("mailbox"),
        "city_match": compare_field("plain_city"),
        "close_age": (F.abs(a["real_age"] - b["real_age"]) <= 1).eqNullSafe(True),
    }
    field_scores = {
        name: F.when(F.col(name) == "same", exact_weight)
        .when(F.col(name) == "similar", similar_weight)
        .otherwise(0)
        for name, (exact_weight, similar_weight) in _MATCH_WEIGHTS.items()
    }
    field_scores["mailbox_match"] /= F.log2(
        F.greatest(a["mailbox_names"], b["mailbox_names"], F.lit(2))
    )
    score = sum(
        field_scores.values(), F.col("close_age").cast("int") * _AGE_MATCH_WEIGHT
    )
    return (
        pairs_df.select(
            F.inline(F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b"))))
        )
        .withColumns(comparisons)
        .select(
            "a.id",
            F.round(score, 2).alias("score"),
            b["id"].alias("matched_id"),
            *comparisons,
            *(
                column
                for field in _DISPLAY_COLUMNS
                for column in (
                    a[field].alias(field),
                    b[field].alias(f"matched_{field}"),
                )
            ),
        )
    )
