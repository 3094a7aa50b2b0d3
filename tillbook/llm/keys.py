"""Document keys: operators process keyed texts, and their results are joined back to the input rows by key.

Duplicate texts with different ids get different keys, so they do not cause skew. Only rows with the same
id and text (for example, both null) share a key, and hash partitioning cannot split them. Hot keys that
would overload a task are deduplicated before processing, and their rows get row ids for the join back.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import materialize, unused_column_name, text_or_empty
from tillbook.operators.joins import find_hot_keys, salted_join
from tillbook.operators.ranking import with_position

DOCUMENT_KEY = "struct<doc_id: bigint, content: bigint>"


class KeyedDocuments:
    """Documents with a non-null join ``key``: the id plus a hash of the text and ``extra_key_cols``."""

    def __init__(self, docs: DataFrame, *extra_key_cols: Column):
        self.key = _key(*extra_key_cols)
        self._docs = docs
        self._is_hot = _hot_key_condition(docs)

    def texts(self, *extra_cols: Column) -> DataFrame:
        """Select ``document``, ``text``, ``extra_cols`` and ``copies`` (the input row count). Keys may repeat."""
        columns = [self.key.alias("document"), "text", *extra_cols]
        copies = F.lit(1).cast("long").alias("copies")
        if self._is_hot is None:
            return self._docs.select(*columns, copies)
        hot_counts = materialize(
            self._docs.filter(self._is_hot).groupBy(*columns).count()
        )
        return (
            self._docs.filter(~self._is_hot).select(*columns, copies).union(hot_counts)
        )

    def told_apart(self, name: str) -> DataFrame:
        """Add a salt column ``name`` that holds a unique row id for hot keys and 0 otherwise."""
        df = self._docs.withColumn(name, F.lit(0).cast("long"))
        if self._is_hot is None:
            return df
        return df.filter(~self._is_hot).union(
            _with_row_id(df.filter(self._is_hot), name)
        )

    def attach(self, results: DataFrame, onto: DataFrame | None = None) -> DataFrame:
        """Left join the documents to ``results``, which must have at most one row per ``document`` key.

        Pass ``onto`` to use a filtered or enriched version of the documents instead.
        """
        joined, is_first_col = self._join(
            self._docs if onto is None else onto, results, F.lit(0)
        )
        return joined.drop(is_first_col)

    def attach_verdicts(self, dedup_results: DataFrame) -> DataFrame:
        """Join deduplication results like ``attach``, marking at most one row per key as ``kept``."""
        joined, is_first_col = self._join(
            self._docs, dedup_results, self._order(dedup_results)
        )
        return joined.withColumn("kept", F.col("kept") & F.col(is_first_col)).drop(
            is_first_col
        )

    def attach_ranked(self, results: DataFrame, rank: str) -> DataFrame:
        """Join like ``attach``, adding a one-based row number per key in ``rank``, independent of partitioning."""
        docs = self._docs.withColumn(rank, F.lit(0))
        order = self._order(results)
        key = unused_column_name(docs)
        keyed = docs.withColumn(key, self.key).drop(*results.drop("document").columns)
        results = results.withColumnRenamed("document", key)
        non_hot = keyed if self._is_hot is None else keyed.filter(~self._is_hot)
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(order))
        joined = non_hot.join(results, key, "left").withColumn(
            rank, row_number.cast("long")
        )
        if self._is_hot is not None:
            joined = joined.unionByName(
                _join_and_rank_hot_keys(
                    keyed.filter(self._is_hot), results, key, order, rank
                )
            )
        return joined.drop(key)

    def _order(self, results: DataFrame) -> Column:
        """Build a tie-breaker for rows that share a key, using the columns in which they can still differ."""
        tiebreak_cols = self._docs.drop(
            "text", *results.drop("document").columns
        ).columns
        return F.to_json(F.struct(*map(_quote_identifier, tiebreak_cols)))

    def _join(
        self, docs: DataFrame, results: DataFrame, order: Column
    ) -> tuple[DataFrame, str]:
        """Return the joined DataFrame and the name of a column that flags the first row per key by ``order``."""
        key = unused_column_name(docs)
        keyed = docs.withColumn(key, self.key).drop(*results.drop("document").columns)
        results = results.withColumnRenamed("document", key)
        is_first_col = unused_column_name(keyed)
        non_hot = keyed if self._is_hot is None else keyed.filter(~self._is_hot)
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(order))
        joined = non_hot.join(results, key, "left").withColumn(
            is_first_col, row_number == 1
        )
        if self._is_hot is not None:
            joined = joined.unionByName(
                _join_hot_keys(
                    keyed.filter(self._is_hot), results, key, order, is_first_col
                )
            )
        return joined.drop(key), is_first_col


def _key(*cols: Column) -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(), *cols).alias("content"),
    )


def _hot_key_condition(docs: DataFrame) -> Column | None:
    """Return a predicate for hot (id, text) keys, or None if there are none. Scans text only if an id is hot."""
    hot_keys = find_hot_keys(docs, ["doc_id"]) and find_hot_keys(
        docs.select(_key().alias("document")), ["document"]
    )
    return F.xxhash64(_key()).isin(*chain(*hot_keys.values())) if hot_keys else None


def _join_hot_keys(
    df: DataFrame, results: DataFrame, key: str, order: Column, is_first_col: str
) -> DataFrame:
    """Join hot keys with salting. An aggregate finds each key's first row, avoiding a skewed window partition."""
    df = _with_row_id(df, is_first_col)
    first_id_col = unused_column_name(df)
    first_ids = df.groupBy(key).agg(
        F.min(F.struct(order, is_first_col))[is_first_col].alias(first_id_col)
    )
    joined = salted_join(
        df,
        materialize(first_ids.join(results, key, "left")),
        [key],
        spread_by=[is_first_col],
    )
    return joined.withColumn(
        is_first_col, F.col(is_first_col) == F.col(first_id_col)
    ).drop(first_id_col)


def _join_and_rank_hot_keys(
    df: DataFrame, results: DataFrame, key: str, order: Column, rank: str
) -> DataFrame:
    """Join hot keys with salting and rank their rows with a distributed sort, avoiding a skewed window partition."""
    row_id = unused_column_name(df)
    df = _with_row_id(df.drop(rank), row_id)
    positions = with_position(
        df.select(key, order.alias("order"), row_id), [key, "order", row_id], "long"
    )
    starts = positions.groupBy(key).agg(F.min("position").alias(rank))
    positions = positions.select(
        key, F.struct(F.col(row_id).alias("row"), "position").alias(row_id)
    )
    ranked = salted_join(
        positions,
        materialize(starts.join(results, key, "left")),
        [key],
        spread_by=[row_id],
    )
    ranked = ranked.withColumns(
        {
            rank: F.col(row_id)["position"] - F.col(rank) + 1,
            row_id: F.col(row_id)["row"],
        }
    )
    return df.join(ranked.drop(key), row_id).drop(row_id)


def _with_row_id(df: DataFrame, name: str) -> DataFrame:
    # Materialize so that row ids stay stable across task retries.
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
