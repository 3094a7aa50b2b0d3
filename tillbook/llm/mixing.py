"""Mix sources to target weights by resampling whole documents.

All documents in a source have the same expected number of copies, set by the source's target. The integer part
is kept and the fractional parts are rounded jointly by pivotal sampling (``pivotal.py``), so each source is within
half a document of its target. Sources are never collected to the driver, so they can be as numerous as web hosts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import WORD, materialize, unused_column_name, text_or_empty
from tillbook.llm.keys import KeyedDocuments
from tillbook.llm.pivotal import pivotal_sample
from tillbook.operators.joins import join_on, salted_join
from tillbook.operators.ranking import with_position, with_running_totals


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources in code point order and nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "long"
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return sources.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and its number of ``copies``.

    The budget, ``share`` of the total word count, is allocated by ``weights`` (``source``, ``weight``; unlisted
    sources get 0). Targets are capped at ``max_copies`` times the source size, and the excess is redistributed.
    Null is treated as a regular source. Texts without words get no copies. Duplicate rows count as separate
    documents, so their copy counts may differ by one.
    The plan is deterministic for a given input and ``seed``, regardless of partitioning.
    Texts are not truncated, empty input gives empty output, and output columns overwrite those of the same name.
    """
    keyed = KeyedDocuments(docs, F.col("source"))
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize(
        docs.groupBy(keyed.key.alias("document"), "source", size).agg(
            F.count("*").alias("rows")
        )
    )
    n_words = F.col("size") * F.col("rows")
    sources = doc_sizes.groupBy("source").agg(F.sum(n_words).alias("source_size"))
    targets = compute_source_targets(sources, weights, share, max_copies)
    doc_targets = materialize(
        salted_join(
            doc_sizes, targets, ["source"], spread_by=["document"], nulls_match=True
        )
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    # Pool extra copies across a document's duplicate rows: assign the integer part and sample only the remainder.
    expected_extra = (sampling_rate % 1) * F.col("rows")
    units = doc_targets.select("source", "document", "size", expected_extra % 1).toDF(
        "group", "unit", "size", "fraction"
    )
    sampled = pivotal_sample(units, seed).select(
        F.col("unit").alias("document"), F.lit(1).alias("extra")
    )
    n_extra = F.floor(expected_extra) + F.coalesce("extra", F.lit(0))
    copies = F.struct(
        F.floor(sampling_rate).alias("each"), n_extra.alias("n_extra")
    ).alias("copies")
    plan = doc_targets.join(sampled, "document", "left").select(
        "document", "size", "source_size", "target", copies
    )

    rank = unused_column_name(docs)
    if doc_sizes.filter(F.col("rows") > 1).isEmpty():
        ranked = keyed.attach(plan).withColumn(rank, F.lit(1))
    else:
        ranked = keyed.attach_ranked(plan, rank)
    has_extra = F.col(rank) <= F.col("copies.n_extra")
    return ranked.withColumn(
        "copies", (F.col("copies.each") + has_extra.cast("int")).cast("int")
    ).drop(rank)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, adding a one-based ``copy`` index."""
    return plan.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return ``source``, ``source_size`` and a ``target`` word count allocated by water-filling.

    Sources saturate in order of their cap-to-weight ratio. For each source, capping all earlier ones gives a
    candidate level: remaining words per unit of remaining weight. The highest candidate is the correct level.
    """
    weighted = materialize(
        join_on(
            sources,
            weights.select("source", "weight"),
            ["source"],
            "left",
            nulls_match=True,
        ).select(
            "source",
            "source_size",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            (max_copies * F.col("source_size")).alias("cap"),
        )
    )
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    cap, weight = F.col("cap"), F.col("weight")
    levels = with_running_totals(
        weighted.filter(weight > 0), ["cap", "weight"], [cap / weight, "source"]
    ).select(
        (budget - F.col("running_cap") + cap).alias("words"),
        (F.col("overall_weight") - F.col("running_weight") + weight).alias("weight"),
    )
    words_left, weight_left = levels.orderBy(
        F.desc(F.col("words") / weight)
    ).first() or (0.0, 1.0)
    return weighted.select(
        "source",
        "source_size",
        F.least(cap, words_left * weight / weight_left).alias("target"),
    )
