"""Column profiling and price outlier detection."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.money import exact_micros, finite_or_null, null_to_zero
from tillbook.functions.numbers import shifted_decimal
from tillbook.functions.text import is_blank
from tillbook.operators.frames import create_literal_df, union_by_name
from tillbook.operators.joins import salted_join
from tillbook.operators.quantiles import get_values_at_ranks
from tillbook.quality.validation import valid_sales
from tillbook.scratch import checkpoint_as_parquet

OUTLIER_FACTOR = 5


def profile_fields(documents: DataFrame, schema: StructType) -> DataFrame:
    """Compute each field's row, null, exact distinct and blank counts, top value frequency, minimum and maximum.

    For string fields, the minimum and maximum are lengths. All fields are profiled in one scan.
    """

    def to_value_struct(field: StructField) -> Column:
        is_text = isinstance(field.dataType, StringType)
        text = F.col(field.name) if is_text else F.lit(None).cast("string")
        number = (
            F.lit(None).cast("double")
            if is_text
            else finite_or_null(F.col(field.name).cast("double"))
        )
        index = F.lit(schema.names.index(field.name))
        return F.struct(
            index.alias("index"), text.alias("text"), number.alias("number")
        )

    value_counts = (
        documents.select(F.inline(F.array(*map(to_value_struct, schema))))
        .groupBy("index", "text", "number")
        .count()
    )
    zero_counts = create_literal_df(
        documents.sparkSession,
        [(i, 0) for i in range(len(schema))],
        "index int, count bigint",
    )

    count = F.col("count")
    length_or_value = F.coalesce(F.length("text").cast("double"), "number")
    profile = (
        union_by_name([value_counts, zero_counts])
        .groupBy("index")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(length_or_value.isNull(), count)).alias("null_count"),
            F.count(length_or_value).alias("distinct_count"),
            null_to_zero(F.max(F.when(length_or_value.isNotNull(), count))).alias(
                "top_count"
            ),
            null_to_zero(F.sum(F.when(is_blank("text"), count))).alias("blank_count"),
            F.min(length_or_value).alias("min_value"),
            F.max(length_or_value).alias("max_value"),
        )
    )
    return profile.select(F.lit(schema.names)[F.col("index")].alias("field"), "*").drop(
        "index"
    )


def find_price_outliers(sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find valid sales priced more than ``factor`` times above ('high') or below ('low') their product's exact median."""
    valid_df = valid_sales(sales).select("oid", "id", "product", "price")
    median_bounds = get_values_at_ranks(
        valid_df, ["product"], "price", lambda n: {"lower": n / 2, "upper": (n + 1) / 2}
    )
    lower, upper, price, median = map(
        F.col, ["lower", "upper", "price", "median_price"]
    )
    sum_micros = exact_micros(F.lit(1), lower) + exact_micros(F.lit(1), upper)
    medians = median_bounds.withColumn(
        "median_price", F.coalesce(sum_micros / 2e6, lower + (upper - lower) / 2)
    )

    def classify_price(price: Column, median: Column) -> Column:
        return F.when(price > median * factor, "high").when(
            price * factor < median, "low"
        )

    def to_scaled_decimal(number: Column) -> Column:
        # Clamp to 1e-28 so that a lower median value that would round to zero still breaks a tie.
        return F.greatest(
            shifted_decimal(number, -F.floor(F.log10(upper)), 28),
            F.lit(Decimal("1e-28")),
        )

    # Compare as doubles, except near a threshold, where scaled decimals preserve precision at any magnitude.
    is_near_threshold = (
        F.abs(F.greatest(price / median, median / price) / factor - 1) < 1e-12
    )
    exact_direction = F.when(
        is_near_threshold,
        classify_price(
            2 * to_scaled_decimal(price),
            to_scaled_decimal(lower) + to_scaled_decimal(upper),
        ),
    )
    return (
        salted_join(
            valid_df, checkpoint_as_parquet(medians), ["product"], spread_by=["oid"]
        )
        .select(
            "oid",
            "id",
            "product",
            price,
            median,
            exact_direction.otherwise(classify_price(price, median)).alias("direction"),
        )
        .filter(F.col("direction").isNotNull())
    )
