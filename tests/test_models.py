"""Test the models against simple baselines on held-out sales, and with insufficient training data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import sale, make_sales_df
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.planning import collect_task_metrics, spark_settings
from tillbook.models.demand import forecast_product_demand
from tillbook.models.queries import FIRST_FORECAST_MONDAY, QUARTER_START
from tillbook.models.recommendations import recommend_products
from tillbook.models.repeat_purchase import predict_repeat_purchase
from tillbook.models.segments import segment_customers
from tillbook.sources.dataset import read_table


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return read_table(spark, data_dir, "sale_docs")


def as_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def filter_before_cutoff(sales, cutoff: date):
    return sales.where(F.col("date") < str(cutoff)).repartition(3)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_segments_are_compact_and_numbered_by_spend(sales):
    pdf = as_pandas(segment_customers(sales)).astype({"customer_total": float})
    log_features = np.log1p(pdf[["recency_days", "purchase_count", "customer_total"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert pdf.groupby("segment").customer_total.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == pdf.segment).mean() >= 0.98
    assert (
        squared_distances[pdf.index, pdf.segment - 1].sum()
        <= 0.35 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "prices, segments",
    [([9.0, 1.0, 9.0], [2, 1, 2]), ([9.0, 9.0], [1, 1]), ([9.0], [1])],
)
def test_customers_with_identical_features_share_a_segment(spark, prices, segments):
    sales = make_sales_df(
        spark,
        *(sale(n, customer_id=f"c{n}", price=price) for n, price in enumerate(prices)),
    )
    assert [
        row.segment for row in segment_customers(sales).orderBy("customer_id").collect()
    ] == segments


def test_all_segments_are_used_despite_identical_customers_and_an_outlier(spark):
    prices = [9.99] * 3000 + [10 + cents / 100 for cents in range(100)] + [1e8]
    sales = make_sales_df(
        spark,
        *(sale(n, customer_id=f"c{n}", price=price) for n, price in enumerate(prices)),
    )
    assert {row.segment for row in segment_customers(sales).collect()} == {
        1,
        2,
        3,
        4,
        5,
    }


def test_repeat_purchase_model_beats_recency_and_constant_baselines(sales, data_dir):
    predictions = predict_repeat_purchase(sales, QUARTER_START)
    expected_sql = """
        SELECT customer_id, count(*) FILTER (day < '2024-10-01') AS n,
               DATE '2024-10-01' - max(day) FILTER (day < '2024-10-01'),
               bool_or(day BETWEEN '2024-10-01' AND '2024-12-31')
        FROM dated_sales GROUP BY 1 HAVING n > 0
    """
    assert_same_rows(
        predictions.drop("probability"), fetch_sql_rows(expected_sql, data_dir)
    )
    pdf = as_pandas(predictions)
    assert pdf.probability.between(0, 1).all()
    recency_auc = area_under_curve(pdf.bought_again, -pdf.recency_days)
    assert area_under_curve(pdf.bought_again, pdf.probability) > recency_auc
    assert (
        (pdf.probability - pdf.bought_again) ** 2
    ).mean() < 0.6 * pdf.bought_again.var(ddof=0)

    without_holdout = predict_repeat_purchase(
        filter_before_cutoff(sales, QUARTER_START), QUARTER_START
    )
    assert_same_rows(
        without_holdout.drop("bought_again"), predictions.drop("bought_again")
    )


@pytest.mark.parametrize("first_day", ["2024-07-01", "2024-09-01"])
def test_repeat_purchase_model_learns_from_short_history(spark, test_data, first_day):
    recent_sales = read_table(spark, str(test_data / "sf0.1"), "sale_docs").where(
        F.col("date") >= first_day
    )
    recent_sales = recent_sales.unionByName(
        make_sales_df(spark, sale(-1, date="2001-01-01"))
    )
    predictions = predict_repeat_purchase(recent_sales, QUARTER_START)
    pdf = as_pandas(predictions)
    recency_auc = area_under_curve(pdf.bought_again, -pdf.recency_days)
    assert area_under_curve(pdf.bought_again, pdf.probability) > recency_auc - 0.02
    assert ((pdf.probability - pdf.bought_again) ** 2).mean() < pdf.bought_again.var(
        ddof=0
    )

    without_holdout = predict_repeat_purchase(
        filter_before_cutoff(recent_sales, QUARTER_START), QUARTER_START
    )
    assert_same_rows(
        without_holdout.drop("bought_again"), predictions.drop("bought_again")
    )


@pytest.mark.parametrize(
    "visits",
    [
        [("a", "2024-09-30")],
        [("a", "2024-01-01"), ("b", "2024-01-01"), ("b", "2024-08-01")],
        [("a", "0001-01-01"), ("b", "2024-06-30"), ("b", "2024-08-01")],
    ],
)
def test_sparse_history_yields_valid_probabilities(spark, visits):
    sales = make_sales_df(
        spark,
        *(
            sale(n, customer_id=buyer, date=day)
            for n, (buyer, day) in enumerate(visits)
        ),
    )
    rows = predict_repeat_purchase(sales, QUARTER_START).collect()
    assert len(rows) == len(dict(visits)) and all(
        0 <= row.probability <= 1 for row in rows
    )


def validate_and_collect_recommendations(recommendations, data_dir):
    """Validate the ranked lists and return each customer's recommended and most popular unpurchased products."""
    history = fetch_sql_rows(
        "SELECT DISTINCT customer_id, product FROM dated_sales WHERE day < '2024-10-01'",
        data_dir,
    )
    buyer_counts = Counter(product for _, product in history)
    purchased = defaultdict(set)
    recs = defaultdict(list)
    for buyer, product in history:
        purchased[buyer].add(product)
    for row in recommendations.orderBy("position").collect():
        recs[row.customer_id].append(row)
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    popular = {
        buyer: [product for product in ranking if product not in seen][:5]
        for buyer, seen in purchased.items()
    }

    assert recs.keys() <= purchased.keys()
    for buyer, seen in purchased.items():
        rows = recs[buyer]
        assert [row.position for row in rows] == list(range(1, len(popular[buyer]) + 1))
        assert len({row.product for row in rows} & (buyer_counts.keys() - seen)) == len(
            rows
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        buyer: [row.product for row in rows] for buyer, rows in recs.items()
    }, popular


def test_recommendations_hit_twice_as_often_as_popularity_baseline(sales, data_dir):
    recommendations = recommend_products(sales, QUARTER_START)
    holdout = set(
        fetch_sql_rows(
            "SELECT customer_id, product FROM dated_sales WHERE day >= '2024-10-01'",
            data_dir,
        )
    )
    hits, baseline_hits = (
        sum(
            (buyer, product) in holdout
            for buyer, products in recs.items()
            for product in products
        )
        for recs in validate_and_collect_recommendations(recommendations, data_dir)
    )
    assert hits > 2 * baseline_hits
    assert_same_rows(
        recommend_products(filter_before_cutoff(sales, QUARTER_START), QUARTER_START),
        recommendations,
    )


def test_popular_product_is_recommended_to_customers_who_have_not_bought_it(spark):
    staple = [sale(n, customer_id=f"c{n}", product="Staple") for n in range(30)]
    niche = [
        sale(30, product="Desk"),
        sale(31, product="Lamp", date="2024-02-01"),
        sale(32, customer_id="new"),
    ]
    recs = recommend_products(
        make_sales_df(spark, *staple, *niche), QUARTER_START
    ).where("customer_id = 'new'")
    assert_same_rows(recs.select("position", "product"), [(1, "Staple"), (2, "Lamp")])


def test_recommends_all_subsequent_purchases_for_each_product_in_large_basket(spark):
    basket = [f"early {n}" for n in range(8)]
    later = [f"later {n}" for n in range(15)]
    purchase_dates = dict.fromkeys(basket, "2024-01-01") | dict.fromkeys(
        later, "2024-02-01"
    )
    rows = [
        (f"c{n}", product, day)
        for n in range(200)
        for product, day in purchase_dates.items()
    ]
    rows += [(f"other {n}", f"popular {n % 15}", "2024-01-01") for n in range(3300)]
    rows += [(product, product, "2024-03-01") for product in basket]
    sales = make_sales_df(
        spark,
        *(
            sale(n, customer_id=c, product=p, date=day)
            for n, (c, p, day) in enumerate(rows)
        ),
    )
    recs = recommend_products(sales, QUARTER_START, k=15, slab_cells=300).where(
        F.col("customer_id").isin(basket)
    )
    assert_same_rows(
        recs.select("customer_id", "product"),
        [(buyer, name) for buyer in basket for name in later],
    )


def test_recommendation_shuffle_volume_does_not_scale_with_partition_count(spark):
    purchases = (
        np.random.default_rng(0).integers([600, 200, 28], size=(18_000, 3)).tolist()
    )
    rows = [
        dict(customer_id=f"c{c}", product=f"p{p}", date=f"2024-01-{day + 1:02}")
        for c, p, day in purchases
    ]
    sales = make_sales_df(spark, *(sale(n, **row) for n, row in enumerate(rows)))
    results = []

    def measure_shuffle_volume(num_partitions: int) -> int:
        with spark_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return collect_task_metrics(
                spark,
                lambda: results.append(
                    set(recommend_products(sales, QUARTER_START).collect())
                ),
            ).moved

    assert measure_shuffle_volume(48) < 1.5 * measure_shuffle_volume(4)
    assert results[0] == results[1] and len(results[0]) == 5 * 600


def test_every_customer_gets_all_available_recommendations_up_to_k(
    spark, awkward_dir, large_run
):
    recommendations = recommend_products(
        read_table(spark, awkward_dir, "sale_docs"), QUARTER_START
    )
    recs, _ = validate_and_collect_recommendations(recommendations, awkward_dir)
    assert {len(products) == 5 for products in recs.values()} == {True, False}


def test_forecast_beats_naive_last_week_baseline(sales, data_dir):
    forecast = forecast_product_demand(sales, FIRST_FORECAST_MONDAY)
    expected_sql = """
        SELECT product, DATE '2024-09-30' + 7 * ahead::INTEGER AS week_start,
               coalesce(sum(quantity) FILTER (day - week_start BETWEEN 0 AND 6), 0),
               coalesce(sum(quantity) FILTER (day BETWEEN '2024-09-23' AND '2024-09-29'), 0)
        FROM (SELECT *, unnest(range(4)) AS ahead FROM dated_sales)
        GROUP BY ALL HAVING min(day) < '2024-09-30'
    """
    expected = fetch_sql_rows(expected_sql, data_dir)
    assert_same_rows(forecast.drop("forecast_units"), [row[:3] for row in expected])
    pdf = as_pandas(forecast)
    assert (pdf.forecast_units >= 0).all()
    assert (pdf.forecast_units - pdf.actual_units).abs().sum() < 0.85 * sum(
        abs(row[2] - row[3]) for row in expected
    )

    without_holdout = forecast_product_demand(
        filter_before_cutoff(sales, FIRST_FORECAST_MONDAY), FIRST_FORECAST_MONDAY
    )
    assert_same_rows(
        without_holdout.drop("actual_units"), forecast.drop("actual_units")
    )


def test_forecast_follows_yearly_seasonality_and_ignores_outlier_week(spark):
    units = (
        {week: 10 for week in range(-70, 0)}
        | {week: 20 for week in range(-52, -48)}
        | {-2: 900}
    )
    by_date = {
        str(FIRST_FORECAST_MONDAY + timedelta(weeks=week)): count
        for week, count in units.items()
    }
    sales = make_sales_df(
        spark,
        *(
            sale(n, date=day, quantity=count)
            for n, (day, count) in enumerate(by_date.items())
        ),
    )
    forecast = forecast_product_demand(sales, FIRST_FORECAST_MONDAY).collect()
    assert [row.forecast_units for row in forecast] == pytest.approx([20] * 4)
