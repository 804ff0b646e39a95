"""Tests that evaluate the models on held-out data using independently computed metrics."""

from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows, run_sql, write_tables
from tillroll.functions.sql import DATED_FACTS
from tillroll.plans import models
from tillroll.plans.models.categories import (
    predict_categories,
    train_category_classifier,
)
from tillroll.plans.models.demand import fit_demand

PRODUCT_TEXT_SCHEMA = "product_name string, product_description string"


def test_category_classifier_beats_majority_class_baseline(spark, large_tables, lake):
    products = models.product_category_fill(spark, large_tables, lake.folder).collect()
    train_label_counts = Counter(
        row.label for row in products if row.label and not row.held_out
    )
    held_out = [row for row in products if row.held_out]
    accuracy = np.mean([row.predicted_category == row.label for row in held_out])
    baseline_accuracy = np.mean(
        [row.label == train_label_counts.most_common(1)[0][0] for row in held_out]
    )
    assert accuracy >= baseline_accuracy + 0.15
    assert {row.predicted_category for row in products} <= set(train_label_counts)
    assert lake.read("category_accuracy").first().accuracy == pytest.approx(accuracy)


def test_training_excludes_held_out_labels_and_saved_model_predicts(
    spark, tmp_path, lake
):
    products = {
        1: ("bone", " Toy"),
        2: ("oats", "FOOD"),
        3: (None, ""),
        5: ("oats", "Cage"),
    }
    sales = [
        {
            "sale_product_id": product_id,
            "product_name": name,
            "product_category": category,
        }
        for product_id, (name, category) in products.items()
    ]
    tables_dir = write_tables(tmp_path / "tables", flat_sales=sales)
    predictions = collect_sorted_rows(
        models.product_category_fill(spark, tables_dir, lake.folder)
    )
    assert predictions[2][:3] == (3, None, False) and predictions[2][3] in (
        "toy",
        "food",
    )
    assert predictions[3] == (5, "cage", True, "food")

    unseen_df = create_df(
        spark, f"product_id long, {PRODUCT_TEXT_SCHEMA}", [(9, None, "A bone.")]
    )
    assert (
        predict_categories(lake.read("category_model"), unseen_df)
        .first()
        .predicted_category
        == "toy"
    )


def test_category_classifier_distinguishes_thousands_of_labels(spark):
    words = ["".join(letters) for letters in product("abcdefghijklmnopq", repeat=3)]
    rows = [
        (product_id, f"common {word}", None, word)
        for product_id, word in enumerate(words)
    ]
    products_df = create_df(
        spark, f"product_id long, {PRODUCT_TEXT_SCHEMA}, label string", rows
    )
    predictions_df = predict_categories(
        train_category_classifier(products_df), products_df.where("product_id < 60")
    )
    assert [
        row.predicted_category for row in sorted(predictions_df.collect())
    ] == words[:60]


def test_demand_fit_returns_nulls_for_constant_price_rating_or_quantity(spark):
    sales_df = spark.range(9_000, numPartitions=8).selectExpr(
        "array('price', 'rating', 'units')[int(id % 3)] AS product_category",
        "cast(if(id % 3 = 0, 19.99, 1 + id % 37) AS decimal(10,2)) AS product_price",
        "cast(if(id % 3 = 1, 4.9, 1 + id % 41 / 10) AS decimal(3,1)) AS product_rating",
        "int(if(id % 3 = 2, 7, 1 + id % 11)) AS sale_quantity",
    )
    null_flags = {
        row.category: [value is None for value in row[2:]]
        for row in fit_demand(sales_df).collect()
    }
    assert null_flags == {
        "price": [True] * 4,
        "rating": [True] * 4,
        "units": [False, False, False, True],
    }


def test_customer_segments_form_compact_clusters(spark, sample_tables, lake):
    customers = (
        models.customer_segments(spark, sample_tables, lake.folder)
        .toArrow()
        .to_pandas()
    )
    total_spent = customers.total_spent.clip(lower=0)
    features = np.c_[
        customers.recency_days, np.log1p(customers.fact_count), np.log1p(total_spent)
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[range(len(features)), customers.segment].sum()
        <= 0.4 * (features**2).sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == customers.segment) >= 0.9
    assert np.allclose(
        [row[2:] for row in collect_sorted_rows(lake.read("segment_centres"))],
        centroids,
    )


def test_forecast_beats_country_mean_baseline(spark, large_tables, lake):
    sales_sql = f"""
        SELECT store_country, revenue, full_date, max(full_date) OVER () - 28 AS known_until,
               known_until - min(full_date) OVER () + 1 AS days
        FROM {DATED_FACTS} JOIN dim_store USING (store_id) WHERE store_country IS NOT NULL
    """
    revenue_expr = "coalesce(sum(revenue), 0)::DOUBLE"
    train_means_sql = f"""
        SELECT store_country, {revenue_expr} / max(days) FROM ({sales_sql})
        WHERE full_date <= known_until GROUP BY ALL
    """
    daily_revenue_sql = f"SELECT store_country, full_date, {revenue_expr} FROM ({sales_sql}) GROUP BY ALL"
    train_means = dict(collect_sorted_rows(run_sql(large_tables, train_means_sql)))
    daily_revenue = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(large_tables, daily_revenue_sql))
    }

    forecasts = collect_sorted_rows(
        models.country_revenue_forecast(spark, large_tables, lake.folder)
    )
    assert Counter(row[0] for row in forecasts) == dict.fromkeys(train_means, 28)
    assert all(
        row[2] == daily_revenue.get(row[:2], 0) and 0 <= row[3] < np.inf
        for row in forecasts
    )
    model_sse = sum((forecast - actual) ** 2 for _, _, actual, forecast in forecasts)
    baseline_sse = sum(
        (train_means[country] - actual) ** 2 for country, _, actual, _ in forecasts
    )
    assert model_sse <= 0.85 * baseline_sse
    assert tuple(lake.read("forecast_errors").first()) == pytest.approx(
        (model_sse, baseline_sse)
    )


def split_purchases(tables_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Split each customer's purchased products into training and held-out (last 90 days) sets."""
    query = f"""
        SELECT DISTINCT full_date > max(full_date) OVER () - 90, customer_id, product_id
        FROM {DATED_FACTS} WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    """
    purchases = defaultdict(set), defaultdict(set)
    for is_held_out, customer, product in collect_sorted_rows(
        run_sql(tables_dir, query)
    ):
        purchases[is_held_out][customer].add(product)
    return purchases


def validate_recommendations(spark, tables_dir: str, output_dir: str) -> dict[int, set]:
    train_purchases, _ = split_purchases(tables_dir)
    known_products = set().union(*train_purchases.values())
    recommendations = {customer: [] for customer in train_purchases}
    for customer, *entry in collect_sorted_rows(
        models.product_recommendations(spark, tables_dir, output_dir)
    ):
        recommendations[customer].append(entry)
    for customer, entries in recommendations.items():
        products = {entry[1] for entry in entries}
        scores = [entry[2] for entry in entries]
        assert [entry[0] for entry in entries] == list(range(1, len(products) + 1))
        assert len(products) == min(
            5, len(known_products) - len(train_purchases[customer])
        )
        assert products <= known_products and not products & train_purchases[customer]
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {
        customer: {entry[1] for entry in entries}
        for customer, entries in recommendations.items()
    }


def test_recommendation_hit_rate_is_at_least_popularity_baseline(
    spark, large_tables, lake
):
    recommendations = validate_recommendations(spark, large_tables, lake.folder)
    train_purchases, held_out_purchases = split_purchases(large_tables)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    for customer, purchased in train_purchases.items():
        best_sellers = set(
            islice(
                (product for product in popularity_ranking if product not in purchased),
                5,
            )
        )
        hits["model"] += bool(recommendations[customer] & held_out_purchases[customer])
        hits["most_bought"] += bool(best_sellers & held_out_purchases[customer])
    assert hits["model"] >= hits["most_bought"]
    assert (
        dict(lake.read("recommendation_hit_rates").select("method", "hits").collect())
        == hits
    )


def test_recommends_remaining_products_when_customer_bought_nearly_all(
    spark, rough_tables, lake, as_if_large
):
    assert validate_recommendations(spark, rough_tables, lake.folder)


@pytest.mark.parametrize(
    "job",
    [
        models.product_category_fill,
        models.customer_segments,
        models.country_revenue_forecast,
    ],
)
def test_model_handles_dirty_and_empty_tables(spark, rough_tables, empty_tables, job):
    predictions = [row[-1] for row in job(spark, rough_tables).collect()]
    assert predictions and None not in predictions
    assert job(spark, empty_tables).isEmpty()
