"""Test that models beat simple baselines on holdout data without label leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.models import outcomes, product_types
from starloom.queries import models
from starloom.sources.archive import Archive
from starloom.sources.feeds import FEEDS
from tests.support.frames import to_multiset
from tests.support.sql import select


@pytest.fixture
def messy_feeds(spark, messy_dir):
    archive = Archive(spark, messy_dir)
    return {name: archive[name] for name in FEEDS}


def area_under_curve(labels_and_scores):
    labels, scores = map(np.array, zip(*labels_and_scores, strict=True))
    positive_ranks = pd.Series(scores).rank()[labels]
    return (positive_ranks.mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_delay_model_beats_promised_days_baseline(spark, sample_dir):
    baseline = select(
        sample_dir,
        """SELECT order_id, coalesce(delay_minutes > 0, false), -coalesce(promised_days, 0)
        FROM last_orders LEFT JOIN last_delays USING (order_id) WHERE day >= DATE '2023-07-01'""",
    )
    predictions = models.predict_order_delay(spark, sample_dir).collect()
    assert to_multiset(row[:-1] for row in predictions) == to_multiset(
        row[:-1] for row in baseline
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert area_under_curve(r[-2:] for r in predictions) > area_under_curve(
        r[-2:] for r in baseline
    )


def test_uptake_model_beats_discount_size_baseline(spark, sample_dir):
    baseline = select(
        sample_dir,
        """SELECT source_file, source_row, order_id, campaign_id, availed <> 0, coalesce(size, 0)
        FROM transactional_campaign_data LEFT JOIN (
            SELECT DISTINCT ON (campaign_id) campaign_id, try_cast(number_text AS DOUBLE) AS size
            FROM campaign_rows ORDER BY source_file DESC, source_row DESC
        ) USING (campaign_id)
        WHERE availed IS NOT NULL AND delivered_on >= DATE '2023-07-01'""",
    )
    predictions = models.predict_campaign_uptake(spark, sample_dir).collect()
    assert to_multiset(row[:-1] for row in predictions) == to_multiset(
        row[:-1] for row in baseline
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert area_under_curve(r[-2:] for r in predictions) > area_under_curve(
        r[-2:] for r in baseline
    )


def test_holdout_labels_do_not_leak_into_predictions(messy_feeds):
    def predict_probabilities(feeds):
        predictions_df = outcomes.predict_offer_uptake(
            feeds, models.NEW_ORDERS_START_DATE
        )
        return [
            row.probability
            for row in predictions_df.orderBy("source_file", "source_row").collect()
        ]

    is_holdout = F.col("delivered_on") >= models.NEW_ORDERS_START_DATE
    relabelled_df = messy_feeds["transactional_campaign_data"].withColumn(
        "availed", F.col("availed") * F.when(is_holdout, 0).otherwise(1)
    )
    relabelled_feeds = messy_feeds | {"transactional_campaign_data": relabelled_df}
    assert predict_probabilities(relabelled_feeds) == pytest.approx(
        predict_probabilities(messy_feeds), abs=1e-6
    )


@pytest.mark.parametrize(
    "first_new_day", [date(2000, 1, 1), models.NEW_ORDERS_START_DATE]
)
def test_delay_model_scores_orders_without_training_data_or_positive_labels(
    messy_feeds, first_new_day
):
    no_delay_feeds = messy_feeds | {
        "order_delays": messy_feeds["order_delays"].limit(0)
    }
    predictions = outcomes.predict_delays(no_delay_feeds, first_new_day).collect()
    assert predictions
    assert all(0 <= row.probability <= 0.5 for row in predictions)


def test_product_type_model_meets_accuracy_threshold(spark, sample_dir):
    expected = select(
        sample_dir,
        """SELECT product_id, nullif(lower(trim(product_type, ' ')), '') AS listed
        FROM last_products WHERE listed IS NULL OR delivered_on >= DATE '2023-01-01'""",
    )
    predictions = models.fill_product_types(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(expected)
    assert all(row.predicted_type for row in predictions)
    assert (
        np.mean([label == prediction for _, label, prediction in predictions if label])
        >= 0.8
    )


def test_predicted_type_is_null_without_training_data(messy_feeds):
    predictions = product_types.predict_types(messy_feeds, date(2000, 1, 1)).collect()
    assert {row.predicted_type for row in predictions} == {None}


def test_customer_clusters_are_compact(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT user_id, (SELECT max(day) FROM last_orders) - max(day),
            count(DISTINCT order_id), count(source_row)
        FROM last_orders LEFT JOIN line_item_data_products USING (order_id)
        WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id""",
    )
    rows = models.cluster_customers(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)

    features, segments = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert assigned_sq_distances.sum() <= (features**2).sum() / 2


def split_purchases_at_cutoff(data_dir):
    """Return each user's purchased products, split into before and on or after the cutoff date."""
    purchases_by_split = {True: defaultdict(set), False: defaultdict(set)}
    for user, product, is_train in select(
        data_dir,
        """SELECT user_id, product_id, day < DATE '2023-07-01'
        FROM baskets JOIN last_orders USING (order_id) WHERE user_id NOT NULL AND day NOT NULL""",
    ):
        purchases_by_split[is_train][user].add(product)
    return purchases_by_split[True], purchases_by_split[False]


def get_recommendations_by_user(spark, data_dir):
    recommendations = defaultdict(list)
    for row in (
        models.recommend_products(spark, data_dir).orderBy("product_rank").collect()
    ):
        recommendations[row.user_id].append(row)
    return recommendations


def test_recommendations_are_unseen_products_ranked_by_score(spark, data_dir):
    train, _ = split_purchases_at_cutoff(data_dir)
    products = set().union(*train.values())
    recommendations = get_recommendations_by_user(spark, data_dir)
    assert recommendations.keys() <= train.keys()
    for user, purchased in train.items():
        rows, expected_count = recommendations[user], min(10, len(products - purchased))
        assert [row.product_rank for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_id for row in rows} & (products - purchased))
            == expected_count
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.product_id))


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train, holdout = split_purchases_at_cutoff(sample_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular_products = [product for product, _ in buyer_counts.most_common()]
    model_hits = baseline_hits = 0
    for user, rows in get_recommendations_by_user(spark, sample_dir).items():
        model_hits += bool(holdout[user] & {row.product_id for row in rows})
        baseline_hits += bool(
            holdout[user]
            & set([p for p in popular_products if p not in train[user]][:10])
        )
    assert model_hits > 1.5 * baseline_hits
