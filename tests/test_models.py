"""Tests for model coverage, holdout performance and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit

from footfall.functions.times import DAY
from footfall.models import anomalies, audience, forecast, purchases, recommendations
from footfall.queries import predictions
from footfall.queries.inputs import load_history_events
from footfall.queries.runs import CLEAN_EVENTS_SQL
from footfall.sinks.scratch import stage
from tests.support import (
    assert_same_rows,
    cleaned,
    event,
    collect_sorted_rows,
    run_sql,
    measure_shuffle_sizes,
)


class History:
    """A data directory's cleaned events in pandas. Only ``realistic`` data has learnable signal."""

    def __init__(self, folder, realistic):
        columns, rows = run_sql(folder, CLEAN_EVENTS_SQL)
        self.folder, self.realistic = folder, realistic
        self.events = pd.DataFrame(rows, columns=columns)
        self.test_start = self.events.event_date.max() - timedelta(days=6)
        self.events["tested"] = self.events.event_date >= self.test_start
        self.of_users = self.events[self.events.user_id != "unknown_user"]
        self.of_sessions = self.events[self.events.session_id.fillna("") != ""]


@pytest.fixture(scope="module", params=["medium", "odd"])
def history(request, data_dirs):
    return History(data_dirs[request.param], realistic=request.param == "medium")


def roc_auc(rows):
    _, labels, scores = map(pd.Series, zip(*rows))
    positives = labels.sum()
    negatives = (~labels).sum()
    assert scores.between(0, 1).all()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_purchase_model_predicts_from_first_three_events(spark, history):
    sort_columns = ["timestamp", "user_id", "action"]
    sorted_events = history.of_sessions.sort_values(sort_columns, na_position="first")
    sessions = sorted_events.groupby("session_id").agg(
        {"action": list, "tested": "first"}
    )
    expected = [
        (session_id, "purchase" in actions)
        for session_id, actions, in_test_set in sessions.itertuples()
        if in_test_set and len(actions) >= 3 and "purchase" not in actions[:3]
    ]
    rows = collect_sorted_rows(
        predictions.session_purchase_model(spark, history.folder)
    )
    assert [row[:2] for row in rows] == expected
    assert roc_auc(rows) >= (0.7 if history.realistic else 0)


def test_return_model_predicts_returning_users(spark, history):
    users = history.of_users.groupby("user_id").tested.agg(["min", "max"])
    rows = collect_sorted_rows(predictions.user_return_model(spark, history.folder))
    assert [row[:2] for row in rows] == list(users[~users["min"]]["max"].items())
    assert roc_auc(rows) >= (0.78 if history.realistic else 0)


def test_user_segments_explain_most_feature_variance(spark, history):
    events = history.of_users[np.isfinite(history.of_users.price)]
    features = (
        events.assign(price=events.price.where(events.action == "purchase", 0.0))
        .groupby("user_id")
        .agg(
            {
                "timestamp": "size",
                "event_date": "nunique",
                "duration_sec": "mean",
                "price": "sum",
            }
        )
    )
    rows = collect_sorted_rows(predictions.user_segments(spark, history.folder))
    assert_same_rows([row[:5] for row in rows], features.itertuples())
    segments = np.array([row[5] for row in rows])
    points = np.log1p(features)
    points = (points - points.mean()) / points.std()
    residuals = points - points.groupby(segments).transform("mean")
    assert set(segments) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.45 * (points**2).sum().sum()


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, history):
    events = history.of_users[history.of_users.product_id.fillna("") != ""]
    train_products = (
        events[~events.tested].groupby("user_id").product_id.agg(set).to_dict()
    )
    test_products = (
        events[events.tested].groupby("user_id").product_id.agg(set).to_dict()
    )
    user_counts = Counter(
        product for products in train_products.values() for product in products
    )
    popularity_ranking = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    recs_by_user = defaultdict(list)
    for user, *entry in collect_sorted_rows(
        predictions.product_recommendations(spark, history.folder)
    ):
        recs_by_user[user].append(entry)
    assert recs_by_user.keys() <= train_products.keys()

    hits = baseline_hits = 0
    for user, products in train_products.items():
        unseen = [product for product in popularity_ranking if product not in products]
        ranks, recommended, scores = (
            [entry[n] for entry in recs_by_user[user]] for n in range(3)
        )
        assert ranks == list(range(1, len(unseen[:10]) + 1))
        assert len(set(recommended) & set(unseen)) == len(ranks)
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
        hits += not test_products.get(user, set()).isdisjoint(recommended)
        baseline_hits += not test_products.get(user, set()).isdisjoint(unseen[:10])
    assert hits > 1.5 * baseline_hits or not history.realistic


def test_forecast_covers_every_hour_for_each_training_region(spark, history):
    counts = (
        history.events.groupby(["region", "event_date", "event_hour"]).size().to_dict()
    )
    expected_keys = [
        (region, history.test_start + timedelta(days=day), hour)
        for region in sorted(set(history.events[~history.events.tested].region))
        for day in range(7)
        for hour in range(24)
    ]
    rows = collect_sorted_rows(
        predictions.hourly_traffic_forecast(spark, history.folder)
    )
    assert [row[:4] for row in rows] == [
        (*key, counts.get(key, 0)) for key in expected_keys
    ]
    assert all(0 <= row[4] < math.inf for row in rows)


def test_forecast_beats_mean_baseline(spark, data_dirs):
    history = History(data_dirs["large"], realistic=True)
    train = history.events[~history.events.tested]
    baseline = train.groupby("region").size() / (
        (history.test_start - train.event_date.min()).days * 24
    )
    rows = predictions.hourly_traffic_forecast(spark, history.folder).collect()
    error = sum(abs(row.actual_events - row.forecast_events) for row in rows)
    assert error <= 0.7 * sum(
        abs(row.actual_events - baseline[row.region]) for row in rows
    )


def test_forecast_is_exact_for_periodic_traffic_with_outlier_timestamp(spark):
    rows = [
        event(day * DAY + n)
        for day in range(21)
        for n in range(5 if day % 7 == 6 else 2)
    ]
    events = cleaned(spark, [*rows, event(timestamp="1970-01-01 00:00:00")])
    hours = forecast.forecast_hourly_traffic(events).collect()
    assert [h.forecast_events for h in hours] == pytest.approx(
        [h.actual_events for h in hours]
    )


def test_price_response_fit_maximises_likelihood(spark, history):
    events = history.of_sessions[history.of_sessions.product_id.fillna("") != ""]
    key_columns = ["session_id", "product_id"]
    views = events[
        (events.action == "view") & np.isfinite(events.price) & (events.price > 0)
    ]
    x = np.log(views.groupby(key_columns).price.min())
    added_to_cart = x.index.isin(
        events[events.action == "add_to_cart"].set_index(key_columns).index
    )
    fit = predictions.price_response_fit(spark, history.folder).first()
    residuals = added_to_cart - 1 / (1 + np.exp(-(fit.intercept + fit.slope * x)))
    assert (fit.observations, fit.positives) == (len(x), added_to_cart.sum())
    assert (residuals.mean(), (residuals * x).mean()) == pytest.approx(
        (0, 0), abs=1e-10
    )


@pytest.mark.parametrize(
    "carted, passed",
    [([], [1, 2]), ([1, 2], []), ([1, 2], [3, 4]), ([2, 3], [1, 2]), ([2], [2])],
)
def test_price_response_coefficients_are_null_without_class_overlap(
    spark, carted, passed
):
    rows = [
        event(session_id=str(n), price=float(p)) for n, p in enumerate(carted + passed)
    ]
    rows += [
        event(1, session_id=str(n), action="add_to_cart") for n in range(len(carted))
    ]
    fit = purchases.fit_price_response(cleaned(spark, rows))
    assert collect_sorted_rows(fit) == [(len(carted + passed), len(carted), None, None)]


@pytest.mark.parametrize(
    "model, outcome",
    [
        (audience.predict_returns, "returned"),
        (forecast.forecast_hourly_traffic, "actual_events"),
        (recommendations.recommend_products, "product_id"),
    ],
)
def test_holdout_week_does_not_leak_into_predictions(spark, data_dirs, model, outcome):
    events = stage(load_history_events(spark, data_dirs["small"]))
    (max_date,) = events.agg(F.max("event_date")).first()
    filtered_df = events.filter(~datediff(lit(max_date), "event_date").between(1, 6))
    test_start = max_date - timedelta(days=6)
    train_only_result = model(events.filter(col("event_date") < test_start), test_start)
    expected = collect_sorted_rows(model(events).drop(outcome))
    for actual in (
        collect_sorted_rows(df.drop(outcome))
        for df in (model(filtered_df), train_only_result)
    ):
        assert [row[:-1] for row in expected] == [row[:-1] for row in actual]
        assert [row[-1] for row in expected] == pytest.approx(
            [row[-1] for row in actual], abs=1e-6
        )


def test_later_session_events_do_not_leak_into_purchase_prediction(spark):
    def make_session(session_id, start, *actions):
        return [
            event(start + n, session_id=session_id, action=a)
            for n, a in enumerate(actions)
        ]

    train_rows = make_session("a", 0, "view", "view", "add_to_cart", "purchase")
    train_rows += make_session("b", 0, "view", "view", "view")
    prefix_rows = make_session("c", 9 * DAY, "view", "click", "add_to_cart")
    later_rows = make_session("b", 9 * DAY, "purchase") + make_session(
        "c", 9 * DAY + 60, "purchase"
    )
    before = purchases.predict_purchases(
        cleaned(spark, train_rows + prefix_rows)
    ).first()
    after = purchases.predict_purchases(
        cleaned(spark, train_rows + prefix_rows + later_rows)
    ).first()
    assert (before.purchased, after.purchased) == (False, True)
    assert after.probability == pytest.approx(before.probability)


def test_models_handle_single_user(spark):
    events = cleaned(spark, [event(0), event(9 * DAY)])
    assert collect_sorted_rows(audience.segment_users(events), "segment") == [(0,)]
    assert collect_sorted_rows(audience.predict_returns(events)) == [("u1", True, 0.5)]
    assert collect_sorted_rows(recommendations.recommend_products(events)) == []


@pytest.mark.parametrize("users, kinds", [(2, 2), (3, 2), (8, 1), (8, 4)])
def test_identical_users_share_segment_with_few_distinct_feature_vectors(
    spark, users, kinds
):
    rows = [event(user_id=f"u{n}", duration_sec=1 + n % kinds) for n in range(users)]
    actual = set(
        collect_sorted_rows(
            audience.segment_users(cleaned(spark, rows)), "avg_duration", "segment"
        )
    )
    assert len(actual) == len({segment for _, segment in actual}) == kinds


def test_every_session_has_finite_anomaly_score(spark, history):
    scores = predictions.session_anomaly_scores(spark, history.folder)
    rows = collect_sorted_rows(scores, "session_id", "event_count", "anomaly_score")
    event_counts = history.of_sessions.groupby("session_id").size()
    assert [row[:2] for row in rows] == list(event_counts.items())
    assert all(0 <= score < math.inf for _, _, score in rows)


def test_bot_and_faulty_client_rank_among_top_anomalies(spark, data_dirs):
    bot_rows = [
        event(n, session_id="robot", duration_sec=1, product_id=f"p{n}")
        for n in range(80)
    ]
    faulty_rows = [
        event(n * DAY, session_id="broken", action="undefined", duration_sec=DAY)
        for n in range(6)
    ]
    events = load_history_events(spark, data_dirs["medium"]).union(
        cleaned(spark, bot_rows + faulty_rows)
    )
    top_anomalies = (
        anomalies.score_sessions(events).orderBy(desc("anomaly_score")).limit(10)
    )
    assert {("robot",), ("broken",)} <= set(
        collect_sorted_rows(top_anomalies, "session_id")
    )


def test_scoring_parallelism_scales_with_candidate_count(spark, monkeypatch):
    rows = [
        event(n, user_id=f"u{n}", session_id=f"s{n}", product_id=f"p{n}")
        for n in range(50)
    ]
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 5)
    recommended = recommendations.recommend_products(
        cleaned(spark, [*rows, event(9 * DAY)])
    )
    # 13 candidates per user: one seen product, one from its group and 11 from the global list.
    assert max(map(len, measure_shuffle_sizes(recommended))) >= 50 * 13 / 5
    assert len(recommended.collect()) == 50 * 10
