"""Models trained on the event history. Predictive models use the last week as a holdout set."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models import anomalies, audience, forecast, purchases, recommendations
from footfall.queries.inputs import load_history_events


def session_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's purchase probability from its first three events."""
    return purchases.predict_purchases(load_history_events(spark, data_dir))


def price_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the add-to-cart probability of a viewed product as a function of its price."""
    return purchases.fit_price_response(load_history_events(spark, data_dir))


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of returning next week to identify churn risk."""
    return audience.predict_returns(load_history_events(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity, pace and spending."""
    return audience.segment_users(load_history_events(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per user, excluding those they have already interacted with."""
    return recommendations.recommend_products(load_history_events(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly event counts per region one week ahead and return them with the actuals."""
    return forecast.forecast_hourly_traffic(load_history_events(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and reason for each session to detect bots and faulty clients."""
    return anomalies.score_sessions(load_history_events(spark, data_dir))
