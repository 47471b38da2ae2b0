"""User retention prediction and segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    ln,
    log1p,
    stddev_pop,
    when,
)

from footfall.functions.rules import is_action, is_known_user
from footfall.functions.values import is_finite, sum_where
from footfall.models.classifier import fit_probability_column
from footfall.models.holdout import TEST_DAYS, split_holdout
from footfall.sinks.scratch import stage_with_metrics

ACTIVITY_HALF_LIFE_DAYS = 14
SEGMENT_FEATURES = ("event_count", "active_days", "avg_duration", "spent")


def predict_returns(events: DataFrame, week_start: date | None = None) -> DataFrame:
    """Predict whether each previously seen user returns during the test week.

    Outputs the ``returned`` label and its predicted ``probability``. The model is trained on the
    same task shifted back one week, so its labels are known before the test week begins.
    """
    user_days = events.groupBy("user_id", "event_date").agg(count("*").alias("events"))
    activity = split_holdout(user_days, week_start, is_known_user()).rows
    features = [
        col("days_away"),
        ln("days_away"),
        ln("days_known"),
        ln("active_days"),
        ln("events"),
        log1p("recent_days"),
        log1p("habit"),
    ]
    probability = fit_probability_column(
        _build_retention_examples(activity, -TEST_DAYS), "returned", features
    )
    return _build_retention_examples(activity, 0).select(
        "user_id", "returned", probability.alias("probability")
    )


def segment_users(events: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster users with k-means on log-transformed, standardised :data:`SEGMENT_FEATURES`."""
    users, moments = stage_with_metrics(
        events.filter(is_known_user() & is_finite("price"))
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("event_date").alias("active_days"),
            avg("duration_sec").alias("avg_duration"),
            sum_where(is_action("purchase"), "price").alias("spent"),
        ),
        **{
            name: array(avg(log1p(name)), stddev_pop(log1p(name)))
            for name in SEGMENT_FEATURES
        },
    )
    if not any(stddev for _, stddev in moments.values()):
        return users.withColumn("segment", lit(0))
    scaled_features = [
        (log1p(name) - moments[name][0]) / (moments[name][1] or 1)
        for name in SEGMENT_FEATURES
    ]
    user_vectors = users.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
    )
    return kmeans.fit(user_vectors).transform(user_vectors).drop("features")


def _build_retention_examples(activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Build user features before ``cutoff_day`` and a ``returned`` label for the week starting then."""
    age = cutoff_day - col("day")
    past_age = when(age > 0, age)
    return (
        activity.filter(age > -TEST_DAYS)
        .groupBy("user_id")
        .agg(
            bool_or(age <= 0).alias("returned"),
            F.min(past_age).alias("days_away"),
            F.max(past_age).alias("days_known"),
            count(past_age).alias("active_days"),
            sum_where(age > 0, "events").alias("events"),
            count_if(past_age <= TEST_DAYS).alias("recent_days"),
            F.sum(F.pow(0.5, past_age / ACTIVITY_HALF_LIFE_DAYS)).alias("habit"),
        )
        .filter(col("active_days") > 0)
    )
