"""Models for session purchase propensity and the effect of price on add-to-cart rate."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    ln,
    log1p,
    when,
    zeroifnull,
)

from footfall.functions.rules import is_action, is_known_user
from footfall.functions.times import event_second
from footfall.functions.values import is_finite, is_nonempty
from footfall.models.classifier import fit_probability_column
from footfall.models.holdout import split_holdout
from footfall.operators.products import session_product_views
from footfall.operators.ranking import top_per_group
from footfall.schema import ACTIONS, DEVICES
from footfall.sinks.scratch import stage, stage_with_metrics

INITIAL_EVENT_COUNT = 3


def predict_purchases(events: DataFrame, week_start: date | None = None) -> DataFrame:
    """Return ``purchased`` and its predicted ``probability`` for sessions starting in the test week.

    Features use only a session's first three events; sessions with fewer events or a purchase
    among those three are excluded. Training sessions are truncated at the start of the test week.
    """
    columns = [
        "session_id",
        "user_id",
        "action",
        "device",
        "duration_sec",
        "price",
        "event_date",
    ]
    timed_events = events.select(*columns, event_second())
    session_events = split_holdout(
        timed_events, week_start, is_nonempty("session_id")
    ).rows
    features = _initial_event_features()
    session_features = (
        top_per_group(
            session_events,
            ["session_id"],
            ["second", "user_id", "action"],
            INITIAL_EVENT_COUNT,
        )
        .groupBy("session_id")
        .agg(
            count_if(~is_action("purchase")).alias("browsing"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(col("browsing") == INITIAL_EVENT_COUNT)
    )
    first_purchases = (
        session_events.filter(is_action("purchase"))
        .groupBy("session_id")
        .agg(F.min("day").alias("day"))
    )
    sessions = stage(session_features.join(first_purchases, "session_id", "left"))
    training = sessions.filter(col("last_day") < 0).withColumn(
        "purchased", coalesce(col("day") < 0, lit(False))
    )
    probability = fit_probability_column(
        training, "purchased", [col(name) for name in features]
    )
    return sessions.filter(col("first_day") >= 0).select(
        "session_id",
        isnotnull("day").alias("purchased"),
        probability.alias("probability"),
    )


def fit_price_response(events: DataFrame) -> DataFrame:
    """Fit P(add to cart | view) = 1 / (1 + exp(-(intercept + slope * ln(price)))).

    Each (session, viewed product) pair is one observation, at the lowest price shown. Coefficients
    are unregularised maximum-likelihood estimates. They are null unless the price ranges of the
    positive and negative classes overlap, since otherwise there is no unique finite maximum.
    """
    by_price = (
        session_product_views(events)
        .groupBy(ln("price").alias("x"))
        .agg(count("*").alias("observations"), count_if("carted").alias("positives"))
    )
    positive_x = when(col("positives") > 0, col("x"))
    negative_x = when(col("positives") < col("observations"), col("x"))
    by_price, metrics = stage_with_metrics(
        by_price,
        overlap=(F.min(positive_x) < F.max(negative_x))
        & (F.min(negative_x) < F.max(positive_x)),
    )
    intercept = slope = None
    if metrics["overlap"]:
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="observations", tol=1e-10, maxIter=100
        )
        model = regression.fit(
            by_price.select(
                "observations",
                (col("positives") / col("observations")).alias("label"),
                array_to_vector(array("x")).alias("features"),
            )
        )
        intercept = model.intercept
        slope = float(model.coefficients[0])
    return by_price.agg(
        zeroifnull(F.sum("observations")).alias("observations"),
        zeroifnull(F.sum("positives")).alias("positives"),
        lit(intercept).cast("double").alias("intercept"),
        lit(slope).cast("double").alias("slope"),
    )


def _initial_event_features() -> dict[str, Column]:
    is_last = col("rank") == INITIAL_EVENT_COUNT
    browse_actions = [action for action in ACTIONS if action != "purchase"]
    return {
        **{f"did_{action}": count_if(is_action(action)) for action in browse_actions},
        **{
            f"ends_in_{action}": count_if(is_last & is_action(action))
            for action in browse_actions
        },
        **{f"on_{device}": count_if(col("device") == device) for device in DEVICES},
        "identified": count_if(is_known_user()),
        "log_duration": avg(ln("duration_sec")),
        "log_price": avg(when(is_finite("price"), log1p("price")).otherwise(0)),
        "log_span": log1p(F.max("second") - F.min("second")),
    }
