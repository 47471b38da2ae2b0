"""Session anomaly detection based on the tail probabilities of session features.

Follows ECOD (Li et al., 2022): it needs no labels or feature scaling, is robust to outliers,
and produces scores that decompose into per-feature contributions.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_distinct,
    count_if,
    floor,
    lit,
    log2,
    nullif,
    posexplode,
    struct,
    xxhash64,
)

from footfall.functions.rules import is_action
from footfall.functions.times import MINUTE
from footfall.operators.sessions import session_events
from footfall.schema import ACTIONS, DEVICES
from footfall.sinks.scratch import stage

# Features within a group are correlated, so only the one with the highest surprisal is scored.
# Otherwise a long session would be penalised several times for its length alone.
FEATURE_GROUPS = {
    "size": ("event_count", "products", "span_sec"),
    "pace": ("events_per_minute",),
    "dwell": ("avg_duration",),
    "consistency": ("odd_share", "changing_fields"),
}

# Pseudo-count of normal events per session. Limits the effect of one bad event in a short session.
SHRINKAGE = 5

# High values are anomalous for every feature; for these, low values are too.
TWO_SIDED_FEATURES = ("avg_duration",)
BINS_PER_DOUBLING = 8


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session's features, ``anomaly_score`` and top contributor (``top_reason``).

    A feature's surprisal is the negative log of the fraction of sessions with a value at least
    as extreme: 0 for the least extreme value, about 7 for one in a thousand. The score is the
    sum of the highest surprisal in each of the :data:`FEATURE_GROUPS`.
    """
    sessions = stage(session_traits(events))
    contributions = {}
    for feature, histogram in _collect_histograms(sessions.drop("session_id")).items():
        surprisal = lit(_compute_surprisals(histogram, feature in TWO_SIDED_FEATURES))[
            _log_bin(feature)
        ]
        contributions[feature] = struct(
            surprisal.alias("surprise"), lit(feature).alias("trait")
        )
    group_maxima = [
        array_max(array(*map(contributions.get, features)))
        for features in FEATURE_GROUPS.values()
    ]
    score = sum(
        col("reasons")[index]["surprise"] for index in range(len(FEATURE_GROUPS))
    )
    return (
        sessions.withColumn("reasons", array(*group_maxima))
        .withColumns(
            {"anomaly_score": score, "top_reason": array_max("reasons")["trait"]}
        )
        .drop("reasons")
    )


def session_traits(events: DataFrame) -> DataFrame:
    """Compute session size, rate and consistency features to detect bots and broken clients.

    ``odd_share`` is the smoothed fraction of events with an undocumented action or device.
    ``changing_fields`` counts how many of user, device and region have more than one value.
    """
    is_undocumented = ~is_action(*ACTIONS) | ~col("device").isin(*DEVICES)
    span = F.max("second") - F.min("second")
    change_flags = [
        (F.min(xxhash64(name)) != F.max(xxhash64(name))).cast("int")
        for name in ("user_id", "device", "region")
    ]
    return (
        session_events(events)
        .groupBy("session_id")
        .agg(
            F.count("*").alias("event_count"),
            count_distinct(nullif("product_id", lit(""))).alias("products"),
            span.alias("span_sec"),
            (F.count("*") * MINUTE / (span + MINUTE)).alias("events_per_minute"),
            avg("duration_sec").alias("avg_duration"),
            (count_if(is_undocumented) / (F.count("*") + SHRINKAGE)).alias("odd_share"),
            sum(change_flags).alias("changing_fields"),
        )
    )


def _collect_histograms(features: DataFrame) -> dict[str, dict[int, int]]:
    """Collect session counts per feature and log bin: a few hundred values at any input size."""
    histograms: dict[str, dict[int, int]] = {
        feature: {} for feature in features.columns
    }
    bins = features.select(posexplode(array(*map(_log_bin, features.columns))))
    for feature_index, bin_index, count in bins.groupBy("pos", "col").count().collect():
        histograms[features.columns[feature_index]][bin_index] = count
    return histograms


def _log_bin(trait: str) -> Column:
    return floor(log2(col(trait) + 1) * BINS_PER_DOUBLING).cast("int")


def _compute_surprisals(histogram: dict[int, int], two_sided: bool) -> list[float]:
    """Return the surprisal of each bin, from bin 0 to the highest non-empty bin."""
    counts = [
        histogram.get(bin_index, 0)
        for bin_index in range(max(histogram, default=0) + 1)
    ]
    total = sum(counts)
    surprisals = []
    for count, left_tail in zip(counts, accumulate(counts)):
        right_tail = total - left_tail + count
        tail_count = (
            min(2 * right_tail, 2 * left_tail, total) if two_sided else right_tail
        )
        surprisals.append(math.log(total / tail_count) if tail_count else 0.0)
    return surprisals
