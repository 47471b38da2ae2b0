"""Sequence analysis of actions within sessions, ordered by timestamp and then by action."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    get,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    sort_array,
    stack,
    struct,
    substr,
    try_divide,
    when,
)

from footfall.functions.rules import is_action
from footfall.functions.values import is_nonempty
from footfall.operators.ranking import top_ranked
from footfall.operators.sessions import session_events
from footfall.operators.spreading import join_lookup
from footfall.operators.timelines import (
    count_occurrences,
    hourly_slice,
    running_last,
    with_preceding_aggregates,
    running_sum,
    with_previous,
)
from footfall.schema import ACTIONS
from footfall.sinks.scratch import stage, stage_with_metrics

# Paths with more characters than this are materialised only if they could rank among the top paths.
LONG_PATH = 10_000


def action_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and average time gap of action transitions in sessions."""
    steps = with_previous(
        session_events(events).dropna(subset="action"), "session_id", "action"
    )
    gap = col("second") - col("previous.second")
    transitions = (
        steps.filter(isnotnull("previous"))
        .groupBy(
            col("previous.action").alias("from_action"),
            col("action").alias("to_action"),
        )
        .agg(
            F.sum("times").alias("transitions"),
            (F.sum(gap * col("times")) / F.sum("times")).alias("avg_gap_sec"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_action"))
    probability = (col("transitions") / outgoing_total).alias("probability")
    return transitions.select(
        "from_action", "to_action", "transitions", probability, "avg_gap_sec"
    )


def removal_effects(events: DataFrame) -> DataFrame:
    """Compute the purchase probability with and without each action.

    Sessions are truncated at their first purchase and modelled as a first-order Markov chain.
    Spark counts the transitions; the chain has one state per documented action, so the driver
    only has to solve a system of at most seven equations.
    """
    rows = _count_transitions_until_purchase(events).collect()
    transitions = {(origin, action): count for origin, action, count in rows}
    actions = sorted({action for _, action in transitions} - {"purchase"})
    probabilities = {
        "action": actions,
        "base_probability": [
            _compute_purchase_probability(transitions, actions) for _ in actions
        ],
        "without_probability": [
            _compute_purchase_probability(
                transitions, [action for action in actions if action != removed]
            )
            for removed in actions
        ],
    }
    schema = "action string, base_probability double, without_probability double"
    return events.sparkSession.createDataFrame(
        pa.table(probabilities), schema
    ).withColumn(
        "retained_share", try_divide("without_probability", "base_probability")
    )


def top_paths(
    events: DataFrame, count: int = 100, long_path: int = LONG_PATH
) -> DataFrame:
    """Return the most frequent full-session paths, such as ``search>view>click``.

    Consecutive repeats of an action are collapsed. A session id shared by thousands of clients
    has a huge path that occurs once, so long paths are first counted by length alone. This gives
    an upper bound on their frequency, and they are built only if it could make the top ``count``.
    """
    pieces = stage(_build_hourly_paths(events))
    sessions = _join_pieces(pieces, long_path)
    is_long = isnull("path")
    path_counts, metrics = stage_with_metrics(
        sessions.groupBy("path", "length").agg(F.count("*").alias("sessions")),
        sessions=F.sum("sessions"),
        best_long=F.max(when(is_long, col("sessions"))),
    )
    paths = path_counts.filter(~is_long).select("path", "sessions")
    order = [desc("sessions"), "path"]
    if metrics["best_long"]:
        cutoff_row = (
            top_ranked(paths, order, count).filter(col("rank") == count).first()
        )
        min_sessions = cutoff_row.sessions if cutoff_row else 1
        if metrics["best_long"] >= min_sessions:
            lengths = path_counts.filter(is_long & (col("sessions") >= min_sessions))
            candidates = join_lookup(
                sessions.filter(is_long), lengths, ["length"], "semi"
            )
            long_paths = _join_pieces(
                join_lookup(pieces, candidates, ["session_id"], "semi"), None
            )
            paths = paths.unionByName(
                long_paths.groupBy("path").agg(F.count("*").alias("sessions"))
            )
    shares = paths.withColumn("share", col("sessions") / (metrics["sessions"] or 1))
    return top_ranked(shares, order, count)


def _count_transitions_until_purchase(events: DataFrame) -> DataFrame:
    """Count transitions to each documented action from an ``origin`` (null at session start)."""
    order = ["second", "action"]
    steps = with_preceding_aggregates(
        count_occurrences(
            session_events(events.filter(is_action(*ACTIONS))), "session_id", "action"
        ),
        ["session_id"],
        hourly_slice(),
        order,
        origin=running_last(col("action")),
        bought=running_sum(is_action("purchase").cast("long")),
    )
    self_transitions = when(is_action("purchase"), 0).otherwise(col("times") - 1)
    transitions = stack(
        lit(2), "origin", lit(1).cast("long"), "action", self_transitions
    )
    return (
        steps.filter(col("bought") == 0)
        .select("action", transitions.alias("origin", "times"))
        .filter(col("times") > 0)
        .groupBy("origin", "action")
        .agg(F.sum("times"))
    )


def _compute_purchase_probability(
    transitions: dict[tuple[str | None, str], int], allowed: list[str]
) -> float:
    """Return the probability of reaching a purchase from the start via ``allowed`` actions only."""
    states = [None, *allowed]
    starts = sum(n for (origin, _), n in transitions.items() if origin is None)
    visits = [starts] + [
        sum(n for (_, target), n in transitions.items() if target == state)
        for state in allowed
    ]
    counts = [
        [transitions.get((origin, target), 0) for target in [*states, "purchase"]]
        for origin in states
    ]
    probabilities = np.array(counts) / np.array(visits)[:, None]
    return float(
        np.linalg.solve(
            np.eye(len(states)) - probabilities[:, :-1], probabilities[:, -1]
        )[0]
    )


def _build_hourly_paths(events: DataFrame) -> DataFrame:
    """Build the path ``text`` for each session and hour, prefixing every action with ``>``."""
    actions = col("actions")
    hourly_actions = (
        session_events(events.filter(is_nonempty("action")))
        .withColumn("hour", hourly_slice())
        .groupBy("hour", "session_id")
        .agg(
            sort_array(collect_set(struct("second", "action")))["action"].alias(
                "actions"
            )
        )
    )
    collapsed = F.filter(
        actions, lambda action, i: ~action.eqNullSafe(get(actions, i - 1))
    )
    return hourly_actions.select(
        "session_id",
        "hour",
        element_at(actions, 1).alias("first"),
        element_at(actions, -1).alias("last"),
        concat(lit(">"), array_join(collapsed, ">")).alias("text"),
    )


def _join_pieces(pieces: DataFrame, longest: int | None) -> DataFrame:
    """Concatenate hourly paths into a session ``path``, null if ``length`` exceeds ``longest``."""
    within_limit = lit(True) if longest is None else col("length") <= longest
    with_length = pieces.withColumn("length", length("text"))
    previous_action = lag("last").over(Window.partitionBy("session_id").orderBy("hour"))
    overlap = when(previous_action == col("first"), length("first") + 1).otherwise(0)
    piece = struct("hour", substr("text", col("overlap") + 1).alias("text"))
    sessions = (
        with_length.withColumn("text", when(within_limit, col("text")))
        .withColumn("overlap", overlap)
        .groupBy("session_id")
        .agg(
            F.sum(col("length") - col("overlap")).alias("length"),
            array_join(sort_array(collect_list(piece))["text"], "").alias("text"),
        )
    )
    path = when(within_limit, substr("text", lit(2)))
    return sessions.select("session_id", "length", path.alias("path"))
