"""Tests for session paths and removal effects, checked against naive reference implementations."""

from collections import Counter
from itertools import pairwise

import pytest

from footfall.operators import journeys
from footfall.queries import sessions
from footfall.queries.inputs import load_history_events
from footfall.queries.sql import EVENTS
from footfall.schema import ACTIONS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    cleaned,
    event,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize("long_path, count", [(1, 100), (12, 100), (6, 3)])
def test_top_paths_includes_long_paths(spark, data_dirs, long_path, count):
    paths = journeys.top_paths(
        load_history_events(spark, data_dirs["odd"]), count, long_path
    )
    sql = f'FROM ({sessions.TOP_SESSION_PATHS_SQL}) WHERE "rank" <= {count}'
    assert_matches_sql(paths, data_dirs["odd"], sql)


def test_long_path_outside_top_n_is_not_built(spark, monkeypatch):
    rows = [event(n * 600, action=ACTIONS[n % 2]) for n in range(100)]
    rows += [event(session_id=session) for session in "ab"]
    max_lengths = []
    original_join_pieces = journeys._join_pieces

    def join_pieces_spy(pieces, max_length):
        max_lengths.append(max_length)
        return original_join_pieces(pieces, max_length)

    monkeypatch.setattr(journeys, "_join_pieces", join_pieces_spy)
    assert collect_sorted_rows(journeys.top_paths(cleaned(spark, rows), 1, 20)) == [
        ("view", 2, 2 / 3, 1)
    ]
    assert max_lengths == [20]


@pytest.mark.parametrize("data", ["small", "odd"])
def test_removal_effects_match_iterated_markov_chain(spark, data_dirs, data):
    sql = f"""WITH {EVENTS} SELECT list(action ORDER BY event_timestamp, action)
              FROM session_events WHERE action IN {ACTIONS} GROUP BY session_id"""
    transitions = Counter()
    for (actions,) in run_sql(data_dirs[data], sql)[1]:
        has_purchase = "purchase" in actions
        path = (
            actions[: actions.index("purchase") + 1]
            if has_purchase
            else [*actions, "exit"]
        )
        transitions.update(pairwise(["start", *path]))
    out_degree = Counter(source for source, _ in transitions.elements())

    def conversion_prob(removed_action):
        probs = Counter()
        for _ in range(2000):
            probs, previous_probs = Counter(purchase=1.0), probs
            for (source, target), count in transitions.items():
                probs[source] += (
                    (target != removed_action)
                    * previous_probs[target]
                    * count
                    / out_degree[source]
                )
        return probs["start"]

    baseline = conversion_prob(None)
    expected = [
        (a, baseline, conversion_prob(a), conversion_prob(a) / baseline)
        for a in out_degree
        if a != "start"
    ]
    assert_same_rows(
        sessions.action_removal_effects(spark, data_dirs[data]).collect(), expected
    )


def test_retained_share_is_null_without_purchases(spark):
    effects = journeys.removal_effects(cleaned(spark, [event(0), event(1)]))
    assert collect_sorted_rows(effects) == [("view", 0.0, 0.0, None)]
