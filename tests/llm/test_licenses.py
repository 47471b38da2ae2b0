"""Tests for license scanning against brute-force containment of each template in each text."""

import random

import pytest
import regex

from footfall.llm import licenses, queries
from footfall.llm.notices import NOTICES
from tests.llm.support import (
    make_corpus_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows


def get_shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def reference_license_matches(rows, templates=NOTICES):
    best_scores = {}
    for doc_id, text in set(rows):
        doc_shingles = get_shingles(text)
        for name, template_shingles in (
            (name, get_shingles(notice)) for name, notice in templates
        ):
            if (
                template_shingles
                and (
                    containment := len(template_shingles & doc_shingles)
                    / len(template_shingles)
                )
                >= 0.8
            ):
                best_scores[doc_id, text, name] = max(
                    containment, best_scores.get((doc_id, text, name), 0)
                )
    return [
        (doc_id, name, containment)
        for (doc_id, _, name), containment in best_scores.items()
    ]


def test_scan_matches_brute_force(spark, corpus_dir):
    result = queries.license_matches(spark, corpus_dir)
    assert_same_rows(
        result.collect(), reference_license_matches(read_stored_rows(corpus_dir))
    )


def test_detects_edited_notices_at_any_position(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(600):
        words = rng.choice(NOTICES)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = "changed"
        prefix, suffix = (
            prose(doc_id + n, rng.choice([0, 1, 2, 3, 200])) for n in (0, 1000)
        )
        rows.append((doc_id, f"{prefix}\n{' '.join(words).upper()} {suffix}"))
    rows += [rows[0], (None, NOTICES[1][1]), (1, NOTICES[0][1])]
    result = licenses.scan_licenses(
        with_conflicting_columns(make_corpus_df(spark, rows))
    )
    expected = reference_license_matches(rows)
    assert sum(containment < 1 for _, _, containment in expected) > 20
    assert_same_rows(result.collect(), expected)
    assert "Python" not in executed_plan(result)


def test_spdx_tag_matches_only_its_own_license(spark):
    # Synthetic file headers; the last two tags identify licenses that have no template.
    tags = [
        "MIT",
        "LGPL-2.1-or-later",
        "BSD-3-Clause",
        "CC-BY-SA-4.0",
        "CC-BY-NC-SA-4.0",
        "Zlib",
    ]
    texts = [f"// SPDX-License-Identifier: {tag}\n{prose(tag)}" for tag in tags]
    actual = collect_sorted_rows(
        licenses.scan_licenses(make_corpus_df(spark, texts)), "doc_id", "license"
    )
    assert actual == [(0, "MIT"), (1, "LGPL"), (2, "BSD"), (3, "CC-BY-SA-4.0")]


def test_custom_templates_match_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MOST_KEYS_BROADCAST", 0)
    template_rows = [
        ("own", prose("own", 300)),
        ("own", prose("own", 300)),
        ("short", "a b"),
        ("none", None),
    ]
    templates = spark.createDataFrame(template_rows, "license string, text string")
    texts = [
        f"{prose(1)} {template_rows[0][1]} a b",
        template_rows[0][1][:900],
        prose(2),
    ]
    assert collect_sorted_rows(
        licenses.scan_licenses(make_corpus_df(spark, texts), templates)
    ) == [(0, "own", 1.0)]


@pytest.mark.parametrize("shingles, shared", [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
def test_chooses_fewest_lsh_bands_within_false_negative_limit(shingles, shared):
    rows_per_band, num_bands = licenses.choose_lsh_bands(shingles, 0.8, 0.001)
    similarity = shared / (licenses.WINDOW + shingles - shared)
    assert (
        (1 - similarity**rows_per_band) ** num_bands
        <= 0.001
        < (1 - similarity**rows_per_band) ** (num_bands - 1)
    )
