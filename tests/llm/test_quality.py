"""Test the quality rules against a reference and Kneser-Ney against the textbook recursion."""

import math
import random
from collections import Counter, defaultdict

import pytest

from footfall.llm import kneser_ney, quality, queries
from footfall.llm.chunks import map_chunks
from footfall.llm.hash_arrays import TOTALS_SCHEMA
from tests.llm.support import (
    make_corpus_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeats = len(
        {
            n + m
            for n, window in enumerate(windows)
            if counts[window] > 1
            for m in range(8)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        ngram_counts = Counter(
            g[n:] for text in texts for g in self.grams(text) for n in range(order)
        )
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.after = defaultdict(dict)
        self.seen = defaultdict(Counter)
        for ngram, count in ngram_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "<s>"
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = count
            self.seen[len(ngram)][count] += 1

    def grams(self, tokens):
        padded = ["<s>"] * (self.order - 1) + [*tokens, "</s>"]
        return zip(*(padded[n:] for n in range(self.order)))

    def discount(self, order, count):
        n, k = self.seen[order], min(count, 3)
        if k and n[k] and n[1] + n[2]:
            estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if 0 < estimate < k:
                return estimate
        return k / 2

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        counts = self.after[ngram[:-1]]
        lower_order_prob = self.chance(ngram[1:])
        if not counts:
            return lower_order_prob
        ngram_count = counts.get(ngram[-1], 0)
        discount_mass = sum(
            self.discount(len(ngram), count) for count in counts.values()
        )
        return (
            ngram_count
            - self.discount(len(ngram), ngram_count)
            + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def log10_of(self, tokens):
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(tokens))


def test_quality_counts_match_reference(spark, corpus_dir):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        row.kept is False if row.base_failed else row.kept is not None for row in actual
    )


@pytest.mark.parametrize(
    "tokenise, split, order, most_broadcast",
    [
        (kneser_ney.byte_tokens, str.encode, 5, 10**6),
        (kneser_ney.byte_tokens, str.encode, 4, 200),
        (kneser_ney.word_tokens, str.split, 3, 0),
    ],
)
def test_model_matches_reference_modified_kneser_ney(
    spark, tokenise, split, order, most_broadcast
):
    texts = {
        "xx": [prose(n) for n in range(25)] + [""],
        None: [prose(1, 40, "é zu wö"), "zu"],
    }
    rows = [(0, text, lang) for lang in texts for text in texts[lang]]
    scorer, table = kneser_ney.estimate_model(
        make_corpus_df(spark, rows), order, tokenise, most_broadcast
    )
    assert (table.rest is None) == (most_broadcast > 200)

    eval_rows = [
        (text, lang) for lang in texts for text in (prose(1), prose(99), "zu qq 漢", "")
    ]
    eval_df = make_corpus_df(
        spark, [(n, *row) for n, row in enumerate([*eval_rows, ("ka lo", "unknown")])]
    )
    scored_df = map_chunks(
        eval_df.select("doc_id", "text", kneser_ney.language_key()),
        lambda chunk: {"doc_id": chunk["doc_id"], **scorer.totals(chunk)},
        f"doc_id long, {TOTALS_SCHEMA}",
    )
    reference_models = {
        lang: ReferenceKneserNey(map(split, texts[lang]), order) for lang in texts
    }
    expected = [
        reference_models[lang].log10_of(split(text)) for text, lang in eval_rows
    ] + [0.0]
    assert_same_rows(
        collect_sorted_rows(table.complete(scored_df), "doc_id", "total"),
        enumerate(expected),
    )


def test_per_language_perplexity_band_rejects_noise_and_boilerplate(spark):
    rng = random.Random(1)
    other_syllables = "sch ung ei ber"
    rows = [(n, prose(n, 30 + 3 * n), "xx") for n in range(150)]
    rows += [(200 + n, prose(n, 200, other_syllables), None) for n in range(100)]
    rows += [rows[5], (None, prose("null id"), "xx")]
    # Synthetic bad rows: noise, a menu that shares a valid document's ID, and low-diversity text.
    noise = " ".join("".join(rng.choices("kalomines", k=9)) for _ in range(2000))
    common_words = [word for word, _ in Counter(prose(0, 9000).split()).most_common(4)]
    repetitive_text = " ".join(rng.choices(common_words, k=300))
    bad_rows = [
        (900, noise, "xx"),
        (7, prose(7).replace(" ", " | "), "xx"),
        (902, repetitive_text, "xx"),
    ]
    documents = with_conflicting_columns(make_corpus_df(spark, rows + bad_rows))

    verdicts = quality.assess_quality(documents).collect()
    rejected = (row for row in verdicts if not row.kept)
    actual = [
        (r.doc_id, r.base_failed, r.log_perplexity > r.band_high) for r in rejected
    ]
    assert sorted(actual) == [(7, False, True), (900, False, True), (902, False, False)]
    assert len({row.band_high for row in verdicts if row.doc_id in (149, 200)}) == 2
    filtered_df = quality.keep_good(documents)
    assert filtered_df.columns == documents.columns
    assert_same_rows(collect_sorted_rows(filtered_df, "doc_id", "text", "lang"), rows)


def test_keeps_valid_text_when_its_duplicates_are_half_the_corpus(spark):
    duplicates = [f"{prose('copied', 300)} {number % 50}" for number in range(200)]
    texts = [*(prose(number, 300) for number in range(200)), *duplicates]
    verdicts = quality.assess_quality(
        make_corpus_df(spark, [*texts, prose(0, 300).replace(" ", " | ")])
    )
    assert collect_sorted_rows(verdicts.filter("NOT kept"), "doc_id") == [(400,)]


def test_verdicts_agree_with_held_out_labels(spark, data_dirs):
    labels = queries.read_table(spark, data_dirs["medium"], "labels")
    verdicts = queries.quality_verdicts(spark, data_dirs["medium"]).join(
        labels, "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(verdicts.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
