"""Test PII detection against reference regular expressions. All personal data is synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from footfall.llm import pii, queries
from tests.llm.support import make_corpus_df, read_stored_rows, write_corpus
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows

CARD = "4111111111111111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def assert_matches_reference_rules(spark, data_dir):
    expected = []
    for doc_id, text in read_stored_rows(data_dir):
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        digest = hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()
        expected.append((doc_id, *map(len, spans), digest))
    assert_same_rows(
        queries.personal_data(spark, data_dir).drop("spans").collect(), expected
    )


def redact_texts(spark, texts):
    text_col = col("text")
    result = make_corpus_df(spark, texts).select(
        "doc_id", pii.redact(text_col, pii.find_personal_data(text_col))
    )
    return [text for _, text in collect_sorted_rows(result)]


def test_core_pii_types_match_reference_rules(spark, corpus_dir):
    assert_matches_reference_rules(spark, corpus_dir)


def test_core_pii_types_match_reference_rules_with_overlapping_matches(spark, tmp_path):
    parts = [*"@@..  --++_()0159aé😀\n", "a@b.c", "1.2.3.4"]
    parts += ["255", "256", "000", "+49 30 1234", CARD]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    assert_matches_reference_rules(spark, write_corpus(tmp_path, texts))


def test_detection_uses_checksums_and_context(spark):
    cases = {
        f"pay {CARD} not 4111111111111112": "pay [CARD] not 4111111111111112",
        "to GB82 WEST 1234 5698 7654 32 now": "to [IBAN] now",
        "DE89370400440532013000, DE88370400440532013000": "[IBAN], DE88370400440532013000",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "part 123-45-6789": "part 123-45-6789",
        "SSN: 666-45-6789": "SSN: 666-45-6789",
        "(202) 555-0143 is my phone": "[LOCAL_PHONE] is my phone",
        "(202) 555-0143 apples": "(202) 555-0143 apples",
        "call +1 (202) 555-0143": "call [PHONE]",
        'token = "0123456789abcdef0123456789"': 'token = "[SECRET]"',
        'checksum of key = "0123456789abcdef0123"': 'checksum of key = "0123456789abcdef0123"',
        f"10.0.0.7 {CARD}": "[IP] [EMBEDDED_CARD]",
        "version 1.2.3.4 and 1.2.3.256": "version [IP] and 1.2.3.256",
    }
    assert redact_texts(spark, list(cases)) == list(cases.values())


def test_distinguishes_ipv6_from_code_timestamps_and_key_fingerprints(spark):
    addresses = ["2001:db8:0:1:2:3:4:ffff", "2001:DB8::7", "fe80::1ff:fe23:4567:890a"]
    negatives = [
        "rows[2000::2]",
        "face::add",
        "2024:12:31:23:59",
        "2001::db8::7",
        "2001:db8::fffff",
    ]
    negatives += [":".join(["2f3a"] * groups) for groups in (9, 17)]
    texts = [f"from [{address}]:80." for address in addresses]
    assert (
        redact_texts(spark, texts + negatives)
        == ["from [[IPV6]]:80."] * len(texts) + negatives
    )


def test_context_raises_or_lowers_score(spark):
    documents = make_corpus_df(
        spark, [f"Visa {CARD}", f"cardigan {CARD}", f"order 12, {CARD}"]
    )
    scores = documents.select("doc_id", pii.find_personal_data(col("text"))[0]["score"])
    assert [row[1] for row in sorted(scores.collect())] == pytest.approx(
        [1.0, 0.75, 0.55]
    )


def test_redaction_merges_overlaps_and_preserves_surrounding_text(spark):
    cases = {
        None: None,
        "": "",
        f"{CARD}@1.2.3.4.org": "[EMAIL]",
        "\ufeff😀a@b.co\ufeffé 1.2.3.4\0": "\ufeff😀[EMAIL]\ufeffé [IP]\0",
    }
    assert redact_texts(spark, list(cases)) == list(cases.values())


def test_long_runs_and_many_spans_avoid_quadratic_time(spark):
    texts = ["1 " * 300_000, "a" * 600_000 + "@", "7" * 600_000, "+1" + " " * 600_000]
    many_emails = "é a@b.co " * 50_000
    long_email = "a@b" + ".c" * 200_000
    assert redact_texts(spark, [*texts, many_emails, long_email]) == [
        *texts,
        "é [EMAIL] " * 50_000,
        "[EMAIL]",
    ]


def test_scan_uses_no_python_udf_or_shuffle(spark, data_dirs):
    plan = executed_plan(queries.personal_data(spark, data_dirs["small"]))
    assert "Python" not in plan and "Exchange" not in plan
