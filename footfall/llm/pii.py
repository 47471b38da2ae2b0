"""PII detection and redaction using only built-in Spark functions, with no shuffle.

A regex finds candidate spans, a validator confirms them, and context keywords raise or lower their
score. The patterns avoid recursion and heavy backtracking, so runtime is near linear in text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_sort,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    get,
    greatest,
    ifnull,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

CONTEXT_CHARS = 48
CONTEXT_GAIN, CONTEXT_LOSS = 0.35, 0.2
MIN_SCORE = 0.5

# Keywords suggesting that the match after them is not PII.
NEGATIVE_CUES = (
    "example",
    "sample",
    "dummy",
    "version",
    "isbn",
    "sku",
    "order",
    "invoice",
    "checksum",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII ``kind``: a Java regex, a base score and keywords that boost it.

    Matches are leftmost and non-overlapping. A match that fails ``valid`` is dropped, not retried.
    """

    kind: str
    pattern: str
    score: float
    cues: tuple[str, ...]
    valid: Callable[[Column], Column] | None = None


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(match)
    total = aggregate(transform(split(reverse(digits), ""), luhn_value), lit(0), _add)
    return when(length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def is_iban(match: Column) -> Column:
    """Check that the account number has 15 to 34 characters and passes the mod-97 check."""

    def update_remainder(acc: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (acc * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(compact).between(15, 34) & (remainder == 1)


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    octets = split(match, r"\.")
    return forall(
        octets, lambda octet: ifnull(octet.try_cast("int") <= 255, lit(False))
    )


def is_ipv6_address(match: Column) -> Column:
    """Check that the match has eight groups, or three to seven groups and a single ``::``."""
    n_groups = size(split(match, ":+"))
    n_double_colons = regexp_count(match, lit("::"))
    return when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that the area, group and serial numbers are all in valid US SSN ranges."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_IP_CUES = ("ip", "address", "host", "server", "client")
_CARD_CUES = ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta")
_PHONE_CUES = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_CARD_PATTERN = r"(?:[2-6][0-9]{14,15}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})"

# High-confidence recognisers: no context can take their score below MIN_SCORE.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("email", "mail", "contact", "courriel", "correo"),
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        _IP_CUES,
        is_ip_address,
    ),
    Recogniser("card", r"[0-9](?:[ -]?[0-9])++", 0.75, _CARD_CUES, is_card_number),
    Recogniser("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_CUES, is_phone_number),
)
# The additional recognisers need a positive cue, or at least no negative cue, to reach MIN_SCORE.
RECOGNISERS = (
    *CORE_RECOGNISERS,
    Recogniser(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?![A-Za-z0-9])",
        0.65,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        is_iban,
    ),
    Recogniser(
        "embedded_card",
        rf"(?=[2-6])(?:(?<=[0-9][ -]){_CARD_PATTERN}(?![0-9])"
        rf"|(?<![0-9]){_CARD_PATTERN}(?=[ -][0-9]))",
        0.55,
        _CARD_CUES,
        is_card_number,
    ),
    Recogniser(
        "ipv6",
        r"[23Ff](?<![0-9A-Za-z].)(?<!\p{XDigit}{4}:.)\p{XDigit}{3}"
        r"(?:::?\p{XDigit}{1,4}+){1,8}+(?![0-9A-Za-z])",
        0.55,
        _IP_CUES,
        is_ipv6_address,
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![+0-9A-Za-z)].)(?<![0-9)][ .-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        _PHONE_CUES,
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![0-9A-Za-z-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
        0.35,
        ("ssn", "social security", "taxpayer"),
        is_social_security_number,
    ),
    Recogniser(
        "secret",
        r"(?<=[=:\"']|[=:] )[A-Za-z0-9_+/-]{20,}+",
        0.3,
        ("token", "secret", "key", "apikey", "password", "passwd", "credential"),
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def find_personal_data(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text as an array of ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are ordered by
    recogniser, then by start offset; spans of different kinds may overlap. Null or empty text
    yields an empty array.
    """
    spans = concat(*(_find_spans(text, recogniser) for recogniser in recognisers))
    return F.filter(spans, lambda span: span["score"] >= min_score)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a ``[KIND]`` placeholder. Null text stays null.

    Overlapping spans are merged and labelled with the kind of the earliest span, with ties going
    to the longest.
    """
    sorted_spans = array_sort(
        transform(
            spans,
            lambda span: struct(
                span["start"], -span["end"], span["end"], span["kind"]
            ).cast("struct<start: int, longest: int, end: int, kind: string>"),
        )
    )

    def replace_spans(pii_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any in the text.
            part = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\0\0\xfe\xff"), part), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = ifnull(get(max_ends, index - 1), lit(0))
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), label),
            )

        suffix = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(pii_spans, build_segment), ""), suffix)

    def apply_redaction(pii_spans: Column) -> Column:
        max_ends = _prefix_scan(
            transform(pii_spans, lambda span: span["end"]), greatest
        )
        # UTF-32 is fixed-width, so slicing does not have to scan the text.
        utf32 = encode(text, "UTF-32")
        redacted = _let(
            max_ends,
            lambda ends: _let(
                utf32, lambda bytes_: replace_spans(pii_spans, ends, bytes_)
            ),
        )
        return when(size(pii_spans) > 0, redacted).otherwise(text)

    return _let(sorted_spans, apply_redaction)


def _find_spans(text: Column, recogniser: Recogniser) -> Column:
    """Return a span per match, null if invalid. Offsets are prefix sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            prefix = concat_ws(
                "", get(gaps, index - 1), get(matches, index - 1), gaps[index]
            )
            score = _score_match(recogniser, prefix, gaps[index + 1])
            span = struct(lit(recogniser.kind), end - length(match), end, score)
            return when(recogniser.valid(match), span) if recogniser.valid else span

        lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return transform(_prefix_scan(lengths, _add), build_span).cast(_SPANS_SCHEMA)

    def to_spans(matches: Column) -> Column:
        spans = _let(
            split(text, recogniser.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_SCHEMA))

    return _let(regexp_extract_all(text, lit(recogniser.pattern), 0), to_spans)


def _score_match(recogniser: Recogniser, prefix: Column, suffix: Column) -> Column:
    def contains_cue(context: Column, cues: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?![\p{{L}}]|\.\p{{L}})"
        )

    before = right(prefix, lit(CONTEXT_CHARS))
    after = left(suffix, lit(CONTEXT_CHARS))
    has_cue = contains_cue(concat_ws(" ", before, after), recogniser.cues) & lit(
        bool(recogniser.cues)
    )
    delta = CONTEXT_GAIN * has_cue.cast("int") - CONTEXT_LOSS * contains_cue(
        before, NEGATIVE_CUES
    ).cast("int")
    return F.round(least(recogniser.score + delta, lit(1.0)), 2)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in log2(size) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, scan_step
        )

    return _let(values.cast("array<int>"), scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _add(total: Column, value: Column) -> Column:
    return total + value
