"""Quality filters: count-based rules for short or repetitive text, and n-gram perplexity bands.

The per-language models are estimated from the whole corpus. Markup is stripped first so that they
do not learn to expect frequent junk. Very high perplexity indicates noise or a different language,
and very low perplexity indicates boilerplate.

Heavily duplicated text also has low perplexity, regardless of its quality. Exact duplicates and
most near duplicates share the same MinHash over word windows, which defines a duplicate group
(the ``family`` column). Each family counts once towards the bands, and large families are left to
deduplication instead of being rejected for low perplexity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log2,
    percentile,
    regexp_replace,
    sqrt,
    when,
)

from footfall.llm import kneser_ney
from footfall.llm.arrays import factorise, rolling_hashes
from footfall.llm.chunks import map_chunks
from footfall.llm.corpus import document_key, wrap_with_document_key
from footfall.llm.hash_arrays import MAX_BROADCAST_ENTRIES, TOTALS_SCHEMA
from footfall.llm.words import Words
from footfall.operators.spreading import join_lookup
from footfall.sinks.scratch import stage

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and language model settings.

    Each language's band is set around its median log10 perplexity. It extends further above the
    median than below, because quotations and names raise the perplexity of good text. The standard
    deviation is estimated from the interquartile range. ``markup`` is the regex stripped from the
    training text. A family of two or more texts is large if it holds at least
    ``large_family_share`` of its language's words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    deviations_below: float = 5.0
    deviations_above: float = 10.0
    least_deviation: float = 0.1
    large_family_share: float = 0.001
    markup: str = f"[{SYMBOLS}]+|[!?][!?]+"
    order: int = 5
    tokenise: kneser_ney.Tokeniser = kneser_ney.byte_tokens
    most_broadcast: int = MAX_BROADCAST_ENTRIES


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a pass/fail flag for each ``doc_id``, ``text``, ``lang`` row.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (from :data:`SYMBOLS`).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by windows that occur more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``log_perplexity``: log10 of the per-word perplexity, counting end-of-text as a word.
    - ``band_low`` and ``band_high``: the bounds on ``log_perplexity``. They are wider for texts
      shorter than the language's median, whose mean is noisier. Large families have a lower
      bound of 0.
    - ``kept``: the text passes both the count-based rules and the perplexity band.

    Null text is treated as empty and fails. A null ``lang`` is treated as a separate language.
    Every row is assessed, including those with null or duplicate ids. The bounds are inclusive.
    An empty corpus yields no rows, and extra columns are ignored.
    """
    return (
        _compute_quality_metrics(documents, rules)
        .select("document.doc_id", "*")
        .drop("document")
    )


def keep_good(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns."""
    rejected = (
        _compute_quality_metrics(documents, rules)
        .filter(~col("kept"))
        .select("document")
    )
    # Join against only the rejected keys, staged so the planner knows their size before shuffling text.
    rejected = stage(rejected.distinct())
    return (
        wrap_with_document_key(documents, "lang")
        .join(rejected, "document", "left_anti")
        .select("row.*")
    )


def _compute_quality_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    cleaned = documents.select(
        "lang", regexp_replace("text", rules.markup, "").alias("text")
    )
    scorer, table = kneser_ney.estimate_model(
        cleaned, rules.order, rules.tokenise, rules.most_broadcast
    )

    def compute_chunk_metrics(chunk: pa.RecordBatch) -> dict:
        keys = {name: chunk[name] for name in ("document", "language")}
        return (
            keys
            | _compute_text_counts(chunk["text"], rules.repeat_window)
            | scorer.totals(chunk)
        )

    texts = documents.select(document_key("lang"), kneser_ney.language_key(), "text")
    schema = f"document {texts.schema['document'].dataType.simpleString()}, "
    schema += (
        "".join(f"{name} long, " for name in ("language", *COUNT_COLUMNS, "family"))
        + TOTALS_SCHEMA
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = stage(
        table.complete(map_chunks(texts, compute_chunk_metrics, schema))
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("log_perplexity", -col("total") / (n_words + 1))
    )
    length_factor = sqrt(greatest(col("usual_words") / (n_words + 1), lit(1)))
    stddev = greatest("deviation", lit(rules.least_deviation)) * length_factor
    low = col("median") - rules.deviations_below * stddev
    is_large_family = col("family_words") >= rules.large_family_share * col(
        "language_words"
    )
    low = when(is_large_family, 0.0).otherwise(low)
    high = col("median") + rules.deviations_above * stddev
    family_stats = stage(_aggregate_families(metrics))
    enriched = join_lookup(
        metrics, family_stats.filter(col("texts") > 1), ["language", "family"], "left"
    )
    return join_lookup(
        enriched, _compute_perplexity_bands(family_stats), ["language"], "left"
    ).select(
        "document",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & col("log_perplexity").between(low, high)).alias("kept"),
        "log_perplexity",
        low.alias("band_low"),
        high.alias("band_high"),
    )


def _aggregate_families(metrics: DataFrame) -> DataFrame:
    """Compute each family's size and max log perplexity over texts that pass the count-based rules."""
    return (
        metrics.filter(~col("base_failed"))
        .groupBy("language", "family")
        .agg(
            count("*").alias("texts"),
            F.sum("n_words").alias("family_words"),
            F.max("log_perplexity").alias("level"),
        )
    )


def _compute_perplexity_bands(family_stats: DataFrame) -> DataFrame:
    """Compute ``median``, ``deviation``, ``usual_words`` and ``language_words`` per language.

    Values are rounded first to bound the size of each language's percentile histogram.
    """
    quartiles = percentile(F.round("level", 3), [0.25, 0.5, 0.75])
    log_words = F.round(log2(col("family_words") / col("texts")), 2)
    return family_stats.groupBy("language").agg(
        quartiles[1].alias("median"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("deviation"),
        F.pow(2, percentile(log_words, 0.5)).alias("usual_words"),
        F.sum("family_words").alias("language_words"),
    )


def _compute_text_counts(texts: pa.Array, repeat_window: int) -> dict:
    words = Words(texts)
    content, n_rows = words.content, len(texts)

    starts = words.windows(repeat_window)
    window_hashes = rolling_hashes(words.hashes(), repeat_window)[starts]
    min_hashes = np.full(n_rows, np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owners[starts], window_hashes)
    # Add the row index so that identical windows in different texts do not match.
    _, codes = factorise(window_hashes + words.owners[starts])
    span_starts, span_ends = words.covered(
        starts[np.bincount(codes)[codes] > 1], repeat_window
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(words.in_word & (content & 0xC0 != 0x80)),
        "n_symbols": words.count_bytes(is_symbol[content]),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.large_binary())), np.int64
        ),
        "n_repeat_words": np.bincount(
            words.owners[span_starts], span_ends - span_starts, n_rows
        ).astype(np.int64),
        "family": min_hashes,
    }


def _count_duplicate_lines(text: pa.Scalar) -> int:
    lines = [line for line in (text.as_py() or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
