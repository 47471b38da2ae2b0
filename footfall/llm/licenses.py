"""Scan texts for license templates using only built-in Spark functions.

A notice is much shorter than the text that contains it, so MinHash bands are computed over
sliding windows of the text and short pieces of the templates. A band collision makes the template
a candidate, which is then verified against the exact shingles.

A passage that contains 80% of a template contains four of the five shingles of some piece, and
the overlap ensures that one window covers them all. That window and piece have a Jaccard
similarity of at least 4/9, so 32 bands of two rows give a false negative rate below 0.001. Notices
too short to reach this similarity use one-row bands (52 for a single shingle) for the same bound.
"""

import math
import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.corpus import document_key
from footfall.llm.notices import NOTICES
from footfall.sinks.scratch import release, stage, stage_with_metrics

WINDOW, STRIDE = 8, 4
PIECE = WINDOW - STRIDE + 1
# Band keys take 16 bytes each. Larger template indexes fall back to a shuffle join.
MOST_KEYS_BROADCAST = 4_000_000


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    miss_probability: float = 0.001,
) -> DataFrame:
    """Return each ``doc_id`` and ``license`` where the text contains a template of that license.

    ``templates`` has ``license`` and ``text`` columns and defaults to the common :data:`NOTICES`.
    ``containment`` is the exact fraction of the best-matching template's distinct shingles found
    in the text. Case and punctuation are ignored. Shingles default to three words, the length of
    the shortest notice.

    Texts and templates that are null or shorter than a shingle never match. Rows with the same id
    and text are deduplicated, and null ids are treated like any other id. Texts are never
    truncated. An empty corpus returns no rows, and extra columns are ignored.
    """
    if templates is None:
        notices = (struct(lit(name), lit(text)) for name, text in NOTICES)
        one_row = documents.sparkSession.range(1, numPartitions=1)
        templates = one_row.select(inline(array(*notices))).toDF("license", "text")
    templates = templates.select(
        xxhash64("license", "text").alias("template"), "license", _extract_words()
    ).dropDuplicates(["template"])
    candidates = _find_candidates(
        documents, templates, min_containment, shingle_words, miss_probability
    )

    template_shingles = array_distinct(
        _build_shingles(shingle_words, _concat_words)
    ).alias("wanted")
    templates = stage(templates.select("template", "license", template_shingles))
    intersection_size = F.size(array_intersect("shingles", "wanted"))
    return (
        documents.select(document_key(), "text")
        .join(candidates, "document")
        .select("document", "templates", _extract_words())
        .select(
            "document",
            "templates",
            _build_shingles(shingle_words, _concat_words).alias("shingles"),
        )
        .withColumn("template", explode("templates"))
        .join(templates, "template")
        .groupBy("document", "license")
        .agg(F.max(intersection_size / F.size("wanted")).alias("containment"))
        .filter(col("containment") >= min_containment)
        .select("document.doc_id", "license", "containment")
    )


def choose_lsh_bands(
    num_shingles: int, min_containment: float, miss_probability: float
) -> tuple[int, int]:
    """Return the rows per band and number of bands for a piece with ``num_shingles`` shingles."""

    def min_jaccard(size: int) -> float:
        intersection_size = max(math.ceil(size * min_containment - 1e-9), 1)
        return intersection_size / (WINDOW + size - intersection_size)

    similarity = min_jaccard(num_shingles)
    band_rows = 2 if similarity >= min_jaccard(PIECE) else 1
    return band_rows, math.ceil(
        math.log(miss_probability) / math.log(1 - similarity**band_rows)
    )


def _find_candidates(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float,
    shingle_words: int,
    miss_probability: float,
) -> DataFrame:
    """Return each ``document`` with an LSH collision and its set of candidate ``templates``."""
    band_configs = [
        choose_lsh_bands(size, min_containment, miss_probability)
        for size in range(1, PIECE + 1)
    ]
    hashes = _build_shingles(shingle_words, _hash_words).alias("hashes")
    configs_by_size = array(*(lit(list(config)) for config in band_configs))
    piece_config = get(configs_by_size, least(F.size("hashes"), lit(PIECE)) - 1)
    pieces = _compute_band_keys(
        templates.select("template", hashes), PIECE, 1, band_configs
    )
    pieces = pieces.filter(
        (col("rows") == piece_config[0]) & (col("band") < piece_config[1])
    )
    index, metrics = stage_with_metrics(
        pieces.select("key", "template").distinct(), keys=count("*")
    )

    doc_hashes = documents.select(document_key(), _extract_words()).select(
        "document", hashes
    )
    collisions = _compute_band_keys(doc_hashes, WINDOW, STRIDE, band_configs).join(
        broadcast(index) if metrics["keys"] <= MOST_KEYS_BROADCAST else index, "key"
    )
    candidates = stage(
        collisions.groupBy("document").agg(collect_set("template").alias("templates"))
    )
    release(index)
    return candidates


def _compute_band_keys(
    rows: DataFrame, width: int, stride: int, band_configs: list[tuple[int, int]]
) -> DataFrame:
    """Compute an LSH ``key`` for each window over ``hashes`` and each one- or two-row ``band``.

    Windows and bands are exploded into scalar columns so that codegen produces a single loop.
    """
    rng = random.Random(0)
    bands = []
    for band_rows, num_bands in sorted(dict(sorted(band_configs)).items()):
        for band in range(num_bands):
            multipliers = [rng.randrange(1, 2**31, 2) for _ in range(band_rows)]
            values = (band_rows, band, multipliers[0], multipliers[-1])
            bands.append(struct(*map(lit, values)))
    bands = array(*bands).cast(
        "array<struct<rows: int, band: int, first: long, last: long>>"
    )

    size = F.size("hashes")
    last_start = greatest(size - width + stride - 1, lit(0))
    starts = when(size > 0, sequence(lit(0), last_start, lit(stride)))
    hash_cols = {f"member{n}": get("hashes", col("start") + n) for n in range(width)}

    def min_hash(multiplier: str) -> Column:
        # An odd multiplier permutes the 32-bit values, and the product cannot overflow.
        permuted = (
            (col(name) * col(multiplier)).bitwiseAND(2**32 - 1) for name in hash_cols
        )
        return least(*permuted)

    windows = rows.withColumn("start", explode(starts)).withColumns(hash_cols)
    key = shiftleft(min_hash("first"), 32).bitwiseOR(min_hash("last"))
    return windows.select("*", inline(bands)).withColumn("key", ifnull(key, lit(0)))


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0).alias("words")


def _build_shingles(length: int, combine: Callable[[list[Column]], Column]) -> Column:
    """Apply ``combine`` to every ``length`` consecutive ``words``; return null if too few."""
    words = col("words")
    starts = when(F.size(words) >= length, sequence(lit(0), F.size(words) - length))
    return transform(
        starts, lambda start: combine([words[start + n] for n in range(length)])
    )


def _concat_words(words: list[Column]) -> Column:
    return concat_ws(" ", *words)


def _hash_words(words: list[Column]) -> Column:
    return shiftrightunsigned(xxhash64(*words), 32)
