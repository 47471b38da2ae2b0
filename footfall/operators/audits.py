"""Audits of rows dropped during loading and cleaning, and of differences between cleaned tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    ifnull,
    isnotnull,
    least,
    lit,
    replace,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions import rules
from footfall.functions.values import sum_where
from footfall.operators.cleaning import TEXT_KEY, dedupe, min_payload
from footfall.operators.sieves import MAY_MATCH, build_bloom_filter, probe_bloom_filter
from footfall.operators.spreading import join_lookup, repeat_rows
from footfall.schema import EVENT_KEY, RAW_COLUMNS
from footfall.sinks.scratch import stage
from footfall.sources import csv_exports

DRIFT_COLUMNS = (
    "action",
    "device",
    "region",
    "event_hour",
    "session_category",
    "price_category",
)


def row_funnel(parsed: DataFrame) -> DataFrame:
    """Return one row counting the parsed CSV lines left after each stage, in a single pass."""
    is_malformed = col("malformed")
    by_key = (
        parsed.groupBy(*TEXT_KEY, isnotnull(csv_exports.RAW_LINE).alias("malformed"))
        .agg(count("*").alias("lines"), min_payload().alias("payload"))
        .select("*", "payload.*")
    )
    is_valid = ~is_malformed & rules.has_valid_values()
    return by_key.agg(
        zeroifnull(F.sum("lines")).alias("loaded_rows"),
        zeroifnull(sum_where(is_malformed, "lines")).alias("malformed_rows"),
        count_if(~is_malformed).alias("deduped_rows"),
        count_if(is_valid).alias("valid_rows"),
        count_if(is_valid & rules.is_valid_timestamp()).alias("clean_rows"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate the header and count malformed lines by type for each file in the line archive."""
    line = col("line")
    fields = col("cells")
    status = col("verdict")
    classified = lines.withColumn("cells", csv_exports.split_fields(line)).select(
        "file_name",
        when((col("line_no") == 1) & (line == csv_exports.HEADER), "header")
        .when(~csv_exports.is_data_line(), "skipped")
        .when(csv_exports.is_well_formed(fields), "sound")
        .when(csv_exports.has_expected_field_count(fields), "numbers")
        .otherwise("cells")
        .alias("verdict"),
    )
    file_stats = classified.groupBy("file_name").agg(
        bool_or(status == "header").alias("header_ok"),
        count_if(status.isin("sound", "numbers", "cells")).alias("data_lines"),
        count_if(status == "cells").alias("wrong_cell_count"),
        count_if(status == "numbers").alias("bad_numbers"),
    )
    malformed_count = col("wrong_cell_count") + col("bad_numbers")
    return file_stats.withColumn(
        "malformed_share", try_divide(malformed_count, "data_lines")
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row that cleaning drops, unchanged, with the rejection ``reason``.

    Numbering rows over a window would shuffle all rows for a key to one task. Instead, identical
    rows are collapsed into one row with a count and expanded again at the end.
    """
    candidates = stage(
        _find_duplicate_candidates(raw, also=rules.first_failed_rule().isNotNull())
    )
    deduped = dedupe(candidates)
    invalid = deduped.withColumn("reason", rules.first_failed_rule()).dropna(
        subset="reason"
    )
    duplicate_counts = (
        candidates.unionByName(deduped.withColumn("copies", lit(-1)))
        .groupBy(*RAW_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    duplicates = repeat_rows(duplicate_counts, col("copies")).select(
        *RAW_COLUMNS, lit("duplicate")
    )
    return invalid.union(duplicates)


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return duplicate keys, flagged ``shadowed`` if deduplication picks an invalid row over a valid one."""
    has_valid_payload = rules.is_valid_duration() & rules.is_valid_price()
    duplicates = (
        _find_duplicate_candidates(raw, also=lit(False))
        .groupBy(*TEXT_KEY)
        .agg(
            F.sum("copies").alias("all_copies"),
            count("*").alias("variants"),
            sum_where(has_valid_payload, "copies").alias("valid_payloads"),
            min_payload().alias("taken"),
        )
        .filter(col("all_copies") > 1)
        .select("*", "taken.*")
    )
    has_valid_key = rules.is_valid_user() & rules.is_valid_timestamp()
    valid_copies = when(has_valid_key, col("valid_payloads")).otherwise(0)
    return duplicates.select(
        *EVENT_KEY,
        col("all_copies").alias("copies"),
        "variants",
        valid_copies.alias("valid_copies"),
        ((valid_copies > 0) & ~has_valid_payload).alias("shadowed"),
    )


def compare_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Reconcile two cleaned tables, counting total and unmatched rows on each side by date.

    Rows are serialised to two strings and partitioned by date and session, which compresses far
    better than shuffling separate columns. A cleaned session has at most about one row per second.
    """
    session_columns = ("user_id", "session_id")
    value_columns = (
        "region",
        "device",
        "timestamp",
        "duration_sec",
        "price",
        "action",
        "product_id",
    )
    columns = (
        "event_date",
        _serialise_columns(session_columns).alias("visit"),
        _serialise_columns(value_columns).alias("rest"),
    )
    combined = old.withColumn("is_old", lit(True)).select(
        "is_old", "event_date", *RAW_COLUMNS
    )
    combined = combined.union(
        new.withColumn("is_old", lit(False)).select(combined.columns)
    )
    row_counts = (
        # Adding zero normalises -0.0 to 0.0; they are equal but serialise differently.
        combined.withColumn("price", col("price") + 0.0)
        .select("is_old", *columns)
        .repartition("event_date", "visit")
        .groupBy("event_date", "visit", "rest")
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    matched_count = least("old", "new")
    return row_counts.groupBy("event_date").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(col("old") - matched_count).alias("only_old"),
        F.sum(col("new") - matched_count).alias("only_new"),
    )


def measure_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Measure distribution drift between two cleaned tables for each of :data:`DRIFT_COLUMNS`.

    ``moved_share`` is the total variation distance: the share of events that would need to change
    value to restore the old distribution. ``top_value`` is the value whose share changed most.
    """
    combined = old.withColumn("is_old", lit(True)).unionByName(
        new.withColumn("is_old", lit(False))
    )
    counts = (
        combined.groupBy(*DRIFT_COLUMNS)
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
        .withColumn("event_hour", col("event_hour").cast("string"))
        .unpivot(["old", "new"], list(DRIFT_COLUMNS), "column_name", "top_value")
        .groupBy("column_name", "top_value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    column_window = Window.partitionBy("column_name")
    shares = {
        "old_share": try_divide("old", F.sum("old").over(column_window)),
        "new_share": try_divide("new", F.sum("new").over(column_window)),
    }
    change = F.abs(col("new_share") - col("old_share"))
    largest_change = F.max(struct(change.alias("change"), "top_value", *shares))
    return (
        counts.withColumns(shares)
        .dropna(subset=list(shares))
        .groupBy("column_name")
        .agg((F.sum(change) / 2).alias("moved_share"), largest_change.alias("top"))
        .select(
            "column_name",
            "moved_share",
            "top.top_value",
            "top.old_share",
            "top.new_share",
        )
    )


def _serialise_columns(columns: Sequence[str]) -> Column:
    """Serialise columns to one string that unambiguously encodes their string values and nulls."""

    def encode_field(name: str) -> Column:
        escaped = replace(col(name).cast("string"), lit("%"), lit("%25"))
        return ifnull(replace(escaped, lit(","), lit("%2C")), lit("%00"))

    return concat_ws(",", *map(encode_field, columns))


def _find_duplicate_candidates(raw: DataFrame, also: Column) -> DataFrame:
    """Return distinct rows, with ``copies`` counts, that may have a duplicate key or match ``also``.

    Duplicates are detected on a hash of the key, which is cheap to shuffle. Hash collisions only
    add false positives; every key in the result appears with all of its rows.
    """
    hashed = raw.withColumn("digest", xxhash64(*TEXT_KEY))
    key_hash = col("digest")
    duplicate_hashes = stage(hashed.groupBy(key_hash).count().filter(col("count") > 1))
    # If the lookup is too large to broadcast, only rows that pass the Bloom filter are shuffled.
    prefiltered = probe_bloom_filter(
        hashed, build_bloom_filter(duplicate_hashes, key_hash), key_hash
    ).filter(col(MAY_MATCH) | also)
    candidates = join_lookup(prefiltered, duplicate_hashes, ["digest"], "left").filter(
        isnotnull("count") | also
    )
    return candidates.groupBy(*RAW_COLUMNS).agg(count("*").alias("copies"))
