"""Optional repairs for data that loading and cleaning would drop or treat as distinct values.

Cleaning compares strings byte by byte and never repairs them, so run these steps before it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collate,
    count,
    desc,
    first,
    get,
    lit,
    lower,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from footfall.functions.times import parse_timestamp
from footfall.operators.spreading import join_lookup
from footfall.schema import DEVICES, RAW_COLUMNS
from footfall.sinks.scratch import stage
from footfall.sources.csv_exports import (
    RAW_LINE,
    is_well_formed,
    split_fields,
    cast_fields,
)

# Recoverable errors at the end of a line, as (regex, replacement) pairs.
LINE_END_REPAIRS = {
    "decimal_comma": (r',"(-?\d+),(\d\d?)"\z', ",$1.$2"),
    "currency": (r",(-?\d+(?:\.\d+)?) ?(?:руб\.?|₽)\z", ",$1"),
    "trailing_note": (r",\p{Alpha}*\z", ""),
    "bare_decimal_comma": (r",(-?\d+),(\d\d?)\z", ",$1.$2"),
}
# The digits after an unquoted comma could also be an extra tenth field.
UNCERTAIN_REPAIRS = ("bare_decimal_comma",)

# Alternative timestamp formats with at least minute precision, mapped to their replacements.
TIMESTAMP_REPAIRS = {
    r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z?\z": "$1 $2",
    r"\A(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d:\d\d)\z": "$3-$2-$1 $4",
    r"\A(\d{4}-\d\d-\d\d \d\d:\d\d)\z": "$1:00",
}


def repair_lines(malformed: DataFrame) -> DataFrame:
    """Return each quarantined ``raw_line`` with the ``repair`` that fixes it and its parsed fields.

    A repair is accepted only if the line then parses and has a documented device and a duration,
    which confirms that no field has shifted. It is ``certain`` unless the line is ambiguous.
    Unrecoverable lines, such as truncated ones, have nulls in all the added columns.
    """
    line = col(RAW_LINE)
    fields_by_repair = {"semicolons": split_fields(line, separator=";")}
    for name, (pattern, replacement) in LINE_END_REPAIRS.items():
        fields_by_repair[name] = split_fields(
            regexp_replace(line, pattern, replacement)
        )
    candidates = [
        struct(lit(name).alias("repair"), fields.alias("cells"))
        for name, fields in fields_by_repair.items()
    ]

    def is_valid_repair(candidate: Column) -> Column:
        typed_fields = dict(zip(RAW_COLUMNS, cast_fields(candidate["cells"])))
        is_aligned = (
            typed_fields["device"].isin(*DEVICES)
            & typed_fields["duration_sec"].isNotNull()
        )
        return is_well_formed(candidate["cells"]) & is_aligned

    is_certain = (~col("best.repair").isin(*UNCERTAIN_REPAIRS)).alias("certain")
    return malformed.withColumn(
        "best", get(F.filter(array(*candidates), is_valid_repair), 0)
    ).select(RAW_LINE, "best.repair", is_certain, *cast_fields(col("best.cells")))


def standardise(raw: DataFrame) -> DataFrame:
    """Standardise the values of all raw rows and list the changed columns in ``repaired``.

    Trims and lowercases users, actions and devices, strips tracking suffixes from product ids,
    converts alternative timestamp formats, and maps regions using :func:`find_region_variants`.
    """
    region_lookup = stage(find_region_variants(raw).select("region", "standard_region"))
    standardised = {
        "user_id": _normalise_text("user_id"),
        "action": _normalise_text("action"),
        "timestamp": _standardise_timestamp(col("timestamp")),
        "region": coalesce("standard_region", "region"),
        "device": _normalise_text("device"),
        "product_id": substring_index("product_id", "?", 1),
    }
    changed_columns = [
        when(col(f"new.{name}") != col(name), name).otherwise("")
        for name in standardised
    ]
    return (
        join_lookup(raw, region_lookup, ["region"], "left")
        .withColumn(
            "new", struct(*(value.alias(name) for name, value in standardised.items()))
        )
        .select(
            *(f"new.{name}" if name in standardised else name for name in RAW_COLUMNS),
            array_remove(array(*changed_columns), "").alias("repaired"),
        )
    )


def find_region_variants(raw: DataFrame) -> DataFrame:
    """Return each variant ``region`` spelling with its ``standard_region`` and ``row_count``.

    Spellings are equivalent if they differ only in padding, case, accents, invisible characters
    or Unicode normalisation form. The most frequent one is the standard.
    """
    counts = (
        raw.dropna(subset="region").groupBy("region").agg(count("*").alias("row_count"))
    )
    variant_window = Window.partitionBy(collate(trim("region"), "UNICODE_CI_AI"))
    most_frequent = first("region").over(
        variant_window.orderBy(desc("row_count"), "region")
    )
    spellings = counts.select(
        "region", most_frequent.alias("standard_region"), "row_count"
    )
    return spellings.filter(col("region") != col("standard_region"))


def _normalise_text(name: str) -> Column:
    """Trim and lowercase a column. Blank values are kept, as emptying them could drop the row."""
    return when(trim(name) == "", col(name)).otherwise(lower(trim(name)))


def _standardise_timestamp(raw_timestamp: Column) -> Column:
    reformatted = raw_timestamp
    for pattern, replacement in TIMESTAMP_REPAIRS.items():
        reformatted = regexp_replace(reformatted, pattern, replacement)
    repaired = when(
        parse_timestamp(raw_timestamp).isNull(),
        parse_timestamp(reformatted).cast("string"),
    )
    return coalesce(repaired, raw_timestamp)
