"""Repair of malformed CSV lines and standardisation of inconsistent values."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import repairs
from footfall.queries.inputs import restore_exports_to_scratch
from footfall.sources.csv_exports import extract_csv
from footfall.sources.tables import read_history


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed export line, with typed fields where it can be safely repaired."""
    return repairs.repair_lines(
        extract_csv(spark, restore_exports_to_scratch(spark, data_dir)).malformed
    )


def standardised_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise spellings and timestamp formats in the raw history before cleaning."""
    return repairs.standardise(read_history(spark, data_dir))


def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare spelling variants of region names, which split a region's metrics in reports."""
    return repairs.find_region_variants(read_history(spark, data_dir))


REGION_SPELLINGS_SQL = r"""
WITH counts AS (
    SELECT region, count(*) AS row_count,
           regexp_replace(strip_accents(lower(trim(region))), '[\x00-\x08\p{Cf}]', '', 'g') AS bare
    FROM clickstream GROUP BY region)
SELECT region,
       first(region) OVER (PARTITION BY bare ORDER BY row_count DESC, region) AS standard_region,
       row_count
FROM counts QUALIFY region <> standard_region
"""
