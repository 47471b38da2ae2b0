"""Approximate aggregations using data sketches."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches
from footfall.queries.inputs import load_history_events
from footfall.sinks.scratch import resolve_output_location
from footfall.sources.tables import read_history


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and total active users."""
    location = resolve_output_location(spark, output_dir) / "daily_user_sketches"
    sketches_df = sketches.daily_user_sketches(load_history_events(spark, data_dir))
    sketches_df.write.mode("overwrite").parquet(location.path)
    return sketches.active_users(
        spark.read.schema(sketches_df.schema).parquet(location.path)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per region and overall to validate the price categories."""
    return sketches.price_quantiles(load_history_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users, sessions and products with at least 0.5% of the raw rows."""
    return sketches.find_heavy_hitters(read_history(spark, data_dir))


def approx_region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user overlap for each pair of regions, as regional user counts are not additive."""
    return sketches.region_overlap(load_history_events(spark, data_dir))
