"""Star schema for the cleaned events, with surrogate keys that are stable across loads::

facts/event_date=<date>/    one row per event, with keys in place of the five columns below
dimensions/<column>/        one row per user_id, product_id, region, device or action
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ifnull, isnull, lit
from pyspark.sql.types import LongType, StructField, StructType

from footfall.operators.cleaning import enrich
from footfall.operators.ranking import with_preceding_sums
from footfall.operators.spreading import join_lookup
from footfall.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, RAW_COLUMNS
from footfall.session import run_concurrently
from footfall.sinks.event_table import by_date
from footfall.sinks.files import Location
from footfall.sinks.scratch import release, stage_with_metrics
from footfall.streaming.stores import Snapshots

# Maps each dimension's natural key column to its surrogate key column in the fact table.
KEYS = {
    "user_id": "user_key",
    "product_id": "product_key",
    "region": "region_key",
    "device": "device_key",
    "action": "action_key",
}
# Join the small dimensions first, since their keys are smaller than the strings they replace.
_LOOKUP_ORDER = ("region", "device", "action", "user_id", "product_id")
FACT_SCHEMA = StructType(
    [
        StructField(KEYS[f.name], LongType()) if f.name in KEYS else f
        for f in CLEANED_SCHEMA
    ]
)
MEMBER_COLUMNS = (
    "member_value string, member_key long, first_load int, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz"
)


class Warehouse:
    """Fact and dimension tables stored in a folder. Supports one writer at a time."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self._facts = folder / "facts"
        schema = StructType.fromDDL(MEMBER_COLUMNS)
        self.dimensions = {
            name: Snapshots(folder / "dimensions" / name, schema) for name in KEYS
        }

    def load(self, events: DataFrame, load_id: int) -> None:
        """Upsert dimension members from ``events``, then overwrite their dates' fact partitions.

        Members are never deleted and their keys never change, so loads are idempotent and safe to
        rerun after an interruption. Null and the empty string are distinct members. ``events`` is
        scanned once per dimension and once for the facts, so it should be a materialised table.
        """
        run_concurrently(
            self.spark, lambda name: self._add_members(name, events, load_id), KEYS
        )
        # Joining a large dimension shuffles the facts, so drop the derived columns first.
        facts = events.select(*RAW_COLUMNS, "event_timestamp").drop("timestamp")
        for name in _LOOKUP_ORDER:
            keys = self.dimensions[name].read().select("member_value", "member_key")
            # Neither side is pre-partitioned by the join key, so Spark can split skewed partitions.
            facts = facts.join(keys, col(name).eqNullSafe(col("member_value")), "left")
            facts = facts.drop(name, "member_value").withColumnRenamed(
                "member_key", KEYS[name]
            )
        event_time = col("event_timestamp")
        facts = enrich(by_date(facts.withColumn("event_date", event_time.cast("date"))))
        facts = facts.withColumn("timestamp", event_time.cast("string"))
        writer = facts.select(FACT_SCHEMA.names).write.partitionBy("event_date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._facts.path, "overwrite"
        )

    def facts(self) -> DataFrame:
        """Read the fact table across all loads."""
        return self.spark.read.schema(FACT_SCHEMA).parquet(self._facts.create().path)

    def events(self) -> DataFrame:
        """Reconstruct the loaded events by joining the facts to the dimensions."""
        events = self.facts()
        for name, key in KEYS.items():
            members = self.dimensions[name].read().select("member_value", "member_key")
            events = join_lookup(events, members.toDF(name, key), [key])
        return events.select(*CLEANED_COLUMNS)

    def members(self) -> DataFrame:
        """Return the members of each ``dimension`` with their event count and total duration."""

        def get_member_totals(name: str) -> DataFrame:
            totals = self.facts().groupBy(col(KEYS[name]).alias("member_key"))
            totals = totals.agg(
                count("*").alias("event_count"),
                F.sum("duration_sec").alias("total_time"),
            )
            members = self.dimensions[name].read()
            return members.join(totals, "member_key").select(
                lit(name).alias("dimension"),
                *members.columns,
                "event_count",
                "total_time"
            )

        return reduce(DataFrame.union, map(get_member_totals, KEYS))

    def _add_members(self, name: str, events: DataFrame, load_id: int) -> None:
        """Write a dimension's next version, assigning new members sequential keys in value order."""
        dimension = self.dimensions[name]
        occurrences = events.select(name, "event_timestamp", "event_timestamp")
        members, metrics = stage_with_metrics(
            occurrences.toDF("member_value", "first_seen", "last_seen")
            .unionByName(dimension.read(), allowMissingColumns=True)
            .groupBy("member_value")
            .agg(
                F.max("member_key").alias("member_key"),
                ifnull(F.max("first_load"), lit(load_id)).alias("first_load"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            ),
            keys=count("member_key"),
        )
        is_new = isnull("member_key")
        inserts = with_preceding_sums(
            members.filter(is_new), ["member_value"], ahead=lit(1)
        )
        inserts = inserts.withColumn(
            "member_key", col("ahead") + metrics["keys"] + 1
        ).drop("ahead")
        dimension.write(
            members.filter(~is_new).unionByName(inserts), dimension.latest() + 1
        )
        release(members)
