"""Streaming jobs that monitor the raw feed, without cleaning or deduplicating it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.functions import rules
from footfall.functions.times import to_utc_instant, from_utc_instant
from footfall.functions.values import is_nonempty
from footfall.schema import ARRIVAL_ORDER, FEED_SCHEMA
from footfall.sinks.files import Location
from footfall.streaming.feed import create_deduplicating_writer
from footfall.streaming.job import StreamJob, create_update_writer
from footfall.streaming.stores import AppendLog, Snapshots


class QualityMonitor(StreamJob):
    """Count data quality violations in one-hour ``received_at`` windows sliding every 15 minutes.

    Each batch adds its counts to the stored totals, so out-of-order rows are never dropped.
    """

    def __init__(self, inbox: Location, folder: Location):
        super().__init__(inbox, folder)
        schema_ddl = (
            "window_start timestamp_ntz, row_count long, missing_users long, bad_durations long, "
            "bad_prices long, bad_timestamps long, faulty_rows long"
        )
        self.windows = Snapshots(folder / "quality", StructType.fromDDL(schema_ddl))

    def writers(self) -> dict[str, DataStreamWriter]:
        violations = {
            "missing_users": ~is_nonempty("user_id"),
            "bad_durations": ~rules.is_valid_duration(),
            "bad_prices": ~rules.is_valid_price(),
            "bad_timestamps": ~rules.is_valid_timestamp(),
        }
        conditions = {
            "row_count": lit(True),
            **violations,
            "faulty_rows": greatest(*violations.values()),
        }
        indicators = (
            condition.cast("long").alias(name) for name, condition in conditions.items()
        )
        return {
            "quality": create_update_writer(
                self.deliveries().select("received_at", *indicators), self._store
            )
        }

    def result(self) -> DataFrame:
        violation_rate = col("faulty_rows") / col("row_count")
        return (
            self.windows.read()
            .withColumn("faulty_share", violation_rate)
            .drop("faulty_rows")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        window = F.window(
            to_utc_instant(col("received_at")), "60 minutes", "15 minutes"
        )
        windowed_df = batch_df.withColumn("window", window)
        windowed_df = windowed_df.withColumn(
            "window_start", from_utc_instant(col("window.start"))
        )
        previous_df = self.windows.as_of(batch_id - 1)
        sums = (
            F.sum(name).alias(name) for name in previous_df.drop("window_start").columns
        )
        combined_df = previous_df.unionByName(windowed_df.select(previous_df.columns))
        self.windows.write(combined_df.groupBy("window_start").agg(*sums), batch_id)


class NewUsers(StreamJob):
    """Emit one row for each user id in the feed that is absent from the raw ``history``.

    The first batch seeds the deduplication state with the historical users, ordered before all
    feed events. This avoids joining every later batch against them.
    """

    def __init__(self, inbox: Location, folder: Location, history: DataFrame):
        super().__init__(inbox, folder)
        self.history = history
        self.known = AppendLog(
            folder / "known_users", StructType([FEED_SCHEMA["user_id"]])
        )
        columns = ("user_id", "arrival_id", "received_at", "region", "device")
        self.announced = AppendLog(
            folder / "new_users", StructType([FEED_SCHEMA[name] for name in columns])
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        if not self.known.folder.names("batch_id="):
            self.known.append(self.history.select("user_id").distinct(), batch_id=0)
        user_records = (
            self.deliveries()
            .unionByName(self.known.follow(), allowMissingColumns=True)
            .filter(is_nonempty("user_id"))
        )

        def append_new_users(first_seen_df: DataFrame, batch_id: int) -> None:
            self.announced.append(first_seen_df.dropna(subset="arrival_id"), batch_id)

        columns = [*ARRIVAL_ORDER, "region", "device"]
        return {
            "announce": create_deduplicating_writer(
                user_records, ["user_id"], columns, append_new_users
            )
        }

    def result(self) -> DataFrame:
        return self.announced.read()
