"""A seasonal forecast of hourly traffic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    lit,
    pmod,
    posexplode,
    zeroifnull,
)

from footfall.functions.values import sum_where
from footfall.models.holdout import TEST_DAYS, split_holdout
from footfall.operators.traffic import hourly_counts

# Half-life of the exponential decay applied to past days. It lets the forecast track growth, and
# gives negligible weight to events dated decades ago by faulty clocks.
HALF_LIFE_DAYS = 28
NEGLIGIBLE_WEIGHT = 1e-9


def forecast_hourly_traffic(
    events: DataFrame, week_start: date | None = None
) -> DataFrame:
    """Return hourly forecast and actual event counts in the test week per previously seen region.

    Each daily total is the weighted historical mean for that weekday. It is allocated by historical
    traffic per region and hour of day, since regions are in different time zones.
    """
    holdout = split_holdout(hourly_counts(events), week_start)
    weight = F.pow(0.5, -col("day") / HALF_LIFE_DAYS)
    history = holdout.past.withColumns(
        {"weight": weight, "events": weight * col("events")}
    )
    hourly_sums = [sum_where(col("event_hour") == hour, "events") for hour in range(24)]
    forecasts = (
        history.groupBy("region")
        .agg(array(*hourly_sums).alias("by_hour"))
        .select("region", posexplode("by_hour").alias("event_hour", "past_events"))
        .select(
            "*", posexplode(lit(_compute_weekday_shares(history))).alias("day", "share")
        )
    )
    actuals = holdout.rows.filter(col("day") >= 0)
    return forecasts.join(actuals, ["region", "day", "event_hour"], "left").select(
        "region",
        date_add(holdout.start, "day").alias("event_date"),
        "event_hour",
        zeroifnull("events").alias("actual_events"),
        (col("past_events") * col("share")).alias("forecast_events"),
    )


def _compute_weekday_shares(history: DataFrame) -> list[float]:
    """Return the weekday mean for each test day as a fraction of total historical traffic.

    Weekdays missing from the history fall back to the overall daily mean.
    """
    weekdays = (
        history.groupBy("day", "weight")
        .agg(F.sum("events").alias("events"))
        .groupBy(pmod("day", lit(TEST_DAYS)).alias("weekday"))
        .agg(F.sum("events").alias("events"), F.sum("weight").alias("days"))
        .filter(col("days") > NEGLIGIBLE_WEIGHT)
        .collect()
    )
    total = sum(row.events for row in weekdays)
    shares = {row.weekday: row.events / row.days / total for row in weekdays}
    default_share = 1 / sum(row.days for row in weekdays) if weekdays else 0.0
    return [shares.get(day, default_share) for day in range(TEST_DAYS)]
