"""Time-based train/test split: predictive models train only on data from before the test week.

The test week defaults to the last week in the data, so predictions can be evaluated against
actuals. To predict the upcoming week instead, start it on the day after the latest event.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, datediff, lit, unix_date

from footfall.functions.times import date_literal
from footfall.sinks.scratch import stage_with_metrics

TEST_DAYS = 7


@dataclass(frozen=True)
class Holdout:
    """Staged ``rows`` with a ``day`` offset from ``start``, the first date of the test week.

    Days 0 to 6 are the test week, and earlier days are negative.
    """

    rows: DataFrame
    start: Column

    @property
    def past(self) -> DataFrame:
        """The training rows, dated before the test week."""
        return self.rows.filter(col("day") < 0)


def split_holdout(
    df: DataFrame, week_start: date | None, condition: Column | None = None
) -> Holdout:
    """Stage the rows matching ``condition`` and add their ``day`` offset from the test week's start.

    Without a ``week_start``, the test week ends on the latest ``event_date`` before filtering.
    """
    staged, metrics = stage_with_metrics(
        df, condition, last=F.max(unix_date("event_date"))
    )
    default_start = date_from_unix_date(lit(metrics["last"]) - (TEST_DAYS - 1))
    start = date_literal(week_start) if week_start else default_start
    return Holdout(staged.withColumn("day", datediff("event_date", start)), start)
