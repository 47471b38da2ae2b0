"""User-level analytics over time. Events with the placeholder user ID count toward no user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    md5,
    posexplode,
    sequence,
    struct,
    substring,
    unix_date,
    when,
)

from footfall.functions.rules import is_action, is_known_user
from footfall.functions.times import (
    HOUR,
    MINUTE,
    event_second,
    from_epoch_second,
    period_index,
    week_start,
)
from footfall.functions.values import is_finite, round_to_cents, is_nonempty, sum_where
from footfall.operators.graphs import connected_components
from footfall.operators.ranking import with_preceding_sums
from footfall.operators.spreading import join_lookup
from footfall.operators.timelines import hourly_slice, build_validity_periods
from footfall.schema import RAW_COLUMNS, UNKNOWN_REGION
from footfall.sinks.scratch import stage, stage_with_metrics

SCORE_STEPS = 5


def burst_users(
    events: DataFrame, span: int = MINUTE, threshold: int = 20
) -> DataFrame:
    """Return users with at least ``threshold`` events in any window of ``span`` seconds.

    The sliding window sums per-second counts, partitioned by user and hour. The seconds just before
    each hour are replicated into its partition so windows that cross the boundary are complete.
    """
    second = col("second")
    per_second = (
        events.filter(is_known_user())
        .groupBy("user_id", event_second())
        .agg(count("*").alias("n"))
    )
    sliding_window = (
        Window.partitionBy("hour", "user_id").orderBy(second).rangeBetween(1 - span, 0)
    )
    hourly_peaks = (
        per_second.withColumn(
            "hour",
            explode(sequence(hourly_slice(), period_index(second + (span - 1), HOUR))),
        )
        .withColumn("recent", F.sum("n").over(sliding_window))
        .filter(col("hour") == hourly_slice())
        .groupBy("hour", "user_id")
        .agg(
            F.max(struct("recent", (-second).alias("earliness"))).alias("peak"),
            F.sum("n").alias("n"),
        )
    )
    return (
        hourly_peaks.groupBy("user_id")
        .agg(
            F.max("peak")["recent"].alias("peak_events"),
            from_epoch_second(-F.max("peak")["earliness"]).alias("peak_at"),
            F.sum("n").alias("total_events"),
        )
        .filter(col("peak_events") >= threshold)
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day, 28-day and new user counts for each date with events.

    Each active day covers the dates until the user's next active day, so no window double-counts
    a user. Counts are pre-aggregated by date and gap length before being exploded across dates.
    """
    active_days = (
        events.filter(is_known_user()).select("user_id", "event_date").distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    gap_days = datediff(lead("event_date").over(user_window), "event_date")
    gap_counts = (
        active_days.select(
            "event_date",
            least(gap_days, lit(28)).alias("covers"),
            lag("event_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("event_date", "covers")
        .agg(count("*").alias("users"), count_if("is_first").alias("first_timers"))
    )
    age = col("age")
    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("covers") - 1)))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(
            sum_where(age == 0, "users").alias("daily_users"),
            sum_where(age == 0, "first_timers").alias("new_users"),
            sum_where(age < 7, "users").alias("users_7d"),
            F.sum("users").alias("users_28d"),
        )
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("users_28d"))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each Monday-to-Sunday cohort of new users."""
    user_weeks = (
        events.filter(is_known_user())
        .select("user_id", week_start(col("event_date")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    active_counts = user_weeks.groupBy(
        "cohort_week", week_offset.alias("week_offset")
    ).agg(count("*").alias("active_users"))
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        "cohort_week", "week_offset", cohort_users.alias("cohort_users"), "active_users"
    ).withColumn("retention", col("active_users") / col("cohort_users"))


def rfm_scores(events: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value.

    Each score is a quintile, based on the number of buyers who rank strictly lower.
    """
    is_purchase = is_action("purchase") & is_finite("price")
    is_buyer = is_known_user() & (col("frequency") > 0)
    buyers, metrics = stage_with_metrics(
        events.groupBy("user_id").agg(
            F.max("event_date").alias("last_seen"),
            F.max(when(is_purchase, col("event_date"))).alias("last_bought"),
            count_if(is_purchase).alias("frequency"),
            F.sum(when(is_purchase, round_to_cents("price"))).alias("monetary"),
        ),
        keep=is_buyer,
        today=F.max(unix_date("last_seen")),
        buyers=count_if(is_buyer),
    )
    buyers = buyers.withColumn(
        "recency_days", lit(metrics["today"]) - unix_date("last_bought")
    )
    measures = {
        "r_score": -round_to_cents("recency_days"),
        "f_score": round_to_cents("frequency"),
        "m_score": round_to_cents("monetary"),
    }
    cutoffs = _compute_score_thresholds(
        buyers.withColumns(measures).select(*measures), metrics["buyers"]
    )
    scores = [
        sum(
            ((measure > cutoff).cast("int") for cutoff in cutoffs.get(name, [])), lit(1)
        ).alias(name)
        for name, measure in measures.items()
    ]
    monetary = col("monetary").cast("double").alias("monetary")
    return buyers.select("user_id", "recency_days", "frequency", monetary, *scores)


def region_history(events: DataFrame) -> DataFrame:
    """Return each user's region history as periods with ``valid_from`` and ``valid_to``."""
    is_eligible = (
        is_known_user() & is_nonempty("region") & (col("region") != UNKNOWN_REGION)
    )
    return build_validity_periods(
        events.filter(is_eligible).select("*", event_second()), "user_id", "region"
    )


def find_linked_user_groups(events: DataFrame) -> DataFrame:
    """Group users that share sessions, directly or transitively.

    Each user in a session gets an edge to the session's minimum user ID. This gives the same
    connected components as linking every pair, with only one edge per user.
    """
    user_sessions = stage(
        events.filter(is_known_user())
        .groupBy("user_id", "session_id")
        .agg(count("*").alias("n"))
    )
    shared_sessions = (
        user_sessions.filter(is_nonempty("session_id"))
        .groupBy("session_id")
        .agg(F.min("user_id").alias("least_user"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = join_lookup(user_sessions, shared_sessions, ["session_id"]).select(
        "user_id", "least_user"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    users = (
        user_sessions.groupBy("user_id")
        .agg(F.sum("n").alias("n"))
        .join(components, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    groups = users.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("n").alias("group_events")
    )
    return join_lookup(users, groups, ["group_id"]).select(
        "user_id", "group_id", "group_size", "group_events"
    )


def sample_users(events: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return all events for approximately ``fraction`` of the users.

    Sampling depends only on the MD5 hash of the user ID, so it is deterministic across runs and
    data volumes and can be reproduced in other tools.
    """
    scaled_hash = conv(substring(md5("user_id"), 1, 8), 16, 10).cast("long") / 16**8
    return events.filter(is_known_user() & (scaled_hash < fraction)).select(
        *RAW_COLUMNS
    )


def _compute_score_thresholds(measures: DataFrame, buyer_count: int) -> dict[str, list]:
    """Return the four exact quintile cutoffs per column. Each cutoff exceeded adds one point."""
    value_counts = (
        measures.select(
            posexplode(array(*measures.columns)).alias("column_no", "merit")
        )
        .groupBy("column_no", "merit")
        .agg(count("*").alias("holders"))
    )
    cumulative = with_preceding_sums(
        value_counts, ["column_no", "merit"], earlier=col("holders")
    )
    num_below = col("earlier") - col("column_no").cast("long") * buyer_count
    boundary = col("step").cast("long") * buyer_count
    is_cutoff = (num_below * SCORE_STEPS < boundary) & (
        boundary <= (num_below + col("holders")) * SCORE_STEPS
    )
    cutoffs = (
        cumulative.withColumn("step", explode(sequence(lit(1), lit(SCORE_STEPS - 1))))
        .filter(is_cutoff)
        .select("column_no", "merit")
        .collect()
    )
    return {
        name: [row.merit for row in cutoffs if row.column_no == column_no]
        for column_no, name in enumerate(measures.columns)
    }
