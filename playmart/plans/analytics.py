"""Listening, churn, subscriber and arrival reports computed directly from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from playmart.folders import materialize, create_scratch_dir
from playmart.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    TimestampLike,
    TimeWindow,
    date_key,
)
from playmart.plans.inputs import Inputs
from playmart.reports import arrivals, audience, churn, habits, subscribers, tiers
from playmart.session import run_concurrently
from playmart.sources.tables import Table
from playmart.warehouse.dimensions import build_dim_date
from playmart.warehouse.fact import attribute_plays, load_fact
from playmart.warehouse.history import build_user_history, version_starts
from playmart.warehouse.layout import Warehouse
from playmart.warehouse.profiles import build_scd2_versions
from playmart.warehouse.star import publish_wide_view, denormalize_plays


def listening_by_tier(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate minutes and plays by month and the user's tier at play time."""
    return tiers.monthly_listening(Inputs(spark, source_dir, calendar).plays())


def attribution_difference(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each tier's minutes under point-in-time and current-tier attribution."""
    inputs = Inputs(spark, source_dir, calendar)
    return tiers.compare_attributions(inputs.plays(), inputs.history)


def minutes_in_window(
    spark: SparkSession,
    source_dir: str,
    start: TimestampLike | None = "2024-01-01",
    end: TimestampLike | None = "2024-02-01",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Load the fact table and sum minutes per tier in a time window, reading only overlapping month partitions."""
    inputs = Inputs(spark, source_dir, calendar)
    fact = Warehouse.scratch(spark).draft_star().fact
    dimensions = inputs.dimension_keys()
    load_fact(fact, inputs.events(), dimensions)
    return tiers.minutes_by_tier(
        fact.read_window(TimeWindow.between(start, end)).join(
            dimensions.user, "user_sk"
        )
    )


def user_tier_summary(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate listening by user and their tier at play time."""
    return tiers.listening_per_user_and_tier(
        Inputs(spark, source_dir, calendar).plays()
    )


def listening_by_country(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate listening by the user's country and tier at play time."""
    inputs = Inputs(spark, source_dir)
    starts = version_starts(*inputs.billing())
    versions = materialize(
        build_scd2_versions(
            starts, inputs.read("app_users"), inputs.read("user_changes")
        ),
        "history",
    )
    plays = attribute_plays(inputs.events(), versions, inputs.content_ids(), calendar)
    return tiers.listening_per_country(plays, versions)


def unbilled_listening(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Report how much of each paid tier's listening occurred after the subscription ended in billing."""
    inputs = Inputs(spark, source_dir)
    versions = materialize(build_user_history(*inputs.billing(), "ended_at"), "history")
    return tiers.listening_after_billing_end(
        attribute_plays(inputs.events(), versions, inputs.content_ids(), calendar)
    )


def top_artists_by_tier(
    spark: SparkSession,
    source_dir: str,
    top: int = 10,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the top artists for each tier and month."""
    inputs = Inputs(spark, source_dir, calendar)
    return tiers.top_artists(inputs.plays(inputs.catalogue()), top)


def listening_cube(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build a cube of plays, completions and minutes over tier, country, content type and device type."""
    inputs = Inputs(spark, source_dir, calendar)
    plays = inputs.plays(inputs.read("content_items"))
    return tiers.measure_cube(plays.join(inputs.read("devices"), "device_id", "left"))


def playback_wide(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Publish and query `playback_wide`, a denormalized view of the star schema with one row per play."""
    inputs = Inputs(spark, source_dir)
    history, items = run_concurrently(
        spark, lambda: inputs.history, lambda: materialize(inputs.catalogue(), "items")
    )
    plays = attribute_plays(inputs.events(), history, None, calendar)
    dimensions = items, inputs.read("devices"), build_dim_date(spark, calendar)
    return publish_wide_view(
        denormalize_plays(
            plays.withColumn("date_key", date_key("started_at")), *dimensions, by="id"
        )
    )


def earliest_plays(
    spark: SparkSession,
    source_dir: str,
    count: int = 20,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Preview the earliest plays in the wide view, applying the limit before joining the dimensions."""
    inputs = Inputs(spark, source_dir, calendar)
    sort_columns = ["started_at", "event_id"]
    first_plays = (
        inputs.plays()
        .orderBy(sort_columns)
        .limit(count)
        .withColumn("date_key", date_key("started_at"))
    )
    dimensions = (
        inputs.catalogue(),
        inputs.read("devices"),
        build_dim_date(spark, calendar),
    )
    return denormalize_plays(first_plays, *dimensions, by="id").orderBy(sort_columns)


def weekly_listening_trend(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each user's weekly minutes with their previous active week."""
    weekly_minutes = habits.weekly_minutes(Inputs(spark, source_dir, calendar).plays())
    return habits.with_previous_week(weekly_minutes).drop("last_play")


def weekly_audience_flow(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count new, retained, reactivated and churned listeners per week."""
    return habits.audience_flow(Inputs(spark, source_dir, calendar).plays(), calendar)


def rolling_listening(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute rolling 7-day and 28-day minutes for each user and active day."""
    return habits.trailing_minutes(Inputs(spark, source_dir, calendar).plays())


def session_summary(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per listening session, identifying sessions that span a tier change."""
    inputs = Inputs(spark, source_dir, calendar)
    return habits.client_sessions(inputs.plays(), inputs.plan_codes())


def cohort_retention(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute weekly listener retention rates for each weekly signup cohort."""
    inputs = Inputs(spark, source_dir, calendar)
    return habits.signup_retention(inputs.plays(), inputs.read("app_users"), calendar)


def declining_listeners(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return paying users whose weekly listening has declined monotonically."""
    inputs = Inputs(spark, source_dir, calendar)
    return churn.declining_payers(inputs.plays(), inputs.history)


def inactive_payers(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return paying users with no plays in the last 30 days of the data."""
    inputs = Inputs(spark, source_dir, calendar)
    return churn.idle_payers(inputs.plays(), inputs.history)


def churn_watchlist(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return declining or inactive paying users with the monthly revenue at risk."""
    inputs = Inputs(spark, source_dir, calendar)
    return churn.payers_at_risk(inputs.plays(), inputs.history)


def declining_streaks(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return paying users whose listening declined for at least three consecutive weeks."""
    inputs = Inputs(spark, source_dir, calendar)
    return churn.decline_streaks(inputs.plays(), inputs.history, calendar)


def revenue_by_tier(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute monthly revenue per tier, accrued daily at each user version's price."""
    return subscribers.accrued_revenue(
        build_user_history(*Inputs(spark, source_dir).billing()), calendar
    )


def recurring_revenue_bridge(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Break down each month's change in recurring revenue into new, expansion, contraction and churn."""
    return subscribers.recurring_revenue_changes(
        build_user_history(*Inputs(spark, source_dir).billing()), calendar
    )


def tier_survival(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate how long users stay on each tier, treating ongoing periods as right-censored."""
    return subscribers.survival_on_tier(
        version_starts(*Inputs(spark, source_dir).billing()), calendar
    )


def daily_tier_engagement(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each tier's daily listening relative to its user count."""
    inputs = Inputs(spark, source_dir, calendar)
    return subscribers.daily_engagement(inputs.plays(), inputs.history, calendar)


def tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly tier transitions with upgrades, downgrades and the net price change."""
    return subscribers.monthly_transitions(
        version_starts(*Inputs(spark, source_dir).billing())
    )


def listening_around_plan_change(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each user's listening in the two weeks before and after each tier change."""
    inputs = Inputs(spark, source_dir, calendar)
    return subscribers.listening_around_switches(
        inputs.plays(), inputs.history, calendar
    )


def arrival_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the completeness of each day's events after one, three and seven days."""
    return arrivals.daily_completeness(Inputs(spark, source_dir).deliveries())


def approx_arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate percentiles of play-to-arrival latency per source system."""
    return arrivals.delay_percentiles(Inputs(spark, source_dir).deliveries())


def approx_listeners_by_tier(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate distinct listener and item counts per tier and month."""
    return audience.monthly_audience(Inputs(spark, source_dir, calendar).plays())


def approx_rolling_listeners(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write a sketch per day and tier, then estimate rolling 30-day listeners using only the sketches."""
    sketches = Table(
        create_scratch_dir(spark, "daily-sketches"), audience.DAILY_SKETCHES
    )
    sketches.replace_all(
        audience.daily_sketches(Inputs(spark, source_dir, calendar).plays())
    )
    return audience.rolling_audience(sketches.read(), calendar)


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts and items with a disproportionate share of all plays."""
    return audience.heavy_hitters(Inputs(spark, source_dir).read("playback_events"))
