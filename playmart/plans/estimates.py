"""Jobs that train models, compute projections and group accounts from the source data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.folders import materialize, create_scratch_dir
from playmart.functions.dates import ALL_TIME, DEFAULT_CALENDAR, Calendar
from playmart.models import (
    anomalies,
    completion,
    lapse,
    projection,
    segments,
    tastes,
    upgrades,
)
from playmart.plans.inputs import Inputs
from playmart.reports.arrivals import hourly_arrivals
from playmart.reports.households import device_groups
from playmart.sources.tables import Table
from playmart.warehouse.history import build_user_history

DEFAULT_CUTOFF = date(2024, 4, 1)


def lapse_risk_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Train and save a model, then score paying users' risk of having no plays in the 30 days from the cutoff."""
    inputs = Inputs(spark, source_dir, calendar)
    model_path = create_scratch_dir(spark, "models") / "lapse"
    listening_days = materialize(
        lapse.get_listening_days(inputs.plays()), "listening-days"
    )
    model = lapse.LapseModel(
        listening_days, inputs.history, inputs.read("subscriptions"), model_path
    )
    model.train(cutoff)
    return model.score(cutoff)


def completion_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    max_training_rows: int = completion.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train and save a model on plays before the cutoff, then predict completion probability for the rest."""
    inputs = Inputs(spark, source_dir)
    model_path = create_scratch_dir(spark, "models") / "completion"
    plays = inputs.read("playback_events").join(
        inputs.read("content_items"), "content_id"
    )
    training_plays, scoring_plays = (
        plays.filter(window.contains("started_at")) for window in ALL_TIME.split(cutoff)
    )
    completion.train_completion_model(training_plays, model_path, max_training_rows)
    return completion.score_completion(scoring_plays, model_path).select(
        "event_id", "completed", "probability"
    )


def content_recommendations(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    taste_groups: int = 24,
) -> DataFrame:
    """Write and return ten recommendations of unplayed items per listener, based on plays before the cutoff."""
    inputs = Inputs(spark, source_dir)
    recommendations = Table(
        create_scratch_dir(spark, "suggestions"), tastes.RECOMMENDATIONS
    )
    training_window, _ = ALL_TIME.split(cutoff)
    training_plays = (
        inputs.read("playback_events")
        .filter(training_window.contains("started_at"))
        .join(inputs.content_ids(), "content_id", "left_semi")
        .join(inputs.read("app_users"), "user_id", "left_semi")
    )
    recommendations.replace_all(
        tastes.recommend_items(training_plays, groups=taste_groups)
    )
    return recommendations.read()


def listener_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each listener's profile and assign it to one of five segments."""
    return segments.segment_listeners(
        segments.build_listener_profiles(
            Inputs(spark, source_dir).read("playback_events")
        )
    )


def shared_device_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts by shared devices to identify households that pay for multiple plans."""
    inputs = Inputs(spark, source_dir)
    history = build_user_history(*inputs.billing())
    return device_groups(
        inputs.read("playback_events"), inputs.read("app_users"), history
    )


def tier_mix_projection(
    spark: SparkSession,
    source_dir: str,
    months: int = 12,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Forecast the user count per tier for the months after the calendar ends."""
    return projection.project_tier_mix(
        build_user_history(*Inputs(spark, source_dir).billing()), calendar, months
    )


def upgrade_effect(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the change in weekly minutes after upgrading, relative to similar users who stayed on the free tier."""
    inputs = Inputs(spark, source_dir, calendar)
    return upgrades.estimate_upgrade_effects(inputs.plays(), inputs.history, calendar)


def ingest_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each source system's hourly arrivals against its baseline and flag anomalies."""
    return anomalies.score_hours(
        materialize(hourly_arrivals(Inputs(spark, source_dir).deliveries()), "hours")
    )
