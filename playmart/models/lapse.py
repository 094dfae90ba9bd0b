"""Predict which paying listeners will become inactive.

The model is trained on a snapshot from one horizon earlier, whose labels are fully observed by the cutoff.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, datediff, expr, lit, to_date

from playmart.folders import Folder
from playmart.functions.dates import instant
from playmart.models.logistic import fit_and_save, predict_probability
from playmart.warehouse.history import FREE_PLAN

HORIZON_DAYS = 30

_FEATURES = {
    "idleness": "ln(days_idle)",
    "regularity": "ln(daily_rate)",
    # A week of inactivity is a stronger signal for a daily listener than for a monthly one.
    "days_missed": "log1p(days_idle * daily_rate)",
    "recent_activity": "log1p(recent_days)",
    "has_cancelled": "int(cancelled)",
}


def get_listening_days(plays: DataFrame) -> DataFrame:
    """Return each user's distinct play dates, the only play data the model needs."""
    return plays.select("user_id", to_date("started_at").alias("play_date")).distinct()


@dataclass(frozen=True)
class LapseModel:
    """Lapse risk model with its inputs and storage folder. `days` comes from `get_listening_days`."""

    days: DataFrame
    history: DataFrame
    subscriptions: DataFrame
    folder: Folder

    def train(self, cutoff: date) -> None:
        """Train on the horizon ending at the cutoff and save the model."""
        snapshot = self._snapshot(cutoff - timedelta(days=HORIZON_DAYS))
        fit_and_save(
            snapshot.selectExpr("*", "lapsed AS label", "1 AS weight"),
            list(_FEATURES),
            self.folder,
        )

    def score(self, cutoff: date) -> DataFrame:
        """Score each paying listener with the saved model, including the actual outcome for evaluation."""
        risk = predict_probability(list(_FEATURES), self.folder).alias("risk")
        return self._snapshot(cutoff).select("user_id", "days_idle", "lapsed", risk)

    def _snapshot(self, cutoff: date) -> DataFrame:
        """Build features and labels for users with prior plays who were on a paid plan just before the cutoff."""
        activity = (
            self.days.withColumn("age", datediff(lit(cutoff), "play_date"))
            .groupBy("user_id")
            .agg(
                expr("min(age) FILTER (WHERE age > 0) AS days_idle"),
                expr("count_if(age > 0) / (greatest(max(age), 0) + 7) AS daily_rate"),
                expr("count_if(age BETWEEN 1 AND 14) AS recent_days"),
                expr(f"NOT any(age <= 0 AND age > -{HORIZON_DAYS}) AS lapsed"),
            )
            .filter("days_idle IS NOT NULL")
        )
        cutoff_ts = lit(instant(cutoff))
        valid_at_cutoff = (col("valid_from") < cutoff_ts) & (
            coalesce("valid_to", cutoff_ts) >= cutoff_ts
        )
        paying_users = self.history.filter(
            valid_at_cutoff & (col("plan_code") != FREE_PLAN)
        )
        billing = (
            self.subscriptions.filter(col("started_at") < cutoff_ts)
            .groupBy("user_id")
            .agg(
                bool_and(coalesce("ended_at", cutoff_ts) < cutoff_ts).alias("cancelled")
            )
        )
        listeners = activity.join(paying_users, "user_id", "left_semi").join(
            billing, "user_id"
        )
        return listeners.withColumns(
            {name: expr(formula) for name, formula in _FEATURES.items()}
        )
