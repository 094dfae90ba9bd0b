"""Forecast the tier mix with a Markov chain of plan transitions between consecutive month starts."""

from collections import Counter

from pyspark.sql import DataFrame

from playmart.functions.dates import DEFAULT_CALENDAR, Calendar
from playmart.reports.subscribers import versions_at_month_start
from playmart.sources.literals import create_local_df


def count_monthly_transitions(
    history: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count users on `from_plan` at one month start and `to_plan` at the next (null for the last month)."""
    transitions = versions_at_month_start(history, calendar).selectExpr(
        "plan_code AS from_plan",
        "lead(plan_code) OVER (PARTITION BY user_id ORDER BY moment) AS to_plan",
    )
    return transitions.groupBy("from_plan", "to_plan").count()


def project_tier_mix(
    history: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, months: int = 12
) -> DataFrame:
    """Forecast expected users per tier and month. A tier with no observed outgoing transitions keeps its users.

    Spark counts the transitions; the matrix has only one entry per pair of tiers and is iterated on the driver.
    """
    counts = count_monthly_transitions(history, calendar).collect()
    tiers = sorted({source for source, _, _ in counts})
    transitions = {
        (source, target): count
        for source, target, count in counts
        if target is not None
    }
    totals = Counter()
    for (source, _), count in transitions.items():
        totals[source] += count

    def transition_prob(source: str, target: str) -> float:
        return (
            transitions.get((source, target), 0) / totals[source]
            if totals[source]
            else float(source == target)
        )

    users = dict.fromkeys(tiers, 0.0) | {
        source: float(count) for source, target, count in counts if target is None
    }
    rows = []
    for months_ahead in range(months + 1):
        rows += [(months_ahead, tier, users[tier]) for tier in tiers]
        users = {
            target: sum(
                users[source] * transition_prob(source, target) for source in tiers
            )
            for target in tiers
        }
    return create_local_df(
        history.sparkSession,
        rows,
        "months_ahead int, plan_code string, expected_users double",
    )
