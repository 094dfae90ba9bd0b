"""A user dimension that combines slowly changing dimension (SCD) types.

Plan, price and country are versioned (Type 2), because a play is attributed to their values at play time. Contact
details are overwritten (Type 1), and signup attributes retain their original values (Type 0).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from playmart.operators.skew import prepare_for_skew_join
from playmart.operators.timeline import close_intervals, with_earlier_max
from playmart.warehouse.history import START_COLUMNS

SCD1_COLUMNS = ("email", "display_name", "age_band")
SCD0_COLUMNS = ("signup_date", "marketing_source")


def build_scd2_versions(
    plan_starts: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build a version for each user's first plan and for every later change in plan, price or country."""
    # Each struct starts with its timestamp, so the max over preceding rows is the value in effect.
    plan_updates = plan_starts.selectExpr(
        "user_id", "valid_from", "struct(valid_from, plan_code, monthly_price) AS plan"
    )
    country_updates = changes.filter("country IS NOT NULL").selectExpr(
        "user_id",
        "changed_at AS valid_from",
        "struct(changed_at, change_id, country) AS move",
    )
    updates = (
        plan_updates.unionByName(country_updates, allowMissingColumns=True)
        .groupBy("user_id", "valid_from")
        .agg(F.max("plan").alias("plan"), F.max("move").alias("move"))
    )
    states = (
        with_earlier_max(
            updates, "user_id", "valid_from", old_plan="plan", old_move="move"
        )
        .join(users.selectExpr("user_id", "country AS home"), "user_id")
        .selectExpr(
            "*",
            "coalesce(plan, old_plan).plan_code AS plan_code",
            "coalesce(plan, old_plan).monthly_price AS monthly_price",
            "coalesce(move.country, old_move.country, home) AS country",
        )
    )
    is_unchanged = expr(
        """plan_code <=> old_plan.plan_code AND monthly_price <=> old_plan.monthly_price
        AND country <=> coalesce(old_move.country, home)"""
    )
    return close_intervals(
        states.filter(isnotnull("plan_code") & ~is_unchanged).select(*START_COLUMNS),
        "user_id",
    )


def current_attributes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per user with the latest non-null Type 1 values and the earliest non-null Type 0 values."""

    def build_change_struct(name: str) -> Column:
        return expr(
            f"IF({name} IS NULL, NULL, struct(changed_at, change_id, {name} AS value))"
        )

    changes_by_user = changes.groupBy("user_id").agg(
        *(
            F.max(build_change_struct(name)).alias(f"last_{name}")
            for name in SCD1_COLUMNS
        ),
        *(
            F.min(build_change_struct(name)).alias(f"first_{name}")
            for name in SCD0_COLUMNS
        ),
    )
    return users.join(changes_by_user, "user_id", "left").selectExpr(
        "user_id",
        *(f"coalesce(last_{name}.value, {name}) AS {name}" for name in SCD1_COLUMNS),
        *(f"coalesce({name}, first_{name}.value) AS {name}" for name in SCD0_COLUMNS),
    )


def build_user_profiles(
    plan_starts: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each user's Type 2 versions with their Type 1 and Type 0 attributes."""
    attributes = prepare_for_skew_join(current_attributes(users, changes))
    return build_scd2_versions(plan_starts, users, changes).join(attributes, "user_id")
