"""In-place updates to a published star schema that preserve existing surrogate keys.

Each operation derives its remaining work from the stored tables alone, so it is idempotent and can be rerun
to complete an interrupted update.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from playmart.folders import materialize, scratch_scope
from playmart.functions.dates import ALL_TIME, Calendar, TimeWindow
from playmart.operators.constraints import ConstraintViolation
from playmart.operators.joins import force_shuffle_join
from playmart.operators.numbering import number_rows
from playmart.operators.point_in_time import point_in_time_join
from playmart.operators.skew import prepare_for_skew_join
from playmart.sources.tables import Table
from playmart.warehouse.deliveries import latest_events
from playmart.warehouse.dimensions import build_dim_date
from playmart.warehouse.fact import get_event_dates, fact_rows, load_fact, reconcile
from playmart.warehouse.history import ONE_CURRENT
from playmart.warehouse.layout import Warehouse
from playmart.warehouse.silver import with_load_metadata
from playmart.warehouse.specs import FACT_GRAIN, VERSION_KEY
from playmart.warehouse.star import Star


def backfill_pending_plays(
    warehouse: Warehouse, window: TimeWindow = ALL_TIME, load_number: int | None = None
) -> None:
    """Load Silver events in `window` that are missing from the published fact table and now match its dimensions."""
    star = warehouse.published_star()
    events = warehouse.silver.read_window(window)
    with scratch_scope():
        load_fact(
            star.fact,
            events,
            star.dimensions(),
            load_number or star.last_load(),
            window == ALL_TIME,
        )
    reconcile(warehouse.silver.read(), star.fact)


def extend_calendar(
    warehouse: Warehouse, days: Calendar, load_number: int | None = None
) -> None:
    """Extend the date dimension to cover `days` without gaps, then backfill pending plays for those dates."""
    star = warehouse.published_star()
    one_day = timedelta(days=1)
    existing = star.calendar()
    extension = Calendar(
        min(days.first_day, existing.last_day + one_day),
        max(days.last_day, existing.first_day - one_day),
    )
    star.dim_date.insert_new(build_dim_date(warehouse.spark, extension))
    backfill_pending_plays(warehouse, extension.window, load_number)


def _assign_surrogate_keys(versions: DataFrame, dim_user: Table) -> DataFrame:
    (max_key,) = dim_user.read().agg(zeroifnull(F.max("user_sk"))).first()
    return number_rows(versions, VERSION_KEY.columns, "user_sk", max_key + 1)


def add_earlier_versions(dim_user: Table, history: DataFrame) -> None:
    """Append versions from `history` that predate all of the user's stored ones. Existing plays are unaffected."""
    first_starts = (
        dim_user.read()
        .groupBy("user_id")
        .agg(F.min("valid_from").alias("first_stored"))
    )
    earlier = history.join(
        prepare_for_skew_join(first_starts), "user_id", "left"
    ).filter("(valid_from >= first_stored) IS NOT TRUE")
    dim_user.append(_assign_surrogate_keys(earlier, dim_user))


def upsert_versions(dim_user: Table, history: DataFrame) -> None:
    """Upsert versions, preserving surrogate keys. `history` must include every existing (user_id, valid_from)."""
    existing = dim_user.read()
    columns = existing.drop("user_sk").columns
    existing_values = force_shuffle_join(
        existing.select(struct(*columns).alias("_stored"))
    )
    diff = (
        history.select(columns)
        .join(existing_values, struct(*columns) == col("_stored"), "left_anti")
        .distinct()
    )
    existing_keys = force_shuffle_join(existing.select("user_sk", *VERSION_KEY.columns))
    upserts = materialize(
        diff.join(existing_keys, list(VERSION_KEY.columns), "left"), "versions"
    )
    if not upserts.isEmpty():
        inserts = _assign_surrogate_keys(
            upserts.filter("user_sk IS NULL").drop("user_sk"), dim_user
        )
        versions = upserts.filter("user_sk IS NOT NULL").unionByName(inserts)
        dim_user.replace_groups(
            upserts.select(*VERSION_KEY.columns), versions, [ONE_CURRENT]
        )


def reassign_user_keys(star: Star) -> None:
    """Correct `user_sk` on plays outside their version's validity interval, rewriting only the affected dates."""
    dimensions = star.dimensions()
    versions = dimensions.user.select("user_sk", "user_id", "valid_from", "valid_to")
    joined = star.fact.read().join(force_shuffle_join(versions), "user_sk")
    mismatched = joined.filter(
        "started_at < valid_from OR started_at >= valid_to"
    ).select(*FACT_GRAIN, "user_id")
    key_updates = point_in_time_join(
        mismatched, versions, "user_id", "started_at", "left", may_broadcast=False
    )
    key_updates = materialize(
        key_updates.selectExpr(*FACT_GRAIN, "user_sk AS new_sk"), "moves"
    )
    if unmatched_count := key_updates.filter("new_sk IS NULL").count():
        raise ConstraintViolation(star.fact.folder.name, {"coverage": unmatched_count})
    if affected_dates := get_event_dates(key_updates, dimensions.calendar):
        plays = star.fact.read_days(affected_dates).join(
            force_shuffle_join(key_updates), list(FACT_GRAIN), "left"
        )
        updated_plays = plays.withColumn("user_sk", coalesce("new_sk", "user_sk"))
        star.fact.replace_days(
            affected_dates, updated_plays, dimensions.fact_constraints
        )


def replay_bronze(warehouse: Warehouse) -> None:
    """Rebuild Silver and the published fact table from all of Bronze to pick up late-arriving corrections."""
    star = warehouse.published_star()
    load_number = warehouse.loads.last()
    dimensions = star.dimensions()
    warehouse.silver.replace_all(
        with_load_metadata(latest_events(warehouse.bronze.read()), load_number)
    )
    star.fact.replace_all(
        fact_rows(warehouse.silver.read(), dimensions, load_number),
        dimensions.fact_constraints,
    )
    reconcile(warehouse.silver.read(), star.fact)
