"""Data quality checks for an external star schema, the Silver-to-fact load and the raw inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.folders import materialize, create_scratch_dir
from playmart.functions.dates import DEFAULT_CALENDAR, Calendar
from playmart.operators.constraints import Constraint, ConstraintViolation, max_lengths
from playmart.plans.inputs import Inputs
from playmart.quality import (
    delivery_audits,
    fact_checks,
    history_checks,
    reconciliation,
    suite,
)
from playmart.session import run_concurrently
from playmart.sources.literals import create_local_df
from playmart.sources.tables import MonthlyTable, Table, TableSpec
from playmart.warehouse import specs
from playmart.warehouse.deliveries import latest_events
from playmart.warehouse.dimensions import Dimensions, build_dim_date


def _read_audited_star(
    inputs: Inputs,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the audited fact and its user, content and date dimensions. That warehouse uses natural content keys."""
    dim_content = inputs.content_ids().toDF("content_sk")
    dim_date = build_dim_date(inputs.spark, inputs.calendar)
    return (
        inputs.read("audit_fact"),
        inputs.read("audit_dim_user"),
        dim_content,
        dim_date,
    )


def _build_flagged_events(inputs: Inputs) -> DataFrame:
    """Build Silver events from one load of the raw deliveries and flag missing dimension references."""
    events = latest_events(inputs.deliveries()).select(
        "event_id", "user_id", "started_at", "content_id"
    )
    references = inputs.history, inputs.content_ids(), inputs.calendar
    return reconciliation.with_missing_references(events, *references).drop(
        "content_id"
    )


def _build_silver_and_fact(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Materialize the flagged Silver events and return them with the subset eligible for the fact table."""
    silver = materialize(_build_flagged_events(inputs), "silver")
    return silver, silver.filter(f"NOT {reconciliation.IS_HELD_BACK}")


def check_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate grain keys in the audited fact table."""
    return fact_checks.repeated_grain(Inputs(spark, source_dir).read("audit_fact"))


def check_foreign_keys(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return audited fact rows that reference a missing user version, content item or date."""
    return fact_checks.orphaned_rows(
        *_read_audited_star(Inputs(spark, source_dir, calendar))
    )


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return audited fact rows with a negative measure."""
    return fact_checks.negative_measures(Inputs(spark, source_dir).read("audit_fact"))


def check_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return audited fact rows with a null in a required column."""
    return fact_checks.missing_values(Inputs(spark, source_dir).read("audit_fact"))


def check_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return audited plays outside the validity interval of the user version they reference."""
    inputs = Inputs(spark, source_dir)
    return fact_checks.uncovered_plays(
        inputs.read("audit_fact"), inputs.read("audit_dim_user")
    )


def check_one_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return audited users that do not have exactly one current version."""
    return history_checks.users_without_one_current(
        Inputs(spark, source_dir).read("audit_dim_user")
    )


def check_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of versions with overlapping validity intervals for each audited user."""
    return history_checks.overlapping_versions(
        Inputs(spark, source_dir).read("audit_dim_user")
    )


def check_history_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gaps between the validity intervals of each audited user's versions."""
    return history_checks.history_gaps(Inputs(spark, source_dir).read("audit_dim_user"))


def check_freshness(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the latest play timestamps in Silver and the fact table if they differ."""
    return reconciliation.stale_fact(
        *_build_silver_and_fact(Inputs(spark, source_dir, calendar))
    )


def reconcile_counts(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare row counts between Silver and the fact table."""
    return reconciliation.row_counts(
        *_build_silver_and_fact(Inputs(spark, source_dir, calendar))
    )


def missing_from_fact(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return Silver events excluded from the fact table, with the reasons."""
    return _build_flagged_events(Inputs(spark, source_dir, calendar)).filter(
        reconciliation.IS_HELD_BACK
    )


def quality_suite(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Run the ten standard checks as one job, write their findings, and report which checks pass."""
    inputs = Inputs(spark, source_dir, calendar)
    silver, fact = _build_silver_and_fact(inputs)
    checks = {
        **suite.star_checks(*_read_audited_star(inputs)),
        **suite.load_checks(
            silver, fact, lambda: silver.filter(reconciliation.IS_HELD_BACK)
        ),
    }
    return suite.run_suite(checks, create_scratch_dir(spark, "quality"))


def constraint_validation(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count constraint violations in the audited fact and user dimension, publishing each only if it has none."""
    inputs = Inputs(spark, source_dir, calendar)
    output_dir = create_scratch_dir(spark, "published")
    fact, dim_user, dim_content, _ = _read_audited_star(inputs)
    dimensions = Dimensions(
        dim_user,
        dim_content,
        inputs.read("devices").selectExpr("device_id AS device_sk"),
        calendar,
    )
    user_constraints = (
        specs.VERSION_KEY,
        specs.VERSION_INTERVAL,
        max_lengths(**specs.VERSION_TEXT_LIMITS),
    )

    def publish(
        table: Table, df: DataFrame, constraints: Sequence[Constraint]
    ) -> list[tuple]:
        violations = {}
        try:
            table.replace_all(df, constraints)
        except ConstraintViolation as exc:
            violations = exc.violations
        constraint_names = (
            constraint.name for constraint in (*table.spec.constraints, *constraints)
        )
        return [
            (table.folder.name, name, violations.get(name, 0), not violations)
            for name in constraint_names
        ]

    fact_report, user_report = run_concurrently(
        spark,
        lambda: publish(
            MonthlyTable(output_dir / "audit_fact", specs.FACT),
            fact,
            dimensions.fact_constraints,
        ),
        lambda: publish(
            Table(output_dir / "audit_dim_user", TableSpec(specs.DIM_USER.ddl)),
            dim_user,
            user_constraints,
        ),
    )
    schema = "table_name string, rule string, violations bigint, table_accepted boolean"
    return create_local_df(spark, fact_report + user_report, schema)


def layer_reconciliation(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count raw deliveries by arrival date and outcome in the raw-to-fact pipeline."""
    inputs = Inputs(spark, source_dir)
    return reconciliation.count_delivery_outcomes(
        inputs.deliveries(), inputs.history, inputs.content_ids(), calendar
    )


def duplicate_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find plays the application stored under multiple IDs, which the fact table would overcount."""
    return fact_checks.find_duplicate_plays(Inputs(spark, source_dir).events())


def event_lookup(
    spark: SparkSession, source_dir: str, event_id: int | None = None
) -> DataFrame:
    """Trace the deliveries of one event, defaulting to the most frequently delivered event."""
    deliveries = Inputs(spark, source_dir).deliveries()
    if event_id is None:
        event_id = delivery_audits.most_delivered_event(deliveries)
    return delivery_audits.trace_event(deliveries, event_id)


def redelivery_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return events redelivered with conflicting values."""
    return delivery_audits.conflicting_redeliveries(
        Inputs(spark, source_dir).deliveries()
    )


def payload_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid deliveries whose column values cannot be verified against the JSON payload."""
    return delivery_audits.payload_findings(Inputs(spark, source_dir).deliveries())


def subscription_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return subscription periods that the user history drops or interprets differently from billing."""
    return history_checks.anomalous_subscriptions(*Inputs(spark, source_dir).billing())
