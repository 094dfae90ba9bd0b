"""Data quality suite that runs all routine checks and persists their findings and a pass/fail report."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from playmart.folders import Folder
from playmart.quality import fact_checks, history_checks, reconciliation
from playmart.session import run_concurrently
from playmart.sources.literals import create_local_df
from playmart.warehouse.layout import Warehouse

Checks = Mapping[str, Callable[[], DataFrame]]

_REPORT_SCHEMA = "check_name string, findings bigint, passed boolean"
# This check always returns one row, so its finding count is the absolute difference in row counts.
_COUNT_CHECK = "reconcile_counts"


def star_checks(
    fact: DataFrame, dim_user: DataFrame, dim_content: DataFrame, dim_date: DataFrame
) -> Checks:
    """Return the internal consistency checks for a star schema."""
    return {
        "check_grain": partial(fact_checks.repeated_grain, fact),
        "check_foreign_keys": partial(
            fact_checks.orphaned_rows, fact, dim_user, dim_content, dim_date
        ),
        "check_ranges": partial(fact_checks.negative_measures, fact),
        "check_required": partial(fact_checks.missing_values, fact),
        "check_one_current": partial(
            history_checks.users_without_one_current, dim_user
        ),
        "check_overlaps": partial(history_checks.overlapping_versions, dim_user),
        "check_coverage": partial(fact_checks.uncovered_plays, fact, dim_user),
    }


def load_checks(
    silver: DataFrame, fact: DataFrame, find_missing: Callable[[], DataFrame]
) -> Checks:
    """Return the checks that reconcile a fact table with its source Silver table."""
    return {
        "check_freshness": partial(reconciliation.stale_fact, silver, fact),
        _COUNT_CHECK: partial(reconciliation.row_counts, silver, fact),
        "missing_from_fact": find_missing,
    }


def warehouse_checks(warehouse: Warehouse) -> Checks:
    """Return all checks for a warehouse's published star schema."""
    star = warehouse.published_star()
    silver = warehouse.silver.read()
    fact = star.fact.read()
    dimensions = star.dimensions()
    references = dimensions.user, dimensions.content, dimensions.calendar
    return {
        **star_checks(fact, dimensions.user, dimensions.content, dimensions.date),
        **load_checks(
            silver,
            fact,
            partial(reconciliation.missing_events, silver, fact, *references),
        ),
    }


def run_suite(checks: Checks, output_dir: Folder) -> DataFrame:
    """Run the checks concurrently and return the report.

    Each check's rows are written to `findings/<name>` and the report to `report` under `output_dir`,
    which must not contain results from a previous run.
    """
    spark = output_dir.spark

    def run(name: str) -> tuple[str, int, bool]:
        path = (output_dir / "findings" / name).path
        findings = checks[name]()
        findings.write.parquet(path)
        persisted = spark.read.schema(findings.schema).parquet(path)
        finding_count = (
            abs(persisted.first()["difference"])
            if name == _COUNT_CHECK
            else persisted.count()
        )
        return name, finding_count, finding_count == 0

    report = create_local_df(
        spark,
        run_concurrently(spark, *(partial(run, name) for name in checks)),
        _REPORT_SCHEMA,
    )
    report.coalesce(1).write.parquet((output_dir / "report").path)
    return report
