"""Build, maintain, check and query a playback warehouse."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playmart.folders import Folder
from playmart.functions.dates import DEFAULT_CALENDAR, Calendar, TimeWindow, instant
from playmart.plans.catalog import discover_jobs
from playmart.quality.suite import run_suite, warehouse_checks
from playmart.reports import audience, churn, habits, subscribers, tiers
from playmart.session import build_session
from playmart.sources.application import Sources
from playmart.sources.tables import TARGET_FILE_BYTES
from playmart.warehouse import revisions
from playmart.warehouse.build import build_warehouse, update_warehouse
from playmart.warehouse.catalogue import upsert_content
from playmart.warehouse.dimensions import Dimensions
from playmart.warehouse.erasure import erase_users
from playmart.warehouse.fact import refresh_window
from playmart.warehouse.history import merge_plan_changes
from playmart.warehouse.layout import Warehouse
from playmart.warehouse.maintenance import events_sent_by, remove_events

# The reports that a stored star can answer, as functions of its plays and dimensions.
STAR_REPORTS: dict[str, Callable[[DataFrame, Dimensions], DataFrame]] = {
    "listening_by_tier": lambda plays, _: tiers.monthly_listening(plays),
    "minutes_in_window": lambda plays, _: tiers.minutes_by_tier(plays),
    "plays_in_window": lambda plays, _: plays.agg(count("*").alias("plays")),
    "user_tier_summary": lambda plays, _: tiers.listening_per_user_and_tier(plays),
    "rolling_listening": lambda plays, _: habits.trailing_minutes(plays),
    "approx_listeners_by_tier": lambda plays, _: audience.monthly_audience(
        plays, item="content_sk"
    ),
    "attribution_difference": lambda plays, star: tiers.compare_attributions(
        plays, star.user
    ),
    "declining_listeners": lambda plays, star: churn.declining_payers(plays, star.user),
    "inactive_payers": lambda plays, star: churn.idle_payers(plays, star.user),
    "churn_watchlist": lambda plays, star: churn.payers_at_risk(plays, star.user),
    "declining_streaks": lambda plays, star: churn.decline_streaks(
        plays, star.user, star.calendar
    ),
    "daily_tier_engagement": lambda plays, star: subscribers.daily_engagement(
        plays, star.user, star.calendar
    ),
    "top_artists_by_tier": lambda plays, star: tiers.top_artists(
        plays.join(star.content, "content_sk")
    ),
    "user_versions": lambda _, star: star.user.orderBy("user_sk"),
    "revenue_by_tier": lambda _, star: subscribers.accrued_revenue(
        star.user, star.calendar
    ),
    "tier_transitions": lambda _, star: subscribers.monthly_transitions(star.user),
    "tier_survival": lambda _, star: subscribers.survival_on_tier(
        star.user, star.calendar
    ),
    "recurring_revenue_bridge": lambda _, star: subscribers.recurring_revenue_changes(
        star.user, star.calendar
    ),
}


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _open_warehouse_for_write(args: Namespace) -> Warehouse:
    warehouse = _open_warehouse(args)
    warehouse.recover()
    return warehouse


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build(args: Namespace) -> None:
    """Build the warehouse from the sources, or resume a build that stopped."""
    calendar = Calendar(args.first_day, args.last_day)
    build_warehouse(
        build_session(),
        args.sources,
        args.warehouse,
        calendar,
        args.batch,
        args.months_per_commit,
    )


def _update(args: Namespace) -> None:
    """Carry a new export of raw deliveries into the published star."""
    warehouse = _open_warehouse(args)
    update_warehouse(
        warehouse,
        args.batch,
        Sources(warehouse.spark, args.sources).read("playback_events_raw"),
    )


def _refresh(args: Namespace) -> None:
    """Rebuild one time window of the fact from Silver."""
    warehouse = _open_warehouse_for_write(args)
    star = warehouse.published_star()
    refresh_window(
        star.fact,
        warehouse.silver,
        star.dimensions(),
        TimeWindow(args.start, args.end),
        star.last_load(),
    )


def _revise(args: Namespace) -> None:
    """Carry the feeds of plan and catalogue changes into the published star, keeping its keys."""
    warehouse = _open_warehouse_for_write(args)
    star = warehouse.published_star()
    read = Sources(warehouse.spark, args.sources).read
    upsert_content(
        star.dim_content,
        warehouse.rejected_content_changes,
        read("content_changes"),
        read("artists"),
    )
    merge_plan_changes(
        warehouse.user_history,
        read("user_changes"),
        read("price_plans"),
        read("app_users"),
    )
    revisions.upsert_versions(star.dim_user, warehouse.user_history.read())
    revisions.reassign_user_keys(star)
    revisions.backfill_pending_plays(warehouse)


def _extend(args: Namespace) -> None:
    """Add days to the published star's calendar and load the plays that waited for them."""
    revisions.extend_calendar(
        _open_warehouse_for_write(args), Calendar(args.first_day, args.last_day)
    )


def _replay(args: Namespace) -> None:
    """Rebuild Silver and the fact from Bronze, so that corrections which came after their load take effect."""
    revisions.replay_bronze(_open_warehouse_for_write(args))


def _recover(args: Namespace) -> None:
    """Finish the commits that a stopped job left undone, so that all tables can be read again."""
    _open_warehouse_for_write(args)


def _compact(args: Namespace) -> None:
    """Merge the small files that incremental loads left on some days of the fact."""
    _open_warehouse(args).published_star().fact.compact(
        TimeWindow(args.start, args.end), args.target_mib << 20
    )


def _remove(args: Namespace) -> None:
    """Remove every event that one system delivered from Bronze, Silver and the published star."""
    warehouse = _open_warehouse_for_write(args)
    remove_events(warehouse, events_sent_by(warehouse.bronze.read(), args.system))


def _erase(args: Namespace) -> None:
    """Erase the accounts in a Parquet table's column user_id from all layers and all editions of Gold."""
    warehouse = _open_warehouse_for_write(args)
    erase_users(
        warehouse, warehouse.spark.read.parquet(args.accounts).select("user_id")
    )


def _check(args: Namespace) -> int:
    """Run the quality suite, store its findings, and exit with 1 if any check has some."""
    warehouse = _open_warehouse(args)
    report = run_suite(
        warehouse_checks(warehouse), Folder(warehouse.spark, args.findings)
    )
    report.show(truncate=False)
    return 0 if report.filter("NOT passed").isEmpty() else 1


def _report(args: Namespace) -> None:
    """Run a report on the published star, optionally on the plays of one time window only."""
    star = _open_warehouse(args).published_star()
    report = STAR_REPORTS[args.name](
        star.plays(TimeWindow(args.start, args.end)), star.dimensions()
    )
    _write_or_show(
        (
            report
            if args.user_id is None
            else report.filter(col("user_id") == args.user_id)
        ),
        args,
    )


def _sql(args: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables and the view playback_wide."""
    warehouse = _open_warehouse(args)
    warehouse.publish_views()
    _write_or_show(warehouse.spark.sql(args.query), args)


def _run(args: Namespace) -> None:
    """Run one self-contained job on a folder of sources."""
    job = discover_jobs()[args.job]
    calendar = Calendar(args.first_day, args.last_day)
    options = (
        {"calendar": calendar}
        if "calendar" in inspect.signature(job).parameters
        else {}
    )
    _write_or_show(job(build_session(), args.sources, **options), args)


def _jobs(_: Namespace) -> None:
    """List the self-contained jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *positionals: str, emits: bool = False, dated: bool = False
    ) -> ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        for name in positionals:
            sub.add_argument(name)
        if emits:
            sub.add_argument(
                "--output",
                help="a new folder for the result as Parquet; default: show it",
            )
            sub.add_argument(
                "--rows", type=int, default=50, help="how many rows to show"
            )
        if dated:
            sub.add_argument(
                "--first-day",
                type=date.fromisoformat,
                default=DEFAULT_CALENDAR.first_day,
            )
            sub.add_argument(
                "--last-day", type=date.fromisoformat, default=DEFAULT_CALENDAR.last_day
            )
        return sub

    build = command(_build, "sources", "warehouse", dated=True)
    build.add_argument(
        "--batch",
        default="raw",
        help="names the raw export; a name is appended only once",
    )
    build.add_argument(
        "--months-per-commit",
        type=int,
        help="load the fact in parts of this many months",
    )

    command(_update, "sources", "warehouse").add_argument(
        "--batch", required=True, help="names the export"
    )

    command(_revise, "sources", "warehouse")
    command(_extend, "warehouse", dated=True)
    command(_replay, "warehouse")
    command(_recover, "warehouse")

    compact = command(_compact, "warehouse")
    compact.add_argument(
        "--target-mib",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the file size to aim for",
    )
    for windowed in (command(_refresh, "warehouse"), compact):
        windowed.add_argument("--start", type=instant, required=True)
        windowed.add_argument("--end", type=instant, required=True, help="excluded")

    command(_remove, "warehouse").add_argument("--system", required=True)
    command(_erase, "warehouse", "accounts")
    command(_check, "warehouse", "findings")

    report = command(_report, "warehouse", emits=True)
    report.add_argument("name", choices=STAR_REPORTS)
    report.add_argument(
        "--user-id", type=int, help="show one user's rows of a report per user"
    )
    report.add_argument("--start", type=instant)
    report.add_argument("--end", type=instant, help="excluded")

    command(_sql, "warehouse", "query", emits=True)
    command(_run, "sources", emits=True, dated=True).add_argument(
        "job", choices=discover_jobs(), metavar="job"
    )
    command(_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    return args.handler(args) or 0
