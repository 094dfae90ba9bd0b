"""Jobs that load the fact table, refresh it for late-arriving events and repair it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from playmart.folders import materialize, create_scratch_dir
from playmart.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    TimestampLike,
    TimeWindow,
    month_key,
)
from playmart.functions.measures import total_or_zero, total
from playmart.plans.ingestion import split_by_arrival
from playmart.plans.inputs import Inputs
from playmart.quality.fact_checks import get_distinct_valid_rows
from playmart.reports.churn import declining_payers
from playmart.session import run_concurrently
from playmart.sources.literals import create_local_df
from playmart.sources.tables import MonthlyTable
from playmart.warehouse.bronze import append_deliveries
from playmart.warehouse.deliveries import is_late_delivery
from playmart.warehouse.dimensions import Dimensions
from playmart.warehouse.fact import (
    get_event_dates,
    load_fact,
    reconcile,
    refresh_days,
    refresh_window,
)
from playmart.warehouse.layout import Warehouse
from playmart.warehouse.maintenance import events_sent_by, remove_events
from playmart.warehouse.silver import merge_deliveries
from playmart.warehouse.specs import FACT_GRAIN, IMPORTED_FACT
from playmart.warehouse.star import Star


def _run_initial_load(
    warehouse: Warehouse, inputs: Inputs, deliveries: DataFrame
) -> tuple[Star, Dimensions]:
    """Load deliveries into the Silver and fact tables of an empty warehouse."""
    dimensions, _ = run_concurrently(
        inputs.spark,
        inputs.dimension_keys,
        lambda: merge_deliveries(warehouse, deliveries),
    )
    star = warehouse.draft_star()
    load_fact(star.fact, warehouse.silver.read(), dimensions)
    return star, dimensions


def _daily_totals(fact_df: DataFrame, phase: str) -> DataFrame:
    return fact_df.groupBy(to_date("started_at").alias("play_date")).agg(
        count("*").alias(f"plays_{phase}"),
        total("minutes_played").alias(f"minutes_{phase}"),
    )


def fact_load(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Load the month-partitioned fact table from the application's plays, then reconcile and return it."""
    inputs = Inputs(spark, source_dir, calendar)
    fact = Warehouse.scratch(spark).draft_star().fact
    load_fact(fact, inputs.events(), inputs.dimension_keys())
    reconcile(inputs.events(), fact)
    return fact.read().drop("load_number")


def fact_incremental_load(
    spark: SparkSession,
    source_dir: str,
    cut: TimestampLike = "2024-03-01",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Load deliveries before the cutoff, then all deliveries twice, and return fact rows with their run number."""
    inputs = Inputs(spark, source_dir, calendar)
    warehouse = Warehouse.scratch(spark)
    initial_batch, _ = split_by_arrival(inputs.deliveries(), cut)
    star, dimensions = _run_initial_load(warehouse, inputs, initial_batch)
    for _ in range(2):
        merge_deliveries(warehouse, inputs.deliveries(), load_number=2)
        load_fact(star.fact, warehouse.silver.read(), dimensions, load_number=2)
    return star.fact.read().withColumnRenamed("load_number", "run_number")


def fact_window_refresh(
    spark: SparkSession,
    source_dir: str,
    start: TimestampLike = "2024-01-01",
    end: TimestampLike = "2024-01-02",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Load the fact from on-time deliveries, refresh one window twice with late data, and return daily totals."""
    inputs = Inputs(spark, source_dir, calendar)
    warehouse = Warehouse.scratch(spark)
    deliveries = inputs.deliveries()
    window = TimeWindow.between(start, end)
    star, dimensions = _run_initial_load(
        warehouse, inputs, deliveries.filter(~is_late_delivery())
    )
    totals_before = materialize(_daily_totals(star.fact.read(), "before"), "totals")

    merge_deliveries(warehouse, deliveries.filter(is_late_delivery()), load_number=2)
    refresh_window(star.fact, warehouse.silver, dimensions, window)
    totals_after = materialize(_daily_totals(star.fact.read(), "after"), "totals")
    refresh_window(star.fact, warehouse.silver, dimensions, window)

    totals_rerun = _daily_totals(star.fact.read(), "after_rerun")
    comparison = (
        totals_rerun.join(totals_before, "play_date", "left")
        .join(totals_after, "play_date", "left")
        .fillna(0)
    )
    return comparison.selectExpr(
        "play_date",
        "plays_before",
        "plays_after",
        "plays_after_rerun",
        "minutes_after_rerun AS minutes_after",
    )


def late_days_refresh(
    spark: SparkSession,
    source_dir: str,
    cut: TimestampLike = "2024-04-20",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Refresh only the dates affected by events arriving at or after `cut`, and compare totals before and after."""
    inputs = Inputs(spark, source_dir, calendar)
    warehouse = Warehouse.scratch(spark)
    initial_batch, incremental_batch = split_by_arrival(inputs.deliveries(), cut)
    star, dimensions = _run_initial_load(warehouse, inputs, initial_batch)

    merge_deliveries(warehouse, incremental_batch, load_number=2)
    new_events = warehouse.silver.read_window(dimensions.calendar.window).filter(
        "load_number = 2"
    )
    affected_dates = get_event_dates(new_events, dimensions.calendar)
    totals_before = materialize(
        _daily_totals(star.fact.read_days(affected_dates), "before"), "totals"
    )
    refresh_days(star.fact, warehouse.silver, dimensions, affected_dates, load_number=2)
    totals_after = _daily_totals(star.fact.read_days(affected_dates), "after")

    arrival_counts = new_events.groupBy(to_date("started_at").alias("play_date")).agg(
        count("*").alias("new_events"), count_if("is_late").alias("late_events")
    )
    return (
        arrival_counts.join(totals_before, "play_date", "left")
        .join(totals_after, "play_date", "left")
        .fillna(0)
        .select(
            *arrival_counts.columns,
            "plays_before",
            "plays_after",
            "minutes_before",
            "minutes_after",
        )
    )


def event_removal(
    spark: SparkSession,
    source_dir: str,
    source_system: str = "test_client",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Delete one source system's events from all layers and return each layer's row counts before and after."""
    inputs = Inputs(spark, source_dir, calendar)
    warehouse = Warehouse.scratch(spark)
    append_deliveries(warehouse.bronze, "raw", inputs.deliveries())
    star, _ = _run_initial_load(warehouse, inputs, warehouse.bronze.read())
    layers = {"bronze": warehouse.bronze, "silver": warehouse.silver, "fact": star.fact}

    def count_layer_rows() -> list[int]:
        return run_concurrently(
            spark, *(table.read().count for table in layers.values())
        )

    counts_before = count_layer_rows()
    remove_events(warehouse, events_sent_by(warehouse.bronze.read(), source_system))
    rows = [
        (layer, before, before - after, after)
        for layer, before, after in zip(
            layers, counts_before, count_layer_rows(), strict=True
        )
    ]
    return create_local_df(
        spark,
        rows,
        "layer string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )


def churn_flags_after_deliveries(
    spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare churn flags before and after loading events found only in the raw deliveries into the fact table."""
    inputs = Inputs(spark, source_dir, calendar)
    warehouse = Warehouse.scratch(spark)
    fact = warehouse.draft_star().fact
    dimensions = inputs.dimension_keys()

    def get_churn_flags(column_name: str) -> DataFrame:
        flagged_users = declining_payers(
            fact.read().join(dimensions.user, "user_sk"), dimensions.user
        )
        return flagged_users.select("user_id", col("weeks_declined").alias(column_name))

    run_concurrently(
        spark,
        lambda: load_fact(fact, inputs.events(), dimensions),
        lambda: merge_deliveries(warehouse, inputs.deliveries()),
    )
    flags_before = materialize(get_churn_flags("declines_before"), "flags")
    new_events = warehouse.silver.read().join(
        inputs.read("playback_events"), "event_id", "left_anti"
    )
    load_fact(fact, new_events, dimensions, load_number=2)
    outcome = when(isnull("declines_before"), "new").when(
        isnull("declines_after"), "cleared"
    )
    return flags_before.join(
        get_churn_flags("declines_after"), "user_id", "full"
    ).withColumn("outcome", outcome.otherwise("kept"))


def fact_insert_ignore(
    spark: SparkSession,
    source_dir: str,
    first_until: TimestampLike = "2024-03-01",
    second_from: TimestampLike = "2024-02-15",
) -> DataFrame:
    """Import an external fact table in two overlapping batches and count the duplicates skipped per key."""
    source_df = Inputs(spark, source_dir).read("audit_fact").dropna(subset=FACT_GRAIN)
    windows = TimeWindow.between(None, first_until), TimeWindow.between(
        second_from, None
    )
    batches = [source_df.filter(window.contains("started_at")) for window in windows]
    fact = MonthlyTable(create_scratch_dir(spark, "imported-fact"), IMPORTED_FACT)
    for batch_number, batch in enumerate(batches, start=1):
        fact.insert_ignore(batch.withColumn("load_number", lit(batch_number)))
    skipped_counts = (
        reduce(DataFrame.union, batches)
        .groupBy(*FACT_GRAIN)
        .agg((count("*") - 1).alias("skipped"))
    )
    return (
        fact.read()
        .withColumnRenamed("load_number", "batch_number")
        .join(skipped_counts, list(FACT_GRAIN))
    )


def fact_window_replace(
    spark: SparkSession,
    source_dir: str,
    start: TimestampLike = "2023-12-01",
    end: TimestampLike = "2024-02-15",
    year: int = 2024,
) -> DataFrame:
    """Overwrite a window of an imported fact with its distinct valid rows from `year` and return monthly totals."""
    fact = MonthlyTable(create_scratch_dir(spark, "imported-fact"), IMPORTED_FACT)
    fact.append(
        Inputs(spark, source_dir).read("audit_fact").dropna(subset="started_at")
    )

    def get_monthly_totals(phase: str) -> DataFrame:
        by_month = fact.read().groupBy(month_key("started_at").alias("play_month"))
        return by_month.agg(
            count("*").alias(f"rows_{phase}"),
            F.sum("minutes_played").alias(f"minutes_{phase}"),
        )

    totals_before = materialize(get_monthly_totals("before"), "totals")
    window = TimeWindow.between(start, end)
    fact.replace_window(
        window,
        get_distinct_valid_rows(
            fact.read_window(window).filter(F.year("started_at") == year)
        ),
    )
    return totals_before.join(get_monthly_totals("after"), "play_month", "left").select(
        "play_month",
        "rows_before",
        zeroifnull("rows_after").alias("rows_after"),
        total_or_zero("minutes_after").alias("minutes_after"),
    )
