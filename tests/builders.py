"""Builders for small source tables used in tests. All users, play events and data errors are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.functions.dates import TimestampLike, instant
from playmart.sources.application import SOURCE_SCHEMAS

SESSION = "0a1b2c3d-0000-4000-8000-00000000abcd"
FREE = 1
SOLO = 2
SOLO_DEARER = 3
HOUSEHOLD = 4
TRIAL = 5
PLANS = [
    {"plan_id": plan_id, "plan_code": code, "monthly_price": Decimal(price)}
    for plan_id, code, price in [
        (FREE, "free", "0.00"),
        (SOLO, "solo", "8.00"),
        (SOLO_DEARER, "solo", "10.50"),
        (HOUSEHOLD, "household", "16.00"),
        (TRIAL, "trial", "0.00"),
    ]
]


def play(
    event_id: int,
    user_id: int = 1,
    at: TimestampLike = "2024-01-10 12:00",
    minutes: int = 3,
    **overrides,
) -> dict:
    return {
        "event_id": event_id,
        "user_id": user_id,
        "content_id": 1,
        "device_id": 1,
        "session_id": SESSION,
        "started_at": instant(at),
        "ms_played": minutes * 60_000,
        "completed": True,
        "source": "radio",
    } | overrides


def delivery(
    bronze_id: int, ingested_at: TimestampLike = "2024-01-10 13:00", **text
) -> dict:
    return {
        "bronze_id": bronze_id,
        "event_id": str(bronze_id),
        "user_id": "1",
        "content_id": "1",
        "device_id": "1",
        "session_id": SESSION,
        "started_at": "2024-01-10 12:00:00+00",
        "ms_played": "180000",
        "completed": "true",
        "source": "radio",
        "source_system": "web_player",
        "ingested_at": instant(ingested_at),
    } | text


def period(
    subscription_id: int,
    user_id: int,
    plan_id: int,
    start: TimestampLike = "2023-01-01",
    **overrides,
) -> dict:
    return {
        "subscription_id": subscription_id,
        "user_id": user_id,
        "plan_id": plan_id,
        "started_at": instant(start),
        "status": "active",
    } | overrides


def user_change(change_id: int, user_id: int, at: TimestampLike, **overrides) -> dict:
    timestamps = {
        "changed_at": instant(at),
        "received_at": instant(at) + timedelta(hours=1),
    }
    return {"change_id": change_id, "user_id": user_id} | timestamps | overrides


def item(content_id: int, **overrides) -> dict:
    return {
        "content_id": content_id,
        "title": f"Title {content_id}",
        "content_type": "track",
        "duration_seconds": 200,
        "release_date": date(2020, 1, 1),
        "is_explicit": False,
    } | overrides


def _arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[table_name]))
    )


def source_frame(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(_arrow_table(table_name, rows))


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet, defaulting to the price plans, one paying user, one item and one device."""
    defaults = {
        "price_plans": PLANS,
        "app_users": [{"user_id": 1, "country": "NA"}],
        "subscriptions": [period(1, 1, SOLO)],
        "content_items": [item(1)],
        "devices": [{"device_id": 1, "device_type": "phone"}],
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            _arrow_table(name, (defaults | tables).get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, with nulls first and timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
