"""Schemas, keys and constraints for all stored tables.

Length limits on descriptive text are advisory, so an overlong title triggers a warning without losing its plays.
"""

from playmart.operators.constraints import Check, Unique, max_lengths, not_null
from playmart.sources.application import SOURCE_SCHEMAS
from playmart.sources.tables import TableSpec

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "content_id",
    "device_id",
    "session_id",
    "started_at",
    "ms_played",
    "completed",
    "source",
)
MEASURES = ("minutes_played", "play_count", "completed_plays")
FACT_GRAIN = ("event_id", "started_at")

_VERSION_DDL = """
    user_id bigint, country string, plan_code string, monthly_price decimal(6,2),
    valid_from timestamp, valid_to timestamp, is_current boolean"""
VERSION_KEY = Unique("version_key", ("user_id", "valid_from"))
VERSION_INTERVAL = Check("interval", "valid_to > valid_from")
VERSION_TEXT_LIMITS = {"country": 2, "plan_code": 30}
_VERSION_CONSTRAINTS = (
    not_null("user_id", "plan_code", "monthly_price", "valid_from", "is_current"),
    VERSION_KEY,
    VERSION_INTERVAL,
    max_lengths(advisory=True, **VERSION_TEXT_LIMITS),
)

# `bronze_id` is assigned by the warehouse; `sender_id` is the delivery's ID from the source, if any.
BRONZE = TableSpec(
    f"{SOURCE_SCHEMAS['playback_events_raw']}, sender_id bigint", key=("bronze_id",)
)

# One row per line of a JSON file; `raw_payload` holds the full line.
BRONZE_LINES = TableSpec(
    """event_id string, user_id string, content_id string, started_at string, ms_played string,
    is_malformed boolean, raw_payload string, source_file string, arrival_date date"""
)

# Deliveries merged directly from an export keep their source IDs; `ingested_at` distinguishes them from Bronze rows.
QUARANTINE = TableSpec(
    f"{BRONZE.ddl}, stage string, bad_columns string", key=("bronze_id", "ingested_at")
)

SILVER = TableSpec(
    f"""{SOURCE_SCHEMAS["playback_events"]}, is_late boolean, ingested_at timestamp,
    load_number int, silver_loaded_at timestamp""",
    key=("event_id",),
    constraints=(
        not_null(
            *(column for column in EVENT_COLUMNS if column != "device_id"),
            "is_late",
            "ingested_at",
        ),
        Unique("primary_key", ("event_id",)),
        Check("ms_played", "ms_played >= 0"),
        max_lengths(advisory=True, source=20),
    ),
    uuids=("session_id",),
)

# The warehouse's working copy of the subscriptions. A period's origin is a `subscription` or a plan `change`.
# `prior_status` is set when a change closes a subscription; `mended` is set when a revert adjusts its end time.
PLAN_PERIODS = TableSpec(
    """origin string, origin_id bigint, user_id bigint, plan_id bigint, started_at timestamp,
    ended_at timestamp, status string, prior_status string, mended boolean""",
    key=("origin", "origin_id"),
    constraints=(
        not_null("origin", "origin_id", "user_id", "plan_id", "started_at", "status"),
        Unique("primary_key", ("origin", "origin_id")),
    ),
)

DISPLACED_PERIODS = TableSpec(SOURCE_SCHEMAS["subscriptions"], key=("subscription_id",))

# `change_id` identifies the merged change that created the version; it is null for versions from a subscription.
USER_HISTORY = TableSpec(
    f"{_VERSION_DDL}, change_id bigint", VERSION_KEY.columns, _VERSION_CONSTRAINTS
)

USER_PROFILES = TableSpec(
    f"""{_VERSION_DDL}, email string, display_name string, age_band string, signup_date date,
    marketing_source string""",
    key=VERSION_KEY.columns,
    constraints=_VERSION_CONSTRAINTS,
)

DIM_USER = TableSpec(
    f"user_sk bigint, {_VERSION_DDL}",
    key=("user_sk",),
    constraints=(Unique("primary_key", ("user_sk",)), *_VERSION_CONSTRAINTS),
)

CONTENT_TEXT_LIMITS = {"title": 300, "content_type": 20}
CONTENT_REQUIRED = (
    "content_id",
    "title",
    "content_type",
    "duration_seconds",
    "release_date",
    "is_explicit",
)

# `changed_at` and `change_id` identify the latest catalogue change applied to the item, if any.
DIM_CONTENT = TableSpec(
    """content_sk bigint, content_id bigint, title string, content_type string, artist_name string,
    duration_seconds int, release_date date, is_explicit boolean, changed_at timestamp, change_id bigint""",
    key=("content_sk",),
    constraints=(
        not_null("content_sk", *CONTENT_REQUIRED),
        Unique("primary_key", ("content_sk",)),
        Unique("natural_key", ("content_id",)),
        Check("duration", "duration_seconds > 0", advisory=True),
        max_lengths(advisory=True, artist_name=200, **CONTENT_TEXT_LIMITS),
    ),
)

REJECTED_CONTENT_CHANGES = TableSpec(
    f"{SOURCE_SCHEMAS['content_changes']}, broken_rules string", key=("change_id",)
)

DIM_DEVICE = TableSpec(
    "device_sk bigint, device_id bigint, device_type string, os_version string",
    key=("device_sk",),
    constraints=(
        not_null("device_sk", "device_id", "device_type"),
        Unique("primary_key", ("device_sk",)),
        Unique("natural_key", ("device_id",)),
        max_lengths(advisory=True, device_type=20, os_version=50),
    ),
)

DIM_DATE = TableSpec(
    "date_key int, full_date date, year int, month int, iso_week int, weekday string",
    key=("date_key",),
    constraints=(
        not_null("date_key", "full_date"),
        Unique("primary_key", ("date_key",)),
    ),
)

FACT = TableSpec(
    """event_id bigint, started_at timestamp, user_sk bigint, content_sk bigint, device_sk bigint,
    date_key int, minutes_played decimal(10,2), play_count int, completed_plays int, load_number int""",
    key=FACT_GRAIN,
    constraints=(
        not_null(*FACT_GRAIN, "user_sk", "content_sk", "date_key", *MEASURES),
        Unique("primary_key", FACT_GRAIN),
    ),
)

# A fact table from another warehouse, stored without constraints so that invalid rows can be audited and repaired.
IMPORTED_FACT = TableSpec(FACT.ddl, key=FACT_GRAIN)
