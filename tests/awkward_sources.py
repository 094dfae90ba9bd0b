"""A synthetic dataset dominated by edge cases.

Timestamps cluster on the jobs' time boundaries, IDs include the minimum and maximum values, and strings are
deliberately malformed. One hot user has a third of the plays and enough history to trigger a binned range join.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from playmart.functions.dates import instant
from tests.builders import PLANS, SESSION, delivery, item, period, play

HOT_USER = 7
USERS = [-(2**63), -1, 0, *range(1, 40), 2**63 - 1]
ITEMS = [-5, *range(1, 25), 2**62]
DEVICES = list(range(1, 12))
UNKNOWN = 999

_BOUNDARIES = [
    *(
        "1970-01-01",
        "2023-12-01",
        "2024-01-01",
        "2024-01-02",
        "2024-01-15",
        "2024-01-29",
        "2024-02-01",
    ),
    *(
        "2024-02-15",
        "2024-03-01",
        "2024-03-15",
        "2024-04-01",
        "2024-04-17",
        "2024-04-20",
        "2024-04-29",
    ),
    *("2024-05-01", "2031-01-01"),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta.resolution,
    -timedelta.resolution,
    timedelta(minutes=30),
]
_DELAYS = [
    timedelta(hours=hours) + offset
    for hours in (-1, 1, 1, 1, 24, 72, 168, 900)
    for offset in _TIME_OFFSETS
]
_COUNTRIES = [None, "NA", "DE", "de", "", "DEU"]
_MALFORMED_VALUES = {
    "event_id": [
        None,
        "",
        "x1",
        "12\n",
        " 12",
        "+12",
        "-3",
        "1٣",
        "0" * 30 + "7",
        "9" * 19,
    ],
    "user_id": [None, "", " 7 ", "+7", "- 7", "7.0", "\t7", "guest", "9" * 19],
    "content_id": [None, "", "003", "1e1", "3\n"],
    "device_id": [None, "", " ", "-1", "unknown"],
    "session_id": [
        None,
        "",
        " ",
        SESSION.upper(),
        SESSION.replace("-", ""),
        SESSION + "\n",
    ],
    "started_at": [
        *(
            None,
            "",
            "now",
            "2024-01-10",
            "2024-1-10 12:00:00",
            "2024-02-30 10:00:00",
            "2024-01-10 24:00:00",
        ),
        *(
            "2024-01-10 12:00:00.1234567",
            "2024-01-10 12:00:00 UTC",
            "2024-01-10 12:00:00+0100",
        ),
        *(
            "0000-01-01 00:00:00",
            "2024-02-29T23:59:59.999999Z",
            "2024-01-01 00:30:00+01",
            "2024-03-01 00:00:00",
        ),
    ],
    "ms_played": [None, "", "-5", "1.5", "１２", "2147483647", "2147483648", "0300"],
    "completed": [None, "", "TRUE", "t", "1"],
    "source": [None, "", "é" * 20, "🎵" * 20, "x" * 21],
}


class EdgeCaseSources:
    """Generates source data, with one public method named after each source table."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[str, list[dict]]:
        table_names = (
            name
            for name in vars(EdgeCaseSources)
            if not name.startswith("_") and name != "tables"
        )
        return {name: getattr(self, name)() for name in table_names}

    def _moment(self) -> datetime:
        if self._random.random() < 0.4:
            return instant(self._pick(_BOUNDARIES)) + self._pick(_TIME_OFFSETS)
        return instant("2023-12-25") + timedelta(
            minutes=10 * self._random.randrange(135 * 144)
        )

    def _user(self) -> int:
        return (
            HOT_USER if self._random.random() < 1 / 3 else self._pick([*USERS, UNKNOWN])
        )

    def _plan(self) -> int:
        return self._pick([*(plan["plan_id"] for plan in PLANS), UNKNOWN])

    def _with_nulls(
        self, row: dict, null_rate: float, keep: tuple[str, ...] = ()
    ) -> dict:
        return {
            key: value
            for key, value in row.items()
            if key in keep or self._random.random() >= null_rate
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.choices(rows, k=len(rows) // 5)

    def _play(self, event_id: int) -> dict:
        return play(
            event_id,
            self._user(),
            self._moment(),
            content_id=self._pick([*ITEMS, UNKNOWN]),
            device_id=self._pick([*DEVICES, None, UNKNOWN]),
            session_id=self._pick(
                [SESSION] * 12 + [SESSION.upper(), "not a uuid", "", None]
            ),
            ms_played=self._pick(
                [
                    None,
                    -1,
                    0,
                    299,
                    300,
                    1500,
                    2**31 - 1,
                    *range(50_000, 400_000, 25_100),
                ]
            ),
            completed=self._pick([True, False]),
            source=self._pick(["radio"] * 8 + ["Radio ", "", "x" * 21]),
        )

    def _attributes(self) -> dict:
        return {
            "country": self._pick(_COUNTRIES),
            "email": self._pick(["a@example.invalid", "b@example.invalid"]),
            "display_name": self._pick(["", " Ann\n", "Ōno"]),
            "age_band": self._pick(["18-24", "25-34"]),
            "signup_date": self._moment().date(),
            "marketing_source": self._pick(["search", "friend"]),
        }

    def _item(self, content_id: int) -> dict:
        return item(
            content_id,
            title=self._pick(["Same", " same\t", "🎵" * 300, "x" * 301]),
            content_type=self._pick(["track", "track", "Track", "episode", "x" * 21]),
            artist_id=self._pick([None, UNKNOWN, *range(1, 15)]),
            duration_seconds=self._pick([0, 1, 200, 200, 3000]),
            release_date=date(2000 + self._random.randrange(24), 1, 1),
        )

    def playback_events(self) -> list[dict]:
        return [self._play(event_id) for event_id in [*range(-3, 900), 2**63 - 1]]

    def playback_events_raw(self) -> list[dict]:
        events = [self._play(event_id) for event_id in range(850, 1150)]
        bronze_ids = [-(2**63), *self._random.sample(range(10**6), 700), 2**63 - 1]
        events_with_retries = events + events[:1] * 150
        return [
            self._delivery(bronze_id, self._pick(events_with_retries))
            for bronze_id in bronze_ids
        ]

    def _delivery(self, bronze_id: int, event: dict) -> dict:
        raw_fields = {
            column: None if value is None else str(value).lower()
            for column, value in event.items()
        }
        tz = timezone(timedelta(minutes=self._pick([0, 330, -480])))
        raw_fields["started_at"] = (
            event["started_at"].astimezone(tz).isoformat(self._pick(" T"))
        )
        if self._random.random() < 0.35:
            column = self._pick(list(_MALFORMED_VALUES))
            raw_fields[column] = self._pick(_MALFORMED_VALUES[column])
        payload = json.dumps(
            {
                field: event[field]
                for field in ("event_id", "user_id", "content_id", "ms_played")
            }
        )
        malformed_payloads = [
            None,
            "",
            " ",
            "[]",
            "null",
            payload[:-3],
            payload + "}",
            f"[{payload}]",
            payload * 2,
        ]
        altered_payloads = [
            payload.upper(),
            payload.replace("}", ".0}"),
            json.dumps(raw_fields),
            f" {payload}\n",
        ]
        return delivery(
            bronze_id,
            event["started_at"] + self._pick(_DELAYS),
            source_system=self._pick(
                ["web_player"] * 8 + ["mobile_app", "Test_client", "test_client", None]
            ),
            source_file=self._pick(["plays_20240101.jsonl", "", None]),
            raw_payload=self._pick(
                [payload] * 20 + malformed_payloads + altered_payloads
            ),
            **raw_fields,
        )

    def app_users(self) -> list[dict]:
        return [
            {"user_id": user_id} | self._with_nulls(self._attributes(), 0.3)
            for user_id in USERS
        ]

    def subscriptions(self) -> list[dict]:
        user_ids = [HOT_USER] * 700 + [
            self._pick([*USERS, UNKNOWN]) for _ in range(120)
        ]
        self._random.shuffle(user_ids)
        return [
            period(
                subscription_id,
                user_id,
                self._plan(),
                self._moment(),
                ended_at=self._pick(
                    [None, self._moment(), instant(self._pick(_BOUNDARIES))]
                ),
                status=self._pick(["active", "expired", "cancelled"]),
            )
            for subscription_id, user_id in enumerate(user_ids)
        ]

    def user_changes(self) -> list[dict]:
        rows = [
            {
                "change_id": change_id,
                "user_id": self._user(),
                "changed_at": self._moment(),
            }
            | {"received_at": self._moment()}
            | self._with_nulls(self._attributes() | {"plan_id": self._plan()}, 0.5)
            for change_id in range(-5, 500)
        ]
        return self._with_copies(rows)

    def content_items(self) -> list[dict]:
        return [self._item(content_id) for content_id in ITEMS]

    def content_changes(self) -> list[dict]:
        rows = [
            {"change_id": change_id, "changed_at": self._moment()}
            | self._with_nulls(
                self._item(self._random.randrange(-8, 35)), 0.05, keep=("content_id",)
            )
            for change_id in range(150)
        ]
        return self._with_copies(rows)

    def artists(self) -> list[dict]:
        names = [
            "Twin",
            "Twin",
            "twin",
            "Twin ",
            "x" * 201,
            *(f"Artist {number}" for number in range(10)),
        ]
        return [
            {"artist_id": artist_id, "artist_name": name}
            for artist_id, name in enumerate(names, start=1)
        ]

    def devices(self) -> list[dict]:
        device_types = ["phone", "Phone", "x" * 21]
        os_versions = [None, "1.0", "x" * 51]
        return [
            {
                "device_id": device_id,
                "device_type": self._pick(device_types),
                "os_version": self._pick(os_versions),
            }
            for device_id in DEVICES
        ]

    def audit_dim_user(self) -> list[dict]:
        return [
            self._pick(PLANS)
            | {
                "user_sk": user_sk,
                "user_id": HOT_USER if user_sk > 150 else self._user(),
                "country": self._pick(_COUNTRIES),
                "valid_from": self._moment(),
                "valid_to": self._pick(
                    [None, self._moment(), self._moment(), self._moment()]
                ),
                "is_current": self._pick([True, False, False]),
            }
            for user_sk in range(600)
        ]

    def audit_fact(self) -> list[dict]:
        rows = [
            {
                "event_id": self._random.randrange(30),
                "started_at": self._moment(),
                "user_sk": self._random.randrange(650),
                "content_sk": self._pick([*ITEMS, UNKNOWN]),
                "device_sk": self._pick([*DEVICES, UNKNOWN]),
                "date_key": self._pick(
                    [20240101, 20240229, 20240430, 20240230, 20231231, -1]
                ),
                "minutes_played": self._pick([-1, 0, 3, 4, 99_999_999]),
                "play_count": self._pick([1, 1, 1, 0, -1]),
                "completed_plays": self._pick([0, 0, 1, 1, -1]),
            }
            for _ in range(400)
        ]
        return self._with_copies([self._with_nulls(row, 0.06) for row in rows])

    def new_item_plays(self) -> list[dict]:
        return [
            self._play(event_id) | {"content_id": self._pick(range(20, 40))}
            for event_id in range(860, 1200)
        ]
