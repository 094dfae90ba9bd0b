"""Star schema for one Gold edition: four dimensions and the fact table that references their keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playmart.folders import Folder
from playmart.functions.dates import ALL_TIME, Calendar, TimeWindow
from playmart.operators.joins import force_shuffle_join
from playmart.sources.ledger import Ledger
from playmart.sources.tables import MonthlyTable, Table
from playmart.warehouse import specs
from playmart.warehouse.dimensions import Dimensions

WIDE_COLUMNS = (
    *specs.FACT_GRAIN,
    *("user_id", "plan_code", "monthly_price", "country"),
    *("title", "artist_name", "content_type", "is_explicit"),
    *("device_type", "os_version"),
    *("full_date", "year", "month", "iso_week", "weekday"),
    *specs.MEASURES,
)

_SEALED = "_DIMENSIONS_SEALED"
_PUBLISHED = "_PUBLISHED"


def denormalize_plays(
    plays: DataFrame,
    content: DataFrame,
    devices: DataFrame,
    dates: DataFrame,
    by: str = "sk",
) -> DataFrame:
    """Join each play to its content, device and date. `by` selects surrogate ("sk") or natural ("id") join keys."""
    # Join content last so that its long text columns are never shuffled with the plays.
    return (
        plays.join(devices, f"device_{by}", "left")
        .join(dates, "date_key")
        .join(content, f"content_{by}")
        .withColumn(
            "minutes_played",
            col("minutes_played").cast(specs.FACT.schema["minutes_played"].dataType),
        )
        .select(*WIDE_COLUMNS)
    )


def publish_wide_view(wide_df: DataFrame, name: str = "playback_wide") -> DataFrame:
    """Create or replace a temporary view of `denormalize_plays` output for ad-hoc SQL, and return it as a DataFrame."""
    wide_df.createOrReplaceTempView(name)
    return wide_df.sparkSession.table(name)


class Star:
    """The tables of one Gold edition and the markers that track its build progress."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.dim_user = Table(folder / "dim_user", specs.DIM_USER)
        self.dim_content = Table(folder / "dim_content", specs.DIM_CONTENT)
        self.dim_device = Table(folder / "dim_device", specs.DIM_DEVICE)
        self.dim_date = Table(folder / "dim_date", specs.DIM_DATE)
        self.fact = MonthlyTable(folder / "fact_playback", specs.FACT)
        self._loads = Ledger(folder / "_loads")

    def create(self) -> None:
        for table in (
            self.dim_user,
            self.dim_content,
            self.dim_device,
            self.dim_date,
            self.fact,
        ):
            table.create()

    def seal_dimensions(self) -> None:
        """Mark the surrogate keys as final. This must happen before the fact table is loaded."""
        self.folder.mark(_SEALED)

    def has_sealed_dimensions(self) -> bool:
        return self.folder.is_marked(_SEALED)

    def record_load(self, load_number: int) -> None:
        """Record that all Silver loads through `load_number` have been processed for the fact table."""
        if load_number > self.last_load():
            self._loads.add(str(load_number))

    def last_load(self) -> int:
        return int(self._loads.name(self._loads.last()) or 0)

    def publish(self) -> None:
        self.folder.mark(_PUBLISHED)

    def is_published(self) -> bool:
        return self.folder.is_marked(_PUBLISHED)

    def calendar(self) -> Calendar:
        return Calendar(
            *self.dim_date.read().agg(F.min("full_date"), F.max("full_date")).first()
        )

    def dimensions(self) -> Dimensions:
        return Dimensions(
            self.dim_user.read(),
            self.dim_content.read(),
            self.dim_device.read(),
            self.calendar(),
        )

    def plays(
        self, window: TimeWindow = ALL_TIME, may_broadcast: bool = True
    ) -> DataFrame:
        """Return the fact rows in `window` joined to their user version, as input for reports."""
        versions = force_shuffle_join(
            self.dim_user.read().drop("valid_from", "valid_to"), unless=may_broadcast
        )
        return self.fact.read_window(window).join(versions, "user_sk")
