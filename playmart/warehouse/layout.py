"""Storage layout of the tables under a warehouse root directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.folders import Folder, create_scratch_dir
from playmart.session import configure
from playmart.sources.ledger import Ledger
from playmart.sources.literals import create_local_df
from playmart.sources.tables import BatchTable, MonthlyTable, PartitionedTable, Table
from playmart.warehouse import specs
from playmart.warehouse.star import Star, publish_wide_view, denormalize_plays

_EDITION_PREFIX = "edition-"


class Warehouse:
    """Provides access to the Bronze, Silver, Gold and quarantine tables of a warehouse.

    Surrogate keys are row numbers, so rebuilding a dimension reassigns them and invalidates the fact table. Gold
    is therefore built in versioned editions: readers use the published edition until the next one is complete.
    Old editions are retained; deleting them is left to the operator, who must ensure they have no readers.

    The `loads` ledger numbers every Silver load, from both exports and streams. Each load covers consecutive
    Bronze batches, and its entry records the number of the last one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        bronze, silver, quarantine = (
            self.root / layer for layer in ("bronze", "silver", "quarantine")
        )
        self._gold = self.root / "gold"
        self.loads = Ledger(self.root / "loads")

        self.bronze = BatchTable(bronze / "deliveries", specs.BRONZE)
        self.bronze_lines = BatchTable(bronze / "file_lines", specs.BRONZE_LINES)
        self.silver = MonthlyTable(silver / "playback_events", specs.SILVER)
        self.plan_periods = Table(silver / "plan_periods", specs.PLAN_PERIODS)
        self.user_history = Table(silver / "user_history", specs.USER_HISTORY)
        self.user_profiles = Table(silver / "user_profiles", specs.USER_PROFILES)
        self.rejected_deliveries = Table(quarantine / "deliveries", specs.QUARANTINE)
        self.displaced_periods = Table(
            quarantine / "subscriptions", specs.DISPLACED_PERIODS
        )
        self.rejected_content_changes = Table(
            quarantine / "content_changes", specs.REJECTED_CONTENT_CHANGES
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in shared scratch space that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark, "warehouse").path)

    def create(self) -> None:
        """Create any missing Bronze and Silver tables. Gold tables are created with each edition."""
        for table in (
            self.bronze,
            self.silver,
            self.user_history,
            self.rejected_deliveries,
        ):
            table.create()

    def recover(self) -> None:
        """Complete any interrupted commits. Only the warehouse's single writer may call this."""
        for owner in (self, *self.live_stars()):
            for table in vars(owner).values():
                if isinstance(table, PartitionedTable):
                    table.recover()

    def last_batch_of(self, load_number: int) -> int:
        return int(self.loads.name(load_number)) if load_number else 0

    def batches_of(self, load_number: int) -> list[str]:
        """Return the names of the Bronze batches included in a load."""
        batch_numbers = range(
            self.last_batch_of(load_number - 1) + 1, self.last_batch_of(load_number) + 1
        )
        return [self.bronze.batches.name(number) for number in batch_numbers]

    def deliveries_by_load(self) -> DataFrame:
        """Return Bronze deliveries with the `load_number` of the load they belong to."""
        batch_loads = [
            (name, load)
            for load in range(1, self.loads.last() + 1)
            for name in self.batches_of(load)
        ]
        load_lookup = create_local_df(
            self.spark, batch_loads, "batch string, load_number int"
        )
        return self.bronze.files.read().join(load_lookup, "batch").drop("batch")

    def tables(self) -> dict[str, PartitionedTable]:
        """Return the tables of a built warehouse by name, using the published edition for Gold."""
        star = self.published_star()
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "user_history": self.user_history,
            "dim_user": star.dim_user,
            "dim_content": star.dim_content,
            "dim_device": star.dim_device,
            "dim_date": star.dim_date,
            "fact": star.fact,
        }

    def publish_views(self) -> None:
        """Register `tables` and the denormalized star schema as temporary views."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
        star = self.published_star()
        publish_wide_view(
            denormalize_plays(
                star.plays(),
                star.dim_content.read(),
                star.dim_device.read(),
                star.dim_date.read(),
            )
        )

    def published_star(self) -> Star:
        """Return the latest published Gold edition."""
        for star in self.live_stars():
            if star.is_published():
                return star
        raise LookupError(
            f"{self.root.path} has no published star; build the warehouse first"
        )

    def draft_star(self, resume: bool = True) -> Star:
        """Return the latest edition if it is unpublished and `resume` is set; otherwise create a new one."""
        editions = self.editions()
        if resume and editions and not editions[-1].is_published():
            return editions[-1]
        edition_number = (
            int(editions[-1].folder.name.removeprefix(_EDITION_PREFIX)) + 1
            if editions
            else 1
        )
        star = Star(self._gold / f"{_EDITION_PREFIX}{edition_number:06d}")
        star.create()
        return star

    def live_stars(self) -> list[Star]:
        """Return the latest published edition and any later drafts, newest first."""
        live_editions = []
        for star in reversed(self.editions()):
            live_editions.append(star)
            if star.is_published():
                break
        return live_editions

    def editions(self) -> list[Star]:
        """Return all Gold editions, oldest first."""
        return [
            Star(self._gold / name)
            for name in self._gold.children()
            if name.startswith(_EDITION_PREFIX)
        ]
