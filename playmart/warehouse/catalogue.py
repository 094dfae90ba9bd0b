"""Incremental updates to the content dimension between rebuilds, driven by the catalogue change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, zeroifnull

from playmart.folders import materialize
from playmart.operators.constraints import (
    Check,
    max_lengths,
    not_null,
    with_failed_checks,
)
from playmart.operators.numbering import number_rows
from playmart.session import run_concurrently
from playmart.sources.tables import Table
from playmart.warehouse.dimensions import with_artist_name
from playmart.warehouse.specs import CONTENT_REQUIRED, CONTENT_TEXT_LIMITS

_CHANGE_CONSTRAINTS = (
    not_null(*CONTENT_REQUIRED),
    Check("duration", "duration_seconds > 0"),
    max_lengths(**CONTENT_TEXT_LIMITS),
)
_SCD1_COLUMNS = (
    "title",
    "content_type",
    "artist_id",
    "duration_seconds",
    "is_explicit",
)


def upsert_content(
    dim_content: Table, quarantine: Table, changes: DataFrame, artists: DataFrame
) -> None:
    """Upsert the latest valid change for each item (SCD Type 1) and quarantine invalid changes.

    The release date keeps its first known value. Existing items keep their surrogate key and new items get
    keys above the current maximum, so fact table references stay valid. A change no newer than the last one
    applied to the item is ignored, which makes replays and late arrivals safe.
    """
    checked_changes = with_failed_checks(changes, _CHANGE_CONSTRAINTS)
    run_concurrently(
        dim_content.spark,
        lambda: _apply_content_changes(
            dim_content, checked_changes.filter("broken_rules = ''"), artists
        ),
        lambda: quarantine.insert_new(
            checked_changes.filter("broken_rules <> ''").distinct()
        ),
    )


def _apply_content_changes(
    dim_content: Table, changes: DataFrame, artists: DataFrame
) -> None:
    dim_content.recover()
    existing = dim_content.read()
    changes_per_item = changes.groupBy("content_id").agg(
        F.max(struct("changed_at", "change_id", *_SCD1_COLUMNS)).alias("last"),
        F.min(struct("changed_at", "change_id", "release_date")).alias("first"),
    )
    upserts = (
        changes_per_item.join(existing, "content_id", "left")
        .filter(
            "change_id IS NULL OR (last.changed_at, last.change_id) > (changed_at, change_id)"
        )
        .selectExpr(
            "content_sk",
            "content_id",
            "last.*",
            "coalesce(release_date, first.release_date) AS release_date",
        )
    )
    upserts = materialize(with_artist_name(upserts, artists), "content-changes")
    if upserts.isEmpty():
        return
    (max_key,) = existing.agg(zeroifnull(F.max("content_sk"))).first()
    new_items = upserts.filter("content_sk IS NULL").drop("content_sk")
    inserts = number_rows(new_items, ["content_id"], "content_sk", max_key + 1)
    updates = upserts.filter("content_sk IS NOT NULL")
    dim_content.replace_groups(
        upserts.select("content_id"), updates.unionByName(inserts)
    )
