"""Tests for applying plan and catalogue changes to warehouse tables."""

from datetime import date

import pytest

from playmart.functions.dates import instant
from playmart.reports.tiers import compare_attributions, listening_per_user_and_tier
from playmart.warehouse import plan_periods
from playmart.warehouse.catalogue import upsert_content
from playmart.warehouse.dimensions import build_dim_content
from tests.builders import (
    item,
    source_frame,
    collect_sorted_tuples,
)


def test_upsert_preserves_surrogate_keys_and_release_dates_and_ignores_stale_changes(
    spark, warehouse
):
    dim_content = warehouse.draft_star().dim_content
    artists_df = source_frame(spark, "artists", [])
    dim_content.replace_all(
        build_dim_content(
            source_frame(spark, "content_items", [item(5), item(7)]), artists_df
        )
    )

    def upsert(*changes: tuple[int, int, dict]) -> None:
        rows = [
            item(
                content_id,
                change_id=day,
                changed_at=instant(date(2024, 1, day)),
                release_date=date(2024, 1, day),
            )
            | overrides
            for day, content_id, overrides in changes
        ]
        changes_df = source_frame(spark, "content_changes", rows)
        upsert_content(
            dim_content, warehouse.rejected_content_changes, changes_df, artists_df
        )

    upsert(
        (10, 7, {"title": "Retitled"}),
        (11, 1, {}),
        (12, 1, {"title": "New"}),
        (13, 5, {"duration_seconds": 0}),
    )
    upsert((9, 7, {"title": "Stale"}), (13, 5, {"duration_seconds": 0}))
    assert collect_sorted_tuples(
        dim_content.read(), "content_sk", "content_id", "title", "release_date"
    ) == [
        (1, 5, "Title 5", date(2020, 1, 1)),
        (2, 7, "Retitled", date(2020, 1, 1)),
        (3, 1, "New", date(2024, 1, 11)),
    ]
    assert collect_sorted_tuples(
        warehouse.rejected_content_changes.read(), "change_id", "broken_rules"
    ) == [(13, "duration")]
