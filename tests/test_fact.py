"""Tests for fact table loading, constraints and reconciliation."""

from dataclasses import replace

import pytest

from playmart.operators.constraints import ConstraintViolation
from playmart.plans.inputs import Inputs
from playmart.warehouse.fact import load_fact, reconcile, get_reconciliation_log
from tests.builders import (
    HOUSEHOLD,
    SOLO,
    period,
    play,
    collect_sorted_tuples,
    write_sources,
)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    events = [
        play(1, at="2024-01-31 23:59:59.999999"),
        play(2, at="2024-02-01", device_id=404),
        play(3, at="2024-01-04"),
        play(4, content_id=404),
        play(5, at="2024-05-01"),
    ]
    subscriptions = [
        period(1, 1, SOLO, "2024-01-05"),
        period(2, 1, HOUSEHOLD, "2024-02-01"),
    ]
    return Inputs(
        spark,
        write_sources(
            tmp_path / "sources", playback_events=events, subscriptions=subscriptions
        ),
    )


def test_load_is_idempotent_and_requires_matching_user_content_and_date_dimensions(
    warehouse, inputs
):
    fact = warehouse.draft_star().fact
    dimensions = inputs.dimension_keys()
    for _ in range(2):
        load_fact(fact, inputs.events(), dimensions)
    assert collect_sorted_tuples(fact.read(), "event_id", "user_sk", "device_sk") == [
        (1, 1, 1),
        (2, 2, None),
    ]
    assert fact.months() == [202401, 202402]

    reconcile(inputs.events(), fact)
    assert collect_sorted_tuples(
        get_reconciliation_log(fact).read(), "event_rows", "fact_rows"
    ) == [(5, 2)]
    with pytest.raises(RuntimeError, match="2 rows for only 1 events"):
        reconcile(inputs.events().filter("event_id = 1"), fact)


def test_join_fanout_from_overlapping_versions_violates_primary_key(warehouse, inputs):
    fact = warehouse.draft_star().fact
    dimensions = inputs.dimension_keys()
    open_ended_versions_df = dimensions.user.selectExpr(
        "* EXCEPT (valid_to)", "timestamp(NULL) AS valid_to"
    )
    with pytest.raises(ConstraintViolation, match="primary_key"):
        load_fact(
            fact, inputs.events(), replace(dimensions, user=open_ended_versions_df)
        )
    assert fact.is_empty()
