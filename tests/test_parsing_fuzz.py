"""Fuzz tests checking that parsing of mutated synthetic input matches Python's strict parsers."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import unix_micros

from playmart.functions.text import parse_json_object
from playmart.sources.literals import create_local_df
from playmart.warehouse.deliveries import usable_deliveries
from tests.builders import delivery, source_frame, collect_sorted_tuples


def generate_mutations(
    seed_inputs: list[str], alphabet: str, num_mutations: int = 5000
) -> list[str]:
    """Return every prefix of the seed inputs, plus variants with up to two characters inserted, replaced or removed."""
    rng = random.Random(7)
    mutations = {text[:end] for text in seed_inputs for end in range(len(text) + 1)}
    for _ in range(num_mutations):
        text = rng.choice(seed_inputs)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return sorted(mutations)


@pytest.mark.parametrize("field_type", ["bigint", "string"])
def test_json_object_parsing_matches_python(spark, field_type):
    seed_inputs = [
        '{"a": 12, "b": {"a": [1, null]}, "c": "x\\"y"}',
        '{"c": true, "a": "1\\n2"}',
        '{"a": {"a": [-3]}}',
    ]
    mutations = generate_mutations(seed_inputs, '{}[]",:\\ \n0-.ea')
    expected = {}
    for text in mutations:
        try:
            members = json.loads(text, object_pairs_hook=tuple)
        except ValueError:
            continue
        if isinstance(members, tuple):
            expected[text] = {
                name: value for name, value in members if type(value) is int
            }.get("a")
    df = create_local_df(spark, [(text,) for text in mutations], "text string")
    parsed_df = df.withColumn(
        "parsed", parse_json_object("text", {"a": field_type})
    ).filter("parsed IS NOT NULL")
    actual = dict(collect_sorted_tuples(parsed_df, "text", "parsed.a"))
    assert actual.keys() == expected.keys()
    if field_type == "bigint":
        assert actual == expected


def test_timestamp_parsing_matches_python(spark):
    pattern = re.compile(
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:[0-5]\d)?)?",
        re.ASCII,
    )
    seed_inputs = [
        "2024-02-29 23:59:59.123456+05:30",
        "2023-10-31T00:00:00Z",
        "1000-01-01 10:00:00.5-08",
    ]
    mutations = generate_mutations(seed_inputs, "0123469 TZ+-:.\n")
    expected = {}
    for bronze_id, text in enumerate(mutations):
        try:
            timestamp = datetime.fromisoformat(text if pattern.fullmatch(text) else "")
        except ValueError:
            continue
        timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        if abs(timestamp.utcoffset()) <= timedelta(hours=18):
            expected[bronze_id] = (
                timestamp - datetime.fromtimestamp(0, UTC)
            ) // timedelta.resolution
    rows = [
        delivery(bronze_id, started_at=text) for bronze_id, text in enumerate(mutations)
    ]
    typed_df = usable_deliveries(source_frame(spark, "playback_events_raw", rows))
    assert (
        dict(
            collect_sorted_tuples(
                typed_df.select("bronze_id", unix_micros("started_at").alias("micros"))
            )
        )
        == expected
    )


def test_id_parsing_matches_python(spark):
    mutations = generate_mutations(
        ["9223372036854775807", " -9223372036854775808 ", "+007"], "0189 +-.e\n\t٣"
    )
    parsed_ids = {
        bronze_id: int(text)
        for bronze_id, text in enumerate(mutations)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text)
    }
    rows = [
        delivery(bronze_id, user_id=text) for bronze_id, text in enumerate(mutations)
    ]
    typed_df = usable_deliveries(source_frame(spark, "playback_events_raw", rows))
    assert dict(collect_sorted_tuples(typed_df, "bronze_id", "user_id")) == {
        bronze_id: user_id
        for bronze_id, user_id in parsed_ids.items()
        if -(2**63) <= user_id < 2**63
    }
