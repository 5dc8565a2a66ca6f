"""Tests for building airport master records by majority vote and using them to repair tables."""

import pytest

from skymart import settings
from skymart.operators.traffic import STATE_COLUMNS
from skymart.quality.airport_master import (
    airport_master,
    repair_states,
    run_airport_repair,
)
from skymart.sources.tables import read_tables
from tests.comparison import assert_same_rows, values
from tests.made_up import flight, segment, table


def make_origin_fields(
    airport_id: int, state_abbr: str | None, state_name: str | None
) -> dict:
    return {
        "origin_airport_id": airport_id,
        "origin_state_abr": state_abbr,
        "origin_state_nm": state_name,
    }


def test_state_uses_most_frequent_spelling_across_its_airports(spark):
    flights = [
        flight(1, origin_city_name="b"),
        flight(2, origin_city_name="B", **make_origin_fields(1, None, "Alpha")),
        flight(3, **make_origin_fields(1, None, None)),
        flight(4, origin="CCX", **make_origin_fields(3, "AA", "ALPHA")),
    ]
    segments = [
        segment(**make_origin_fields(1, "ZZ", "Alpha")),
        segment(origin="CCX", **make_origin_fields(3, "AA", "ALPHA")),
        segment(origin="FAR", **make_origin_fields(4, None, "Abroad")),
        segment(origin="FAR", **make_origin_fields(4, None, None)),
    ]
    assert values(
        airport_master(
            table(spark, "flights", flights), table(spark, "segments", segments)
        )
    ) == [
        (1, "AAX", "B", "AA", "Alpha", 4, 2, 1),
        (2, "BBX", None, "BB", "Bravo", 8, 0, 0),
        (3, "CCX", None, "AA", "Alpha", 2, 1, 1),
        (4, "FAR", None, None, None, 2, 0, 1),
    ]


def test_unmatched_airport_keeps_original_state(spark):
    airports = airport_master(
        table(spark, "flights", [flight(1)]), table(spark, "segments", [])
    )
    segments = table(
        spark,
        "segments",
        [segment(**make_origin_fields(9, "NN", "New"), dest_state_nm="BRAVO")],
    )
    assert values(repair_states(segments, airports), *STATE_COLUMNS) == [
        ("NN", "New", "BB", "Bravo")
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_repair_is_idempotent_and_preserves_other_columns(
    spark, configure, awkward_dir, tmp_path, broadcast_bytes
):
    configure(settings.BROADCAST_BYTES, broadcast_bytes)
    configure(settings.GROUP_ROWS, 50)
    inputs = read_tables(spark, awkward_dir, "flights", "segments")
    first_master = run_airport_repair(*inputs, str(tmp_path))
    repaired = read_tables(spark, str(tmp_path), "flights", "segments")
    for before, after in zip(inputs, repaired):
        assert_same_rows(after.drop(*STATE_COLUMNS), before.drop(*STATE_COLUMNS))
    second_master = airport_master(*repaired)
    repair_count_columns = ("flight_repairs", "segment_repairs")
    assert all(first_master.groupBy().sum(*repair_count_columns).first())
    assert set(values(second_master, *repair_count_columns)) == {(0, 0)}
    assert_same_rows(
        second_master.drop(*repair_count_columns),
        first_master.drop(*repair_count_columns),
    )
