"""Test the passenger bridge and trip delay reports against hand-calculated results."""

import pytest

from skymart import settings
from skymart.analytics.passenger_bridge import (
    passenger_bridge,
    sql_passenger_bridge_query,
)
from skymart.analytics.trip_delay import compute_flight_outcomes, passenger_trip_delay
from skymart.eras import Eras
from tests.comparison import get_query_plan, values
from tests.made_up import flight, parse_timestamp, segment, table


def flown(
    year: int, departures: float, seats: float, passengers: float | None, **overrides
) -> dict:
    return segment(
        year,
        departures_performed=departures,
        seats=seats,
        passengers=passengers,
        **overrides,
    )


def cancelled(record_id: int, flight_date: str = "2020-03-02", **overrides) -> dict:
    return flight(record_id, flight_date, cancelled=1.0, **overrides)


def test_bridge_decomposes_change_into_five_effects(spark):
    continuing = [
        flown(2018, 8, 800, 600),
        flown(2019, 12, 1200, 1000),
        flown(2020, 5, 600, 300),
    ]
    dropped_or_added = [
        flown(2019, 1, 100, 60, dest="OLD"),
        flown(2020, 1, 100, 7, dest="NEW"),
    ]
    excluded = [
        flown(2020, 0, 9, 9),
        flown(2020, 9, 0, 9),
        flown(2020, 9, 9, None),
        flown(2017, 9, 9, 9),
    ]
    excluded += [
        flown(2020, 9, 9, 9, data_source="du"),
        flown(2020, 9, 9, 9, unique_carrier=None),
    ]
    assert values(
        passenger_bridge(
            table(spark, "segments", continuing + dropped_or_added + excluded)
        )
    ) == [
        ("C1", 2020, 3, 830, 307, -30, 7, -400, 80, -180),
        ("C1", 2021, 3, 830, 0, -830, 0, 0, 0, 0),
    ]
    assert values(spark.sql("SELECT dest, passengers FROM baseline_route_totals")) == [
        ("BBX", 800),
        ("OLD", 30),
    ]
    assert values(spark.sql("SELECT dest, passengers FROM affected_route_totals")) == [
        ("BBX", 300),
        ("NEW", 7),
    ]


def test_bridge_averages_over_configured_baseline_years(spark):
    segments_df = table(
        spark,
        "segments",
        [flown(2018, 1, 100, 90), flown(2019, 1, 100, 60), flown(2022, 1, 100, 70)],
    )
    bridge_df = passenger_bridge(segments_df, Eras(baseline=(2019,), affected=(2022,)))
    assert values(bridge_df, "year", "baseline_passengers", "occupancy_effect") == [
        (2022, 60, 10)
    ]


def test_bridge_pushes_down_year_filter_for_each_era(spark, small_sample_dir):
    plan = get_query_plan(
        sql_passenger_bridge_query(spark, small_sample_dir), "formatted"
    )
    assert "In(year, [2018,2019])" in plan and "In(year, [2020,2021])" in plan


@pytest.mark.parametrize("group_rows", [500_000, 1])
def test_cancellations_rebook_on_next_completed_flight_within_one_day(
    spark, configure, group_rows
):
    configure(settings.GROUP_ROWS, group_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    routes = {
        "same minute": [cancelled(10), flight(9), flight(11)],
        "a minute": [
            cancelled(20),
            flight(21),
            flight(22, crs_dep_time=901),
            flight(23, crs_dep_time=902),
        ],
        "a day": [cancelled(30, "2020-03-31"), flight(31, "2020-04-01")],
        "over a day": [cancelled(40), flight(41, "2020-03-03", crs_dep_time=901)],
        "tie": [
            cancelled(50),
            flight(52, crs_dep_time=1000),
            flight(51, crs_dep_time=1000, arr_time=1130),
        ],
        "midnight": [cancelled(60, crs_dep_time=2400), flight(61, crs_dep_time=5)],
        "no arrival": [
            cancelled(70),
            cancelled(71, crs_dep_time=930),
            flight(72, crs_dep_time=940, arr_time=1260),
        ],
        "other carrier": [
            cancelled(80),
            flight(81, crs_dep_time=930, op_unique_carrier="C2"),
        ],
    }
    rows = [row | {"dest": name} for name, flights in routes.items() for row in flights]
    outcomes_df = compute_flight_outcomes(table(spark, "flights", rows)).where(
        "stranded OR rebooking_minutes IS NOT NULL"
    )
    assert dict(values(outcomes_df, "record_id", "rebooking_minutes")) == {
        **{20: 11, 30: 1450, 50: 90, 60: 15},
        **dict.fromkeys([10, 40, 70, 71, 80]),
    }


def test_trip_delay_weights_current_flights_by_passenger_load(spark):
    flights = [
        flight(1, arr_time=1130),
        flight(2, crs_dep_time=1000, arr_time=1030),
        cancelled(3, crs_dep_time=800),
        cancelled(4, crs_dep_time=950),
        flight(5, crs_dep_time=1500, arr_time=1900),
        cancelled(
            6,
            op_carrier_fl_num=5,
            crs_dep_time=1500,
            landed_at=parse_timestamp("2021-01-01"),
        ),
        flight(7, crs_dep_time=1260),
        flight(8, cancelled=None),
        cancelled(9, dest="FAR"),
    ]
    segments = [
        flown(2020, 1, 99, 50),
        flown(2020, 1, 99, 50),
        flown(2020, 4, 99, 20),
        flown(2020, 9, 99, 0),
    ]
    delays_df = passenger_trip_delay(
        table(spark, "flights", flights), table(spark, "segments", segments)
    )
    assert values(delays_df) == [("C1", 2020, 3, 7, 1, 120, 40, 20, 10, 30)]
