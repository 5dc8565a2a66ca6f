"""Test both sides of each report boundary using synthetic rows and hand-calculated results."""

import datetime
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from skymart.reports import discover_reports
from tests.awkward_tables import write_tables
from tests.comparison import values
from tests.made_up import (
    flight,
    make_landed_file_rows,
    parse_timestamp,
    segment,
    make_series_row,
)


@pytest.fixture
def report(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a report on the given rows per table. Omitted tables are empty."""
    return lambda name, **tables: discover_reports()[name](
        spark, write_tables(tmp_path, tables)
    )


def date(offset: int) -> datetime.date:
    """Return the date `offset` days after 1 January 2020."""
    return datetime.date(2020, 1, 1) + datetime.timedelta(days=offset)


def day(offset: int) -> str:
    return date(offset).isoformat()


def make_flight_leg(
    record_id: int,
    origin: str,
    dest: str,
    dep_minute: int,
    left_late: int = 0,
    arrived_late: int = 0,
    **overrides,
) -> dict:
    """Build a one-hour flight scheduled to depart `dep_minute` minutes after midnight."""
    minutes = (
        dep_minute,
        dep_minute + left_late,
        dep_minute + 60,
        dep_minute + 60 + arrived_late,
    )
    time_cols = ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")
    hhmm_times = {
        name: minute // 60 * 100 + minute % 60
        for name, minute in zip(time_cols, minutes)
    }
    return flight(record_id, origin=origin, dest=dest, **hhmm_times, **overrides)


def test_connections_require_45_to_180_minutes_and_are_missed_below_30(report):
    # Carrier -> (scheduled layover, inbound delay, outbound destination).
    cases = {
        "44": (44, 0, "CCX"),
        "45": (45, 15, "CCX"),
        "45 late": (45, 16, "CCX"),
        "180": (180, 0, "CCX"),
        "181": (181, 0, "CCX"),
        "back": (60, 0, "AAX"),
    }
    flights = []
    for carrier, (layover, delay, outbound_dest) in cases.items():
        flights.append(
            make_flight_leg(
                len(flights),
                "AAX",
                "HUB",
                540,
                arrived_late=delay,
                op_unique_carrier=carrier,
            )
        )
        flights.append(
            make_flight_leg(
                len(flights),
                "HUB",
                outbound_dest,
                600 + layover,
                op_unique_carrier=carrier,
            )
        )
    actual = values(
        report("missed_connections", flights=flights).drop(
            "year", "month", "missed_share"
        )
    )
    assert actual == [
        ("HUB", "180", 1, 0),
        ("HUB", "45", 1, 0),
        ("HUB", "45 late", 1, 1),
    ]


def test_turnaround_recovers_when_delay_drops_below_15_minutes(report):
    cases = {"A": (30, 14, 0), "B": (30, 15, 14), "C": (1, 15, 15), "D": (0, 0, 0)}
    flights = []
    for hub, (scheduled_minutes, arr_delay, dep_delay) in cases.items():
        flights.append(
            make_flight_leg(
                len(flights), "AAX", hub, 540, arrived_late=arr_delay, tail_num=hub
            )
        )
        flights.append(
            make_flight_leg(
                len(flights),
                hub,
                "AAX",
                600 + scheduled_minutes,
                left_late=dep_delay,
                tail_num=hub,
            )
        )
    turnarounds_df = report("aircraft_turnarounds", flights=flights)
    actual = values(
        turnarounds_df, "airport", "actual_minutes", "late_inbound", "recovered"
    )
    assert actual == [("A", 16, 0, 0), ("B", 29, 1, 1), ("C", 1, 1, 0)]


def test_grounding_requires_60_idle_days(report):
    active_days = {
        "back after 59": (0, 60),
        "back after 60": (0, 61),
        "idle for 59": (41,),
        "idle for 60": (40,),
    }
    flights = [
        flight(offset, day(offset), tail_num=tail)
        for tail, days in active_days.items()
        for offset in days
    ]
    flights.append(flight(100, day(100), tail_num="idle for 60", cancelled=1.0))
    actual = values(
        report("fleet_groundings", flights=flights),
        "tail_num",
        "last_flown",
        "idle_days",
        "returned_on",
    )
    assert actual == [
        ("back after 60", date(0), 60, date(61)),
        ("idle for 60", date(40), 60, None),
    ]


def test_suspension_requires_two_inactive_months_after_three_active(report):
    service_patterns = {
        "A": "xxx..xxx",
        "B": "xx..xxxx",
        "C": "xxx.xxx.",
        "D": "x.xxxx..",
    }
    segments = [
        segment(month=month, unique_carrier=carrier, passengers=float(flag == "x"))
        for carrier, pattern in service_patterns.items()
        for month, flag in enumerate(pattern, start=1)
    ]
    assert values(
        report("route_suspensions", segments=segments).drop("origin", "dest")
    ) == [
        ("A", datetime.date(2020, 4, 1), 2, datetime.date(2020, 6, 1), 3),
        ("D", datetime.date(2020, 7, 1), 2, None, 4),
    ]


def test_wave_requires_14_days_reaching_case_density_25_at_most_a_week_apart(report):
    last_readings = {"AA": (19, 25.0), "BB": (20, 25.0), "CC": (13, 24.9)}
    first_readings = [(n, 30.0 if n in (3, 5) else 25.0) for n in range(13)]
    series = [
        make_series_row(state, day(n), case_density=density)
        for state in last_readings
        for n, density in first_readings
    ]
    series += [
        make_series_row(state, day(n), case_density=density)
        for state, (n, density) in last_readings.items()
    ]
    flights = [flight(n, day(n), cancelled=float(n == 19)) for n in (-1, 0, 19, 20)]
    actual = values(
        report("epidemic_wave_flights", epidemic_daily=series, flights=flights)
    )
    assert actual == [("AA", date(0), date(19), 14, date(3), 30, 2, 1)]


def test_transmission_level_is_valid_for_seven_days(report):
    levels = [("AA", 10, 1), ("AA", 10, 2), ("AA", 12, None), ("BB", 17, 3)]
    series = [
        make_series_row(state, day(n), cdc_transmission_level=level)
        for state, n, level in levels
    ]
    flights = [flight(n, day(n)) for n in (-1, 9, 10, 17, 18)]
    result_df = report(
        "transmission_level_matrix", flights=flights, epidemic_daily=series
    )
    expected = [(None, None, 1), (None, 3, 1), (2, None, 1), (2, 3, 1)]
    assert values(result_df, "origin_level", "dest_level", "flights") == expected


def test_row_loss_audit_assigns_first_matching_outcome(report):
    months = [
        (2017, 12),
        (2019, 12),
        *[(2020, month) for month in range(1, 6)],
        (2022, 1),
    ]
    states_by_month = {2: ["BB"], 3: ["AA"], 4: ["AA", "BB"], 5: ["AA", "BB"]}
    result_df = report(
        "mart_row_loss_audit",
        flights=[
            flight(year + month, f"{year}-{month:02d}-02") for year, month in months
        ],
        segments=[
            segment(year, month, seats=100.0 if month == 5 else 0.0)
            for year, month in months
        ],
        epidemic_daily=[
            make_series_row(state, f"2020-0{n}-01")
            for n, states in states_by_month.items()
            for state in states
        ],
        carriers=[{"code": "C1", "description": name} for name in ("One", "Uno")],
    )
    assert values(result_df) == [
        (2017, 12, "outside_years", 2, 0, 100, 0),
        (2019, 12, "baseline", 2, 2, 100, 100),
        (2020, 1, "no_series_both", 2, 0, 100, 0),
        (2020, 2, "no_series_origin", 2, 0, 100, 0),
        (2020, 3, "no_series_dest", 2, 0, 100, 0),
        (2020, 4, "null_fact", 2, 0, 100, 0),
        (2020, 5, "enriched", 2, 4, 100, 200),
        (2022, 1, "outside_years", 2, 0, 100, 0),
    ]


def test_disruption_day_exceeds_twice_the_prior_28_day_rate(report):
    # Airport -> (prior day, prior flight count with one disrupted, day 28 flight count with two disrupted).
    cases = {
        "A": (0, 10, 9),
        "exactly double": (0, 10, 10),
        "few before": (0, 9, 2),
        "too long ago": (-1, 10, 2),
    }
    flights = []
    for airport, (prior_day, prior_count, current_count) in cases.items():
        flights += [
            flight(n, day(prior_day), origin=airport, cancelled=float(n == 0))
            for n in range(prior_count)
        ]
        flights += [
            flight(n, day(28), origin=airport, dep_time=915 if n < 2 else 914)
            for n in range(current_count)
        ]
    assert values(report("airport_disruption_days", flights=flights)) == [
        ("A", date(28), 9, 2, 10, 1, 2 / 9)
    ]


def test_percentiles_use_nearest_rank_and_equal_on_time_rates_tie(report):
    delays = {"A": range(10, 21), "B": (14, 15), "C": (0, 1, 30, 40)}
    flights = [
        flight(n, op_unique_carrier=code, arr_time=1100 + n)
        for code in delays
        for n in delays[code]
    ]
    actual = values(
        report("delay_percentiles", flights=flights).drop("year", "flights")
    )
    assert actual == [
        ("A", 15, 19, 20, 5 / 11, 3),
        ("B", 14, 15, 15, 0.5, 1),
        ("C", 1, 40, 40, 0.5, 1),
    ]


def test_hotspot_requires_one_in_200_of_annual_late_flights(report):
    flights = [
        flight(n, f"{year}-03-02", arr_time=1115, dest="BBX" if n else "CCX")
        for year, late_count in ((2019, 200), (2020, 201))
        for n in range(late_count)
    ]
    result_df = report(
        "approx_late_route_hotspots",
        flights=[*flights, flight(0, "2019-03-02", arr_time=1114)],
    )
    assert values(result_df.drop("origin")) == [
        (2019, "BBX", 199, 200),
        (2019, "CCX", 1, 200),
        (2020, "BBX", 200, 201),
    ]


def test_recovery_requires_three_months_at_75_percent_after_first_trough(report):
    passengers = [100, 10, 10, 75, 75, 74, 75, 75, 75, *[100] * 15]
    baseline = {2018: 80.0, 2019: 120.0}
    segments = [
        segment(year, month, passengers=baseline[year])
        for year in baseline
        for month in range(1, 13)
    ]
    segments += [
        segment(2020 + n // 12, n % 12 + 1, passengers=float(count))
        for n, count in enumerate(passengers)
    ]
    actual = values(
        report("trough_and_recovery", segments=segments).where("level = 'carrier'")
    )
    assert actual == [
        (
            "carrier",
            "C1",
            datetime.date(2020, 2, 1),
            0.1,
            datetime.date(2020, 7, 1),
            5,
            331,
        )
    ]


def test_market_combines_both_directions_and_looks_back_exactly_one_year(report):
    reverse_route = {"origin": "BBX", "dest": "AAX", "unique_carrier": "B1"}
    segments = [
        segment(2018),
        segment(2020),
        segment(2020, **reverse_route),
        *[segment(2021)] * 3,
        segment(2021, **reverse_route),
    ]
    actual = values(
        report("market_concentration", segments=segments),
        "year",
        "hhi",
        "leader",
        "previous_hhi",
    )
    assert actual == [
        (2018, 10_000, "C1", None),
        (2020, 5_000, "B1", None),
        (2021, 6_250, "C1", 5_000),
    ]


def test_top_five_routes_include_previous_rank_outside_top_five(report):
    segments = [
        segment(year, dest=dest) for year in (2019, 2020) for dest in "UVWXYZ"
    ] + [segment(2020, dest="Z")]
    routes_df = report("top_routes_per_state", segments=segments)
    actual = values(routes_df.where("year = 2020"), "place", "dest", "previous_place")
    assert actual == [(1, "Z", 6), (2, "U", 1), (3, "V", 2), (4, "W", 3), (5, "X", 4)]


SERIES = [
    make_series_row("AA", "2020-01-28", cases=9, new_cases=9),
    make_series_row("AA", "2020-01-30", cases=7, new_cases=-3),
    make_series_row("AA", "2020-01-30", cases=6, new_cases=-2),
    make_series_row("AA", "2020-01-31"),
    make_series_row("AA", "2020-02-01"),
    make_series_row("AA", "2020-02-30", cases=99),
]


def test_monthly_closing_uses_last_non_null_total_within_month(report):
    result_df = report("monthly_epidemic_closing", epidemic_daily=SERIES)
    assert values(result_df, "month", "days_reported", "cases", "new_cases") == [
        (1, 3, 7, 7),
        (2, 1, None, None),
    ]


def test_forward_fills_total_for_missing_days(report):
    actual = values(
        report("epidemic_daily_filled", epidemic_daily=SERIES),
        "date",
        "reported",
        "cases",
        "case_increase",
    )
    assert [row[1:] for row in actual] == [
        (True, 9, None),
        (False, 9, 0),
        (True, 7, -2),
        (True, 7, 0),
        (True, 7, 0),
    ]


def test_duplicate_file_requires_same_lines_in_same_order(report):
    lines = [
        *make_landed_file_rows("delay/late.csv", "2020-02-01", "é", "", "x"),
        *make_landed_file_rows("series/first.CSV", "2020-01-01", "é", "", "x"),
        *make_landed_file_rows("passengers/turned.csv", "2020-03-01", "x", "", "é"),
    ]
    assert values(
        report("landing_file_manifest", landed_lines=lines).drop("file_path")
    ) == [
        (None, 3, 1, 6, None),
        ("delay", 3, 1, 6, "landing/series/first.CSV"),
        ("passengers", 3, 1, 6, None),
    ]


def test_revision_history_adds_version_for_reverted_but_not_unchanged_values(report):
    lines = []
    for n, cases in enumerate(("5", "5", "", "5")):
        lines += make_landed_file_rows(
            f"series/{9 - n}.csv",
            day(n),
            "date,state,actuals.cases",
            f"2020-01-01,AA,{cases}",
        )
    actual = values(
        report("epidemic_revision_history", landed_lines=lines),
        "version",
        "cases",
        "valid_to",
    )
    assert actual == [
        (1, 5, parse_timestamp(day(2))),
        (2, None, parse_timestamp(day(3))),
        (3, 5, None),
    ]


def test_header_drift_compares_against_previous_header(report):
    headers = ["a,b,c,d", "a,b,c,d", "a,d,e"]
    lines = [
        line
        for n, header in enumerate(headers)
        for line in make_landed_file_rows(f"series/{n}.csv", day(n), header)
    ]
    assert values(
        report("epidemic_header_drift", landed_lines=lines).drop("file_path")
    ) == [
        ("b", 2, None, "removed", False),
        ("c", 3, None, "removed", True),
        ("d", 4, 2, "moved", False),
        ("e", None, 3, "added", True),
    ]


def test_infers_narrowest_type_that_fits_all_values(report):
    rows = [
        "a,b,c,d,",
        '2147483647,2147483648,1,"1",',
        "-2147483648,1,1.0, 1,",
        "cut,off",
    ]
    result_df = report(
        "csv_type_inference",
        landed_lines=make_landed_file_rows("delay/a.csv", day(0), *rows),
    )
    expected = {
        "_c4": "string",
        "a": "int",
        "b": "bigint",
        "c": "double",
        "d": "string",
    }
    assert dict(values(result_df, "column_name", "inferred_type")) == expected


def test_revision_impact_compares_against_first_published_values(report):
    header = "date,state,actuals.newCases"
    lines = make_landed_file_rows(
        "series/a.csv", day(2), header, "2020-01-01,AA,1", "2020-01-02,AA,10"
    )
    lines += make_landed_file_rows(
        "series/b.csv",
        day(3),
        header,
        "2020-01-01,AA,1",
        "2020-01-02,AA,20",
        "2020-01-02,AA,30",
    )
    assert values(report("epidemic_revision_impact", landed_lines=lines)) == [
        ("AA", 2020, 1, 2, 1, 11, 31, None, None)
    ]


def test_series_audit_counts_each_data_quality_issue(report):
    actual = values(
        report(
            "epidemic_series_audit",
            epidemic_daily=[*SERIES, make_series_row("AA", "2020-02-04", cases=6)],
        )
    )
    assert actual == [("AA", 7, 1, date(27), date(34), 1, 3, 2, 2, 1)]


def test_null_state_is_unmatched_on_both_sides_of_fact_join(report):
    flights = [flight(1), flight(2), flight(3, dest_state_nm=None)]
    segments = [
        segment(),
        segment(dest_state_nm=None, passengers=7.0),
        segment(dest_state_nm="BRAVO", passengers=None),
    ]
    actual = values(report("fact_join_coverage", flights=flights, segments=segments))
    assert actual == [("C1", 2020, 3, 1, 1, 2, 2, 1, 50, 7)]


def test_null_description_makes_carrier_ambiguous(report):
    lookup_rows = [
        ("A", "One"),
        ("B", "Two"),
        ("B", "Two"),
        ("C", "Three"),
        ("C", None),
        ("d", "Four"),
    ]
    carriers = [{"code": code, "description": name} for code, name in lookup_rows]
    flights = [flight(1, op_unique_carrier=code) for code in "ABCD"]
    actual = values(
        report("carrier_lookup_audit", flights=flights, carriers=carriers),
        "code",
        "status",
    )
    assert dict(actual) == {
        "A": "ok",
        "B": "repeated",
        "C": "ambiguous",
        "D": "missing",
    }


def test_delay_reconciliation_classifies_matches_day_offsets_and_other_mismatches(
    report,
):
    overnight = {"crs_dep_time": 2350, "dep_time": 130}
    flights = [
        flight(1, dep_delay=5.0),
        flight(2, dep_delay=100.0, **overnight),
        flight(3, dep_delay=6.0),
        flight(4),
    ]
    actual = values(report("clock_delay_reconciliation", flights=flights))
    assert actual == [("C1", 2020, 3, "dep", 3, 1, 1, 1, -1330 / 3, 37)]


def test_most_common_state_name_breaks_ties_by_code_point(report):
    segments = [segment(origin_state_nm=name) for name in ("ALPHA", None, None)]
    actual = values(
        report("state_name_conflicts", flights=[flight(1)], segments=segments).where(
            "state_abr = 'AA'"
        )
    )
    expected = [
        (None, 0, 2, "ALPHA", True),
        ("ALPHA", 0, 1, "ALPHA", False),
        ("Alpha", 1, 0, "ALPHA", True),
    ]
    assert [row[1:] for row in actual] == expected


def test_validation_accepts_full_aircraft_and_counts_each_invalid_row_once(report):
    segments = [segment(passengers=100.0)] * 2 + [
        segment(passengers=101.0, mail=-1.0),
        segment(data_source="du"),
    ]
    segments += [
        segment(data_source=source, dest_state_abr=None) for source in ("DF", "IF")
    ]
    assert values(report("traffic_validation", segments=segments)) == [
        ("C1", 2020, 3, 6, 0, 1, 1, 1, 1, 3, 1)
    ]


WITHIN_STATE = {"dest_state_abr": "AA", "dest_state_nm": "Alpha"}


def test_state_map_counts_intrastate_travel_as_outbound_and_inbound(report):
    result_df = report(
        "state_month_map",
        flights=[
            flight(1, "2019-03-02"),
            flight(2, "2019-03-02", dep_time=925, **WITHIN_STATE),
        ],
        segments=[segment(2019), segment(2019, passengers=150.0, **WITHIN_STATE)],
        carriers=[{"code": "C1", "description": name} for name in ("One", "Uno")],
        origin_states=[
            {"origin_state": "AA", "latitude": latitude}
            for latitude in ("10.5", "9.5", "latitude")
        ],
    )
    expected = [("AA", 200, 150, 20, 9.5), ("BB", 0, 50, None, None)]
    assert (
        values(
            result_df,
            "state",
            "outbound_passengers",
            "inbound_passengers",
            "dep_delay",
            "latitude",
        )
        == expected
    )


def test_baseline_only_state_pair_counts_as_dropped(report):
    year_routes = [(2018, {}), (2019, {}), (2019, WITHIN_STATE), (2020, {})]
    result_df = report(
        "carrier_era_comparison",
        flights=[flight(1, f"{year}-03-02", **route) for year, route in year_routes],
        segments=[segment(year, **route) for year, route in year_routes],
        epidemic_daily=[make_series_row(state, "2020-03-01") for state in ("AA", "BB")],
    )
    assert values(result_df) == [("C1", 2, 1, 1, 0, 150, 50, 0, 0, 0.5, 0.5, 10, 10)]


def test_rolling_7_day_metrics_include_last_six_days_of_2019(report):
    flights = [flight(1, day(-7)), flight(2, day(-6), cancelled=1.0), flight(3, day(0))]
    series = [
        make_series_row("AA", day(n), new_cases=count)
        for n, count in ((-6, 10), (0, -2))
    ]
    result_df = report(
        "daily_flights_and_cases", flights=flights, epidemic_daily=series
    )
    rows = [
        row[1:]
        for row in values(
            result_df, "date", "scheduled_7d", "cancel_rate_7d", "new_cases_7d"
        )
    ]
    assert rows == [(2 / 7, 0.5, 4), *[(1 / 7, 0, -2)] * 6, *[(0, None, None)] * 724]


def test_cases_and_next_month_traffic_correlate_negatively_at_lag_one(report):
    cases = {1: 10, 2: 40, 3: 20}
    segments = [segment(2019, month, passengers=200.0) for month in (2, 3, 4)]
    segments += [
        segment(2020, month + 1, passengers=100.0 - count)
        for month, count in cases.items()
    ]
    series = [
        make_series_row("AA", f"2020-0{month}-01", new_cases=count)
        for month, count in cases.items()
    ]
    actual = values(
        report(
            "cases_traffic_lag_correlation", segments=segments, epidemic_daily=series
        )
    )
    assert [pair_count for _, _, pair_count, _ in actual] == [0, 0, 1, 2, 3, 2, 1]
    assert [correlation for *_, correlation in actual] == [
        *[None] * 4,
        pytest.approx(-1),
        None,
        None,
    ]


def test_milestone_month_is_excluded_from_before_and_after_windows(report):
    ratios = {"2021-04-30": 0.099, "2021-05-01": 0.1, "2021-05-02": 0.05}
    series = [
        make_series_row("AA", iso_date, vaccinations_completed_ratio=ratio)
        for iso_date, ratio in ratios.items()
    ]
    segments = [
        segment(2021, month, passengers=float(month)) for month in range(1, 10)
    ] + [segment(2019, 2)]
    actual = values(
        report(
            "vaccination_milestone_traffic", segments=segments, epidemic_daily=series
        )
    )
    assert actual == [("AA", 10, datetime.date(2021, 5, 1), 9, 21, 21 / 9, 0)]


def test_exposure_includes_only_other_states_with_known_case_density(report):
    densities = [
        ("AA", 1, 10.0),
        ("AA", 1, 30.0),
        ("AA", 2, 10.0),
        ("BB", 1, 99.0),
        ("CC", 1, 20.0),
    ]
    series = [
        make_series_row(state, f"2020-03-0{n}", case_density=density)
        for state, n, density in densities
    ]
    segments = [segment(origin_state_abr=state) for state in ("AA", "BB", "CC", "DD")]
    actual = values(
        report("imported_case_exposure", segments=segments, epidemic_daily=series)
    )
    assert actual == [("BB", 2020, 3, 150, 50, pytest.approx(0.02), "AA")]


def test_cargo_conversion_requires_seats_on_all_prior_year_flights(report):
    history = [
        (2019, "W", 100.0),
        (2019, "X", 100.0),
        (2019, "X", 0.0),
        (2018, "Y", 100.0),
    ]
    segments = [segment(year, dest=dest, seats=seats) for year, dest, seats in history]
    segments += [
        segment(dest=dest, seats=0.0, freight=10.0, mail=-5.0) for dest in "WXY"
    ] + [segment(mail=10.0)]
    assert values(report("cargo_shift", segments=segments).where("year = 2020")) == [
        ("C1", 2020, 1, 10, 30, 0.75, 1)
    ]


def test_cube_separates_null_carrier_from_total_and_counts_distinct_routes(report):
    segments = [
        segment(),
        segment(month=4),
        segment(unique_carrier=None, dest="CCX", seats=0.0),
    ]
    cube_df = report("traffic_cube", segments=segments).where("rolled_up IN (13, 15)")
    expected = [
        (13, None, 50, 1, None),
        (13, "C1", 100, 1, 0.5),
        (15, None, 150, 2, 0.5),
    ]
    assert (
        values(
            cube_df,
            "rolled_up",
            "unique_carrier",
            "passengers",
            "routes",
            "occupancy_ratio",
        )
        == expected
    )


def test_load_factors_are_weighted_by_rows_seats_and_miles(report):
    loads = [
        (10.0, 10.0, 100.0),
        (0.0, 30.0, 300.0),
        (10.0, 10.0, 0.0),
        (5.0, 0.0, 100.0),
    ]
    segments = [
        segment(passengers=passengers, seats=seats, distance=miles)
        for passengers, seats, miles in loads
    ]
    actual = values(report("load_factor_measures", segments=segments))
    assert actual == [("C1", 2020, 3, 3, 2 / 3, 0.4, 1000, 10_000, 0.1)]


def test_retains_rows_with_unknown_source_and_class(report):
    segments = [segment(**{"class": "F"}), segment(data_source="du", **{"class": "Z"})]
    classes = [{"code": "F", "description": "Timetabled"}]
    result_df = report(
        "traffic_by_source_and_class", segments=segments, service_classes=classes
    )
    expected = [(None, None, 1), ("Domestic US Carriers Only", "Timetabled", 1)]
    assert (
        values(result_df, "carrier_origin", "class_description", "segment_rows")
        == expected
    )


def test_groups_airports_by_city_name_and_state(report):
    origins = [
        ("AAX", "Rome, AA", "AA"),
        ("AAY", "Rome", "AA"),
        ("CCX", "Rome, CC, XU", "CC"),
    ]
    flights = [
        flight(1, origin=code, origin_city_name=city, origin_state_abr=state)
        for code, city, state in origins
    ]
    actual = values(
        report("city_pair_delays", flights=flights),
        "origin_city",
        "origin_state_abr",
        "airport_pairs",
    )
    assert actual == [("Rome", "AA", 2), ("Rome", "CC", 1)]


def test_delay_causes_count_only_positive_minutes(report):
    flights = [
        flight(1, weather_delay=30.0, nas_delay=0.0),
        flight(2, weather_delay=-5.0, carrier_delay=10.0),
    ]
    actual = {
        cause: metrics
        for _, _, _, cause, *metrics in values(
            report("delay_cause_shares", flights=flights)
        )
    }
    zero_delay_causes = dict.fromkeys(
        ["nas", "security", "late_aircraft"], [0, 0, 0, None]
    )
    assert actual == zero_delay_causes | {
        "carrier": [1, 10, 0.25, 10],
        "weather": [1, 30, 0.75, 30],
    }


def test_weeks_start_on_monday_and_compare_with_364_days_earlier(report):
    codes_by_date = {"2019-03-04": "A", "2020-03-01": "B", "2020-03-02": "b"}
    flights = [
        flight(1, iso_date, cancelled=1.0, cancellation_code=code)
        for iso_date, code in codes_by_date.items()
    ]
    result_df = report(
        "weekly_cancellations",
        flights=[*flights, flight(2, "2020-03-08", cancelled=None)],
    )
    assert values(
        result_df,
        "week_start",
        "by_weather",
        "by_unknown",
        "cancel_rate",
        "rate_year_before",
    )[1:] == [
        (datetime.date(2020, 2, 24), 1, 0, 1, None),
        (datetime.date(2020, 3, 2), 0, 1, 0.5, 1),
    ]


def test_delay_chain_ends_at_first_on_time_arrival(report):
    legs = [
        ("A", "B", 30, None),
        ("B", "C", 1, 20.0),
        ("C", "D", 0, 5.0),
        ("D", "E", 9, 7.0),
        ("X", "Y", 9, 7.0),
    ]
    flights = [
        make_flight_leg(
            n,
            origin,
            dest,
            400 + 120 * n,
            arrived_late=arr_delay,
            late_aircraft_delay=propagated_delay,
        )
        for n, (origin, dest, arr_delay, propagated_delay) in enumerate(legs)
    ]
    actual = values(
        report("delay_propagation_chains", flights=flights).drop("tail_num", "fl_date")
    )
    assert actual == [(0, "A", 30, 2, 25, "D")]


def test_annual_delay_quantiles_use_flights_not_monthly_quantiles(report):
    flights = [
        flight(n, "2020-03-02" if n < 9 else "2020-04-02", dep_time=900 + n)
        for n in range(11)
    ]
    actual = values(
        report("approx_delay_quantiles", flights=flights).drop("origin", "year")
    )
    assert actual == [(None, 11, 5, 9, 10), (3, 9, 4, 8, 8), (4, 2, 9, 10, 10)]


def test_reporting_lag_is_measured_from_month_end(report):
    segments = [
        segment(landed_at=parse_timestamp(ts))
        for ts in ("2020-03-31 23:59", "2020-04-01", "2020-05-01")
    ]
    assert values(
        report("reporting_lag", segments=segments), "source", "p50", "p100"
    ) == [("traffic", 1, 31)]


def test_departure_count_differences_do_not_cancel_out(report):
    flights = [flight(n, dest=dest) for n, dest in enumerate("XYZ")] + [
        flight(9, dest="X", op_carrier_fl_num=0)
    ]
    segments = [
        segment(dest=dest, departures_performed=count)
        for dest, count in zip("XYZW", (1.0, 2.0, 0.0, 5.0))
    ]
    actual = values(
        report("departure_count_reconciliation", flights=flights, segments=segments)
    )
    assert actual == [("C1", 2020, 3, 3, 1, 3, 3, 2)]


def test_flight_times_are_compared_per_route(report):
    air_times = [
        (2019, "X", 50.0),
        (2019, "Y", 200.0),
        (2020, "Y", 190.0),
        (2020, "new", 999.0),
    ]
    defaults = {"diverted": 0.0, "taxi_out": 10.0, "crs_elapsed_time": 220.0}
    flights = [
        flight(1, f"{year}-03-02", dest=dest, air_time=minutes, **defaults)
        for year, dest, minutes in air_times
    ]
    assert values(report("block_time_change", flights=flights)) == [
        ("C1", 2020, 3, 1, 0, 0, -10)
    ]
