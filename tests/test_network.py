"""Tests for the graph algorithms against known results: long chains, dangling nodes and an exact PageRank solution."""

import datetime
import random

import numpy as np
import pytest

from skymart import settings
from skymart.network.components import carrier_network_components
from skymart.network.outbreak import outbreak_earliest_arrival
from skymart.network.rank import airport_rank
from skymart.network.reachability import airport_reachability
from skymart.sources.tables import read_table
from tests.comparison import values
from tests.made_up import flight, segment, make_series_row, table


def assert_ranks_match_pagerank(segments) -> None:
    legs = segments.where(
        "data_source IN ('DU', 'DF') AND passengers > 0 AND origin <> dest"
    ).toPandas()
    expected = []
    for year, year_legs in legs.groupby("year"):
        airports = sorted({*year_legs.origin, *year_legs.dest})
        weights = year_legs.pivot_table("passengers", "origin", "dest", "sum").reindex(
            index=airports, columns=airports
        )
        transitions = (
            weights.fillna(0)
            .div(weights.sum(axis=1), axis=0)
            .fillna(1 / len(airports))
            .to_numpy()
        )
        scores = np.linalg.solve(
            np.eye(len(airports)) - 0.85 * transitions.T,
            np.full(len(airports), 0.15 / len(airports)),
        )
        for airport, score, out_degree, in_degree in zip(
            airports, scores, weights.count(axis=1), weights.count()
        ):
            expected.append(
                (year, airport, pytest.approx(score, rel=1e-4), out_degree, in_degree)
            )
    assert values(airport_rank(segments)) == expected


def test_pagerank_on_realistic_networks(spark, sample_dir):
    assert_ranks_match_pagerank(read_table(spark, sample_dir, "segments"))


@pytest.mark.parametrize("limit", [10**9, -1])
def test_pagerank_handles_dangling_nodes_disconnected_components_and_empty_code(
    spark, configure, limit
):
    configure(settings.BROADCAST_BYTES, limit)
    configure(settings.GROUP_ROWS, limit)
    edges = [
        ("", "A", 5),
        ("A", "B", 1),
        ("A", "B", 2),
        ("A", "END", 9),
        ("B", "", 1),
        ("X", "Y", 1),
        ("Y", "X", 9000),
    ]
    edges += [("A", "A", 50), ("A", "IDLE", 0)]
    rows = [
        segment(origin=origin, dest=dest, passengers=passengers)
        for origin, dest, passengers in edges
    ]
    assert_ranks_match_pagerank(table(spark, "segments", [*rows, segment(2021)]))


def test_long_chain_forms_single_connected_component(spark):
    codes = [f"K{n:03d}" for n in range(200)]
    random.Random(4).shuffle(codes)
    edges = [
        segment(origin=origin, dest=dest)
        for origin, dest in [*zip(codes, codes[1:]), ("B", "A")]
    ]
    components = carrier_network_components(table(spark, "segments", edges))
    expected = [("A", 2, False)] * 2 + [("K000", 200, True)] * 200
    assert values(components, "component", "component_size", "is_main") == expected


def test_reachability_through_chain_and_high_degree_hub(spark):
    edges = [
        ("A", "B"),
        ("B", "C"),
        ("C", "HUB"),
        ("HUB", "C"),
        *[("HUB", f"S{n}") for n in range(150)],
    ]
    legs = [segment(origin=origin, dest=dest) for origin, dest in edges]
    reachability = airport_reachability(table(spark, "segments", legs))
    assert values(
        reachability,
        "airport",
        "reachable",
        "nonstop",
        "within_two",
        "mean_legs",
        "max_legs",
    ) == [
        ("A", 153, 1, 2, (1 + 2 + 3 + 4 * 150) / 153, 4),
        ("B", 152, 1, 2, (1 + 2 + 3 * 150) / 152, 3),
        ("C", 151, 1, 151, (1 + 2 * 150) / 151, 2),
        ("HUB", 151, 151, 151, 1, 1),
    ]


def test_graph_traversals_have_no_depth_limit(spark):
    legs = [{"origin": f"K{n}", "dest": f"K{n + 1}"} for n in range(30)]
    reachability = airport_reachability(
        table(spark, "segments", [segment(**leg) for leg in legs])
    )
    assert values(reachability.where("airport = 'K0'"), "reachable", "max_legs") == [
        (30, 30)
    ]
    flights = [
        flight(n, f"2020-03-{n + 2:02d}", origin_state_abr=leg["origin"], **leg)
        for n, leg in enumerate(legs)
    ]
    epidemic = table(
        spark, "epidemic_daily", [make_series_row("K0", "2020-03-01", cases=1)]
    )
    arrivals = outbreak_earliest_arrival(table(spark, "flights", flights), epidemic)
    assert values(arrivals, "days_after") == [(days,) for days in range(31)]


def test_outbreak_follows_earliest_arrival_path_with_one_leg_per_day(spark):
    def make_leg(origin: str, dest: str, day: int, **overrides) -> dict:
        return flight(
            day,
            f"2020-03-{day:02d}",
            origin=origin,
            dest=dest,
            origin_state_abr=origin * 2,
            **overrides,
        )

    fastest_path = [make_leg("A", "B", 2), make_leg("B", "C", 5), make_leg("C", "D", 6)]
    too_early = [make_leg("A", "B", 1), make_leg("B", "C", 2), make_leg("D", "F", 4)]
    flights = table(
        spark,
        "flights",
        [
            *fastest_path,
            *too_early,
            make_leg("A", "C", 20),
            make_leg("A", "E", 3, cancelled=1.0),
        ],
    )
    series_rows = [
        make_series_row("AA", "2020-02-01", cases=0),
        make_series_row("AA", "2020-03-01", cases=1),
    ]
    arrivals = outbreak_earliest_arrival(
        flights, table(spark, "epidemic_daily", series_rows)
    )
    expected = {"A": 1, "B": 2, "C": 5, "D": 6}
    assert values(arrivals) == [
        ("AA", code, datetime.date(2020, 3, day), day - 1)
        for code, day in expected.items()
    ]
