"""Tests for estimators and models: holdout accuracy, agreement with reference implementations, and data leakage."""

import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skymart import settings
from skymart.analytics import summaries
from skymart.definitions import with_dependencies
from skymart.models import (
    cancellation_risk,
    causal_effect,
    counterfactual,
    late_arrival,
    passenger_forecast,
)
from skymart.models.occupancy_regression import (
    REGRESSORS,
    occupancy_case_regression,
    occupancy_case_regression_query,
)
from skymart.models.recovery_clusters import (
    QUARTERS,
    cluster_airports,
    build_recovery_profiles,
)
from skymart.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows, get_query_plan, run_sql, values
from tests.made_up import flight, frame, segment, make_series_row, table


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    n_pos = labels.sum()
    return (probabilities.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_late_arrival_model_meets_auc_and_calibration_thresholds(
    spark, large_sample_dir, tmp_path
):
    scores, metrics = late_arrival.run_late_arrival_model(
        read_table(spark, large_sample_dir, "flights"), str(tmp_path)
    )
    labels_sql = """-- uses: clocked_flights
        SELECT record_id, arr_minutes >= 15 AS late FROM clocked_flights WHERE late NOTNULL AND year(fl_date) > 2020"""
    assert_same_rows(
        scores.drop("probability"),
        run_sql(with_dependencies(labels_sql), large_sample_dir),
    )
    scored = scores.toPandas()
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(scored.late, scored.probability), abs=1e-3
    )
    assert metrics["area_under_roc"] >= 0.58
    assert abs(scored.probability.mean() - scored.late.mean()) <= 0.03
    assert json.loads((tmp_path / "quality.json").read_text()) == metrics


def test_holdout_labels_do_not_leak_into_late_arrival_scores(
    spark, small_sample_dir, tmp_path
):
    has_valid_arrival = "arr_time % 100 < 60 AND arr_time BETWEEN 0 AND 2400"
    flights = read_table(spark, small_sample_dir, "flights").where(has_valid_arrival)
    on_time = flights.withColumn(
        "arr_time", F.expr("if(fl_date >= '2021-01-01', crs_arr_time, arr_time)")
    )
    original_scores, altered_scores = (
        late_arrival.run_late_arrival_model(df, str(tmp_path / name)).rows
        for name, df in (("real", flights), ("altered", on_time))
    )
    assert (
        original_scores.where("late").count()
        > altered_scores.where("late").count()
        == 0
    )
    assert_same_rows(altered_scores.drop("late"), original_scores.drop("late"))


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, large_sample_dir, tmp_path
):
    inputs = read_tables(spark, large_sample_dir, "flights", "epidemic_daily")
    scored = cancellation_risk.run_cancellation_risk_model(
        *inputs, str(tmp_path)
    ).rows.toPandas()
    assert area_under_roc(scored.was_cancelled, scored.probability) >= 0.58
    assert abs(scored.probability.mean() - scored.was_cancelled.mean()) <= 0.02
    assert (tmp_path / "model").is_dir()


def test_flights_with_null_and_unseen_values_are_scored(spark, awkward_dir, tmp_path):
    flights, epidemic = read_tables(spark, awkward_dir, "flights", "epidemic_daily")
    flights = flights.withColumn(
        "op_unique_carrier", F.concat("op_unique_carrier", "year")
    )
    scores = cancellation_risk.run_cancellation_risk_model(
        flights, epidemic, str(tmp_path)
    ).rows
    expected = flights.where("cancelled IN (0, 1) AND fl_date >= '2021-01-01'")
    assert values(scores.where("probability BETWEEN 0 AND 1"), "record_id") == values(
        expected, "record_id"
    )


def test_cancellation_features_use_only_prior_days(spark, awkward_dir):
    cutoff = "2020-03-08"

    def build_features(flights, epidemic):
        examples = cancellation_risk.build_cancellation_examples(flights, epidemic)
        return examples.where(F.col("fl_date") == cutoff).select(
            "record_id", *cancellation_risk.CLASSIFIER.numbers
        )

    flights, epidemic = read_tables(spark, awkward_dir, "flights", "epidemic_daily")
    flipped = flights.withColumn(
        "cancelled", F.expr(f"if(fl_date >= '{cutoff}', 1 - cancelled, cancelled)")
    )
    assert_same_rows(
        build_features(flipped, epidemic.where(F.col("date") < cutoff)),
        build_features(flights, epidemic),
    )


def test_only_airport_day_join_shuffles_flights(spark, sample_dir, configure):
    flights, epidemic = read_tables(spark, sample_dir, "flights", "epidemic_daily")
    flights = flights.withColumn(
        "op_unique_carrier", F.when(F.col("record_id") % 2 == 0, "C1").otherwise("C2")
    )
    epidemic = epidemic.where("date LIKE '2020-04-%'")
    broadcast_df = cancellation_risk.build_cancellation_examples(flights, epidemic)
    configure(settings.BROADCAST_BYTES, 500_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_df = cancellation_risk.build_cancellation_examples(flights, epidemic)
    plan = get_query_plan(shuffled_df)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#\d+, (\w+)", plan
    )
    assert shuffle_keys == [("origin", "fl_date", "_piece")] * 2
    assert plan.count("Exchange hashpartitioning") == 2
    features = ["record_id", *cancellation_risk.CLASSIFIER.numbers]
    assert_same_rows(shuffled_df.select(*features), broadcast_df.select(*features))


def test_forecast_outperforms_naive_baselines(spark, large_sample_dir, tmp_path):
    inputs = read_tables(spark, large_sample_dir, "segments", "epidemic_daily")
    forecasts, metrics = passenger_forecast.run_passenger_forecast(
        *inputs, str(tmp_path)
    )
    reference = run_sql(
        """WITH monthly AS (
               SELECT unique_carrier, origin_state_abr, (year - 2021) * 12 + month AS step, sum(passengers) AS flown
               FROM segments WHERE data_source IN ('DU', 'DF') AND unique_carrier || origin_state_abr NOTNULL
               GROUP BY ALL)
           SELECT unique_carrier, origin_state_abr, 2021 AS year, target::INT AS month,
                  sum(if(step = target, coalesce(flown, 0), 0)) AS actual,
                  sum(if(step = target - 1, coalesce(flown, 0), 0)) AS last_month,
                  sum(flown) FILTER (step < target) / 12 AS year_mean
           FROM monthly JOIN range(1, 13) AS months(target) ON step BETWEEN target - 12 AND target
           GROUP BY ALL HAVING max(flown) FILTER (step < target) > 0""",
        large_sample_dir,
    )
    assert_same_rows(
        forecasts.drop("forecast"), reference.drop_columns(["last_month", "year_mean"])
    )
    baselines = reference.to_pandas()
    for baseline in ("last_month", "year_mean"):
        assert metrics[f"{baseline}_error"] == pytest.approx(
            (baselines[baseline] - baselines.actual).abs().sum()
        )
    assert metrics["forecast_error"] <= min(
        0.95 * metrics["year_mean_error"], metrics["last_month_error"]
    )
    assert forecasts.where("forecast >= 0").count() == len(baselines)


def test_forecast_uses_only_prior_months(spark, awkward_dir):
    def forecast_march(segments, epidemic):
        return (
            passenger_forecast.forecast_passengers(segments, epidemic)
            .where("month = 3")
            .drop("actual")
        )

    segments, epidemic = read_tables(spark, awkward_dir, "segments", "epidemic_daily")
    prior_inputs = segments.where("year * 100 + month < 202103"), epidemic.where(
        "date < '2021-03'"
    )
    assert_same_rows(forecast_march(*prior_inputs), forecast_march(segments, epidemic))


def test_forecast_is_fitted_on_full_history(spark):
    def forecast_january(amplitude: int) -> float:
        """Forecast January for two carriers with constant total passengers; ``amplitude`` applies to 2015 only."""
        rows = [
            segment(
                year,
                month,
                unique_carrier=f"C{sign}",
                passengers=100.0 + sign * (year - 2010 + offset),
            )
            for year in range(2015, 2021)
            for month in range(1, 13)
            for offset in [amplitude * (-1) ** month if year == 2015 else month % 3]
            for sign in (-1, 1)
        ]
        inputs = table(spark, "segments", rows), table(spark, "epidemic_daily", [])
        return values(
            passenger_forecast.forecast_passengers(*inputs, decay=0.95).where(
                "month = 1"
            ),
            "forecast",
        )[0][0]

    assert abs(forecast_january(40) - forecast_january(0)) > 0.01


@pytest.mark.parametrize("growth", [1.3, 0.8])
def test_counterfactual_recovers_known_trend_and_seasonality(spark, growth):
    def ground_truth(year: int, month: int) -> float:
        return (1000 + 50 * month) * growth ** (year - 2015)

    history = [(year, month) for year in range(2015, 2020) for month in range(1, 13)]
    segments = table(
        spark,
        "segments",
        [segment(*period, passengers=ground_truth(*period)) for period in history],
    )
    estimates = values(
        counterfactual.estimate_expected_passengers(segments),
        "year",
        "month",
        "expected",
    )
    assert [value for *_, value in estimates] == pytest.approx(
        [ground_truth(*period) for *period, _ in estimates]
    )


def test_counterfactual_uses_history_from_seven_years_earlier(spark):
    def estimate_last_month(oldest_passengers: float) -> float:
        rows = [
            segment(year, month) for year in range(2013, 2020) for month in range(1, 13)
        ]
        segments = table(
            spark, "segments", [*rows, segment(2012, 12, passengers=oldest_passengers)]
        )
        return values(
            counterfactual.estimate_expected_passengers(segments),
            "year",
            "month",
            "expected",
        )[-1][-1]

    assert (
        estimate_last_month(50.0) == pytest.approx(50)
        and estimate_last_month(10.0) > 50.5
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_counterfactual_outperforms_prior_year_baseline_and_is_plausible(
    spark, request, tmp_path, tables
):
    segments = read_table(spark, request.getfixturevalue(tables), "segments")
    estimates, metrics = counterfactual.run_counterfactual(segments, str(tmp_path))
    assert metrics["expected_error"] < metrics["year_before_error"]
    last_year = segments.where(
        "data_source IN ('DU', 'DF') AND year * 100 + month BETWEEN 201809 AND 201908"
    )
    (baseline_total,) = (
        last_year.dropna(subset="origin_state_abr").agg(F.sum("passengers")).first()
    )
    (estimated_total,) = estimates.where("year = 2021").agg(F.sum("expected")).first()
    assert 0.8 <= estimated_total / baseline_total <= 1.5


def test_counterfactual_training_excludes_data_after_august_2019(spark, awkward_dir):
    segments = read_table(spark, awkward_dir, "segments")
    full, truncated = (
        counterfactual.estimate_expected_passengers(df)
        .select("origin_state_abr", "year", "month", "expected")
        .toArrow()
        for df in (segments, segments.where("year * 100 + month <= 201908"))
    )
    assert_same_rows(truncated, full)
    assert full.num_rows == 5 * 28
    assert min(full["expected"].to_pylist()) >= 0


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_occupancy_regression_matches_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = "-- uses: mart_affected_era\nSELECT DISTINCT * FROM mart_affected_era"
    mart = run_sql(with_dependencies(query), data_dir).to_pandas()
    expected = []
    for carrier, rows in [(None, mart), *mart.groupby("op_unique_carrier")]:
        if len(rows) >= 20:
            design = np.column_stack(
                [
                    np.ones(len(rows)),
                    np.log1p(rows[list(REGRESSORS.values())].fillna(0).clip(0)),
                ]
            )
            coefficients, residual, rank, _ = np.linalg.lstsq(
                design, rows.occupancy_ratio
            )
            fit = [
                *coefficients,
                *(1 - residual / len(rows) / rows.occupancy_ratio.var(ddof=0)),
            ]
            expected.append(
                pytest.approx(
                    (carrier, len(rows), *(fit if rank == 4 else [None] * 5)), abs=1e-8
                )
            )
    assert values(occupancy_case_regression_query(spark, data_dir)) == expected


def test_occupancy_regression_returns_null_for_degenerate_fits(spark):
    collinear_rows = [("same", 2020, n / 20, n, n, n % 3) for n in range(20)]
    constant_target_rows = [("flat", 2020, 0.5, n, n % 5, n % 3) for n in range(20)]
    small_sample_rows = [("few", 2021, n / 20, n, n % 5, n % 3) for n in range(19)]
    regressor_fields = ", ".join(
        f"{regressor} long" for regressor in REGRESSORS.values()
    )
    schema = f"op_unique_carrier string, year int, occupancy_ratio double, {regressor_fields}"
    mart = frame(
        spark, schema, collinear_rows + constant_target_rows + small_sample_rows
    )
    pooled, *carriers = values(occupancy_case_regression(mart))
    assert carriers == [("flat", 20, *[None] * 5), ("same", 20, *[None] * 5)]
    assert pooled[1] == 59 and None not in pooled[2:]


def test_airports_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    shares_sql = """-- uses: recovery_index
        SELECT name AS airport, year, (month + 2) // 3 AS quarter, least(sum(passengers) / sum(baseline), 2) AS share
        FROM recovery_index WHERE level = 'airport' GROUP BY ALL HAVING sum(baseline) > 0"""
    shares = run_sql(with_dependencies(shares_sql), sample_dir).to_pandas()
    profiles = shares.pivot_table("share", "airport", ["year", "quarter"]).dropna()
    path = tmp_path / "centres"
    assignments = cluster_airports(
        build_recovery_profiles(read_table(spark, sample_dir, "segments")), str(path)
    )
    assignments = assignments.toPandas().set_index("airport").sort_index()

    assert list(assignments.index) == list(profiles.index)
    centroids = profiles.groupby(assignments.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert (
        list(distances.argmin(axis=1)) == list(assignments.cluster)
        and len(centroids) == 4
    )
    assert list(assignments.distance) == pytest.approx(distances.min(axis=1))
    assert (assignments.distance**2).sum() <= 0.75 * len(profiles) * profiles.var(
        ddof=0
    ).sum()
    assert pd.read_parquet(path).sort_values("cluster")[
        list(QUARTERS)
    ].to_numpy() == pytest.approx(centroids)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    schema = ", ".join(
        ["airport string", *[f"{quarter} double" for quarter in QUARTERS]]
    )
    profiles = frame(
        spark, schema, [(f"A{n}", *[n % 2] * len(QUARTERS)) for n in range(6)]
    )
    assignments = cluster_airports(profiles, str(tmp_path / "centres"))
    assert values(assignments, "cluster", "distance") == [(0, 0)] * 3 + [(1, 0)] * 3


def test_two_way_fixed_effects_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(5)
    state, month = np.array(
        [(s, m) for s in range(21) for m in range(1, 13) if rng.random() < 0.9]
    ).T
    weight = rng.integers(1, 20, len(state))
    # State and month are confounders: they affect both treatments and also affect the outcome directly.
    treatments = rng.normal(size=(len(state), 2)) + (state / 10 + month / 4)[:, None]
    change = (
        treatments @ [-0.5, 0.2]
        + np.sin(state)
        + month
        + rng.normal(scale=0.1, size=len(state))
    )
    schema = "state int, month int, weight long, case_rate double, vaccination double, change double"
    panel = frame(spark, schema, list(zip(state, month, weight, *treatments.T, change)))
    panel = panel.withColumns(
        {"design": F.lit("planted"), "outcome": F.lit("made_up"), "year": F.lit(2020)}
    )
    actual = (
        causal_effect.estimate_two_way_effects(panel)
        .toPandas()
        .sort_values("treatment")
    )

    design = np.column_stack(
        [treatments, pd.get_dummies(state), pd.get_dummies(month, drop_first=True)]
    )
    projection = np.linalg.solve(design.T * weight @ design, design.T * weight)
    effects = projection @ change
    influence = (
        pd.DataFrame((projection[:2] * (change - design @ effects)).T)
        .groupby(state)
        .sum()
    )
    assert list(actual.effect) == pytest.approx(effects[:2], abs=1e-5)
    assert list(actual.std_error) == pytest.approx(
        np.sqrt((influence**2).sum() * 21 / 20).tolist(), rel=1e-3
    )
    # 2.086 is the 97.5th percentile of Student's t with 20 degrees of freedom.
    assert list(actual.ci_high - actual.effect) == pytest.approx(
        list(2.086 * actual.std_error), rel=1e-3
    )
    assert list(actual.effect) == pytest.approx([-0.5, 0.2], abs=0.03)


def fit_on_synthetic_data(spark, num_states: int, drift: float = 0.0) -> pd.DataFrame:
    """Estimate causal effects on synthetic data where a 10-point rise in case density reduces passengers by 5%
    and delays departures by 2 minutes, and vaccination has no effect. Includes per-state seasonality and monthly
    shocks. ``drift`` adds a pre-trend: if negative, 2019 passengers fall where 2021 case density is high.
    """
    rng = np.random.default_rng(7)
    flights = []
    segments = []
    series_rows = []
    cases = rng.uniform(0, 60, (num_states, 4, 12))
    shocks = rng.normal(size=(4, 12))
    seasonality = rng.normal(size=(num_states, 12))
    for state, year_idx, month_idx in np.ndindex(cases.shape):
        year = 2018 + year_idx
        month = month_idx + 1
        origin = {"origin_state_abr": f"S{state}"}
        exposure = cases[state, year_idx, month_idx] / 10 * (year >= 2020)
        baseline = seasonality[state, month_idx] + shocks[year_idx, month_idx]
        pre_trend = drift * cases[state, 3, month_idx] / 10 * (year == 2019)
        passengers = math.exp(
            8 + 0.2 * baseline - 0.05 * exposure + pre_trend + rng.normal(scale=0.02)
        )
        delay = round(20 + baseline + 2 * exposure + rng.normal())
        date = f"{year}-{month:02d}-15"
        segments.append(segment(year, month, passengers=passengers, **origin))
        flights.append(flight(len(flights), date, dep_time=900 + delay, **origin))
        if year >= 2020:
            metrics = {
                "case_density": 10 * exposure,
                "vaccinations_completed_ratio": rng.random(),
            }
            series_rows.append(make_series_row(f"S{state}", date, **metrics))
    tables = {"flights": flights, "segments": segments, "epidemic_daily": series_rows}
    effects = causal_effect.epidemic_causal_effect(
        *[table(spark, name, rows) for name, rows in tables.items()]
    )
    return effects.toPandas().set_index(["design", "outcome", "treatment"])


@pytest.mark.parametrize("states", [4, 30])
def test_confidence_intervals_contain_true_effects(spark, states):
    effects = fit_on_synthetic_data(spark, states)
    for outcome, true_effect in (("log_passengers", -0.05), ("dep_delay_minutes", 2)):
        cases, vaccination = (
            effects.loc["epidemic", outcome, treatment]
            for treatment in causal_effect.TREATMENTS
        )
        assert (
            cases.ci_low < true_effect < cases.ci_high
            and cases.ci_low * cases.ci_high > 0
        )
        assert vaccination.ci_low < 0 < vaccination.ci_high
        # A valid placebo's interval excludes 0 by chance 5% of the time, but its estimate is far from the true effect.
        placebo = effects.loc["placebo", outcome, "case_rate"]
        assert abs(placebo.effect) < 0.15 * abs(true_effect)
        assert cases.placebo_failed == (placebo.ci_low * placebo.ci_high > 0)


def test_placebo_check_flags_diverging_pre_trends(spark):
    flagged = fit_on_synthetic_data(spark, 30, drift=-0.03).placebo_failed["epidemic"]
    assert (
        flagged["log_passengers", "case_rate"]
        and not flagged["dep_delay_minutes", "case_rate"]
    )


def test_effects_are_null_with_insufficient_degrees_of_freedom(spark):
    assert fit_on_synthetic_data(spark, 2).effect.isna().all()


def test_every_outcome_has_confidence_interval_and_placebo(spark, sample_dir):
    effects = causal_effect.epidemic_causal_effect_query(spark, sample_dir).toPandas()
    assert (
        len(effects.groupby(["design", "outcome", "treatment"]))
        == len(effects)
        == 2 * 5 * 2
    )
    assert (
        (effects.ci_low < effects.effect) & (effects.effect < effects.ci_high)
    ).all()


@pytest.mark.parametrize("absurd", [1e18, 1.7e308])
def test_fit_terminates_with_extreme_case_density(spark, awkward_dir, absurd):
    flights, segments, epidemic = read_tables(
        spark, awkward_dir, "flights", "segments", "epidemic_daily"
    )
    density = F.when(
        F.expr("state = 'AA' AND date LIKE '2020-04-%'"), absurd
    ).otherwise(F.col("case_density"))
    assert causal_effect.epidemic_causal_effect(
        flights, segments, epidemic.withColumn("case_density", density)
    ).head()


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_fleet_estimates_match_exact_counts_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(
        """SELECT origin_state_abr, year, month, count(*), count(DISTINCT tail_num) FROM flights
           WHERE cancelled = 0 AND tail_num NOTNULL AND origin_state_abr NOTNULL
           GROUP BY year, CUBE (origin_state_abr, month) ORDER BY ALL NULLS FIRST""",
        data_dir,
    )
    rows = [row.values() for row in exact.to_pylist()]
    expected = [
        (*fields, pytest.approx(aircraft_count, rel=0.05, abs=2))
        for *fields, aircraft_count in rows
    ]
    assert values(summaries.approx_active_fleet_query(spark, data_dir)) == expected


def test_stratified_sample_is_representative(spark, large_sample_dir):
    sample = summaries.stratified_flight_sample_query(
        spark, large_sample_dir
    ).toPandas()
    flights = pd.read_parquet(
        f"{large_sample_dir}/flights.parquet", columns=list(sample.columns[:-1])
    )
    assert len(sample.merge(flights)) == sample.record_id.nunique() == len(sample)
    strata = ["op_unique_carrier", "year"]
    assert sample.groupby(strata).weight.sum().to_dict() == pytest.approx(
        flights.groupby(strata).size().to_dict()
    )
    for df in (sample, flights):
        df["month"] = pd.to_datetime(df.fl_date).dt.month
    for column in ("month", "origin", "cancelled"):
        error = sample.groupby(column).weight.sum().sub(
            flights.groupby(column).size(), fill_value=0
        ) / len(flights)
        assert error.abs().max() <= 3 / math.sqrt(len(sample))
