"""Estimate how local case rates and vaccination affected traffic and delays, net of seasonality and national trend.

Uses a difference-in-differences design on a state-month panel:

* Each outcome is measured as the change from the same state and calendar month in the baseline years, which
  removes state-specific seasonality.
* Month fixed effects absorb nationwide shocks, and state fixed effects absorb time-invariant state differences.
* The remaining variation compares states whose epidemic led the national trend with those where it lagged.

A causal interpretation assumes parallel trends and no reverse causality from a month's air traffic to that
month's cases. A placebo test checks the first assumption by regressing the change between the last two baseline
years on future treatments, which should show no effect. A significant placebo effect means that harder-hit states
were already diverging, and the estimate is flagged as ``placebo_failed``.
"""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.eras import ERAS
from skymart.functions.dates import month_index
from skymart.functions.measures import added, null_to_zero, safe_divide
from skymart.operators.epidemic import compute_monthly_means
from skymart.operators.flights import (
    arrival_delay,
    departure_delay,
    is_cancelled,
    is_operated,
)
from skymart.operators.traffic import is_domestic
from skymart.sources.tables import read_tables

# One unit is 10 additional daily cases per 100,000 people, or 10 percentage points of the population fully vaccinated.
TREATMENTS = ("case_rate", "vaccination")
CONFIDENCE = 0.95

_MODEL_KEY = ("design", "outcome")
_FIT_SCHEMA = (
    "design string, outcome string, treatment string, effect double, std_error double, mean_dose double, "
    "observed_change double, observations long, states long"
)
# After removing fixed effects, treatment variation below this fraction of the largest value is rounding noise.
_RANK_TOLERANCE = 1e-9


def aggregate_state_month_outcomes(
    flights: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the ``value`` and number of source ``records`` per origin ``state``, month and ``outcome``."""
    passengers = F.sum("passengers")
    has_load_data = F.when((F.col("seats") > 0) & F.isnotnull("passengers"), F.lit(1))
    traffic_metrics = {
        "log_passengers": F.when(passengers > 0, F.log(passengers)),
        "load_factor": safe_divide(
            F.sum(has_load_data * F.col("passengers")),
            F.sum(has_load_data * F.col("seats")),
        ),
    }
    flight_metrics = {
        "dep_delay_minutes": F.avg(F.when(is_operated(), departure_delay("nearest"))),
        "arr_delay_minutes": F.avg(F.when(is_operated(), arrival_delay("nearest"))),
        "cancelled_share": F.avg(is_cancelled().cast("int")),
    }
    return _aggregate_outcomes(
        segments.where(is_domestic()), traffic_metrics
    ).unionByName(_aggregate_outcomes(flights, flight_metrics))


def aggregate_state_month_treatments(epidemic: DataFrame) -> DataFrame:
    """Compute both treatments for each state and month with a case density. Vaccination is 0 until first reported."""
    ratio_col = "vaccinations_completed_ratio"
    latest_ratio = F.last(ratio_col, ignorenulls=True).over(
        Window.partitionBy("state").orderBy("year", "month")
    )
    return (
        compute_monthly_means(epidemic, ["case_density", ratio_col])
        .withColumns(
            {
                "case_rate": F.col("case_density") / 10,
                "vaccination": null_to_zero(latest_ratio) * 10,
            }
        )
        .dropna(subset="case_rate")
        .select("state", "year", "month", *TREATMENTS)
    )


def build_change_panel(outcomes: DataFrame, treatments: DataFrame) -> DataFrame:
    """Build a panel of ``change``, ``weight`` and treatments per design, outcome, state and month.

    The weight is the record count in the baseline years, so it is unaffected by the epidemic.
    """
    year, value = F.col("year"), F.col("value")
    season_window = Window.partitionBy("outcome", "state", "month")

    def build_design(
        name: str,
        post_years: tuple[int, ...],
        pre_years: tuple[int, ...],
        treatment_year: Column,
    ) -> Column:
        is_pre_period = year.isin(*pre_years)
        return F.struct(
            F.lit(name).alias("design"),
            treatment_year.alias("year"),
            F.when(
                year.isin(*post_years),
                value - F.avg(F.when(is_pre_period, value)).over(season_window),
            ).alias("change"),
            F.sum(F.when(is_pre_period, F.col("records")))
            .over(season_window)
            .alias("weight"),
        )

    designs = F.array(
        build_design("epidemic", ERAS.affected, ERAS.baseline, year),
        build_design(
            "placebo", ERAS.baseline[-1:], ERAS.baseline[:-1], F.lit(ERAS.affected[-1])
        ),
    )
    return (
        outcomes.withColumn("designs", designs)
        .select("outcome", "state", "month", F.inline("designs"))
        .dropna(subset="change")
        .join(treatments, ["state", "year", "month"])
    )


def estimate_two_way_effects(panel: DataFrame) -> DataFrame:
    """Estimate the per-unit ``effect`` and its confidence interval for each design, outcome and treatment.

    ``panel`` is the output of `build_change_panel`. Standard errors are clustered by state, because observations
    within a state are not independent. ``attributed_change`` is the effect times the mean treatment, for comparison
    with the mean ``observed_change``. Estimates are null only when the treatments are not identifiable or there are
    too few degrees of freedom to estimate a standard error. ``placebo_failed`` indicates whether the placebo
    interval for the same outcome and treatment excludes 0.
    """
    effect, dose = F.col("effect"), F.col("mean_dose")
    margin = _t_critical_value(F.col("states") - 1) * F.col("std_error")
    placebo_fails = F.when(F.col("design") == "placebo", F.abs(effect) > margin)
    return _fit_models(panel).select(
        *_MODEL_KEY,
        "treatment",
        effect,
        "std_error",
        (effect - margin).alias("ci_low"),
        (effect + margin).alias("ci_high"),
        "observed_change",
        (effect * dose).alias("attributed_change"),
        (effect * dose - margin * F.abs(dose)).alias("attributed_low"),
        (effect * dose + margin * F.abs(dose)).alias("attributed_high"),
        "observations",
        "states",
        F.bool_or(placebo_fails)
        .over(Window.partitionBy("outcome", "treatment"))
        .alias("placebo_failed"),
    )


def epidemic_causal_effect(
    flights: DataFrame, segments: DataFrame, epidemic: DataFrame
) -> DataFrame:
    """Estimate case rate and vaccination effects on state-level passengers, load factors, delays and cancellations.

    See `estimate_two_way_effects` for the output columns.
    """
    return estimate_two_way_effects(
        build_change_panel(
            aggregate_state_month_outcomes(flights, segments),
            aggregate_state_month_treatments(epidemic),
        )
    )


def epidemic_causal_effect_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in traffic and delays caused by local case rates and vaccination, with confidence intervals."""
    return epidemic_causal_effect(
        *read_tables(spark, data_dir, "flights", "segments", "epidemic_daily")
    )


def _aggregate_outcomes(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    return (
        df.where(F.col("year").isin(*ERAS.years) & F.isnotnull("origin_state_abr"))
        .groupBy(F.col("origin_state_abr").alias("state"), "year", "month")
        .agg(
            F.count("*").alias("records"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .unpivot(
            ["state", "year", "month", "records"], list(aggregates), "outcome", "value"
        )
        .dropna(subset="value")
    )


def _fit_models(panel: DataFrame) -> DataFrame:
    """Fit weighted least squares with state and month fixed effects, using an exact solver.

    Each model has one row per state and month regardless of input size, so it always fits in a single task.
    The functions are nested so that they are serialized by value and executors don't need to import this package.
    """

    def estimate_effects(
        pdf: pd.DataFrame, num_states: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        sqrt_weights = np.sqrt(pdf[["weight"]].to_numpy(float))
        variables = pdf[[*TREATMENTS, "change"]].to_numpy() * sqrt_weights
        if not np.isfinite(variables**2).all():
            return None
        dummies = (
            np.hstack(
                [pd.get_dummies(pdf["state"]), pd.get_dummies(pdf["month_index"])]
            )
            * sqrt_weights
        )
        fixed_effects, _, dummies_rank, _ = np.linalg.lstsq(dummies, variables)
        # Month fixed effects make one state's residuals depend on the others', and estimating the variance
        # requires at least two independent clusters.
        if len(pdf) <= dummies_rank + len(TREATMENTS) or num_states - 1 < 2:
            return None
        demeaned = variables - dummies @ fixed_effects
        treatments = demeaned[:, :-1]
        change = demeaned[:, -1]
        if np.linalg.matrix_rank(
            treatments, tol=_RANK_TOLERANCE * np.abs(variables).max()
        ) < len(TREATMENTS):
            return None
        pseudoinverse = np.linalg.pinv(treatments)
        effects = pseudoinverse @ change
        influence = (
            pd.DataFrame((pseudoinverse * (change - treatments @ effects)).T)
            .groupby(pdf["state"])
            .sum()
        )
        return effects, np.linalg.norm(influence, axis=0) * np.sqrt(
            num_states / (num_states - 1)
        )

    def fit(model_key: tuple[str, str], pdf: pd.DataFrame) -> pd.DataFrame:
        num_states = pdf["state"].nunique()
        effects, std_errors = estimate_effects(pdf, num_states) or (np.nan, np.nan)
        *mean_doses, mean_change = np.average(
            pdf[[*TREATMENTS, "change"]], axis=0, weights=pdf["weight"]
        )
        treatment_fields = {
            "treatment": TREATMENTS,
            "effect": effects,
            "std_error": std_errors,
            "mean_dose": mean_doses,
        }
        model_fields = {
            **dict(zip(_MODEL_KEY, model_key)),
            "observed_change": mean_change,
            "observations": len(pdf),
            "states": num_states,
        }
        return pd.DataFrame(treatment_fields | model_fields)

    return (
        panel.withColumn("month_index", month_index())
        .groupBy(*_MODEL_KEY)
        .applyInPandas(fit, _FIT_SCHEMA)
    )


def _t_critical_value(dof: Column) -> Column:
    """Return the two-sided critical value of Student's t.

    Exact for two degrees of freedom, and a Cornish-Fisher expansion around the normal quantile otherwise.
    """
    z = NormalDist().inv_cdf((1 + CONFIDENCE) / 2)
    terms = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    approximation = added(term * F.pow(dof, -power) for power, term in enumerate(terms))
    return F.when(
        dof == 2, CONFIDENCE * math.sqrt(2 / (1 - CONFIDENCE**2))
    ).otherwise(approximation)
