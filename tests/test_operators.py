"""Test operators against brute-force results and check their query plans."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from skymart import settings
from skymart.ingest.lines import extract_headers, read_records
from skymart.operators.calendar import fill_gaps
from skymart.operators.flights import current_flights
from skymart.operators.joins import (
    skew_aware_join,
    lookup_join,
    null_as_zero_join,
    upsert,
)
from skymart.operators.least_squares import LeastSquares
from skymart.operators.ordered import OrderedGroups
from skymart.operators.partitioning import has_skewed_key, ensure_parallelism
from skymart.operators.rows import fingerprint
from skymart.operators.sampling import stratified_sample
from skymart.sources.schemas import ONTIME_REPORT
from skymart.sources.tables import read_table
from skymart.workspace import new_temp_path
from tests.comparison import get_query_plan, values
from tests.made_up import frame

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_groups_match_brute_force(spark, configure, sliced):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 9 + ["a", "z"]), n, n if rng.random() < 0.02 else None)
        for n in range(300)
    ]
    ordered_groups = (
        OrderedGroups.of(
            frame(spark, "key string, n int, mark int", rows), ["key"], ["n"], sliced
        )
        .with_previous("before", ["n"])
        .with_next("after", ["n"])
        .with_latest("latest", F.col("mark"))
        .with_position("place")
    )
    expected = []
    for key, group in groupby(sorted(rows), key=lambda row: row[0]):
        _, numbers, marks = zip(*group)
        padded = [None, *numbers, None]
        for position, number in enumerate(numbers, start=1):
            latest = max(
                (mark for mark in marks[:position] if mark is not None), default=None
            )
            expected.append(
                (
                    key,
                    number,
                    padded[position - 1],
                    padded[position + 1],
                    latest,
                    position,
                )
            )
    assert (
        values(
            ordered_groups.rows(), "key", "n", "before.n", "after.n", "latest", "place"
        )
        == expected
    )


def test_detects_skewed_key_by_share_or_row_count(spark, configure):
    df = spark.range(60_000).withColumns(
        {"even": F.col("id") % 100, "heavy": F.greatest("id", F.lit(40_000))}
    )
    assert has_skewed_key(df, ["heavy"]) == (spark.sparkContext.defaultParallelism > 1)
    assert not has_skewed_key(df, ["even"])
    configure(settings.GROUP_ROWS, 599)
    assert has_skewed_key(df, ["even"])


def test_ensure_parallelism_repartitions_only_scans_with_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" in get_query_plan(
        ensure_parallelism(spark.range(0, 100, 1, 1), ["id"])
    )
    assert "Exchange" not in get_query_plan(
        ensure_parallelism(spark.range(0, 1000, 1, cores + 1), ["id"])
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, configure, broadcast_bytes, join
):
    configure(settings.BROADCAST_BYTES, broadcast_bytes)
    df = frame(
        spark,
        "key string, n int",
        [("hot", 0), ("hot", 1), ("hot", 2), ("lost", 3), (None, 4)],
    )
    lookup_df = frame(
        spark,
        "key string, label string",
        [("hot", "found"), ("unused", "spare"), (None, "never")],
    )
    joined_df = lookup_join(df, lookup_df, ["key"], piece=F.col("n") % 2, how="left")
    assert set(re.findall(r"\w+Join", get_query_plan(joined_df))) == {join}
    assert values(joined_df, "n", "label") == [
        (0, "found"),
        (1, "found"),
        (2, "found"),
        (3, None),
        (4, None),
    ]


def test_skew_aware_join_salts_only_skewed_keys(spark, configure):
    configure(settings.BROADCAST_BYTES, 40)
    configure(settings.GROUP_ROWS, 50)
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id < 900 THEN 'heavy' WHEN id < 950 THEN 'light' END AS key"
    )
    joined_df = skew_aware_join(
        df, df.groupBy("key").count(), ["key"], "count", F.xxhash64("id"), "left"
    )
    partition_sizes = Counter(
        values(joined_df.withColumn("task", F.spark_partition_id()), "count", "task")
    )
    assert sum(partition_sizes.values()) == 1000 and max(partition_sizes.values()) < 400
    assert [size for (count, _), size in partition_sizes.items() if count == 50] == [50]


def test_null_as_zero_join_applies_only_to_specified_keys(spark):
    left_df = frame(
        spark, "key string, cause double", [("a", None), ("b", 1), (None, 0)]
    )
    right_df = frame(
        spark,
        "key string, cause double, extra int",
        [("a", 0, 7), ("b", None, 8), (None, 0, 9)],
    )
    assert values(null_as_zero_join(left_df, right_df, ["key"], ["cause"])) == [
        ("a", None, 7)
    ]


def test_upsert_matches_null_keys(spark):
    target_df = frame(
        spark, "key string, n int", [("kept", 1), ("changed", 1), (None, 1)]
    )
    updates_df = frame(
        spark, "key string, n int", [("added", 2), ("changed", 2), (None, 2)]
    )
    assert values(upsert(target_df, updates_df, ["key"])) == [
        (None, 2),
        ("added", 2),
        ("changed", 2),
        ("kept", 1),
    ]


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    distinct_rows = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = frame(spark, "x string, y string", distinct_rows * 2)
    assert df.select(*fingerprint(["x", "y"]).values()).distinct().count() == len(
        distinct_rows
    )


def test_current_flights_partially_deduplicates_before_shuffle(spark, sample_dir):
    plan = get_query_plan(current_flights(read_table(spark, sample_dir, "flights")))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_wide_record_parsing_stays_below_jit_method_size_limit(
    spark, configure, sample_dir
):
    configure("spark.sql.adaptive.enabled", False)
    lines_df = read_table(spark, sample_dir, "landed_lines")
    code = get_query_plan(
        read_records(lines_df, extract_headers(lines_df), ONTIME_REPORT), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_fill_gaps_uses_per_key_range_or_explicit_span(spark):
    series_df = frame(
        spark,
        "key string, step int, n int",
        [("a", 1, 10), ("a", 3, 30), ("outside", 9, 90)],
    )
    expected_per_key = [
        ("a", 1, True, 10),
        ("a", 2, False, None),
        ("a", 3, True, 30),
        ("outside", 9, True, 90),
    ]
    assert values(fill_gaps(series_df, ["key"], "step")) == expected_per_key
    span_rows = values(
        fill_gaps(series_df, ["key"], "step", span=(3, 4)), "key", "step", "n"
    )
    assert span_rows == [
        ("a", 3, 30),
        ("a", 4, None),
        ("outside", 3, None),
        ("outside", 4, None),
    ]


def test_least_squares_matches_numpy_and_detects_collinearity(spark):
    points = np.random.default_rng(3).normal(size=(40, 3))
    df = frame(spark, "a double, b double, y double", points.tolist()).withColumn(
        "c", F.col("a") - 2 * F.col("b")
    )

    def fit_model(model: LeastSquares):
        products_df = df.agg(
            *model.cross_products(lambda left, right: F.sum(left * right))
        )
        result_cols = (
            model.is_unique(),
            model.residual_product(),
            *map(model.coefficient, model.regressors),
        )
        return model.solve(products_df).select(*result_cols).first()

    coefficients, residual, *_ = np.linalg.lstsq(points[:, :2], points[:, 2])
    assert fit_model(LeastSquares("ab", "y")) == pytest.approx(
        [True, *residual, *coefficients]
    )
    assert fit_model(LeastSquares("abc", "y")) == pytest.approx(
        [False, *residual, *coefficients, 0]
    )


def test_stratified_sample_has_exact_quotas_regardless_of_row_order(spark):
    stratum_sizes = {"one": 1, "full": 100, "over": 101, "hot": 5050}
    rows = [(stratum, n) for n, stratum in enumerate(Counter(stratum_sizes).elements())]
    samples = [
        values(
            stratified_sample(
                frame(spark, "stratum string, n long", ordered_rows),
                ["stratum"],
                "n",
                one_in=100,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert samples[0] == samples[1]
    sample_counts = Counter((stratum, weight) for stratum, _, weight in samples[0])
    assert sample_counts == {
        ("one", 1): 1,
        ("full", 100): 1,
        ("over", 50.5): 2,
        ("hot", 5050 / 51): 51,
    }


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    temp_path = new_temp_path(spark, "job")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert temp_path.rpartition("/")[0] in checkpoint_dir
    assert temp_path != new_temp_path(spark, "job")
