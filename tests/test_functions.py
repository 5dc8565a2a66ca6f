"""Tests for column expressions against hand-computed results. All names and malformed lines are synthetic."""

import csv
import datetime
import io
import random

import pytest
from pyspark.sql import functions as F

from skymart.functions.cells import parse_cell, split_fields
from skymart.functions.clocks import clock_delay, local_time
from skymart.functions.dates import parse_day, week_start
from skymart.functions.measures import leader, mean_of_ratios, true_condition_names
from skymart.functions.names import (
    DATA_SOURCE_LABELS,
    city_of,
    lookup_label,
    trade_name,
)
from skymart.sources.schemas import DOUBLE, INT, LONG, TEXT
from tests.made_up import frame, parse_timestamp


def evaluate_on_texts(spark, column_fn, texts) -> dict:
    """Return a dict mapping each input string to the result of ``column_fn``."""
    df = frame(spark, "text string", [[text] for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def delays(spark, time_pairs, **options) -> dict:
    df = frame(spark, "actual int, scheduled int", list(time_pairs))
    delay = clock_delay(F.col("actual"), F.col("scheduled"), **options)
    return {
        (actual, scheduled): minutes
        for actual, scheduled, minutes in df.select("*", delay).collect()
    }


def test_delay_wraps_only_between_late_evening_and_hour_after_midnight(spark):
    expected = {
        (905, 900): 5,
        (855, 900): -5,
        (5, 5): 0,
        (2355, 5): -10,
        (10, 2350): 20,
        (2400, 2350): 10,
        (2350, 2400): -10,
        (2400, 2400): 0,
        (59, 2000): 299,
        (2000, 59): -299,
        (130, 2350): -1340,
        (100, 2000): -1140,
        (2300, 100): 1320,
        (1950, 10): 1180,
    }
    assert delays(spark, expected) == expected


def test_nearest_wrap_stays_within_12_hours(spark):
    expected = {
        (130, 2350): 100,
        (2300, 100): -120,
        (1159, 0): 719,
        (1200, 0): -720,
        (0, 1200): -720,
    }
    assert delays(spark, expected, wrap="nearest") == expected


def test_invalid_time_returns_null_or_raises_when_configured(spark):
    invalid = [
        (1260, 900),
        (900, 2515),
        (-1, 900),
        (2401, 900),
        (2**31 - 1, -(2**31)),
        (None, 900),
    ]
    assert delays(spark, invalid) == dict.fromkeys(invalid)
    assert delays(spark, [(None, 900)], invalid="error") == {(None, 900): None}
    with pytest.raises(Exception, match="Invalid HHMM clock: 1260"):
        delays(spark, [(1260, 900)], invalid="error")
    with pytest.raises(ValueError, match="wrap"):
        delays(spark, invalid, wrap="never")


def test_local_time_ignores_daylight_saving(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    df = frame(
        spark,
        "day date, clock int",
        [(datetime.date(2020, 3, 8), hhmm) for hhmm in (230, 2400)],
    )
    times = [
        time
        for (time,) in df.select(local_time(F.col("day"), F.col("clock"))).collect()
    ]
    assert times == [
        parse_timestamp("2020-03-08 02:30"),
        parse_timestamp("2020-03-08 00:00"),
    ]


def test_trade_name(spark):
    expected = {
        "New Air fka Old Air": "New Air",
        "New f/k/a Old": "New",
        "Legal Co d/b/a Brand": "Brand",
        "Legal dba B1 dba B2": "B2",
        "A fka B dba C": "A",
        "C dba D fka E": "C dba D",
        "A (fka B) dba C": "A (fka B) dba C",
        "A dba dba B": "dba B",
        "Xfkay": "Xfkay",
        "A DBA B": "A DBA B",
        "A dba ": "",
        " Plain Inc. ": " Plain Inc. ",
        "x dba " * 20_000 + "Long": "Long",
        None: None,
    }
    assert evaluate_on_texts(spark, trade_name, expected) == expected


def test_city_and_source_label(spark):
    cities = {
        "Town, AA": "Town",
        " Town, Old, AA": " Town",
        "Town": "Town",
        ", AA": "",
        None: None,
    }
    assert evaluate_on_texts(spark, city_of, cities) == cities
    labels = {
        "DF": "Domestic Foreign Carriers",
        "IU": "International US Carriers Only",
        "du": None,
        None: None,
    }
    assert (
        evaluate_on_texts(
            spark, lambda code: lookup_label(code, DATA_SOURCE_LABELS), labels
        )
        == labels
    )


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "2020-3-1",
        "07/14/2020",
        " 2020-03-01",
        "2020-03-01\n",
        "2020-03-01T00:00",
        "n/a",
        "",
        None,
    ]
    expected = {"2020-02-29": datetime.date(2020, 2, 29), **dict.fromkeys(invalid)}
    assert evaluate_on_texts(spark, parse_day, expected) == expected


def test_weeks_start_on_monday(spark):
    expected = {
        "2021-01-03": datetime.date(2020, 12, 28),
        "2021-01-04": datetime.date(2021, 1, 4),
    }
    assert (
        evaluate_on_texts(spark, lambda text: week_start(parse_day(text)), expected)
        == expected
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(1), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a,"é \\', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    assert evaluate_on_texts(spark, split_fields, expected) == expected


def test_split_fields_handles_malformed_lines(spark):
    expected = {
        "": [""],
        "a,b,": ["a", "b", ""],
        'a,"cut, off': ["a", "cut, off"],
        'a,"': ["a", ""],
        'in"si,de"x,b': ['in"si,de"x', "b"],
        '"' + '"",' * 50_000: ['",' * 50_000],
    }
    assert evaluate_on_texts(spark, split_fields, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            INT,
            {"0005": 5, "-2147483648": -(2**31)},
            ["2147483648", "12.5", "1,204", " 7", "+7", "N/A", "-", ""],
        ),
        (LONG, {"2147483648": 2**31}, ["9" * 20, "1e3"]),
        (
            DOUBLE,
            {"-3.00": -3.0, "4": 4.0},
            ["7.", ".5", "1e3", "NaN", "1d", "9" * 400],
        ),
        (TEXT, {" a ": " a "}, [""]),
    ],
)
def test_parse_cell_enforces_strict_formats(spark, data_type, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert (
        evaluate_on_texts(spark, lambda cell: parse_cell(cell, data_type), expected)
        == expected
    )


def test_mean_of_ratios_excludes_zero_denominators(spark):
    df = frame(
        spark, "passengers double, seats double", [(5, 0), (4, 2), (1, 4), (None, 4)]
    )
    assert df.agg(mean_of_ratios("passengers", "seats")).first()[0] == 1.125
    assert (
        df.where("seats = 0").agg(mean_of_ratios("passengers", "seats")).first()[0]
        is None
    )


def test_leader_breaks_ties_by_name(spark):
    df = frame(
        spark,
        "name string, amount int",
        [("b", 2), ("a", 2), ("0", 1), (None, 9), ("", None)],
    )
    assert df.agg(leader(F.col("name"), F.col("amount"))).first()[0] == "a"


def test_null_condition_is_treated_as_false(spark):
    conditions = {
        "yes": F.lit(True),
        "no": F.lit(False),
        "unknown": F.lit(None).cast("boolean"),
    }
    assert spark.range(1).select(true_condition_names(conditions)).first()[0] == ["yes"]
