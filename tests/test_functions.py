"""Table-driven tests for column functions. The malformed JSON and CSV inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.csvtext import csv_fields
from tallyflow.functions.jsontext import parse_object
from tallyflow.functions.labels import clean_label
from tallyflow.functions.money import cents, ratio, total, total_or_null
from tallyflow.functions.utc import TimeRange, parse_iso_time, period_start, to_datetime
from tests.builders import make_df, utc
from tests.comparison import rows_of


def evaluate_column_function(
    spark, function, inputs, data_type: str = "string"
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    result_df = make_df(spark, enumerate(inputs), f"n int, x {data_type}").select(
        "n", function(F.col("x"))
    )
    return dict(zip(inputs, [row[1] for row in rows_of(result_df)], strict=True))


def test_clean_label_maps_placeholders_to_unknown_and_preserves_near_matches(spark):
    placeholders = [None, "", "  ", " N/A ", "na", "NAV", "Non affecter", "NON AFFECTÉ"]
    labels = [
        "  Bob ",
        "unknown",
        "\t",
        "\N{NO-BREAK SPACE}NA",
        "non affecte\N{COMBINING ACUTE ACCENT}",
        "navy",
    ]
    cases = dict.fromkeys(placeholders, "UNKNOWN") | {label: label for label in labels}
    assert evaluate_column_function(spark, clean_label, cases) == cases


def test_cents_rounds_half_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.125: 0.13,
        0.0049: 0.0,
        1e8 + 0.005: 1e8 + 0.01,
        None: None,
    }
    cases |= {1e10 + 0.125: 1e10 + 0.13, -1e12 - 0.625: -1e12 - 0.63}
    assert evaluate_column_function(spark, cents, cases, "double") == cases
    assert (
        str(evaluate_column_function(spark, cents, [-0.001], "double")[-0.001]) == "0.0"
    )


def test_ratio_is_null_when_denominator_amounts_cancel_out(spark):
    amounts_df = make_df(
        spark,
        [("noise", 0.1), ("noise", 0.2), ("noise", -0.3), ("none", None)],
        "k string, x double",
    )
    totals_df = amounts_df.groupBy("k").agg(
        total("x"), total_or_null("x"), ratio(F.lit(1.0), F.sum("x"))
    )
    assert rows_of(totals_df) == [("noise", 0.0, 0.0, None), ("none", 0.0, None, None)]


def test_parses_iso_timestamps(spark):
    valid = {
        "2024-02-29": "2024-02-29",
        "2024-03-01T10:00:00": "2024-03-01T10:00",
        "2024-03-01T10:00:00.123Z": "2024-03-01T10:00:00.123",
        "2024-03-01T10:00:00.9999": "2024-03-01T10:00:00.999",
        "2024-03-01T00:30:00+01:00": "2024-02-29T23:30",
        "2024-03-01T00:00:00.5-23:59": "2024-03-01T23:59:00.5",
        "1753-01-01T00:00:00.0019Z": "1753-01-01T00:00:00.001",
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "2023-02-29T00:00:00.000Z",
        "2024/03/01",
        "2024-3-1",
        "2024-03-01T10:00",
    ]
    invalid += [
        "2024-03-01Z",
        "2024-03-01\n",
        " 2024-03-01",
        "2024-03-01T23:59:60Z",
        "2024-03-01T00:00:00+0100",
    ]
    cases = {text: utc(timestamp) for text, timestamp in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate_column_function(spark, parse_iso_time, cases) == cases


def test_period_start_uses_utc_and_handles_weeks_spanning_years(spark):
    expected_starts = {
        "minute": utc("2023-01-01T00:30"),
        "hour": utc("2023-01-01T00:00"),
        "day": date(2023, 1, 1),
        "week": date(2022, 12, 26),
        "quarter": date(2023, 1, 1),
    }
    df = make_df(spark, [(to_datetime("2023-01-01T00:30:59"),)], "__time timestamp")
    assert rows_of(df.select(*map(period_start, expected_starts))) == [
        tuple(expected_starts.values())
    ]
    with pytest.raises(ValueError, match="unknown grain"):
        period_start("fortnight")


def test_time_range_includes_start_and_excludes_end(spark):
    times = [
        "2024-03-31T23:59:59.999",
        "2024-04-01",
        "2024-04-30T23:59:59.999",
        "2024-05-01",
    ]
    april = TimeRange(1711929600, "2024-05-01T02:00+02:00")
    in_range = evaluate_column_function(
        spark,
        lambda _: april.holds("x"),
        [to_datetime(time) for time in times],
        "timestamp",
    )
    assert list(in_range.values()) == [False, True, True, False]


def test_parse_object_requires_single_complete_json_object(spark):
    cases = {
        ' {"n": 1, "s": "a", "more": [{}]} ': {"n": 1, "s": "a"},
        '{"n": "1", "s": true}': {"n": None, "s": "true"},
        '{"n": {"s": "inner"}, "s": 12}': {"n": None, "s": "12"},
        '{"n": 1.5, "s": "kept"}': {"n": None, "s": "kept"},
        "{}": {"n": None, "s": None},
        '{"s": "1.5", "more": "\\"s\\": 1"}': {"n": None, "s": "1.5"},
    }
    numbers = ["1.50", "1e3", "12345678.90", "-0", "1e999"]
    cases |= {
        f'{{"s" : {number}, "n": 2}}': {"n": 2, "s": number} for number in numbers
    }
    malformed = [
        None,
        "",
        "null",
        "5",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": 1}x',
        "{}{}",
        "{},{}",
        "{'n': 1}",
        '{"n": NaN}',
    ]
    malformed += [
        '{"n": 1}],"x":[1',
        '{"n": "1"}],"x":[1',
        '{"n": 1}]}',
        '{"n": 1},{}]}',
        '{"s": 1.5.0}',
    ]
    cases |= dict.fromkeys(malformed)
    assert (
        evaluate_column_function(
            spark, lambda text: parse_object(text, "struct<n: int, s: string>"), cases
        )
        == cases
    )


def test_csv_fields(spark):
    cases = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,""b""","",5" nail': ['a,"b"', "", '5" nail'],
        '"\U0001f527",': ["\U0001f527", ""],
        '"' + 'x""' * 30_000 + '"': ['x"' * 30_000],
        '"a"' + "," * 30_000: ["a"] + [""] * 30_000,
        'a,"open': None,
        '"a"b,c': None,
    }
    assert evaluate_column_function(spark, csv_fields, cases) == cases
