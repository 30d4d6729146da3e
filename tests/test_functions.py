"""Edge case tests for column expressions. The malformed dates, numbers and CSV lines are synthetic."""

import csv
import io
import math
import random
from datetime import datetime

import pytest

from fadeaway.functions.csv_fields import parse_field, split_record, strip_line
from fadeaway.functions.dates import (
    id_type_digit,
    parse_event_time,
    period_from_label,
    year_prefix,
)
from fadeaway.functions.numeric import (
    count_at_most,
    recency_weight,
    stable_mean,
    stable_sum,
)
from fadeaway.functions.text import file_number, format_signed
from tests.comparing import collect_rows


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression over column ``x`` and maps each input to its result."""

    def evaluate(expression, inputs, data_type="string"):
        return dict(
            collect_rows(
                spark.createDataFrame([(x,) for x in inputs], f"x {data_type}").select(
                    "x", expression
                )
            )
        )

    return evaluate


def test_season_is_2000_plus_last_two_digits_of_label(apply):
    expected = {
        "2024-25": 2025,
        "1999-00": 2000,
        "1998-99": 2099,
        "07": 2007,
        "5": None,
        "24-+5": None,
        "": None,
    }
    assert apply(period_from_label("x"), expected) == expected


def test_game_type_pads_short_ids_without_truncating_long_ids(apply):
    expected = {
        "22400001": "2",
        "0042400001": "4",
        "10524000012": "5",
        "7": "0",
        "": "0",
    }
    assert apply(id_type_digit("x"), expected) == expected


def test_parse_event_time_accepts_only_supported_formats(apply):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid_dates = [
        "2023-02-29",
        "TBD",
        "2024-3-1",
        " 2024-03-01",
        "2024-03-01T10:00",
        "2024-03-01T10:00:60",
        None,
    ]
    expected |= dict.fromkeys(invalid_dates)
    assert apply(parse_event_time("x"), expected) == expected


def test_year_prefix(apply):
    expected = {
        "2014": 2014,
        "2014.0": 2014,
        "20145": 2014,
        "unknown": None,
        "201": None,
        "+201": None,
        None: None,
    }
    assert apply(year_prefix("x"), expected) == expected


def test_file_number_is_the_first_parenthesised_number(apply):
    expected = {
        "a (27).csv": 27,
        "a.csv": 0,
        "a (x) (03) (4).csv": 3,
        "a ( 5).csv": 0,
        f"({'9' * 30})": 2**63 - 1,
    }
    assert apply(file_number("x"), expected) == expected


def test_format_signed_matches_python_rounding(apply):
    numbers = [1.0, -0.35, 0.125, 0.375, 2.675, -0.001, 12345.678]
    expected = {number: f"{number:+.2f}" for number in numbers} | {
        -0.0: "+0.00",
        None: "DNQ",
    }
    assert apply(format_signed("x", "DNQ"), expected, "double") == expected


def test_strip_line_removes_only_one_leading_bom_and_one_trailing_carriage_return(
    apply,
):
    expected = {
        "\ufeffa,b\r": "a,b",
        "a\r\r": "a\r",
        "a\ufeff\rb": "a\ufeff\rb",
        "\ufeff\r": "",
    }
    assert apply(strip_line("x"), expected) == expected


def test_split_record_round_trips_python_csv_output(apply):
    rng, expected = random.Random(5), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    assert apply(split_record("x"), expected) == expected


def test_split_record_returns_null_for_invalid_quoting(apply):
    expected = dict.fromkeys(['"open', 'a"b', '"a"b', 'a, "b"', '"a""', 'a,"'])
    assert apply(split_record("x"), expected) == expected


def test_split_record_handles_very_long_records(apply):
    many_quotes = '"' + '""x' * 200_000 + '"'
    many_fields = '"a",' * 200_000
    fields_by_record = apply(split_record("x"), [many_quotes, many_fields])
    assert fields_by_record[many_quotes] == ['"x' * 200_000]
    assert len(fields_by_record[many_fields]) == 200_001


def test_double_parsing_accepts_only_finite_decimals(apply):
    expected = {" 1.5 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    expected |= dict.fromkeys(
        ["NA", "NaN", "--", "inf", "1e999", "1d", "0x1p3", "1,5", ".", "", None]
    )
    assert apply(parse_field("x", "double"), expected) == expected


def test_bigint_parsing_accepts_integral_decimals_without_precision_loss(apply):
    expected = {
        "7.0": 7,
        " -3 ": -3,
        "7e3": 7000,
        "0.70e1": 7,
        "1200e-2": 12,
        "0e-30": 0,
        f"{2**53 + 1}.0": 2**53 + 1,
    }
    expected |= dict.fromkeys(["1e-30", "7.0000000000000000001", "1201e-2"])
    expected |= dict.fromkeys(["7.5", "1e-999999999", str(2**63), "x", ""])
    assert apply(parse_field("x", "bigint"), expected) == expected


def test_recency_weight_halves_every_half_life(apply):
    expected = {2026: 1, 2023: 0.707107, 2020: 0.5, 2014: 0.25}
    assert apply(recency_weight("x", "2026", 6), expected, "int") == pytest.approx(
        expected, abs=1e-6
    )
    assert set(apply(recency_weight("x", "2026", None), expected, "int").values()) == {
        1
    }


def test_binary_search_counts_equal_elements(apply):
    expected = {0: 0, 1: 1, 3: 3, 4: 3, 9: 5, 10: 5}
    assert (
        apply(count_at_most("array(1, 3, 3, 5, 9)", "x", 8), expected, "int")
        == expected
    )


def test_stable_aggregates_are_accurate_and_order_independent(spark):
    rng = random.Random(1)
    values = [rng.uniform(-40, 40) for _ in range(5000)]
    results = set()
    for _ in range(3):
        rng.shuffle(values)
        df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
        results.add(tuple(df.select(stable_sum("x"), stable_mean("x")).first()))
    ((total, mean),) = results
    assert total == pytest.approx(math.fsum(values), abs=1e-11)
    assert mean == total / len(values)
