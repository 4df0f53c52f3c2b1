import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from millrace.functions.energy import (
    energy_per_ton,
    get_pulp_consistency,
    compute_unit_power,
)
from millrace.functions.numbers import (
    floor_div,
    repair_decimal_point,
    parse_number,
    truncate_to_long,
)
from millrace.functions.statistics import correlation_p_value
from millrace.functions.times import (
    MINUTE,
    Period,
    bucket_start,
    month_start,
    parse_minute,
    parse_serial_day,
    parse_time,
)
from tests.support import at, make_df


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return (
            make_df(spark, schema, rows).select(column).toArrow().column(0).to_pylist()
        )

    return evaluate_column


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid_cases = {
        "1": 1.0,
        " -4.5 ": -4.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1.25E2": 125.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "12d",
        "0x1F",
        "1e999",
        "4,2",
        "1\n",
        "\t1",
        "４２",
        "9" * 50_000 + "x",
    ]
    assert evaluate(parse_number("x"), "x string", valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate(parse_number("x"), "x string", invalid_inputs)) == {None}


def test_repair_decimal_point_collapses_double_dots_in_one_pass(evaluate):
    assert evaluate(
        repair_decimal_point("x"), "x string", ["4..2", "4...2", "4.2"]
    ) == ["4.2", "4..2", "4.2"]


def test_truncate_to_long_rounds_toward_zero_and_returns_null_on_overflow(evaluate):
    cases = {2.9: 2, -2.9: -2, -(2.0**63): -(2**63), 2.0**63: None, 1e30: None}
    assert evaluate(truncate_to_long("x"), "x double", cases) == list(cases.values())


def test_floor_division_is_exact(evaluate):
    values = [-7, -1, 0, 7, 2**62 + 1]
    assert evaluate(floor_div("x", 3), "x bigint", values) == [
        value // 3 for value in values
    ]


def test_parse_time_requires_exact_format_and_valid_datetime(evaluate):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-03-12 24:00:00",
        "2024-03-12 00:00:60",
        "2024-3-12 00:00:00",
        "2024-03-12",
        "",
    ]
    assert set(evaluate(parse_time("x"), "x string", invalid_inputs)) == {None}
    # This time falls in a DST gap in the session time zone.
    assert evaluate(parse_time("x"), "x string", ["2024-03-10 02:30:00"]) == [
        utc(2024, 3, 10, 2, 30)
    ]


@pytest.mark.parametrize(
    "zone, hour", [("+09:00", 3), ("Europe/Helsinki", 9), ("UTC", 12)]
)
def test_parse_minute_converts_local_time_to_utc(evaluate, zone, hour):
    assert evaluate(parse_minute("x", zone), "x string", ["2024-07-01 12:05"]) == [
        utc(2024, 7, 1, hour, 5)
    ]


def test_parse_serial_day_rounds_half_up_to_nearest_second(evaluate):
    cases = {
        "25569": utc(1970, 1, 1),
        "45363.00015625": at(14),
        "45363.00015624": at(13),
        "61": utc(1900, 3, 1),
    }
    assert evaluate(parse_serial_day("x"), "x string", cases) == list(cases.values())
    assert set(
        evaluate(parse_serial_day("x"), "x string", ["60.9", "2958465.1", "1e300", "x"])
    ) == {None}


def test_bucket_start_aligns_to_epoch_or_custom_origin(evaluate):
    timestamps = [at(59.999999), at(60), utc(1969, 12, 31, 23, 59, 59)]
    assert evaluate(bucket_start("x", MINUTE), "x timestamp", timestamps) == [
        at(0),
        at(60),
        utc(1969, 12, 31, 23, 59),
    ]
    assert evaluate(
        bucket_start("x", MINUTE, origin=at(4)), "x timestamp", [at(3), at(64)]
    ) == [at(-56), at(64)]


def test_two_month_buckets_start_in_odd_months(evaluate):
    timestamps = [utc(2024, 2, 29, 23, 59), utc(2024, 3, 1), utc(1969, 12, 31, 1)]
    assert evaluate(month_start("x", 2), "x timestamp", timestamps) == [
        utc(2024, 1, 1),
        utc(2024, 3, 1),
        utc(1969, 11, 1),
    ]


@pytest.mark.parametrize(
    "closed, inside",
    [("both", [True, True]), ("start", [True, False]), ("end", [False, True])],
)
def test_period_includes_only_closed_bounds(evaluate, closed, inside):
    period = Period("2024-03-12", "2024-03-12T09:00:01+09:00", closed)
    timestamps = [at(-1e-6), at(0), at(1), at(1 + 1e-6)]
    assert evaluate(period.holds("x"), "x timestamp", timestamps) == [
        False,
        *inside,
        False,
    ]


def test_unit_power_is_zero_when_above_200_or_undefined(evaluate):
    cases = {
        (600.0, 50.0): 200.0,
        (600.1, 50.0): 0.0,
        (-3.0, 50.0): -1.0,
        (-3.0, 0.0): 0.0,
        (None, 1.0): 0.0,
    }
    assert evaluate(
        compute_unit_power("kw", "prod"), "kw double, prod double", cases
    ) == list(cases.values())


def test_energy_per_ton_has_no_cap(evaluate):
    cases = {(3e6, 50.0): 1e6, (1.0, 0.0): None, (1e300, 1e-300): None}
    assert evaluate(
        energy_per_ton("kw", "prod"), "kw double, prod double", cases
    ) == list(cases.values())


def test_pulp_consistency_is_derived_from_refiner_name(evaluate):
    assert evaluate(
        get_pulp_consistency("x"), "x string", ["LB_A", "xNB", "NB LB", "lb_a"]
    ) == [4.0, 4.3, 4.0, None]


def test_p_values_match_closed_forms(evaluate):
    large_n = 10**12
    cases = {
        (0.9, 2): 1.0,
        (-1.0, 3): 0.0,
        (0.0, 50): 1.0,
        (0.5, 3): 2 / 3,
        (-0.3, 4): 0.7,
        (0.6, 6): 1 - 0.6 * (1 + 0.64 / 2),
        (2 / math.sqrt(large_n), large_n): math.erfc(math.sqrt(2)),
    }
    result = evaluate(
        F.round(correlation_p_value("r", "n"), 12), "r double, n bigint", cases
    )
    assert result == pytest.approx(list(cases.values()), abs=1e-9)
