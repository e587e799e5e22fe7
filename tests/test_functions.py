"""Tests for rounding, strict parsing, timezone-naive timestamps and array kernels."""

import math
import statistics
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapehouse.functions import kernels
from tapehouse.functions.money import fits_price, percent_change, to_price
from tapehouse.functions.parsing import parse_text
from tapehouse.functions.times import micros_between, time_literal
from tapehouse.sources.schemas import ARCHIVED_BARS, RAW_DAILY_PRICES
from tests.builders import make_dataframe

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def exact_percent_change(old: Decimal, new: Decimal) -> Decimal:
    scaled_change = Fraction(new - old) / Fraction(old) * 100 * 10_000
    magnitude = math.floor(abs(scaled_change) + Fraction(1, 2))
    return Decimal(magnitude if scaled_change > 0 else -magnitude).scaleb(-4)


def test_percent_change_rounds_once_half_away_from_zero(spark):
    pairs = [
        ("32.00", "32.01"),
        ("32.00", "31.99"),
        ("-32.00", "-31.99"),
        ("0.01", "99999999.99"),
        ("-99999999.99", "99999999.99"),
        # Just below a rounding tie; rounding the quotient to 13 places first would make it a tie.
        ("99980000.01", "99980050.00"),
    ]
    bars_df = make_dataframe(
        spark, RAW_DAILY_PRICES, [{"open_price": a, "close_price": b} for a, b in pairs]
    )
    result_df = bars_df.select(
        "open_price", "close_price", percent_change("open_price", "close_price")
    )
    for old, new, percent in result_df.collect():
        assert percent == exact_percent_change(old, new)


def test_fits_price_iff_double_rounds_to_valid_price(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-2.675": Decimal("-2.68"),
        "99999999.99499999": Decimal("99999999.99"),
        "99999999.995": None,
        "-99999999.995": None,
        "nan": None,
        "inf": None,
        None: None,
    }
    bars_df = make_dataframe(
        spark,
        ARCHIVED_BARS,
        [{"symbol": text, "open_price": text} for text in expected],
    )
    result_df = bars_df.select(
        "symbol", to_price("open_price"), fits_price(F.col("open_price"))
    )
    for text, price, fits in result_df.collect():
        assert (price, fits) == (expected[text], expected[text] is not None)


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "", "5\n", "٣"],
        ),
        (
            "decimal(10,2)",
            {"1.005": Decimal("1.01"), "5.": 5},
            [".5", "1e2", "1,5", "9" * 50],
        ),
        ("double", {"7.1050": 7.105}, ["NaN", "Infinity", "1d", " 1"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-1", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000)},
            ["2024-03-10", "2024-03-10 24:00:00", "2024-03-10 10:00:00Z"],
        ),
    ],
)
def test_parse_text_enforces_strict_format_per_type(
    spark, data_type, readable, unreadable
):
    parsed_cols = [
        parse_text(F.lit(text), data_type) for text in (*readable, *unreadable)
    ]
    values = spark.range(1).select(F.array(*parsed_cols)).first()[0]
    assert values == [*readable.values(), *[None] * len(unreadable)]


def test_time_differences_ignore_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1, 59)
    end = datetime(2024, 3, 10, 2, 30, 0, 1)
    elapsed_micros = micros_between(time_literal(start), time_literal(end))
    assert spark.range(1).select(elapsed_micros).first()[0] == 31 * 60 * 10**6 + 1


@deterministic_settings
@given(st.lists(st.lists(st.floats(0.01, 1e4), min_size=1, max_size=9), max_size=5))
def test_exponential_moving_average_resets_for_each_series(series_list):
    expected = []
    for series in series_list:
        ema = series[0]
        for value in series:
            ema += (value - ema) * 2 / 13
            expected.append(ema)
    values = np.array([value for series in series_list for value in series])
    lengths = np.array([len(series) for series in series_list], dtype=int)
    assert list(
        kernels.exponential_moving_average(values, lengths, 12)
    ) == pytest.approx(expected)


@deterministic_settings
@given(
    st.lists(st.tuples(*[st.none() | st.integers(-3, 3)] * 2), min_size=1, max_size=12)
)
def test_correlation_uses_pairwise_complete_observations(observations):
    left, right = np.array(observations, dtype=float).T[:, None, :]
    overlap, correlation = kernels.pairwise_correlations(left, right)
    complete_pairs = [pair for pair in observations if None not in pair]
    xs = [x for x, _ in complete_pairs]
    ys = [y for _, y in complete_pairs]
    assert overlap.item() == len(complete_pairs)
    if len(set(xs)) > 1 and len(set(ys)) > 1:
        assert correlation.item() == pytest.approx(
            statistics.correlation(xs, ys), abs=1e-12
        )
    else:
        assert math.isnan(correlation.item())


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_connected_components_are_labelled_by_min_node_id(edges):
    components = [{node} for node in range(20)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    left, right = np.array(edges, dtype=int).reshape(-1, 2).T
    assert list(kernels.label_connected_components(20, left, right)) == [
        min(component) for component in components
    ]
