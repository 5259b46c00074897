"""Tests for column expressions against hand-computed values. The malformed input strings are synthetic."""

import csv
import math
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_dataframe
from vialflow.functions import coordinates, stages, text
from vialflow.functions.csv_text import split_fields, unescape
from vialflow.functions.features import supply_features
from vialflow.functions.months import last_complete_month, shift_month
from vialflow.functions.parsing import parse_date, parse_number
from vialflow.functions.spike_rule import mean_and_stddev, moment_terms


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "644.0": 644,
        " 70 ": 70,
        "-1.2E+3": -1200,
        "+.5": 0.5,
        "5.": 5,
        "1e-999": 0,
    }
    invalid = [
        "12,500",
        "9d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "5\n",
        "\t5",
        "٣",
        "1 2",
        ".",
        "",
        None,
    ]
    assert apply(spark, parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "2024-02",
        "2024-02-09T",
        "2024-02-09\n",
        "0",
        "",
        None,
    ]
    assert apply(spark, parse_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_csv_parsing_matches_standard_library(spark):
    valid = [
        "a,b",
        ",",
        '"a,b","",c',
        '"say ""hi""", x ,',
        '""""',
        '"' + 'x""' * 50_000 + '",' + "y," * 50_000,
    ]
    invalid = ['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"""']
    fields = apply(
        spark,
        lambda line: F.transform(split_fields(line), unescape),
        ["", *valid, *invalid],
    )
    assert fields == [[""], *csv.reader(valid), *[None] * len(invalid)]


def test_supply_features_match_known_values(spark):
    columns = "order_date sale_date days_to_expiry order_qty distributor_stock sales_qty days_in_stage".split()
    orders = [
        (date(2024, 1, 10), date(2024, 1, 25), 100, 40000, 15000, None, 5),
        (date(2024, 3, 1), date(2024, 2, 20), 0, 20000, 30, 5000, 30),
        (date(2024, 5, 1), None, -20, 10, None, 0, None),
        (None, None, 5, 0, 0, 7, 1),
    ]
    df = make_dataframe(
        spark, "drug_orders", [dict(zip(columns, order)) for order in orders]
    )
    assert df.select(*supply_features().values()).collect() == [
        (25000, 150, 0, 15, 5, 5000, 0, 25000, 15),
        (19970, 30, 0.25, -10, 30, 0, 0, 19970, 0),
        (10, 0, 0, 0, 0, 0, -200, 0, 0),
        (0, 0, 7, 0, 1, 0, 0, 0, 0),
    ]


def test_optimal_stock_bounds_are_inclusive(spark):
    cases = [
        ("Dis", 99_998),
        ("Dis", 99_999),
        ("Dis", 299_999),
        ("Dis", 300_000),
        ("Dis", 2**63 - 1),
    ]
    cases += [("Dis", None), ("dis", 5)]
    rows = [
        {"stage": stage, "distributor_stock": stock, "order_qty": 1}
        for stage, stock in cases
    ]
    status_df = make_dataframe(spark, "drug_orders", rows).select(
        stages.stock_status("distributor_stock", "order_qty")
    )
    expected = [
        "Understock",
        "Optimal",
        "Optimal",
        "Overstock",
        "Overstock",
        None,
        None,
    ]
    assert [row[0] for row in status_df.collect()] == expected


def test_display_text_formatting(spark):
    assert apply(spark, text.safe_name, ["Abc 0.5%", "Érk ½\U0001f48a"]) == [
        "Abc_0_5_",
        "Érk_½_",
    ]
    assert apply(spark, text.title_label, ["historical_demand"]) == [
        "Historical Demand"
    ]
    formatted = apply(
        spark,
        text.whole_number_text,
        [1234568.4, 2.5, 3.5, -0.5, -1234.5, None],
        "double",
    )
    assert formatted == ["1,234,568", "2", "4", "0", "-1,234", None]


def test_great_circle_distances(spark):
    def distance_from_origin(longitude):
        return coordinates.great_circle_km(
            F.lit(0.0), F.lit(0.0), F.lit(0.0), longitude
        )

    distances = apply(
        spark,
        distance_from_origin,
        [0.0, 90.0, 180.0, math.inf, math.nan, None],
        "double",
    )
    assert distances == [
        0,
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
        None,
        None,
        None,
    ]


def test_tile_coordinates_are_clamped_to_map_bounds(spark):
    degrees = [-math.inf, -180.0, -0.1, 0.0, 180.0]
    assert apply(
        spark, lambda value: coordinates.tile_x(value, F.lit(3)), degrees, "double"
    ) == [0, 0, 3, 4, 7]
    assert apply(
        spark, lambda value: coordinates.tile_y(value, F.lit(3)), degrees, "double"
    ) == [7, 7, 4, 4, 0]


@pytest.mark.parametrize(
    "values", [[-(10**17) + offset for offset in (1, 2, 4)], [9 * 10**18, 0, 0, 5]]
)
def test_mean_and_stddev_are_numerically_stable_for_large_values(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    moments_df = df.agg(
        *(F.sum(term).alias(name) for name, term in moment_terms("value").items())
    )
    expected = statistics.mean(values), statistics.stdev(values)
    assert tuple(moments_df.select(mean_and_stddev()).first()[0]) == pytest.approx(
        expected
    )


def test_month_arithmetic():
    assert shift_month(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert last_complete_month(date(2024, 2, 28)) == date(2024, 1, 1)
    assert last_complete_month(date(2024, 2, 29)) == date(2024, 2, 1)
