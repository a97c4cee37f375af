from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallywing.functions import casts, dates, text
from tallywing.functions.csv_types import infer_type_mask, narrowest_type, cast_or_null
from tests import plain_csv
from tests.helpers import assert_rows, create_df


def evaluate(spark, dtype, values, expression):
    df = create_df(spark, f"value {dtype}", [(value,) for value in values])
    return [
        row[0]
        for row in df.select(
            F.expr(expression) if isinstance(expression, str) else expression
        ).collect()
    ]


def check(spark, dtype, expected, expression):
    assert dict(zip(expected, evaluate(spark, dtype, expected, expression))) == expected


def test_as_integer_rounds_strings_half_away_from_zero(spark):
    valid = {
        "7": 7,
        " 4\t": 4,
        "+2": 2,
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999": 2,
        "1e2": 100,
        "5.": 5,
    }
    extremes = {
        "2147483647.4": 2147483647,
        "-2147483648": -2147483648,
        "1e-999999999": 0,
        "0e99": 0,
        "0" * 50 + "1": 1,
    }
    invalid = [
        "NA",
        "",
        ".",
        "1e",
        "12+",
        "1,200",
        "1_000",
        "0x10",
        "١٢",
        "2d",
        "inf",
        "2147483647.5",
        "1e999999",
        None,
    ]
    check(
        spark,
        "string",
        valid | extremes | dict.fromkeys(invalid),
        casts.as_integer("value"),
    )


def test_as_integer_casts_numeric_types(spark):
    check(
        spark,
        "double",
        {2.5: 2, 3.5: 4, -0.4: 0, 3e9: None, float("inf"): None, None: None},
        casts.as_integer("value"),
    )
    check(
        spark,
        "bigint",
        {5: 5, -(2**31): -(2**31), 2**31: None, 2**63 - 1: None},
        casts.as_integer("value"),
    )
    check(spark, "decimal(5, 1)", {Decimal("2.5"): 3}, casts.as_integer("value"))
    assert evaluate(spark, "double", [float("nan")], casts.as_integer("value")) == [
        None
    ]


def test_as_decimal_rounds_to_three_places(spark):
    expected = {
        "1.0004": Decimal(1),
        "0.9995": Decimal(1),
        "1.4": Decimal("1.4"),
        "NA": None,
        "1e30": None,
    }
    check(spark, "string", expected, casts.as_decimal("value"))
    check(
        spark,
        "double",
        {1.0004: Decimal(1), 1e-5: Decimal(0)},
        casts.as_decimal("value"),
    )


def test_as_code_preserves_strings_and_normalizes_numbers(spark):
    check(spark, "string", {"1.010": "1.010"}, casts.as_code("value"))
    check(spark, "double", {1.010: "1.01", 0.01: "0.01"}, casts.as_code("value"))
    check(
        spark, "decimal(6, 3)", {Decimal("375.010"): "375.01"}, casts.as_code("value")
    )
    check(
        spark,
        "bigint",
        {375: None},
        casts.decoded(casts.as_code("value"), {"375.01": "large"}),
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("bigint", {1: True, 2: True, -1: True, 0: False, None: None}),
        ("double", {1.0: True, 0.5: True, 0.0: False}),
        ("boolean", {True: True, False: False}),
        (
            "string",
            {
                "1": True,
                "TRUE": True,
                "y": True,
                "No": False,
                "2": None,
                "1.0": None,
                " yes": None,
                "1\n": None,
            },
        ),
    ],
)
def test_as_boolean_casts_flags(spark, kind, expected):
    check(spark, kind, expected, casts.as_boolean("value"))


def test_invalid_dates_are_null(spark):
    valid = [(2020, 2, 29), (2000, 2, 29), (1, 1, 1), (9999, 12, 31), (1582, 10, 10)]
    invalid = [
        (1900, 2, 29),
        (2021, 4, 31),
        (0, 1, 1),
        (10000, 1, 1),
        (2020, 13, 1),
        (2020, 1, 2**40),
        (None, 1, 1),
    ]
    dates_df = create_df(
        spark, "year bigint, month bigint, day bigint", valid + invalid
    ).select(dates.try_make_date())
    assert [row[0] for row in dates_df.collect()] == [
        date(*parts) for parts in valid
    ] + [None] * len(invalid)


def test_winter_season_and_week_start_boundaries(spark):
    check(
        spark,
        "date",
        {date(2020, 6, 30): 2020, date(2020, 7, 1): 2021},
        dates.winter_season("value"),
    )
    week_starts = {
        datetime(2023, 1, 1, 23, 59): date(2022, 12, 26),
        datetime(2023, 1, 2): date(2023, 1, 2),
    }
    check(spark, "timestamp_ntz", week_starts, dates.week_start("value"))


def test_extracts_hashtags(spark):
    expected = {
        "#a#b ##c (#d_1)": ["a", "c", "d_1"],
        "x#a /#a &#39; # 𝒜#a": [],
        "😀#птаха\n#鳥": ["птаха", "鳥"],
        None: None,
    }
    check(spark, "string", expected, text.extract_hashtags(F.col("value")))


def test_lower_case_follows_unicode(spark):
    check(
        spark,
        "string",
        {"ÉTÉ I": "été i", "İ": "i̇", "ΟΔΟΣ": "οδος"},
        text.lower_case(F.col("value")),
    )


def test_csv_type_inference_and_casts_match_reference(spark):
    values = [
        *(
            "0",
            "-0",
            "007",
            "+1",
            " 1",
            "1\n",
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808",
        ),
        *(
            "1.0",
            "1.",
            ".5",
            "00.5",
            "1e5",
            "1E-5",
            "1e",
            "NaN",
            "NA",
            "١",
            "-",
            "/",
            "T",
            "yEs",
            "y",
            "no ",
        ),
        *(
            "2020-02-29",
            "2021-02-29",
            "0000-01-01",
            "2020-1-1",
            "2020-01-01 23:59:59",
            "2020-01-01 24:00:00",
        ),
        *(
            "2020-01-01T00:00:00",
            "2020-01-01 00:00:60",
            "2023-03-12 02:30:00",
            "2020-01-01 00:00:00.5",
        ),
    ]
    masks_df = create_df(spark, "value string", zip([*values, None])).select(
        "value", infer_type_mask("value").alias("mask")
    )
    expected = [(value, plain_csv.infer_type([value])) for value in values] + [
        (None, "string")
    ]
    assert_rows(masks_df.select("value", narrowest_type("mask")), expected)
    for dtype in ("boolean", "bigint", "double", "date", "timestamp"):
        check(
            spark,
            "string",
            {value: plain_csv.convert(value, dtype) for value in values},
            cast_or_null("value", dtype),
        )
