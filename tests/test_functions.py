from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import RULES, create_df
from tillflow.functions.classes import clv_segment, is_high_value, price_tier
from tillflow.functions.money import rounded_ratio
from tillflow.functions.parsing import parse_date, parse_int, parse_money
from tillflow.functions.text import normalise_code, normalise_phone, words
from tillflow.functions.times import epoch_micros, to_utc_ntz


def assert_column_results(spark, function, expected):
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_money_accepts_only_plain_numbers(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    accepted = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +12  ": "12",
        "1.25E3": "1250",
        ".5": "0.5",
        "5.": "5",
    }
    accepted |= {
        "9999999999999999.99": "9999999999999999.99",
        "1e-999999999": "0",
        "0e50": "0",
        "5e-3": "0.01",
    }
    rejected = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e16",
        "1e999999999",
        "1,5",
        "₹5",
        "\t5",
        "5\n",
        "5d",
        "५",
        ".",
        None,
    ]
    expected = {
        text: Decimal(value) for text, value in accepted.items()
    } | dict.fromkeys(rejected)
    assert_column_results(spark, parse_money, expected)


def test_parse_date_rejects_invalid_and_malformed_dates(spark):
    rejected = [
        "2023-02-29",
        "2024-1-05",
        "2024-01-05 00:00:00",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        None,
    ]
    accepted = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    assert_column_results(spark, parse_date, accepted | dict.fromkeys(rejected))


def test_parse_int_accepts_only_32_bit_integers(spark):
    accepted = {"-2147483648": -(2**31), "+7": 7, "007": 7}
    assert_column_results(
        spark,
        parse_int,
        accepted | dict.fromkeys(["2147483648", "two", "1.0", " 1", ""]),
    )


def test_text_normalisation(spark):
    assert_column_results(
        spark,
        normalise_code,
        {" décor ": "DÉCOR", "\tin ": "\tIN", " ": "", None: None},
    )
    assert_column_results(
        spark,
        normalise_phone,
        {"+91 (98) 12-3": "+9198123", "098123": "098123", "१२ none": "", None: None},
    )
    assert_column_results(
        spark,
        words,
        {
            'Two-Tone Rug 10"': ["two", "tone", "rug", "10"],
            "हिंदी Él": ["हिंदी", "él"],
            "": [],
        },
    )


def test_classification_thresholds(spark):
    def with_money_parsing(classify):
        return lambda text: classify(parse_money(text), RULES)

    assert_column_results(
        spark,
        with_money_parsing(is_high_value),
        {"1000": False, "1000.004": False, "1000.005": True, None: False},
    )
    assert_column_results(
        spark,
        with_money_parsing(price_tier),
        {
            "499.99": "BUDGET",
            "500": "MID",
            "1999.99": "MID",
            "2000": "PREMIUM",
            None: "PREMIUM",
        },
    )
    assert_column_results(
        spark,
        with_money_parsing(clv_segment),
        {
            "999.99": "BRONZE",
            "1000": "SILVER",
            "5000": "GOLD",
            "10000": "PLATINUM",
            None: "BRONZE",
        },
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**27), 10**27), st.integers(-(10**13), 10**13)),
        min_size=50,
    )
)
def test_ratios_are_rounded_exactly_once(spark, generated_cases):
    just_below_half_a_cent = (10**13 // 2 - 1, 10**13)
    cases = [
        *generated_cases,
        (295650, 4),
        (-295650, 4),
        (1, -2),
        (5, 0),
        just_below_half_a_cent,
    ]
    input_df = create_df(
        spark,
        [(Decimal(f"{cents}e-2"), count) for cents, count in cases],
        "a decimal(38,2), b bigint",
    )

    for amount, count, actual in input_df.select(
        "a", "b", rounded_ratio("a", "b")
    ).collect():
        if count == 0:
            assert actual is None
            continue
        exact_ratio = Fraction(amount) / count
        cents = int(abs(exact_ratio) * 100 + Fraction(1, 2))
        assert Fraction(actual) == Fraction(cents if exact_ratio >= 0 else -cents, 100)


def test_time_conversions_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 7)
    micros_df = create_df(spark, [(dst_gap_time,)], "time timestamp_ntz").select(
        epoch_micros("time").alias("micros")
    )
    actual = (
        micros_df.withColumn("instant", F.timestamp_micros("micros"))
        .select("micros", to_utc_ntz("instant"))
        .first()
    )
    assert tuple(actual) == (1_710_037_800_000_007, dst_gap_time)
