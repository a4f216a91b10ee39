"""Column functions on edge values. The corrupted texts are made up for the tests."""

import sys
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from surveil.functions import codes, dates, flags, numbers, text
from surveil.vocabulary import ICD10_CHAPTERS, LENIENT_SEX_CODES, SEX_CODES, SEXES
from tests.awkward import NBSP
from tests.support import make_df, collect_sorted_rows, setting


def apply_to_values(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"place int, value {data_type}", *enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", column_fn(col("value")).alias("result"))
        )
    ]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                expected,
                apply_to_values(spark, column_fn, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


def test_strip_trims_only_unicode_whitespace(spark):
    whitespace = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    )
    unchanged = "\N{ZERO WIDTH SPACE}a"
    assert_maps(
        spark,
        text.strip,
        {
            f"{whitespace}a b{whitespace}": "a b",
            "\t a\r\n": "a",
            unchanged: unchanged,
            " ": "",
            None: None,
        },
    )


def test_zero_padding_does_not_truncate(spark):
    assert_maps(
        spark,
        codes.area_code,
        {
            "1001": "01001",
            f" 501{NBSP}": "00501",
            "010010": "010010",
            " ": "00000",
            None: None,
        },
    )


def test_title_case_capitalizes_each_letter_sequence(spark):
    expected = {
        "E. coli O157:H7": "E. Coli O157:H7",
        "HÉPATITIS  a": "Hépatitis  A",
        "they're": "They'Re",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title_case, expected)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("aAzZéÉñ ./:'-1\t\n"), min_size=60, max_size=200))
def test_title_case_matches_python(spark, values):
    assert apply_to_values(spark, text.title_case, values) == [
        value.title() for value in values
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_accepts_only_finite_ascii_decimals(spark, ansi):
    valid = {
        "45": 45,
        " 45\t": 45,
        "007": 7,
        "1e3": 1000,
        "45.5": 45.5,
        "+.5": 0.5,
        "5.": 5,
        "-1": -1,
        "9" * 12: 1e12 - 1,
    }
    invalid = [
        "45d",
        "4f",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "-1e999",
        "0x10",
        "４２",
        "4 5",
        "1,5",
        ".",
        "",
        None,
    ]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_maps(spark, numbers.to_number, valid | dict.fromkeys(invalid))


def test_to_whole_number_truncates_toward_zero(spark):
    expected = {
        "120.5": 120,
        "-0.5": 0,
        "-3.9": -3,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "x": None,
    }
    assert_maps(spark, numbers.to_whole_number, expected)


def test_nullify_out_of_range_uses_inclusive_bounds(spark):
    expected = {-1: None, 0: 0, 120: 120, 121: None, 999: None, None: None}
    assert_maps(
        spark, lambda age: numbers.nullify_out_of_range(age, 0, 120), expected, "int"
    )


@pytest.mark.parametrize("digits", [1, 2])
def test_rate_rounding_matches_numpy(spark, digits):
    pairs = [
        (numerator, denominator)
        for denominator in range(1, 201)
        for numerator in range(denominator + 1)
    ]
    rates = make_df(spark, "part long, whole long", *pairs).select(
        "*", numbers.rate_per("part", "whole", 100, digits)
    )
    assert collect_sorted_rows(rates) == sorted(
        (numerator, denominator, np.round(numerator / denominator * 100, digits))
        for numerator, denominator in pairs
    )


def test_rate_is_null_for_invalid_denominator(spark):
    assert_maps(
        spark,
        lambda denominator: numbers.rate_per(lit(1), denominator, 100, 1),
        {16: 6.2, 0: None, None: None},
        "long",
    )
    assert_maps(
        spark,
        lambda _: numbers.per_100k(lit(1), "value"),
        {50_000: 2, 0: None, -5: None},
        "long",
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.01, 1.02], 1.02),
        ([1.02, 1.03, None], 1.02),
        ([0.1, 0.2, 0.4], 0.23),
        ([None], None),
    ],
)
def test_mean_of_rounded_rounds_half_to_even(spark, values, mean):
    assert (
        make_df(spark, "rate double", *values)
        .agg(numbers.mean_of_rounded(col("rate"), 2))
        .first()[0]
        == mean
    )


def test_format_tenths_matches_python(spark):
    values = [
        hundredths / 100
        for hundredths in [*range(-300, 20_000), *range(10**9, 10**9 + 1000)]
    ]
    assert apply_to_values(spark, numbers.format_tenths, values, "double") == [
        f"{value:.1f}" for value in values
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing(spark, ansi):
    expected_date = date(2020, 1, 5)
    iso = ["2020-01-05", "2020-1-5", f" 2020-01-05{NBSP}"]
    non_iso = ["01/05/2020", "1/5/2020", "05-01-2020", "5-1-2020"]
    invalid = [
        "2020-02-30",
        "2021-2-29",
        "2020-13-05",
        "20-01-05",
        "0000-01-05",
        "2020-01",
        "2020",
        "20200105",
    ]
    invalid += [
        "2020-01-05 10:00",
        "2020-01-05T",
        "13/01/2020",
        "1/5/20",
        "2020/01/05",
        "today",
        "",
        None,
    ]
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_maps(
            spark,
            dates.parse_date,
            dict.fromkeys(iso, expected_date) | dict.fromkeys(non_iso + invalid),
        )
        assert_maps(
            spark,
            dates.parse_mixed_date,
            dict.fromkeys(iso + non_iso, expected_date) | dict.fromkeys(invalid),
        )


def test_weeks_start_on_sunday(spark):
    sunday = date(2020, 12, 27)
    expected = {sunday + timedelta(n): sunday for n in range(7)} | {
        date(2021, 1, 3): date(2021, 1, 3),
        None: None,
    }
    assert_maps(spark, dates.week_start, expected, "date")


def test_sex_codes(spark):
    strict = {
        "M": "Male",
        "1": "Male",
        "FEMALE": "Female",
        "male": "Unknown",
        "0": "Unknown",
        "UNK": "Unknown",
        None: "Unknown",
    }
    assert_maps(spark, lambda code: codes.standardize_codes(code, SEX_CODES), strict)
    lenient = strict | {"male": "Male", "0": "Female"}
    assert_maps(
        spark,
        lambda code: codes.standardize_codes(code, LENIENT_SEX_CODES, ignore_case=True),
        lenient,
    )
    assert_maps(
        spark,
        lambda code: codes.restrict_to_allowed(code, SEXES),
        {"Male": "Male", "M": "Unknown", None: "Unknown"},
    )


def test_diagnosis_codes(spark):
    chapters = {
        "J18.9": "Respiratory",
        "c34": "Neoplasms",
        " J18": "Unknown",
        "U07": "Unknown",
        "": "Unknown",
        None: "Unknown",
    }
    assert_maps(
        spark, lambda code: codes.categorize_by_prefix(code, ICD10_CHAPTERS), chapters
    )
    assert_maps(spark, codes.diagnosis_key, {" a02.0\t": "A020", ".": "", None: None})


def test_zip_and_fips_validation(spark):
    shared_cases = {
        "12345": 1,
        "501": 0,
        "123456": 0,
        "12A45": 0,
        "12345\n": 0,
        "１２３４５": 0,
        "": 0,
        None: 0,
    }
    assert_maps(spark, codes.zip_valid, shared_cases | {"00000": 0})
    assert_maps(spark, codes.fips_valid, shared_cases | {"00000": 1})
    assert_maps(
        spark,
        lambda code: codes.zip_valid(code, width=None),
        {"501": 1, "0": 1, "00000": 0, "": 0},
    )


def test_flags(spark):
    assert_maps(
        spark,
        flags.yes_no,
        {"Yes": 1, "No": 0, "yes": None, "Unknown": None, None: None},
    )
    assert_maps(spark, flags.present_flag, {"OB1": 1, " ": 1, "": 0, None: 0})
    assert_maps(spark, flags.null_flag, {"": 0, None: 1})
    assert_maps(
        spark,
        lambda name: flags.keyword_flags(name, {"is_ecoli": "COLI"})["is_ecoli"],
        {"e. coli": 1, "col": 0, None: 0},
    )
