"""Tests for column expressions, using synthetic edge-case values."""

import csv
import math
import random
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from lendlens.functions import numeric, scores, text
from lendlens.functions.csv_fields import split_fields, unquote
from lendlens.functions.draws import draw_uniform
from tests.helpers import table, values

INF, NAN = math.inf, math.nan


def apply(spark, function, data_type, inputs):
    return values(table(spark, f"x {data_type}", *inputs).select(function(F.col("x"))))


def test_whitespace_matches_unicode_definition():
    separators = {
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] == "Z"
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    padded = [f"{space}a {space}b{space * 2}" for space in text.WHITE_SPACE]
    inputs = [*padded, "", " \xa0 ", "\u200ba", "\xe0"]
    assert apply(spark, text.strip, "string", [*inputs, None]) == [
        *map(str.strip, inputs),
        None,
    ]


def test_parse_decimal_accepts_only_finite_ascii_decimals(spark):
    valid = ["01", "+95", "1.0", "5.", ".5", "3e0", "-2.5E+3", "1e-999", "1.7e308"]
    invalid = [
        "",
        ".",
        "+",
        "1d",
        "1f",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "1,250",
        "\uff11",
        " 1",
        "1\n",
    ]
    actual = apply(spark, text.parse_decimal, "string", [*valid, *invalid])
    assert actual == [*map(float, valid), *[None] * len(invalid)]


def test_is_whole_number_accepts_only_integers_that_fit_bigint(spark):
    inputs = ["7", "-007", "9" * 18, "9" * 19, "1.0", ""]
    assert (
        apply(spark, text.is_whole_number, "string", inputs) == [True] * 3 + [False] * 3
    )


def test_recode_replaces_exact_matches_without_chaining(spark):
    def apply_mapping(value):
        return text.recode(value, {"1": "2", "2": "3", "0": None})

    inputs = ["1", "2", "0", "11", None]
    assert apply(spark, apply_mapping, "string", inputs) == ["2", "3", None, "11", None]


def test_name_standardisation_matches_in_python_and_spark(spark):
    names = [" Co-Applicant Age\t", "aus-1", "\u3000\xc9TAT civil", "plain", ""]
    expected = ["co_applicant_age", "aus_1", "\xe9tat_civil", "plain", ""]
    assert list(map(text.standard_name, names)) == expected
    assert apply(spark, text.standard_name_of, "string", names) == expected


def test_clip_returns_null_for_missing_values(spark):
    numbers = [-1.0, 50.0, 500.0, INF, -INF, NAN, None]
    clipped = apply(spark, lambda x: numeric.clip(x, 0.0, 200.0), "double", numbers)
    assert clipped == [0.0, 50.0, 200.0, 200.0, 0.0, None, None]


def test_log1p_is_null_outside_its_domain(spark):
    logs = apply(spark, numeric.log1p, "double", [0.0, -0.5, -1.0, -2.0, INF, NAN])
    assert logs == [0.0, pytest.approx(math.log(0.5)), None, None, None, None]


def test_ratio_percent_handles_division_by_zero(spark):
    pairs = [
        (1.0, 2.0),
        (1.0, 0.0),
        (1.0, -0.0),
        (-1.0, 0.0),
        (0.0, 0.0),
        (INF, 1.0),
        (1.0, NAN),
    ]
    df = table(spark, "a double, b double", *pairs)
    ratios = values(df.select(numeric.ratio_percent(F.col("a"), F.col("b"))))
    assert ratios == [50.0, INF, INF, -INF, None, None, None]


def test_approves_only_finite_scores_at_or_above_threshold(spark):
    probabilities = [0.65, 0.6499, 1.0, None, NAN, INF]
    decisions = apply(
        spark, lambda p: scores.apply_threshold(p, 0.65), "double", probabilities
    )
    assert decisions == [1, 0, 1, 0, 0, 0]


def test_sigmoid_saturates_without_overflow(spark):
    assert apply(spark, scores.sigmoid, "double", [0.0, 1e6, -1e6, -INF]) == [
        0.5,
        1.0,
        0.0,
        0.0,
    ]


def test_draws_for_different_purposes_are_uniform_and_uncorrelated(spark):
    first, second = (draw_uniform("id", 42, purpose) for purpose in ("holdout", "fold"))
    mean, correlation = (
        spark.range(0, 500_000, 5).agg(F.avg(first), F.corr(first, second)).first()
    )
    assert mean == pytest.approx(0.5, abs=0.005)
    assert correlation == pytest.approx(0.0, abs=0.015)


def fields(line):
    return F.transform(split_fields(line), unquote)


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(1)

    def make_random_field():
        content = "".join(rng.choices('a ,"\\\xe9', k=rng.randrange(4)))
        needs_quotes = '"' in content or "," in content or rng.random() < 0.3
        return '"' + content.replace('"', '""') + '"' if needs_quotes else content

    lines = [
        ",".join(make_random_field() for _ in range(rng.randrange(2, 6)))
        for _ in range(500)
    ]
    assert apply(spark, fields, "string", lines) == list(csv.reader(lines, strict=True))


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert (
        apply(spark, fields, "string", ['"a', 'a"b', '"a"b', ' "a"', '"a""', '"'])
        == [None] * 6
    )


def test_very_long_lines_do_not_overflow_the_stack(spark):
    lines = ['"' + '""' * 200_000 + '"', '"a",' * 200_000]
    assert apply(spark, lambda x: F.size(split_fields(x)), "string", lines) == [
        1,
        200_001,
    ]
