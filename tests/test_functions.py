"""Column functions: normalisers, parsers and report arithmetic."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeledger.functions import (
    normalize_id,
    normalize_option,
    parse_decimal,
    parse_loose_ymd,
    parse_rep_flag,
    safe_ratio,
    to_percent,
)


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_id_examples(spark):
    raw = [None, " 1001.0 ", "007", "1e3", "12.50", "12345678901.0", "123D", "A-7", "1,000",
           "-0.0", "+5", ".5", "\t8000000123.0　", "99999999999999999999999999999.0"]
    want = ["", "1001", "7", "1000", "12.5", "12345678901", "123D", "A-7", "1,000",
            "0", "5", "0.5", "8000000123", "99999999999999999999999999999"]
    assert _one_col(spark, raw, normalize_id) == want


def test_normalize_option_examples(spark):
    raw = [None, "", "  ", "단일", "기본옵션", "선택안함", "없음", "NULL", "None", "\tRed　", "red", "옵션: 블랙"]
    want = ["", "", "", "", "", "", "", "", "", "Red", "red", "옵션: 블랙"]
    assert _one_col(spark, raw, normalize_option) == want


def test_rep_flag_examples(spark):
    raw = ["o", "Y", "true", " O", "1", "X", None, "TRUE"]
    assert _one_col(spark, raw, parse_rep_flag) == [True, True, True, False, False, False, False, True]


def test_parse_decimal_examples(spark):
    raw = ["x", "1,000", None, "0", "-2", " 2 ", "2.0", "25%", "12900.0"]
    assert _one_col(spark, raw, parse_decimal) == [None, None, None, 0.0, -2.0, 2.0, 2.0, None, 12900.0]


def test_loose_dates(spark):
    raw = ["2025-9-1", "2025-09-01", "2025/09/01", "2025-02-30", "2025-09-31", " 2025-09-01"]
    got = [d.isoformat() if d else None for d in _one_col(spark, raw, parse_loose_ymd)]
    assert got == ["2025-09-01", "2025-09-01", None, None, None, None]


def test_percent_rounds_half_even_and_clears_negative_zero(spark):
    vals = [0.183333, 0.3 - 0.18333333333333332, -0.0, 0.125, 0.00049, -0.0004]
    got = _one_col(spark, vals, to_percent, "double")
    assert got[:2] == [18.3, 11.7]
    assert got[2] == 0.0 and math.copysign(1, got[2]) == 1.0
    assert got[3] == 12.5
    assert math.copysign(1, got[5]) == 1.0


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (1.0, -4.0), (1.0, float("nan"))], "n double, d double")
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [0.0, 0.0, -0.25, 0.0]


_id_text = st.one_of(
    st.none(),
    st.from_regex(r"[ \t　]{0,2}[+-]?[0-9]{0,6}(\.[0-9]{0,4})?[  ]{0,2}", fullmatch=True),
    st.text(alphabet="0123456789.eE+-AXx, ", max_size=8),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(_id_text, min_size=1, max_size=30))
def test_normalizers_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(normalize_id("v").alias("a"), normalize_option("v").alias("b"))
    twice = once.select(
        F.col("a"), normalize_id("a").alias("a2"), F.col("b"), normalize_option("b").alias("b2")
    )
    for r in twice.collect():
        assert r.a == r.a2
        assert r.b == r.b2


@pytest.mark.parametrize("text,expected", [("1001.000", "1001"), ("0.10", "0.1"), ("-007.50", "-7.5")])
def test_numeric_ids_equal_as_numbers(spark, text, expected):
    assert _one_col(spark, [text], normalize_id) == [expected]
