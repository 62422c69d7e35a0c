"""Parsing rules of the feed's raw text."""

import pytest
from pyspark.sql import functions as F

from reelcat.functions import (
    flag_to_boolean,
    has_prefix,
    list_contains,
    null_token,
    slice_split,
    split_list,
    strip_split,
    to_double,
    to_int,
)


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize("value,expected", [("\\N", None), ("x\\N", "x\\N"), ("NA", "NA"), ("", ""), (None, None)])
def test_null_token_only_replaces_whole_cells(spark, value, expected):
    assert one(spark, value, null_token) == expected


@pytest.mark.parametrize("value,expected", [("tt1", True), ("TT1", False), (" tt1", False), (None, False)])
def test_prefix_is_case_sensitive(spark, value, expected):
    assert one(spark, value, has_prefix) == expected


@pytest.mark.parametrize("value,expected", [("1", True), ("1.0", True), ("0", False), ("0.0", False),
                                            (None, False), ("yes", False)])
def test_flag_is_true_only_for_one(spark, value, expected):
    assert one(spark, value, flag_to_boolean) is expected


@pytest.mark.parametrize("value,expected", [("12", 12), (" 7 ", 7), ("1.0", None), ("n/a", None), ("90 min", None),
                                            ("19xx", None), ("2147483648", None), (None, None)])
def test_whole_numbers(spark, value, expected):
    assert one(spark, value, to_int) == expected


@pytest.mark.parametrize("value,expected", [("6.1", 6.1), ("10", 10.0), ("NaN", None), ("1d", None), ("x", None)])
def test_decimal_numbers(spark, value, expected):
    assert one(spark, value, to_double) == expected


def test_split_list_keeps_empty_items_and_null(spark):
    assert one(spark, "a,,b,", split_list) == ["a", "", "b", ""]
    assert one(spark, "", split_list) == [""]
    assert one(spark, None, split_list) is None


def test_the_two_character_parsers_differ(spark):
    text = '["Smith, John","Narrator"]'
    assert one(spark, text, strip_split) == ["Smith", " John", "Narrator"]
    assert one(spark, text, slice_split) == ["Smith, John", "Narrator"]
    assert one(spark, "[]", slice_split) == [""]
    assert one(spark, "[]", strip_split) == [""]
    assert one(spark, None, slice_split) is None


def test_list_contains_matches_whole_items(spark):
    df = spark.createDataFrame([("tt1", "tt10,tt2"), ("tt1", None), ("tt2", "tt10,tt2")], "v string, l string")
    got = [r[0] for r in df.select(list_contains("v", "l")).collect()]
    assert got == [False, False, True]


@pytest.mark.parametrize("k", [1, 7, 500, 999, 1000, 5000])
def test_kth_smallest_matches_sorting(spark, k):
    from reelcat.operators.limits import kth_smallest

    # Gappy, unordered positions so that the bucket search has to narrow several times.
    values = [(i * i * 7919 + 13) % 10_000_019 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "pos long").repartition(5)
    expected = sorted(set(values))[min(k, len(set(values))) - 1]
    assert kth_smallest(df, "pos", k, buckets=4, exact_rows=20) == expected
