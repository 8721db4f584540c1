"""Tests for column expressions."""

import json
from bisect import bisect_right
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loadstone.functions import json_values, temporal
from loadstone.functions.arrays import collection_literal, count_up_to
from loadstone.functions.json_shape import json_shape
from loadstone.functions.numbers import floor_divide, is_finite, is_finite_positive
from loadstone.functions.text import ascii_lower, plain_words
from tests.samples import INF, NAN, table


def evaluate(spark, column_func, dtype, values):
    df = table(spark, f"place int, value {dtype}", *enumerate(values))
    return [
        result
        for _, result in sorted(
            df.select("place", column_func(F.col("value"))).collect()
        )
    ]


def test_parse_strict_accepts_only_complete_valid_json(spark):
    valid = ['{"a":1}', " [1] \n", "null", '"text"']
    # Synthetic, deliberately malformed inputs.
    malformed = [
        None,
        "",
        '{"a":1',
        '{"a":1} tail',
        '{"a":1}{"a":1}',
        "1,2",
        "1] x",
        "{'a':1}",
        '{"a":NaN}',
        "<html>",
    ]
    parsed = evaluate(
        spark,
        lambda text: F.to_json(json_values.parse_strict(text)),
        "string",
        valid + malformed,
    )
    assert parsed == ['{"a":1}', "[1]", "null", '"text"'] + [None] * len(malformed)


@pytest.mark.parametrize(
    ("test", "passing"),
    [
        (json_values.has_content, ['" "', '"null"', '"[]"', "[null]", '{"k":0}']),
        (json_values.is_json_null, ["null"]),
        (json_values.is_object, ["{ }", '{"k":0}']),
        (
            lambda value: json_values.as_text(value).isNotNull(),
            ['""', '" "', '"null"', '"[]"'],
        ),
    ],
)
def test_json_predicates_distinguish_value_types(spark, test, passing):
    literals = [
        "null",
        "7",
        "true",
        '""',
        '" "',
        '"null"',
        '"[]"',
        "[]",
        "[null]",
        "{ }",
        '{"k":0}',
    ]
    payloads = [f'{{"m":{literal}}}' for literal in literals] + [
        '{"M":"other case"}',
        None,
    ]
    results = evaluate(
        spark,
        lambda text: test(json_values.get_json_path(F.parse_json(text), "$.m")),
        "string",
        payloads,
    )
    assert results == [literal in passing for literal in literals] + [False, False]


def test_parse_typed_nulls_only_invalid_array_elements(spark):
    def parse_array(text):
        return json_values.parse_typed(text, F.parse_json(text), "a array<double>")["a"]

    payloads = [
        '{"a":[1,2.5,null]}',
        '{"a":[1,"N/A",3]}',
        '{"a":[true,"2.5"]}',
        '{"a":["NaN"]}',
        '{"a":7}',
        "{}",
    ]
    expected = [[1.0, 2.5, None], [1.0, None, 3.0], [None, 2.5], [None], None, None]
    assert evaluate(spark, parse_array, "string", payloads) == expected


def test_bigint_cast_is_lossless_or_null(spark):
    valid = {"12": 12, "12.0": 12, "1e3": 1_000, '"-7"': -7, str(2**63 - 1): 2**63 - 1}
    invalid = ["12.7", '"12.7"', "true", str(2**63), '" 7"', "[7]", "null"]
    results = evaluate(
        spark,
        lambda text: json_values.fit(F.parse_json(text), "bigint"),
        "string",
        [*valid, *invalid],
    )
    assert results == [*valid.values(), *[None] * len(invalid)]


def test_json_shape_lists_every_path_and_type(spark):
    payload = '{"a":[1,12.0,1e3,{"b":[[]]}],"big":123456789012345678901234567890,"A":null,"twice":true,"twice":"x"}'
    shape, *other_shapes = map(
        json.loads,
        evaluate(
            spark, json_shape, "string", [payload, "[1]", '{"a":NaN}', "{} x", None]
        ),
    )
    assert {(entry["path"], entry["json_type"]) for entry in shape} == {
        ("A", "null"),
        ("a", "array"),
        ("a[]", "integer"),
        ("a[]", "fraction"),
        ("a[]", "object"),
        ("a[].b", "array"),
        ("a[].b[]", "array"),
        ("big", "integer"),
        ("twice", "boolean"),
        ("twice", "string"),
    }
    assert other_shapes == [[]] * 4


def test_floor_divide_is_exact_at_bigint_bounds(spark):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert evaluate(
        spark, lambda number: floor_divide(number, 7), "bigint", numbers
    ) == [n // 7 for n in numbers]


def test_finite_checks_reject_nan_and_infinity(spark):
    numbers = [1.5, 0.0, -2.0, NAN, INF, -INF, None]
    assert evaluate(spark, is_finite, "double", numbers) == [
        True,
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(spark, is_finite_positive, "double", numbers) == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize("length", [0, 1, 4, 7])
def test_count_up_to_matches_bisect_right(spark, length):
    sorted_array = [2 * n for n in range(length)]
    values = range(-1, 15)
    counts = evaluate(
        spark,
        lambda value: count_up_to(
            collection_literal(sorted_array, "array<int>"), length, value
        ),
        "int",
        values,
    )
    assert counts == [bisect_right(sorted_array, value) for value in values]


def test_epoch_day_handles_negative_and_out_of_range_timestamps(spark):
    days = evaluate(
        spark, temporal.epoch_day, "bigint", [-1, 0, 86_399, None, 2**63 - 1]
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), None, None]


def test_seconds_between_ignores_session_time_zone_dst(spark):
    start_in_dst_gap = temporal.time_literal(datetime(2024, 3, 10, 2, 30))
    end_times = [datetime(2024, 3, 10, 3, 30, 0, 250_000)]
    assert evaluate(
        spark,
        lambda end: temporal.seconds_between(start_in_dst_gap, end),
        "timestamp_ntz",
        end_times,
    ) == [3600.25]


def test_aware_datetimes_are_converted_to_utc():
    assert temporal.to_utc_datetime(
        datetime(2024, 8, 22, 7, tzinfo=timezone(timedelta(hours=7)))
    ) == datetime(2024, 8, 22)
    assert temporal.to_utc_datetime(date(2024, 8, 22)) == datetime(2024, 8, 22)


def test_resolve_time_zone_accepts_only_exact_iana_names(spark):
    names = [
        "Pacific/Auckland",
        "ROC",
        "pacific/auckland",
        "+07:00",
        "PST",
        "SystemV/EST5",
        "",
        None,
    ]
    zones = evaluate(
        spark, lambda name: temporal.resolve_time_zone(spark, name), "string", names
    )
    assert zones == ["Pacific/Auckland", "Asia/Taipei"] + [None] * 6


def test_tokenization_lowercases_and_strips_accents_and_punctuation(spark):
    texts = ["Đặng  VĂN-ơn, 12b", "Vie\u0323\u0302t", "", None]
    assert evaluate(spark, plain_words, "string", texts) == [
        ["dang", "van", "on", "12b"],
        ["viet"],
        [],
        None,
    ]
    assert evaluate(spark, ascii_lower, "string", ["ÉA@X"]) == ["Éa@x"]
