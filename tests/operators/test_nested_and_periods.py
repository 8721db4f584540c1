"""Tests for flattening nested data, parsing CSV lines and assigning rows to time periods."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loadstone.functions.json_values import is_json_null
from loadstone.operators import nested, periods
from loadstone.operators.csv_lines import parse_csv_lines
from loadstone.session import session_settings
from tests.comparison import assert_rows_equal
from tests.samples import at, table


def test_expand_struct_replaces_struct_with_its_fields(spark):
    df = table(
        spark,
        "a int, s struct<x: int, y: int>, z int",
        (1, {"x": 2, "y": 3}, 4),
        (5, None, 6),
    )
    assert_rows_equal(nested.expand_struct(df, "s"), [(1, 2, 3, 4), (5, None, None, 6)])
    assert nested.expand_struct(df, "s", ["y"]).columns == ["a", "y", "z"]


def test_explode_nested_drops_empty_and_null_arrays(spark):
    df = table(
        spark,
        "k int, s struct<a: array<int>>",
        (1, {"a": [7, None]}),
        (2, {"a": []}),
        (3, {"a": None}),
        (4, None),
    )
    assert_rows_equal(
        nested.explode_nested(df, "s.a", "v", position_as="p").drop("s"),
        [(1, 0, 7), (1, 1, None)],
    )


def test_zip_to_rows_pads_short_arrays_and_optionally_keeps_null_arrays(spark):
    df = table(
        spark,
        "k int, a array<int>, b array<string>",
        (1, [1, None, 3], ["x"]),
        (2, [4], None),
    )
    padded = [(1, 1, "x"), (1, None, None), (1, 3, None)]
    assert_rows_equal(nested.zip_to_rows(df, ["a", "b"]), padded)
    assert_rows_equal(
        nested.zip_to_rows(df, ["a", "b"], keep_incomplete=True),
        [*padded, (2, 4, None)],
    )


def test_unwrap_json_returns_first_element_or_null(spark):
    df = table(
        spark,
        "k int, body string",
        (1, '{"r":[{"v":1},{"v":2}]}'),
        (2, '{"r":[]}'),
        (3, '{"r":null}'),
        (4, "{"),
    )
    unwrapped = nested.unwrap_json(df, "body", "$.r[0]", "v int")
    assert_rows_equal(
        unwrapped.select("k", "body.v"), [(1, 1), (2, None), (3, None), (4, None)]
    )
    assert_rows_equal(
        nested.filter_json(df, "body", "$.r", is_json_null), [(3, '{"r":null}')]
    )


def test_key_json_preserves_nulls_and_unescapes_unicode(spark):
    documents = table(
        spark, "doc string", ('{"meta":{"id":"0700"},"name":"Vi\\u1ec7t","none":null}',)
    )
    keyed = nested.key_json(
        nested.unwrap_json(documents, "doc", "$"), "doc", "$.meta.id"
    )
    assert_rows_equal(
        keyed, [("0700", '{"meta":{"id":"0700"},"name":"Việt","none":null}')]
    )


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_duplicate_json_keys_use_last_value_regardless_of_session_config(
    spark, allowed
):
    df = table(
        spark,
        "body string",
        ('{"ip":1,"ip":1,"at":{"c":"DE","c":"VN"}}',),
        ('{"ip":1,"ip":1} tail',),
    )
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": allowed}):
        assert_rows_equal(
            nested.unwrap_json(df, "body", "$.at.c", "string"), [("VN",), (None,)]
        )


def test_epoch_to_date_formats_date_skipped_by_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert (
            periods.epoch_to_date(table(spark, "t bigint", (1_325_246_400,)), "t")
            .first()
            .date
            == "30-12-2011"
        )


def test_parse_csv_lines_enforces_schema(spark):
    expected_by_line = {
        "1,2.5,text": (1, 2.5, "text"),
        '"-1","1.25E3","a,""b"""': (-1, 1250.0, 'a,"b"'),
        ',"",': (None, None, None),
        '+7,.5, a"b ': (7, 0.5, ' a"b '),
    }
    # Deliberately malformed synthetic lines.
    malformed_lines = [
        "1,2",
        "1,2,x,y",
        "1;2;x",
        "1.0,2,x",
        " 1,2,x",
        "1,NaN,x",
        '1,"1,204.5",x',
        f"{2**63},2,x",
        '1,2,"open',
        "",
    ]
    parsed = parse_csv_lines(
        table(spark, "line string", *zip([*expected_by_line, *malformed_lines])),
        "line",
        "n bigint, x double, t string",
    )
    assert dict(parsed.collect()) == expected_by_line | dict.fromkeys(malformed_lines)


def test_intervals_include_start_and_exclude_end(spark):
    df = table(
        spark,
        "t timestamp_ntz",
        (at(1, 23, 59, 59, 999_999),),
        (at(2),),
        (at(3),),
        (None,),
    )
    assert_rows_equal(
        periods.filter_time_range(df, "t", date(2024, 1, 2), date(2024, 1, 3)),
        [(at(2),)],
    )
    assert periods.filter_time_range(df, "t", None, at(3)).count() == 2
    intervals = periods.assign_interval(df, "t", timedelta(hours=2)).drop("t")
    assert_rows_equal(
        intervals, [(at(1, 22), at(2)), (at(2), at(2, 2)), (at(3), at(3, 2))]
    )


def test_intervals_support_custom_origin(spark):
    duration = timedelta(minutes=50)
    intervals = periods.assign_interval(
        table(spark, "t timestamp_ntz", (at(1, 1, 30),)),
        "t",
        duration,
        origin=at(1, 0, 10),
    )
    assert_rows_equal(intervals.drop("t"), [(at(1, 1), at(1, 1, 50))])
    assert_rows_equal(
        periods.generate_intervals(spark, at(1, 0, 10), at(1, 1, 1), duration),
        [(at(1, 0, 10), at(1, 1)), (at(1, 1), at(1, 1, 50))],
    )


def test_timestamps_are_assigned_to_utc_date(spark):
    df = table(
        spark, "t timestamp", (datetime(2024, 1, 2, 1, tzinfo=timezone.utc),), (None,)
    )
    assert_rows_equal(periods.assign_day(df, "t").select("ds"), [(date(2024, 1, 2),)])
    assert (
        periods.filter_time_range(df, "t", date(2024, 1, 2), date(2024, 1, 3)).count()
        == 1
    )


def test_epoch_and_timestamp_conversions_use_given_time_zone(spark):
    df = table(spark, "t bigint", (1_704_238_200,))
    assert periods.epoch_to_date(df, "t").first().date == "02-01-2024"
    assert (
        periods.epoch_to_date(df, "t", "yyyy/MM/dd", "Asia/Ho_Chi_Minh").first().date
        == "2024/01/03"
    )
    assert_rows_equal(
        periods.convert_time_zone(
            table(spark, "t timestamp_ntz", (at(1),)), "t", "Asia/Ho_Chi_Minh"
        ),
        [(at(1, 7),)],
    )


def test_calendar_indexes_distinct_dates(spark):
    days = [date(2024, 1, 5), date(2024, 1, 20)]
    calendar = periods.Calendar(
        table(spark, "d date", *zip([*days[::-1], days[0], None])), "d"
    )
    assert calendar.dates() == days
    lookup_dates = table(
        spark, "d date", *zip([date(2024, 1, 4), days[0], date(2024, 1, 19), days[1]])
    )
    day = F.col("d")
    assert_rows_equal(
        lookup_dates.select(
            calendar.number_of(day), calendar.day_at(calendar.number_as_of(day))
        ),
        [(-1, None), (0, days[0]), (-1, days[0]), (1, days[1])],
    )
