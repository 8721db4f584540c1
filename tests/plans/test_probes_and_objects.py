"""Tests for the service probe and object listing reports."""

from loadstone.plans.objects.inventory import build_folder_inventory, build_load_batches
from loadstone.plans.prices.exports import locate_exports
from loadstone.plans.probes import availability
from loadstone.sources.listing import list_files
from tests.comparison import assert_rows_equal
from tests.samples import at, get_physical_plan, probes, table

READY_RESPONSE = '{"finance":{"result":null}}'
LISTING_SCHEMA = "object_path string, size_bytes bigint, modified_at timestamp_ntz"


def test_geolocation_route_is_none_without_country(spark):
    responses = [
        (1, "geo_a", '"X"'),
        (1, "geo_a", '"Y"'),
        (1, "geo_b", "null"),
        (2, "geo_a", '""'),
        (3, "geoXa", '"X"'),
    ]
    probes_df = probes(
        spark,
        *(
            {"round_id": n, "service": name, "body": f'{{"country":{country}}}'}
            for n, name, country in responses
        ),
    )
    assert_rows_equal(
        availability.get_geolocation_routes(probes_df), [(1, "geo_a"), (2, "none")]
    )


def test_wait_deadline_is_inclusive(spark):
    polls = [
        (1, at(1), "{}"),
        (1, at(1, 0, 5), READY_RESPONSE),
        (1, at(1, 0, 5), None),
        (1, at(1, 0, 6), READY_RESPONSE),
    ]
    polls += [
        (2, at(1), '{"finance":null}'),
        (2, at(1, 0, 5, 0, 1), READY_RESPONSE),
        (2, None, READY_RESPONSE),
    ]
    outcomes_df = availability.compute_wait_outcomes(
        probes(
            spark,
            *(dict(zip(("round_id", "probed_at", "body"), poll)) for poll in polls),
        )
    )
    assert_rows_equal(
        outcomes_df,
        [(1, at(1), at(1, 0, 5), "ready", 3), (2, at(1), None, "timed_out", 2)],
    )


def test_outages_require_three_consecutive_failures_and_can_be_ongoing(spark):
    statuses = [None, 429, 500, 404, 503, 503, 200, 200, 502, 502, 502, 502]
    probes_df = probes(
        spark,
        *(
            {"probed_at": at(day), "http_status": status}
            for day, status in enumerate(statuses, start=1)
        ),
        {},
    )
    assert_rows_equal(
        availability.find_outage_spans(probes_df),
        [("quotes", 1, at(1), at(3), 3, at(4)), ("quotes", 9, at(9), at(12), 4, None)],
    )


def test_folder_inventory_counts_only_direct_children(spark):
    sizes = {
        "a/x.parquet": 5,
        "a/y.parquet": 0,
        "a/Z.PARQUET": 9,
        "a/b/_SUCCESS": 0,
        "c/d.parquet/": 0,
    }
    listing_df = table(
        spark,
        LISTING_SCHEMA,
        *((f"staging/{key}", size, at(1)) for key, size in sizes.items()),
        ("staging2/x.parquet", 1, at(1)),
    )
    assert_rows_equal(
        build_folder_inventory(listing_df),
        [("staging/a", 2, 5, 1, False), ("staging/a/b", 0, 0, 0, True)],
    )


def test_load_batches_include_each_loadable_file_once(spark):
    sizes = {
        "a/1": 6,
        "a/2": 6,
        "a/3": 25,
        "a/4": 1,
        "a/5": 0,
        "a/_temporary/6": 3,
        "b/1": 1,
    }
    listing_df = table(
        spark,
        LISTING_SCHEMA,
        *((f"staging/{key}.parquet", size, at(1)) for key, size in sizes.items()),
    )
    batches_df = build_load_batches(listing_df, batch_bytes=10).drop(
        "first_path", "last_path"
    )
    assert_rows_equal(
        batches_df, [("a", 0, 2, 12), ("a", 1, 1, 25), ("a", 3, 1, 1), ("b", 0, 1, 1)]
    )


def test_export_is_stale_only_if_all_files_predate_source_document(spark):
    days = {
        "A/prices.json": 2,
        "A/formatted_prices/1.csv": 1,
        "A/formatted_prices/2.csv": 2,
        "B/prices.json": 2,
    }
    days |= {
        "B/formatted_prices/1.csv": 1,
        "C/formatted_prices_old/1.csv": 3,
        "/prices.json": 1,
        "loose": 1,
    }
    exports_df = locate_exports(
        table(
            spark,
            LISTING_SCHEMA,
            *((f"market/{key}", 0, at(day)) for key, day in days.items()),
        )
    )
    assert_rows_equal(
        exports_df.drop("first_csv"),
        [("A", 2, "ready"), ("B", 1, "stale"), ("C", 0, "missing")],
    )


def test_listing_prefix_filter_is_pushed_down_to_scan(spark, data_dir):
    listing_df = spark.read.parquet(f"{data_dir}/stored_objects.parquet")
    plan = get_physical_plan(
        list_files(spark, listing_df, "staging/joined", ".parquet")
    )
    assert "StringStartsWith(object_path,staging/joined/)" in plan
    assert "modified_at" not in plan
