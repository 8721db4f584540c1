"""Service availability queries over a directory of tables, each followed by the equivalent DuckDB SQL."""

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.probes import availability
from loadstone.sources.parquet_files import load_table

_HAS_COUNTRY_SQL = """CASE WHEN json_valid(body) THEN
    json_type(body, '$.country') IN ('VARCHAR', 'ARRAY', 'OBJECT')
    AND (body -> '$.country')::VARCHAR NOT IN ('""', '[]', '{}') END"""


def route_geolocation_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services whose response contains a country, for each geolocation round."""
    return availability.get_geolocation_routes(
        load_table(spark, data_dir, "probe_responses")
    )


GEOLOCATION_ROUTES_SQL = f"""
WITH asked AS (SELECT * FROM probe_responses WHERE starts_with(service, 'geo_'))
SELECT round_id, coalesce(service, 'none') AS route
FROM (SELECT DISTINCT round_id FROM asked)
LEFT JOIN (SELECT DISTINCT round_id, service FROM asked WHERE {_HAS_COUNTRY_SQL}) USING (round_id)
"""


def availability_wait_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when the price service became ready in each polling round."""
    return availability.compute_wait_outcomes(
        load_table(spark, data_dir, "probe_responses")
    )


WAIT_OUTCOMES_SQL = """
WITH polls AS (
    SELECT round_id, probed_at, min(probed_at) OVER (PARTITION BY round_id) AS started_at,
           CASE WHEN json_valid(body) THEN json_type(body, '$.finance.result') = 'NULL' END AS is_ready
    FROM probe_responses WHERE service = 'quotes' AND probed_at IS NOT NULL),
waits AS (
    SELECT *, min(probed_at) FILTER (is_ready AND probed_at <= started_at + INTERVAL 300 SECOND)
              OVER (PARTITION BY round_id) AS ready_at
    FROM polls)
SELECT round_id, started_at, ready_at, if(ready_at IS NULL, 'timed_out', 'ready') AS outcome, count(*) AS probe_count
FROM waits WHERE ready_at IS NULL OR probed_at <= ready_at GROUP BY ALL
"""


def service_outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive service failures, which may need a backfill."""
    return availability.find_outage_spans(
        load_table(spark, data_dir, "probe_responses")
    )


OUTAGE_SPANS_SQL = """
WITH numbered AS (
    SELECT *, coalesce(http_status = 429 OR http_status >= 500, true) AS failed, lead(probed_at) OVER along AS next_at,
           row_number() OVER along
           - row_number() OVER (PARTITION BY service, failed ORDER BY probed_at, probe_id) AS run
    FROM probe_responses WHERE probed_at IS NOT NULL
    WINDOW along AS (PARTITION BY service ORDER BY probed_at, probe_id))
SELECT service, first(probe_id ORDER BY probed_at, probe_id) AS first_probe_id, min(probed_at) AS started_at,
       max(probed_at) AS last_failed_at, count(*) AS failed_probes,
       last(next_at ORDER BY probed_at, probe_id) AS recovered_at
FROM numbered WHERE failed GROUP BY service, run HAVING count(*) >= 3
"""
