"""Service availability reports: usable responses, readiness wait times and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.json_values import has_content, is_json_null
from loadstone.operators.nested import unwrap_json
from loadstone.operators.ordered import add_window_columns
from loadstone.operators.periods import DAY_COLUMN, assign_day
from loadstone.operators.skew import lookup_join

PROBE_SCHEMA = "probe_id bigint, round_id bigint, service string, probed_at timestamp_ntz, http_status int, body string"

WAIT_TIMEOUT = timedelta(seconds=300)
MIN_OUTAGE_PROBES = 3


def has_failed() -> Column:
    """Return whether a probe got no response, was throttled or received a server error; never null."""
    status = F.col("http_status")
    return status.isNull() | (status == 429) | (status >= 500)


def get_geolocation_routes(probes: DataFrame) -> DataFrame:
    """Return the geolocation services that reported a country per ``round_id``, or a single 'none' route."""
    responses_df = unwrap_json(
        probes.where(F.col("service").startswith("geo_")), "body", "$.country"
    )
    service_results_df = responses_df.groupBy("round_id", "service").agg(
        F.bool_or(has_content(F.col("body"))).alias("accepted")
    )
    unrouted_df = (
        service_results_df.groupBy("round_id")
        .agg(F.bool_or("accepted").alias("accepted"))
        .where(~F.col("accepted"))
    )
    routed_df = service_results_df.where("accepted").select(
        "round_id", F.col("service").alias("route")
    )
    return routed_df.union(unrouted_df.select("round_id", F.lit("none")))


def compute_wait_outcomes(
    probes: DataFrame, service: str = "quotes", timeout: timedelta = WAIT_TIMEOUT
) -> DataFrame:
    """Return the outcome (ready or timed out), ready time and poll count for each wait on the price service.

    The service is ready when it responds with an explicit null for ``finance.result``.
    """
    polls_df = probes.where(
        (F.col("service") == service) & F.col("probed_at").isNotNull()
    )
    probed_at = F.col("probed_at")
    first_ready_at = F.min(F.when(is_json_null(F.col("body")), probed_at))
    ready_times_df = (
        unwrap_json(polls_df, "body", "$.finance.result")
        .groupBy("round_id")
        .agg(
            F.when(
                first_ready_at <= F.min(probed_at) + F.lit(timeout), first_ready_at
            ).alias("ready_at")
        )
    )
    timed_out = F.col("ready_at").isNull()
    return (
        lookup_join(
            polls_df.select("round_id", "probed_at"),
            ready_times_df,
            ["round_id"],
            "inner",
        )
        .groupBy("round_id", "ready_at")
        .agg(
            F.min(probed_at).alias("started_at"),
            F.when(timed_out, "timed_out").otherwise("ready").alias("outcome"),
            F.count_if(timed_out | (probed_at <= F.col("ready_at"))).alias(
                "probe_count"
            ),
        )
        .select("round_id", "started_at", "ready_at", "outcome", "probe_count")
    )


def find_outage_spans(
    probes: DataFrame, min_probes: int = MIN_OUTAGE_PROBES
) -> DataFrame:
    """Find outages of at least ``min_probes`` consecutive failures per service, with their recovery times.

    Probes are grouped by their count of prior successes, which is the same for consecutive failures
    and the success that ends them.
    """
    failed = F.col("failed")
    succeeded = (~F.col("failed")).cast("int")
    timestamped_df = probes.where(F.col("probed_at").isNotNull()).select(
        "service", "probed_at", "probe_id", has_failed().alias("failed")
    )
    return (
        add_window_columns(
            timestamped_df,
            ["service"],
            ["probed_at", "probe_id"],
            running_sums={"successes": succeeded},
        )
        .groupBy("service", (F.col("successes") - succeeded).alias("run"))
        .agg(
            F.min_by("probe_id", F.struct("probed_at", "probe_id")).alias(
                "first_probe_id"
            ),
            F.min("probed_at").alias("started_at"),
            F.max(F.when(failed, F.col("probed_at"))).alias("last_failed_at"),
            F.count_if(failed).alias("failed_probes"),
            F.max(F.when(~failed, F.col("probed_at"))).alias("recovered_at"),
        )
        .where(F.col("failed_probes") >= min_probes)
        .drop("run")
    )


def compute_daily_availability(probes: DataFrame) -> DataFrame:
    """Compute probe count, failure count and last success time per service and day, for batch or streaming input."""
    return (
        assign_day(probes, "probed_at")
        .groupBy("service", DAY_COLUMN)
        .agg(
            F.count("*").alias("probe_count"),
            F.count_if(has_failed()).alias("failed_count"),
            F.max(F.when(~has_failed(), F.col("probed_at"))).alias("last_success_at"),
        )
    )
