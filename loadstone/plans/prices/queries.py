"""Price queries over a directory of tables, each followed by the equivalent DuckDB SQL."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from loadstone.operators.periods import filter_time_range
from loadstone.plans.prices import (
    analytics,
    bars,
    correlation,
    documents,
    exports,
    history,
    loads,
    responses,
)
from loadstone.sources.json_files import write_json
from loadstone.sources.parquet_files import load_table
from loadstone.sources.tables import FolderTable
from loadstone.workspace import generate_scratch_path

BATCH_BOUNDS = (None, date(2024, 2, 1), None)

USABLE_RESPONSES_CTE = """
parsed AS (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS valid FROM chart_responses),
usable AS (
    SELECT response_id, fetched_at, valid -> '$.chart.result[0]' AS document, document ->> '$.meta.symbol' AS symbol,
           (document -> '$.timestamp')::BIGINT[] AS times,
           json_transform(document -> '$.indicators.quote', '[{"close": ["DOUBLE"], "high": ["DOUBLE"],
               "low": ["DOUBLE"], "open": ["DOUBLE"], "volume": ["BIGINT"]}]') AS quotes
    FROM parsed
    WHERE json_type(valid, '$.chart.result[0].meta.symbol') = 'VARCHAR'
      AND (valid ->> '$.chart.result[0].meta.symbol') <> ''),
newest AS (SELECT DISTINCT ON (symbol) * FROM usable ORDER BY fetched_at DESC, response_id DESC)"""

_UNNEST_QUOTE_SQL = """unnest(times) AS timestamp, unnest(q.close) AS close, unnest(q.high) AS high, unnest(q.low) AS low,
           unnest(q.open) AS open, unnest(q.volume) AS volume"""

_OBSERVED_CTE = f"""{USABLE_RESPONSES_CTE},
observed AS (
    SELECT * FROM (
        SELECT symbol, response_id, fetched_at, unnest(range(len(times))) AS place, {_UNNEST_QUOTE_SQL}
        FROM (SELECT *, quotes[1] AS q FROM usable))
    WHERE timestamp IS NOT NULL AND close IS NOT NULL)"""

DAILY_BARS_CTE = """
daily AS (
    SELECT DISTINCT ON (symbol, trade_day) *, epoch_ms(timestamp * 1000)::DATE AS trade_day
    FROM price_bars WHERE timestamp IS NOT NULL AND isfinite(close) AND close > 0
    ORDER BY loaded_at DESC, bar_id DESC),
moves AS (
    SELECT *, row_number() OVER along AS bar_no, close / lag(close) OVER along - 1 AS daily_return
    FROM daily WINDOW along AS (PARTITION BY symbol ORDER BY trade_day))"""

FLAT_BARS_TEMPLATE = f"""
SELECT *, strftime(epoch_ms(timestamp * 1000), '%d-%m-%Y') AS date FROM (
    SELECT {{keep}}, {_UNNEST_QUOTE_SQL}
    FROM (SELECT *, unnest(quotes) AS q FROM {{documents}})
    WHERE len(times) + len(q.close) + len(q.high) + len(q.low) + len(q.open) + len(q.volume) IS NOT NULL)
"""

_STORED_DOCUMENTS_SQL = "(SELECT symbol, timestamp AS times, indicators.quote AS quotes FROM chart_documents)"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chart_documents")


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chart_responses")


def _load_response_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    responses_df = _load_responses(spark, data_dir)
    return [
        filter_time_range(responses_df, "fetched_at", *bounds)
        for bounds in pairwise(BATCH_BOUNDS)
    ]


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "price_bars")


def flatten_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored chart documents to one row per bar."""
    return documents.flatten_prices(_load_documents(spark, data_dir))


def flatten_price_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as JSON, flatten them and export to CSV, returning the same bars as ``flatten_prices``."""
    scratch_dir = generate_scratch_path(spark, "flatten")
    write_json(_load_documents(spark, data_dir), f"{scratch_dir}/documents")
    return loads.export_prices(
        spark,
        f"{scratch_dir}/documents",
        f"{scratch_dir}/export",
        symbol_member="symbol",
    )


FLAT_DOCUMENTS_SQL = FLAT_BARS_TEMPLATE.format(
    keep="symbol", documents=_STORED_DOCUMENTS_SQL
)


def flatten_incomplete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each quote to one row per array index, including quotes with a missing array."""
    return documents.flatten_incomplete(_load_documents(spark, data_dir))


ALL_POSITIONS_SQL = f"""
SELECT *, list_count([timestamp, close, high, low, open, volume]) = 6 AS complete FROM (
    SELECT symbol, quote_index,
           unnest(range(greatest(len(times), len(q.close), len(q.high), len(q.low), len(q.open), len(q.volume))))::INT
           AS bar_index, {_UNNEST_QUOTE_SQL}
    FROM (SELECT *, unnest(range(len(quotes)))::INT AS quote_index, unnest(quotes) AS q FROM {_STORED_DOCUMENTS_SQL}))
"""


def audit_quote_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quotes would be dropped or padded during flattening."""
    return documents.audit_quotes(_load_documents(spark, data_dir))


QUOTE_AUDIT_SQL = f"""
WITH sized AS (
    SELECT symbol, quote_index,
           [len(times), len(q.close), len(q.high), len(q.low), len(q.open), len(q.volume)]::INT[] AS n
    FROM {_STORED_DOCUMENTS_SQL} LEFT JOIN (
        SELECT symbol, unnest(range(len(quotes)))::INT AS quote_index, unnest(quotes) AS q FROM {_STORED_DOCUMENTS_SQL}
    ) USING (symbol))
SELECT symbol, coalesce(sized.quote_index, -1) AS quote_index, n[1] AS timestamp_count, n[2] AS close_count,
       n[3] AS high_count, n[4] AS low_count, n[5] AS open_count, n[6] AS volume_count,
       CASE WHEN sized.quote_index IS NULL THEN 'no_quote' WHEN list_count(n) < 6 THEN 'missing_array'
            WHEN list_unique(n) > 1 THEN 'uneven' ELSE 'aligned' END AS finding
FROM sized
"""


def price_dates_in_exchange_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's trading date in both its exchange's time zone and UTC."""
    return documents.compute_exchange_dates(_load_documents(spark, data_dir))


EXCHANGE_DATES_SQL = """
SELECT *, strftime(timezone(zone_name, to_timestamp(timestamp)), '%d-%m-%Y') AS local_date,
       strftime(epoch_ms(timestamp * 1000), '%d-%m-%Y') AS utc_date
FROM (SELECT symbol, unnest(range(len(d.timestamp)))::INT AS bar_index, unnest(d.timestamp) AS timestamp,
             coalesce(zones.name, 'UTC') AS zone_name
      FROM chart_documents d LEFT JOIN pg_timezone_names() zones ON zones.name = meta.exchange_zone)
"""


def unwrap_chart_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw responses into documents and quarantined rows, and return the outcome of each response."""
    scratch_dir = generate_scratch_path(spark, "unwrap")
    return responses.split_responses(
        _load_responses(spark, data_dir),
        f"{scratch_dir}/documents",
        f"{scratch_dir}/quarantine",
    )


RESPONSE_OUTCOMES_SQL = rf"""
WITH {USABLE_RESPONSES_CTE}
SELECT response_id,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty' WHEN valid IS NULL THEN 'not_json'
            WHEN json_type(valid, '$.chart.result[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_result'
            WHEN symbol IS NULL THEN 'no_symbol' ELSE 'ok' END AS outcome,
       symbol, document ->> '$.meta.longName' AS long_name,
       if(symbol IS NULL, NULL, coalesce(len(times), 0))::INT AS timestamp_count,
       if(json_type(valid, '$.chart.error.code') = 'VARCHAR', valid ->> '$.chart.error.code', NULL) AS error_code
FROM parsed LEFT JOIN usable USING (response_id)
"""


def infer_chart_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw responses containing each JSON path and type, to detect schema drift."""
    return responses.infer_json_paths(_load_responses(spark, data_dir))


RESPONSE_PATHS_SQL = rf"""
WITH {USABLE_RESPONSES_CTE}
SELECT regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction' WHEN 'BIGINT' THEN 'integer'
                      WHEN 'UBIGINT' THEN 'integer' ELSE lower(node.type) END AS json_type,
       count(DISTINCT response_id) AS response_count
FROM (FROM parsed WHERE json_type(valid) = 'OBJECT'), json_tree(valid) node WHERE node.fullkey <> '$' GROUP BY 1, 2
"""


def store_documents_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the responses in two batches (January, then the rest) and return the stored documents."""
    scratch_dir = generate_scratch_path(spark, "store")
    for batch_id, batch_df in enumerate(
        _load_response_batches(spark, data_dir), start=1
    ):
        loads.store_documents(
            batch_df,
            f"{scratch_dir}/documents",
            f"{scratch_dir}/set_aside/batch={batch_id}",
        )
    return loads.read_store(spark, f"{scratch_dir}/documents")


LATEST_DOCUMENTS_SQL = f"""
WITH {USABLE_RESPONSES_CTE}
SELECT symbol, document ->> '$.meta.longName' AS long_name, coalesce(len(times), 0)::INT AS timestamp_count,
       list_max(times) AS last_timestamp, document::VARCHAR AS document
FROM newest
"""


def prices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the price table, which holds the bars from each symbol's latest response."""
    scratch_dir = generate_scratch_path(spark, "prices-load")
    warehouse = FolderTable(spark, f"{scratch_dir}/warehouse")
    loads.prices_load(_load_responses(spark, data_dir), scratch_dir, warehouse)
    return warehouse.read()


LATEST_BARS_SQL = f"WITH {USABLE_RESPONSES_CTE}" + FLAT_BARS_TEMPLATE.format(
    keep="symbol", documents="newest"
)


def export_prices_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-symbol export job on two batches, returning the same table as ``prices_load``."""
    scratch_dir = generate_scratch_path(spark, "prices-by-symbol")
    warehouse = FolderTable(spark, f"{scratch_dir}/warehouse")
    for batch_df in _load_response_batches(spark, data_dir):
        loads.prices_load_by_symbol(batch_df, scratch_dir, warehouse)
    return warehouse.read()


def load_price_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well-formed lines from every symbol's CSV exports and return the price table."""
    scratch_dir = generate_scratch_path(spark, "csv-load")
    warehouse = FolderTable(spark, f"{scratch_dir}/warehouse")
    exports.load_exports(
        load_table(spark, data_dir, "price_csv_lines"),
        warehouse,
        f"{scratch_dir}/quarantine",
    )
    return warehouse.read()


VALID_CSV_LINES_SQL = r"""
WITH split AS (
    SELECT split_part(file_path, '/', 2) AS symbol,
           [nullif(regexp_replace(part, '^"(.*)"$', '\1'), '') FOR part IN string_split(line_text, ',')[:6]] AS f,
           array_to_string(string_split(line_text, ',')[7:], ',') AS rest
    FROM price_csv_lines
    WHERE regexp_full_match(file_path, 'market/[^/]+/formatted_prices/.*\.csv') AND line_no <> 1
      AND len(string_split(line_text, ',')) >= 7)
SELECT symbol, try_cast(f[1] AS BIGINT) AS timestamp, try_cast(f[2] AS DOUBLE) AS close,
       try_cast(f[3] AS DOUBLE) AS high, try_cast(f[4] AS DOUBLE) AS low, try_cast(f[5] AS DOUBLE) AS open,
       try_cast(f[6] AS BIGINT) AS volume, nullif(if(rest[1] = '"', replace(rest[2:-2], '""', '"'), rest), '') AS date
FROM split
WHERE regexp_full_match(rest, '"([^"]|"")*"|([^",][^,]*)?')
  AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS BIGINT) IS NOT NULL
                     FOR x IN [f[1], f[6]]])
  AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR x IN f[2:5]])
"""


def locate_formatted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's CSV export in the object listing and flag it if missing or older than its document."""
    return exports.locate_exports(load_table(spark, data_dir, "stored_objects"))


EXPORT_STATUS_SQL = """
WITH objects AS (
    SELECT *, split_part(object_path, '/', 2) AS symbol,
           starts_with(object_path, 'market/' || symbol || '/formatted_prices/') AND object_path LIKE '%.csv' AS is_csv
    FROM stored_objects WHERE object_path LIKE 'market/%/%' AND symbol <> '')
SELECT symbol, count(*) FILTER (is_csv) AS csv_count, min(object_path) FILTER (is_csv) AS first_csv,
       CASE WHEN csv_count = 0 THEN 'missing'
            WHEN max(modified_at) FILTER (object_path = 'market/' || symbol || '/prices.json')
                 > max(modified_at) FILTER (is_csv) THEN 'stale'
            ELSE 'ready' END AS finding
FROM objects GROUP BY symbol
"""


def merge_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the responses in two batches (January, then the rest) and return the price history."""
    scratch_dir = generate_scratch_path(spark, "price-history")
    table = history.PriceHistory(spark, f"{scratch_dir}/bars")
    for batch_id, batch_df in enumerate(
        _load_response_batches(spark, data_dir), start=1
    ):
        table.merge(batch_df, f"{scratch_dir}/set_aside/batch={batch_id}")
    return table.read()


PRICE_HISTORY_SQL = f"""
WITH {_OBSERVED_CTE}
SELECT DISTINCT ON (symbol, timestamp) symbol, timestamp, close, high, low, open, volume, response_id
FROM observed ORDER BY fetched_at DESC, response_id DESC, place DESC
"""


def find_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing prices that the price service revised between consecutive fetches."""
    return history.find_revisions(_load_responses(spark, data_dir))


_REFETCHED_CLOSES_SQL = f"""
WITH {_OBSERVED_CTE}
SELECT symbol, timestamp, response_id, lag(response_id) OVER fetches AS previous_response_id,
       lag(close) OVER fetches AS old_close, close AS new_close
FROM (SELECT DISTINCT ON (response_id, timestamp) * FROM observed ORDER BY place DESC)
WINDOW fetches AS (PARTITION BY symbol, timestamp ORDER BY fetched_at, response_id)
QUALIFY old_close IS NOT NULL
"""
PRICE_REVISIONS_SQL = (
    f"SELECT * FROM ({_REFETCHED_CLOSES_SQL}) WHERE old_close <> new_close"
)


def find_restated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches that restated a symbol's entire price history, with the adjustment ratio."""
    return history.find_restatements(_load_responses(spark, data_dir))


RESTATED_HISTORIES_SQL = f"""
SELECT symbol, response_id, count(*) AS compared_bars, count(change) AS restated_bars, median(change) AS ratio
FROM (SELECT *, if(old_close <> new_close AND new_close > 0, old_close / new_close, NULL) AS change
      FROM ({_REFETCHED_CLOSES_SQL}))
GROUP BY ALL HAVING restated_bars >= greatest(5, 0.8::DOUBLE * compared_bars)
"""


def rescale_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's closing prices adjusted for restatements, alongside the raw values."""
    return history.rescale_history(
        _load_responses(spark, data_dir), generate_scratch_path(spark, "rescaled")
    )


RESCALED_HISTORY_SQL = f"""
WITH {_OBSERVED_CTE},
closes AS (
    SELECT *, close / lag(close) OVER (PARTITION BY symbol, timestamp ORDER BY fetched_at, response_id) AS quotient
    FROM (SELECT DISTINCT ON (response_id, timestamp) * FROM observed WHERE isfinite(close) AND close > 0
          ORDER BY place DESC)),
restatements AS (
    SELECT symbol, fetched_at, response_id, ratio
    FROM (SELECT *, median(quotient) OVER (PARTITION BY response_id) AS ratio FROM closes)
    WHERE abs(ratio - 1) > 0.02 GROUP BY ALL
    HAVING count(*) FILTER (abs(quotient - ratio) <= 0.01 * ratio) >= greatest(5, count(quotient) // 2 + 1))
SELECT bar.symbol, timestamp, bar.response_id, close, coalesce(product(ratio), 1) AS factor,
       close * factor AS adjusted_close
FROM (SELECT DISTINCT ON (symbol, timestamp) * FROM closes ORDER BY fetched_at DESC, response_id DESC) bar
LEFT JOIN restatements later ON later.symbol = bar.symbol
    AND (later.fetched_at, later.response_id) > (bar.fetched_at, bar.response_id)
GROUP BY bar.symbol, timestamp, bar.response_id, close
"""


def dedupe_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated price table, keeping the most recently loaded bar per symbol and day."""
    scratch_dir = generate_scratch_path(spark, "dedupe")
    return bars.dedupe_bars(
        _bars(spark, data_dir), f"{scratch_dir}/repaired", f"{scratch_dir}/set_aside"
    )


LAST_LOADED_BARS_SQL = """
SELECT DISTINCT ON (symbol, trade_day) symbol, epoch_ms(timestamp * 1000)::DATE AS trade_day, bar_id, timestamp,
       close, high, low, open, volume, count(*) OVER (PARTITION BY symbol, trade_day) AS copies
FROM price_bars WHERE timestamp IS NOT NULL ORDER BY loaded_at DESC, bar_id DESC
"""


def check_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the price table into valid and quarantined rows, and return the rejection reasons."""
    scratch_dir = generate_scratch_path(spark, "check")
    quarantined_df = bars.validate_bars(
        _bars(spark, data_dir), f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    )
    return quarantined_df.select("bar_id", "symbol", "reasons")


INVALID_BARS_SQL = """
SELECT bar_id, symbol, concat_ws(',',
           if(list_count([timestamp, volume, close, high, low, open]) < 6, 'missing_value', NULL),
           if(sound < list_count([close, high, low, open]), 'bad_price', NULL),
           if(sound = 4 AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high), 'out_of_range', NULL),
           if(volume < 0, 'negative_volume', NULL)) AS reasons
FROM (SELECT *, len([x FOR x IN [close, high, low, open] IF isfinite(x) AND x > 0]) AS sound FROM price_bars)
WHERE reasons <> ''
"""


def find_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing prices that are outliers relative to the surrounding days."""
    return analytics.find_spikes(_bars(spark, data_dir))


PRICE_SPIKES_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT symbol, trade_day, close, quantile_disc(close, 0.5) OVER around AS typical_close
FROM daily WINDOW around AS (PARTITION BY symbol ORDER BY trade_day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER around >= 3 AND (close >= 5 * typical_close OR typical_close >= 5 * close)
"""


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's closing price across missing trading days."""
    return analytics.fill_gaps(_bars(spark, data_dir))


FILLED_CLOSES_SQL = f"""
WITH {DAILY_BARS_CTE},
wanted AS (
    SELECT symbol, trade_day
    FROM (SELECT symbol, min(trade_day) AS first_day, max(trade_day) AS last_day FROM daily GROUP BY symbol)
    JOIN (SELECT DISTINCT trade_day FROM daily) ON trade_day BETWEEN first_day AND last_day)
SELECT w.symbol, w.trade_day, close, d.trade_day AS source_day, d.trade_day < w.trade_day AS filled
FROM wanted w ASOF JOIN daily d ON w.symbol = d.symbol AND w.trade_day >= d.trade_day
"""


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly open, high, low, close and volume per symbol."""
    return analytics.resample_weekly(_bars(spark, data_dir))


WEEKLY_BARS_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT symbol, date_trunc('week', trade_day)::DATE AS week_start,
       first(open ORDER BY trade_day) FILTER (isfinite(open)) AS open, max(high) FILTER (isfinite(high)) AS high,
       min(low) FILTER (isfinite(low)) AS low, last(close ORDER BY trade_day) AS close,
       coalesce(sum(volume), 0)::BIGINT AS volume, count(*)::INT AS day_count
FROM daily GROUP BY ALL
"""


def price_moving_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns with 20-bar moving averages and volatility per symbol."""
    return analytics.compute_moving_indicators(_bars(spark, data_dir))


MOVING_INDICATORS_SQL = f"""
WITH RECURSIVE {DAILY_BARS_CTE},
smoothing AS (
    SELECT symbol, bar_no, close AS smoothed_20 FROM moves WHERE bar_no = 1
    UNION ALL
    SELECT m.symbol, m.bar_no, close * 2 / 21 + smoothed_20 * 19 / 21
    FROM smoothing s JOIN moves m ON m.symbol = s.symbol AND m.bar_no = s.bar_no + 1)
SELECT symbol, trade_day, close, daily_return, if(bar_no >= 20, avg(close) OVER recent, NULL) AS average_20,
       if(bar_no > 20, stddev_samp(daily_return) OVER recent, NULL) AS volatility_20, smoothed_20
FROM moves JOIN smoothing USING (symbol, bar_no)
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_day ROWS 19 PRECEDING)
"""


def symbol_return_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's total return, highest and lowest close, and maximum drawdown."""
    return analytics.compute_return_and_drawdown(_bars(spark, data_dir))


RETURN_AND_DRAWDOWN_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT symbol, min(trade_day) AS first_day, max(trade_day) AS last_day, count(*)::INT AS day_count,
       max(close) AS highest_close, min(close) AS lowest_close,
       arg_max(close, trade_day) / arg_min(close, trade_day) - 1 AS total_return, max(1 - close / peak) AS max_drawdown
FROM (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY trade_day) AS peak FROM daily) GROUP BY symbol
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return analytics.find_top_movers(_bars(spark, data_dir))


TOP_MOVERS_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT trade_day, if(daily_return > 0, 'gain', 'loss') AS side,
       (row_number() OVER (PARTITION BY trade_day, side ORDER BY abs(daily_return) DESC, symbol))::INT AS place,
       symbol, daily_return
FROM moves WHERE daily_return <> 0 QUALIFY place <= 10
"""


def correlated_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs whose daily returns have a correlation of at least 0.8."""
    return correlation.find_correlated_pairs(_bars(spark, data_dir))


CORRELATED_PAIRS_SQL = f"""
WITH {DAILY_BARS_CTE},
eligible AS (SELECT symbol FROM moves GROUP BY symbol HAVING count(*) >= 100 AND bool_or(daily_return <> 0)),
dense AS (
    SELECT symbol, trade_day, coalesce(ln(1 + daily_return), 0) AS change
    FROM (FROM eligible, (SELECT DISTINCT trade_day FROM daily)) LEFT JOIN moves USING (symbol, trade_day))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, corr(a.change, b.change) AS correlation
FROM dense a JOIN dense b ON a.trade_day = b.trade_day AND a.symbol < b.symbol GROUP BY ALL HAVING correlation >= 0.8
"""
