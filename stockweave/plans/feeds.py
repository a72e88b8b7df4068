"""Jobs over the landed vendor responses."""

from __future__ import annotations

from stockweave.operators import health
from stockweave.plans.common import tables
from stockweave.sources import responses as R


def unwrap_responses(spark, base):
    """Every usable quote-vendor response as one row per record."""
    return R.unwrap_responses(tables(spark, base).provider_responses)


def latest_per_symbol(spark, base):
    """The winning record per run, vendor and symbol."""
    return R.latest_per_symbol(tables(spark, base).provider_responses)


def primary_quotes(spark, base):
    """Primary-vendor quotes with aliases resolved, per run and symbol."""
    out = R.primary_quotes(tables(spark, base).provider_responses)
    return out.drop("seq", "pos")


def fallback_quotes(spark, base):
    """Fallback-vendor quotes read from text numbers, per run and symbol."""
    return R.fallback_quotes(tables(spark, base).provider_responses).drop("record", "seq", "pos")


def company_profiles(spark, base, single_lookup: bool = False):
    """Company profiles per run and symbol."""
    return R.company_profiles(tables(spark, base).provider_responses, single_lookup).drop("record", "seq", "pos")


def candidate_symbols(spark, base):
    """The ordered candidate list of each screen run."""
    return R.candidate_symbols(tables(spark, base).provider_responses)


def clean_numeric_columns(spark, base):
    """Every text number of every fallback record with its lenient reading."""
    return R.clean_numeric_columns(tables(spark, base).provider_responses)


def daily_bars(spark, base):
    """One bar per trade date and symbol from the whole-market pages."""
    return R.daily_bars(tables(spark, base).provider_responses).drop("record")


def ticker_listings(spark, base, max_pages: int | None = None):
    """Listing records of every ticker-sync run up to its first failed page."""
    return R.ticker_listings(tables(spark, base).provider_responses, max_pages)


def provider_health(spark, base, threshold: int = health.BREAKER_THRESHOLD):
    """Consecutive failures per run and vendor, with the breaker flag."""
    return health.provider_health(tables(spark, base).provider_responses, threshold)


def run_latency(spark, base):
    """How long each run waited for each vendor, with retries and failed calls."""
    return health.run_latency(tables(spark, base).provider_responses)


# Reference SQL (DuckDB dialect) for the response jobs, used by the tests as an independent
# statement of each result over the same tables. JSON text columns compare parsed.
_USABLE_SQL = "http_status BETWEEN 200 AND 299 AND json_valid(body)"

UNWRAP_RESPONSES_SQL = f"""
WITH lists AS (
  SELECT seq, run_id, provider,
    CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$')
         WHEN provider = 'primary' AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
         WHEN provider = 'primary' AND json_type(body, '$.quotes') = 'ARRAY' THEN json_extract(body, '$.quotes')
         WHEN provider = 'fallback' AND json_type(body) = 'OBJECT' THEN json_array(json_extract(body, '$')) END AS arr
  FROM provider_responses
  WHERE provider IN ('primary', 'fallback', 'profile', 'candidates') AND {_USABLE_SQL}),
idx AS (SELECT seq, run_id, provider, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos
        FROM lists WHERE arr IS NOT NULL)
SELECT seq, run_id, provider, CAST(pos AS INT) AS pos, CAST(json_extract(arr, '$[' || pos || ']') AS VARCHAR) AS record
FROM idx WHERE json_type(json_extract(arr, '$[' || pos || ']')) = 'OBJECT'"""

_QUOTE_RECORDS_SQL = f"""
SELECT *, json_extract_string(record, '$.symbol') AS symbol FROM ({UNWRAP_RESPONSES_SQL})
WHERE provider IN ('primary', 'fallback', 'profile')"""

_WINNERS_SQL = f"""
SELECT * FROM ({_QUOTE_RECORDS_SQL}) WHERE symbol IS NOT NULL AND symbol <> ''
QUALIFY row_number() OVER (PARTITION BY run_id, provider, symbol ORDER BY seq DESC, pos DESC) = 1"""

LATEST_PER_SYMBOL_SQL = f"SELECT run_id, provider, symbol, seq, pos FROM ({_WINNERS_SQL})"


def _num(member: str) -> str:
    return (f"CASE WHEN json_type(record, '$.\"{member}\"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract(record, '$.\"{member}\"') AS DOUBLE) END")


def _text(member: str) -> str:
    return f"json_extract_string(record, '$.\"{member}\"')"


PRIMARY_QUOTES_SQL = f"""
SELECT run_id, symbol, coalesce({_text('name')}, {_text('longName')}, {_text('shortName')}) AS name,
  {_num('price')} AS price, {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
  coalesce({_num('change_percent')}, {_num('changePercent')}) AS change_percent,
  coalesce({_num('previousClose')}, {_num('previous_close')}) AS previous_close,
  {_num('volume')} AS volume, coalesce({_num('averageVolume')}, {_num('average_volume')}) AS average_volume,
  {_num('relative_volume')} AS relative_volume, coalesce({_num('market_cap')}, {_num('marketCap')}) AS market_cap,
  coalesce({_num('shares_float')}, {_num('sharesOutstanding')}) AS shares_float, record
FROM ({_WINNERS_SQL}) WHERE provider = 'primary'"""

COMPANY_PROFILE_RECORDS_SQL = f"""
SELECT run_id, symbol, {_text('companyName')} AS name, {_num('price')} AS price,
  coalesce({_num('mktCap')}, {_num('marketCap')}) AS market_cap, {_num('sharesOutstanding')} AS shares_float,
  record
FROM ({_WINNERS_SQL}) WHERE provider = 'profile'"""

CANDIDATE_SYMBOLS_SQL = f"""
WITH latest AS (
  SELECT run_id, body FROM provider_responses
  WHERE provider = 'candidates' AND {_USABLE_SQL} AND json_type(body) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1),
el AS (SELECT run_id, i, json_extract(body, '$[' || i || ']') AS e
       FROM (SELECT run_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM latest)),
s AS (SELECT run_id, i,
        CASE WHEN json_type(e, '$.symbol') = 'VARCHAR' AND json_extract_string(e, '$.symbol') <> ''
               THEN json_extract_string(e, '$.symbol')
             WHEN json_type(e, '$.ticker') = 'VARCHAR' AND json_extract_string(e, '$.ticker') <> ''
               THEN json_extract_string(e, '$.ticker') END AS symbol
      FROM el WHERE json_type(e) = 'OBJECT')
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY i) - 1 AS INT) AS pos, symbol
FROM s WHERE symbol IS NOT NULL"""

TICKER_LISTINGS_SQL = f"""
WITH latest AS (
  SELECT run_id, page, body,
    coalesce(http_status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY', false) AS ok
  FROM provider_responses WHERE provider = 'listings'
  QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY seq DESC) = 1),
kept AS (
  SELECT * FROM (
    SELECT *, bool_and(ok) OVER (PARTITION BY run_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS all_ok,
              row_number() OVER (PARTITION BY run_id ORDER BY page) - 1 AS expected
    FROM latest) WHERE all_ok AND page = expected),
el AS (SELECT run_id, page, i, json_extract(body, '$.results[' || i || ']') AS e
       FROM (SELECT run_id, page, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i
             FROM kept))
SELECT run_id, page, CAST(i AS INT) AS pos, json_extract_string(e, '$.ticker') AS ticker,
  json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.market') AS market,
  json_extract_string(e, '$.primary_exchange') AS primary_exchange, json_extract_string(e, '$.type') AS type,
  CASE WHEN json_type(e, '$.active') = 'BOOLEAN' THEN CAST(json_extract(e, '$.active') AS BOOLEAN) END AS active
FROM el"""

PROVIDER_HEALTH_SQL = """
WITH r AS (
  SELECT seq, run_id, provider,
    coalesce(NOT (http_status BETWEEN 200 AND 299 AND json_valid(body)), true) AS failed
  FROM provider_responses WHERE provider IN ('primary', 'fallback', 'profile')),
g AS (SELECT *, sum(CASE WHEN failed THEN 0 ELSE 1 END)
                  OVER (PARTITION BY run_id, provider ORDER BY seq ROWS UNBOUNDED PRECEDING) AS streak FROM r),
f AS (SELECT *, CASE WHEN failed THEN count(*) OVER (PARTITION BY run_id, provider, streak ORDER BY seq
                                                      ROWS UNBOUNDED PRECEDING) - (CASE WHEN streak > 0 THEN 1 ELSE 0 END)
                ELSE 0 END AS failures FROM g)
SELECT seq, run_id, provider, CAST(failures AS BIGINT) AS failures,
  bool_or(failures >= 10) OVER (PARTITION BY run_id, provider ORDER BY seq ROWS UNBOUNDED PRECEDING) AS tripped
FROM f"""


def _lenient(member: str) -> str:
    text = f"json_extract_string(record, '$.\"{member}\"')"
    head = f"nullif(regexp_extract({text}, '^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', 1), '')"
    value = f"TRY_CAST({head} AS DOUBLE)"
    return (f"CASE WHEN json_type(record, '$.\"{member}\"') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"AND NOT isinf({value}) AND {value} <> 0 THEN {value} END")


FALLBACK_QUOTE_RECORDS_SQL = f"""
SELECT run_id, symbol, {_text('name')} AS name, {_lenient('close')} AS price, {_lenient('open')} AS open,
  {_lenient('high')} AS high, {_lenient('low')} AS low, {_lenient('volume')} AS volume,
  {_lenient('percent_change')} AS change_percent, record
FROM ({_WINNERS_SQL}) WHERE provider = 'fallback'"""

FALLBACK_QUOTES_SQL = f"SELECT * EXCLUDE (record) FROM ({FALLBACK_QUOTE_RECORDS_SQL})"
COMPANY_PROFILES_SQL = f"SELECT * EXCLUDE (record) FROM ({COMPANY_PROFILE_RECORDS_SQL})"

RUN_LATENCY_SQL = """
WITH calls AS (
  SELECT *, http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 OR body IS NULL OR NOT json_valid(body) AS failed FROM provider_responses),
ordered AS (
  SELECT *, lag(failed) OVER (PARTITION BY run_id, provider, requested_symbols, trade_date, page ORDER BY seq) AS after_failure FROM calls)
SELECT run_id, provider, count(*) AS responses, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
  (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS elapsed_seconds,
  count(*) FILTER (WHERE after_failure) AS retries, count(*) FILTER (WHERE failed) AS failed_calls
FROM ordered GROUP BY run_id, provider"""
