"""DuckDB SQL equivalents of the feed queries."""


def _unnest_sql(array_expr: str, element_col: str, position_col: str) -> str:
    elements = f"json_extract({array_expr}, '$[*]')"
    return f"unnest({elements}) AS {element_col}, generate_subscripts({elements}, 1)::INT AS {position_col}"


def _documents_sql(condition: str) -> str:
    return f"SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM json_files WHERE feed {condition}"


_RESPONSES = _documents_sql("= 'prices'")
_EXPORTS = _documents_sql("<> 'prices'")


def _number(position: int) -> str:
    value = f"TRY_CAST(cells ->> '$[{position}]' AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


LATEST_PRICES = rf"""
WITH responses AS (SELECT *, document -> '$.dataset_data.data' AS days FROM ({_RESPONSES})), elements AS (
    SELECT subject, file_id, saved_at, {_unnest_sql("days", "cells", "place")} FROM responses
)
SELECT subject AS ticker, TRY_CAST(cells ->> '$[0]' AS DATE) AS trade_date,
    {_number(1)} AS open_price, {_number(2)} AS high_price, {_number(3)} AS low_price,
    {_number(4)} AS close_price, {_number(6)} AS volume, file_id, saved_at
FROM elements WHERE regexp_full_match(cells ->> '$[0]', '\d{{4}}-\d\d-\d\d') AND trade_date >= DATE '0001-01-01'
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY saved_at DESC, file_id DESC, place DESC) = 1
"""

PRICE_HISTORY = f"SELECT * EXCLUDE (saved_at) FROM ({LATEST_PRICES})"

PRICE_SUMMARY = f"""
WITH moves AS (
    SELECT *, year(trade_date)::INT AS trade_year, close_price - lag(close_price IGNORE NULLS)
        OVER (PARTITION BY ticker, year(trade_date) ORDER BY trade_date) AS change
    FROM ({LATEST_PRICES})
)
SELECT ticker, trade_year, count(*) AS trading_days, max(open_price) AS highest_open, min(open_price) AS lowest_open,
    max(high_price - low_price) AS widest_range, max(change) AS max_move, min(change) AS min_move,
    max(abs(change)) AS max_abs_move, avg(volume) AS mean_volume, median(volume) AS median_volume
FROM moves GROUP BY ALL
"""

_RECORDS = f"SELECT file_id, {_unnest_sql('document', 'record', 'record_no')} FROM ({_EXPORTS})"

_THEMES = f"""
WITH lists AS (SELECT *, record -> '$.mjtheme_namecode' AS themes FROM ({_RECORDS})), entries AS (
    SELECT *, theme ->> '$.code' AS theme_code, nullif(theme ->> '$.name', '') AS own_name
    FROM (SELECT *, {_unnest_sql("themes", "theme", "entry_no")} FROM lists)
), usual AS (
    SELECT theme_code, own_name AS usual_name FROM entries WHERE own_name IS NOT NULL GROUP BY theme_code, own_name
    QUALIFY row_number() OVER (PARTITION BY theme_code ORDER BY count(*) DESC, own_name) = 1
)
SELECT *, own_name IS NULL AND usual_name IS NOT NULL AS repaired FROM entries LEFT JOIN usual USING (theme_code)
"""

PROJECT_THEMES = f"""
SELECT file_id, record_no, entry_no, record ->> '$.id' AS project_id, record ->> '$.countrycode' AS countrycode,
    record ->> '$.sector1.Name' AS sector_name, theme_code, coalesce(own_name, usual_name) AS theme_name, repaired
FROM ({_THEMES})
"""

TOP_THEMES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, theme_code))::INT AS place, theme_code,
    max(usual_name) AS theme_name, count(*) AS n, count(*) FILTER (repaired) AS repaired
FROM ({_THEMES}) WHERE theme_code IS NOT NULL GROUP BY theme_code QUALIFY place <= 10
"""

TOP_PROJECT_COUNTRIES = f"""
WITH spellings AS (
    SELECT record ->> '$.countrycode' AS countrycode, record ->> '$.countryname' AS name, count(*) AS uses
    FROM ({_RECORDS}) GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY sum(uses) DESC, countrycode))::INT AS place, countrycode,
    first(name ORDER BY name IS NULL, uses DESC, name) AS countryname, sum(uses)::BIGINT AS n
FROM spellings WHERE countrycode IS NOT NULL GROUP BY countrycode QUALIFY place <= 10
"""
