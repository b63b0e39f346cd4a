"""DuckDB SQL equivalents of the housing queries."""

from statloom.plans.sql import (
    assign_bins_sql,
    histograms,
    normal_tail_sql,
    zero_if_tiny_sql,
)

_LATEST_RECORDS = """
SELECT * FROM region_metrics QUALIFY row_number() OVER (PARTITION BY metric, region_id ORDER BY row_id DESC) = 1
"""


def _unpivot_months_sql(source_sql: str) -> str:
    return rf"""
    SELECT * EXCLUDE (cell), strptime(cell, 'm%Y_%m')::DATE AS month_start
    FROM ({source_sql}) UNPIVOT (metric_value FOR cell IN (COLUMNS('^m\d{{4}}_\d\d$')))
    """


LATEST_METRIC_VALUES = _unpivot_months_sql(_LATEST_RECORDS)

_ALIGNED = f"""
WITH aligned AS (
    SELECT region_id, month_start,
        max(metric_value) FILTER (metric = 'home_value') AS home_value,
        max(metric_value) FILTER (metric = 'rent') AS rent,
        max(metric_value) FILTER (metric = 'price_to_rent') AS price_to_rent,
        max(metric_value) FILTER (metric = 'value_per_sqft') AS value_per_sqft,
        max(metric_value) FILTER (metric = 'rent_per_sqft') AS rent_per_sqft
    FROM ({LATEST_METRIC_VALUES})
    WHERE month_start >= DATE '2011-10-01'
        AND metric IN ('home_value', 'rent', 'price_to_rent', 'value_per_sqft', 'rent_per_sqft')
    GROUP BY ALL
)
SELECT aligned.*, region_name, city, state_code, county_name
FROM aligned LEFT JOIN (SELECT * FROM ({_LATEST_RECORDS}) WHERE metric = 'home_value') USING (region_id)
"""

PANEL_NULL_COUNTS = f"""
SELECT column_name, n_rows, n_null FROM (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM ({_ALIGNED}))
UNPIVOT (n_null FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
"""

FILLED_REGION_MONTHS = f"""
WITH filled AS (
    SELECT region_id, month_start, region_name, city, state_code, county_name,
        last_value(home_value IGNORE NULLS) OVER w AS home_value,
        last_value(rent IGNORE NULLS) OVER w AS rent,
        last_value(price_to_rent IGNORE NULLS) OVER w AS price_to_rent,
        value_per_sqft, rent_per_sqft
    FROM ({_ALIGNED})
    WINDOW w AS (PARTITION BY region_id ORDER BY month_start)
)
SELECT *, (count(*) OVER (PARTITION BY region_id))::INT AS months
FROM filled WHERE home_value IS NOT NULL AND rent IS NOT NULL AND region_name IS NOT NULL
"""

DAILY_MORTGAGE_RATES = """
WITH filled AS (
    SELECT *, coalesce(
        last_value(rate_pct IGNORE NULLS) OVER (ORDER BY row_id),
        last_value(rate_pct IGNORE NULLS) OVER (ORDER BY row_id DESC)) AS pct
    FROM mortgage_rates
)
SELECT rate_date, count(*) AS readings, count(*) - count(rate_pct) AS filled_readings, avg(pct) / 100 AS mort_rate
FROM filled WHERE rate_date IS NOT NULL GROUP BY ALL
"""

COUNTY_TAX_RATES = r"""
WITH respelt AS (
    SELECT row_id, sheet AS state_code,
        split_part(county_name, ',', 1).replace('St.', 'Saint').replace('city', 'City')
            .replace('Anchorage Municipality', 'Anchorage Borough') AS county_name,
        county_fip, TRY_CAST(county_avg AS DOUBLE) / 1000 AS tax_rate
    FROM county_taxes
    WHERE line_no > 3 AND county_name IS NOT NULL AND regexp_full_match(county_avg, ' *[0-9]+(\.[0-9]+)? *')
)
SELECT * EXCLUDE (row_id) FROM respelt QUALIFY row_id = min(row_id) OVER (PARTITION BY state_code, county_name)
"""

RENTAL_PANEL = f"""
WITH dated AS (
    SELECT *, last_day(month_start) - CASE isodow(last_day(month_start)) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END
        AS month_end
    FROM ({FILLED_REGION_MONTHS})
), kept AS (
    SELECT *,
        home_value / nullif(avg(home_value) OVER (PARTITION BY state_code, month_end), 0) AS size_adj,
        home_value / nullif(arg_max(home_value, month_end) OVER (PARTITION BY region_id), 0) AS time_adj,
        lag(home_value) OVER w AS last_value, lag(rent) OVER w AS last_rent
    FROM dated
    JOIN ({DAILY_MORTGAGE_RATES}) ON rate_date = month_end
    JOIN ({COUNTY_TAX_RATES}) USING (state_code, county_name)
    JOIN state_insurance USING (state_code)
    WINDOW w AS (PARTITION BY region_id ORDER BY month_end)
)
SELECT region_id, month_end, region_name, city, state_code, county_name, months, home_value, rent, price_to_rent,
    value_per_sqft, rent_per_sqft, mort_rate, tax_rate, size_adj, time_adj,
    -monthly_insurance * size_adj * time_adj AS insurance,
    home_value - last_value AS value_diff, rent - last_rent AS rent_diff,
    value_diff / nullif(last_value, 0) AS value_pct, rent_diff / nullif(last_rent, 0) AS rent_pct,
    home_value / nullif(rent, 0) AS price_to_monthly_rent
FROM kept
"""

_AMORTIZATION = f"""
WITH held AS (
    SELECT *, (row_number() OVER w)::INT AS period, first_value(home_value) OVER w AS price,
        first_value(mort_rate) OVER w / 12 AS r
    FROM ({RENTAL_PANEL}) WHERE months = 92 AND month_end >= DATE '2011-10-31'
    WINDOW w AS (PARTITION BY region_id ORDER BY month_end)
    QUALIFY first_value(month_end) OVER w = DATE '2011-10-31'
), paying AS (
    SELECT *, CASE WHEN r = 0 THEN 0.8 * price / 360 ELSE 0.8 * price * r / (1 - pow(1 + r, -360)) END AS payment
    FROM held
), owing AS (
    SELECT *, 0.8 * price * pow(1 + r, period - 1)
        - payment * CASE WHEN r = 0 THEN period - 1 ELSE (pow(1 + r, period - 1) - 1) / r END AS owed
    FROM paying
)
SELECT *, owed * r - payment AS principal, -owed * r AS interest, owed * (1 + r) - payment AS balance,
    -price * least(period, 330) / 330 AS cum_deprec, price + cum_deprec AS book_value
FROM owing
"""

MORTGAGE_SCHEDULE = f"""
SELECT region_id, month_end, period, price, principal, interest, balance, cum_deprec, book_value FROM ({_AMORTIZATION})
"""

RENTAL_CASH_FLOWS = f"""
SELECT region_id, month_end, period, region_name, state_code, home_value,
    rent * 11 / 12 AS gross_rent, -0.08 * gross_rent AS mgmt_fee, -250 * size_adj AS upkeep,
    -0.8 * home_value * tax_rate / 12 AS taxes,
    gross_rent + mgmt_fee + upkeep + taxes + interest + insurance AS net_cf,
    0.94 * home_value - book_value AS gain,
    0.25 * (gain + CASE WHEN gain > 0 THEN 0.25 * cum_deprec ELSE 0 END) AS gain_tax,
    0.94 * home_value - balance - gain_tax AS proceeds, proceeds + net_cf AS cf_with_sale
FROM ({_AMORTIZATION})
"""

_SCREEN = """
SELECT region_id, region_name, state_code, count(net_cf) AS n, avg(net_cf) AS mean_net_cf,
    stddev_samp(net_cf) AS sd_net_cf, arg_max(home_value, month_end) AS last_home_value
FROM flows WHERE state_code IN ('CA', 'CO', 'DC', 'FL', 'GA', 'MN', 'MS', 'TN')
GROUP BY ALL HAVING mean_net_cf >= 100 AND last_home_value <= 300000
"""

RENTAL_SCREEN = f"WITH flows AS ({RENTAL_CASH_FLOWS}) {_SCREEN}"


def _screened_group_stats_sql(group_col: str) -> str:
    return f"""
    WITH flows AS MATERIALIZED ({RENTAL_CASH_FLOWS})
    SELECT {group_col} AS name, count(net_cf) AS n, avg(net_cf) AS mean, var_samp(net_cf) AS variance
    FROM flows WHERE region_id IN (SELECT region_id FROM ({_SCREEN})) GROUP BY ALL
    """


REGION_CASH_FLOW_TESTS = f"""
WITH names AS MATERIALIZED ({_screened_group_stats_sql("region_name")}), pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, a.mean - b.mean AS mean_diff,
        sqrt(a.variance / a.n + b.variance / b.n) AS std_error, mean_diff / nullif(std_error, 0) AS z
    FROM names a JOIN names b ON a.name < b.name
), tested AS (SELECT *, {normal_tail_sql("z")} AS p FROM pairs)
SELECT * EXCLUDE (p), {zero_if_tiny_sql("p")} AS p_value,
    count(*) OVER () / (SELECT count(*) FROM pairs) AS significant_share
FROM tested WHERE p < 0.01
"""

STATE_CASH_FLOW_TESTS = f"""
WITH states AS MATERIALIZED ({_screened_group_stats_sql("state_code")}), pairs AS (
    SELECT a.name AS state_a, b.name AS state_b, a.mean AS mean_a, b.mean AS mean_b,
        sqrt(a.variance / 92 + b.variance / 92) AS std_error, abs(a.mean - b.mean) / nullif(std_error, 0) AS z
    FROM states a JOIN states b ON a.name < b.name
), tested AS (SELECT *, {normal_tail_sql("z")} AS p FROM pairs)
SELECT * EXCLUDE (p), {zero_if_tiny_sql("p")} AS p_value, coalesce(p < 0.01, false) AS rejected FROM tested
"""

RATIO_BAND_TREND = f"""
WITH bands AS (
    SELECT CASE WHEN price_to_rent <= 8.42 THEN 'low' WHEN price_to_rent <= 20.3 THEN 'average'
            WHEN price_to_rent <= 32.18 THEN 'high' ELSE 'luxury' END AS band,
        month_end, count(*) AS regions, avg(price_to_rent) AS mean_ratio
    FROM ({RENTAL_PANEL}) WHERE price_to_rent > 0 GROUP BY ALL
), changes AS (
    SELECT *, mean_ratio / lag(mean_ratio) OVER (PARTITION BY band ORDER BY month_end) - 1 AS change FROM bands
), totals AS (SELECT *, sum(change) OVER (PARTITION BY band ORDER BY month_end) AS total FROM changes)
SELECT * EXCLUDE (change, total), {zero_if_tiny_sql("change")} AS pct_change, {zero_if_tiny_sql("total")} AS cum_change
FROM totals
"""

_LATEST_MONTH = (
    f"SELECT * FROM ({RENTAL_PANEL}) QUALIFY month_end = max(month_end) OVER ()"
)

LATEST_MARKET_COVERAGE = f"""
SELECT state_code, city, month_end, count(*) AS regions,
    (sum(count(*)) OVER (PARTITION BY state_code))::BIGINT AS state_regions,
    sum(count(*)) OVER (PARTITION BY state_code) / sum(count(*)) OVER () AS state_share,
    count(*) FILTER (rent_per_sqft >= 6 AND value_per_sqft <= 1100) AS outlier_regions
FROM ({_LATEST_MONTH}) GROUP BY state_code, city, month_end
"""

MARKET_INDICATOR_SNAPSHOT = f"""
WITH cells AS (
    SELECT region_id, region_name, state_code,
        list_position(['sale_count', 'days_on_market', 'price_cut_pct'], metric) AS slot,
        CASE WHEN metric = 'sale_count' THEN m2018_12 ELSE m2019_05 END AS cell
    FROM ({_LATEST_RECORDS})
)
SELECT region_id, first(region_name ORDER BY slot) AS region_name, first(state_code ORDER BY slot) AS state_code,
    max(cell) FILTER (slot = 1) AS sale_count, max(cell) FILTER (slot = 2) AS days_on_market,
    max(cell) FILTER (slot = 3) AS price_cut_pct
FROM cells WHERE slot > 0 AND cell IS NOT NULL GROUP BY region_id
"""

METRIC_REFRESH_MERGE = f"""
WITH applied AS (
    SELECT *, metric_value <> lag(metric_value) OVER (PARTITION BY metric, region_id, month_start ORDER BY row_id)
        AS changed
    FROM ({_unpivot_months_sql("SELECT * FROM region_metrics")})
)
SELECT metric, region_id, month_start, arg_max(metric_value, row_id) AS metric_value, max(row_id) AS source_row_id,
    (count(*) FILTER (changed))::INT AS revisions
FROM applied GROUP BY metric, region_id, month_start
"""

TREND_LINES = f"""
SELECT region_id, count(*) AS n,
    CASE WHEN count(DISTINCT home_value) > 1 THEN regr_slope(rent, home_value) END AS slope,
    avg(rent) - slope * avg(home_value) AS intercept,
    CASE WHEN count(DISTINCT home_value) > 1 AND count(DISTINCT rent) > 1 THEN pow(corr(rent, home_value), 2) END AS r2
FROM ({FILLED_REGION_MONTHS}) GROUP BY region_id
"""

RATIO_HISTOGRAM = histograms(
    f"SELECT 'price_to_rent' AS column_name, price_to_rent AS x FROM ({RENTAL_PANEL})"
)

RENT_OUTLIER_REGIONS = f"""
SELECT region_id, region_name, city, state_code, count(*) AS outlier_months,
    min(month_end) AS first_month, max(month_end) AS last_month,
    avg(rent_per_sqft) AS mean_rent_per_sqft, avg(value_per_sqft) AS mean_value_per_sqft
FROM ({RENTAL_PANEL}) WHERE rent_per_sqft >= 6 AND value_per_sqft <= 1100 GROUP BY ALL
"""

_METRICS = """(
    'home_value', 'rent', 'price_to_rent', 'value_per_sqft', 'rent_per_sqft',
    'sale_count', 'days_on_market', 'price_cut_pct'
)"""

STATE_METRIC_MEANS = f"""
SELECT * FROM (
    SELECT state_code, month_start, metric, metric_value FROM ({LATEST_METRIC_VALUES})
    WHERE state_code IS NOT NULL AND metric IN {_METRICS}
) PIVOT (avg(metric_value) FOR metric IN {_METRICS})
"""

_SCATTER_VALUES = f"""
WITH panel AS MATERIALIZED (
    SELECT region_id, month_end, city, county_name, state_code, metro, tax_rate, price_to_rent FROM ({RENTAL_PANEL})
    JOIN (SELECT region_id, translate(metro, '/-.', '__') AS metro FROM ({_LATEST_RECORDS}) WHERE metric = 'home_value')
    USING (region_id)
)
SELECT region_id, month_end, column_name, x FROM panel UNPIVOT (x FOR column_name IN (tax_rate, price_to_rent))
UNION ALL
SELECT region_id, month_end, column_name,
    if(name IS NULL, -1, dense_rank() OVER (PARTITION BY column_name ORDER BY name NULLS LAST) - 1)
FROM panel UNPIVOT INCLUDE NULLS (name FOR column_name IN (city, county_name, state_code, metro))
"""

MARKET_SCATTER_MATRIX = f"""
WITH cells AS MATERIALIZED ({assign_bins_sql(_SCATTER_VALUES)})
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM cells a JOIN cells b USING (region_id, month_end) WHERE a.column_name < b.column_name GROUP BY ALL
"""
