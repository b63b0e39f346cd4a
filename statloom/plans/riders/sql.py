"""DuckDB SQL equivalents of the rider queries."""

from statloom.plans.sql import (
    assign_bins_sql,
    histograms,
    normal_tail_sql,
    t_tail_sql,
    zero_if_tiny_sql,
)

_UNPIVOTED_VALUES = """
SELECT * FROM (
    SELECT rider_id, avg_dist, avg_rating_by_driver, avg_rating_of_driver, avg_surge, surge_pct,
        trips_in_first_30_days::DOUBLE AS trips_in_first_30_days, weekday_pct
    FROM (SELECT * FROM riders UNION ALL BY NAME SELECT NULL AS rider_id)
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (rider_id))))
"""

DESCRIBE_COLUMNS = f"""
SELECT column_name, count(x) AS n, sum(x) AS total, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL
"""

CORR_MATRIX = f"""
WITH cells AS ({_UNPIVOTED_VALUES})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
    CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.rider_id IS NOT DISTINCT FROM b.rider_id GROUP BY ALL
"""

HISTOGRAMS = histograms(_UNPIVOTED_VALUES)

PAIR_DENSITY = f"""
WITH binned AS ({assign_bins_sql(_UNPIVOTED_VALUES)})
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM binned a JOIN binned b ON a.rider_id = b.rider_id AND a.column_name < b.column_name GROUP BY ALL
"""

_RATINGS = """
SELECT city, phone, avg_rating_of_driver AS rating FROM riders WHERE city IS NOT NULL AND rating IS NOT NULL
"""
_CITY_STATS = f"""
SELECT city, count(*) AS n, favg(rating) AS mean, stddev_samp(rating) AS sd, min(rating) AS lo, max(rating) AS hi
FROM ({_RATINGS}) GROUP BY city
"""
_TEST_RESULT_COLUMNS = (
    f"{zero_if_tiny_sql('p')} AS p_value, coalesce(p < 0.05, false) AS rejected"
)

DENSITY_CURVES = f"""
WITH grid AS (
    SELECT *, lo + (hi - lo) * point_no / 99 AS x, (x - mean) / sd AS z, sd * pow(n, -0.2) AS width
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM ({_CITY_STATS}) WHERE lo < hi)
), kernels AS (
    SELECT city, point_no, x, z, sd, avg(exp(-pow((x - rating) / width, 2) / 2) / width / sqrt(2 * pi())) AS kernel
    FROM grid JOIN ({_RATINGS}) USING (city) GROUP BY ALL
), curves AS (
    SELECT *, exp(-z * z / 2) / sd / sqrt(2 * pi()) AS density, abs((z > 0)::INT - {normal_tail_sql("z")} / 2) AS cdf
    FROM kernels
)
SELECT city, point_no, x, {zero_if_tiny_sql("kernel")} AS kernel_density, {zero_if_tiny_sql("density")} AS normal_density,
    {zero_if_tiny_sql("cdf")} AS normal_cdf
FROM curves
"""

ONE_SAMPLE_Z = f"""
WITH tests AS (
    SELECT city, n, mean, sd, (mean - 4.5) / nullif(sd / sqrt(n), 0) AS z,
        count(*) FILTER (sd > 0 AND abs(rating - mean) > 1.96 * sd) AS abnormal
    FROM ({_CITY_STATS}) JOIN ({_RATINGS}) USING (city) GROUP BY ALL
)
SELECT city, n, mean, sd, z, {_TEST_RESULT_COLUMNS}, mean - 1.96 * sd AS normal_low, mean + 1.96 * sd AS normal_high, abnormal
FROM (SELECT *, {normal_tail_sql("z")} AS p FROM tests)
"""

TWO_SAMPLE_T = f"""
WITH arms AS (
    SELECT city, CASE WHEN phone = 'Lumo' THEN rating END AS a, CASE WHEN phone = 'Tessel' THEN rating END AS b
    FROM ({_RATINGS}) WHERE phone IN ('Lumo', 'Tessel')
), tests AS (
    SELECT city, count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
        (mean_a - mean_b) / nullif(sqrt(var_samp(a) / n_a + var_samp(b) / n_b), 0) AS t,
        greatest(n_a + n_b - 2, 1) AS df
    FROM arms GROUP BY city
)
SELECT * EXCLUDE (p, df), {_TEST_RESULT_COLUMNS} FROM (SELECT *, {t_tail_sql("t", "df")} AS p FROM tests)
"""

TWO_PROPORTION_Z = f"""
WITH arms AS (
    SELECT city, phone, count(*) AS n, avg(premium_user::INT) AS rate
    FROM riders WHERE premium_user IS NOT NULL GROUP BY ALL
), tests AS (
    SELECT city, a.n AS n_a, b.n AS n_b, a.rate AS rate_a, b.rate AS rate_b, a.rate - b.rate AS diff,
        sqrt(a.rate * (1 - a.rate) / a.n + b.rate * (1 - b.rate) / b.n) AS error, diff / nullif(error, 0) AS z
    FROM arms a JOIN arms b USING (city) WHERE a.phone = 'Lumo' AND b.phone = 'Tessel'
)
SELECT * EXCLUDE (error, p), {_TEST_RESULT_COLUMNS}, 1.959963984540054 * error AS margin,
    diff - margin AS ci_low, diff + margin AS ci_high
FROM (SELECT *, {normal_tail_sql("z")} AS p FROM tests)
"""


def _z_score_sql(column: str) -> str:
    return f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), {column} * 0)"


STANDARDIZE = f"""
SELECT rider_id, {_z_score_sql("avg_dist")} AS z_dist, {_z_score_sql("surge_pct")} AS z_surge,
    {_z_score_sql("trips_in_first_30_days")} AS z_trips, {_z_score_sql("weekday_pct")} AS z_weekday
FROM riders
"""

RIDER_FEATURES = """
SELECT rider_id, coalesce(last_trip_date >= max(last_trip_date) OVER () - 30, false)::INT AS active, avg_dist,
    coalesce(avg_rating_by_driver, (SELECT avg(avg_rating_by_driver) FROM riders)) AS avg_rating_by_driver,
    coalesce(avg_rating_of_driver, (SELECT avg(avg_rating_of_driver) FROM riders)) AS avg_rating_of_driver,
    surge_pct, avg_surge, weekday_pct, trips_in_first_30_days, coalesce(premium_user, false)::INT AS premium,
    coalesce(city LIKE '%Marrowgate%', false)::INT AS in_marrowgate,
    coalesce(city LIKE '%Veldenmoor%', false)::INT AS in_veldenmoor,
    coalesce(city LIKE '%Quill''s Ferry%', false)::INT AS in_quills_ferry,
    (phone LIKE '%Lumo%')::INT AS on_lumo, (phone LIKE '%Tessel%')::INT AS on_tessel
FROM riders WHERE phone IS NOT NULL
"""

_NARROWEST_TYPE_SQL = {
    "integer": """CASE WHEN coalesce(max(greatest(x, -1 - x)), 0) < 128 THEN 'tinyint'
        WHEN max(greatest(x, -1 - x)) < 32768 THEN 'smallint'
        WHEN max(greatest(x, -1 - x)) < 2147483648 THEN 'int' ELSE 'bigint' END""",
    "double": "CASE WHEN max(abs(coalesce(TRY_CAST(x AS FLOAT), 0) - x)) > 0.0005 THEN 'double' ELSE 'float' END",
    "text": "CASE WHEN count(DISTINCT x) + (count(x) < count(*))::INT < count(*) / 2 THEN 'category' ELSE 'string' END",
}
_NARROWED_COLUMNS = {
    ("riders", "integer"): "rider_id trips_in_first_30_days",
    (
        "riders",
        "double",
    ): "avg_dist avg_rating_by_driver avg_rating_of_driver surge_pct avg_surge weekday_pct",
    ("riders", "text"): "city phone",
    (
        "app_users",
        "integer",
    ): """object_id last_session_creation_time opted_in_to_mailing_list
        enabled_for_marketing_drip org_id invited_by_user_id""",
    ("app_users", "text"): "full_name creation_source",
}

NARROW_SCHEMA = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {_NARROWEST_TYPE_SQL[dtype]} AS narrow_type
    FROM (SELECT {column} AS x FROM {table})"""
    for (table, dtype), columns in _NARROWED_COLUMNS.items()
    for column in columns.split()
)
