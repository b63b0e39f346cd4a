"""DuckDB SQL equivalents of the funding queries."""

from statloom.plans.sql import assign_bins_sql, normal_tail_sql, zero_if_tiny_sql


def _parse_date_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '\d{{4}}/\d\d/\d\d|\d{{4}}-\d\d-\d\d') AND {column} NOT LIKE '0000%'
        THEN TRY_CAST(replace({column}, '/', '-') AS DATE) END AS {column}"""


def _repeat_per_round(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(k=k) for k in range(1, 15))


_COMPANY_JOIN_CONDITION = " AND ".join(
    f"c.company_{name} IS NOT DISTINCT FROM a.company_{name}"
    for name in (
        "permalink",
        "name",
        "category_code",
        "country_code",
        "state_code",
        "region",
        "city",
    )
)

COMPANY_MASTER = f"""
WITH candidates AS (
    SELECT c.*, a.acquirer_name, a.acquired_at, a.price_amount, a.row_id AS deal_id, 1 AS list_no,
        CASE WHEN a.row_id IS NULL THEN 'companies' ELSE 'both' END AS origin
    FROM (SELECT * FROM companies QUALIFY row_id = min(row_id) OVER (PARTITION BY company_name)) c
    LEFT JOIN (SELECT *, 'acquired' AS status FROM acquisitions) a ON c.status = a.status AND {_COMPANY_JOIN_CONDITION}
    UNION ALL BY NAME
    SELECT *, 'acquired' AS status, 2 AS list_no, 'acquisitions' AS origin FROM acquisitions
)
SELECT company_name, origin, company_permalink, company_category_code, company_region, status, funding_rounds,
    {_parse_date_sql("founded_at")}, {_parse_date_sql("first_funding_at")}, {_parse_date_sql("last_funding_at")}, {_parse_date_sql("last_milestone_at")},
    acquirer_name, {_parse_date_sql("acquired_at")}, price_amount
FROM candidates WHERE company_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY list_no, row_id, deal_id) = 1
"""

COMPANY_ROUND_HISTORY = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS k, (funded_at - lag(funded_at) OVER w)::INT AS gap
    FROM rounds WHERE company_name IS NOT NULL
    WINDOW w AS (PARTITION BY company_name ORDER BY funded_at NULLS LAST, row_id)
)
SELECT company_name, count(*) AS n_rounds,
    max(company_name || '_' || funding_round_type || '_1') FILTER (k = 1) AS first_round_label,
    {_repeat_per_round("max(raised_amount_usd / 1e6) FILTER (k = {k}) AS rdamt_{k}")},
    {_repeat_per_round("max(funded_at) FILTER (k = {k}) AS rddt_{k}")},
    {_repeat_per_round("max(gap) FILTER (k = {k}) AS rddt_diff_{k}")}
FROM numbered GROUP BY company_name
"""

INVESTOR_ROUND_SCORES = """
WITH totals AS (
    SELECT *, CASE WHEN investor_name IS NOT NULL AND raised_amount_usd IS NOT NULL
        THEN sum(raised_amount_usd) OVER (PARTITION BY investor_name ORDER BY funded_at, row_id) END AS total
    FROM investments WHERE company_name IS NOT NULL AND funded_at IS NOT NULL
), ranks AS (
    SELECT *, count(total) OVER () AS n, CASE WHEN total IS NOT NULL
        THEN 2 * rank() OVER (ORDER BY total NULLS LAST) + count(*) OVER (PARTITION BY total) - 1 END AS twice_rank
    FROM totals
), fractions AS (
    SELECT company_name, funded_at, count(investor_name) AS investor_rows,
        1000 * sum(twice_rank) AS above, nullif(2 * max(n) * count(total), 0) AS below
    FROM ranks GROUP BY ALL
)
SELECT company_name, funded_at, (row_number() OVER (PARTITION BY company_name ORDER BY funded_at))::INT AS round_no,
    investor_rows,
    ((2 * above + below) // (2 * below) - (2 * above % (4 * below) = below)::INT) / 1000 AS score
FROM fractions
"""

COMPANY_MILESTONES = f"""
WITH master AS MATERIALIZED ({COMPANY_MASTER}), names AS (
    SELECT company_name FROM master
    UNION SELECT company_name FROM rounds
    UNION SELECT company_name FROM investments WHERE funded_at IS NOT NULL
)
SELECT company_name, coalesce(funding_rounds, 0) AS funding_rounds,
    (last_funding_at - first_funding_at)::INT AS first_to_last_fund_days,
    (acquired_at - last_funding_at)::INT AS last_to_acq_days,
    (acquired_at - founded_at)::INT AS found_to_acq_days,
    (acquired_at - first_funding_at)::INT AS first_fund_to_acq_days,
    CASE WHEN coalesce(funding_rounds, 0) = 0 THEN 0
        ELSE coalesce(first_funding_at - founded_at, (SELECT median(first_funding_at - founded_at) FROM master))
    END::DOUBLE AS found_to_fund_days
FROM names LEFT JOIN master USING (company_name) WHERE company_name IS NOT NULL
"""


def _code(column: str) -> str:
    return f"CASE WHEN {column} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END::INT"


COMPANY_FEATURES = f"""
WITH investors AS (
    SELECT company_name, {_repeat_per_round("max(score) FILTER (round_no = {k}) AS invscore_{k}")},
        {_repeat_per_round("max(investor_rows) FILTER (round_no = {k}) AS invct_{k}")}
    FROM ({INVESTOR_ROUND_SCORES}) GROUP BY company_name
), joined AS (
    SELECT * REPLACE (CASE WHEN found_to_fund_days < 0 THEN 0 ELSE found_to_fund_days END AS rddt_diff_1),
        {_repeat_per_round("coalesce(rdamt_{k}, 0)", " + ")} AS funding_total,
        {_code("company_category_code")} AS category_code, {_code("company_region")} AS region_code
    FROM ({COMPANY_MILESTONES})
    LEFT JOIN (SELECT * EXCLUDE (funding_rounds) FROM ({COMPANY_MASTER})) USING (company_name)
    LEFT JOIN ({COMPANY_ROUND_HISTORY}) USING (company_name)
    LEFT JOIN investors USING (company_name)
)
SELECT company_name, status, funding_rounds, {_repeat_per_round("invscore_{k}")}, {_repeat_per_round("invct_{k}")},
    {_repeat_per_round("rddt_diff_{k}")}, {_repeat_per_round("rdamt_{k}")}, funding_total, category_code, region_code
FROM joined WHERE NOT (funding_rounds >= 1 AND funding_total = 0)
"""

ROUND_SUMMARY = f"""
WITH long AS MATERIALIZED (
    SELECT unnest(range(1, 15)) AS round_no, nullif(unnest([{_repeat_per_round("rdamt_{k}")}]), 0) AS amount,
        nullif(unnest([{_repeat_per_round("rddt_diff_{k}::DOUBLE")}]), 0) AS gap
    FROM ({COMPANY_FEATURES})
    UNION ALL SELECT unnest(range(1, 15)), NULL, NULL
), boxes AS (
    SELECT round_no, quantile_cont(gap, 0.25) AS q1, median(gap) AS q2, quantile_cont(gap, 0.75) AS q3
    FROM long GROUP BY ALL
), marked AS (
    SELECT *, gap BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM long JOIN boxes USING (round_no)
)
SELECT round_no::INT AS round_no, count(amount) AS amount_count, avg(amount) AS mean_amount, count(gap) AS gap_count,
    max(q1) AS gap_q1, round_even(max(q2), 0) AS gap_median, max(q3) AS gap_q3,
    min(gap) FILTER (inside) AS whisker_low, max(gap) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS gap_outliers
FROM marked GROUP BY ALL
"""

FUNDING_BY_ROUND_TYPE = """
WITH types AS (
    SELECT funding_round_type, count(raised_amount_usd) AS n_amounts, avg(raised_amount_usd) / 1e6 AS mean_millions
    FROM rounds WHERE funding_round_type IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY mean_millions DESC NULLS LAST, funding_round_type))::INT AS amount_rank,
    (row_number() OVER (ORDER BY n_amounts DESC, funding_round_type))::INT AS count_rank,
    CASE WHEN funding_round_type <> 'post-ipo' THEN row_number() OVER (
        ORDER BY funding_round_type = 'post-ipo', mean_millions DESC NULLS LAST, funding_round_type)
    END::INT AS amount_rank_ex_ipo
FROM types
"""

TOP_INVESTORS = """
WITH investors AS (
    SELECT investor_name, coalesce(sum(raised_amount_usd), 0)::BIGINT AS total_usd,
        count(raised_amount_usd) AS n_amounts
    FROM investments WHERE investor_name IS NOT NULL GROUP BY ALL
)
SELECT 'amount' AS ranking, (row_number() OVER (ORDER BY total_usd DESC, investor_name))::INT AS place, *
FROM investors QUALIFY place <= 10
UNION ALL
SELECT 'frequency', (row_number() OVER (ORDER BY n_amounts DESC, investor_name))::INT AS place, *
FROM investors QUALIFY place <= 10
"""

TOP_FUNDING_REGIONS = """
WITH regions AS (
    SELECT 'company' AS side, company_region AS region_name, count(*) AS n,
        n / (SELECT count(*) FROM (SELECT DISTINCT company_name FROM companies)) AS share
    FROM companies GROUP BY company_region
    UNION ALL
    SELECT 'investor', investor_region, count(*), count(*) / (SELECT count(*) FROM investments)
    FROM investments GROUP BY investor_region
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY n DESC, region_name))::INT AS place, region_name, n, share
FROM regions WHERE region_name IS NOT NULL QUALIFY place <= 10
"""

CROSSTAB_SHARE = """
SELECT company_category_code, count(*) FILTER (status = 'operating') AS operating,
    count(*) FILTER (status = 'acquired') AS acquired, count(*) FILTER (status = 'closed') AS closed,
    count(*) FILTER (status = 'ipo') AS ipo, count(*) - operating - acquired - closed - ipo AS other_status,
    count(*) AS total, 100 * count(*) / (SELECT count(*) FROM companies) AS pct_of_total
FROM companies WHERE company_category_code IS NOT NULL GROUP BY company_category_code
"""

_VALID_FUNDING_TOTALS = """
SELECT *, TRY_CAST(funding_total_usd AS BIGINT) AS total_usd
FROM companies WHERE regexp_full_match(funding_total_usd, '[0-9]{1,18}')
"""

PAIRWISE_Z = f"""
WITH categories AS (
    SELECT company_category_code AS name, count(*) AS n, avg(total_usd) AS mean, var_samp(total_usd) AS variance
    FROM ({_VALID_FUNDING_TOTALS}) GROUP BY ALL
), pairs AS (
    SELECT a.name AS group_a, b.name AS group_b, a.n AS n_a, b.n AS n_b, a.mean - b.mean AS mean_diff,
        sqrt(a.variance / a.n + b.variance / b.n) AS std_error, mean_diff / nullif(std_error, 0) AS z
    FROM categories a JOIN categories b ON a.name < b.name
), tested AS (SELECT *, {normal_tail_sql("z")} AS p FROM pairs)
SELECT * EXCLUDE (p), {zero_if_tiny_sql("p")} AS p_value, coalesce(p < 0.01, false) AS rejected FROM tested
"""

TRIMMED_RANKING = f"""
SELECT row_number() OVER (ORDER BY total_usd, row_id) AS place, row_id, company_name, total_usd, funding_rounds
FROM ({_VALID_FUNDING_TOTALS}) QUALIFY place > 81 AND place <= count(*) OVER () - 3
"""


def _null_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, ordinal::INT AS ordinal, f[1] AS n_rows, f[1] - f[2] AS n_null,
        n_null / nullif(n_rows, 0) AS null_share, f[3] + (n_null > 0)::INT AS n_distinct
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table})
        UNPIVOT (f FOR column_name IN (COLUMNS(*)))
    JOIN (SELECT column_name, row_number() OVER () AS ordinal FROM (DESCRIBE {table})) USING (column_name)
    """


NULL_PROFILE = "UNION ALL".join(
    map(_null_profile_sql, ("companies", "acquisitions", "rounds", "investments"))
)

INVESTOR_CATEGORY_MATRIX = """
WITH backed AS (
    SELECT DISTINCT investor_name, category
    FROM investments JOIN (SELECT DISTINCT company_name, company_category_code AS category FROM companies)
        USING (company_name)
    WHERE investor_name IS NOT NULL AND category IS NOT NULL
), portfolios AS (
    SELECT investor_name, list(category) AS own, (SELECT list_sort(list(DISTINCT category)) FROM backed) AS everything
    FROM backed GROUP BY investor_name
)
SELECT investor_name, [list_contains(own, c)::INT for c in everything] AS indicators, len(own)::INT AS n_categories
FROM portfolios
"""

COMPANY_ROUND_TYPES = f"""
SELECT company_name, {", ".join(f"kinds[{k}] AS round_type_{k}" for k in range(1, 6))}
FROM (SELECT company_name, list(funding_round_type ORDER BY funded_at NULLS LAST, row_id) AS kinds
    FROM rounds WHERE company_name IS NOT NULL GROUP BY ALL)
"""

MILESTONE_QUARTILES = f"""
WITH spans AS (
    SELECT status, last_funding_at - first_funding_at AS first_to_last_fund_days,
        acquired_at - last_funding_at AS last_to_acq_days, acquired_at - founded_at AS found_to_acq_days,
        acquired_at - first_funding_at AS first_fund_to_acq_days, first_funding_at - founded_at AS found_to_fund_days
    FROM ({COMPANY_MASTER}) WHERE status IS NOT NULL
)
SELECT status, span, count(*) AS n, quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75
FROM spans UNPIVOT (x FOR span IN (COLUMNS('_days$'))) GROUP BY ALL
"""

FUNDING_RECONCILIATION = f"""
WITH recorded AS (SELECT company_name, count(*) AS n, sum(raised_amount_usd)::BIGINT AS usd FROM rounds GROUP BY ALL)
SELECT company_name, funding_rounds AS declared_rounds, total_usd AS declared_usd, coalesce(n, 0) AS recorded_rounds,
    usd AS recorded_usd, total_usd - usd AS unrecorded_usd,
    (company_name IN (SELECT company_name FROM investments WHERE investor_name IS NOT NULL) IS TRUE)::INT
        AS has_investors
FROM companies
LEFT JOIN (SELECT row_id, total_usd FROM ({_VALID_FUNDING_TOTALS})) USING (row_id)
LEFT JOIN recorded USING (company_name)
WHERE company_name IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY company_name)
"""


def _duration_histogram_sql(chart: str, company_filter: str, pair_filter: str) -> str:
    durations = f"SELECT company_name, COLUMNS('_days$')::DOUBLE FROM milestones WHERE {company_filter}"
    binned = assign_bins_sql(
        f"FROM ({durations}) UNPIVOT (x FOR column_name IN (COLUMNS('_days$')))"
    )
    return f"""
    SELECT '{chart}' AS chart, a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
        a.lo + a.bin * (a.hi - a.lo) / 10 AS low_a, b.lo + b.bin * (b.hi - b.lo) / 10 AS low_b, count(*) AS n
    FROM ({binned}) a JOIN ({binned}) b USING (company_name) WHERE {pair_filter} GROUP BY ALL
    """


_FUNDING_DURATION_CONDITION = "a.column_name = b.column_name AND a.column_name IN ('found_to_fund_days', 'first_to_last_fund_days')"

MILESTONE_DISTRIBUTIONS = f"""
WITH milestones AS MATERIALIZED ({COMPANY_MILESTONES})
SELECT *, 100 * n / sum(n) OVER (PARTITION BY chart, column_a, column_b) AS pct FROM (
    {_duration_histogram_sql("matrix", "true", "a.column_name <= b.column_name")}
    UNION ALL {_duration_histogram_sql("waited", "found_to_fund_days > 0", _FUNDING_DURATION_CONDITION)}
)
"""
