"""Shared SQL fragments. DuckDB has no distribution functions, so tail probabilities are computed numerically."""


def normal_tail_sql(z: str) -> str:
    """Build SQL for P(|Z| >= |z|), using a power series for |z| < 3 and Craig's integral otherwise."""
    term = (
        f"pow(abs({z}), 2 * i + 1) * exp(i * ln(2) + lgamma(i + 1) - lgamma(2 * i + 2))"
    )
    series = f"1 - sqrt(2 / pi()) * exp(-pow({z}, 2) / 2) * list_sum([{term} for i in range(40)])"
    integral = f"list_avg([exp(-pow(({z}) / sin((i + 0.5) * pi() / 100), 2) / 2) for i in range(50)])"
    return f"(CASE WHEN abs({z}) < 3 THEN {series} ELSE {integral} END)"


def t_tail_sql(t: str, dof: str) -> str:
    """Build SQL for P(|T| >= |t|), integrating upwards from the angle atan(|t| / sqrt(dof)) with Simpson's rule."""
    start = f"atan(abs({t}) / sqrt({dof}))"
    step = f"(least(pi() / 2 - {start}, 12 / sqrt({dof})) / 2000)"
    weight = "(CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)"
    area = f"list_sum([{weight} * pow(abs(cos({start} + i * {step})), {dof} - 1) for i in range(2001)]) * {step} / 3"
    return f"(2 * exp(lgamma(({dof} + 1) / 2) - lgamma(({dof}) / 2)) / sqrt(pi()) * {area})"


def zero_if_tiny_sql(value: str) -> str:
    return f"(CASE WHEN abs({value}) < 1e-12 THEN 0 ELSE {value} END)"


def assign_bins_sql(query: str) -> str:
    """Build SQL that adds the column's range and one of ten equal-width bins to each (column_name, x) row."""
    return f"""
    WITH ranges AS (
        SELECT *, min(x) OVER w - 0.5 * (min(x) OVER w = max(x) OVER w)::INT AS lo,
            max(x) OVER w + 0.5 * (min(x) OVER w = max(x) OVER w)::INT AS hi
        FROM ({query}) WHERE x IS NOT NULL WINDOW w AS (PARTITION BY column_name)
    )
    SELECT *, least(9, floor(10 * (x - lo) / (hi - lo) + 1e-9))::INT AS bin FROM ranges
    """


def histograms(query: str) -> str:
    return f"""
    SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high,
        (bin_low + bin_high) / 2 AS bin_centre, count(*) FILTER (bin = bin_no) AS n, 100 * n / count(*) AS pct
    FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM ({assign_bins_sql(query)})) GROUP BY column_name, bin_no, lo, hi
    """
