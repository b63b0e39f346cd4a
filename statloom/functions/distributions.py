"""Tail probabilities and quantiles for the hypothesis tests.

Spark has no error function or incomplete beta function, but it ships Apache Commons Math, which `reflect` calls
without leaving the JVM. The normal quantile is evaluated once per input row, so it uses native codegen expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.columns import as_column

Z_95 = 1.959963984540054

# Numerator and denominator coefficients, highest power first, of the three rational approximations to the normal
# quantile in Wichura (1988), "Algorithm AS 241".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        2.27238449892691845833e-2,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        1.51986665636164571966e-2,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        1.2426609473880784386e-3,
        2.6532189526576123093e-2,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        1.48753612908506148525e-2,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *double_args,
    )
    return F.when(double_args[0].isNotNull(), result.cast("double"))


def normal_cdf(z: Column | str) -> Column:
    """Return P(Z <= z) for a standard normal Z, with full relative precision in the lower tail."""
    return _call_special_function("Erf", "erfc", as_column(z) / -math.sqrt(2)) / 2


def normal_two_sided(z: Column | str) -> Column:
    """Return the two-sided p-value P(|Z| >= |z|) for a standard normal Z."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def normal_density(x: Column | str, mean: Column | str, sd: Column | str) -> Column:
    """Evaluate the normal probability density function at x."""
    z = F.try_divide(as_column(x) - as_column(mean), sd)
    return F.try_divide(F.exp(z * z / -2), as_column(sd) * math.sqrt(2 * math.pi))


def f_upper_tail(
    f: Column | str, numerator_df: Column | str, denominator_df: Column | str
) -> Column:
    """Return P(F >= f) for an F distribution."""
    dfn = as_column(numerator_df)
    dfd = as_column(denominator_df)
    # Cap the degrees of freedom at 1e9: the tail probability has converged, and larger values would round x to 1.
    dfd = F.when(dfd > 1e9, 1e9).otherwise(dfd)
    x = F.try_divide(dfd, dfd + dfn * as_column(f))
    return _call_special_function("Beta", "regularizedBeta", x, dfd / 2, dfn / 2)


def t_two_sided(t: Column | str, df: Column | str) -> Column:
    """Return the two-sided p-value P(|T| >= |t|) for Student's t distribution."""
    return f_upper_tail(F.pow(t, 2), F.lit(1.0), df)


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coef: acc * x + coef, poly[1:], F.lit(poly[0]))
        for poly in coefficients
    )
    return numerator / denominator


def normal_quantile(p: Column | str) -> Column:
    """Return the standard normal inverse CDF at p, or null unless 0 < p < 1."""
    p = as_column(p)
    offset = p - 0.5
    r = F.sqrt(-F.log(F.least(p, 1 - p)))
    tail_z = F.when(
        r <= 5, _evaluate_rational(r - 1.6, _NEAR_TAIL_COEFFICIENTS)
    ).otherwise(_evaluate_rational(r - 5, _FAR_TAIL_COEFFICIENTS))
    central_z = offset * _evaluate_rational(
        0.180625 - offset * offset, _CENTRAL_COEFFICIENTS
    )
    return F.when(F.abs(offset) <= 0.425, central_z).otherwise(
        F.signum(offset) * tail_z
    )


def t_critical(confidence: float, df: int) -> float:
    """Return the critical value t with P(|T| <= t) = confidence, used for a fitted model's confidence intervals."""
    if df > 10_000:
        z = NormalDist().inv_cdf((1 + confidence) / 2)
        return z + (z**3 + z) / (4 * df) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * df**2)
    # With t = sqrt(df) * tan(angle), the angle's density is proportional to cos(angle) ** (df - 1).
    nodes, weights = np.polynomial.legendre.leggauss(64)
    scale = (
        2
        * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
        / math.sqrt(math.pi)
    )
    angle = 0.0
    for _ in range(60):
        coverage = (
            scale
            * angle
            / 2
            * float(weights @ np.cos((nodes + 1) * angle / 2) ** (df - 1))
        )
        angle += (confidence - coverage) / (scale * math.cos(angle) ** (df - 1))
    return math.sqrt(df) * math.tan(angle)


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def bernoulli_log_likelihood(outcome: Column | str, log_odds: Column | str) -> Column:
    """Return the log-likelihood of a boolean outcome given its log-odds. Numerically stable for extreme log-odds."""
    neg_margin = F.when(as_column(outcome), -as_column(log_odds)).otherwise(
        as_column(log_odds)
    )
    return -(F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin))))
