"""Ordinary least squares (OLS) regression with standard diagnostics.

A single pass aggregates the rows into means and covariances. Any model over those columns, including nested models,
is then fitted from that small matrix, and per-row diagnostics are column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, linear_combination, zero_if_tiny
from statloom.functions.distributions import (
    f_upper_tail,
    normal_quantile,
    t_critical,
    t_two_sided,
)
from statloom.operators import moments
from statloom.operators.joins import with_group_aggregates
from statloom.operators.ordered import number_rows
from statloom.workspace import create_local_df

# Variance ratios below this tolerance are indistinguishable from rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit with an intercept."""

    response: str
    predictors: tuple[str, ...]
    n: int
    intercept: float
    slopes: np.ndarray
    centre: np.ndarray
    whitening: np.ndarray
    """W such that W @ W.T is the inverse of the centred predictors' cross-product matrix."""
    rss: float
    ess: float

    @property
    def residual_df(self) -> int:
        return self.n - len(self.predictors) - 1

    @property
    def error_variance(self) -> float:
        return self.rss / self.residual_df

    @property
    def r2(self) -> float:
        return self.ess / (self.ess + self.rss)

    @property
    def f(self) -> float:
        return self.ess / len(self.predictors) / self.error_variance

    @property
    def log_likelihood(self) -> float:
        return -self.n / 2 * (math.log(2 * math.pi * self.rss / self.n) + 1)

    def terms(self) -> list[tuple[str, float, float]]:
        """Return (name, coefficient, standard error) for the intercept and each predictor."""
        scales = [
            1 / self.n + np.sum((self.centre @ self.whitening) ** 2),
            *np.sum(self.whitening**2, axis=1),
        ]
        std_errors = [math.sqrt(self.error_variance * scale) for scale in scales]
        return list(
            zip(
                ["intercept", *self.predictors],
                [self.intercept, *self.slopes.tolist()],
                std_errors,
            )
        )

    def applies(self) -> Column:
        """Return true where the response and all predictors are non-null."""
        return all_present(self.response, *self.predictors)

    def fitted(self) -> Column:
        return linear_combination(self.intercept, self.slopes.tolist(), self.predictors)

    def leverage(self) -> Column:
        """Return the row's diagonal element of the hat matrix."""
        centred = [
            F.col(name) - mean
            for name, mean in zip(self.predictors, self.centre.tolist())
        ]
        return sum(
            (
                linear_combination(0.0, axis, centred) ** 2
                for axis in self.whitening.T.tolist()
            ),
            1 / self.n,
        )


@dataclass(frozen=True)
class CrossProducts:
    """The count, means and centred cross products of a set of columns, over rows where all are non-null."""

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> CrossProducts:
        pairs = list(combinations_with_replacement(columns, 2))
        covariances = [
            moments.variance(x, sample=False) if x == y else F.covar_pop(x, y)
            for x, y in pairs
        ]
        aggs = (
            F.count("*"),
            F.array(*[F.avg(F.col(c).cast("double")) for c in columns]),
            F.array(*covariances),
        )
        n, means, upper_triangle = df.filter(all_present(*columns)).agg(*aggs).first()
        products = np.zeros((len(columns), len(columns)))
        products[np.triu_indices(len(columns))] = (
            np.array(upper_triangle, dtype=float) * n
        )
        return cls(
            tuple(columns),
            n,
            np.array(means, dtype=float),
            products + np.triu(products, 1).T,
        )

    def fit(self, response: str, predictors: Sequence[str]) -> LinearFit | None:
        """Regress the response on the predictors. Return None if the fit is not unique or has no residual variance."""
        y = self.columns.index(response)
        x = [self.columns.index(name) for name in predictors]
        scale = np.sqrt(np.diag(self.products)[x])
        if (
            self.n <= len(x) + 1
            or not np.isfinite(self.products).all()
            or not scale.all()
        ):
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.products[np.ix_(x, x)] / np.outer(scale, scale)
        )
        if eigenvalues[0] < _EPSILON:
            return None
        whitening = eigenvectors / np.sqrt(eigenvalues) / scale[:, None]
        projection = whitening.T @ self.products[x, y]
        tss = float(self.products[y, y])
        ess = float(projection @ projection)
        if tss - ess <= _EPSILON * tss:
            return None
        slopes = whitening @ projection
        intercept = float(self.means[y] - self.means[x] @ slopes)
        return LinearFit(
            response,
            tuple(predictors),
            self.n,
            intercept,
            slopes,
            self.means[x],
            whitening,
            rss=tss - ess,
            ess=ess,
        )


def fit_ols(
    df: DataFrame, response: str, predictors: Sequence[str]
) -> LinearFit | None:
    """Fit an OLS model on the rows where the response and all predictors are non-null."""
    return CrossProducts.of(df, [response, *predictors]).fit(response, predictors)


def coefficient_table(
    spark: SparkSession, fit: LinearFit | None, confidence: float = 0.95
) -> DataFrame:
    """Return each term's estimate, standard error, t, p-value and CI, with n, r2 and f. Empty if `fit` is None."""
    rows = []
    if fit:
        t_crit = t_critical(confidence, fit.residual_df)
        rows = [
            (
                term,
                coef,
                stderr,
                coef / stderr,
                coef - t_crit * stderr,
                coef + t_crit * stderr,
                fit.n,
                fit.r2,
                fit.f,
            )
            for term, coef, stderr in fit.terms()
        ]
    estimate_schema = "term string, coefficient double, std_error double, t double"
    coef_df = create_local_df(
        spark,
        rows,
        f"{estimate_schema}, ci_low double, ci_high double, n bigint, r2 double, f double",
    )
    p_value = zero_if_tiny(t_two_sided("t", F.col("n") - len(rows))).alias("p_value")
    return coef_df.select(*coef_df.columns[:4], p_value, *coef_df.columns[4:])


def compare_nested(
    df: DataFrame, response: str, predictor_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return goodness of fit and a partial F-test as each predictor set is added. All models use the same rows."""
    predictors = [name for names in predictor_sets for name in names]
    products = CrossProducts.of(df, [response, *predictors])
    fits = [
        products.fit(response, predictors[:k])
        for k in np.cumsum([len(names) for names in predictor_sets])
    ]
    rows = []
    for fit, previous_fit in zip(fits, [None, *fits]) if all(fits) else ():
        k, n, log_likelihood = len(fit.predictors), fit.n, fit.log_likelihood
        num_added = k - len(previous_fit.predictors) if previous_fit else None
        nested_f = (
            max(previous_fit.rss - fit.rss, 0.0) / num_added / fit.error_variance
            if previous_fit
            else None
        )
        adj_r2 = 1 - (1 - fit.r2) * (n - 1) / fit.residual_df
        aic = 2 * (k + 1) - 2 * log_likelihood
        bic = math.log(n) * (k + 1) - 2 * log_likelihood
        rows.append(
            (
                k,
                n,
                num_added,
                fit.rss,
                fit.ess,
                fit.r2,
                adj_r2,
                fit.f,
                log_likelihood,
                aic,
                bic,
                nested_f,
            )
        )
    metric_cols = (
        "rss",
        "ess",
        "r2",
        "adj_r2",
        "f",
        "log_likelihood",
        "aic",
        "bic",
        "nested_f",
    )
    schema = "k int, n bigint, added int, " + ", ".join(
        f"{name} double" for name in metric_cols
    )
    metrics_df = create_local_df(df.sparkSession, rows, schema)
    nested_p = f_upper_tail("nested_f", "added", F.col("n") - F.col("k") - 1)
    return metrics_df.withColumn("nested_p", zero_if_tiny(nested_p)).drop("added")


def influence(df: DataFrame, key: str, fit: LinearFit | None) -> DataFrame:
    """Return each row's fitted value, residuals, leverage and Cook's distance. `studentized` is leave-one-out."""
    metric_cols = (
        "fitted",
        "residual",
        "scaled_residual",
        "leverage",
        "studentized",
        "cooks_distance",
    )
    if fit is None:
        return df.select(
            key, *[F.lit(None).cast("double").alias(name) for name in metric_cols]
        ).limit(0)
    residual = F.col(fit.response) - F.col("fitted")
    scaled_residual = residual / math.sqrt(fit.error_variance)
    one_minus_leverage = F.when(1 - F.col("leverage") > _EPSILON, 1 - F.col("leverage"))
    internally_studentized = scaled_residual / F.sqrt(one_minus_leverage)
    loo_rss_ratio = 1 - internally_studentized**2 / fit.residual_df
    studentized = F.when(
        loo_rss_ratio > _EPSILON,
        internally_studentized * F.sqrt((1 - 1 / fit.residual_df) / loo_rss_ratio),
    )
    cooks_distance = (
        internally_studentized**2
        * F.col("leverage")
        / (one_minus_leverage * (len(fit.predictors) + 1))
    )
    fitted_df = df.filter(fit.applies()).withColumns(
        {"fitted": fit.fitted(), "leverage": fit.leverage()}
    )
    return fitted_df.select(
        key,
        "fitted",
        residual,
        scaled_residual,
        "leverage",
        studentized,
        cooks_distance,
    ).toDF(key, *metric_cols)


def residual_quantiles(df: DataFrame, key: str, fit: LinearFit | None) -> DataFrame:
    """Return normal Q-Q plot data for the standardised residuals, with their skewness and kurtosis (3 if normal)."""
    if fit is None:
        schema = "place bigint, sample_quantile double, normal_quantile double, skewness double, kurtosis double"
        return create_local_df(df.sparkSession, [], schema)
    standardised = (F.col(fit.response) - fit.fitted()) / math.sqrt(fit.rss / fit.n)
    residuals_df = df.filter(fit.applies()).select(
        key, standardised.alias("sample_quantile")
    )
    ranked_df = number_rows(residuals_df, ["sample_quantile", key]).withColumn(
        "level", F.col("place") / (fit.n + 1)
    )
    moment_aggs = {
        "skewness": F.avg(F.pow("sample_quantile", 3)),
        "kurtosis": F.avg(F.pow("sample_quantile", 4)),
    }
    expected = normal_quantile("level").alias("normal_quantile")
    return with_group_aggregates(ranked_df, **moment_aggs).select(
        "place", "sample_quantile", expected, *moment_aggs
    )


def trend_lines(df: DataFrame, by: Sequence[str], y: str, x: str) -> DataFrame:
    """Fit a least-squares line per group. Constant x gives null estimates; constant y gives slope 0 and null r2."""
    x_varies = ~moments.is_constant(x)
    y_is_constant = moments.is_constant(y)
    covariance = F.covar_pop(x, y)
    slope = F.when(x_varies & y_is_constant, 0.0).when(
        x_varies, F.try_divide(covariance, F.var_pop(x))
    )
    return (
        df.filter(all_present(x, y))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            slope.alias("slope"),
            (moments.mean(y) - slope * F.avg(x)).alias("intercept"),
            F.when(
                x_varies & ~y_is_constant,
                F.try_divide(covariance**2, F.var_pop(x) * F.var_pop(y)),
            ).alias("r2"),
        )
    )
