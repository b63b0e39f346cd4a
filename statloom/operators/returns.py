"""Internal rate of return (IRR) for each investment after each period.

Cash flows with multiple sign changes can have several IRRs, and Newton's method alone may miss the required one,
which is the closest to zero. The net present value is a polynomial; in the Bernstein basis of an interval, the number
of sign changes in its coefficients is an upper bound on the number of roots there. Bisecting intervals with multiple
sign changes isolates the required root, vectorized over a batch of investments.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.batches import as_matrix

# Beyond this limit, the binomial coefficients of the Bernstein basis overflow.
MAX_PERIODS = 1000
_CELLS_PER_BATCH = 1_000_000
_MAX_BISECTIONS = 60
_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps


def _bernstein_matrices(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the power-to-Bernstein conversion matrix on [0, 1] and the subdivision matrix for the left half."""
    binomials = np.array(
        [[float(math.comb(i, j)) for i in range(size)] for j in range(size)]
    )
    return binomials / binomials[:, -1:], binomials / 2.0 ** np.arange(size)


def _isolate_largest_roots(polynomials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval isolating each polynomial's largest root in [0, 1]. Both bounds are -1 if there is none."""
    to_bernstein, left_half = _bernstein_matrices(polynomials.shape[1])
    low, high = np.full((2, len(polynomials)), -1.0)
    row_idx = np.arange(len(polynomials))
    start = np.zeros(len(polynomials))
    coefs, magnitudes = polynomials @ to_bernstein, None
    for depth in range(_MAX_BISECTIONS):
        width = 0.5**depth
        sign_changes = np.count_nonzero(
            (coefs[:, 1:] > 0) != (coefs[:, :-1] > 0), axis=1
        )
        if magnitudes is None:
            any_near_zero = all_near_zero = np.zeros(len(coefs), dtype=bool)
        else:
            # An even-multiplicity root has no sign change; detect it from coefficients within rounding error of zero.
            near_zero = np.abs(coefs) <= _ROUNDING_TOLERANCE * magnitudes
            any_near_zero = near_zero.any(axis=1)
            all_near_zero = near_zero.all(axis=1)
        ends_in_root = coefs[:, -1] == 0
        isolated = ((sign_changes == 1) & ~any_near_zero) | all_near_zero | ends_in_root
        np.maximum.at(high, row_idx[isolated], start[isolated] + width)
        np.maximum.at(
            low, row_idx[isolated], start[isolated] + width * ends_in_root[isolated]
        )
        to_split = (
            ~isolated & ((sign_changes > 1) | any_near_zero) & (start >= high[row_idx])
        )
        if not to_split.any():
            break
        magnitudes = (
            np.abs(polynomials[row_idx[to_split]]) @ to_bernstein
            if magnitudes is None
            else magnitudes[to_split]
        )
        coefs, magnitudes = (
            np.vstack([v @ left_half, v @ left_half[::-1, ::-1]])
            for v in (coefs[to_split], magnitudes)
        )
        row_idx = np.tile(row_idx[to_split], 2)
        start = np.concatenate([start[to_split], start[to_split] + width / 2])
    return low, high


def _evaluate_polynomials(
    coefs_by_power: np.ndarray, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    value, derivative = np.zeros((2, len(x)))
    for coefs in coefs_by_power[::-1]:
        derivative *= x
        derivative += value
        value *= x
        value += coefs
    return value, derivative


def _largest_roots(polynomials: np.ndarray) -> np.ndarray:
    """Return each polynomial's largest root in (0, 1], or NaN if there is none. Constant terms must be nonzero."""
    low, high = _isolate_largest_roots(polynomials)
    roots = np.where(high < 0, np.nan, high)
    row_idx = np.flatnonzero(low < high)
    coefs_by_power, low, high, x = (
        np.ascontiguousarray(polynomials[row_idx].T),
        low[row_idx],
        high[row_idx],
        high[row_idx],
    )
    positive_at_high = _evaluate_polynomials(coefs_by_power, high)[0] > 0
    for iteration in range(2 * _MAX_BISECTIONS):
        value, derivative = _evaluate_polynomials(coefs_by_power, x)
        above_root = (value > 0) == positive_at_high
        low, high = np.where(above_root, low, x), np.where(above_root, x, high)
        newton_x = x - np.divide(
            value,
            derivative,
            out=np.where(value == 0, 0.0, np.inf),
            where=derivative != 0,
        )
        use_newton = (
            (newton_x >= low)
            & (newton_x <= high)
            & (newton_x > 0)
            & (iteration < _MAX_BISECTIONS)
        )
        roots[row_idx] = next_x = np.where(use_newton, newton_x, (low + high) / 2)
        unconverged = np.abs(next_x - x) > 1e-14 * x
        if not unconverged.any():
            break
        x = next_x
        if unconverged.mean() < 0.5:
            row_idx, x, low, high, positive_at_high = (
                v[unconverged] for v in (row_idx, x, low, high, positive_at_high)
            )
            coefs_by_power = np.ascontiguousarray(coefs_by_power[:, unconverged])
    return roots


def _strip_leading_zeros(matrix: np.ndarray) -> np.ndarray:
    col_idx = np.arange(matrix.shape[1]) + np.argmax(matrix != 0, axis=1)[:, None]
    return np.take_along_axis(matrix, col_idx - matrix.shape[1], axis=1)


def rates_of_return(flows: np.ndarray) -> np.ndarray:
    """Return the IRR above -1 closest to zero for each row of cash flows at times 0, 1, ..., or NaN if none exists."""
    if flows.shape[1] > MAX_PERIODS + 1:
        raise ValueError(f"A series may have at most {MAX_PERIODS} periods.")
    is_valid = np.isfinite(flows).all(axis=1) & flows.any(axis=1)
    # Non-negative rates are roots in 1 / (1 + r); negative rates are roots of the reversed cash flows in 1 + r.
    positive_rate = 1 / _largest_roots(_strip_leading_zeros(flows[is_valid])) - 1
    negative_rate = _largest_roots(_strip_leading_zeros(flows[is_valid, ::-1])) - 1
    rates = np.full(len(flows), np.nan)
    rates[is_valid] = np.where(
        np.isnan(positive_rate) | (-negative_rate < positive_rate * (1 - 1e-12)),
        negative_rate,
        positive_rate,
    )
    return rates


def irr(flows: Column | str) -> Column:
    """Compute the per-period IRR of equal-length arrays of cash flows at times 0, 1, ...

    The result is null if any cash flow is null or no rate exists.
    """

    @F.arrow_udf("double")
    def solve(cash_flows: pa.Array) -> pa.Array:
        return pa.array(rates_of_return(as_matrix(cash_flows)), from_pandas=True)

    return solve.asNondeterministic()(flows)


def _running_rates(
    outlay: pa.Array, flows: pa.Array, final_flows: pa.Array
) -> pa.Array:
    """Compute the IRR per investment and period k from the outlay, k - 1 regular cash flows and the k-th final flow."""
    lengths = flows.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    outlays, flow_values, final_values = map(
        np.asarray, (outlay, flows.flatten(), final_flows.flatten())
    )
    investment_idx = np.repeat(np.arange(len(lengths)), lengths)
    period = np.arange(len(investment_idx)) - offsets[investment_idx] + 1
    rates = np.empty(len(investment_idx))
    # Batch prefixes of similar length together to reduce padding overhead.
    num_batches = max(
        4, math.ceil(len(investment_idx) * int(lengths.max()) / _CELLS_PER_BATCH)
    )
    for row_idx in np.array_split(
        np.argsort(period, kind="stable"), min(num_batches, len(investment_idx))
    ):
        times = np.arange(period[row_idx].max() + 1)
        cash_flows = flow_values.take(
            offsets[investment_idx[row_idx], None] + times - 1, mode="clip"
        )
        cash_flows[times > period[row_idx, None]] = 0.0
        cash_flows[:, 0], cash_flows[np.arange(len(row_idx)), period[row_idx]] = (
            outlays[investment_idx[row_idx]],
            final_values[row_idx],
        )
        rates[row_idx] = rates_of_return(cash_flows)
    return pa.ListArray.from_arrays(offsets, pa.array(rates, from_pandas=True))


def running_irr(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    outlay: Column,
    flow_col: str,
    final_flow_cols: Mapping[str, str],
) -> DataFrame:
    """Return one row per key and period, with an IRR column per `final_flow_cols` entry, for up to 1,000 periods.

    For period k, the cash flows are the first period's `outlay` at time 0, `flow_col` at times 1 to k - 1, and the
    final flow column at time k. The rate is per period, and null if any cash flow is null or no rate exists.
    """
    amounts = {
        "outlay": outlay,
        "flow": F.col(flow_col),
        **{name: F.col(column) for name, column in final_flow_cols.items()},
    }
    period_struct = F.struct(
        period_col,
        *[amount.cast("double").alias(name) for name, amount in amounts.items()],
    )
    series_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(period_struct)).alias("steps")
    )
    irr_udf = F.arrow_udf(_running_rates, "array<double>").asNondeterministic()
    rates = [
        irr_udf(F.col("steps.outlay")[0], "steps.flow", f"steps.{name}").alias(name)
        for name in final_flow_cols
    ]
    rates_df = series_df.select(
        *keys, F.col(f"steps.{period_col}").alias(period_col), *rates
    )
    return rates_df.select(*keys, F.inline(F.arrays_zip(period_col, *final_flow_cols)))
