import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators.returns import rates_of_return, running_irr
from tests import brute_force
from tests.support import rows


@pytest.mark.parametrize(
    "flows, rate",
    [
        ([-100, 110], 0.1),
        ([-100, 60, 60], 0.1306624),
        ([-100, 230, -132], 0.1),
        ([-100, 200, -99], 0.1),
        ([-100, 220, -121], 0.1),
        ([-100, 220.01, -121.011], 0.1),
        ([-100, 50, 50], 0.0),
        ([-1, 6, -8], 1.0),
        ([0, 0, -100, 0, 25, 0], -0.5),
        ([-1e6, 1e-3], -1 + 1e-9),
        ([-100, 220, -121.001], math.nan),
        ([-100, -10], math.nan),
        ([-100, 0], math.nan),
        ([0, 0], math.nan),
        ([-100, math.nan, 200], math.nan),
    ],
)
def test_irr_selects_rate_closest_to_zero(flows, rate):
    assert rates_of_return(np.array([flows], dtype=float))[0] == pytest.approx(
        rate, abs=3e-7, nan_ok=True
    )


@pytest.mark.parametrize("periods", [2, 5, 30, 92])
def test_irr_matches_polynomial_roots_with_multiple_sign_changes(periods):
    rng = np.random.default_rng(periods)
    flows = rng.normal(size=(300, periods + 1))
    flows[::2, 0] = -rng.uniform(0, 500, size=150)
    assert rates_of_return(flows) == pytest.approx(
        [brute_force.irr(row) for row in flows], rel=1e-7, nan_ok=True
    )


def test_running_irr_uses_terminal_cash_flow_only_in_last_period(table):
    df = table(
        "k int, period int, flow double, sale double",
        (1, 2, 60.0, 66.0),
        (1, 1, 60.0, 110.0),
        (2, 1, None, 120.0),
        (2, 2, 60.0, 60.0),
        (3, 1, -5.0, None),
    )
    actual = rows(
        running_irr(
            df, ["k"], "period", F.lit(-100), "flow", {"held": "flow", "sold": "sale"}
        )
    )
    assert actual == [
        (1, 1, pytest.approx(-0.4), pytest.approx(0.1)),
        (
            1,
            2,
            pytest.approx(brute_force.irr([-100, 60, 60])),
            pytest.approx(brute_force.irr([-100, 60, 66])),
        ),
        (2, 1, None, pytest.approx(0.2)),
        (2, 2, None, None),
        (3, 1, None, None),
    ]
