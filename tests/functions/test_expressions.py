import math
from datetime import date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from statloom.functions import columns, dates, distributions


@pytest.fixture
def apply(table):
    """Evaluate an expression over column x for each input value."""

    def evaluate(expression, data_type, values):
        return [
            row[0]
            for row in table(f"x {data_type}", *zip(values))
            .select(expression)
            .collect()
        ]

    return evaluate


def test_numeric_strings_are_parsed_strictly(apply):
    texts = ["007", "9" * 18, "9" * 19, "12\n", " 12", "-", "", "١٢", None]
    assert (
        apply(columns.parse_bigint("x"), "string", texts)
        == [7, int("9" * 18)] + [None] * 7
    )
    texts = ["1.5", " -2e3 ", ".5", "1d", "NaN", "1e999", "0x1p3", "true"]
    assert (
        apply(columns.parse_double("x"), "string", texts)
        == [1.5, -2000.0, 0.5] + [None] * 5
    )


def test_cleaning_expressions_preserve_nulls(apply):
    assert apply(columns.clip("x", 0, 5), "int", [-1, 3, 9, None]) == [0, 3, 5, None]
    assert apply(columns.finite("x"), "double", [1.0, math.nan, -math.inf, None]) == [
        1.0,
        None,
        None,
        None,
    ]
    assert apply(
        columns.nullify_placeholders("x", "", "-"), "string", ["a", "", "-", None]
    ) == ["a", None, None, None]
    assert apply(columns.zero_if_tiny("x"), "double", [-1e-13, 1e-12, None]) == [
        0.0,
        1e-12,
        None,
    ]


def test_row_sum_skips_nulls(apply):
    assert apply(columns.row_sum(["x", "x"]), "double", [1.5, None]) == [3.0, 0.0]


def test_cut_includes_the_upper_edge(apply):
    bin_label = columns.cut("x", [0, 8.42, 40], ["low", "high"])
    assert apply(bin_label, "double", [0.0, 8.42, 8.43, 40.0, 41.0, None]) == [
        None,
        "low",
        "high",
        "high",
        None,
        None,
    ]
    with pytest.raises(ValueError):
        columns.cut("x", [1, 0], ["backwards"])


def test_rounded_fraction_rounds_half_to_even(apply):
    rounded = columns.rounded_fraction(F.col("x"), F.lit(2000), places=3)
    assert apply(rounded, "bigint", [1, 3, 1001, 1003, 1004, None]) == [
        0.0,
        0.002,
        0.5,
        0.502,
        0.502,
        None,
    ]


def test_replacements_are_literal_and_ordered(apply):
    replaced = columns.replace_all("x", {"St.": "Saint", "Saint": "S"})
    assert apply(replaced, "string", ["St. Stark", None]) == ["S Stark", None]


def test_tokenize_preserves_accents_and_digits(apply):
    assert apply(columns.tokenize("x"), "string", ["Élan élan a 12 x_y-z", ""]) == [
        ["élan", "élan", "12", "x_y"],
        [],
    ]


def test_parse_day_rejects_invalid_dates_and_formats(apply):
    texts = [
        "2012/02/29",
        "2012-02-29",
        "2013-02-29",
        "2012-02/29",
        "2012-2-9",
        "2012-02-29 ",
        "2012-02",
        "0000-01-01",
    ]
    assert (
        apply(dates.parse_day("x", "/-"), "string", texts)
        == [date(2012, 2, 29)] * 2 + [None] * 6
    )
    assert apply(dates.parse_day("x"), "string", ["2012/02/29"]) == [None]


def test_business_month_end_rolls_forward(apply):
    days = [date(2019, 3, 1), date(2019, 5, 31), date(2019, 3, 30)]
    expected = [date(2019, 3, 29), date(2019, 5, 31), date(2019, 4, 30)]
    assert apply(dates.business_month_end("x"), "date", days) == expected


def test_timestamp_functions_ignore_session_time_zone(apply):
    dst_gap_time = datetime(2013, 10, 20, 0, 30)
    assert apply(dates.from_epoch("x"), "bigint", [1382229000, 2**62]) == [
        dst_gap_time,
        None,
    ]
    assert apply(dates.time_of_day("x"), "timestamp_ntz", [dst_gap_time, None]) == [
        "00:30",
        None,
    ]
    elapsed = dates.elapsed_days(F.expr("timestamp_ntz'2013-10-19 23:00:00'"), "x")
    timestamps = [dst_gap_time, datetime(2013, 10, 20, 23), datetime(2013, 10, 19, 21)]
    assert apply(elapsed, "timestamp_ntz", timestamps) == [0, 1, -1]


def test_normal_tail_probabilities_preserve_relative_precision(apply):
    z_scores = [-7.0, -1.0, 0.0, 0.3, 5.0]
    assert apply(
        distributions.normal_two_sided("x"), "double", z_scores
    ) == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], rel=1e-12, abs=0
    )
    assert apply(distributions.normal_cdf("x"), "double", [1.0, None]) == [
        pytest.approx(NormalDist().cdf(1)),
        None,
    ]


def test_normal_quantile(apply):
    levels = [1e-15, 1e-6, 0.07, 0.5, 0.9, 0.999]
    expected = [NormalDist().inv_cdf(p) for p in levels]
    assert apply(distributions.normal_quantile("x"), "double", levels) == pytest.approx(
        expected, rel=1e-13
    )
    assert (
        apply(distributions.normal_quantile("x"), "double", [0.0, 1.0, None])
        == [None] * 3
    )


def test_t_and_f_tails_match_their_closed_forms(apply):
    values = [0.0, 0.5, 3.0, 40.0]
    cauchy_tails = [1 - 2 * math.atan(t) / math.pi for t in values]
    assert apply(
        distributions.t_two_sided("x", F.lit(1)), "double", values
    ) == pytest.approx(cauchy_tails, rel=1e-10)
    f_tails = [(1 + 2 * f / 9) ** -4.5 for f in values]
    assert apply(
        distributions.f_upper_tail("x", F.lit(2), F.lit(9)), "double", values
    ) == pytest.approx(f_tails)
    normal_tails = [math.erfc(3 / math.sqrt(2))]
    assert apply(
        distributions.t_two_sided("x", F.lit(10**13)), "double", [3.0]
    ) == pytest.approx(normal_tails, rel=1e-5)


@pytest.mark.parametrize("df", [1, 2, 7, 396, 10_000, 10_001, 10**7])
def test_t_critical_inverts_tail_probability(apply, df):
    critical = distributions.t_critical(0.95, df)
    assert apply(
        distributions.t_two_sided("x", F.lit(df)), "double", [critical]
    ) == pytest.approx([0.05], rel=1e-8)
