"""Check results on small inputs against hand-calculated values."""

import math
from datetime import date, datetime

import pytest

from statloom.operators import charts, profile, terms
from statloom.plans.engagement.inputs import logins
from statloom.plans.funding import exploration
from statloom.plans.funding import queries as funding
from statloom.plans.housing import panel
from statloom.plans.housing import queries as housing
from statloom.plans.riders.inputs import read_rider_records
from tests.support import rows, to_pandas, write_table


def add_row_ids(*records):
    return [dict(row_id=i, **record) for i, record in enumerate(records)]


def test_filled_region_months_and_rental_panel(spark, table, tmp_path):
    labels = "Elm", "Town", "MN", "Saint Elm"
    records = [
        ("home_value", 1, 9.0, 9.0),
        ("home_value", 1, 100.0, 200.0),
        ("rent", 1, 2.0, None),
    ]
    records += [("home_value", 2, 300.0, 600.0), ("rent", 2, None, 5.0)]
    columns = "region_name string, city string, state_code string, county_name string"
    schema = f"row_id bigint, metric string, region_id bigint, m2011_11 double, m2011_12 double, {columns}"
    metrics_df = table(
        schema, *[(i, *record, *labels) for i, record in enumerate(records)]
    )
    metrics_df.write.parquet(f"{tmp_path}/region_metrics.parquet")
    rates = dict(rate_date=date(2011, 11, 30), rate_pct=4.0), dict(
        rate_date=date(2011, 12, 30)
    )
    write_table(tmp_path, "mortgage_rates", add_row_ids(*rates))
    county = dict(sheet="MN", line_no=4, county_name="St. Elm, X", county_avg=" 20")
    write_table(tmp_path, "county_taxes", add_row_ids(county))
    input_dir = write_table(
        tmp_path, "state_insurance", [dict(state_code="MN", monthly_insurance=80.0)]
    )

    filled = rows(
        housing.filled_region_months(spark, input_dir),
        "region_id",
        "home_value",
        "rent",
        "months",
    )
    assert filled == [(1, 100, 2, 2), (1, 200, 2, 2), (2, 600, 5, 1)]
    fields = (
        "region_id",
        "month_end",
        "mort_rate",
        "tax_rate",
        "size_adj",
        "time_adj",
        "insurance",
        "value_pct",
    )
    assert rows(housing.rental_panel(spark, input_dir), *fields) == [
        (1, date(2011, 11, 30), 0.04, 0.02, 1.0, 0.5, -40.0, None),
        (1, date(2011, 12, 30), 0.04, 0.02, 0.5, 1.0, -40.0, 1.0),
        (2, date(2011, 12, 30), 0.04, 0.02, 1.5, 1.0, -120.0, None),
    ]


def test_milestones_funding_history_and_investor_scores(spark, tmp_path):
    def make_company(name, num_rounds, founded_at=None, funded_at=None):
        return dict(
            company_name=name,
            funding_rounds=num_rounds,
            founded_at=founded_at,
            first_funding_at=funded_at,
        )

    def make_round(name, day, millions, **kwargs):
        return dict(
            company_name=name,
            funded_at=date(2010, 1, day),
            raised_amount_usd=millions * 10**6,
            **kwargs,
        )

    companies = (
        make_company("a", 2, "2010/01/01", "2010-01-11"),
        make_company("b", 1, "2010-01-01", "2010-01-22"),
        make_company("c", 1),
    )
    write_table(tmp_path, "companies", add_row_ids(*companies, make_company("d", 0)))
    write_table(tmp_path, "acquisitions", [])
    write_table(
        tmp_path,
        "rounds",
        add_row_ids(
            make_round("a", 20, 3), make_round("a", 11, 1, funding_round_type="seed")
        ),
    )
    investments = [
        make_round("a", 11, 1, investor_name="x"),
        make_round("a", 11, 1, investor_name="y"),
    ]
    investments += [
        make_round("a", 20, 3, investor_name="x"),
        make_round("b", 22, 2, investor_name="y"),
    ]
    input_dir = write_table(tmp_path, "investments", add_row_ids(*investments))

    days_to_funding = rows(
        funding.company_milestones(spark, input_dir),
        "company_name",
        "found_to_fund_days",
    )
    assert days_to_funding == [("a", 10), ("b", 21), ("c", 15.5), ("d", 0)]
    history = funding.company_round_history(spark, input_dir)
    fields = (
        "n_rounds",
        "first_round_label",
        "rdamt_1",
        "rdamt_2",
        "rdamt_3",
        "rddt_diff_2",
    )
    assert rows(history, *fields) == [(2, "a_seed_1", 1.0, 3.0, None, 9)]
    # The running totals are 1, 1, 4 and 3 million, giving average ranks of 1.5, 1.5, 4 and 3 out of 4.
    scores = rows(
        funding.investor_round_scores(spark, input_dir),
        "company_name",
        "round_no",
        "investor_rows",
        "score",
    )
    assert scores == [("a", 1, 2, 0.375), ("a", 2, 1, 1.0), ("b", 1, 1, 0.75)]


def test_tfidf(table):
    documents = table(
        "id int, text string", (1, "Cat cat the dog"), (2, "dog"), (3, "a"), (4, None)
    )
    cat_weight = 2 * (math.log(4 / 2) + 1)
    dog_weight = math.log(4 / 3) + 1
    assert rows(terms.tfidf(documents, "id", "text", ["the"])) == [
        (
            1,
            "cat",
            2,
            1,
            pytest.approx(cat_weight / math.hypot(cat_weight, dog_weight)),
        ),
        (
            1,
            "dog",
            1,
            2,
            pytest.approx(dog_weight / math.hypot(cat_weight, dog_weight)),
        ),
        (2, "dog", 1, 2, pytest.approx(1)),
    ]


def test_correlation_pair_density_and_density_curve(table):
    df = table(
        "g string, x double, y double",
        ("p", 0.0, 0.0),
        ("p", 2.0, 1.0),
        ("q", 1.0, 2.0),
        (None, 10.0, None),
    )
    correlations = {
        row[:2]: row[2:] for row in rows(profile.correlations(df, ["x", "y"]))
    }
    assert sorted(correlations["x", "y"]) == [pytest.approx(0.5), 3]
    assert rows(charts.pair_density(df, ["x", "y"]), "bin_a", "bin_b", "n") == [
        (0, 0, 1),
        (1, 9, 1),
        (2, 5, 1),
    ]
    assert rows(charts.pair_density(df, ["g", "x"], bins=2), "bin_a", "bin_b", "n") == [
        (0, 1, 1),
        (1, 0, 3),
    ]

    curve = to_pandas(charts.density_curves(df, "x", ["g"], points=3), "x")
    bandwidth = 2**0.5 * 2**-0.2
    assert list(curve.x) == [0, 1, 2] and curve.normal_cdf[1] == pytest.approx(0.5)
    assert curve.normal_density[1] == pytest.approx(1 / math.sqrt(4 * math.pi))
    assert curve.kernel_density[1] == pytest.approx(
        math.exp(-0.5 / bandwidth**2) / bandwidth / math.sqrt(2 * math.pi)
    )


def test_milestone_histograms_and_pairs(table):
    null_cols = [
        name
        for name in exploration.DURATIONS
        if name not in ("found_to_fund_days", "first_to_last_fund_days")
    ]
    df = table(
        "found_to_fund_days int, first_to_last_fund_days int",
        (-100, 7),
        (10, 7),
        (90, None),
        (100, 7),
    )
    actual = exploration.duration_distributions(
        df.selectExpr("*", *[f"int(null) as {name}" for name in null_cols])
    )
    histograms = actual.where("column_a = 'found_to_fund_days' and column_b = column_a")
    assert rows(histograms, "chart", "bin_a", "low_a", "n", "pct") == [
        ("matrix", 0, -100, 1, 25),
        ("matrix", 5, 0, 1, 25),
        ("matrix", 9, 80, 2, 50),
        ("waited", 0, 10, 1, pytest.approx(100 / 3)),
        ("waited", 8, 82, 1, pytest.approx(100 / 3)),
        ("waited", 9, 91, 1, pytest.approx(100 / 3)),
    ]
    pairs = actual.where("column_a != column_b")
    assert rows(pairs, "bin_a", "low_a", "bin_b", "n") == [
        (5, 7, 0, 1),
        (5, 7, 5, 1),
        (5, 7, 9, 1),
    ]


@pytest.mark.parametrize(
    "file_format, layout", [("json", "[%s,\n%s]"), ("jsonl", "%s\n%s\n")]
)
def test_reads_riders_from_json(spark, tmp_path, file_format, layout):
    record = '{"rider_id": 1, "city": "Quill\'s", "signup_date": "2014-01-25", "avg_dist": 3, "premium_user": true}'
    (tmp_path / f"riders.{file_format}").write_text(
        layout % (record, '{"rider_id": 2, "city": null, "other": [1]}')
    )
    riders = read_rider_records(spark, str(tmp_path), file_format)
    actual = rows(riders, "rider_id", "city", "signup_date", "avg_dist", "premium")
    assert actual == [
        (1, "Quill's", date(2014, 1, 25), 3.0, 1),
        (2, None, None, None, 0),
    ]


def test_reads_logins_from_parallel_arrays(spark, tmp_path):
    (tmp_path / "logins.json").write_text(
        '{"user_id": [7, null], "time_stamp": [null, "2013-10-20 00:30:00.25"]}'
    )
    assert rows(logins(spark, str(tmp_path), "json")) == [
        (None, datetime(2013, 10, 20, 0, 30, 0, 250_000)),
        (7, None),
    ]


def test_parses_county_taxes_from_csv(spark, tmp_path):
    lines = [
        "Taxes,by county",
        "",
        "fip,name",
        '007," Él ""Big"", Minnesota", 12.50 ,n/a,-,1e3,3,',
        "* a footnote",
    ]
    (tmp_path / "MN.csv").write_text("".join(f"{line}\n" for line in lines))
    actual = panel.parse_county_taxes(panel.read_tax_sheets(spark, str(tmp_path)))
    assert rows(actual) == [
        ("MN", "007", ' Él "Big"', 12.5, None, None, None, 3.0, None)
    ]
