import csv
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.plans.housing import jobs, panel, queries, refresh, sql
from statloom.sources import stored_table
from statloom.sources.outputs import Outputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    read_pandas,
    rows,
    run_duckdb_sql,
    to_pandas,
)

DATA_DIR = data_dir("sf0.01")


@pytest.fixture(scope="module")
def panel_dir(spark, tmp_path_factory):
    """Save a small panel, then overwrite it with a larger run that reads taxes from one CSV file per state."""
    output_dir = str(tmp_path_factory.mktemp("panel"))
    tax_dir = tmp_path_factory.mktemp("sheets")
    for state, taxes in (
        read_pandas(DATA_DIR, "county_taxes").sort_values("line_no").groupby("sheet")
    ):
        taxes.drop(columns=["row_id", "sheet", "line_no"]).to_csv(
            tax_dir / f"{state}.csv", header=False, index=False
        )
    jobs.save_panel(spark, data_dir("sf0.001"), output_dir)
    jobs.save_panel(spark, DATA_DIR, output_dir, tax_sheet_dir=str(tax_dir))
    return output_dir


@pytest.fixture(scope="module")
def saved_panel(spark, panel_dir):
    return panel.read_panel(spark, Outputs(spark, panel_dir).path("panel"))


def test_save_panel_overwrites_previous_run_and_writes_csv_header(
    spark, panel_dir, saved_panel
):
    assert_same_rows(saved_panel, run_duckdb_sql(sql.RENTAL_PANEL, DATA_DIR))
    [report] = Path(Outputs(spark, panel_dir).path("null_counts")).glob("*.csv")
    assert next(csv.reader(report.read_text().splitlines())) == [
        "column_name",
        "n_rows",
        "n_null",
    ]


def test_screen_filters_are_configurable(spark, panel_dir, tmp_path):
    filters = {
        "states": ["CA", "FL"],
        "min_mean_cash_flow": -500,
        "max_home_value": 1e6,
    }
    screen = to_pandas(
        jobs.screen_panel(spark, panel_dir, str(tmp_path), **filters)["screen"]
    )
    assert set(screen.state_code) == {"CA", "FL"}
    assert (
        -500 <= screen.mean_net_cf.min() < 100
        and 300_000 < screen.last_home_value.max() <= 1e6
    )
    reports = jobs.compare_screened_states(spark, panel_dir, str(tmp_path), **filters)
    assert (
        dict(rows(reports["moments"], "state", "n"))
        == screen.groupby("state_code").n.sum().to_dict()
    )
    assert reports["summary"].first().tests == 1


def test_running_irr_matches_polynomial_roots(spark, panel_dir, tmp_path):
    actual = to_pandas(jobs.model_returns(spark, panel_dir, str(tmp_path))["returns"])
    flows = (
        run_duckdb_sql(sql.RENTAL_CASH_FLOWS, DATA_DIR)
        .to_pandas()
        .merge(actual, how="outer")
        .sort_values("period")
    )
    assert len(flows) == len(actual)
    for i, (_, region) in enumerate(flows.groupby("region_id")):
        for period_idx in (0, i % len(region), len(region) - 1):
            prior_flows = [
                -0.2 * region.home_value.iloc[0],
                *region.net_cf[:period_idx],
            ]
            row = region.iloc[period_idx]
            expected = brute_force.irr([*prior_flows, row.net_cf]), brute_force.irr(
                [*prior_flows, row.cf_with_sale]
            )
            assert (row.irr_hold, row.irr_sale) == pytest.approx(
                expected, abs=1e-9, nan_ok=True
            )


def standardise_regions(regions):
    values = regions[["net_cf", "home_value"]].values
    return (values - values.mean(axis=0)) / values.std(axis=0)


def test_market_segments_and_reports(spark, panel_dir, tmp_path):
    reports = jobs.segment_markets(spark, panel_dir, str(tmp_path))
    regions = to_pandas(reports["segments"], "region_id")
    points = standardise_regions(regions)
    labels = regions.segment.values
    assert (
        list(regions.segment.unique()) == [0, 1, 2]
        and regions.home_value.max() <= 500_000
    )
    assert brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
    assert brute_force.inertia(points, labels) <= 1.1 * brute_force.best_kmeans_inertia(
        points, 3
    )
    assert rows(reports["centres"], "segment", "regions") == list(
        enumerate(np.bincount(labels))
    )
    assert to_pandas(reports["by_state"]).pct_of_total.sum() == pytest.approx(100)
    for name, subset in (
        ("top_regions", regions),
        ("top_home_state_regions", regions[regions.state_code == "MN"]),
    ):
        assert list(to_pandas(reports[name], "place").region_id) == list(
            subset.nlargest(10, "net_cf").region_id
        )


def test_explore_markets_counts_low_price_to_rent_rows_by_state(
    spark, panel_dir, saved_panel, tmp_path
):
    reports = jobs.explore_markets(spark, panel_dir, str(tmp_path))
    expected = (
        saved_panel.where("price_to_rent > 0 and price_to_rent <= 8.42")
        .groupBy("state_code")
        .count()
    )
    assert rows(reports["low_band_states"], "state_code", "n") == rows(expected)


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    quartiles = to_pandas(queries.approx_group_quartiles(spark, DATA_DIR))
    groups = (
        run_duckdb_sql(sql.LATEST_METRIC_VALUES, DATA_DIR)
        .to_pandas()
        .groupby(["metric", "state_code"])
        .metric_value
    )
    assert len(quartiles) == groups.ngroups
    for row in quartiles.itertuples():
        values = groups.get_group((row.metric, row.state_code)).values
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for p, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (p + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * row.n - 1


def test_loads_new_metric_and_month_from_cp1252_files(spark, tmp_path):
    header = "row_id,region_id,region_name,state_code,metro"
    (tmp_path / "rent.csv").write_text(
        f"{header},m2019_05\n1,7,Old,MN,x,1\n2,7,Miller’s,MN,St. Paul/A-B,2\n", "cp1252"
    )
    (tmp_path / "vacancy.csv").write_text(
        f"{header},2019-05,2019-06\n3,7,,,,,0.5\n", "cp1252"
    )
    assert rows(
        jobs.load_metric_files(
            spark, str(tmp_path), str(tmp_path / "out"), "windows-1252"
        )["metrics"]
    ) == [
        ("rent", 7, date(2019, 5, 1), 2.0, "Miller’s", "MN", "St Paul_A_B"),
        ("vacancy", 7, date(2019, 6, 1), 0.5, None, None, None),
    ]


def test_incremental_refresh_merges_each_batch_exactly_once(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_SEGMENTS", 3)
    rent_updates = [1.0, 1.0, 2.0, None, 2.0, 3.0, 1.0, 1.0, None, 4.0, 5.0, None]
    source_df = table(
        "row_id bigint, metric string, region_id bigint, m2011_01 double, m2011_02 double",
        *[
            (row_id, "rent", 1, value, 9.0 if row_id == 5 else None)
            for row_id, value in enumerate(rent_updates)
        ],
        (50, "rent", 2, 8.0, None),
    )
    metric_table = refresh.get_metric_table(spark, str(tmp_path))
    for incoming_df in (
        source_df.where("row_id <= 6"),
        source_df,
        source_df.where("row_id in (2, 6)"),
    ):
        refresh.merge_deliveries(incoming_df, metric_table)
    assert metric_table.last_batch == max(
        row_id for row_id, value in enumerate(rent_updates) if value
    )
    assert rows(
        metric_table.read()
        .withColumn("month_start", F.month("month_start"))
        .drop("metric")
    ) == [
        (1, 1, 5.0, 10, 5),
        (1, 2, 9.0, 5, 0),
        (2, 1, 8.0, 50, 0),
    ]
