from datetime import date

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from statloom.plans.housing import inputs, jobs, queries
from statloom.sources import outputs
from tests.support import assert_same_rows, rows, write_table

METRICS_SCHEMA = """
    row_id bigint, metric string, region_id bigint, m2011_11 double, m2011_12 double,
    region_name string, city string, state_code string, county_name string
"""
ELM_LABELS = "Elm", "Town", "MN", "Elm"


@pytest.fixture
def folder_of(table, tmp_path):
    """Build a data directory from metric rows, with two months of mortgage rates and one county's costs."""

    def build(*metric_rows):
        table(METRICS_SCHEMA, *metric_rows).write.parquet(
            f"{tmp_path}/region_metrics.parquet"
        )
        days = date(2011, 11, 30), date(2011, 12, 30)
        write_table(
            tmp_path,
            "mortgage_rates",
            [dict(row_id=day.month, rate_date=day, rate_pct=4.0) for day in days],
        )
        county = dict(
            row_id=0, sheet="MN", line_no=4, county_name="Elm", county_avg="20"
        )
        write_table(tmp_path, "county_taxes", [county])
        return write_table(
            tmp_path, "state_insurance", [dict(state_code="MN", monthly_insurance=80.0)]
        )

    return build


@pytest.fixture
def five_regions(folder_of):
    keys = [
        (metric, region) for metric in ("home_value", "rent") for region in range(5)
    ]
    return folder_of(
        *[(row_id, *key, 1.0, 2.0, *ELM_LABELS) for row_id, key in enumerate(keys)]
    )


@pytest.fixture
def kept(monkeypatch):
    """Record every DataFrame that is persisted during the test."""
    persist, persisted_dfs = DataFrame.persist, []

    def spy_persist(df):
        persisted_dfs.append(df)
        return persist(df)

    monkeypatch.setattr(DataFrame, "persist", spy_persist)
    return persisted_dfs


def test_both_outputs_read_from_one_region_level_cache(
    spark, five_regions, kept, monkeypatch
):
    write_csv, plans = outputs.write_csv, []

    def spy_write_csv(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        write_csv(df, path)

    monkeypatch.setattr(outputs, "write_csv", spy_write_csv)
    assert (
        jobs.save_panel(spark, five_regions, f"{five_regions}/out")["panel"].count()
        == 10
    )
    assert [(df.count(), df.is_cached) for df in kept] == [(5, False)]
    assert len(plans) == 2
    for leaves in (plan.collectLeaves() for plan in plans):
        sources = {leaves.apply(i).nodeName() for i in range(leaves.size())}
        assert "InMemoryRelation" in sources and "LogicalRelation" not in sources


def test_cash_flows_cache_only_regions_and_scan_saved_panel_once(
    spark, five_regions, kept, monkeypatch
):
    monkeypatch.setattr(outputs.Outputs, "publish", lambda self, name, df: df)
    plan = (
        queries.rental_cash_flows(spark, five_regions)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Scan") == plan.count("FileScan csv") == plan.count("Exchange") == 1
    )
    assert [df.count() for df in kept] == [5]


def test_panel_handles_duplicates_null_keys_and_missing_values(spark, folder_of):
    folder = folder_of(
        (0, "home_value", 1, 9.0, 9.0, *ELM_LABELS),
        *[
            (1, "home_value", 1, 100.0, None, *ELM_LABELS),
            (2, "rent", 1, 2.0, 3.0, *ELM_LABELS),
        ]
        * 2,
        *[
            (3, "home_value", None, 300.0, 300.0, *ELM_LABELS),
            (4, "rent", None, None, 5.0, *ELM_LABELS),
        ],
        *[
            (5, "home_value", 2, 1.0, 1.0, None, None, None, None),
            (6, "rent", 2, 1.0, 1.0, *ELM_LABELS),
        ],
        (7, "rent", 3, 1.0, None, *ELM_LABELS),
        (8, "home_value", 4, None, None, *ELM_LABELS),
        (9, None, 5, 1.0, 1.0, *ELM_LABELS),
    )
    saved = jobs.save_panel(spark, folder, f"{folder}/out")
    assert rows(
        saved["panel"], "region_id", "rent", "home_value", "months", "size_adj"
    ) == [
        (None, 5, 300, 1, 1.5),
        (1, 2, 100, 2, 1),
        (1, 3, 100, 2, 0.5),
    ]
    assert_same_rows(saved["panel"], inputs.panel(spark, folder))
    raw_null_counts = {
        ("region_id", 7, 2),
        ("region_name", 7, 3),
        ("home_value", 7, 2),
        ("rent", 7, 1),
    }
    assert raw_null_counts <= set(rows(saved["null_counts"]))


def test_empty_input_produces_empty_panel(spark, folder_of):
    folder = folder_of()
    saved = jobs.save_panel(spark, folder, f"{folder}/out")
    assert rows(saved["panel"]) == []
    assert set(rows(saved["null_counts"], "n_rows", "n_null")) == {(0, 0)}
