"""Small synthetic tables, each with known patterns and a few edge-case rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd

from tests.support import write_table

INVESTOR_GROUPS = 5


def _add_ids(records: list[dict], id_column: str = "row_id") -> list[dict]:
    return [{id_column: i, **record} for i, record in enumerate(records)]


def _generate_riders(rng: np.random.Generator) -> list[dict]:
    """Generate riders whose early trip count predicts retention and premium use, with lower ratings on long trips."""
    records = []
    for i in range(400):
        trips = int(rng.poisson(3))
        distance = round(float(rng.lognormal(1, 0.5)), 1)
        records.append(
            {
                "city": ["Marrowgate", "Veldenmoor"][i % 2],
                "phone": ["Lumo", "Tessel", "Lumo"][i % 3],
                "signup_date": date(2014, 1, 1 + i % 5),
                "last_trip_date": date(2014, 7, 1) if trips >= 3 else date(2014, 2, 1),
                "avg_dist": distance,
                "avg_rating_by_driver": min(
                    5.0, round(4.9 - distance / 20 + rng.normal() / 5, 1)
                ),
                "avg_rating_of_driver": None if i % 7 == 0 else 4.5,
                "surge_pct": float(rng.integers(30)),
                "avg_surge": 1.0,
                "trips_in_first_30_days": trips,
                "weekday_pct": float(rng.choice([0, 50, 100])),
                "premium_user": bool(rng.random() < trips / 8),
            }
        )
    edge_cases = [
        {},
        records[0],
        {**records[1], "avg_dist": 0.0, "premium_user": None},
        {"city": "Ûlm", "phone": "lumo"},
    ]
    return _add_ids(records + edge_cases, "rider_id")


def _write_funding_tables(output_dir: Path, rng: np.random.Generator) -> None:
    """Write funding tables in which well-funded companies have IPO status.

    Investor names are prefixed with their group ID, and each group invests in three categories.
    """
    companies, rounds, investments = [], [], []
    for i in range(300):
        name = f"firm {i}"
        is_ipo = i % 4 == 0
        group = i % INVESTOR_GROUPS
        companies.append(
            {
                "company_name": name,
                "company_category_code": f"{group}-{i % 3}",
                "status": "ipo" if is_ipo else "operating",
                "funding_rounds": 1,
            }
        )
        amount = int(rng.integers(1, 9) * (1e8 if is_ipo else 1e5))
        rounds.append(
            {
                "company_name": name,
                "funded_at": date(2010, 1, 1 + i % 28),
                "raised_amount_usd": amount,
            }
        )
        investments.append(
            {**rounds[-1], "investor_name": f"{group} fund {rng.integers(9)}"}
        )
    edge_cases = [
        {},
        {"company_name": "unlabelled"},
        {"company_name": "bare", "status": "closed"},
        companies[0],
    ]
    write_table(output_dir, "companies", _add_ids(companies + edge_cases))
    write_table(output_dir, "acquisitions", _add_ids([{}, {"company_name": "bought"}]))
    write_table(
        output_dir, "rounds", _add_ids([*rounds, {}, {"company_name": "firm 1"}])
    )
    write_table(
        output_dir,
        "investments",
        _add_ids([*investments, {}, investments[0], {"investor_name": "idle"}]),
    )


def _write_engagement_tables(output_dir: Path) -> None:
    """Write engagement tables in which every third user logs in daily for 14 days and the rest log in once."""
    start = datetime(2014, 1, 1, 12)
    users = [
        {"creation_time": start, "creation_source": "ab"[n % 2], "org_id": n % 5}
        for n in range(150)
    ]
    logins = [
        {"user_id": user_id, "time_stamp": start + timedelta(days=day)}
        for user_id in range(150)
        for day in range(14 if user_id % 3 == 0 else 1)
    ]
    write_table(output_dir, "app_users", _add_ids([*users, {}], "object_id"))
    write_table(
        output_dir,
        "logins",
        [*logins, {}, logins[0], {"user_id": 1}, {"user_id": 999, "time_stamp": start}],
    )


def _write_housing_tables(output_dir: Path, rng: np.random.Generator) -> None:
    """Write housing tables with three home value tiers (region ID modulo 3) and similar rents in all regions."""
    months = pd.date_range("2011-10-01", "2019-05-31", freq="BME")
    month_columns = months.strftime("m%Y_%m")
    records = []
    for region_id in range(30):
        baselines = {
            "home_value": 80_000 + 150_000 * (region_id % 3) + 500 * region_id,
            "rent": 1500 + region_id,
        }
        for metric, baseline in baselines.items():
            values = baseline * (1 + rng.normal(size=len(months)) / 200)
            values[len(records) + 1] = np.nan
            labels = {
                "region_name": "Hills",
                "city": "",
                "state_code": "MN",
                "metro": "",
                "county_name": "Saint X",
            }
            records.append(
                {
                    "metric": metric,
                    "region_id": region_id,
                    **labels,
                    **dict(zip(month_columns, values)),
                }
            )
    edge_cases = [records[0], {"metric": "rent", "region_id": 99}]
    pd.DataFrame(_add_ids(records + edge_cases)).to_parquet(
        output_dir / "region_metrics.parquet"
    )
    rates = [{"rate_date": day, "rate_pct": 4.0} for day in months.date]
    write_table(output_dir, "mortgage_rates", _add_ids([{}, *rates]))
    tax = {
        "row_id": 0,
        "sheet": "MN",
        "line_no": 4,
        "county_name": "St. X, Somewhere",
        "county_avg": " 10.5 ",
    }
    write_table(output_dir, "county_taxes", [tax])
    write_table(
        output_dir, "state_insurance", [{"state_code": "MN", "monthly_insurance": 80.0}]
    )


def _write_review_tables(output_dir: Path) -> None:
    """Write documents and labels in which every second review is positive."""
    texts = [
        f"A {'superb, Épatant' if n % 2 else 'dreary, flat'} film, seen {n % 4 + 10} times"
        for n in range(60)
    ]
    write_table(
        output_dir,
        "documents",
        _add_ids(
            [{"text": text} for text in (*texts, "", None, "unlabelled")], "doc_id"
        ),
    )
    write_table(
        output_dir,
        "labels",
        _add_ids([{"quality": n % 2 or None} for n in range(62)], "doc_id"),
    )


def write_all(output_dir: Path) -> str:
    rng = np.random.default_rng(0)
    write_table(output_dir, "riders", _generate_riders(rng))
    _write_funding_tables(output_dir, rng)
    _write_engagement_tables(output_dir)
    _write_housing_tables(output_dir, rng)
    _write_review_tables(output_dir)
    return str(output_dir)
