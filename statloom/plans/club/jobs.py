"""Club reporting jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from statloom.plans.club.reports import ClubTables
from statloom.sources.outputs import Outputs, Tables
from statloom.sources.tables import register_tables


def report_on_club(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    day: date | str,
    court: str = "Tennis Court",
) -> Tables:
    """Write all club reports from the facilities, members and bookings in `data_dir`; `day` filters costly bookings."""
    club = ClubTables(spark)
    register_tables(spark, data_dir, club.facilities, club.members, club.bookings)
    return Outputs(spark, out_dir).publish_all(
        {
            "fees": club.fee_report(),
            "newest_members": club.newest_members(),
            "court_users": club.court_users(court),
            "costly_bookings": club.costly_bookings(day),
            "low_revenue_facilities": club.low_revenue_facilities(),
        }
    )
