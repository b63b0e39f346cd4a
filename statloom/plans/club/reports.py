"""Standard club reports over three tables or views in the session catalog:

    facilities (facid, facility, membercost, guestcost, monthlymaintenance)
    members    (memid, member_name, joindate)
    bookings   (facid, memid, starttime, slots)

Costs are per slot. Guests book under one shared account and pay the guest rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import finite, is_true
from statloom.operators.joins import prepare_lookup, rows_at_max, total
from statloom.operators.ordered import number_rows
from statloom.workspace import materialize

GUEST_MEMBER_ID = 0
_SLOTS_LIMIT = 1e100


def _booking_cost() -> Column:
    rate = F.when(F.col("by_guest"), F.col("guestcost")).otherwise(F.col("membercost"))
    return finite(F.col("slots") * rate.cast("double"))


@dataclass(frozen=True)
class ClubTables:
    """Reports over the club's tables. Table names may be database-qualified."""

    spark: SparkSession
    facilities: str = "facilities"
    members: str = "members"
    bookings: str = "bookings"

    def _bookings(self) -> DataFrame:
        return self.spark.table(self.bookings).withColumn(
            "by_guest", F.col("memid") == GUEST_MEMBER_ID
        )

    def fee_report(
        self,
        listed_ids: Sequence[int] = (1, 5),
        cheap_threshold: float = 100,
        fee_multiple: int = 5,
    ) -> DataFrame:
        """Compare each facility's member fee with its monthly maintenance cost.

        A positive fee is flagged as low if `fee_multiple` times the fee is less than the maintenance cost.
        """
        facilities = self.spark.table(self.facilities).select(
            "facid", "facility", "membercost", "monthlymaintenance"
        )
        fee = F.col("membercost")
        maintenance = F.col("monthlymaintenance")
        has_fee = is_true(fee > 0)
        return number_rows(facilities, [fee.desc_nulls_last(), "facid"]).select(
            *facilities.columns,
            has_fee.alias("paid"),
            F.try_divide(fee, maintenance).alias("fee_share"),
            (has_fee & is_true(fee * fee_multiple < maintenance)).alias("low_fee"),
            F.when(maintenance <= cheap_threshold, "cheap")
            .otherwise("expensive")
            .alias("cost_band"),
            F.col("facid").isin(*listed_ids).alias("listed"),
            F.when(has_fee, F.col("place")).alias("fee_place"),
            total(facilities, F.count_if(fee == 0)).alias("free_facilities"),
        )

    def newest_members(self) -> DataFrame:
        """Return all members with the latest `joindate`, excluding the guest account."""
        members = self.spark.table(self.members).filter(
            F.col("memid") != GUEST_MEMBER_ID
        )
        return rows_at_max(
            members.select("memid", "member_name", "joindate"), "joindate"
        )

    def court_users(self, court: str = "Tennis Court") -> DataFrame:
        """Return distinct booked (member, facility) pairs whose facility name contains `court`, ranked by member name."""
        courts = (
            self.spark.table(self.facilities)
            .filter(F.col("facility").contains(court))
            .select("facid", "facility")
        )
        court_bookings = (
            self._bookings()
            .filter(~F.col("by_guest"))
            .join(prepare_lookup(courts), "facid")
        )
        members = self.spark.table(self.members).select("memid", "member_name")
        member_courts = (
            court_bookings.select("memid", "facid", "facility")
            .distinct()
            .join(members, "memid")
        )
        label = F.concat("member_name", F.lit(" - "), "facility").alias("member_court")
        ranked = number_rows(
            member_courts, [F.asc_nulls_last("member_name"), "memid", "facid"]
        )
        return ranked.select(
            "memid", "facid", "member_name", "facility", label, "place"
        )

    def costly_bookings(self, day: date | str, threshold: float = 30) -> DataFrame:
        """Return the bookings on `day` that cost more than `threshold`, ranked by descending cost."""
        bookings = self._bookings()
        start = F.lit(day).cast("date")
        day_bookings = bookings.filter(
            (F.col("starttime") >= start) & (F.col("starttime") < F.date_add(start, 1))
        )
        with_cost = day_bookings.join(
            self.spark.table(self.facilities), "facid"
        ).withColumn("cost", _booking_cost())
        columns = "facid", "facility", "memid", "member_name", "cost"
        costly = (
            with_cost.filter(F.col("cost") > threshold)
            .join(self.spark.table(self.members), "memid")
            .select(*columns)
        )
        # Bookings have no primary key. A materialized row ID breaks ties, so even a large group of duplicates can be
        # numbered across multiple tasks.
        with_row_id = materialize(
            costly.withColumn("serial", F.monotonically_increasing_id())
        )
        return number_rows(
            with_row_id, [F.desc("cost"), "facid", "memid", "serial"]
        ).select("place", *columns)

    def low_revenue_facilities(self, threshold: float = 1000) -> DataFrame:
        """Return booked facilities with revenue below `threshold`, ranked by descending revenue."""
        # Pre-aggregate slots to avoid join skew: a popular facility contributes only two rows (member and guest).
        # Extreme slot counts are grouped separately so that a non-finite cost does not null out the valid ones.
        outlier_slots = F.when(F.abs("slots") > _SLOTS_LIMIT, F.col("slots"))
        slot_totals = (
            self._bookings()
            .groupBy("facid", "by_guest", outlier_slots)
            .agg(F.sum("slots").alias("slots"))
        )
        with_rates = slot_totals.join(self.spark.table(self.facilities), "facid")
        revenues = with_rates.groupBy("facid", "facility").agg(
            F.sum(_booking_cost()).alias("revenue")
        )
        return number_rows(
            revenues.filter(F.col("revenue") < threshold), [F.desc("revenue"), "facid"]
        )
