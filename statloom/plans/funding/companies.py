"""Build company-level tables: master records, funding history, investor scores and model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import (
    EXACT_INTEGER,
    all_present,
    clip,
    rounded_fraction,
    row_sum,
)
from statloom.functions.dates import parse_day
from statloom.operators.features import build_code_table, impute_median, with_codes
from statloom.operators.joins import join_many, join_null_safe
from statloom.operators.ordered import running_sum
from statloom.operators.quantiles import with_mean_ranks
from statloom.operators.ranking import deduplicate_by_key, top_k_per_group
from statloom.operators.reshape import pivot_unique, sequence_to_wide
from statloom.operators.series import Series
from statloom.workspace import materialize, run_concurrently

NAME = "company_name"
TRACKED_ROUNDS = 14

IDENTITY_COLUMNS = (
    "company_permalink",
    "company_name",
    "company_category_code",
    "company_country_code",
    "company_state_code",
    "company_region",
    "company_city",
)
COMPANY_DATES = (
    "founded_at",
    "first_funding_at",
    "last_funding_at",
    "last_milestone_at",
)

# Maps each duration column (in days) to its start and end date columns.
DURATIONS = {
    "first_to_last_fund_days": ("first_funding_at", "last_funding_at"),
    "last_to_acq_days": ("last_funding_at", "acquired_at"),
    "found_to_acq_days": ("founded_at", "acquired_at"),
    "first_fund_to_acq_days": ("first_funding_at", "acquired_at"),
    "found_to_fund_days": ("founded_at", "first_funding_at"),
}


def round_column_names(prefix: str) -> list[str]:
    """Return one `<prefix>_<round number>` column name per tracked funding round."""
    return [f"{prefix}_{round_no}" for round_no in range(1, TRACKED_ROUNDS + 1)]


FEATURES = (
    "funding_rounds",
    *round_column_names("invscore"),
    *round_column_names("invct"),
    *round_column_names("rddt_diff"),
    *round_column_names("rdamt"),
    "funding_total",
    "category_code",
    "region_code",
)


def master_records(companies: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Merge companies and acquisitions, keeping the first record per company name, and parse the date columns.

    An acquisition matches a company only if all identity columns are equal under null-safe comparison.
    """
    unique_companies = deduplicate_by_key(
        companies.filter(all_present(NAME)), [NAME], ["row_id"]
    )
    deals = acquisitions.filter(all_present(NAME)).withColumn(
        "status", F.lit("acquired")
    )
    join_keys = [*IDENTITY_COLUMNS, "status"]
    first_deals = (
        deduplicate_by_key(deals, join_keys, ["row_id"])
        .drop("row_id")
        .withColumn("origin", F.lit("both"))
    )
    joined = join_null_safe(unique_companies, first_deals, join_keys, "left").fillna(
        {"origin": "companies"}
    )
    unmatched = deduplicate_by_key(deals, [NAME], ["row_id"]).join(
        unique_companies.select(NAME), NAME, "left_anti"
    )
    records = joined.unionByName(
        unmatched.withColumn("origin", F.lit("acquisitions")), allowMissingColumns=True
    )
    parsed = records.withColumns(
        {name: parse_day(name, "/-") for name in (*COMPANY_DATES, "acquired_at")}
    )
    profile_cols = (
        "company_permalink",
        "company_category_code",
        "company_region",
        "status",
        "funding_rounds",
    )
    return parsed.select(
        NAME,
        "origin",
        *profile_cols,
        *COMPANY_DATES,
        "acquirer_name",
        "acquired_at",
        "price_amount",
    )


def _first_rounds(rounds: DataFrame, max_rounds: int) -> DataFrame:
    order_by = [F.asc_nulls_last("funded_at"), "row_id"]
    return top_k_per_group(
        rounds.filter(all_present(NAME)), [NAME], max_rounds, order_by, "round_no"
    )


def round_types(rounds: DataFrame, max_rounds: int = 5) -> DataFrame:
    """Pivot the types of each company's first `max_rounds` funding rounds into one column per round."""
    first_rounds = _first_rounds(rounds, max_rounds).withColumn(
        "label", F.format_string("round_type_%d", "round_no")
    )
    labels = [f"round_type_{round_no}" for round_no in range(1, max_rounds + 1)]
    return pivot_unique(first_rounds, [NAME], "label", labels, "funding_round_type")


def round_history(rounds: DataFrame) -> DataFrame:
    """Pivot each company's first rounds to wide format: amount in millions, date and days since the previous round."""
    first_rounds = _first_rounds(rounds, TRACKED_ROUNDS)
    gap_days = F.datediff("funded_at", Series([NAME], "round_no").previous("funded_at"))
    events = first_rounds.withColumns(
        {"millions": F.col("raised_amount_usd") / 1e6, "gap": gap_days}
    )
    label = F.when(
        F.col("round_no") == 1,
        F.concat(NAME, F.lit("_"), "funding_round_type", F.lit("_1")),
    )
    value_cols = {"rdamt": "millions", "rddt": "funded_at", "rddt_diff": "gap"}
    wide = sequence_to_wide(
        events,
        [NAME],
        "round_no",
        value_cols,
        TRACKED_ROUNDS,
        first_round_label=F.max(label),
    )
    return rounds.groupBy(NAME).agg(F.count("*").alias("n_rounds")).join(wide, NAME)


def investor_scores(investments: DataFrame) -> DataFrame:
    """Score each funding round by the mean percentile rank of its investors' cumulative investment to date.

    Running totals are ranked across all dates, which introduces look-ahead bias; do not use the score for backtests.
    """
    dated = investments.filter(all_present(NAME, "funded_at"))
    valid_investments = dated.filter(
        all_present("investor_name", "raised_amount_usd")
    ).drop("investor_region")
    amount = F.col("raised_amount_usd").cast(EXACT_INTEGER)
    running_totals = running_sum(
        valid_investments,
        amount,
        ["funded_at", "row_id"],
        "invested",
        by=["investor_name"],
    )
    ranked = with_mean_ranks(
        materialize(running_totals.select(NAME, "funded_at", "invested")), "invested"
    )
    rank_sum = F.sum(F.col("twice_rank").cast(EXACT_INTEGER))
    scale = F.sum(F.col("ranked").cast(EXACT_INTEGER) * 2)
    scores = ranked.groupBy(NAME, "funded_at").agg(
        rounded_fraction(rank_sum, scale, places=3).alias("score")
    )
    sizes = dated.groupBy(NAME, "funded_at").agg(
        F.count("investor_name").alias("investor_rows")
    )
    round_no = Series([NAME], "funded_at").position().alias("round_no")
    return sizes.join(scores, [NAME, "funded_at"], "left").select(
        NAME, "funded_at", round_no, "investor_rows", "score"
    )


def span_days() -> dict[str, Column]:
    """Return a date difference expression for each entry in `DURATIONS`, null if either date is missing."""
    return {name: F.datediff(end, start) for name, (start, end) in DURATIONS.items()}


def _with_durations(records: DataFrame) -> DataFrame:
    """Add the duration columns. Days to first funding is 0 for unfunded companies and median-imputed if missing."""
    durations = materialize(
        records.fillna(0, ["funding_rounds"]).withColumns(span_days())
    )
    days_to_funding = F.when(F.col("funding_rounds") == 0, 0.0).otherwise(
        F.col("found_to_fund_days")
    )
    return impute_median(durations, ["found_to_fund_days"]).withColumn(
        "found_to_fund_days", days_to_funding
    )


def _funded_companies(investments: DataFrame) -> DataFrame:
    return investments.filter(all_present(NAME, "funded_at")).select(NAME).distinct()


def milestones(
    master: DataFrame, rounds: DataFrame, investments: DataFrame
) -> DataFrame:
    """Compute days between founding, first and last funding, and acquisition for companies in any input table."""
    funded = (
        rounds.filter(all_present(NAME))
        .select(NAME)
        .union(_funded_companies(investments))
        .distinct()
    )
    dates = master.select(NAME, "funding_rounds", *COMPANY_DATES, "acquired_at")
    return _with_durations(dates.join(funded, NAME, "full")).select(
        NAME, "funding_rounds", *DURATIONS
    )


def funding_records(
    master: DataFrame, rounds: DataFrame, investments: DataFrame
) -> DataFrame:
    """Combine master records, durations and funding history for companies in any input, and recompute total funding.

    The first round's gap is the days since founding, clipped at 0. Companies that declare funding but have no known
    amounts are dropped, because their total is unknown rather than 0.
    """
    history = round_history(rounds).select(
        NAME, *round_column_names("rdamt"), *round_column_names("rddt_diff")
    )
    records = _with_durations(
        join_many([master, history, _funded_companies(investments)], [NAME])
    )
    derived_cols = {
        "rddt_diff_1": clip("found_to_fund_days", lower=0.0),
        "funding_total": row_sum(round_column_names("rdamt")),
    }
    return records.withColumns(derived_cols).filter(
        "funding_rounds < 1 or funding_total != 0"
    )


def _investors_by_round(investments: DataFrame) -> DataFrame:
    value_cols = {"invscore": "score", "invct": "investor_rows"}
    return sequence_to_wide(
        investor_scores(investments), [NAME], "round_no", value_cols, TRACKED_ROUNDS
    )


def _encode_records(
    master: DataFrame, rounds: DataFrame, investments: DataFrame
) -> DataFrame:
    master = materialize(master)
    records, category_codes, region_codes = run_concurrently(
        master.sparkSession,
        lambda: funding_records(master, rounds, investments),
        lambda: build_code_table(master, "company_category_code", "category_code"),
        lambda: build_code_table(master, "company_region", "region_code"),
    )
    return with_codes(with_codes(records, category_codes), region_codes)


def feature_table(
    master: DataFrame, rounds: DataFrame, investments: DataFrame
) -> DataFrame:
    """Return each company's status and `FEATURES`, excluding acquisition data to prevent target leakage."""
    records, investor_features = run_concurrently(
        master.sparkSession,
        lambda: _encode_records(master, rounds, investments),
        lambda: materialize(_investors_by_round(investments)),
    )
    return records.join(investor_features, NAME, "left").select(
        NAME, "status", *FEATURES
    )
