"""Summary statistics and rankings for the funding data."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import (
    EXACT_INTEGER,
    all_present,
    parse_bigint,
    nullify_placeholders,
)
from statloom.operators.charts import binned_pairs
from statloom.operators.inference import pairwise_z, rejection_summary
from statloom.operators.joins import flag_membership, total
from statloom.operators.moments import group_moments
from statloom.operators.ordered import number_rows
from statloom.operators.quantiles import box_stats, exact_quantiles
from statloom.operators.ranking import deduplicate_by_key, top_k, value_counts
from statloom.operators.reshape import stack_labelled, wide_to_long
from statloom.plans.funding.companies import NAME, DURATIONS, TRACKED_ROUNDS, span_days
from statloom.workspace import materialize, create_local_df

STATUSES = ("operating", "acquired", "closed", "ipo")
POST_IPO = "post-ipo"


def summarise_rounds(features: DataFrame) -> DataFrame:
    """Compute the mean amount and box plot statistics of the gap in days per round number, treating 0 as missing."""
    round_numbers = range(1, TRACKED_ROUNDS + 1)
    stack_args = ", ".join(
        f"{k}, double(rdamt_{k}), double(rddt_diff_{k})" for k in round_numbers
    )
    unpivoted = features.selectExpr(
        f"stack({TRACKED_ROUNDS}, {stack_args}) as (round_no, amount, gap)"
    )
    cleaned = unpivoted.withColumns(
        {name: nullify_placeholders(name, 0.0) for name in ("amount", "gap")}
    )
    cleaned = materialize(cleaned.filter(all_present(F.coalesce("amount", "gap"))))
    amounts = cleaned.groupBy("round_no").agg(
        F.count("amount").alias("amount_count"), F.avg("amount").alias("mean_amount")
    )
    gaps = (
        box_stats(cleaned, "gap", ["round_no"])
        .withColumn("q50", F.bround("q50"))
        .withColumnsRenamed(
            {
                "n": "gap_count",
                "q25": "gap_q1",
                "q50": "gap_median",
                "q75": "gap_q3",
                "outliers": "gap_outliers",
            }
        )
    )
    summary = create_local_df(
        features.sparkSession, zip(round_numbers), "round_no int"
    ).join(amounts, "round_no", "left")
    return summary.join(gaps, "round_no", "left").fillna(
        0, ["amount_count", "gap_count", "gap_outliers"]
    )


def rank_round_types(rounds: DataFrame) -> DataFrame:
    """Rank round types by mean amount, by frequency, and by mean amount excluding the very large post-IPO rounds."""
    type_col = "funding_round_type"
    amount = F.col("raised_amount_usd")
    type_stats = (
        rounds.filter(all_present(type_col))
        .groupBy(type_col)
        .agg(
            F.count(amount).alias("n_amounts"),
            (
                F.try_divide(
                    F.sum(amount.cast(EXACT_INTEGER)).cast("double"), F.count(amount)
                )
                / 1e6
            ).alias("mean_millions"),
        )
    )
    ranked = number_rows(
        type_stats, [F.desc_nulls_last("mean_millions"), type_col], "amount_rank"
    )
    ranked = number_rows(ranked, [F.desc("n_amounts"), type_col], "count_rank")
    rank = F.col("amount_rank")
    is_post_ipo = F.col(type_col) == POST_IPO
    adjusted_rank = F.when(
        rank > total(ranked.filter(is_post_ipo), F.max(rank)), rank - 1
    ).otherwise(rank)
    ranks = {
        "amount_rank": rank,
        "count_rank": F.col("count_rank"),
        "amount_rank_ex_ipo": F.when(~is_post_ipo, adjusted_rank),
    }
    return ranked.withColumns(
        {name: value.cast("int") for name, value in ranks.items()}
    )


def top_k_investors(investments: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k investors by total amount and the top k by number of non-null amounts."""
    investors = (
        investments.filter(all_present("investor_name"))
        .groupBy("investor_name")
        .agg(
            F.coalesce(
                F.sum(F.col("raised_amount_usd").cast(EXACT_INTEGER)), F.lit(0)
            ).alias("total_usd"),
            F.count("raised_amount_usd").alias("n_amounts"),
        )
    )
    metrics = {"amount": "total_usd", "frequency": "n_amounts"}
    rankings = {
        name: top_k(investors, k, [F.desc(metric), "investor_name"])
        for name, metric in metrics.items()
    }
    total_usd = F.col("total_usd").try_cast("bigint")
    return stack_labelled(rankings, "ranking").select(
        "ranking", "place", "investor_name", total_usd, "n_amounts"
    )


def top_k_regions(
    companies: DataFrame, investments: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top k regions by company count and the top k by investment count.

    Shares are relative to the number of distinct company names and the total number of investments, respectively.
    """
    name_count = total(companies.select(NAME).distinct(), F.count("*"))
    region_counts = {
        "company": value_counts(companies, "company_region", out_of=name_count),
        "investor": value_counts(investments, "investor_region"),
    }
    columns = "region_name", "n", "share"
    rankings = {
        side: top_k(df.toDF(*columns), k, [F.desc("n"), "region_name"])
        for side, df in region_counts.items()
    }
    return stack_labelled(rankings, "side").select("side", "place", *columns)


def duration_distributions(milestones: DataFrame) -> DataFrame:
    """Bin the milestone durations for two charts.

    `matrix` covers all pairs of durations; `waited` has histograms for companies first funded after their founding day.
    """
    durations = materialize(milestones.select(*DURATIONS))
    histogram_pairs = [
        (name, name) for name in ("found_to_fund_days", "first_to_last_fund_days")
    ]
    charts = {
        "matrix": binned_pairs(
            durations, list(combinations_with_replacement(sorted(DURATIONS), 2))
        ),
        "waited": binned_pairs(
            durations.filter("found_to_fund_days > 0"), histogram_pairs
        ),
    }
    return stack_labelled(charts, "chart")


def duration_quartiles(master: DataFrame) -> DataFrame:
    """Compute exact quartiles of each milestone duration, in days, by company status."""
    durations = master.filter(all_present("status")).withColumns(span_days())
    return exact_quantiles(
        wide_to_long(durations, ["status"], list(DURATIONS), "span", "days"),
        "days",
        ["status", "span"],
    )


def reconcile_funding(
    companies: DataFrame, rounds: DataFrame, investments: DataFrame
) -> DataFrame:
    """Reconcile the funding declared in `companies` against the rounds and investments tables."""
    valid_companies = companies.filter(all_present(NAME)).select(
        NAME, "row_id", "funding_rounds", "funding_total_usd"
    )
    declared = deduplicate_by_key(valid_companies, [NAME], ["row_id"]).select(
        NAME,
        F.col("funding_rounds").alias("declared_rounds"),
        parse_bigint("funding_total_usd").alias("declared_usd"),
    )
    recorded = rounds.groupBy(NAME).agg(
        F.count("*").alias("recorded_rounds"),
        F.try_sum("raised_amount_usd").alias("recorded_usd"),
    )
    reconciled = declared.join(recorded, NAME, "left").fillna(0, ["recorded_rounds"])
    reconciled = reconciled.withColumn(
        "unrecorded_usd", F.try_subtract("declared_usd", "recorded_usd")
    )
    return flag_membership(
        reconciled,
        investments.filter(all_present("investor_name")),
        [NAME],
        "has_investors",
    )


def with_declared_total(companies: DataFrame) -> DataFrame:
    """Parse declared funding into `total_usd`, dropping rows with missing or non-numeric values."""
    return companies.withColumn("total_usd", parse_bigint("funding_total_usd")).filter(
        all_present("total_usd")
    )


def compare_categories(companies: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Run pairwise z-tests for differences in mean declared funding between categories."""
    declared = with_declared_total(companies).withColumnRenamed(
        "company_category_code", "group"
    )
    tests = pairwise_z(group_moments(declared, ["group"], "total_usd"), "group", alpha)
    return tests.select(
        "group_a",
        "group_b",
        "n_a",
        "n_b",
        "mean_diff",
        "std_error",
        "z",
        "p_value",
        "rejected",
    )


def rejection_reports(tests: DataFrame) -> dict[str, DataFrame]:
    """Return the significant pairs numbered in z-score order (`rejected`), and their count and share (`summary`)."""
    rejected = number_rows(tests.filter("rejected"), ["z", "group_a", "group_b"])
    return {"rejected": rejected, "summary": rejection_summary(tests)}
