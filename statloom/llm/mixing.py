"""Upsample and downsample documents so that each source makes up its target share of a training mix.

Sizes are aggregated per source to compute sampling rates, which are joined back to the documents. A document is
emitted floor(rate) times, plus once more if a hash-seeded random draw falls below the rate's fractional part. Documents
are not shuffled if the source table is small enough to broadcast; otherwise, only those of small sources are.

When a few long documents dominate a source, sampling variance can push it far from its target. Such a source is
resampled with the next seed (rejective sampling; Fuller, 2009). A single aggregation evaluates all the seeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.randomness import uniform
from statloom.operators.joins import join_skewed_lookup
from statloom.operators.ordered import number_rows
from statloom.workspace import materialize

MAX_ATTEMPTS = 16


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to the sources in code point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = F.pmod(F.col("place") - 1, len(cycle)).cast("int")
    return sources.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def _null_safe_source_key() -> Column:
    """Build a null-safe join key from the source column."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _solve_budget_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the allocation per unit of weight at which the targets, each capped at its `ceiling`, sum to the budget."""
    budget_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * budget_per_weight >= F.col("ceiling")
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("ceiling"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else budget_per_weight
        )
        if next_estimate <= budget_per_weight:
            return budget_per_weight
        budget_per_weight = next_estimate


def _compute_sampling_rates(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Return (key, documents, source_size, target, rate) for every source."""
    totals = doc_sizes.groupBy("key").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    ceiling = F.col("source_size") * float(max_repeats)
    sources = materialize(
        totals.join(source_weights, "key", "left")
        .fillna({"weight": 0.0})
        .withColumn("ceiling", ceiling)
    )
    budget_per_weight = _solve_budget_per_weight(
        sources, budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )
    target = F.least("ceiling", F.col("weight") * budget_per_weight)
    rate = F.when(
        F.col("source_size") > 0,
        F.least(target / F.col("source_size"), F.lit(max_repeats)),
    ).otherwise(0.0)
    return sources.select(
        "key", "documents", "source_size", target.alias("target"), rate.alias("rate")
    )


def _copies(attempt: Column, seed: int) -> Column:
    """Stochastically round `rate` to a copy count, rounding up with probability equal to its fractional part."""
    draw = uniform("doc_id", attempt, seed=seed, purpose="mix")
    return (F.floor("rate") + (draw < F.col("rate") % 1).cast("int")).cast("int")


def _select_sampling_attempts(
    doc_sizes: DataFrame, rates: DataFrame, tolerance: float, seed: int
) -> DataFrame:
    """Add each source's first `attempt` whose sampled size is within tolerance of its target, or else the closest."""
    docs_with_rates = join_skewed_lookup(
        doc_sizes, rates, ["key"], "documents", "inner"
    )
    sampled_sizes = F.array(
        *[
            F.sum(F.col("size") * _copies(F.lit(attempt), seed))
            for attempt in range(MAX_ATTEMPTS)
        ]
    )
    attempt_totals = docs_with_rates.groupBy(*rates.columns).agg(
        sampled_sizes.alias("taken")
    )
    target = F.col("target")
    errors = F.transform(
        "taken",
        lambda sampled_size: F.greatest(
            F.abs(sampled_size - target), tolerance * target
        ),
    )
    attempt = (F.array_position(errors, F.array_min(errors)) - 1).cast("int")
    return materialize(attempt_totals.select(*rates.columns, attempt.alias("attempt")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    tolerance: float | None = 0.05,
) -> DataFrame:
    """Compute the number of copies of each row of `docs` (doc_id, source, text), given `weights` (source, weight).

    A total of `budget` times the corpus size is allocated to the sources by weight. Each target is capped at
    `max_repeats` times its source's size, and the excess is redistributed by weight. `size` defaults to the word count.
    A source whose relative error from its target exceeds `tolerance` is resampled, falling back to the closest of
    `MAX_ATTEMPTS` attempts. With `tolerance=None`, the first attempt is always used, so the draws are independent.

    Returns one row per input row: document (the whole input row as a struct, to avoid column name collisions), size,
    source_size, target, rate and copies. Draws are hashes of doc_id, so they are deterministic, and rows of a source
    with the same or a null id get the same draw. Null is treated as a separate source. A null size or text has size 0.
    A source of size 0, or without a positive weight, gets no copies; one listed twice uses its larger weight. Empty
    input returns no rows. Long texts are counted in full and never truncated, so one that dominates its source can
    cause that source to miss its target.
    """
    size = (
        word_count("text")
        if size is None
        else F.coalesce(size.cast("bigint"), F.lit(0))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        _null_safe_source_key(),
        size.alias("size"),
    )
    doc_sizes = materialize(keyed_docs.drop("document"))
    rates = _compute_sampling_rates(doc_sizes, weights, budget, max_repeats)
    if tolerance is None:
        rates = rates.withColumn("attempt", F.lit(0))
    else:
        rates = _select_sampling_attempts(doc_sizes, rates, tolerance, seed)
    docs_with_rates = join_skewed_lookup(
        keyed_docs, rates, ["key"], "documents", "inner"
    )
    copies = _copies(F.col("attempt"), seed)
    return docs_with_rates.select(
        "document", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def replicate_documents(plan: DataFrame) -> DataFrame:
    """Emit each document of a `plan_mix` result `copies` times, with its original columns."""
    return plan.select(
        "document", F.explode(F.array_repeat(F.lit(True), "copies"))
    ).select("document.*")
