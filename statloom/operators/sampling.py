"""Holdout splits, cross-validation folds and bootstrap samples, deterministic given a seed and a unique row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.randomness import uniform_to_poisson, uniform
from statloom.operators.ordered import number_rows


def held_out(key: str, fraction: float, seed: int) -> Column:
    """Flag a random fraction of rows as holdout. A row's assignment is stable when other rows are added or removed."""
    return uniform(key, seed=seed, purpose="hold-out") < fraction


def stratified_folds(
    df: DataFrame, key: str, label: str, folds: int, seed: int
) -> DataFrame:
    """Add a random 1-based `fold` column such that fold sizes differ by at most 1 within each label."""
    numbered_df = number_rows(
        df, [label, uniform(key, seed=seed, purpose="folds"), key], "fold"
    )
    return numbered_df.withColumn("fold", ((F.col("fold") - 1) % folds + 1).cast("int"))


def contiguous_folds(df: DataFrame, key: str, folds: int) -> DataFrame:
    """Add a 1-based `fold` column that splits the rows into equal-sized key ranges; the first folds get the remainder.

    Only the keys are sorted, to find the fold boundaries. The full rows are not shuffled.
    """
    keys = number_rows(df.select(key), [key], "_place")
    fold_size, remainder = divmod(keys.count(), folds)
    start_positions = [
        fold * fold_size + min(fold, remainder) + 1 for fold in range(1, folds)
    ]
    start_keys = (
        keys.filter(F.col("_place").isin(start_positions)).select(key).collect()
    )
    return df.withColumn(
        "fold",
        sum(((F.col(key) >= start).cast("int") for (start,) in start_keys), F.lit(1)),
    )


def train_test_split(
    df: DataFrame, key: str, label: str, test_share: float, folds: int, seed: int
) -> DataFrame:
    """Add an `is_test` flag, and assign each training row a `fold` stratified by label."""
    flagged_df = df.withColumn("is_test", held_out(key, test_share, seed))
    train_df = stratified_folds(
        flagged_df.filter(~F.col("is_test")), key, label, folds, seed
    )
    return train_df.unionByName(flagged_df.filter("is_test"), allowMissingColumns=True)


def bootstrap(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Resample with replacement, numbering the copies of each row in `copy_no`.

    Each row is sampled a Poisson(1) number of times, which avoids a shuffle. The expected row count is that of `df`.
    """
    sampled_df = df.withColumn(
        "_copies", uniform_to_poisson(uniform(key, seed=seed, purpose="bootstrap"))
    ).filter("_copies > 0")
    return sampled_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "_copies"))
    ).drop("_copies")
