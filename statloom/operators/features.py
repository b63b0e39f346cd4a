"""Feature preprocessing: imputation, scaling and encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, flag
from statloom.operators import moments
from statloom.operators.joins import with_group_aggregates
from statloom.operators.ordered import number_rows
from statloom.operators.quantiles import exact_median
from statloom.workspace import fits_broadcast


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each column with the mean of its non-null values."""
    means = {f"_mean_{name}": F.avg(name) for name in columns}
    filled = {name: F.coalesce(name, f"_mean_{name}") for name in columns}
    return with_group_aggregates(df, **means).withColumns(filled).drop(*means)


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each column with the exact median of its non-null values."""
    return df.withColumns(
        {name: F.coalesce(name, exact_median(df, name)) for name in columns}
    )


def standardize(
    df: DataFrame, columns: Mapping[str, str], sample: bool = False
) -> DataFrame:
    """Add z-scores; `columns` maps output names to source columns. Nulls stay null and a constant column gives 0."""
    stats, z_scores = {}, {}
    for name, source in columns.items():
        stats[f"_mean_{name}"] = moments.mean(source)
        stats[f"_sd_{name}"] = moments.deviation(source, sample)
        scale = F.when(F.col(f"_sd_{name}") > 0, F.col(f"_sd_{name}")).otherwise(1.0)
        z_scores[name] = (F.col(source) - F.col(f"_mean_{name}")) / scale
    return with_group_aggregates(df, **stats).withColumns(z_scores).drop(*stats)


def build_code_table(df: DataFrame, value_col: str, code_col: str) -> DataFrame:
    """Index a column's distinct non-null values from 0 in sorted order. Join on either column to encode or decode."""
    numbered = number_rows(
        df.filter(all_present(value_col)).select(value_col).distinct(),
        [value_col],
        code_col,
    )
    return numbered.withColumn(code_col, (F.col(code_col) - 1).cast("int"))


def with_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the code column from a `build_code_table` lookup. Null and unknown values are encoded as -1."""
    value_col, code_col = codes.columns
    return df.join(
        codes.hint("broadcast" if fits_broadcast(codes) else "merge"), value_col, "left"
    ).fillna(-1, [code_col])


def substring_flags(column: str, substrings: Mapping[str, str]) -> dict[str, Column]:
    """Return a named 0/1 column per substring, indicating whether the text contains a literal match."""
    return {
        name: flag(F.col(column).contains(substring))
        for name, substring in substrings.items()
    }
