"""Null-aware arithmetic, indicator flags, binning and numeric string parsing."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_INTEGER = "decimal(38,0)"


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return is_true(condition).cast("int")


def all_present(*columns: Column | str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this predicate is pushed down to the file scan."""
    return reduce(
        and_, (as_column(column).isNotNull() for column in columns), F.lit(True)
    )


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def nullify_placeholders(value: Column | str, *placeholders: object) -> Column:
    """Replace missing-value placeholders, such as '' or 0, with null."""
    value = as_column(value)
    return F.when(~value.isin(*placeholders), value)


def parse_bigint(text: Column | str) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint; return null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Parse a finite number in decimal or scientific notation as a double; return null for anything else."""
    text = as_column(text)
    pattern = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
    return finite(F.when(text.rlike(pattern), text.try_cast("double")))


def clip(
    value: Column | str, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip the value to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    value = as_column(value)
    return (
        F.when(value < F.lit(lower), lower)
        .when(value > F.lit(upper), upper)
        .otherwise(value)
    )


def zero_if_tiny(value: Column | str, threshold: float = 1e-12) -> Column:
    """Replace values whose magnitude is below the threshold with 0 to suppress floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) < threshold, 0.0).otherwise(value)


def cut(value: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bin (edge, next edge] that contains the value, or null if it is out of range."""
    if len(edges) != len(labels) + 1 or list(edges) != sorted(edges):
        raise ValueError("Give ascending edges, one more than there are labels.")
    value = as_column(value)
    bin_label = F.when(value <= edges[0], F.lit(None).cast("string"))
    for upper, label in zip(edges[1:], labels):
        bin_label = bin_label.when(value <= upper, label)
    return bin_label


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Sum across columns, skipping nulls; return 0 if all are null."""
    return reduce(
        add, (F.coalesce(column, F.lit(0.0)) for column in columns), F.lit(0.0)
    )


def linear_combination(
    intercept: Column | float, weights: Iterable, columns: Iterable[Column | str]
) -> Column:
    """Compute intercept + weight * column + ..., where weights may be numbers or columns."""
    terms = (
        as_column(column) * F.lit(weight)
        for column, weight in zip(columns, weights, strict=True)
    )
    return reduce(add, terms, F.lit(intercept))


def rounded_fraction(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide non-negative integers and round half to even, using exact arithmetic to detect ties."""
    scaled = numerator.cast(EXACT_INTEGER) * 10**places
    divisor = F.nullif(denominator.cast(EXACT_INTEGER), F.lit(0))
    quotient = F.call_function("div", scaled, divisor)
    midpoint_diff = scaled % divisor * 2 - divisor
    rounds_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    return (quotient + rounds_up.cast("int")) / float(10**places)


def replace_all(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Apply literal, case-sensitive replacements in the given order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return as_column(text)


def tokenize(text: Column | str) -> Column:
    """Lowercase the text and extract tokens of two or more Unicode letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]{2,}+"), 0)
