"""Classification metrics, computed from a label column and one prediction column per model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present
from statloom.operators.joins import total, with_group_aggregates
from statloom.operators.ranking import most_frequent
from statloom.operators.reshape import stack_labelled, wide_to_long
from statloom.workspace import collect_at_most, materialize, create_local_df

BASELINE = "majority"
MAX_MATRIX_CLASSES = 1000
SCORES = ("precision_score", "recall_score", "f1_score")


def _with_baseline(df: DataFrame, label_col: str) -> DataFrame:
    """Filter to labelled rows and add the majority class as a baseline prediction. Ties go to the smallest class."""
    labelled = df.filter(all_present(label_col))
    return labelled.withColumn(
        BASELINE,
        total(labelled.groupBy(label_col).count(), most_frequent(label_col, "count")),
    )


def confusion_matrix(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return (true_class, predicted_class, n) for all pairs of classes seen in either column, including zero counts."""
    class_cols = ["true_class", "predicted_class"]
    pairs = (
        df.filter(all_present(label_col, prediction_col))
        .select(label_col, prediction_col)
        .toDF(*class_cols)
    )
    counts = materialize(pairs.groupBy(*class_cols).agg(F.count("*").alias("n")))
    distinct_classes = counts.select(F.explode(F.array(*class_cols))).distinct()
    classes = [
        name
        for (name,) in collect_at_most(distinct_classes, MAX_MATRIX_CLASSES, "classes")
    ]
    classes_df = create_local_df(
        df.sparkSession, [(classes,)], f"classes array<{distinct_classes.dtypes[0][1]}>"
    )
    cells = classes_df.select(
        *[F.explode("classes").alias(column) for column in class_cols]
    )
    return cells.join(counts, class_cols, "left").fillna(0, ["n"])


def compare_accuracy(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Return (model, n, accuracy) for each prediction column and for the `majority` baseline."""
    labelled = _with_baseline(df, label_col)
    models = [*prediction_cols, BASELINE]
    scores = [
        F.avg(F.col(name).eqNullSafe(F.col(label_col)).cast("double")).alias(name)
        for name in models
    ]
    long_df = wide_to_long(
        labelled.agg(F.count("*").alias("n"), *scores),
        ["n"],
        models,
        "model",
        "accuracy",
        keep_nulls=True,
    )
    return long_df.select("model", "n", "accuracy")


def classification_report(
    df: DataFrame, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Return support, precision, recall and F1 per model and class, with macro and weighted averages and accuracy.

    The `majority` baseline is reported alongside the models. A model's classes are those that appear in the labels or
    in its predictions. Undefined ratios are reported as 0.
    """
    labelled = _with_baseline(df, label_col).withColumn(
        "_truth", F.col(label_col).cast("string")
    )
    long_df = wide_to_long(
        labelled,
        ["_truth"],
        [*prediction_cols, BASELINE],
        "model",
        "_guess",
        "string",
        keep_nulls=True,
    )
    partial_counts = (
        long_df.groupBy("model", "_truth", "_guess")
        .count()
        .selectExpr(
            "model",
            "stack(2, _truth, count, 0L, if(_truth = _guess, count, 0L), _guess, 0L, count, 0L)"
            " as (class_name, support, predicted, correct)",
        )
    )
    sums = [F.sum(name).alias(name) for name in ("support", "predicted", "correct")]
    counts = materialize(
        partial_counts.filter(all_present("class_name"))
        .groupBy("model", "class_name")
        .agg(*sums)
    )
    divisors = (
        F.col("predicted"),
        F.col("support"),
        (F.col("predicted") + F.col("support")) / 2,
    )
    class_metrics = with_group_aggregates(
        counts, ["model"], accuracy=F.sum("correct") / F.sum("support")
    ).withColumns(
        {
            name: F.coalesce(F.try_divide("correct", divisor), F.lit(0.0))
            for name, divisor in zip(SCORES, divisors)
        }
    )

    def average_metrics(weight: Column) -> DataFrame:
        means = [
            (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name) for name in SCORES
        ]
        totals = F.lit("all").alias("class_name"), F.sum("support").alias("support")
        return class_metrics.groupBy("model", "accuracy").agg(*means, *totals)

    metrics_by_kind = {
        "class": class_metrics,
        "macro": average_metrics(F.lit(1)),
        "weighted": average_metrics(F.col("support")),
    }
    return stack_labelled(metrics_by_kind, "kind").select(
        "model", "kind", "class_name", "support", *SCORES, "accuracy"
    )
