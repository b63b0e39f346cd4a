"""L2-regularised binary logistic regression and cross-validation.

A model minimises the total log loss plus the sum of squared weights divided by 2C; the intercept is not penalised.
All models in a grid search, one per C and fold, take their Newton steps in the same pass over the data. A grid of
5 values and 5 folds therefore costs about seven passes, where separate quasi-Newton fits would take several hundred.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, linear_combination
from statloom.functions.distributions import bernoulli_log_likelihood, sigmoid
from statloom.operators import moments
from statloom.operators.batches import as_matrix, sum_batches
from statloom.operators.sampling import contiguous_folds, held_out, stratified_folds
from statloom.workspace import cached, create_local_df

NO_FOLD = 0
MAX_PASSES = 100
# Newton's method converges quadratically, so after a step this small the next would be below 1e-10.
_STEP_TOLERANCE = 1e-5

Metric = Callable[[Column, Column], Column]
"""A function that builds an aggregate score from the true label and the model's log-odds."""


def accuracy(label: Column, log_odds: Column) -> Column:
    return F.avg(((log_odds > 0) == label).cast("double"))


def log_loss(label: Column, log_odds: Column) -> Column:
    return -F.avg(bernoulli_log_likelihood(label, log_odds))


METRICS = {"accuracy": accuracy, "log_loss": log_loss}


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients on the original feature scale, and the number of training rows."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    n: int

    def probability(self, features: Sequence[Column | str] | None = None) -> Column:
        return sigmoid(
            linear_combination(self.intercept, self.weights, features or self.features)
        )


Models = dict[tuple[float, int], LogisticModel | None]
"""Models keyed by (C, held-out fold)."""


def _newton_sums(
    coefficients: np.ndarray,
    left_out: np.ndarray,
    centre: np.ndarray,
    scale: np.ndarray,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Return the loss, gradient and flattened Hessian of a batch, concatenated into one row per model."""
    x = np.column_stack(
        [np.ones(batch.num_rows), (as_matrix(batch["x"]) - centre) / scale]
    )
    y = batch["y"].to_numpy(zero_copy_only=False)[:, None]
    is_train = batch["fold"].to_numpy()[:, None] != left_out
    log_odds = x @ coefficients.T
    log_norm = np.logaddexp(0, log_odds)
    p = np.exp(log_odds - log_norm)
    hessian_weights = is_train * p * (1 - p)
    hessians = [((x * weight[:, None]).T @ x).ravel() for weight in hessian_weights.T]
    return np.column_stack(
        [
            (is_train * (log_norm - y * log_odds)).sum(axis=0),
            (is_train * (p - y)).T @ x,
            hessians,
        ]
    )


def _minimise(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run Newton's method on all rows of `initial` at once, halving any step that increases the objective."""
    n_models, n_coefs = initial.shape
    best = initial.copy()
    best_objective = np.full(n_models, np.inf)
    step = np.zeros_like(initial)
    for _ in range(MAX_PASSES):
        candidate = best + step
        sums = loss_fn(candidate).reshape(n_models, -1)
        objective = sums[:, 0] + (penalties * candidate**2).sum(axis=1) / 2
        gradient = sums[:, 1 : n_coefs + 1] + penalties * candidate
        hessian = sums[:, n_coefs + 1 :].reshape(
            n_models, n_coefs, n_coefs
        ) + penalties[:, :, None] * np.eye(n_coefs)
        accepted = objective <= best_objective * (1 + 1e-12)
        best[accepted], best_objective[accepted] = (
            candidate[accepted],
            objective[accepted],
        )
        newton_step = -(np.linalg.pinv(hessian, hermitian=True) @ gradient[:, :, None])[
            :, :, 0
        ]
        step = np.where(accepted[:, None], newton_step, step / 2)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best + step
    raise RuntimeError(f"Logistic regression did not converge in {MAX_PASSES} passes.")


def _compute_training_stats(
    df: DataFrame, n_features: int, left_out: Sequence[int]
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the (positive, negative) training counts per held-out fold, the feature means and non-zero scales."""
    columns = [F.col("x")[index] for index in range(n_features)]
    count_exprs = [
        f"struct(count_if(fold != {fold} and y), count_if(fold != {fold} and not y))"
        for fold in left_out
    ]
    class_counts, means, stddevs = df.agg(
        F.array(*map(F.expr, count_exprs)),
        F.array(*map(moments.mean, columns)),
        F.array(*[moments.deviation(column, sample=False) for column in columns]),
    ).first()
    return (
        dict(zip(left_out, class_counts)),
        np.array(means),
        np.array([stddev or 1.0 for stddev in stddevs]),
    )


def fit_many(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    cs: Sequence[float],
    left_out: Sequence[int] = (NO_FOLD,),
    standardize: bool = False,
) -> Models:
    """Fit one model per C and held-out value of the `fold` column. A model is None if its training set lacks a class.

    Optimisation always runs on standardised features to keep it well conditioned. With `standardize`, the penalty
    also applies to the standardised weights.
    """
    feature_array = F.array(*[F.col(name).cast("double") for name in features])
    fold_col = F.col("fold") if set(left_out) != {NO_FOLD} else F.lit(NO_FOLD + 1)
    complete_df = df.filter(all_present(label, *features)).select(
        feature_array, F.col(label).cast("boolean"), fold_col
    )
    models = dict.fromkeys(product(map(float, cs), left_out))
    with cached(complete_df.toDF("x", "y", "fold")) as train_df:
        class_counts, centre, scale = _compute_training_stats(
            train_df, len(features), left_out
        )
        trainable_keys = [(c, fold) for c, fold in models if all(class_counts[fold])]
        if not trainable_keys:
            return models
        folds = np.array([fold for _, fold in trainable_keys])
        initial = np.zeros((len(trainable_keys), 1 + len(features)))
        initial[:, 0] = [
            np.log(class_counts[fold][0] / class_counts[fold][1]) for fold in folds
        ]
        unit_penalty = np.append(0.0, np.ones_like(scale) if standardize else scale**-2)

        def compute_sums(coefficients: np.ndarray) -> np.ndarray:
            return sum_batches(
                train_df, partial(_newton_sums, coefficients, folds, centre, scale)
            )

        solutions = _minimise(
            compute_sums,
            initial,
            np.array([unit_penalty / c for c, _ in trainable_keys]),
        )
    for (c, fold), (intercept, *scaled_weights) in zip(trainable_keys, solutions):
        weights = scaled_weights / scale
        intercept = float(intercept - weights @ centre)
        models[c, fold] = LogisticModel(
            tuple(features), intercept, tuple(weights.tolist()), sum(class_counts[fold])
        )
    return models


def fit_logistic(
    df: DataFrame, label: str, features: Sequence[str], c: float = 1.0
) -> LogisticModel | None:
    """Fit a model on rows with no missing label or features. Return None unless both classes are present."""
    return fit_many(df, label, features, [c])[c, NO_FOLD]


def coefficient_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return (term, coefficient, n) rows, or an empty DataFrame if `model` is None."""
    terms = (
        zip(["intercept", *model.features], [model.intercept, *model.weights])
        if model
        else []
    )
    return create_local_df(
        spark,
        [(*term, model.n) for term in terms],
        "term string, coefficient double, n bigint",
    )


def _score_folds(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    models: Models,
    measures: Mapping[str, Metric],
) -> DataFrame:
    """Score every model on its held-out fold in a single pass."""
    spark = df.sparkSession
    rows = [
        (c, fold, model and model.intercept, model and model.weights)
        for (c, fold), model in models.items()
    ]
    models_df = create_local_df(
        spark, rows, "_c double, fold int, _intercept double, _weights array<double>"
    )
    log_odds = linear_combination(
        F.col("_intercept"),
        [F.col("_weights")[i] for i in range(len(features))],
        features,
    )
    grouped = (
        df.filter(all_present(label, *features))
        .join(F.broadcast(models_df), "fold")
        .groupBy("_c", "fold")
    )
    metric_cols = [
        metric(F.col(label).cast("boolean"), log_odds) for metric in measures.values()
    ]
    scores_by_model = {
        (c, fold): scores
        for c, fold, *scores in grouped.agg(F.count("*"), *metric_cols).collect()
    }
    results = [
        (*model_key, *scores_by_model.get(model_key, [0] + [None] * len(measures)))
        for model_key in models
    ]
    metrics_schema = ", ".join(f"{name} double" for name in measures)
    return create_local_df(
        spark, results, f"c double, fold int, test_rows bigint, {metrics_schema}"
    )


def _rank_penalties(
    scores: DataFrame, metric: str = "accuracy", higher_is_better: bool = True
) -> DataFrame:
    """Average the fold scores into (c, mean_score, best), breaking ties by the smallest C."""
    means = sorted(scores.groupBy("c").agg(F.avg(metric)).collect())
    sign = -1 if higher_is_better else 1
    _, best_c = min(
        ((sign * round(mean, 12), c) for c, mean in means if mean is not None),
        default=(None, means[0][0]),
    )
    rows = [(c, mean, c == best_c) for c, mean in means]
    return create_local_df(
        scores.sparkSession, rows, "c double, mean_score double, best boolean"
    )


def cross_validate(
    df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    cs: Sequence[float] = (0.001, 0.1, 1.0, 10.0, 100.0),
    folds: int = 5,
    measures: Mapping[str, Metric] = METRICS,
    rank_by: str = "accuracy",
    higher_is_better: bool = True,
) -> dict[str, DataFrame]:
    """Run k-fold cross-validation for every C, using contiguous folds in key order.

    Returns `scores` per C and fold, and `penalties` with the mean `rank_by` metric per C and a flag for the best.
    """
    folds_df = contiguous_folds(
        df.filter(all_present(label, *features)).select(key, label, *features),
        key,
        folds,
    )
    cv_models = fit_many(folds_df, label, features, cs, range(1, folds + 1))
    scores = _score_folds(folds_df, label, features, cv_models, measures)
    return {
        "scores": scores,
        "penalties": _rank_penalties(scores, rank_by, higher_is_better),
    }


def classify(
    df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    cs: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0),
    test_share: float = 0.2,
    folds: int = 5,
    standardize: bool = False,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Hold out a test set, tune C by stratified cross-validation, refit on the training set, and predict every row.

    Returns `predictions`, `coefficients`, `penalties` with the cross-validated accuracy of each C, and the training
    and test `accuracy`.
    """
    rows = df.filter(all_present(label, *features)).select(key, label, *features)
    rows = rows.withColumn("is_test", held_out(key, test_share, seed))
    train_df = stratified_folds(rows.filter(~F.col("is_test")), key, label, folds, seed)
    # Fit every C on the full training set during the search to avoid a second series of passes.
    models = fit_many(
        train_df, label, features, cs, [NO_FOLD, *range(1, folds + 1)], standardize
    )
    cv_models = {
        (c, fold): model for (c, fold), model in models.items() if fold != NO_FOLD
    }
    penalties = _rank_penalties(
        _score_folds(train_df, label, features, cv_models, {"accuracy": accuracy})
    )
    best_c = penalties.filter("best").first().c
    model = models[best_c, NO_FOLD]
    probability = model.probability() if model else F.lit(None).cast("double")
    predictions = rows.select(
        key,
        label,
        "is_test",
        F.lit(best_c).alias("c"),
        probability.alias("probability"),
    ).withColumn("predicted", F.col("probability") > 0.5)
    is_correct = (F.col("predicted") == F.col(label).cast("boolean")).cast("double")
    return {
        "predictions": predictions,
        "coefficients": coefficient_table(df.sparkSession, model),
        "penalties": penalties,
        "accuracy": predictions.groupBy("is_test").agg(
            F.count("*").alias("n"), F.avg(is_correct).alias("accuracy")
        ),
    }


def decision_grid(
    df: DataFrame,
    label: str,
    x: str,
    y: str,
    c: float = 1.0,
    steps: int = 100,
    padding: float = 0.5,
) -> DataFrame:
    """Fit a model on two features and score a `steps` x `steps` grid over their padded range."""
    spark = df.sparkSession
    model = fit_logistic(df, label, [x, y], c)
    if model is None:
        return create_local_df(
            spark,
            [],
            "i int, j int, x double, y double, probability double, predicted boolean",
        )
    ranges = (
        df.filter(all_present(label, x, y))
        .agg(*[F.struct(F.min(name), F.max(name)) for name in (x, y)])
        .first()
    )
    axes = {
        axis: F.col(index) * (float(high - low) + 2 * padding) / (steps - 1)
        + (float(low) - padding)
        for axis, index, (low, high) in zip("xy", "ij", ranges)
    }
    cells = spark.range(steps * steps).selectExpr(
        f"int(id div {steps}) as i", f"int(id % {steps}) as j"
    )
    grid = cells.withColumns(axes)
    scored = grid.withColumn("probability", model.probability(["x", "y"]))
    return scored.withColumn("predicted", F.col("probability") > 0.5)
