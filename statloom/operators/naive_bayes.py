"""Binary multinomial naive Bayes as DataFrame operations: training is an aggregation and scoring is a join.

Training starts from `term_bags` with a boolean column `positive`, so a job that tunes, trains and scores needs to
tokenise its texts only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present
from statloom.functions.distributions import bernoulli_log_likelihood, sigmoid
from statloom.operators.joins import join_skewed_lookup, with_group_aggregates
from statloom.operators.ranking import top_k, top_k_per_group
from statloom.operators.reshape import stack_labelled
from statloom.operators.terms import term_bags, term_counts
from statloom.sources.outputs import Outputs
from statloom.workspace import materialize, create_local_df


@dataclass(frozen=True)
class NaiveBayes:
    """`terms` holds (term, n_pos, n_neg, log_p_pos, log_p_neg). The prior is None if training lacked a class."""

    terms: DataFrame
    log_prior_odds: float | None
    alpha: float

    def _prior(self) -> Column:
        return F.lit(self.log_prior_odds).cast("double")

    def as_table(self) -> DataFrame:
        return self.terms.withColumn("log_prior_odds", self._prior())

    def score_bags(self, bags: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return (keys, known_tokens, log_odds, predicted) for tokenised documents. Unknown terms are ignored."""
        lookup = self.terms.selectExpr(
            "term", "log_p_pos - log_p_neg as evidence", "n_pos + n_neg as seen"
        )
        joined = join_skewed_lookup(term_counts(bags), lookup, ["term"], "seen", "left")
        scores = joined.groupBy(*keys).agg(
            F.sum(F.when(all_present("evidence"), F.col("n")).otherwise(0)).alias(
                "known_tokens"
            ),
            (
                self._prior()
                + F.coalesce(F.sum(F.col("n") * F.col("evidence")), F.lit(0.0))
            ).alias("log_odds"),
        )
        return scores.withColumn("predicted", F.col("log_odds") > 0)

    def score(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Tokenise and score documents. A document with no known tokens falls back to the prior."""
        return self.score_bags(term_bags(documents.select(key, text), text), [key])

    def predictive_terms(self, k: int) -> DataFrame:
        """Return the k most predictive terms per class, with the positive-class probability given that term alone."""
        log_odds = self._prior() + F.col("log_p_pos") - F.col("log_p_neg")
        terms = self.terms.select(
            "term", "n_pos", "n_neg", sigmoid(log_odds).alias("p_positive")
        ).dropna()
        # Rank by ratio so equal fractions tie exactly; their log differences may differ in the last bit.
        ratio = (F.col("n_pos") + self.alpha) / (F.col("n_neg") + self.alpha)
        top_terms = {
            "positive": top_k(terms, k, [ratio.desc(), "term"]),
            "negative": top_k(terms, k, [ratio, "term"]),
        }
        return stack_labelled(top_terms, "side").select("side", "place", *terms.columns)

    def save(self, outputs: Outputs, name: str = "model") -> DataFrame:
        """Publish the model as one table, storing the prior and smoothing alpha in a metadata row with a null term."""
        metadata = create_local_df(
            self.terms.sparkSession,
            [(self.log_prior_odds, self.alpha)],
            "prior double, alpha double",
        )
        return outputs.publish(
            name, self.terms.unionByName(metadata, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, outputs: Outputs, name: str = "model") -> NaiveBayes:
        model_df = outputs.read(name)
        metadata = model_df.filter(F.col("term").isNull()).first()
        return cls(
            model_df.filter(all_present("term")).drop("prior", "alpha"),
            metadata.prior,
            metadata.alpha,
        )


def _term_counts_sql(among: str) -> str:
    """Build the SQL aggregate for a term's document frequency and per-class counts over rows matching `among`."""
    occurrences = f"sum(if({among} and positive, n, 0)) as n_pos, sum(if({among} and not positive, n, 0)) as n_neg"
    return f"struct(count_if({among}) as documents, {occurrences})"


def _log_prior_odds(among: str) -> Column:
    return F.expr(
        f"ln(try_divide(count_if({among} and positive), count_if({among} and not positive)))"
    )


def train(bags: DataFrame, alpha: float = 1.0, min_documents: int = 1) -> NaiveBayes:
    """Fit on terms found in at least `min_documents` documents, with additive smoothing. The prior is not smoothed."""
    counts = term_counts(bags).filter(all_present("term"))
    term_stats = counts.groupBy("term").agg(
        F.expr(_term_counts_sql("true")).alias("figures")
    )
    vocabulary = materialize(
        term_stats.select("term", "figures.*").filter(
            F.col("documents") >= min_documents
        )
    )
    smoothed_totals = {
        f"mass_{label}": F.sum(f"n_{label}") + alpha * F.count("*")
        for label in ("pos", "neg")
    }
    log_probs = [
        F.log((F.col(f"n_{s}") + alpha) / F.col(f"mass_{s}")).alias(f"log_p_{s}")
        for s in ("pos", "neg")
    ]
    terms = with_group_aggregates(vocabulary, **smoothed_totals).select(
        "term", "n_pos", "n_neg", *log_probs
    )
    return NaiveBayes(terms, bags.agg(_log_prior_odds("true")).first()[0], alpha)


def _held_out_likelihoods(
    bags: DataFrame, key: str, alphas: Sequence[float], folds: int, min_documents: int
) -> list[float | None]:
    train_filters = [f"fold != {fold}" for fold in range(1, folds + 1)]
    priors = list(bags.agg(*map(_log_prior_odds, train_filters)).first())
    if None in priors:
        return [None] * len(alphas)

    counts = term_counts(bags)
    per_fold = F.expr(
        f"array({', '.join(map(_term_counts_sql, train_filters))})"
    ).alias("per_fold")
    stats = (
        counts.filter(all_present("term"))
        .groupBy("term")
        .agg(per_fold)
        .select("term", F.posexplode("per_fold"))
    )
    vocabularies = stats.selectExpr("term", "pos + 1 as fold", "col.*").filter(
        F.col("documents") >= min_documents
    )
    vocabularies = materialize(vocabularies)
    fold_totals = vocabularies.groupBy("fold").agg(
        F.sum("n_pos"), F.sum("n_neg"), F.count("*")
    )

    log_ratios = [
        F.sum(F.col("n") * F.log((F.col("n_pos") + alpha) / (F.col("n_neg") + alpha)))
        for alpha in alphas
    ]
    n_known = F.sum(F.when(all_present("n_pos"), F.col("n")))
    joined = join_skewed_lookup(
        counts, vocabularies, ["term", "fold"], "documents", "left"
    )
    documents = joined.groupBy(key, "fold", "positive").agg(
        F.array(*log_ratios).alias("leans"), n_known.alias("known")
    )
    documents = documents.join(
        F.broadcast(fold_totals.toDF("fold", "all_pos", "all_neg", "terms")),
        "fold",
        "left",
    )

    def mean_log_likelihood(index: int, alpha: float) -> Column:
        totals_ratio = (F.col("all_pos") + alpha * F.col("terms")) / (
            F.col("all_neg") + alpha * F.col("terms")
        )
        log_ratio = F.coalesce(
            F.col("leans")[index] - F.col("known") * F.log(totals_ratio), F.lit(0.0)
        )
        return (
            F.sum(
                bernoulli_log_likelihood(
                    "positive", F.lit(priors)[F.col("fold") - 1] + log_ratio
                )
            )
            / folds
        )

    return list(
        documents.agg(
            *[
                mean_log_likelihood(*indexed_alpha)
                for indexed_alpha in enumerate(alphas)
            ]
        ).first()
    )


def tune_smoothing(
    bags: DataFrame,
    key: str,
    alphas: Sequence[float],
    folds: int,
    min_documents: int = 1,
) -> DataFrame:
    """Cross-validate on `fold` and return (alpha, mean_log_likelihood, best), breaking ties by the smallest alpha.

    Each fold is scored with a vocabulary, counts and prior from the other folds only. All alphas and folds share one
    term count aggregation and one join. The scores are null if any training set lacks a class.
    """
    scores = list(
        zip(alphas, _held_out_likelihoods(bags, key, alphas, folds, min_documents))
    )
    _, best_alpha = min(
        ((-score, alpha) for alpha, score in scores if score is not None),
        default=(None, None),
    )
    rows = [(alpha, score, alpha == best_alpha) for alpha, score in scores]
    return create_local_df(
        bags.sparkSession,
        rows,
        "alpha double, mean_log_likelihood double, best boolean",
    )


def worst_errors(scores: DataFrame, key: str, k: int) -> DataFrame:
    """Return the k documents per class whose log-odds most favour the opposite class."""
    # Round so that duplicate texts tie regardless of floating-point summation order.
    margin = F.round("log_odds", 6) * F.when(F.col("positive"), 1).otherwise(-1)
    worst = top_k_per_group(
        scores.filter(all_present("log_odds")), ["positive"], k, [margin, key]
    )
    is_misclassified = (F.col("predicted") != F.col("positive")).alias("misclassified")
    return worst.select("positive", "place", key, "log_odds", is_misclassified)
