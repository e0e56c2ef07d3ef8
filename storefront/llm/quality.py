"""Document quality scoring with a text classifier and empirical Bayes site priors.

A logistic regression on text statistics predicts the probability that each document is good.
These probabilities are aggregated by path and by host over the whole corpus to estimate the
variance between documents, paths and hosts. The variances determine how far a path's mean is shrunk
toward its host's, and a host's toward the corpus mean (the hierarchical credibility model of
Jewell, 1975). Each path's posterior then replaces the classifier's prior for its documents.

A borderline text is therefore kept on a good site and dropped on a bad one, while a site with few
documents has little effect. Site priors are leave-one-out, so a document is not counted twice.
"""

from __future__ import annotations

import math
import operator
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from storefront.llm.batches import (
    CODE_POINTS,
    matrix_to_list_column,
    lookup_code_points,
    list_column_to_matrix,
    iter_strings,
)
from storefront.llm.corpus import read_table, deterministic_uniform, exclude_doc_ids
from storefront.operators.skew import lookup_join
from storefront.session import checkpoint_to_table

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.5

# Character classes keyed by Unicode category or its first letter; all others count as whitespace.
_CHAR_CLASSES = {"Lu": 1, "L": 2, "M": 2, "N": 3, "P": 4, "S": 5}
_NUM_CHAR_CLASSES = 6
_NUM_WORD_FEATURES = 6
_KNOT_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.98)
_STEPS, _RIDGE = 400, 1.0
_MAX_LOGIT = 30.0
# Clip site priors so that a confident text prediction can always override them.
_MIN_PRIOR = 0.02
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on text features, with hinge terms at ``knots`` for each word feature."""

    kinds: np.ndarray
    knots: np.ndarray
    weights: np.ndarray
    intercept: float
    base_rate: float

    def logit(self, text: Column | str) -> Column:
        """Return the log odds that a text is good, or null if it is null or has no words."""

        @arrow_udf("double")
        def classify(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, self.kinds)
            logits = np.einsum(
                "nf,f->n", _add_hinge_features(features, self.knots), self.weights
            )
            logits = np.clip(logits + self.intercept, -_MAX_LOGIT, _MAX_LOGIT)
            return pa.array(logits, mask=features[:, 0] == 0)

        return classify(text)


@dataclass(frozen=True)
class _VarianceComponents:
    """The corpus mean and the variance of each hierarchy level around its parent level."""

    mean: float
    documents: float
    paths: float
    hosts: float


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the classifier on at most ``max_examples`` full texts with ``labels`` (doc_id, quality).

    Null labels and texts without words are skipped. If the sample lacks either positive or negative
    examples, the model predicts a constant.
    """
    char_class_table = _build_char_class_table()

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return matrix_to_list_column(_extract_features(texts, char_class_table))

    labels = labels.select("doc_id", (col("quality") > 0).alias("good")).dropna()
    sample_key = deterministic_uniform("doc_id")
    sampled_labels = labels.where(sample_key * labels.count() < max_examples).distinct()
    examples = (
        docs.select("doc_id", "text")
        .join(
            broadcast(sampled_labels.orderBy(sample_key, "good").limit(max_examples)),
            "doc_id",
        )
        .select("doc_id", "good", featurize("text").alias("measures"))
        .distinct()
        .where(col("measures")[0] > 0)
        .orderBy(sample_key, "good", "measures")
        .limit(max_examples)
        .toArrow()
    )
    is_good = examples["good"].to_numpy()
    base_rate = (is_good.sum() + 1) / (len(is_good) + 2)
    if is_good.all() or not is_good.any():
        weights = np.zeros(_NUM_WORD_FEATURES + _NUM_CHAR_CLASSES**2)
        knots = np.zeros((0, _NUM_WORD_FEATURES))
        intercept = _log_odds(base_rate)
    else:
        features = list_column_to_matrix(examples["measures"])
        knots = np.quantile(features[:, :_NUM_WORD_FEATURES], _KNOT_QUANTILES, axis=0)
        weights, intercept = _fit_logistic_regression(
            _add_hinge_features(features, knots), is_good
        )
    return QualityModel(char_class_table, knots, weights, intercept, float(base_rate))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str = "source",
    path: Column | str = "lang",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text); see `with_site_priors` for the output columns.

    ``host`` and ``path`` are expressions over ``docs`` and default to the source and the language.
    For crawled pages, use `urls.extract_host` and `urls.extract_section`. Long texts are not
    truncated, and unreferenced columns are ignored.
    """
    site = struct(host, path).cast("struct<host: string, path: string>").alias("site")
    predictions = docs.select("doc_id", site, model.logit("text").alias("logit"))
    return with_site_priors(
        checkpoint_to_table(predictions.select("doc_id", "site.*", "logit")),
        model.base_rate,
        min_score,
    )


def with_site_priors(
    predictions: DataFrame, base_rate: float, min_score: float = MIN_SCORE
) -> DataFrame:
    """Adjust any classifier's ``predictions`` (doc_id, host, path, logit) with site priors.

    ``base_rate`` is the fraction of good texts in the classifier's training data. Returns doc_id,
    the classifier's ``text_score``, the posteriors ``host_score`` and ``path_score``, the combined
    ``score``, and ``kept``, which is true when the score is at least ``min_score``.

    A null host or path forms its own group. A row with a null logit (e.g. from a null or empty
    text) scores 0, is not kept and is excluded from site statistics. Duplicate rows are each
    counted and scored. Empty input returns an empty result.
    """
    scored = predictions.select(
        "doc_id",
        "logit",
        _sigmoid(col("logit")).alias("text_score"),
        xxhash64("host").alias("host"),
        xxhash64("path").alias("path"),
    )
    path_stats = checkpoint_to_table(
        scored.groupBy("host", "path").agg(
            count("text_score").cast("double").alias("n"),
            coalesce(F.sum("text_score"), lit(0.0)).alias("total"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
    )
    components = _estimate_variance_components(path_stats.where(col("n") > 0))

    def precision(n: Column) -> Column:
        return n / (n * components.paths + components.documents)

    def weighted_residual(
        n: Column, total: Column, prior_mean: Column | float
    ) -> Column:
        """Return the precision-weighted deviation of a path's mean from ``prior_mean``."""
        return (total - n * prior_mean) / (n * components.paths + components.documents)

    n, total = col("n"), col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision(n)).alias("precision"),
        F.sum(weighted_residual(n, total, components.mean)).alias("pull"),
    )
    site_stats = lookup_join(path_stats.drop("squares"), host_stats, ["host"], ["path"])

    text_score = coalesce("text_score", lit(0.0))
    loo_n = n - col("logit").isNotNull().cast("int")
    loo_total = total - text_score
    host_residual = (
        col("pull")
        - weighted_residual(n, total, components.mean)
        + weighted_residual(loo_n, loo_total, components.mean)
    )
    host_precision = col("precision") - precision(n) + precision(loo_n)
    host_score = components.mean + components.hosts * host_residual / (
        1 + components.hosts * host_precision
    )
    path_score = col("host_score") + components.paths * weighted_residual(
        loo_n, loo_total, col("host_score")
    )
    prior = least(greatest("path_score", lit(_MIN_PRIOR)), lit(1 - _MIN_PRIOR))
    score = _sigmoid(col("logit") - _log_odds(base_rate) + log(prior / (1 - prior)))
    return (
        lookup_join(scored, site_stats, ["host", "path"], ["doc_id"])
        .withColumn("host_score", host_score)
        .withColumn("path_score", path_score)
        .select(
            "doc_id",
            text_score.alias("text_score"),
            "host_score",
            "path_score",
            coalesce(score, lit(0.0)).alias("score"),
            coalesce(score >= min_score, lit(False)).alias("kept"),
        )
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str = "source",
    path: Column | str = "lang",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all their columns; see `exclude_doc_ids`."""
    scores = score_quality(docs, model, host, path, min_score)
    return exclude_doc_ids(docs, scores.where(~col("kept")))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and score each document using its text and the rest of its source."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _estimate_variance_components(path_stats: DataFrame) -> _VarianceComponents:
    """Compute method-of-moments estimates by nested ANOVA, collecting only one row of sums."""
    n, total = col("n"), col("total")
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        F.sum(n).alias("n"),
        F.sum(total).alias("total"),
        F.sum("squares").alias("squares"),
        F.sum(total**2 / n).alias("by_path"),
        F.sum(n**2).alias("path_pairs"),
    )
    sums = host_stats.agg(
        count("*").alias("hosts"),
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.sum(total**2 / n).alias("by_host"),
        F.sum(n**2).alias("host_pairs"),
        F.sum(col("path_pairs") / n).alias("path_sizes"),
    ).first()
    if not sums.hosts:
        return _VarianceComponents(0.5, _MIN_VARIANCE, 0.0, 0.0)

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares / divisor, 0.0) if divisor >= 0.5 else 0.0

    # Estimate document variance at the finest level that has a group with multiple documents.
    correction_term = sums.total**2 / sums.n
    levels = [
        (sums.by_path, sums.paths),
        (sums.by_host, sums.hosts),
        (correction_term, 1),
    ]
    explained, num_groups = next(
        (level for level in levels if level[1] < sums.n), levels[-1]
    )
    doc_variance = max(
        estimate_variance(sums.squares - explained, sums.n - num_groups), _MIN_VARIANCE
    )
    path_variance = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * doc_variance,
        sums.n - sums.path_sizes,
    )
    path_contribution = (sums.path_sizes - sums.path_pairs / sums.n) * path_variance
    host_variance = estimate_variance(
        sums.by_host
        - correction_term
        - (sums.hosts - 1) * doc_variance
        - path_contribution,
        sums.n - sums.host_pairs / sums.n,
    )
    return _VarianceComponents(
        sums.total / sums.n, doc_variance, path_variance, host_variance
    )


def _build_char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(CODE_POINTS)))
    return np.array(
        [_CHAR_CLASSES.get(name, _CHAR_CLASSES.get(name[0], 0)) for name in categories],
        np.uint8,
    )


def _extract_features(texts: pa.Array, char_class_table: np.ndarray) -> np.ndarray:
    """Return one row per text: six word features, then character-class bigram frequencies."""
    features = np.zeros((len(texts), _NUM_WORD_FEATURES + _NUM_CHAR_CLASSES**2))
    for row, text in zip(features, iter_strings(texts)):
        if words := text.split():
            lines = [line for line in text.splitlines() if line]
            row[:_NUM_WORD_FEATURES] = (
                math.log1p(len(words)),
                math.log(len(text) / len(words)),
                math.log(len(text) / len(lines)),
                math.log1p(len(set(words))) / math.log1p(len(words)),
                sum(map(operator.eq, words, words[1:])) / len(words),
                1 - sum(map(len, set(lines))) / sum(map(len, lines)),
            )
            classes = lookup_code_points(f" {text} ", char_class_table)
            bigram_counts = np.bincount(
                classes[:-1] * _NUM_CHAR_CLASSES + classes[1:],
                minlength=_NUM_CHAR_CLASSES**2,
            )
            row[_NUM_WORD_FEATURES:] = np.sqrt(bigram_counts / bigram_counts.sum())
    return features


def _add_hinge_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Append hinge terms for the word features so both low and high values can be penalized."""
    hinges = [np.maximum(features[:, :_NUM_WORD_FEATURES] - knot, 0) for knot in knots]
    return np.hstack([features, *hinges])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized weights and an intercept by Nesterov accelerated gradient descent."""
    # Floor the scale so a feature that was nearly constant in training can't dominate predictions.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    penalty = np.append(np.full(len(mean), _RIDGE), 0)
    lipschitz = (
        np.sqrt((np.einsum("nf,ng->fg", design, design) ** 2).sum()) / 4 + _RIDGE
    )
    coefs = lookahead = np.zeros(design.shape[1])
    for step in range(_STEPS):
        errors = (1 + np.tanh(np.einsum("nf,f->n", design, lookahead) / 2)) / 2 - labels
        next_coefs = (
            lookahead
            - (np.einsum("nf,n->f", design, errors) + penalty * lookahead) / lipschitz
        )
        coefs, lookahead = next_coefs, next_coefs + step / (step + 3) * (
            next_coefs - coefs
        )
    weights = coefs[:-1] / scale
    return weights, float(coefs[-1] - (weights * mean).sum())
