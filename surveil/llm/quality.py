"""Document quality scoring with hierarchical empirical Bayes.

A classifier produces a log likelihood ratio for each text, which updates a prior: the rate of good documents on
the document's path. The path rate is shrunk toward the host rate, and the host rate toward the corpus rate. The
shrinkage at each level is estimated from the between-group variance in excess of sampling noise. As a result, a
site with many documents influences its borderline scores, while a site with only a few has little effect.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from surveil.llm.text_shape import FEATURE_NAMES, extract_text_features
from surveil.operators.skew import Lookup
from surveil.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_LABELLED = 50_000
THRESHOLD = 0.5

_RIDGE = 1.0
_NEWTON_STEPS = 50
# Prior strength as a document pseudo-count: its bounds, and the default when there is too little data to estimate it.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 20.0
_MAX_STRENGTH = 1e6
# Clip site priors away from 0 and 1 so that strong evidence from the text can still override them.
_PRIOR_LIMIT = 0.01


class QualityModel:
    """A text quality classifier combined with per-host and per-path posteriors for one corpus.

    ``docs`` must have ``doc_id`` and ``text``; ``host`` and ``path`` are columns or expressions over it, and a null
    host or path forms its own group. ``labels`` maps a subset of ``doc_id`` values to a ``quality`` of 0 or 1. Other
    values and null ids are ignored, and duplicate labels are averaged. The classifier is fitted on a hash-based
    sample of at most ``max_labelled`` labelled rows; the posteriors use all documents. Unless the labels include
    both classes, every text is treated as good.

    Features are computed on the full text. Text that is null or has no words scores 0 and is excluded from site
    statistics. Duplicate rows are counted and scored individually. Other columns are ignored, and an empty corpus
    returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        host: str | Column,
        path: str | Column,
        max_labelled: int = MAX_LABELLED,
    ):
        host, path = (
            col(level) if isinstance(level, str) else level for level in (host, path)
        )
        self._docs = docs
        self._inputs = [
            "doc_id",
            host.alias("host"),
            path.alias("path"),
            extract_text_features().alias("shape"),
        ]
        self._shapes = checkpoint(docs.select(*self._inputs))
        self._log_odds, self._label_log_odds = _fit_classifier(
            self._shapes, labels, max_labelled
        )
        self._sites = _site_posteriors(
            self._shapes.select("host", "path", _sigmoid(self._log_odds).alias("good"))
        )

    def scores(self, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, the final ``score`` and ``keep``."""
        scored = self._judge(self._shapes).select(
            "doc_id", "text_score", "host_prior", "path_prior", "score"
        )
        return scored.withColumn("keep", col("score") >= threshold)

    def kept(self, threshold: float = THRESHOLD) -> DataFrame:
        """Return the full rows that score at least ``threshold``. Features are recomputed to avoid shuffling text."""
        features = self._docs.select(struct("*").alias("row"), *self._inputs)
        return self._judge(features).filter(col("score") >= threshold).select("row.*")

    def _judge(self, features: DataFrame) -> DataFrame:
        scored = features.withColumn("log_odds", self._log_odds).withColumn(
            "text_score", _sigmoid(col("log_odds"))
        )
        df = self._sites.join(scored, spread_by="doc_id", counts="n_rows")
        # Use a leave-one-out prior to avoid counting a document's own evidence twice.
        other_good = col("good") - coalesce("text_score", lit(0.0))
        other_n = col("n") - col("text_score").isNotNull().cast("int")
        df = df.withColumn(
            "path_prior",
            _posterior_mean(other_good, other_n, col("host_prior"), col("strength")),
        )
        prior = greatest(lit(_PRIOR_LIMIT), least(lit(1 - _PRIOR_LIMIT), "path_prior"))
        posterior = _sigmoid(
            col("log_odds") - self._label_log_odds + log(prior / (1 - prior))
        )
        return df.withColumn("score", coalesce(posterior, lit(0.0)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _posterior_mean(
    n_good: Column, n: Column, prior_mean: Column | float, strength: Column | float
) -> Column:
    """Return the beta posterior mean for a prior with mean ``prior_mean`` and pseudo-count ``strength``."""
    return (n_good + strength * prior_mean) / (n + strength)


def _fit_classifier(
    features: DataFrame, labels: DataFrame, max_labelled: int
) -> tuple[Column, float]:
    """Fit a ridge logistic regression on ``shape``. Return its log-odds expression and the labels' base log odds."""
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id", "shape"), 1) / 2.0**63
    df = (
        features.dropna(subset="shape")
        .join(mean_labels, "doc_id")
        .select(sample_key.alias("draw"), "shape", "good")
    )
    labelled, metrics = checkpoint_with_metrics(df, n=count("*"), share=avg("good"))
    if metrics["share"] in (None, 0, 1):
        default_log_odds = math.log((1 - _PRIOR_LIMIT) / _PRIOR_LIMIT)
        return when(col("shape").isNotNull(), default_log_odds), default_log_odds
    # Downsample before the limit so that tasks don't each send max_labelled rows.
    downsampled = labelled.filter(
        col("draw") <= (2 * max_labelled + 100) / metrics["n"]
    )
    sample = downsampled.orderBy("draw").limit(max_labelled).toArrow()
    x_train = (
        sample["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
        .astype(float)
    )
    y_train = sample["good"].to_numpy()
    intercept, weights = _logistic_regression(x_train, y_train)
    log_odds = sum(
        (col("shape")[index] * weight for index, weight in enumerate(weights)),
        lit(intercept),
    )
    return log_odds, math.log((y_train.sum() + 1) / (len(y_train) - y_train.sum() + 1))


def _logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, list[float]]:
    center = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(labels)), (features - center) / scale])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - _RIDGE * weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return (
        float(weights[0] - weights[1:] @ (center / scale)),
        (weights[1:] / scale).tolist(),
    )


def _site_posteriors(docs: DataFrame) -> Lookup:
    """Build a (``host``, ``path``) lookup of text counts (``n``, ``good``), ``host_prior`` and its ``strength``.

    Each host posterior excludes the path itself, because those documents are counted at the path level.
    """
    count_aggs = [
        count("*").alias("n_rows"),
        count("good").alias("n"),
        F.sum("good").alias("good"),
    ]
    path_stats = checkpoint(
        docs.groupBy("host", "path").agg(*count_aggs).fillna({"good": 0.0})
    )
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("n_paths"),
        F.sum("n").alias("host_n"),
        F.sum("good").alias("host_good"),
        *[expr.alias(name) for name, expr in _variance_aggregates("n", "good").items()],
    )
    host_aggs = {
        f"hosts_{name}": expr
        for name, expr in _variance_aggregates("host_n", "host_good").items()
    }
    path_aggs = {
        f"paths_{name}": F.sum(name) for name in _variance_aggregates("n", "good")
    }
    host_lookup = Lookup(
        host_stats,
        ["host"],
        n=F.sum("host_n"),
        good=F.sum("host_good"),
        **host_aggs,
        **path_aggs,
    )
    totals = {name: value or 0.0 for name, value in host_lookup.measured.items()}
    base_rate = (totals["good"] + 0.5) / (totals["n"] + 1)
    host_strength, path_strength = (
        _estimate_prior_strength(
            base_rate,
            totals[f"{level}_squares"],
            totals[f"{level}_freedom"],
            totals[f"{level}_weight"],
        )
        for level in ("hosts", "paths")
    )
    joined = host_lookup.select("n_paths", "host_n", "host_good").join(
        path_stats, spread_by="path", counts="n_paths"
    )
    host_prior = _posterior_mean(
        col("host_good") - col("good"),
        col("host_n") - col("n"),
        base_rate,
        host_strength,
    )
    # Paths vary around the true host rate, which is itself an estimate, so the two variances add.
    strength = 1 / (1 / path_strength + 1 / (host_strength + col("host_n") - col("n")))
    sites = joined.withColumns({"host_prior": host_prior, "strength": strength})
    return Lookup(
        sites.select("host", "path", "n_rows", "n", "good", "host_prior", "strength"),
        ["host", "path"],
    )


def _variance_aggregates(n_col: str, good_col: str) -> dict[str, Column]:
    """Return ANOVA-style aggregates for the variance in quality rate between groups with the same parent."""
    return {
        "squares": F.sum(try_divide(col(good_col) ** 2, n_col))
        - try_divide(F.sum(good_col) ** 2, F.sum(n_col)),
        "freedom": greatest(count(when(col(n_col) > 0, 1)) - 1, lit(0)),
        "weight": F.sum(n_col) - try_divide(F.sum(col(n_col) ** 2), F.sum(n_col)),
    }


def _estimate_prior_strength(
    base_rate: float, sum_squares: float, dof: float, weight: float
) -> float:
    """Estimate the concentration of the groups' beta prior by the method of moments (Kleinman, 1973)."""
    if weight - dof < 1:
        return _DEFAULT_STRENGTH
    correlation = (sum_squares / (base_rate * (1 - base_rate)) - dof) / (weight - dof)
    return max(_MIN_STRENGTH, 1 / max(correlation, 1 / _MAX_STRENGTH) - 1)
