"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted documents and web text.

Web text is a mixture of positives (good text), with class prior ``prior``, and negatives. The risk on negatives can
therefore be estimated as the risk on web text minus ``prior`` times that on trusted text. This estimate is unbiased,
but overfitting drives it below zero; the non-negative risk (Kiryo et al., NeurIPS 2017) clips it at zero. With the
sigmoid loss it is

    prior * (1 - trusted score) + max(0, web score - prior * trusted score)

for the mean scores of the two sets. The prior is estimated by the best-bin method (Garg et al., NeurIPS 2021).
Training is full-batch: every step aggregates over the precomputed features of all documents, without sampling.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import to_binary_array, flatten_bytes
from skyledger.llm.tasks import BatchIterator, map_text_batches, sum_over_partitions
from skyledger.llm.text_features import NUM_FEATURES, extract_text_features
from skyledger.storage.scratch import stage

DEFAULT_STEPS = 12

_NUM_WEIGHTS = NUM_FEATURES + 1
# The line search evaluates all of these step sizes in a single pass over the data.
_LINE_SEARCH_STEP_SIZES = 4.0 ** np.arange(-3, 5)
_SCORE_BINS = 200
_BIN_RISK = 0.1
# Divided by the number of trusted documents to give the L2 regularisation strength.
_L2_PENALTY = 0.05

RiskFunction = Callable[[float, float], tuple[float, float, float]]


def _build_design_matrix(features: pa.Array) -> np.ndarray:
    values = flatten_bytes(features)[0].view(np.float32).reshape(-1, NUM_FEATURES)
    return np.hstack((values, np.ones((len(values), 1))))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _sum_over_examples(
    examples: DataFrame, stats_fn: Callable[[np.ndarray], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum ``stats_fn`` over batches of the design matrix, separately for trusted examples and for all examples."""

    def sum_partition(batches: BatchIterator) -> np.ndarray:
        sums = np.zeros((2, *shape))
        for batch in batches:
            inputs = _build_design_matrix(batch["features"])
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            sums += stats_fn(inputs[is_trusted]), stats_fn(inputs)
        return sums

    return sum_over_partitions(examples, sum_partition, (2, *shape))


def _minimise_bfgs(
    examples: DataFrame,
    risk_fn: RiskFunction,
    feature_sums: np.ndarray,
    weights: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``risk_fn`` with BFGS. It maps the two mean scores to the risk and both partial derivatives.

    ``feature_sums`` holds the design matrix column sums for trusted examples and for all examples. Each step takes
    one pass over the data, including the line search.
    """
    counts = feature_sums[:, -1]
    l2_penalty = np.append(np.full(NUM_FEATURES, _L2_PENALTY / counts[0]), 0)

    def select_best(candidates: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sum_scores_and_gradients(inputs: np.ndarray) -> np.ndarray:
            scores = _sigmoid(candidates @ inputs.T)
            return np.hstack(
                (scores.sum(axis=1, keepdims=True), (scores * (1 - scores)) @ inputs)
            )

        results = []
        means = (
            _sum_over_examples(
                examples, sum_scores_and_gradients, len(candidates), _NUM_WEIGHTS + 1
            )
            / counts[:, None, None]
        )
        for candidate, trusted_means, web_means in zip(candidates, *means):
            risk, d_trusted, d_web = risk_fn(trusted_means[0], web_means[0])
            gradient = (
                d_trusted * trusted_means[1:]
                + d_web * web_means[1:]
                + l2_penalty * candidate
            )
            results.append((risk + l2_penalty @ candidate**2 / 2, candidate, gradient))
        return min(results, key=lambda result: result[0])

    # The initial inverse Hessian preconditions the steps as if the features were centred.
    centring = np.eye(_NUM_WEIGHTS)
    centring[-1, :-1] = -feature_sums[1, :-1] / counts[1]
    centring[-1, -1] = 0.1
    inverse_hessian = 100 * centring @ centring.T
    loss, weights, gradient = select_best(weights[None])
    for _ in range(steps):
        next_loss, next_weights, next_gradient = select_best(
            weights - np.outer(_LINE_SEARCH_STEP_SIZES, inverse_hessian @ gradient)
        )
        if next_loss >= loss:
            break
        weight_delta = next_weights - weights
        gradient_delta = next_gradient - gradient
        if (curvature := weight_delta @ gradient_delta) > 0:
            projection = (
                np.eye(_NUM_WEIGHTS)
                - np.outer(weight_delta, gradient_delta) / curvature
            )
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(weight_delta, weight_delta) / curvature
            )
        loss, weights, gradient = next_loss, next_weights, next_gradient
    return weights


def non_negative_risk(prior: float) -> RiskFunction:
    def risk_fn(trusted_score: float, web_score: float) -> tuple[float, float, float]:
        positive_risk = prior * (1 - trusted_score)
        negative_risk = web_score - prior * trusted_score
        return (
            (positive_risk + negative_risk, -2 * prior, 1.0)
            if negative_risk > 0
            else (positive_risk, -prior, 0.0)
        )

    return risk_fn


def estimate_best_bin_prior(
    trusted_histogram: np.ndarray, web_histogram: np.ndarray
) -> float:
    """Estimate the fraction of positives in web text from the score histograms of both sets.

    Above a threshold that only positives reach, the web tail fraction is ``prior`` times the trusted tail fraction.
    The threshold is chosen to minimise the upper confidence bound on that ratio.
    """
    trusted_tail, web_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_histogram, web_histogram)
    )
    confidence_margin = sum(
        np.sqrt(np.log(4 / _BIN_RISK) / (2 * counts.sum()))
        for counts in (trusted_histogram, web_histogram)
    )
    web_tail = web_tail[trusted_tail > 0]
    trusted_tail = trusted_tail[trusted_tail > 0]
    best_bin = np.argmin((web_tail + confidence_margin) / trusted_tail)
    return float(web_tail[best_bin] / trusted_tail[best_bin])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    prior: float


def _fit_pilot_model(
    examples: DataFrame, feature_sums: np.ndarray, steps: int
) -> QualityModel:
    """Train a trusted-versus-web classifier on half of the examples and estimate the prior on the held-out half."""
    is_train = F.pmod(F.xxhash64("features"), F.lit(2)) == 0
    train = examples.filter(is_train)
    holdout = examples.filter(~is_train)
    train_sums = _sum_over_examples(
        train, lambda inputs: inputs.sum(axis=0), _NUM_WEIGHTS
    )
    if train_sums[0, -1] in (0, feature_sums[0, -1]):
        train = examples
        holdout = examples
        train_sums = feature_sums
    weights = _minimise_bfgs(
        train,
        lambda trusted, web: (web - trusted, -1.0, 1.0),
        train_sums,
        np.zeros(_NUM_WEIGHTS),
        steps,
    )
    histograms = _sum_over_examples(
        holdout,
        lambda x: np.histogram(_sigmoid(x @ weights), _SCORE_BINS, (0, 1))[0],
        _SCORE_BINS,
    )
    return QualityModel(weights, estimate_best_bin_prior(*histograms))


def with_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``features`` and stage the result in scratch storage for reuse across passes."""
    features = map_text_batches(
        lambda texts: to_binary_array(
            extract_text_features(texts).ravel(), np.full(len(texts), NUM_FEATURES)
        ),
        "binary",
    )
    return stage(docs.withColumn("features", features).drop("text"))


def fit_quality_model(examples: DataFrame, steps: int = DEFAULT_STEPS) -> QualityModel:
    """Fit a model on ``features`` and ``trusted``. All rows count as web text; trusted rows are also positives.

    A null ``trusted`` is treated as false, and duplicate rows each count. If there are no trusted rows, the
    returned model scores every text 0.5.
    """
    examples = examples.select(
        "features", F.coalesce("trusted", F.lit(False)).alias("trusted")
    )
    feature_sums = _sum_over_examples(
        examples, lambda inputs: inputs.sum(axis=0), _NUM_WEIGHTS
    )
    if not feature_sums[0, -1]:
        return QualityModel(np.zeros(_NUM_WEIGHTS), 0.5)
    pilot = _fit_pilot_model(examples, feature_sums, steps // 2)
    return QualityModel(
        _minimise_bfgs(
            examples, non_negative_risk(pilot.prior), feature_sums, pilot.weights, steps
        ),
        pilot.prior,
    )


def score_quality(examples: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``features`` with a ``score`` from 0 to 1, where higher means better quality.

    The score depends only on the text, so identical texts tie. Null and empty texts are scored by the intercept alone.
    """
    weights = model.weights
    score = map_text_batches(
        lambda features: pa.array(
            _sigmoid((_build_design_matrix(features) * weights).sum(axis=1))
        ),
        "double",
        "features",
    )
    return examples.withColumn("score", score).drop("features")
