"""Train a PII span classifier with weak supervision from labeler votes.

The votes give every span a soft label. The classifier is trained on these labels using only span
features, not the votes, so it can score spans on which all labelers abstain. Both steps need only
sums over the spans, and these aggregates have a fixed size regardless of corpus size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np

from nightledger.llm.pii.labelers import (
    ABSTAIN,
    AGAINST,
    FOR,
    LABELERS,
    N_BUCKETS,
    NO_TRAIT,
)

# Maps distinct evidence rows and their counts to a vector that can be summed across partitions.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]

# The prior's pseudo-count: a fixed number of votes plus a fraction of the labeler's actual votes.
# The fraction stops EM from rating a labeler as always wrong when it only overlaps with one other
# labeler that disagrees.
_PRIOR_VOTES, _PRIOR_SHARE = 10, 0.5
# Prior probability that a span with no votes is PII. Most such spans are ordinary text.
_PRIOR_PROBABILITY = 0.02
# Abstention is a weak signal, so spans with no votes are downweighted. With a weight of 0, a few
# dates of birth would make every date look like PII, as no labeler votes against the other dates.
_UNVOTED_WEIGHT = 0.1
# The L2 penalty does not scale with corpus size, as that would suppress rare words in large corpora.
_RIDGE_PENALTY = 1.0
_MOST_STEPS, _TOLERANCE = 200, 1e-8
_LBFGS_HISTORY_SIZE = 10
_VOTE_PATTERNS = np.array([*product((AGAINST, ABSTAIN, FOR), repeat=len(LABELERS))])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    Assumes labeler errors are independent (Dawid and Skene, "Maximum likelihood estimation of
    observer error-rates using the EM algorithm").
    """
    n_votes = counts @ (votes != 0)
    pseudo_counts = _PRIOR_VOTES + _PRIOR_SHARE * n_votes
    reliabilities = priors
    for _ in range(_MOST_STEPS):
        posterior = _sigmoid(votes @ _log_odds(reliabilities))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        previous = reliabilities
        reliabilities = (n_correct + pseudo_counts * priors) / (n_votes + pseudo_counts)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _pattern_counts(evidence: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the spans with each vote pattern."""
    patterns = np.ravel_multi_index(
        evidence[:, : len(LABELERS)].T - AGAINST, [3] * len(LABELERS)
    )
    return np.bincount(patterns, counts, len(_VOTE_PATTERNS))


def _sample_weights(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weight rows by the square root of their count so that repeated passages don't dominate."""
    return np.sqrt(counts) * np.where(votes.any(axis=1), 1, _UNVOTED_WEIGHT)


def _sum_by_bucket(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each hash bucket, sum the values of the spans that have a feature in it."""
    rows, cols = np.nonzero(features != NO_TRAIT)
    return np.bincount(features[rows, cols], values[rows], N_BUCKETS)


def _compute_logits(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return _log_odds(_PRIOR_PROBABILITY) + coefficients[features].sum(axis=1)


def _curvatures(evidence: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return an upper bound on the second derivative of the loss for each coefficient."""
    votes, features = np.hsplit(evidence, [len(LABELERS)])
    return _sum_by_bucket(features, _sample_weights(votes, counts) / 4)


def _loss_and_gradient(
    trust: np.ndarray,
    coefficients: np.ndarray,
    evidence: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the cross-entropy loss against the soft labels, concatenated with its gradient."""
    votes, features = np.hsplit(evidence, [len(LABELERS)])
    labels = np.where(
        votes.any(axis=1), _sigmoid((votes * trust).sum(axis=1)), _PRIOR_PROBABILITY
    )
    logits = _compute_logits(features, coefficients)
    weights = _sample_weights(votes, counts)
    loss = np.sum(weights * (np.logaddexp(0, logits) - labels * logits))
    return np.r_[loss, _sum_by_bucket(features, weights * (_sigmoid(logits) - labels))]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], curvatures: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    params = np.zeros(len(curvatures))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MOST_STEPS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        step /= curvatures
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta / curvatures @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        # Backtrack until the Armijo condition holds or the expected decrease is negligible.
        while (expected_decrease := -gradient @ step) > _TOLERANCE * max(loss, 1):
            next_loss, next_gradient = objective(params + step)
            if loss - next_loss >= 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _fit_logistic(
    aggregate: Callable[[Statistic], np.ndarray], trust: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to the soft labels. Unseen buckets stay at 0."""
    curvatures = aggregate(_curvatures)
    seen = np.flatnonzero(curvatures)

    def to_coefficients(params: np.ndarray) -> np.ndarray:
        return np.bincount(seen, params, N_BUCKETS)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sums = aggregate(partial(_loss_and_gradient, trust, to_coefficients(params)))
        return (
            sums[0] + _RIDGE_PENALTY * params @ params / 2,
            sums[1:][seen] + _RIDGE_PENALTY * params,
        )

    return to_coefficients(_minimise(objective, curvatures[seen] + _RIDGE_PENALTY))


@dataclass(frozen=True)
class SpanModel:
    reliabilities: dict[str, float]
    coefficients: np.ndarray

    @classmethod
    def fit(cls, evidence: np.ndarray, counts: np.ndarray) -> SpanModel:
        """Fit on distinct evidence rows and their counts. Empty input falls back to the priors."""
        return cls.fit_totals(lambda statistic: statistic(evidence, counts))

    @classmethod
    def fit_totals(cls, aggregate: Callable[[Statistic], np.ndarray]) -> SpanModel:
        """Fit on distributed evidence, using ``aggregate`` to sum a statistic over all rows."""
        priors = np.array([*LABELERS.values()])
        reliabilities = estimate_reliabilities(
            _VOTE_PATTERNS, aggregate(_pattern_counts), priors
        )
        return cls(
            {
                labeler.__name__: float(value)
                for labeler, value in zip(LABELERS, reliabilities)
            },
            _fit_logistic(aggregate, _log_odds(reliabilities)),
        )

    def chances(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that each span is PII.

        Spans with votes keep their soft label, which the classifier only approximates, so a strong
        signal applies even if it is rare in the corpus. The classifier scores the remaining spans.
        """
        votes, features = np.hsplit(evidence, [len(LABELERS)])
        vote_logits = votes @ _log_odds(np.array([*self.reliabilities.values()]))
        return _sigmoid(
            np.where(
                votes.any(axis=1),
                vote_logits,
                _compute_logits(features, self.coefficients),
            )
        )
