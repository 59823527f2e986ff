"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

With two tags, the transition matrix reduces to a scalar. The log potential of a tag sequence is the
sum of the *scores* of its positive tokens (tag 1), plus the *coupling* for each adjacent pair of
positive tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roadpace.llm.training import minimize

_TOLERANCE = 1e-12
_MAX_LOG_ODDS = 60.0


@dataclass(frozen=True)
class Posterior:
    """Per-token marginal probabilities of tag 1, and totals across all sequences for training."""

    marginals: np.ndarray
    tagged_neighbours: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> Posterior:
    """Run the forward-backward algorithm on the score sequences delimited by ``offsets``."""
    odds = np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factor = np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    is_continuation = _continuation_mask(offsets)
    forward_odds = odds * _messages(odds, is_continuation, transition_factor)
    marginals = (
        forward_odds
        * _messages(odds[::-1], is_continuation[::-1], transition_factor)[::-1]
    )
    marginals /= 1 + marginals
    prev_tag_probs = transition_factor * forward_odds[:-1] * is_continuation[1:-1]
    prev_tag_probs /= 1 + prev_tag_probs
    return Posterior(
        marginals, prev_tag_probs @ marginals[1:], np.log1p(forward_odds).sum()
    )


def _continuation_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that continue a sequence, plus a trailing False sentinel."""
    is_continuation = np.ones(offsets[-1] + 1, bool)
    is_continuation[offsets] = False
    return is_continuation


def _messages(
    odds: np.ndarray, is_continuation: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Compute each token's incoming message: the factor that preceding tokens apply to its odds.

    The recurrence is applied to all tokens at once, then again to those whose predecessor changed.
    A token's influence decays geometrically, so this converges quickly even for very long texts.
    """

    def compute_message(forward_odds: np.ndarray) -> np.ndarray:
        return (1 + transition_factor * forward_odds) / (1 + forward_odds)

    messages = np.ones(len(odds))
    prev_messages = messages
    # Nearly every token changes in the first iterations, so slicing is faster than fancy indexing.
    for _ in range(3):
        prev_messages = messages
        messages = np.ones(len(odds))
        np.copyto(
            messages[1:],
            compute_message(odds[:-1] * prev_messages[:-1]),
            where=is_continuation[1:-1],
        )
    changed = np.flatnonzero(np.abs(messages - prev_messages) > _TOLERANCE * messages)
    while len(changed):
        pending = changed[is_continuation[changed + 1]] + 1
        updated = compute_message(odds[pending - 1] * messages[pending - 1])
        changed = pending[np.abs(updated - messages[pending]) > _TOLERANCE * updated]
        messages[pending] = updated
    return messages


@dataclass(frozen=True)
class TaggedBatch:
    """A batch of training sequences: each token's type ID and tag, and the sequence offsets."""

    kinds: np.ndarray
    tags: np.ndarray
    bounds: np.ndarray


def fit_chain_crf(
    features: np.ndarray, batches: Sequence[TaggedBatch], penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit the CRF by maximum likelihood with an L2 penalty.

    Args:
        features: One row of feature IDs per token type. ID 0 means no feature.
        batches: All training sequences. Working memory scales with the largest batch.

    Returns:
        The feature weights, the bias added to every score, and the coupling.
    """
    feature_count = int(features.max()) + 1
    positive_counts = sum(
        np.bincount(batch.kinds[batch.tags], minlength=len(features))
        for batch in batches
    )
    positive_pair_count = sum(
        np.sum(
            batch.tags[:-1] & batch.tags[1:] & _continuation_mask(batch.bounds)[1:-1]
        )
        for batch in batches
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (coupling, bias) = parameters[:-2], parameters[-2:]
        scores = bias + sum(weights[column] for column in features.T)
        loss = (
            -positive_counts @ np.minimum(scores, _MAX_LOG_ODDS)
            - positive_pair_count * coupling
        )
        score_grad, coupling_grad = -positive_counts.astype(float), -positive_pair_count
        for batch in batches:
            posterior = forward_backward(scores[batch.kinds], batch.bounds, coupling)
            loss += posterior.log_partition
            score_grad += np.bincount(batch.kinds, posterior.marginals, len(features))
            coupling_grad += posterior.tagged_neighbours
        weight_grad = sum(
            np.bincount(column, score_grad, feature_count) for column in features.T
        )
        weight_grad[0] = 0
        gradient = np.append(weight_grad, [coupling_grad, score_grad.sum()])
        gradient[:-1] += penalty * parameters[:-1]
        return loss + penalty / 2 * (parameters[:-1] @ parameters[:-1]), gradient

    initial_params = np.zeros(feature_count + 2)
    initial_params[-1] = np.log(
        (positive_counts.sum() + 1) / (sum(len(batch.tags) for batch in batches) + 1)
    )
    fitted_params = minimize(loss_and_gradient, initial_params)
    return fitted_params[:-2], float(fitted_params[-1]), float(fitted_params[-2])
