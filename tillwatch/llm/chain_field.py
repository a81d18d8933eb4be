"""A linear-chain conditional random field (CRF) that labels each line of a text as good or bad.

A label sequence's score is the sum of an emission score for each good line and a transition weight
for each pair of adjacent lines with the same label. Emission scores are linear in the features of
the line and its two neighbors. With two labels, each forward or backward message is a single
log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.line_features import FEATURE_COUNT, FEATURES, LineFeatures
from tillwatch.llm.texts import lengths_to_offsets

LABEL_NOISE = 0.01
L2_PENALTY = 0.01
MAX_STEPS = 100

# Features with a negative prior weight, since a small training sample may miss some kinds of noise.
SUSPECT_FEATURES = ("symbol", "layout", "same as previous word")
SUSPECT_WEIGHT = -5.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class ChainBatch:
    """Lines from a batch of texts, indexed so that message passing is vectorized across texts."""

    def __init__(self, lines: LineFeatures):
        self.counts = lines.counts
        self.text_of_line = np.repeat(np.arange(len(lines.counts)), lines.counts)
        self.shares = lines.lengths / self.per_text(lines.lengths)[self.text_of_line]
        longest_first = np.argsort(-lines.counts, kind="stable")
        offsets = lengths_to_offsets(lines.counts)[longest_first]
        positions = np.arange(1, lines.counts.max(initial=0))
        self._firsts = offsets
        self._texts_at_depth = np.searchsorted(
            -lines.counts[longest_first], -positions
        ).tolist()
        self.later = np.flatnonzero(np.diff(self.text_of_line) == 0) + 1
        prev_feats = np.zeros_like(lines.features)
        next_feats = np.zeros_like(lines.features)
        prev_feats[self.later] = lines.features[self.later - 1]
        next_feats[self.later - 1] = lines.features[self.later]
        bias = np.ones((len(prev_feats), 1), dtype=np.float32)
        self.inputs = np.asfortranarray(
            np.hstack([lines.features, prev_feats, next_feats, bias])
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.bincount(self.text_of_line, values, len(self.counts)).astype(float)

    def steps(self, forward: bool):
        """Yield ``(source, target)`` indices of adjacent lines in forward or backward order."""
        positions = range(1, len(self._texts_at_depth) + 1)
        for position in positions if forward else reversed(positions):
            line_idx = self._firsts[: self._texts_at_depth[position - 1]] + position
            yield (line_idx - 1, line_idx) if forward else (line_idx, line_idx - 1)


@dataclass(frozen=True, eq=False)
class ChainField:
    """A linear-chain CRF. ``parameters`` holds the input weights, then the transition weight."""

    parameters: np.ndarray

    def _sweep(
        self, batch: ChainBatch, emissions: np.ndarray, forward: bool
    ) -> np.ndarray:
        transition = self.parameters[-1]
        beliefs = emissions.copy()
        for source, target in batch.steps(forward):
            prev = beliefs[source]
            beliefs[target] += np.logaddexp(prev + transition, 0) - np.logaddexp(
                prev, transition
            )
        return beliefs

    def _forward_backward(self, batch: ChainBatch):
        # Sum column by column so that a line's result does not depend on its position in the batch.
        emissions = sum(
            weight * column for weight, column in zip(self.parameters, batch.inputs.T)
        )
        alpha, beta = (
            self._sweep(batch, emissions, forward) for forward in (True, False)
        )
        return _sigmoid(alpha + beta - emissions), alpha, beta

    def marginals(self, batch: ChainBatch) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        return self._forward_backward(batch)[0]

    def _scores_and_slopes(self, batch: ChainBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's length-weighted mean marginal and its parameter gradient."""
        p_good, alpha, beta = self._forward_backward(batch)
        transition = self.parameters[-1]
        grad_logits = batch.shares * p_good * (1 - p_good)
        grad_emissions, grad_transition = -grad_logits, np.zeros_like(grad_logits)
        for forward, beliefs in ((True, alpha), (False, beta)):
            p_if_good = _sigmoid(beliefs + transition)
            p_if_bad = _sigmoid(beliefs - transition)
            grad = grad_logits.copy()
            for target, source in batch.steps(not forward):
                grad[source] += grad[target] * (p_if_good[source] - p_if_bad[source])
                grad_transition[source] += grad[target] * (
                    p_if_good[source] + p_if_bad[source] - 1
                )
            grad_emissions += grad
        partials = [
            batch.per_text(grad_emissions * column) for column in batch.inputs.T
        ]
        partials.append(batch.per_text(grad_transition))
        return batch.per_text(batch.shares * p_good), np.column_stack(partials)

    @classmethod
    def fit(cls, lines: LineFeatures, labels: np.ndarray) -> "ChainField":
        """Fit the model on one label per text, treating line labels as latent.

        Damped Fisher scoring maximizes the likelihood of the labels, using a text's score as its
        probability of being good. With no training data, only ``SUSPECT_FEATURES`` have a nonzero
        weight.
        """
        batch = ChainBatch(lines)
        label_scale = 1 - 2 * LABEL_NOISE
        prior = np.zeros(3 * FEATURE_COUNT + 2)
        prior[[FEATURES.index(name) for name in SUSPECT_FEATURES]] = SUSPECT_WEIGHT

        def compute_loss(parameters: np.ndarray) -> float:
            scores = batch.per_text(batch.shares * cls(parameters).marginals(batch))
            likelihoods = LABEL_NOISE + label_scale * np.where(
                labels, scores, 1 - scores
            )
            return (
                L2_PENALTY / 2 * np.square(parameters - prior).sum()
                - np.log(likelihoods).sum()
            )

        parameters, best_loss, damping = prior, compute_loss(prior), 10.0
        for _ in range(MAX_STEPS):
            scores, jacobian = cls(parameters)._scores_and_slopes(batch)
            probs = LABEL_NOISE + label_scale * scores
            weighted_jacobian = jacobian.T * (label_scale / (probs * (1 - probs)))
            gradient = weighted_jacobian @ (probs - labels) + L2_PENALTY * (
                parameters - prior
            )
            fisher_information = label_scale * weighted_jacobian @ jacobian
            improvement = -1.0
            while improvement < 0 and damping < 1e12:
                curvature = fisher_information + (L2_PENALTY + damping) * np.eye(
                    len(parameters)
                )
                candidate = parameters - np.linalg.solve(curvature, gradient)
                improvement = best_loss - compute_loss(candidate)
                damping *= 8 if improvement < 0 else 0.4
            if improvement <= 1e-5 * best_loss:
                break
            parameters, best_loss = candidate, best_loss - improvement
        return cls(parameters)
