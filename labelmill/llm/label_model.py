"""A generative label model of votes conditioned on a text's latent label (Ratner et al., 2016).

Assuming conditional independence would double-count voters that are correlated regardless of the
label, so each vote may depend on one other vote in addition to the label. These dependencies form
the tree with maximum mutual information (Chow and Liu, 1968). The tree and the probabilities are
estimated jointly by expectation maximisation. Fitting requires only the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200

_TOLERANCE = 1e-6
_PSEUDO_COUNT = 0.05
# Initial probability of label 1 for zero, one, and two or more positive votes.
_INITIAL_PROBABILITIES = np.array([0.01, 0.5, 0.95])


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``joint[label, i, j, a, b]`` is P(voter i votes ``a``, voter j votes ``b`` | label)."""

    prior: np.ndarray
    joint: np.ndarray
    dependencies: tuple[tuple[int, int], ...]

    @property
    def vote_rates(self) -> np.ndarray:
        """Vote probabilities by ``[label, voter, vote]``. Row 1 has the recall, row 0 the false positive rate."""
        return np.einsum("yiiab->yia", self.joint)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that a text it flags is toxic."""
        positive_probs = self.prior[:, None] * self.vote_rates[:, :, 1]
        return positive_probs[1] / positive_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters after controlling for the label."""
        rates = self.vote_rates[:, :, 1]
        covariance = np.tensordot(
            self.prior, self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None], 1
        )
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each vote pattern, a bitmask with one bit per voter."""
        votes = _bits(patterns, self.joint.shape[1])
        log_marginals = np.log(self.vote_rates)[:, np.arange(votes.shape[1]), votes]
        log_probs = np.log(self.prior)[:, None] + log_marginals.sum(axis=2)
        for i, j in self.dependencies:
            log_pairwise = np.log(self.joint[:, i, j, votes[:, i], votes[:, j]])
            log_probs += log_pairwise - log_marginals[:, :, i] - log_marginals[:, :, j]
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))


def fit_label_model(
    patterns: np.ndarray,
    n_unlabelled: np.ndarray,
    n_labelled: np.ndarray,
    n_voters: int,
) -> LabelModel:
    """Fit the model to vote pattern counts. ``n_labelled[label]`` counts the texts known to have that label."""
    votes = _bits(patterns, n_voters)
    posterior = _INITIAL_PROBABILITIES[np.minimum(votes.sum(axis=1), 2)]
    for _ in range(MAX_ITERATIONS):
        model = _m_step(
            votes, n_unlabelled * np.stack([1 - posterior, posterior]) + n_labelled
        )
        previous = posterior
        posterior = model.posterior(patterns)
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    n_voters = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(float)
    )
    counts = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
    counts = counts.reshape(2, n_voters, 2, n_voters, 2).transpose(0, 1, 3, 2, 4)
    # Additive smoothing, equivalent to a fractional observation with random votes for each label.
    counts += _PSEUDO_COUNT * np.where(
        np.eye(n_voters, dtype=bool)[:, :, None, None], 2 * np.eye(2), 1.0
    )
    totals = weights.sum(axis=1) + 4 * _PSEUDO_COUNT
    joint = _apply_common_odds_ratio(counts) / totals[:, None, None, None, None]
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_info = (
        counts * np.log(np.where(counts > 0, joint / marginal_product, 1))
    ).sum(axis=(0, 3, 4))
    # Apply the Bayesian information criterion (BIC) penalty for each dependency's two parameters.
    return LabelModel(
        totals / totals.sum(),
        joint,
        _max_spanning_forest(mutual_info - np.log(1 + totals.sum())),
    )


def _apply_common_odds_ratio(counts: np.ndarray) -> np.ndarray:
    """Pool each pair's odds ratio across both labels, preserving its marginals (Mantel and Haenszel, 1959).

    With a separate odds ratio per label, the model could explain mildly toxic texts as correlated false positives.
    """
    neither, only_j, only_i, both = np.moveaxis(
        counts.reshape(*counts.shape[:3], 4), 3, 0
    )
    total = counts.sum(axis=(3, 4))
    n_i = only_i + both
    n_j = only_j + both
    concordant = (neither * both / total).sum(axis=0)
    discordant = (only_i * only_j / total).sum(axis=0)
    # Under this odds ratio, the count of joint positive votes is the smaller root of a quadratic.
    linear_coef = concordant * (n_i + n_j) + discordant * (total - n_i - n_j)
    discriminant = (
        linear_coef**2 - 4 * (concordant - discordant) * concordant * n_i * n_j
    )
    expected_both = (
        2
        * concordant
        * n_i
        * n_j
        / (linear_coef + np.sqrt(np.maximum(discriminant, 0)))
    )
    adjustment = np.where(discordant > 0, expected_both - both, 0)
    return np.maximum(
        counts + adjustment[..., None, None] * np.array([[1, -1], [-1, 1]]),
        counts * _TOLERANCE,
    )


def _max_spanning_forest(gains: np.ndarray) -> tuple[tuple[int, int], ...]:
    component_ids, edges = np.arange(len(gains)), []
    for i, j in sorted(
        np.argwhere(np.triu(gains, 1) > 0).tolist(),
        key=lambda pair: -gains[tuple(pair)],
    ):
        if component_ids[i] != component_ids[j]:
            component_ids[component_ids == component_ids[j]] = component_ids[i]
            edges.append((i, j))
    return tuple(edges)


def _bits(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(n_voters) & 1
