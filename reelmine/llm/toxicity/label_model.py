"""A generative label model based on data programming (Ratner et al., 2016).

Votes are conditioned on a text's latent class. A voter may also depend on one other voter, so that
correlated errors aren't double-counted; these dependencies form the Chow-Liu forest of the votes
given the class. Expectation-maximisation fits the model to the vote pattern counts, which Spark
aggregates over the whole corpus. Known labels, if any, fix the class of their texts.
"""

from dataclasses import dataclass

import numpy as np

# Minimum within-class correlation for modelling a dependency between two voters.
MIN_CORRELATION = 0.2
_MAX_ITERATIONS = 300
_PRIOR_TEXTS = 1.0
# Prior vote rates for each voter: on texts of the opposite class,
# and on texts of the class it votes for.
_PRIOR_RATES = np.array([0.01, 0.3])


@dataclass(frozen=True)
class LabelModel:
    """`rates[c, p, v]` is the probability that voter v votes, given class c and parent vote p (0/1).

    A voter without a parent has -1 in `parents`. `accuracies` holds the fraction of each voter's
    votes that are correct, and `correlations` the pairwise within-class correlations of the voters.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        is_toxic_voter: np.ndarray,
    ) -> "LabelModel":
        """Fit by EM on `votes` (a 0/1 row per pattern), `counts` and `labels` (NaN if unknown)."""
        majority_vote = votes @ np.where(is_toxic_voter, 1, -1) > 0
        posteriors = np.where(np.isnan(labels), majority_vote, labels)
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(
                votes, np.stack([1 - posteriors, posteriors]) * counts, is_toxic_voter
            )
            previous = posteriors
            posteriors = np.where(np.isnan(labels), model.posterior(votes), labels)
            if np.allclose(previous, posteriors, rtol=0, atol=1e-5):
                break
        return model

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, is_toxic_voter: np.ndarray
    ) -> "LabelModel":
        """Run the M-step. `weights[c]` is the expected number of texts of class c per pattern."""
        correlations = _residual_correlations(votes, weights)
        parents = _maximum_spanning_forest(np.abs(correlations))
        parent_votes = _parent_votes(votes, parents)
        parent_states = np.stack([1 - parent_votes, parent_votes])
        prior = np.where(
            is_toxic_voter, _PRIOR_RATES[:, None], _PRIOR_RATES[::-1, None]
        )[:, None]
        vote_counts = (weights @ (parent_states * votes)).swapaxes(0, 1)
        totals = (weights @ parent_states).swapaxes(0, 1)
        n_clean, n_toxic = weights @ votes
        return cls(
            toxic_share=(weights[1].sum() + 0.1 * _PRIOR_TEXTS)
            / (weights.sum() + _PRIOR_TEXTS),
            parents=parents,
            rates=(vote_counts + _PRIOR_TEXTS * prior) / (totals + _PRIOR_TEXTS),
            accuracies=(np.where(is_toxic_voter, n_toxic, n_clean) + 0.5)
            / (n_clean + n_toxic + 1),
            correlations=correlations,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each vote pattern."""
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return logistic(
            toxic_loglik
            - clean_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _residual_correlations(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the correlations between voters after controlling for the class."""
    scatter = np.eye(votes.shape[1]) * _PRIOR_TEXTS
    for class_weights in weights:
        centered = votes - class_weights @ votes / max(
            class_weights.sum(), np.finfo(float).tiny
        )
        scatter += centered.T @ (centered * class_weights[:, None])
    scale = np.sqrt(np.diag(scatter))
    return scatter / np.outer(scale, scale)


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parents in a maximum spanning tree, dropping edges below `MIN_CORRELATION`."""
    parents = np.full(len(edge_weights), -1)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        candidate_weights = np.where(np.outer(visited, ~visited), edge_weights, -1)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        visited[child] = True
        if edge_weights[parent, child] >= MIN_CORRELATION:
            parents[child] = parent
    return parents
