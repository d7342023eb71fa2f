"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are an intercept plus one lookup table entry per feature and per selected feature pair. The tables are
learnt by cyclic gradient boosting: each term in turn gets a small update from a shallow tree fitted only on that
term's features (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions").
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian sum to shrink updates for leaves with little data.
_L2_PENALTY = 0.2


@dataclass(frozen=True)
class BoostingSettings:
    bins: int = 64
    cycles: int = 80
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 30
    learning_rate: float = 0.05
    tree_depth: int = 2


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. ``edges`` are the upper bounds of each axis's bins."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Class weights are balanced so the minority class can be learnt from few examples. Unless both classes are
    present, return an intercept-only model that predicts the smoothed positive rate.
    """
    num_positives = labels.sum()
    if num_positives in (0, len(labels)):
        return AdditiveModel(
            float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), ()
        )
    log_odds = np.zeros(len(labels))

    main_edges = [_compute_bin_edges(column, settings.bins) for column in samples.T]
    main_effects = [
        _init_term((feature,), main_edges) for feature in range(len(main_edges))
    ]
    _boost(main_effects, samples, labels, log_odds, settings.cycles, settings)

    grad_hess = _gradients_and_hessians(labels, log_odds)

    def score_interaction(term: Term) -> float:
        histograms = _build_gradient_histograms(term, term.cells(samples), grad_hess)
        return float((_fit_tree(histograms, settings.tree_depth) * histograms[0]).sum())

    pair_edges = [
        _compute_bin_edges(column, settings.pair_bins) for column in samples.T
    ]
    candidates = [
        _init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : settings.pairs
    ]
    _boost(interactions, samples, labels, log_odds, settings.pair_cycles, settings)
    return AdditiveModel(0.0, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges: half at quantiles, and half evenly spaced to cover gaps between clusters."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.005, 0.995])
    return np.unique(
        np.append(np.quantile(values, fractions), low + fractions * (high - low))
    )


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    settings: BoostingSettings,
) -> None:
    """Run cyclic gradient boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cell_indices in zip(terms, cells_by_term):
            histograms = _build_gradient_histograms(
                term, cell_indices, _gradients_and_hessians(labels, log_odds)
            )
            step = settings.learning_rate * _fit_tree(histograms, settings.tree_depth)
            term.table[...] += step
            log_odds += step.take(cell_indices)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each sample's log-likelihood, upweighting the minority class."""
    probabilities = _sigmoid(log_odds)
    class_counts = np.bincount(labels)
    weights = (class_counts.max() / class_counts)[labels]
    return weights * (labels - probabilities), weights * probabilities * (
        1 - probabilities
    )


def _build_gradient_histograms(
    term: Term, cell_indices: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cell_indices, values, term.table.size).reshape(term.table.shape)
            for values in grad_hess
        ]
    )


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a shallow tree and return each cell's Newton step. Axis 0 of ``histograms`` is (gradient, Hessian)."""
    totals = histograms.reshape(2, -1).sum(axis=1)
    best_gain, best_split = _gain(totals), None
    for axis in range(1, histograms.ndim) if depth else ():
        grid = np.moveaxis(histograms, axis, 1).reshape(2, histograms.shape[axis], -1)
        left_sums = (grid if depth > 1 else grid.sum(axis=2, keepdims=True)).cumsum(
            axis=1
        )
        gains = _interaction_split_gain(left_sums[:, :-1]) + _interaction_split_gain(
            left_sums[:, -1:] - left_sums[:, :-1]
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (axis, int(gains.argmax()) + 1)
    if best_split is None:
        return np.full(histograms.shape[1:], totals[0] / (totals[1] + _L2_PENALTY))
    axis, split_index = best_split
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.split(histograms, [split_index], axis)
        ],
        axis - 1,
    )


def _interaction_split_gain(child_histograms: np.ndarray) -> np.ndarray:
    """Return each child node's gain after its best split on the other feature.

    This lookahead is needed because a single split cannot detect a pure interaction.
    """
    left_sums = child_histograms.cumsum(axis=2)
    return (_gain(left_sums) + _gain(left_sums[:, :, -1:] - left_sums)).max(axis=1)


def _gain(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[0] ** 2 / (grad_hess_sums[1] + _L2_PENALTY)
