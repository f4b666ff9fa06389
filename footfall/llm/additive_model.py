"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of lookup tables: one main effect per binned feature, and one interaction per selected feature
pair, using coarser bins. The tables are fitted by cyclic gradient boosting, which adds a shallow tree to each in turn.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    """Boosting hyperparameters. Trees have a maximum depth of two and at least ``min_leaf`` rows per leaf."""

    cycles: int = 60
    rate: float = 0.05
    bins: int = 64
    pairs: int = 6
    pair_cycles: int = 20
    pair_bins: int = 16
    min_leaf: int = 3
    ridge: float = 2.0


class Term(NamedTuple):
    """A log-odds lookup table over one or two features, with the bin edges of each in ``limits``."""

    features: tuple[int, ...]
    limits: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.limits)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model, consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then select and fit the pairwise interactions that best explain the residuals.

    Labels must be in [0, 1]. With no samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_compute_bin_edges(column, n_bins) for column in samples.T]
        for n_bins in (config.bins, config.pair_bins)
    )

    def fit_term_tree(term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        probabilities = _sigmoid(log_odds)
        weights = labels - probabilities, probabilities * (1 - probabilities), None
        histogram = np.stack(
            [np.bincount(cells, weight, term.table.size) for weight in weights]
        )
        return _fit_tree(histogram.reshape(3, *term.table.shape), 2, config)

    def boost(terms: list[Term], cycles: int) -> list[Term]:
        for term, cells in [(term, term.cells(samples)) for term in terms] * cycles:
            step = config.rate * fit_term_tree(term, cells)[0]
            term.table[:] += step
            log_odds[:] += step.ravel()[cells]
        return terms

    main_effects = boost(
        [_init_term((feature,), main_edges) for feature in range(samples.shape[1])],
        config.cycles,
    )
    interactions = [
        _init_term(features, pair_edges)
        for features in combinations(range(samples.shape[1]), 2)
    ]
    interactions.sort(key=lambda term: -fit_term_tree(term, term.cells(samples))[1])
    return AdditiveModel(
        intercept,
        main_effects + boost(interactions[: config.pairs], config.pair_cycles),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between observed values at the quantiles and the widest gaps, which often separate classes."""
    values = np.unique(column)
    quantile_indices = np.searchsorted(
        values, np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    )
    split_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(values))[: n_bins // 8]
    )
    split_indices = split_indices[split_indices < len(values) - 1]
    return (values[split_indices] + values[split_indices + 1]) / 2


def _init_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _fit_tree(
    histogram: np.ndarray, max_depth: int, config: BoostingConfig
) -> tuple[np.ndarray, float]:
    """Fit a tree and return its Newton step for every cell, along with its total gain.

    ``histogram`` stacks the per-cell gradient sums, Hessian sums and row counts along its first axis. A pair's first
    split is scored together with the best splits on the other feature, since a pure interaction gains nothing from
    a single split.
    """

    def leaf_gain(totals: np.ndarray) -> np.ndarray:
        return totals[0] ** 2 / (totals[1] + config.ridge)

    def lookahead_gain(child: np.ndarray) -> np.ndarray:
        cumulative = (
            child.cumsum(axis=2) if max_depth > 1 else child.sum(axis=2, keepdims=True)
        )
        best_child_gain = (
            leaf_gain(cumulative) + leaf_gain(cumulative[:, :, -1:] - cumulative)
        ).max(axis=1)
        return np.where(
            cumulative[2, :, -1] >= config.min_leaf, best_child_gain, -np.inf
        )

    total = histogram.reshape(3, -1).sum(axis=1)
    best_gain, best_split = leaf_gain(total), None
    for axis in range(1, histogram.ndim if max_depth else 0):
        left = (
            np.moveaxis(histogram, axis, 1)
            .reshape(3, histogram.shape[axis], -1)
            .cumsum(axis=1)
        )
        gains = lookahead_gain(left) + lookahead_gain(left[:, -1:] - left)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return (
            np.full(histogram.shape[1:], total[0] / (total[1] + config.ridge)),
            best_gain,
        )
    axis, split_index = best_split
    steps, gains = zip(
        *(
            _fit_tree(child, max_depth - 1, config)
            for child in np.split(histogram, [split_index], axis)
        )
    )
    return np.concatenate(steps, axis - 1), sum(gains)
