"""A generalised additive model (GAM) with pairwise interactions for binary classification.

Features are binned. Cyclic boosting fits a shallow tree to each feature's bins in turn and adds it
to that feature's lookup table. The feature pairs that best explain the residuals get 2D lookup
tables in the same way. Scoring only requires table lookups and a sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_TREE_DEPTH = 2
_LEAF_PENALTY = 5.0
_VALIDATION_EVERY = 5
_EARLY_STOPPING_ROUNDS = 5


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: ``bins`` per feature, interaction ``pairs`` and max boosting ``cycles``."""

    bins: int = 32
    pairs: int = 6
    cycles: int = 150
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """A model whose log odds are ``intercept`` plus one table entry per term, looked up by bin."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        baseline = np.full(bins.shape[1], self.intercept)
        return sum(
            (table[*bins[list(term)]] for term, table in self.tables.items()), baseline
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(self.bins(features)))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the model to 0/1 ``labels``, assuming the rows are in no particular order.

    Every fifth row is held out to choose the number of cycles by early stopping, then that many
    cycles are run on all rows. With no training rows, every predicted probability is 0.5.
    """
    quantiles = np.linspace(0, 1, params.bins + 1)[1:-1]
    edges = [_compute_bin_edges(column, quantiles) for column in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(edges, intercept, {})
    if len(labels) < _VALIDATION_EVERY:
        return model
    bins = model.bins(features)
    _fit_terms(
        model, [(feature,) for feature in range(len(edges))], bins, labels, params
    )
    _fit_terms(
        model,
        _select_interaction_pairs(model, bins, labels, params),
        bins,
        labels,
        params,
    )
    return model


def _compute_bin_edges(values: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, placed midway between values so no value falls on an edge."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    lower_indices = np.searchsorted(
        distinct, np.quantile(values, quantiles, method="lower")
    )
    lower_indices = np.unique(np.minimum(lower_indices, len(distinct) - 2))
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_terms(
    model: AdditiveModel,
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams,
) -> None:
    cells_by_term = {term: _cell_indices(term, bins, params) for term in terms}
    is_validation = np.arange(len(labels)) % _VALIDATION_EVERY == 0
    log_odds = model.log_odds(bins)
    losses = [_log_loss(log_odds[is_validation], labels[is_validation])]
    while len(losses) <= min(params.cycles, np.argmin(losses) + _EARLY_STOPPING_ROUNDS):
        _run_boosting_cycle(cells_by_term, log_odds, labels, ~is_validation, params)
        losses.append(_log_loss(log_odds[is_validation], labels[is_validation]))

    log_odds = model.log_odds(bins)
    for _ in range(max(np.argmin(losses), 1)):
        for term, update in _run_boosting_cycle(
            cells_by_term, log_odds, labels, np.ones(len(labels)), params
        ).items():
            model.tables[term] = model.tables.get(term, 0) + update


def _run_boosting_cycle(
    cells_by_term: dict[Term, np.ndarray],
    log_odds: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    params: BoostingParams,
) -> dict[Term, np.ndarray]:
    """Fit one tree per term, updating ``log_odds`` in place after each; return table updates."""
    updates = {}
    for term, cells in cells_by_term.items():
        histogram = _histogram(
            cells, _loss_derivatives(log_odds, labels) * weights, term, params
        )
        updates[term] = params.learning_rate * _fit_tree(histogram, _TREE_DEPTH)
        log_odds += updates[term].ravel()[cells]
    return updates


def _select_interaction_pairs(
    model: AdditiveModel, bins: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> list[Term]:
    """Return the feature pairs for which a single tree would reduce the loss most."""
    derivatives = _loss_derivatives(model.log_odds(bins), labels)

    def compute_gain(pair: Term) -> float:
        histogram = _histogram(
            _cell_indices(pair, bins, params), derivatives, pair, params
        )
        return float((_fit_tree(histogram, _TREE_DEPTH) * histogram[0]).sum())

    return sorted(combinations(range(len(bins)), 2), key=compute_gain, reverse=True)[
        : params.pairs
    ]


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to per-cell residual and Hessian sums, and return each cell's leaf value.

    All axes are split jointly at the point of maximum gain, using one level of depth per axis.
    Splitting one axis at a time would miss an interaction with no marginal effect on either axis.
    """
    num_axes = histogram.ndim - 1
    if depth < num_axes or min(histogram.shape[1:]) < 2:
        return np.full(
            histogram.shape[1:],
            histogram[0].sum() / (histogram[1].sum() + _LEAF_PENALTY),
        )
    region_sums = [histogram]
    for axis in range(1, histogram.ndim):
        cumulative = [
            np.split(region.cumsum(axis), [-1], axis) for region in region_sums
        ]
        region_sums = [
            side for left, total in cumulative for side in (left, total - left)
        ]
    gains = sum(
        residual**2 / (hessian + _LEAF_PENALTY) for residual, hessian in region_sums
    )
    splits = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    leaf_values = np.empty(histogram.shape[1:])
    for sides in np.ndindex((2,) * num_axes):
        region = tuple(
            slice(i, None) if side else slice(i) for i, side in zip(splits, sides)
        )
        leaf_values[region] = _fit_tree(histogram[:, *region], depth - num_axes)
    return leaf_values


def _cell_indices(term: Term, bins: np.ndarray, params: BoostingParams) -> np.ndarray:
    return np.ravel_multi_index(tuple(bins[list(term)]), (params.bins,) * len(term))


def _histogram(
    cells: np.ndarray, values: np.ndarray, term: Term, params: BoostingParams
) -> np.ndarray:
    sums = [np.bincount(cells, row, params.bins ** len(term)) for row in values]
    return np.reshape(sums, (len(values), *(params.bins,) * len(term)))


def _loss_derivatives(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    probabilities = _sigmoid(log_odds)
    return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


def _log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return float((np.logaddexp(0, log_odds) - labels * log_odds).sum())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
