"""Sparse logistic regression with non-negative weights on the sparse features.

The constraint prevents a long benign text from outweighing a few offending words. The lasso penalty lets the words that
really predict a label explain away those that merely co-occur with them, as in a cluster of duplicate documents.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

# A feature is selected only if it is at least this many times as frequent in positive rows as in negative rows.
MIN_LIFT = 3.0
TOLERANCE = 1e-3

_MIN_L2_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class SparseColumns:
    """A sparse matrix in CSC format: column ``j`` is named ``names[j]`` and has entries ``bounds[j]:bounds[j + 1]``."""

    names: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, names: np.ndarray, values: np.ndarray
    ) -> "SparseColumns":
        """Build from COO entries. Single-entry columns are dropped because they can't generalize to other rows."""
        retained_entries = np.flatnonzero(np.bincount(names)[names] > 1)
        order = retained_entries[np.argsort(names[retained_entries], kind="stable")]
        unique_names, counts = np.unique(names[order], return_counts=True)
        return cls(unique_names, lengths_to_offsets(counts), rows[order], values[order])

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of one column."""
        entries = slice(self.bounds[index], self.bounds[index + 1])
        return self.rows[entries], self.values[entries]

    def take(self, indices: np.ndarray) -> "SparseColumns":
        """Return a matrix of the columns at ``indices``, in the given order."""
        counts = np.diff(self.bounds)[indices]
        entries = concat_ranges(self.bounds[indices], counts)
        return SparseColumns(
            self.names[indices],
            lengths_to_offsets(counts),
            self.rows[entries],
            self.values[entries],
        )

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each column with ``vector``, which has one value per row."""
        return segment_sums(vector[self.rows] * self.values, self.bounds)

    def occurrences(self, row_mask: np.ndarray) -> np.ndarray:
        """Count each column's entries in the rows selected by ``row_mask``."""
        return segment_sums(row_mask[self.rows], self.bounds, np.int32)


@dataclass(frozen=True)
class LinearModel:
    """The names and weights of the selected sparse columns, and one weight per dense column."""

    names: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray


def _select_features_by_lift(
    sparse: SparseColumns, labels: np.ndarray, used: np.ndarray
) -> np.ndarray:
    pos_counts = sparse.occurrences(used & labels)
    neg_counts = sparse.occurrences(used & ~labels)
    lift = (pos_counts / max((used & labels).sum(), 1)) / (
        (neg_counts + 0.5) / ((used & ~labels).sum() + 1)
    )
    columns = np.flatnonzero((lift >= MIN_LIFT) & (pos_counts > 1))
    return columns[
        np.argsort(-pos_counts[columns] * np.log(lift[columns]), kind="stable")
    ]


def fit_logistic(
    sparse: SparseColumns,
    dense: np.ndarray,
    labels: np.ndarray,
    used: np.ndarray,
    lasso: float,
    ridge: float,
) -> tuple[LinearModel, np.ndarray]:
    """Fit a model to the rows selected by the ``used`` mask, running coordinate descent until the loss converges.

    The ``lasso`` (L1) penalty applies to the sparse weights. ``dense`` holds one feature per array row, starting with
    the intercept. Dense weights may have either sign, and the ``ridge`` (L2) penalty applies to all but the intercept.
    Returns the model and its predicted probability for every row, including those excluded from training.
    """
    candidates = sparse.take(_select_features_by_lift(sparse, labels, used))
    group_sizes = [1, len(dense) - 1, len(candidates.names)]
    l1_penalties = np.repeat([0, 0, lasso], group_sizes)
    l2_penalties = np.repeat([_MIN_L2_PENALTY, ridge, _MIN_L2_PENALTY], group_sizes)
    lower_bounds = np.repeat([-np.inf, -np.inf, 0], group_sizes)
    weights = np.zeros(sum(group_sizes))
    logits = np.zeros(len(labels))

    def get_column(index: int) -> tuple[np.ndarray | slice, np.ndarray]:
        return (
            (slice(None), dense[index])
            if index < len(dense)
            else candidates.column(index - len(dense))
        )

    def find_active_set() -> np.ndarray:
        """Return all column indices except those held at zero because their negative gradient is at most ``lasso``."""
        neg_gradients = candidates.products((labels - sigmoid(logits)) * used)
        return np.flatnonzero(
            (weights != 0) | np.append(np.ones(len(dense), bool), neg_gradients > lasso)
        )

    def update_coordinates(indices: np.ndarray) -> float:
        for index in indices:
            rows, values = get_column(index)
            probabilities = sigmoid(logits[rows])
            masked_values = values * used[rows]
            gradient = (
                masked_values @ (probabilities - labels[rows])
                + l1_penalties[index]
                + l2_penalties[index] * weights[index]
            )
            curvature = (masked_values * values) @ (
                probabilities * (1 - probabilities)
            ) + l2_penalties[index]
            # Damp the Newton step so that it can't overshoot where the curvature increases.
            scale = np.abs(values).max(initial=1)
            step = (
                -np.sign(gradient) * np.log1p(scale * abs(gradient) / curvature) / scale
            )
            step = max(step, lower_bounds[index] - weights[index])
            weights[index] += step
            logits[rows] += step * values
        return (
            np.logaddexp(0, np.where(labels, -logits, logits)) @ used
            + (l1_penalties + l2_penalties / 2 * weights) @ weights
        )

    inner_loss = np.inf
    while (loss := update_coordinates(find_active_set())) < inner_loss * (
        1 - TOLERANCE
    ):
        while (inner_loss := update_coordinates(np.flatnonzero(weights))) < loss * (
            1 - TOLERANCE
        ):
            loss = inner_loss

    dense_weights, sparse_weights = np.split(weights, [len(dense)])
    nonzero = np.flatnonzero(sparse_weights)
    return LinearModel(
        candidates.names[nonzero], sparse_weights[nonzero], dense_weights
    ), sigmoid(logits)
