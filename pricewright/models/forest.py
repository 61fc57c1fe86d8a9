"""Small per-symbol gradient-boosted ensembles, trained by the thousand in a single Spark job.

MLlib would need several jobs for each model.

Trees are grown level by level with the second-order gain and leaf values of Chen and Guestrin,
"A Scalable Tree Boosting System" (2016), on the logistic loss.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from pricewright.models.trend import TreeParams

_L2_PENALTY = 1.0
_MIN_CHILD_HESSIAN = 1.0

# A complete binary tree in heap order. Node i routes a row to node 2i + 2 if its feature exceeds
# the threshold, and to node 2i + 1 otherwise. Leaf values are added to the log odds.
TREE_TYPE = "struct<feature:array<int>,threshold:array<double>,leaf:array<double>>"
ARROW_TREE_TYPE = pa.struct(
    {
        "feature": pa.list_(pa.int32()),
        "threshold": pa.list_(pa.float64()),
        "leaf": pa.list_(pa.float64()),
    }
)
Tree = dict[str, np.ndarray]


def fit_boosted_trees(
    bin_edges: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray,
    params: TreeParams,
    seed: int,
) -> list[Tree]:
    """Fit boosted trees on rows that are pre-aggregated by their feature bins.

    Args:
        bin_edges: Upper bin edges for each feature; the last edge is infinite.
        bins: Bin index of each group, with shape (features, groups).
        counts: Row counts for labels 0 and 1, with shape (2, groups).
        params: Ensemble size and sampling hyperparameters.
        seed: Random seed for row and feature sampling.
    """
    rng = np.random.default_rng(seed)
    trees = []
    log_odds = np.zeros(bins.shape[1])
    features_per_tree = max(1, int(params.colsample_bytree * len(bins)))
    for _ in range(params.n_estimators):
        num_neg, num_pos = (
            rng.binomial(counts, params.subsample) if params.subsample < 1 else counts
        )
        prob = sigmoid(log_odds)
        residual, hessian = num_pos - (num_pos + num_neg) * prob, (
            num_pos + num_neg
        ) * prob * (1 - prob)
        features = np.sort(
            rng.choice(len(bins), features_per_tree, replace=False)
        ).astype(np.int32)
        feature_idx, split_bin, leaf_idx = _grow_tree(
            bins[features], residual, hessian, params
        )
        leaf_sums = [
            np.bincount(leaf_idx, stat, 2**params.max_depth)
            for stat in (residual, hessian)
        ]
        leaf_values = params.learning_rate * leaf_sums[0] / (leaf_sums[1] + _L2_PENALTY)
        log_odds += leaf_values[leaf_idx]
        feature = features[feature_idx]
        trees.append(
            {
                "feature": feature,
                "threshold": bin_edges[feature, split_bin],
                "leaf": leaf_values,
            }
        )
    return trees


def predict_log_odds(trees: list[Tree], values: np.ndarray) -> np.ndarray:
    """Return the log odds of label 1 for ``values`` with shape (features, rows)."""
    row_idx = np.arange(values.shape[1])
    log_odds = np.zeros(values.shape[1])
    for tree in trees:
        node = np.zeros_like(row_idx)
        num_splits = len(tree["feature"])
        for _ in range(num_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (values[tree["feature"][node], row_idx] > tree["threshold"][node])
            )
        log_odds += tree["leaf"][node - num_splits]
    return log_odds


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def stack_columns(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns into an array of shape (columns, rows), as this module expects."""
    return np.stack([table[name].to_numpy() for name in columns])


def trees_from_arrow(arrow_trees: pa.Array) -> list[Tree]:
    return [
        {name: field.values.to_numpy() for name, field in tree.items()}
        for tree in arrow_trees
    ]


def _grow_tree(
    bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and highest left-side bin, and each group's leaf index."""
    depth = params.max_depth
    num_bins = params.max_bins
    # Splitting after the last bin routes all rows left, which represents an unsplit node.
    feature = np.zeros(2**depth - 1, dtype=int)
    split_bin = np.full(2**depth - 1, num_bins - 1)
    group_idx = np.arange(len(residual))
    node = np.zeros_like(group_idx)
    for _ in range(depth):
        is_active = np.bincount(node) > 0
        nodes, offsets = (
            np.flatnonzero(is_active),
            (np.cumsum(is_active) - 1)[node] * num_bins,
        )
        histogram_indices = offsets + bins
        left_sum, left_hess = (
            np.array(
                [
                    np.bincount(idx, stat, len(nodes) * num_bins)
                    for idx in histogram_indices
                ]
            )
            .reshape(len(bins), len(nodes), num_bins)
            .cumsum(axis=2)
            for stat in (residual, hessian)
        )
        right_sum = left_sum[..., -1:] - left_sum
        right_hess = left_hess[..., -1:] - left_hess
        score = left_sum**2 / (left_hess + _L2_PENALTY) + right_sum**2 / (
            right_hess + _L2_PENALTY
        )
        is_valid_split = np.minimum(left_hess, right_hess) >= _MIN_CHILD_HESSIAN
        gain = np.hstack((score - score[..., -1:]) * is_valid_split)
        has_gain = gain.max(axis=1) > 1e-6
        feature[nodes[has_gain]], split_bin[nodes[has_gain]] = np.divmod(
            gain.argmax(axis=1)[has_gain], num_bins
        )
        node = 2 * node + 1 + (bins[feature[node], group_idx] > split_bin[node])
    return feature, split_bin, node - len(feature)
