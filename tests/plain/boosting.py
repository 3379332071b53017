"""Reference gradient-boosted trees using exhaustive split search on unbinned feature values."""

import numpy as np

from tests.plain.model import sigmoid


def _fit_predict_tree(
    features, gradients, hessians, train_mask, params, depth: int
) -> np.ndarray:
    """Fit one tree on the training rows and return its margin update for every row."""

    def leaf_weight(mask) -> float:
        return -gradients[mask].sum() / (hessians[mask].sum() + params.l2_penalty)

    def leaf_gain(mask) -> float:
        return -leaf_weight(mask) * gradients[mask].sum()

    best_gain, left_mask = -1, None
    for column in features.T if depth < params.max_depth else ():
        for threshold in np.unique(column):
            left = train_mask & (column <= threshold)
            right = train_mask & (column > threshold)
            if (
                min(left.sum(), right.sum()) >= params.min_leaf_rows
                and leaf_gain(left) + leaf_gain(right) > best_gain + 1e-9
            ):
                best_gain = leaf_gain(left) + leaf_gain(right)
                left_mask = column <= threshold
    updates = np.full(len(features), params.learning_rate * leaf_weight(train_mask))
    child_masks = () if left_mask is None else (left_mask, ~left_mask)
    ratios = {
        round(gradients[train_mask & mask].sum() / hessians[train_mask & mask].sum(), 9)
        for mask in child_masks
    }
    for mask in child_masks if len(ratios) == 2 else ():
        updates[mask] = _fit_predict_tree(
            features[mask],
            gradients[mask],
            hessians[mask],
            train_mask[mask],
            params,
            depth + 1,
        )
    return updates


def margins(
    features, labels, train_mask, params, is_regression: bool = False
) -> np.ndarray:
    train_labels = labels[train_mask]
    raw_scores = np.full(
        len(labels),
        (
            train_labels.mean()
            if is_regression
            else np.log((train_labels.sum() + 1) / ((1 - train_labels).sum() + 1))
        ),
    )
    for _ in range(params.rounds):
        predictions = raw_scores if is_regression else sigmoid(raw_scores)
        hessians = (
            np.ones(len(labels)) if is_regression else predictions * (1 - predictions)
        )
        raw_scores = raw_scores + _fit_predict_tree(
            features, predictions - labels, hessians, train_mask, params, 0
        )
    return raw_scores
