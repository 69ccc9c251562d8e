"""A boosted tree ensemble that predicts the log-odds of label 1 as a sum of leaf values."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from riskframe.functions.values import logistic


class Node(NamedTuple):
    """A leaf with a value, or a split. ``cover`` is the number of training rows that reached it.

    A split routes values at or below its threshold to the node at index ``left`` and larger values
    to ``right``. NaN goes left if ``missing_left`` is set, and right otherwise.
    """

    cover: int = 0
    value: float = 0.0
    feature: int | None = None
    threshold: float = 0.0
    missing_left: bool = False
    left: int = 0
    right: int = 0
    gain: float = 0.0


# The nodes of one tree, with the root at index 0.
Tree = Sequence[Node]


def predict_leaf_indices(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return the node index of each row's leaf; ``columns`` has shape (features, rows)."""
    index_type = np.min_scalar_type(-len(tree)).type

    def traverse(node_idx: int) -> np.ndarray:
        node = tree[node_idx]
        if node.feature is None:
            return index_type(node_idx)
        values = columns[node.feature]
        goes_left = (
            ~(values > node.threshold)
            if node.missing_left
            else values <= node.threshold
        )
        left = traverse(node.left)
        right = traverse(node.right)
        leaf_indices = goes_left.view(np.int8) * (left - right)
        leaf_indices += right
        return leaf_indices

    return np.broadcast_to(traverse(0), columns.shape[1:])


def sum_leaf_values(
    trees: Iterable[Tree], columns: np.ndarray, start: np.ndarray | None = None
) -> np.ndarray:
    """Sum each row's leaf values in tree order, beginning from ``start`` if given."""
    total = np.zeros(columns.shape[1]) if start is None else start
    for tree in trees:
        total = total + np.array([node.value for node in tree]).take(
            predict_leaf_indices(tree, columns)
        )
    return total


class TreeEnsemble:
    """An ensemble of trees that reference features by index.

    Each tree is stored as an array with one row per node, which is cheap to serialize to executors.
    """

    def __init__(self, trees: Iterable[Tree | np.ndarray]):
        self.tables = [np.asarray(tree, float) for tree in trees]

    def __iter__(self) -> Iterator[Tree]:
        for table in self.tables:
            cover, _, feature, _, _, left, right, _ = np.nan_to_num(table, nan=-1).T
            _, value, _, threshold, missing_left, _, _, gain = table.T.tolist()
            cover, feature, left, right = np.array(
                [cover, feature, left, right], int
            ).tolist()
            feature = [
                None if feature_idx < 0 else feature_idx for feature_idx in feature
            ]
            fields = (
                cover,
                value,
                feature,
                threshold,
                map(bool, missing_left),
                left,
                right,
                gain,
            )
            yield list(map(Node, *fields))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TreeEnsemble) and self.trees == other.trees

    @property
    def trees(self) -> list[Tree]:
        """All trees, each as a list of nodes."""
        return list(self)

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        return sum_leaf_values(self if columns.shape[1] else [], columns)

    @staticmethod
    def probability(margin: str) -> str:
        """Return a SQL expression that converts a margin to a probability."""
        return logistic(margin)

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's total split gain, i.e. its reduction in training loss."""
        nodes = Node(*np.vstack(self.tables).T)
        is_split = ~np.isnan(nodes.feature)
        return np.bincount(
            nodes.feature[is_split].astype(int), nodes.gain[is_split], num_features
        )
