"""Histogram-based gradient-boosted trees with logistic loss (Chen and Guestrin, 2016).

MLlib's boosted trees have no L1 or L2 regularization and no leaf limit, and fit one model at a
time. Here each pass over the data grows the current tree of every model by one level. Histograms
are merged and searched on the executors, and only each leaf's best split is collected. A histogram
is built only for the smaller child of a split; its sibling's is derived by subtraction from the
parent. A model trained in a single task also caches its gradients and per-leaf row indices between
levels. Gradients are quantized so that sums are exact, which makes a model independent of
partitioning and row order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from riskframe.functions.hashing import splitmix64
from riskframe.learning.blocks import (
    Block,
    BlockDataset,
    PartialSums,
    LocalBlockDataset,
    TrainingRows,
    add_sums,
)
from riskframe.learning.bundles import CHUNK_ROWS, FeatureBundles
from riskframe.learning.trees import (
    Node,
    Tree,
    TreeEnsemble,
    predict_leaf_indices,
    sum_leaf_values,
)
from riskframe.operators.histograms import Histogram, measure
from riskframe.operators.packed import PackedTable
from riskframe.operators.sampling import SEED, ClassSizes
from riskframe.session import run_concurrently

if TYPE_CHECKING:
    from riskframe.learning.blocks import ClusterBlocks

# Sums of multiples of this step are exact in double precision for billions of rows.
_QUANTIZATION_STEP = 2.0**-20

# Gains below this threshold are treated as rounding noise.
_MIN_GAIN = 1e-9

# Maximum rows per chunk when a model is trained in a single task.
_PART_ROWS = 1 << 18

# Maximum rows per block shared by several models in distributed training.
_SHARED_ROWS = 1 << 16

# Rows per batch when computing gradients and Hessians, sized to fit the CPU cache.
_CPU_CACHE_ROWS = 1 << 13


@dataclass(frozen=True)
class BoostedTrees:
    """Boosting hyperparameters. Trains ``n_estimators`` trees, or fewer only if no split remains.

    Trees grow level-wise, highest-gain splits first, until they reach a limit. Candidate splits are
    the boundaries of each feature's ``bins`` quantile bins (at most 256). ``subsample`` is the
    fraction of rows used to choose a tree's splits; leaf values are a Newton step over all rows.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 30
    num_leaves: int = 31
    min_leaf_rows: int = 20
    subsample: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    balanced: bool = False
    bins: int = 64
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 2 <= self.bins <= 256:
            raise ValueError("the number of bins must lie between 2 and 256")


class TreeFitSpec(NamedTuple):
    """A model to fit on binned blocks, with the row set and columns it is trained on."""

    settings: BoostedTrees
    sizes: ClassSizes
    row_set: int
    columns: list[int]

    @property
    def class_weights(self) -> np.ndarray:
        """The sample weight for each class."""
        if self.settings.balanced:
            return sum(self.sizes) / (2 * np.maximum(self.sizes, 1))
        return np.ones(2)

    @property
    def prior(self) -> float:
        """The initial log-odds; finite even if a class is absent."""
        negatives, positives = np.maximum(self.class_weights * self.sizes, 0.5)
        return math.log(positives / negatives)


def fit_trees(
    table: PackedTable, learners: Sequence[BoostedTrees], row_sets: Sequence[str]
) -> list[TreeEnsemble]:
    """Fit each learner on the rows matching its SQL predicate. All must use the same bin count.

    Rows flagged ``synthetic`` were generated using labels, so they do not affect the bin edges.
    """
    (bins,) = {learner.bins for learner in learners}
    real_table = (
        table.where("NOT synthetic") if "synthetic" in table.plain_columns else table
    )
    edges, training_data = run_concurrently(
        table.spark,
        partial(bin_edges, real_table, bins),
        partial(TrainingRows, table, row_sets),
    )
    fits = [
        TreeFitSpec(learner, class_sizes, row_set=i, columns=list(range(table.width)))
        for i, (learner, class_sizes) in enumerate(zip(learners, training_data.sizes))
    ]
    # Schedule the longest fits first to avoid stragglers.
    fits.sort(key=lambda fit: -fit.settings.n_estimators * sum(fit.sizes))
    models = training_data.fit(
        partial(boost, edges=edges), fits, partial(to_bins, edges=edges), table.width
    )
    models_by_row_set = {
        fit.row_set: TreeEnsemble(trees) for fit, trees in zip(fits, models)
    }
    return [models_by_row_set[i] for i in range(len(fits))]


def bin_edges(table: PackedTable, bins: int) -> list[np.ndarray]:
    """Return each feature's inclusive upper bin edges, excluding the last bin."""

    def get_dense_bucket_ranks(histogram: Histogram) -> np.ndarray:
        return histogram.last_ranks[histogram.counts > 4 * histogram.size / bins]

    def compute_edges(histogram: Histogram) -> np.ndarray:
        if len(histogram.counts) <= bins:
            return histogram.high[:-1]
        ranks = np.arange(1, bins) * histogram.size / bins
        return np.unique(histogram.high[np.searchsorted(histogram.last_ranks, ranks)])

    return [
        compute_edges(histogram)
        for histogram in measure(table.frame, table.width, get_dense_bucket_ranks)
    ]


def to_bins(block: Block, edges: Sequence[np.ndarray]) -> Block:
    """Return the block with each value replaced by its one-byte bin index."""
    bin_indices = np.empty(block.columns.shape, np.uint8)
    for feature, feature_edges in enumerate(edges):
        bin_indices[feature] = np.searchsorted(feature_edges, block.columns[feature])
    return block._replace(columns=bin_indices)


def boost(
    blocks: BlockDataset, fits: list[TreeFitSpec], edges: Sequence[np.ndarray]
) -> list[list[np.ndarray]]:
    """Train all models to completion and return the node tables of each model's trees."""
    bins = np.array([len(feature_edges) + 1 for feature_edges in edges], int)
    growers = {
        model_idx: _Grower(fit, bins[fit.columns]) for model_idx, fit in enumerate(fits)
    }
    if isinstance(blocks, LocalBlockDataset):
        for grower in growers.values():
            _boost_local(blocks, grower)
    else:
        _boost_distributed(blocks, growers)
    return [grower.model(edges).tables for grower in growers.values()]


def _boost_distributed(blocks: "ClusterBlocks", growers: dict[int, "_Grower"]) -> None:
    blocks.deal_by_models(
        _SHARED_ROWS, [grower.fit.row_set for grower in growers.values()]
    )
    while active := {
        model_idx: grower
        for model_idx, grower in growers.items()
        if grower.start_tree()
    }:
        latest_trees = {
            model_idx: (grower.fit, grower.trees[-1:])
            for model_idx, grower in active.items()
        }
        blocks.update(partial(_update_margins, latest_trees))
        at_root = True
        while requests := {
            model_idx: grower.order()
            for model_idx, grower in active.items()
            if grower.wanted
        }:
            steps = partial(_build_histograms, requests), partial(
                _choose_splits, requests
            )
            for model_idx, best_splits in blocks.decide(
                *steps, len(requests), at_root
            ).items():
                active[model_idx].split(*best_splits)
            at_root = False
        requests = {model_idx: grower.order() for model_idx, grower in active.items()}
        num_nodes = sum(len(request.nodes) for request in requests.values())
        for model_idx, sums in blocks.total(
            partial(_compute_leaf_sums, requests), 40 * num_nodes
        ).items():
            active[model_idx].close_tree(*sums)


def _boost_local(blocks: LocalBlockDataset, grower: "_Grower") -> None:
    chunks = [
        _LocalChunk(grower.fit, grower.bins, block)
        for block in blocks.parts(_PART_ROWS)
    ]
    while grower.start_tree():
        for chunk in chunks:
            chunk.start_tree(len(grower.trees))
        histograms: PartialSums = ()
        while grower.wanted:
            request = grower.order()
            chunk_histograms = (
                chunk.histograms(request.nodes, request.lighter) for chunk in chunks
            )
            histograms = _append_sibling_histograms(
                reduce(add_sums, chunk_histograms), histograms, request.parents
            )
            grower.split(*_find_best_splits(*histograms, grower.bins, grower.settings))
        grower.close_tree(
            *reduce(add_sums, (chunk.leaf_sums(grower.nodes) for chunk in chunks))
        )
        for chunk in chunks:
            chunk.add_tree(grower.nodes)


class _LocalChunk:
    """A chunk of rows for single-task training, with their leaf assignments in the current tree."""

    def __init__(self, fit: TreeFitSpec, bins: np.ndarray, block: Block):
        self._fit, self._block = fit, block
        self._margins = np.full(len(block.ids), fit.prior)
        # A tree builds about half as many histograms as it has leaves, and scans each sampled row
        # about three times.
        rows_per_leaf = (
            6 * len(block.ids) * fit.settings.subsample / fit.settings.num_leaves
        )
        self._bundles = FeatureBundles(block.columns, fit.columns, bins, rows_per_leaf)

    def start_tree(self, tree_idx: int) -> None:
        self._exact = _compute_grad_hess(self._fit, self._block.labels, self._margins)
        self._rounded = _quantize(self._exact, _QUANTIZATION_STEP)
        self._rows = {
            0: np.flatnonzero(
                _subsample_mask(self._fit.settings, tree_idx, self._block.ids)
            )
        }

    def histograms(self, nodes: Tree, wanted: list[int]) -> PartialSums:
        """Partition the sampled rows by the latest splits and build histograms for ``wanted``."""
        if len(nodes) > 1:
            parent_rows, self._rows = self._rows, {}
            for node_idx, rows in parent_rows.items():
                if (node := nodes[node_idx]).feature is not None:
                    goes_left = (
                        self._block.columns[node.feature].take(rows) <= node.threshold
                    )
                    self._rows[node.left] = rows.compress(goes_left)
                    self._rows[node.right] = rows.compress(~goes_left)
        leaf_rows = [self._rows[node_idx] for node_idx in wanted]
        return np.array([len(rows) for rows in leaf_rows]), self._bundles.sums(
            leaf_rows, self._rounded
        )

    def leaf_sums(self, nodes: Tree) -> PartialSums:
        self._leaves = predict_leaf_indices(nodes, self._block.columns)
        return _sums_by_leaf(self._leaves, len(nodes), self._exact, self._rounded)

    def add_tree(self, nodes: Tree) -> None:
        self._margins += np.array([node.value for node in nodes]).take(self._leaves)


class _HistogramRequest(NamedTuple):
    """A model's request for the next pass: histograms for the smaller child of each new split.

    ``parents`` holds the index of each child's parent in the previous level's histograms.
    """

    fit: TreeFitSpec
    bins: np.ndarray
    tree_no: int
    nodes: Tree
    lighter: list[int]
    parents: list[int]


class _Grower:
    """Training state of one model.

    ``wanted`` lists the candidate leaves for the next split: smaller children, then their siblings.
    ``bins`` holds the bin count of each column the model uses.
    """

    def __init__(self, fit: TreeFitSpec, bins: np.ndarray):
        self.fit = fit
        self.settings = fit.settings
        self.bins = bins
        self.trees: list[Tree] = []
        self.nodes: list[Node] = []
        self.wanted: list[int] = []
        self._parents: list[int] = []
        self._depth = 0
        self._exhausted = not (min(fit.sizes) and fit.columns)

    def order(self) -> _HistogramRequest:
        smaller_children = self.wanted[: (len(self.wanted) + 1) // 2]
        return _HistogramRequest(
            self.fit,
            self.bins,
            len(self.trees),
            self.nodes,
            smaller_children,
            self._parents,
        )

    def start_tree(self) -> bool:
        """Reset to a single root node and return whether another tree should be trained."""
        self.nodes, self.wanted, self._depth = [Node()], [0], 0
        return not self._exhausted and len(self.trees) < self.settings.n_estimators

    def split(
        self,
        gains: np.ndarray,
        features: np.ndarray,
        split_bins: np.ndarray,
        left_is_smaller: np.ndarray,
    ) -> None:
        """Split the candidate leaves in descending gain order, within the leaf and depth limits."""
        leaf_budget = self.settings.num_leaves - (len(self.nodes) + 1) // 2
        selected = np.argsort(-gains, kind="stable")[
            : min(leaf_budget, (gains > _MIN_GAIN).sum())
        ]
        leaves = self.wanted
        smaller_children = []
        larger_children = []
        for i in selected.tolist():
            left, right = len(self.nodes), len(self.nodes) + 1
            column = self.fit.columns[features[i]]
            split_bin = int(split_bins[i])
            gain = float(gains[i])
            self.nodes[leaves[i]] = Node(
                0, 0.0, column, split_bin, False, left, right, gain
            )
            self.nodes += [Node()] * 2
            smaller_children.append(left if left_is_smaller[i] else right)
            larger_children.append(right if left_is_smaller[i] else left)
        self._depth += 1
        limit_reached = (
            len(selected) == leaf_budget or self._depth >= self.settings.max_depth
        )
        self.wanted = [] if limit_reached else smaller_children + larger_children
        self._parents = selected.tolist()

    def close_tree(
        self, rows: np.ndarray, quantized_sums: np.ndarray, residual_sums: np.ndarray
    ) -> None:
        """Finalize the tree by setting its leaf values and node covers.

        Training stops if no split was found on the full data. With subsampling it continues,
        because another sample may still yield a split.
        """
        nodes = self.nodes
        sums = quantized_sums + residual_sums
        covers = rows.tolist()
        if len(nodes) == 1 and self.settings.subsample >= 1:
            self._exhausted = True
            return
        newton_steps = _soft_threshold(sums.real, self.settings) / _regularized_hessian(
            sums.imag, self.settings
        )
        values = (-self.settings.learning_rate * newton_steps).tolist()
        for i, node in reversed(list(enumerate(nodes))):
            if node.feature is not None:
                covers[i], values[i] = covers[node.left] + covers[node.right], 0.0
            nodes[i] = Node(covers[i], values[i], *node[2:])
        self.trees.append(nodes)

    def model(self, edges: Sequence[np.ndarray]) -> TreeEnsemble:
        """Build the ensemble, mapping bins to thresholds and adding the prior to the first tree."""

        def finalize_node(node: Node, offset: float) -> Node:
            if node.feature is None:
                return Node(node.cover, node.value + offset)
            return node._replace(threshold=edges[node.feature][node.threshold])

        trees = self.trees or [[Node(cover=max(sum(self.fit.sizes), 1))]]
        offsets = [self.fit.prior, *[0.0] * len(trees)]
        return TreeEnsemble(
            [finalize_node(node, offset) for node in tree]
            for tree, offset in zip(trees, offsets)
        )


def _soft_threshold(gradient: np.ndarray, settings: BoostedTrees) -> np.ndarray:
    penalty = settings.reg_alpha
    return gradient - gradient.clip(-penalty, penalty) if penalty else gradient


def _regularized_hessian(hessian: np.ndarray, settings: BoostedTrees) -> np.ndarray:
    return np.maximum(hessian + settings.reg_lambda, 1e-3)


def _loss_reduction(
    gradient: np.ndarray, hessian: np.ndarray, settings: BoostedTrees
) -> np.ndarray:
    """Return twice the regularized loss reduction at the optimal leaf value for these sums."""
    return np.square(_soft_threshold(gradient, settings)) / _regularized_hessian(
        hessian, settings
    )


def _find_best_splits(
    rows: np.ndarray, histograms: np.ndarray, bins: np.ndarray, settings: BoostedTrees
) -> PartialSums:
    """Return each leaf's best split: gain, feature, last left bin, and whether left is smaller.

    Children are compared by Hessian sum.
    """
    splits = []
    batch_size = max(CHUNK_ROWS // histograms.shape[1], 1)
    bin_offsets = bins.cumsum() - bins
    min_fractions = settings.min_leaf_rows / np.maximum(rows, 1)
    for start in range(0, len(rows), batch_size):
        bin_sums = histograms[start : start + batch_size].copy()
        total = bin_sums[:, : bins[0]].sum(axis=1, keepdims=True)
        # Each feature's bins sum exactly to the total, so this resets the cumsum for each feature.
        bin_sums[:, bin_offsets[1:]] -= total
        bin_sums.cumsum(axis=1, out=bin_sums)
        left, total = (
            np.stack([grad_hess.real, grad_hess.imag])
            for grad_hess in (bin_sums, total)
        )
        right = total - left
        gain = _loss_reduction(*left, settings) + _loss_reduction(*right, settings)
        gain -= _loss_reduction(*total, settings)
        # Rows are not counted per bin, so a child's Hessian share approximates its share of rows.
        min_hessian = total[1] * min_fractions[start : start + batch_size, None]
        gain *= np.minimum(left[1], right[1]) >= np.maximum(
            min_hessian, _QUANTIZATION_STEP
        )
        best = np.arange(len(gain)), gain.argmax(axis=1)
        features = np.searchsorted(bin_offsets, best[1], "right") - 1
        left_is_smaller = left[1][best] <= right[1][best]
        splits.append(
            (gain[best] / 2, features, best[1] - bin_offsets[features], left_is_smaller)
        )
    return tuple(map(np.concatenate, zip(*splits)))


def _append_sibling_histograms(
    lighter: PartialSums, above: PartialSums, parents: list[int]
) -> PartialSums:
    """Return the smaller children's histograms, followed by their siblings' (parent - child)."""
    if not above:
        return lighter
    return tuple(
        np.concatenate([child, prev_level[parents] - child])
        for child, prev_level in zip(lighter, above)
    )


def _choose_splits(
    orders: dict[int, _HistogramRequest],
    at: int,
    lighter: PartialSums,
    above: PartialSums,
) -> tuple[PartialSums, PartialSums]:
    histograms = _append_sibling_histograms(lighter, above, orders[at].parents)
    return (
        _find_best_splits(*histograms, orders[at].bins, orders[at].fit.settings),
        histograms,
    )


def _update_margins(
    newest: dict[int, tuple[TreeFitSpec, list[Tree]]], block: Block
) -> Block:
    """Return the block with each model's latest trees added to the log-odds of its rows."""
    margins = {}
    for model_idx, (fit, trees) in newest.items():
        if block.members[fit.row_set].any():
            prev_margins = (
                fit.prior if block.margins is None else block.margins[model_idx]
            )
            _, columns, _ = _select_model_rows(block, fit)
            margins[model_idx] = prev_margins + sum_leaf_values(trees, columns)
    return block._replace(margins=margins)


def _select_model_rows(block: Block, fit: TreeFitSpec) -> list[np.ndarray]:
    """Return the ids, columns and labels of a model's training rows."""
    mask = block.members[fit.row_set]
    return [
        field if mask.all() else field.compress(mask, axis=-1) for field in block[:3]
    ]


def _compute_grad_hess(
    fit: TreeFitSpec, labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return each row's gradient and Hessian as one complex number, so one addition sums both."""
    grad_hess = np.empty(len(labels), complex)
    for start in range(0, len(labels), _CPU_CACHE_ROWS):
        batch = slice(start, start + _CPU_CACHE_ROWS)
        prob = (1 + np.tanh(margins[batch] * 0.5)) * 0.5
        gradient = prob - labels[batch]
        weighted_prob = prob
        if fit.settings.balanced:
            weights = fit.class_weights.take(labels[batch])
            gradient = weights * gradient
            weighted_prob = weights * prob
        grad_hess.real[batch], grad_hess.imag[batch] = gradient, weighted_prob * (
            1 - prob
        )
    return grad_hess


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    # Doubles near this offset are one step apart, so adding it rounds to a multiple of the step.
    offset = 1.5 * 2.0**52 * step
    shifted = values.view(float) + offset
    return np.subtract(shifted, offset, out=shifted).view(complex)


def _subsample_mask(
    settings: BoostedTrees, tree_idx: int, ids: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the rows sampled to choose a tree's splits."""
    if settings.subsample >= 1:
        return np.ones(len(ids), bool)
    salt = splitmix64(np.array([(settings.seed << 32 | tree_idx) % 2**64], np.uint64))
    return splitmix64(ids ^ salt) < int(settings.subsample * 2**64)


def _sums_by_leaf(
    leaf_indices: np.ndarray,
    num_nodes: int,
    grad_hess: np.ndarray,
    quantized: np.ndarray,
) -> PartialSums:
    """Return per-leaf row counts, quantized derivative sums, and finer-grained residual sums."""
    leaf_indices = leaf_indices.astype(np.intp)
    sums = np.zeros((2, num_nodes), complex)
    np.add.at(sums[0], leaf_indices, quantized)
    np.add.at(
        sums[1], leaf_indices, _quantize(grad_hess - quantized, _QUANTIZATION_STEP**2)
    )
    return np.bincount(leaf_indices, minlength=num_nodes), *sums


def _compute_leaf_sums(
    orders: dict[int, _HistogramRequest], block: Block
) -> Iterator[tuple[int, PartialSums]]:
    for model_idx in orders.keys() & block.margins.keys():
        fit = orders[model_idx].fit
        nodes = orders[model_idx].nodes
        _, columns, labels = _select_model_rows(block, fit)
        grad_hess = _compute_grad_hess(fit, labels, block.margins[model_idx])
        leaf_indices = predict_leaf_indices(nodes, columns)
        yield model_idx, _sums_by_leaf(
            leaf_indices,
            len(nodes),
            grad_hess,
            _quantize(grad_hess, _QUANTIZATION_STEP),
        )


def _build_histograms(
    orders: dict[int, _HistogramRequest], block: Block
) -> Iterator[tuple[int, PartialSums]]:
    """Yield each model's sampled row counts and gradient/Hessian histograms per requested leaf."""
    for model_idx in orders.keys() & block.margins.keys():
        fit, bins, tree_idx, nodes, smaller_children, _ = orders[model_idx]
        ids, columns, labels = _select_model_rows(block, fit)
        is_sampled, leaf_indices = _subsample_mask(
            fit.settings, tree_idx, ids
        ), predict_leaf_indices(nodes, columns)
        leaf_rows = [
            np.flatnonzero(is_sampled & (leaf_indices == leaf))
            for leaf in smaller_children
        ]
        leaf_sizes, rows = np.array([len(rows) for rows in leaf_rows]), np.concatenate(
            leaf_rows
        )
        margins = block.margins[model_idx]
        if leaf_sizes.tolist() != [len(ids)]:
            labels = labels.take(rows)
            margins = margins.take(rows)
        quantized = _quantize(
            _compute_grad_hess(fit, labels, margins), _QUANTIZATION_STEP
        )
        bundles = FeatureBundles(columns, fit.columns, bins, leaf_sizes.mean())
        yield model_idx, (leaf_sizes, bundles.run_sums(rows, leaf_sizes, quantized))
