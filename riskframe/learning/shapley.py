"""Exact SHAP values for a tree ensemble's log-odds (Lundberg, Erion and Lee, 2018).

The value function for a feature subset follows the row's branch at splits on those features, and
takes the cover-weighted average of both branches elsewhere. Each leaf then contributes
``value * product(factor of each path feature)``. For a feature outside the subset, the factor is
its cover fraction; otherwise it is 1 if the row satisfies the path's condition and 0 if not. The
Shapley weights of such a product are the integral of a polynomial, which Gauss-Legendre quadrature
computes exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from riskframe.learning.trees import Tree, TreeEnsemble


class _PathCondition(NamedTuple):
    """A path's combined condition on one feature, and the fraction of training rows it passes."""

    above: float = math.nan
    at_most: float = math.nan
    takes_missing: bool = True
    share: float = 1.0

    def met_by(self, values: np.ndarray, is_missing: np.ndarray) -> np.ndarray:
        out_of_range = (values <= self.above) | (values > self.at_most)
        return ~out_of_range if self.takes_missing else ~(out_of_range | is_missing)


class _LeafPath(NamedTuple):
    value: float
    conditions: dict[int, _PathCondition]


@dataclass(frozen=True)
class TreeShapExplainer:
    """Computes SHAP values for an ensemble, one root-to-leaf path at a time."""

    model: TreeEnsemble

    @property
    def base_value(self) -> float:
        """The expected model output. Adding a row's SHAP values to it gives the row's log-odds."""
        return math.fsum(
            node.value * node.cover / tree[0].cover
            for tree in self.model
            for node in tree
            if node.feature is None
        )

    def contributions(self, columns: np.ndarray) -> np.ndarray:
        """Return the SHAP value of every feature and row, in the same shape as ``columns``."""
        shap_values = np.zeros(columns.shape)
        is_missing = np.isnan(columns)
        num_rows = columns.shape[1]
        get_rule = cache(_quadrature_rule)
        for value, conditions in (
            path for tree in self.model for path in _paths(tree, 0, {})
        ):
            if not conditions:
                continue
            num_features = len(conditions)
            cover_fractions = np.array([c.share for c in conditions.values()])
            masks = [c.met_by(columns[f], is_missing[f]) for f, c in conditions.items()]
            if 2**num_features < num_rows:
                # Rows differ only in which conditions they satisfy, so evaluate each pattern once.
                patterns = (
                    np.arange(2**num_features) >> np.arange(num_features)[:, None]
                ) & 1
                pattern_ids = sum(
                    mask.astype(np.int32) << bit for bit, mask in enumerate(masks)
                )
                path_shap = (
                    value
                    * _shapley_weights(
                        patterns, cover_fractions, get_rule(num_features)
                    )
                ).take(pattern_ids, axis=1)
            else:
                path_shap = value * _shapley_weights(
                    np.array(masks), cover_fractions, get_rule(num_features)
                )
            for feature, contribution in zip(conditions, path_shap):
                shap_values[feature] += contribution
        return shap_values


def _paths(
    tree: Tree, node_idx: int, conditions: dict[int, _PathCondition]
) -> Iterator[_LeafPath]:
    node = tree[node_idx]
    if node.feature is None:
        yield _LeafPath(node.value, conditions)
        return
    condition = conditions.get(node.feature, _PathCondition())
    for child, is_left in ((node.left, True), (node.right, False)):
        child_condition = _PathCondition(
            (
                condition.above
                if is_left
                else float(np.fmax(condition.above, node.threshold))
            ),
            (
                float(np.fmin(condition.at_most, node.threshold))
                if is_left
                else condition.at_most
            ),
            condition.takes_missing and node.missing_left == is_left,
            condition.share * tree[child].cover / node.cover,
        )
        yield from _paths(tree, child, {**conditions, node.feature: child_condition})


def _quadrature_rule(features: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre points and weights on [0, 1], exact up to degree ``features - 1``."""
    points, weights = np.polynomial.legendre.leggauss(features // 2 + 1)
    return list(zip((points + 1) / 2, weights / 2))


def _shapley_weights(
    masks: np.ndarray, cover_fractions: np.ndarray, rule: list[tuple[float, float]]
) -> np.ndarray:
    """Return Shapley values for a leaf of value 1; ``masks`` has one 0/1 row per path feature."""
    delta = masks - cover_fractions[:, None]
    integral = np.zeros(delta.shape)
    for point, weight in rule:
        factors = cover_fractions[:, None] + point * delta
        integral += weight * factors.prod(axis=0) / factors
    return delta * integral
