"""Brute-force reference implementations for verifying the distributed algorithms."""

import math
from itertools import combinations

import numpy as np
import pandas as pd


def chi_square_p_value(observed):
    """Compute the p-value by numerical integration, with Yates' correction for 2 x 2 tables."""
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    if dof == 0:
        return 1.0
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    deviation = np.maximum(np.abs(observed - expected) - (0.5 if dof == 1 else 0), 0)
    return chi_square_survival((deviation**2 / expected).sum(), dof)


def chi_square_survival(statistic, dof):
    chi = np.linspace(
        math.sqrt(statistic) + 1e-12, math.sqrt(statistic + dof) + 12, 200_001
    )
    log_density = (dof - 1) * np.log(chi) - chi**2 / 2 - (dof / 2 - 1) * math.log(2)
    return np.trapezoid(np.exp(log_density - math.lgamma(dof / 2)), chi)


def clip_bounds(values):
    sorted_values = np.sort(values)
    if len(set(sorted_values)) <= 3:
        return None, None
    tail_size = len(sorted_values) // 100
    while len(set(sorted_values[tail_size : len(sorted_values) - tail_size])) < 3:
        tail_size //= 2
    return sorted_values[tail_size], sorted_values[-tail_size - 1]


class ReferenceCleaner:
    """Reference implementation of the cleaning steps, fitted on a pandas DataFrame."""

    def __init__(self, df):
        dense_df = df[[name for name in df if df[name].isna().mean() < 0.5]]
        self.rows = df[dense_df.isna().mean(axis=1) < 0.3]
        features = [
            name for name in dense_df if "sk_id" not in name and name != "target"
        ]
        categorical_cols = [name for name in features if dense_df[name].dtype == object]
        numeric_df = self._finite(
            self.rows[[name for name in features if name not in categorical_cols]]
        )

        corr = numeric_df.corr()
        correlated_pairs = [
            (a, b) for a, b in combinations(numeric_df, 2) if corr.at[a, b] > 0.85
        ]
        for a, b in combinations(categorical_cols, 2):
            observed = self.rows.groupby([a, b]).size().unstack(fill_value=0).to_numpy()
            if (
                observed.size
                and observed.min() > 5
                and chi_square_p_value(observed) < 0.01
            ):
                correlated_pairs.append((a, b))
        null_counts = self.rows.isna().sum()
        redundant_cols = {
            max(reversed(pair), key=null_counts.get) for pair in correlated_pairs
        }

        self.medians = (
            numeric_df.drop(columns=redundant_cols, errors="ignore").median().dropna()
        )
        self.bounds = {
            c: clip_bounds(numeric_df[c].fillna(m)) for c, m in self.medians.items()
        }
        cols_to_encode = (
            name for name in categorical_cols if name not in redundant_cols
        )
        self.categories = {
            c: sorted(set(self.rows[c].fillna("missing"))) for c in cols_to_encode
        }

    @staticmethod
    def _finite(numeric_df):
        numeric_df = numeric_df.astype(float)
        return numeric_df.where(np.isfinite(numeric_df))

    def numbers(self, df):
        imputed_df = self._finite(df[list(self.bounds)]).fillna(self.medians)
        return pd.DataFrame(
            {name: imputed_df[name].clip(*self.bounds[name]) for name in imputed_df}
        )

    def indicators(self, df):
        columns = {
            f"{name}_{value}": (df[name].fillna("missing") == value).astype(float)
            for name, values in self.categories.items()
            for value in values
        }
        return pd.DataFrame(columns, index=df.index)

    def apply(self, df, key):
        return self.indicators(df).join(self.numbers(df)).set_index(df[key])

    def roll_up(self, key):
        aggregations = [
            (self.numbers(self.rows), ["min", "max", "median", "mean", "sum"]),
            (self.indicators(self.rows), ["count", "sum", "mean"]),
        ]
        return pd.DataFrame(
            {
                f"{name}_{statistic}": df[name].groupby(self.rows[key]).agg(statistic)
                for df, statistics in aggregations
                for name in df
                for statistic in statistics
            }
        )


def scaled_points(applications, features):
    numeric_df = applications[features].astype(float)
    numeric_df = numeric_df.where(np.isfinite(numeric_df))
    imputed_df = numeric_df.fillna(numeric_df.median())
    iqr = (imputed_df.quantile(0.75) - imputed_df.quantile(0.25)).replace(0, 1)
    return ((imputed_df - imputed_df.median()) / iqr).set_index(applications.sk_id_curr)


def nearest_neighbors(points, query_id, k):
    """Return the distances to the k nearest neighbors, indexed by id, excluding the query row."""
    distances = np.sqrt(
        np.square(points.to_numpy() - points.loc[query_id].to_numpy()).sum(axis=1)
    )
    candidates = pd.Series(distances, points.index).drop(query_id)
    return candidates.sort_index().sort_values(kind="stable").head(k)


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    difference = scores[labels == 1][:, None] - scores[labels == 0]
    return (difference > 0).mean() + (difference == 0).mean() / 2


def gain(labels, predictions):
    labels = np.asarray(labels)
    return np.average(
        labels == np.asarray(predictions), weights=np.where(labels == 1, 10, 1)
    )


def tree_expected_value(tree, rows, feature_subset, node_index=0):
    """Return the tree's expected value per row, conditioned on the features in ``feature_subset``."""
    node = tree[node_index]
    if node.feature is None:
        return np.full(len(rows), node.value)
    left, right = (
        tree_expected_value(tree, rows, feature_subset, child)
        for child in (node.left, node.right)
    )
    if node.feature not in feature_subset:
        return (
            left * tree[node.left].cover + right * tree[node.right].cover
        ) / node.cover
    values = rows[:, node.feature]
    goes_left = np.where(np.isnan(values), node.missing_left, values <= node.threshold)
    return np.where(goes_left, left, right)


def shapley_values(trees, rows):
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    values = np.zeros(rows.shape)
    for tree in trees:
        features = {node.feature for node in tree} - {None}
        subsets = [
            frozenset(s)
            for size in range(len(features) + 1)
            for s in combinations(features, size)
        ]
        subset_values = {
            subset: tree_expected_value(tree, rows, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in features - subset:
                weight = 1 / (len(features) * math.comb(len(features) - 1, len(subset)))
                values[:, feature] += weight * (
                    subset_values[subset | {feature}] - subset_values[subset]
                )
    return values


def boosted_margins(
    columns, labels, num_trees=100, num_leaves=31, learning_rate=0.1, min_leaf_rows=20
):
    """Fit leaf-wise gradient-boosted trees on the labelled rows and return log-odds for all rows."""
    num_train = len(labels)
    bins = [
        np.searchsorted(np.quantile(column, np.arange(1, 64) / 64), column)
        for column in columns
    ]
    margins = np.full(columns.shape[1], np.log(labels.mean() / (1 - labels.mean())))

    def find_best_split(rows):
        train_rows = rows[rows < num_train]
        best_split = (0, 0, 0)
        for feature, bin_ids in enumerate(bins):
            weights = residuals[train_rows], hessians[train_rows], None
            g, h, n = (
                np.bincount(bin_ids[train_rows], w, 64).cumsum() for w in weights
            )
            gain = (
                g**2 / (h + 1e-9)
                + (g[-1] - g) ** 2 / (h[-1] - h + 1e-9)
                - g[-1] ** 2 / h[-1]
            )
            gain[np.minimum(n, n[-1] - n) < min_leaf_rows] = 0
            best_split = max(best_split, (gain.max(), feature, gain.argmax()))
        return best_split, rows

    for _ in range(num_trees):
        probabilities = 1 / (1 + np.exp(-margins[:num_train]))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        leaves = [find_best_split(np.arange(len(margins)))]
        while len(leaves) < num_leaves:
            leaves.sort(key=lambda leaf: leaf[0])
            (_, feature, split_bin), rows = leaves.pop()
            goes_left = bins[feature][rows] <= split_bin
            leaves += [
                find_best_split(rows[goes_left]),
                find_best_split(rows[~goes_left]),
            ]
        for _, rows in leaves:
            margins[rows] += (
                learning_rate
                * residuals[rows[rows < num_train]].sum()
                / hessians[rows[rows < num_train]].sum()
            )
    return margins
