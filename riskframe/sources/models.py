"""Save and load models and cleaning state. Nothing is pickled, so files are safe to share."""

from pyspark.sql import Row, SparkSession

from riskframe.errors import MissingTableError, StaleOutputError
from riskframe.learning.scorer import Scorer
from riskframe.learning.trees import Node, Tree, TreeEnsemble
from riskframe.operators.cleaning import Cleaner
from riskframe.session import collect_bounded, run_concurrently
from riskframe.sources.folders import (
    get_current_version_path,
    list_numbered_entries,
    read_json,
    replacing,
    write_json,
)
from riskframe.sources.tables import read_table

# The model is serialized with every task, so cap its number of trees and features.
MAX_MODEL_ROWS = 20_000


def save_state(
    spark: SparkSession,
    model_dir: str,
    scorer: Scorer | None = None,
    cleaner: Cleaner | None = None,
    feature_dir: str | None = None,
    fingerprint: str | None = None,
) -> None:
    """Save a scorer, a cleaner or both as the new current version of ``model_dir``.

    ``feature_dir`` records where the model's features are stored, if they are not raw columns.
    ``fingerprint`` identifies the tables it was trained on.
    """
    with replacing(spark, model_dir) as staging_dir:
        write_json(
            spark,
            f"{staging_dir}/inputs.json",
            {"feature_dir": feature_dir, "source": fingerprint},
        )
        for name, artifact in (("scorer", scorer), ("cleaner", cleaner)):
            if artifact:
                write_json(spark, f"{staging_dir}/{name}.json", artifact.to_dict())


def has_saved_model(spark: SparkSession, model_dir: str, fingerprint: str) -> bool:
    """Return whether ``model_dir`` has a saved model. Raise if its input fingerprint differs."""
    if not list_numbered_entries(spark, model_dir):
        return False
    if (
        read_json(
            spark, f"{get_current_version_path(spark, model_dir)}/inputs.json"
        ).get("source")
        != fingerprint
    ):
        raise StaleOutputError(f"the model in {model_dir} was trained on other tables")
    return True


def load_feature_dir(spark: SparkSession, model_dir: str) -> str | None:
    """Return the ``feature_dir`` last saved by :func:`save_state`."""
    return read_json(
        spark, f"{get_current_version_path(spark, model_dir)}/inputs.json"
    )["feature_dir"]


def load_scorer(spark: SparkSession, model_dir: str) -> Scorer:
    """Load the scorer last saved by :func:`save_state`. No training data is needed."""
    return Scorer.from_dict(
        read_json(spark, f"{get_current_version_path(spark, model_dir)}/scorer.json")
    )


def load_cleaner(spark: SparkSession, model_dir: str) -> Cleaner:
    """Load the cleaner last saved by :func:`save_state`."""
    return Cleaner.from_dict(
        read_json(spark, f"{get_current_version_path(spark, model_dir)}/cleaner.json")
    )


def read_model_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the feature names from the ``model_features`` table, sorted by ``feature_order``."""
    df = read_table(spark, data_dir, "model_features", ["feature", "feature_order"])
    rows = collect_bounded(df, MAX_MODEL_ROWS, "model features")
    return [row.feature for row in sorted(rows, key=lambda row: row.feature_order)]


def read_model_tables(spark: SparkSession, data_dir: str, threshold: float) -> Scorer:
    """Build a scorer from the tree ensemble stored in the ``model_trees`` table.

    Features come from ``model_features``. If that table is missing or empty, they are inferred
    from the tree splits.
    """

    def read_trees() -> list[Row]:
        df = read_table(spark, data_dir, "model_trees", ["tree_id", "nodes"])
        return sorted(
            collect_bounded(df, MAX_MODEL_ROWS, "trees"), key=lambda row: row.tree_id
        )

    def read_features() -> list[str]:
        try:
            return read_model_features(spark, data_dir)
        except MissingTableError:
            return []

    trees, declared_features = run_concurrently(spark, read_trees, read_features)
    features = declared_features or sorted(
        {node.feature for row in trees for node in row.nodes} - {None}
    )
    model = TreeEnsemble([_build_tree(row.nodes, features) for row in trees])
    return Scorer(features, model, threshold=threshold)


def _build_tree(rows: list[Row], features: list[str]) -> Tree:
    rows = sorted(rows, key=lambda row: row.node != 0)
    index_by_node_id = {row.node: i for i, row in enumerate(rows)}

    def build_node(row: Row) -> Node:
        if row.feature is None:
            return Node(row.cover, row.leaf_value)
        return Node(
            cover=row.cover,
            feature=features.index(row.feature),
            threshold=row.threshold,
            missing_left=row.missing_left,
            left=index_by_node_id[row.left_node],
            right=index_by_node_id[row.right_node],
        )

    return [build_node(row) for row in rows]
