"""A classifier packaged with the preprocessing needed to score raw rows."""

from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.arrays import matrix_to_arrays, apply_matrix_udf
from riskframe.learning.linear import LinearModel
from riskframe.learning.shapley import TreeShapExplainer
from riskframe.learning.trees import TreeEnsemble
from riskframe.operators.metrics import DEFAULT_THRESHOLD, prediction_expr
from riskframe.operators.packed import PackedTable
from riskframe.operators.scaling import RobustScaler

Model = TreeEnsemble | LinearModel


@dataclass(frozen=True)
class Scorer:
    """A model with its feature order, imputation and scaling parameters, and decision threshold.

    Scoring and explaining map over batches of rows and require no shuffle.
    """

    features: list[str]
    model: Model
    scaler: RobustScaler | None = None
    threshold: float = DEFAULT_THRESHOLD

    def score(self, table: PackedTable) -> DataFrame:
        """Return the non-packed columns plus ``margin``, ``probability`` and 0/1 ``prediction``."""
        model = self.model
        margin_col = apply_matrix_udf(
            lambda batch: pa.array(model.margins(batch.T.copy())), "double"
        )
        scored_df = self._inputs(table).withColumn("margin", margin_col)
        probability_expr = model.probability("margin")
        return scored_df.selectExpr(
            "* EXCEPT (numbers)",
            f"{probability_expr} AS probability",
            f"{prediction_expr(probability_expr, self.threshold)} AS prediction",
        )

    def explain(self, table: PackedTable) -> PackedTable:
        """Return each feature's SHAP value in log-odds, keeping the input values in ``raw``."""
        explainer = self.explainer
        shap_col = apply_matrix_udf(
            lambda batch: matrix_to_arrays(explainer.contributions(batch.T.copy()).T),
            "array<double>",
        )
        raw_table = table.select(self.features)
        input_df = self._inputs(
            raw_table.with_frame(raw_table.frame.selectExpr("*", "numbers AS raw"))
        )
        return PackedTable(input_df.withColumn("numbers", shap_col), self.features)

    def score_and_explain(self, table: PackedTable) -> PackedTable:
        """Return the output of :meth:`explain` with the columns from :meth:`score` added."""
        shap_table = self.explain(table)
        input_df = shap_table.frame.selectExpr(
            "* EXCEPT (numbers)", "numbers _parts", "raw numbers"
        )
        scored_df = self.score(shap_table.with_frame(input_df))
        return shap_table.with_frame(scored_df.withColumnRenamed("_parts", "numbers"))

    def renamed(self, features: list[str]) -> "Scorer":
        """Return a copy of this scorer with its features renamed."""
        scaler = self.scaler and replace(self.scaler, names=features)
        return replace(self, features=features, scaler=scaler)

    @property
    def explainer(self) -> TreeShapExplainer:
        """The SHAP explainer, available for tree models only."""
        if not isinstance(self.model, TreeEnsemble):
            raise TypeError("only tree models can be explained")
        return TreeShapExplainer(self.model)

    def to_dict(self) -> dict:
        """Serialize the scorer to a JSON-compatible dict."""
        tree_state = (
            {"trees": self.model.trees}
            if isinstance(self.model, TreeEnsemble)
            else None
        )
        return {
            **asdict(replace(self, model=None)),
            "model": tree_state or asdict(self.model),
        }

    @classmethod
    def from_dict(cls, state: dict) -> "Scorer":
        """Deserialize a scorer from the output of :meth:`to_dict`."""
        if "trees" in state["model"]:
            model = TreeEnsemble(state["model"]["trees"])
        else:
            model = LinearModel(**state["model"])
        scaler = RobustScaler(**state["scaler"]) if state["scaler"] else None
        return cls(state["features"], model, scaler, state["threshold"])

    def _inputs(self, table: PackedTable) -> DataFrame:
        return (
            self.scaler.apply(table) if self.scaler else table.select(self.features)
        ).frame
