"""Store a training dataset as three tables: all columns, features only and labels only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import run_concurrently

ROW_INDEX = "row_index"


@dataclass(frozen=True)
class TrainingTables:
    """The full, feature and label tables in one directory, with ``row_index`` as the join key."""

    spark: SparkSession
    folder: str

    def write(
        self,
        indexed_df: DataFrame,
        label_col: str,
        hidden: Sequence[str] = (),
        mode: str = "error",
    ) -> None:
        """Write all three tables from a DataFrame with a ``row_index``, using the given save mode.

        The features table excludes the label and the ``hidden`` columns. Features and labels are
        derived from the saved full table, so the input is computed once and all three are consistent.
        """
        indexed_df = indexed_df.selectExpr(ROW_INDEX, f"* EXCEPT ({ROW_INDEX})")
        indexed_df.write.parquet(f"{self.folder}/whole", mode)
        full_df = self.spark.read.schema(indexed_df.schema).parquet(
            f"{self.folder}/whole"
        )
        run_concurrently(
            self.spark,
            lambda: full_df.drop(label_col, *hidden).write.parquet(
                f"{self.folder}/features", mode
            ),
            lambda: full_df.select(ROW_INDEX, label_col).write.parquet(
                f"{self.folder}/labels", mode
            ),
        )

    def whole(self) -> DataFrame:
        """Read the full table with all columns."""
        return self.spark.read.parquet(f"{self.folder}/whole")

    def features(self) -> DataFrame:
        """Read the table of model input features."""
        return self.spark.read.parquet(f"{self.folder}/features")

    def labels(self) -> DataFrame:
        """Read the labels table."""
        return self.spark.read.parquet(f"{self.folder}/labels")
