"""Persist training data as full, features-only and labels-only tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import StaleOutputError
from riskframe.functions.names import sanitize_column_names
from riskframe.functions.sql import name_at, quote
from riskframe.functions.values import nan_to_null
from riskframe.operators.cleaning import Cleaner
from riskframe.operators.packed import PackedTable
from riskframe.operators.ranking import add_row_index
from riskframe.operators.roles import LABEL
from riskframe.plans.loans import APPLICANT_KEY, APPLICATIONS
from riskframe.session import checkpoint, resolve_output_dir, run_concurrently
from riskframe.sources import folders
from riskframe.sources.models import read_model_features
from riskframe.sources.tables import require_columns
from riskframe.sources.training_tables import ROW_INDEX, TrainingTables

FEATURE_TABLE = "applicant_features"

# Stored feature columns must not use these names.
RESERVED_COLUMNS = (ROW_INDEX, APPLICANT_KEY, LABEL)


@dataclass(frozen=True)
class FeatureStore:
    """The persisted output of a feature build: three wide tables, plus their inputs and lineage."""

    spark: SparkSession
    folder: str

    @classmethod
    def within(cls, spark: SparkSession, output_dir: str) -> "FeatureStore":
        """Return the store at its default path under ``output_dir``."""
        return cls(spark, f"{output_dir}/{FEATURE_TABLE}")

    def write(
        self,
        training_table: PackedTable,
        cleaner: Cleaner,
        histories: Sequence[PackedTable],
        source: str,
    ) -> None:
        """Write all tables and metadata atomically. Fails if the store already exists."""
        with folders.publishing(self.spark, self.folder) as staging_dir:

            def write_tables() -> None:
                indexed_table = training_table.with_frame(
                    add_row_index(training_table.frame, APPLICANT_KEY, ROW_INDEX)
                )
                TrainingTables(self.spark, staging_dir).write(
                    indexed_table.wide(RESERVED_COLUMNS), LABEL
                )

            history_writers = (
                partial(history.frame.write.parquet, f"{staging_dir}/history{i}")
                for i, history in enumerate(histories)
            )
            run_concurrently(self.spark, write_tables, *history_writers)
            metadata = {
                "source": source,
                "histories": [history.names for history in histories],
            }
            folders.write_json(self.spark, f"{staging_dir}/inputs.json", metadata)
            folders.write_json(
                self.spark, f"{staging_dir}/cleaner.json", cleaner.to_dict()
            )

    def is_built_from(self, source: str) -> bool:
        """Return whether the store exists. Raises ``StaleOutputError`` if its source differs."""
        if not folders.exists(self.spark, self.folder):
            return False
        if (
            folders.read_json(self.spark, f"{self.folder}/inputs.json")["source"]
            != source
        ):
            raise StaleOutputError(
                f"the features in {self.folder} were built from other tables"
            )
        return True

    def histories(self) -> list[PackedTable]:
        """Read the history aggregates of all applicants, labeled or not, before final cleaning."""
        names_by_history = folders.read_json(self.spark, f"{self.folder}/inputs.json")[
            "histories"
        ]
        read_parquet = self.spark.read.parquet
        return [
            PackedTable(read_parquet(f"{self.folder}/history{i}"), names)
            for i, names in enumerate(names_by_history)
        ]

    @cached_property
    def cleaner(self) -> Cleaner:
        """The fitted cleaner from the build's final cleaning step."""
        return Cleaner.from_dict(
            folders.read_json(self.spark, f"{self.folder}/cleaner.json")
        )

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping from feature name to its sanitized column name in storage."""
        return dict(
            zip(
                self.cleaner.names,
                sanitize_column_names(self.cleaner.names, RESERVED_COLUMNS),
            )
        )

    @property
    def tables(self) -> TrainingTables:
        """The full, features-only and labels-only tables."""
        return TrainingTables(self.spark, self.folder)

    def read(self, features: Sequence[str] | None = None) -> PackedTable:
        """Read applicant IDs, labels and ``features`` (default: all) under their original names."""
        names = list(self.columns if features is None else features)
        stored_cols = [self.columns[name] for name in names]
        packed = PackedTable.of_columns(
            self.tables.whole(), stored_cols, [APPLICANT_KEY, LABEL]
        )
        return PackedTable(packed.frame, names)


def to_feature_table(df: DataFrame) -> PackedTable:
    """Pack all feature columns of a wide DataFrame, keeping the applicant ID and label."""
    require_columns(df.columns, [APPLICANT_KEY, LABEL], "the feature table")
    features = [name for name in df.columns if name.lower() not in RESERVED_COLUMNS]
    return PackedTable.of_columns(df, features, [APPLICANT_KEY, LABEL])


def get_selected_tables(spark: SparkSession, output_dir: str) -> TrainingTables:
    """Return the selected-feature tables at their fixed path under ``output_dir``."""
    return TrainingTables(spark, f"{output_dir}/selected_features")


def overwrite_selected_features(
    df: DataFrame, columns: Sequence[str], output_dir: str
) -> TrainingTables:
    """Overwrite all three selected-feature tables using ``columns``, the ID and the label.

    The new rows are checkpointed first, so an input failure leaves the existing tables intact.
    """
    tables = get_selected_tables(df.sparkSession, output_dir)
    selected_df = df.selectExpr(*map(quote, columns), APPLICANT_KEY, LABEL)
    indexed_df = checkpoint(add_row_index(selected_df, APPLICANT_KEY, ROW_INDEX))
    tables.write(indexed_df, LABEL, hidden=[APPLICANT_KEY], mode="overwrite")
    return tables


def store_training_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the applications, write the training tables, and join the saved features and labels.

    Fails without modifying anything if the tables already exist.
    """
    tables = TrainingTables(
        spark, f"{resolve_output_dir(spark, output_dir)}/training_tables"
    )
    with folders.publishing(spark, tables.folder) as staging_dir:
        indexed_df = add_row_index(
            APPLICATIONS.read(spark, data_dir), APPLICANT_KEY, ROW_INDEX
        )
        TrainingTables(spark, staging_dir).write(indexed_df, LABEL)
    features_df = tables.features().select(ROW_INDEX, APPLICANT_KEY, "amt_credit")
    return features_df.join(tables.labels(), ROW_INDEX)


def replace_selected_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the selected tables with the model's features and return them in long format."""
    features = read_model_features(spark, data_dir)
    applications_df = APPLICATIONS.read(spark, data_dir, features)
    stored_df = overwrite_selected_features(
        applications_df, features, resolve_output_dir(spark, output_dir)
    ).whole()
    table = to_feature_table(stored_df)
    return table.frame.selectExpr(
        "*", "posexplode(numbers) AS (column_no, stored)"
    ).selectExpr(
        APPLICANT_KEY,
        f"{name_at(table.names, 'column_no')} AS feature",
        "column_no",
        f"{nan_to_null('stored')} AS value",
        LABEL,
    )
