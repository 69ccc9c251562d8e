"""Nearest-neighbour search and Borderline-SMOTE oversampling for minority-class applicants.

Each applicant is represented by a vector of model features, imputed and robust-scaled.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import oversampling
from riskframe.operators.neighbours import APPROXIMATE, Effort, NeighbourIndex
from riskframe.operators.sampling import SEED, ClassSizes
from riskframe.plans.loans import APPLICANT_KEY, load_scaled_examples
from riskframe.session import resolve_output_dir
from riskframe.sources.folders import replace_table


def borderline_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify minority applicants as safe, danger or noise by their ten nearest neighbours."""
    points = load_scaled_examples(spark, data_dir).checkpoint().frame
    minority_label = ClassSizes.of(points, "label").minority_label
    return oversampling.classify_minority(points, minority_label).withColumnRenamed(
        "id", APPLICANT_KEY
    )


def borderline_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate synthetic minority rows near the class boundary.

    Writes both the original and synthetic rows, and returns only the synthetic ones.
    """
    table = load_scaled_examples(spark, data_dir).checkpoint()
    resampled = oversampling.with_originals(
        table.frame, oversampling.synthesize(table, seed=seed)
    )
    saved_df = replace_table(
        resampled, f"{resolve_output_dir(spark, output_dir)}/oversampled_points"
    )
    return saved_df.where("synthetic_no IS NOT NULL").selectExpr(
        "synthetic_no",
        "base_id",
        "neighbour_id",
        "fraction",
        "numbers features",
        "label target",
    )


def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, reach: float = APPROXIMATE.reach
) -> DataFrame:
    """Find the ten approximate nearest neighbours of each minority applicant.

    Probes far fewer index cells than an exact search.
    """
    points = load_scaled_examples(spark, data_dir).checkpoint().frame
    minority_points = points.where(
        f"label = {ClassSizes.of(points, 'label').minority_label}"
    )
    index = NeighbourIndex.build(points, oversampling.BORDER_NEIGHBOURS)
    column_mapping = {"id": APPLICANT_KEY, "neighbour_label": "neighbour_target"}
    return index.search(minority_points, Effort(reach)).withColumnsRenamed(
        column_mapping
    )
