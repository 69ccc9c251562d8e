"""Fit and apply a reusable cleaning pipeline that converts raw data to finite numeric features."""

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from riskframe.functions.values import is_finite
from riskframe.operators import pruning
from riskframe.operators.clipping import (
    CLIP_FRACTION,
    compute_adaptive_bounds,
    adaptive_ranks,
)
from riskframe.operators.encoding import OneHotEncoder
from riskframe.operators.histograms import Histogram, refine_histograms
from riskframe.operators.packed import PackedTable
from riskframe.operators.rollups import large_groups, roll_up
from riskframe.operators.sparsity import (
    MAX_COLUMN_MISSING,
    MAX_ROW_MISSING,
    SparsityFilter,
)
from riskframe.session import run_concurrently


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds used to fit a :class:`Cleaner`."""

    max_column_missing: float = MAX_COLUMN_MISSING
    max_row_missing: float = MAX_ROW_MISSING
    max_correlation: float = pruning.MAX_CORRELATION
    absolute_correlation: bool = False
    significance: float = pruning.SIGNIFICANCE
    clip_share: float = CLIP_FRACTION


@dataclass(frozen=True)
class NumericColumnRule:
    """Imputation value and clip bounds of a retained numeric column. Bounds are None if unclipped."""

    name: str
    median: float
    lower_bound: float | None
    upper_bound: float | None


@dataclass(frozen=True)
class Cleaner:
    """A fitted cleaning pipeline.

    Steps, in order: drop sparse columns, then sparse rows; drop collinear and dependent columns;
    impute missing values with medians; clip outliers; one-hot encode categories. ID and label
    columns pass through unchanged.
    """

    sparsity: SparsityFilter
    numbers: list[NumericColumnRule]
    encoder: OneHotEncoder

    @classmethod
    def fit(
        cls, table: PackedTable, rules: CleaningRules = CleaningRules()
    ) -> "Cleaner":
        """Fit on a table. It is scanned several times, so checkpoint it if costly to recompute."""
        sparsity = SparsityFilter.fit(
            table, rules.max_column_missing, rules.max_row_missing
        )
        dense_table = sparsity.dense_rows(table)
        texts = [name for name in table.texts if name in sparsity.plain_columns]
        numeric_rules, encoder = run_concurrently(
            table.spark,
            partial(_fit_numeric_rules, dense_table, sparsity.numbers, rules),
            partial(_fit_categorical_encoder, dense_table.frame, texts, rules),
        )
        return cls(sparsity, numeric_rules, encoder)

    def clean(self, table: PackedTable, drop_sparse_rows: bool = False) -> PackedTable:
        """Return the one-hot indicators followed by the imputed and clipped numeric features.

        Set ``drop_sparse_rows`` for training data only, never for rows that are to be scored.
        """
        imputed = self.fill_and_clip(
            self.sparsity.dense_rows(table) if drop_sparse_rows else table
        )
        encoded = imputed.with_numbers(
            f"concat(CAST({self.encoder.indicators()} AS array<double>), numbers)",
            self.names,
        )
        return replace(encoded, frame=encoded.frame.drop(*table.texts), texts=[])

    def fill_and_clip(self, table: PackedTable) -> PackedTable:
        """Impute and clip numeric features as in :meth:`clean`, leaving text columns unchanged."""

        def impute_and_clip_expr(
            value: str, median: str, lower: str, upper: str
        ) -> str:
            return f"least(greatest(IF({is_finite(value)}, {value}, {median}), {lower}), {upper})"

        return table.map_features(
            [rule.name for rule in self.numbers],
            impute_and_clip_expr,
            [rule.median for rule in self.numbers],
            [rule.lower_bound for rule in self.numbers],
            [rule.upper_bound for rule in self.numbers],
        )

    @property
    def names(self) -> list[str]:
        """The names of the features that :meth:`clean` returns."""
        return [*self.encoder.names, *(rule.name for rule in self.numbers)]

    def to_dict(self) -> dict:
        """Return the fitted state as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, state: dict) -> "Cleaner":
        """Restore a cleaner from the output of :meth:`to_dict`."""
        numeric_rules = [NumericColumnRule(**rule) for rule in state["numbers"]]
        return cls(
            SparsityFilter(**state["sparsity"]),
            numeric_rules,
            OneHotEncoder(**state["encoder"]),
        )


def clean_and_roll_up(
    table: PackedTable, key: str, rules: CleaningRules = CleaningRules()
) -> PackedTable:
    """Clean a child table using its own statistics, then aggregate it by ``key``.

    Rows with a NULL key count towards the cleaning statistics. The aggregates are computed over
    the dense rows, after imputation and clipping.
    """
    cleaner, skewed_groups = run_concurrently(
        table.spark,
        partial(Cleaner.fit, table, rules),
        partial(large_groups, table, key),
    )
    cleaned = cleaner.fill_and_clip(cleaner.sparsity.dense_rows(table))
    return roll_up(cleaned, key, cleaner.encoder, large=skewed_groups)


def _fit_numeric_rules(
    table: PackedTable, names: list[str], rules: CleaningRules
) -> list[NumericColumnRule]:
    # Scanning the sparse features along with the rest is cheaper than projecting them out.
    correlation_args = rules.max_correlation, rules.absolute_correlation
    correlated_pairs, missing_counts, initial_histograms = pruning.scan_numeric_columns(
        table, *correlation_args
    )
    dense_indices = table.positions(names)
    redundant_with = pruning.resolve_redundant_columns(
        filter(set(dense_indices).issuperset, correlated_pairs), missing_counts
    )
    retained_indices = [i for i in dense_indices if not redundant_with[i]]
    get_ranks = partial(adaptive_ranks, share=rules.clip_share, filled=True)

    def build_rule(index: int, histogram: Histogram) -> NumericColumnRule:
        _, _, lower, upper = compute_adaptive_bounds(
            histogram.filled(), rules.clip_share
        )
        return NumericColumnRule(
            table.names[index], histogram.quantile(0.5), lower, upper
        )

    histograms = refine_histograms(
        table.frame, initial_histograms, dict.fromkeys(retained_indices, get_ranks)
    )
    # Skip columns that contain only infinities, as they have no median to impute with.
    return [
        build_rule(i, histogram)
        for i, histogram in zip(retained_indices, histograms)
        if histogram.size
    ]


def _fit_categorical_encoder(
    frame: DataFrame, texts: list[str], rules: CleaningRules
) -> OneHotEncoder:
    dependent_pairs, missing_counts, values_df = pruning.scan_categorical_columns(
        frame, texts, rules.significance
    )
    redundant_with = pruning.resolve_redundant_columns(dependent_pairs, missing_counts)
    return OneHotEncoder.of_values(
        values_df, {i: name for i, name in enumerate(texts) if not redundant_with[i]}
    )
