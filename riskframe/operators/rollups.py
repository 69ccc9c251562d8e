"""Child-to-parent aggregations with exact medians, for groups of any size.

An exact median requires sorting a group's values. Groups up to a fixed size are co-located and
sorted in one shuffle. Skewed groups, such as a pooled account with a third of all payments, are
detected by an initial count and never sent to one task: their values are counted and ranked in
buckets.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.functions.arrays import matrix_to_arrays, arrays_to_matrix
from riskframe.functions.sql import NAN, aggregate, constant, literal, quote
from riskframe.functions.values import is_finite
from riskframe.operators.encoding import OneHotEncoder
from riskframe.operators.packed import PackedTable
from riskframe.operators.ranking import median_from_totals_sql, add_running_totals
from riskframe.operators.skew import LargeGroups
from riskframe.session import checkpoint

# Statistics computed per numeric feature and per category, in output order.
NUMERIC_STATISTICS = ("min", "max", "median", "mean", "sum")
CATEGORY_STATISTICS = ("count", "sum", "mean")

# Limits on the rows, and total values across columns, of a group aggregated in a single task.
MAX_GROUP_ROWS = 50_000
MAX_GROUP_VALUES = 500_000

_ENTRIES_BY_POSITION_SQL = "map_from_entries(collect_list(struct(at, entry)))"


def large_groups(table: PackedTable, key: str) -> LargeGroups:
    """Find the groups too large for :func:`roll_up` to aggregate in a single task."""
    num_columns = max(table.width + len(table.texts), 1)
    return LargeGroups.find(
        table.frame, key, min(MAX_GROUP_ROWS, MAX_GROUP_VALUES // num_columns)
    )


def roll_up(
    table: PackedTable,
    key: str,
    encoder: OneHotEncoder | None = None,
    empty_sum: float = 0.0,
    large: LargeGroups | None = None,
) -> PackedTable:
    """Aggregate to one row per non-null key, with features named ``<feature>_<statistic>``.

    Numeric features come first. Non-finite values are ignored; if no values remain, the sum is
    ``empty_sum`` and the other statistics are missing. Each encoder category then adds the group's
    row count, the number of rows in that category, and their fraction of the group.
    """
    encoder = encoder or OneHotEncoder({})
    select_exprs = (
        f"{quote(key)} AS key",
        "numbers",
        f"{encoder.set_positions()} AS categories",
    )
    empty_stats_sql = f"array({NAN}, {NAN}, {NAN}, {NAN}, {literal(empty_sum)})"
    dims = (table.width, len(encoder.names))
    if table.width:
        small_df, large_df = (large or large_groups(table, key)).split(table.frame)
        summary_df = _aggregate_small_groups(
            small_df.selectExpr(*select_exprs), *dims, empty_sum
        )
        if large_df is not None:
            summary_df = summary_df.union(
                _pack_summary(
                    _aggregate_large_groups(
                        large_df.selectExpr(*select_exprs), *dims, empty_stats_sql
                    )
                )
            )
    else:
        summary_df = _pack_summary(
            _count(table.frame.selectExpr(*select_exprs), len(encoder.names))
        )

    result_df = summary_df.selectExpr(f"key AS {quote(key)}", "numbers")
    names = [f"{name}_{stat}" for name in table.names for stat in NUMERIC_STATISTICS]
    names += [
        f"{name}_{stat}" for name in encoder.names for stat in CATEGORY_STATISTICS
    ]
    return PackedTable(result_df, names)


def _pack_summary(summary_df: DataFrame) -> DataFrame:
    category_stats_sql = (
        "transform(occurrences, n -> array(double(size), double(n), n / size))"
    )
    return summary_df.selectExpr(
        "key", f"flatten(concat(statistics, {category_stats_sql})) AS numbers"
    )


def _transform_range_sql(count: int, body: str) -> str:
    return f"transform({constant(list(range(count)), 'array<int>')}, at -> {body})"


def _count(df: DataFrame, num_categories: int) -> DataFrame:
    """Count categories per key when no medians are needed. A -1 sentinel counts the rows."""
    exploded_df = df.selectExpr(
        "key", "explode(concat(categories, array(-1))) AS at"
    ).dropna()
    counts_df = aggregate(exploded_df, ["key", "at"], "count(*) AS entry")
    return aggregate(
        counts_df, ["key"], f"{_ENTRIES_BY_POSITION_SQL} AS seen"
    ).selectExpr(
        "key",
        "seen[-1] AS size",
        "CAST(array() AS array<array<double>>) AS statistics",
        f"{_transform_range_sql(num_categories, 'coalesce(seen[at], 0)')} AS occurrences",
    )


def _aggregate_small_groups(
    df: DataFrame, num_features: int, num_categories: int, empty_sum: float
) -> DataFrame:
    """Aggregate groups of bounded size in Arrow batches of complete groups."""

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_groups(batches):
            sizes = np.diff(offsets, append=len(batch))
            numeric_stats = _compute_numeric_stats(
                arrays_to_matrix(batch["numbers"], num_features),
                offsets,
                sizes,
                empty_sum,
            )
            category_stats = _compute_category_stats(
                batch["categories"].combine_chunks(), sizes, num_categories
            )
            packed_stats = matrix_to_arrays(np.hstack([numeric_stats, category_stats]))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(offsets).combine_chunks(),
                    "numbers": packed_stats,
                }
            )

    schema = df.selectExpr("key", "CAST(NULL AS array<double>) AS numbers").schema
    return (
        df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(aggregate_batches, schema)
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch key-sorted rows at group boundaries, yielding tables and group start offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        group_ids = pc.rank(
            table["key"].combine_chunks(), tiebreaker="dense"
        ).to_numpy()
        offsets = np.flatnonzero(np.append(True, group_ids[1:] != group_ids[:-1]))
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets[:-1]
        pending = table[offsets[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending), np.zeros(1, int)


def _compute_numeric_stats(
    values: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, empty_sum: float
) -> np.ndarray:
    """Compute one row of numeric statistics per group. Equal-sized groups are sorted together."""
    columns = np.where(np.isfinite(values), values, np.inf).T.copy()
    result = np.empty((len(offsets), len(columns), len(NUMERIC_STATISTICS)))
    for size in np.unique(sizes):
        group_ids = np.flatnonzero(sizes == size)
        sorted_values = np.sort(
            columns.take(offsets[group_ids, None] + np.arange(size), axis=1)
        )
        finite_mask = sorted_values < np.inf
        counts = finite_mask.sum(axis=2)
        ranks = np.stack([counts - 1, (counts - 1) // 2, counts // 2], axis=2)
        maximum, median_low, median_high = np.moveaxis(
            np.take_along_axis(sorted_values, ranks, axis=2), 2, 0
        )
        # Sum in sorted order so floating-point results do not depend on input row order.
        total = np.where(finite_mask, sorted_values, 0).cumsum(axis=2)[..., -1] + 0
        mean = total / np.maximum(counts, 1)
        stats = np.stack(
            [
                sorted_values[..., 0],
                maximum,
                (median_low + median_high) / 2,
                mean,
                total,
            ],
            axis=2,
        )
        stats[counts == 0] = [np.nan, np.nan, np.nan, np.nan, empty_sum]
        result[group_ids] = stats.swapaxes(0, 1)
    return result.reshape(len(offsets), -1)


def _compute_category_stats(
    category_indices: pa.Array, sizes: np.ndarray, num_categories: int
) -> np.ndarray:
    """Compute one row of category statistics per group. NULL indices match no category."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes).repeat(
        category_indices.value_lengths().to_numpy()
    )
    bin_indices = (
        group_ids * (num_categories + 1)
        + category_indices.flatten().fill_null(num_categories).to_numpy()
    )
    counts = np.bincount(
        bin_indices, minlength=len(sizes) * (num_categories + 1)
    ).reshape(len(sizes), -1)
    counts, row_counts = np.broadcast_arrays(counts[:, :num_categories], sizes[:, None])
    return np.stack([row_counts, counts, counts / row_counts], axis=2).reshape(
        len(sizes), -1
    )


def _aggregate_large_groups(
    df: DataFrame, num_features: int, num_categories: int, empty_stats_sql: str
) -> DataFrame:
    """Aggregate groups of any size using the frequencies of their distinct values."""
    # Count category indices as extra values. The -1 sentinel added to each row gives the row count.
    explode_expr = (
        "posexplode_outer(concat(numbers, categories, array(-1))) AS (at, value)"
    )
    values_df = df.selectExpr("key", explode_expr).where(is_finite("value"))
    counts_df = checkpoint(
        aggregate(values_df, ["key", "at", "value"], "count(*) AS n")
    )
    numeric_stats_df = aggregate(
        add_running_totals(
            counts_df.where(f"at < {num_features}"), ["key", "at"], "value", ["n"]
        ),
        ["key", "at"],
        f"""array(min(value), max(value), {median_from_totals_sql("value", "n")},
                  sum(value * n) / sum(n), sum(value * n)) AS entry""",
    )
    category_counts_df = counts_df.where(f"at >= {num_features}").selectExpr(
        "key", "int(value) AS at", "n AS entry"
    )

    summary_df = aggregate(
        category_counts_df, ["key"], f"{_ENTRIES_BY_POSITION_SQL} AS seen"
    ).join(
        aggregate(
            numeric_stats_df, ["key"], f"{_ENTRIES_BY_POSITION_SQL} AS described"
        ).hint("merge"),
        "key",
        "left",
    )
    return summary_df.selectExpr(
        "key",
        "seen[-1] AS size",
        f"{_transform_range_sql(num_features, f'coalesce(described[at], {empty_stats_sql})')} AS statistics",
        f"{_transform_range_sql(num_categories, 'coalesce(seen[at], 0)')} AS occurrences",
    )
