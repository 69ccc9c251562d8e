"""One-hot encoding of text columns with categories learned from a training table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.sql import typed_array, constant, literal, quote
from riskframe.session import collect_bounded

# Placeholder category for NULL. Values equal to this string fall into the same category.
MISSING_CATEGORY = "missing"

# Each category becomes a feature, so free-text columns must be excluded before encoding.
MAX_CATEGORIES = 100_000


def category_expr(column: str) -> str:
    """Return SQL for a text column's category, mapping NULL to ``MISSING_CATEGORY``."""
    return f"coalesce({quote(column)}, {literal(MISSING_CATEGORY)})"


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (``position``, ``value``) pairs of the text columns, including NULLs."""
    array_expr = typed_array(map(quote, columns), "string")
    return df.selectExpr(f"posexplode({array_expr}) AS (position, value)").distinct()


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder with each column's categories sorted by code point. Matching is exact."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        """Learn the categories of all columns in one scan."""
        return cls.of_values(distinct_values(df, columns), dict(enumerate(columns)))

    @classmethod
    def of_values(
        cls, values_df: DataFrame, columns: Mapping[int, str]
    ) -> "OneHotEncoder":
        """Build an encoder for the given column positions from :func:`distinct_values` output."""
        categories: dict[str, set[str]] = {name: set() for name in columns.values()}
        if columns:
            selected_df = values_df.where(
                f"position IN ({', '.join(map(str, columns))})"
            )
            description = f"categories in {', '.join(categories)}"
            for position, value in collect_bounded(
                selected_df, MAX_CATEGORIES, description
            ):
                categories[columns[position]].add(
                    MISSING_CATEGORY if value is None else value
                )
        return cls({name: sorted(values) for name, values in categories.items()})

    @property
    def origins(self) -> list[tuple[str, str]]:
        """The source column and category of each indicator."""
        return [
            (column, value)
            for column, values in self.categories.items()
            for value in values
        ]

    @property
    def names(self) -> list[str]:
        """Indicator names in the form ``<column>_<category>``."""
        return [f"{column}_{category}" for column, category in self.origins]

    @property
    def positional_names(self) -> list[str]:
        """Indicator names in the form ``x<column index>_<category>``."""
        column_indices = {column: i for i, column in enumerate(self.categories)}
        return [
            f"x{column_indices[column]}_{category}" for column, category in self.origins
        ]

    def indicators(self) -> str:
        """Return SQL for the array of all 0/1 indicators. Unseen values encode as all zeros."""
        column_exprs = (
            f"transform({constant(values, 'array<string>')}, _c -> int(_c = {category_expr(column)}))"
            for column, values in self.categories.items()
        )
        return f"flatten({typed_array(column_exprs, 'array<int>')})"

    def set_positions(self) -> str:
        """Return SQL for the sparse encoding: each column's active index, or NULL if unseen."""
        positions, offset = [], 0
        for column, values in self.categories.items():
            position_expr = f"array_position({constant(values, 'array<string>')}, {category_expr(column)})"
            positions.append(f"nullif({position_expr}, 0) + {offset - 1}")
            offset += len(values)
        return typed_array(positions, "int")
