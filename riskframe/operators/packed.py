"""Wide tables with their numeric features packed into a single array column.

Two levels of roll-ups turn a few dozen columns into hundreds, with names derived from the data.
As separate columns they make query plans slow to analyze and too large to compile, and names that
differ only in case collide. Packing keeps the plan size constant and allows arbitrary names.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError
from riskframe.functions.names import sanitize_column_names
from riskframe.functions.sql import (
    NAN,
    typed_array,
    constant,
    let_binding,
    literal,
    name_at,
    quote,
)
from riskframe.functions.values import nan_to_null
from riskframe.operators.roles import Roles
from riskframe.session import checkpoint

# Arrays up to this length are unrolled for Spark codegen; longer ones use transform().
UNROLL_LIMIT = 16


def pack_array_sql(exprs: Sequence[str]) -> str:
    """Return SQL that packs numeric expressions into an array, replacing NULL with NaN."""
    return typed_array((f"coalesce(double({expr}), {NAN})" for expr in exprs), "double")


@dataclass(frozen=True)
class PackedTable:
    """A DataFrame with the column ``numbers array<double>`` and the names of its elements.

    Missing numeric values are NaN, never NULL. ``texts`` lists the categorical features, which
    remain regular columns. All other columns, such as IDs and the label, pass through unchanged.
    """

    frame: DataFrame
    names: list[str]
    texts: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, frame: DataFrame, roles: Roles | None = None) -> "PackedTable":
        """Pack a DataFrame according to its column roles."""
        roles = roles or Roles.of(frame)
        passthrough = roles.having("identifier", "label", "categorical", "other")
        return replace(
            cls.of_columns(frame, roles.numeric, passthrough), texts=roles.categorical
        )

    @classmethod
    def of_columns(
        cls, frame: DataFrame, names: Sequence[str], passthrough: Sequence[str] = ()
    ) -> "PackedTable":
        """Pack the named numeric columns and drop all others except ``passthrough``."""
        array_expr = pack_array_sql([quote(name) for name in names])
        return cls(
            frame.selectExpr(*map(quote, passthrough), f"{array_expr} AS numbers"),
            list(names),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.frame.sparkSession

    @property
    def width(self) -> int:
        """The number of numeric features."""
        return len(self.names)

    @property
    def plain_columns(self) -> list[str]:
        """The names of all columns except the feature array."""
        return [name for name in self.frame.columns if name != "numbers"]

    def with_frame(self, frame: DataFrame) -> "PackedTable":
        """Return a copy with the same feature metadata and a different DataFrame."""
        return replace(self, frame=frame)

    def with_numbers(
        self, array_expr: str, names: Sequence[str] | None = None
    ) -> "PackedTable":
        """Replace the feature array with a SQL expression, optionally with new feature names."""
        frame = self.frame.withColumn("numbers", F.expr(array_expr))
        return replace(
            self, frame=frame, names=self.names if names is None else list(names)
        )

    def where(self, condition: str) -> "PackedTable":
        """Filter rows by a SQL condition."""
        return self.with_frame(self.frame.where(condition))

    def checkpoint(self) -> "PackedTable":
        """Materialize the table in the shared directory."""
        return self.with_frame(checkpoint(self.frame))

    def labelled(self, key: str, label: str) -> "PackedTable":
        """Select ``id``, ``label`` and the feature array, as training and resampling expect."""
        columns = (
            f"bigint({quote(key)}) AS id",
            f"bigint({quote(label)}) AS label",
            "numbers",
        )
        return PackedTable(self.frame.selectExpr(*columns), self.names)

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return the array indices of the named features."""
        index_by_name = {name: i for i, name in enumerate(self.names)}
        if missing := [name for name in names if name not in index_by_name]:
            raise MissingInputError(
                f"the table lacks the feature(s) {', '.join(missing)}"
            )
        return [index_by_name[name] for name in names]

    def select(self, names: Sequence[str]) -> "PackedTable":
        """Select the named numeric features, in the given order."""
        return (
            self
            if list(names) == self.names
            else self.map_features(names, lambda value: value)
        )

    def map_features(
        self,
        names: Sequence[str],
        build_expr: Callable[..., str],
        *params: Sequence[float | None],
    ) -> "PackedTable":
        """Select the named features and apply the same transformation to each.

        Each sequence in ``params`` holds one number per feature. ``build_expr`` takes SQL for the
        value and for that feature's parameters, and returns SQL for the new value.
        """
        positions = self.positions(names)
        if len(positions) <= UNROLL_LIMIT:
            exprs = (
                build_expr(f"numbers[{position}]", *map(literal, feature_params))
                for position, *feature_params in zip(positions, *params)
            )
            return self.with_numbers(typed_array(exprs, "double"), names)
        feature_params = (
            f"{constant(values, 'array<double>')}[_no]" for values in params
        )
        body = build_expr("_all[_at]", *feature_params)
        transform_expr = (
            f"transform({constant(positions, 'array<int>')}, (_at, _no) -> {body})"
        )
        return self.with_numbers(let_binding("_all", "numbers", transform_expr), names)

    def long(
        self, *passthrough: str, name: str = "feature", value: str = "value"
    ) -> DataFrame:
        """Unpivot to one row per input row and numeric feature, with NULL for missing values."""
        # The outer variant stops Spark from evaluating the array twice to check if it is empty.
        explode = "posexplode_outer" if self.names else "posexplode"
        exploded = self.frame.selectExpr(
            *passthrough, f"{explode}(numbers) AS (_at, _value)"
        )
        return exploded.selectExpr(
            *passthrough,
            f"{name_at(self.names, '_at')} AS {name}",
            f"{nan_to_null('_value')} AS {value}",
        )

    def wide(self, reserved: Sequence[str] = ()) -> DataFrame:
        """Unpack numeric features into columns with storage-safe names, then append the others."""
        passthrough = self.plain_columns
        columns = sanitize_column_names(self.names, [*passthrough, *reserved])
        features = (
            f"{nan_to_null(f'numbers[{i}]')} AS `{name}`"
            for i, name in enumerate(columns)
        )
        return self.frame.selectExpr(*features, *map(quote, passthrough))
