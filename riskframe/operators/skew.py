"""Data skew handling: spread a hot key, which may hold a third of all rows, across tasks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import aggregate, quote
from riskframe.session import get_parallelism

# Up to this many hot keys are filtered with an IN list; above that, a join is used.
MAX_LISTED_KEYS = 200


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a salted join against a small table of hot keys, replicating its rows for every salt."""
    num_salts = get_parallelism(df.sparkSession)
    salted_df = df.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def apply_per_distinct_key(
    df: DataFrame,
    key: str,
    row_id_col: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the distinct keys and left-join the added columns back to ``df``.

    Rows are salted by ID, and each key's result is replicated only for the salts it occurs with.
    A key that occurs once needs one row, while a hot key, even NULL, is spread across all tasks.
    """
    salt_expr = (
        f"pmod(hash({quote(row_id_col)}), {get_parallelism(df.sparkSession)}) AS _salt"
    )
    salted_df = df.selectExpr("*", salt_expr)
    lookup_df = transform(aggregate(salted_df, [key], "collect_set(_salt) AS _salts"))
    replicated_df = lookup_df.selectExpr(
        "* EXCEPT (_salts)", "explode(_salts) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], "left").drop(
        "_salt"
    )


@dataclass(frozen=True)
class LargeGroups:
    """The non-null hot keys of a table. ``listed`` is None if there are too many to collect."""

    key: str
    keys: DataFrame
    listed: list | None

    @classmethod
    def find(cls, df: DataFrame, key: str, max_rows: int) -> "LargeGroups":
        """Find keys with over ``max_rows`` rows. The result is reusable on any subset of ``df``."""
        counts_df = aggregate(
            df.where(f"{quote(key)} IS NOT NULL"), [key], "count(*) AS _rows"
        )
        hot_keys_df = counts_df.where(f"_rows > {max_rows}").drop("_rows")
        hot_keys = [row[0] for row in hot_keys_df.take(MAX_LISTED_KEYS + 1)]
        return cls(
            key, hot_keys_df, hot_keys if len(hot_keys) <= MAX_LISTED_KEYS else None
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows with non-null keys into small and large groups (None if no keys are hot)."""
        df = df.where(f"{quote(self.key)} IS NOT NULL")
        if self.listed == []:
            return df, None
        if self.listed is None:
            small_df, large_df = (
                join_salted(df, self.keys, self.key, how) for how in ("anti", "semi")
            )
            return small_df, large_df
        is_large = F.col(quote(self.key)).isin(self.listed)
        return df.where(~is_large), df.where(is_large)

    def semi_join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Return rows of ``left_df`` whose key is in ``right_df``, salting only large groups."""
        small_df, large_df = self.split(left_df)
        small_keys_df, large_keys_df = self.split(
            right_df.select(quote(self.key)).distinct()
        )
        matched_df = small_df.join(small_keys_df, self.key, "semi")
        if large_df is None:
            return matched_df
        return matched_df.union(join_salted(large_df, large_keys_df, self.key, "semi"))
