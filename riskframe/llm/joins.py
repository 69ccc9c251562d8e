"""Skew-tolerant join of per-key aggregates back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import get_parallelism

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 250


def salted_join(
    df: DataFrame,
    key_stats: DataFrame,
    join_key: str,
    count_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to per-key aggregates, salting hot keys to avoid skew.

    ``key_stats`` is a materialized table with one row per key, where ``count_col`` is the number of
    rows in ``df`` with that key. A hot key's rows are salted by ``salt_by``, and its ``key_stats``
    row is replicated for each salt. A key is hot only if it accounts for more than
    ``1 / MAX_HOT_KEYS`` of all rows, which bounds the size of the broadcast.
    """
    total_rows, max_count = key_stats.agg(F.sum(count_col), F.max(count_col)).first()
    rows_per_salt = max(MIN_ROWS_PER_SALT, (total_rows or 0) / MAX_HOT_KEYS)
    if (max_count or 0) <= rows_per_salt:
        return df.join(key_stats, join_key, how)
    hot_key_salts = F.least(
        F.ceil(F.col(count_col) / rows_per_salt),
        F.lit(get_parallelism(df.sparkSession)),
    )
    hot_keys = F.broadcast(
        key_stats.where(F.col(count_col) > rows_per_salt).select(
            join_key, hot_key_salts.alias("_salt")
        )
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    salted_df = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = key_stats.join(hot_keys, join_key, "left").withColumn(
        "_salt", exploded_salts
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
