"""Utilities for reading, sampling and filtering document DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.scratch import materialize_with_cleanup
from riskframe.operators.lookup import broadcast_if_small
from riskframe.session import repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 11 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with NULLs replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with NULL or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``; false for NULL ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, repartitioning small inputs across cores."""
    columns = F.col("doc_id").cast("long"), text_or_empty().alias("text")
    return repartition_if_small(docs).select(*columns, *extra_cols)


def select_batched_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return :func:`texts` for Python UDFs, setting a small Arrow batch size if the session has none.

    Executors hold several off-heap copies of each batch and do not release that memory afterwards.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return texts(docs, *extra_cols)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows from a narrow DataFrame, reproducibly on any cluster."""
    sample_key = unit_hash(*df.columns)
    (approx_count,) = df.agg(F.approx_count_distinct(sample_key)).first()
    candidates_df = df.where(
        sample_key < (2 * limit + 100) / max(approx_count, 1)
    ).distinct()
    return candidates_df.orderBy(sample_key, *df.columns).limit(limit)


def join_sample_texts(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample by ``doc_id``, taking the minimum text for duplicate ids."""
    joined_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    return joined_df.groupBy(*sample_df.columns).agg(
        F.min(text_or_empty()).alias("text")
    )


def filter_documents(
    docs: DataFrame, verdict_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of ``docs`` that ``verdict_fn`` marks as kept, with all their columns.

    ``verdict_fn`` must return ``doc_id``, ``row_key`` and ``kept`` for every row. If it keeps only
    some of the rows with the same id and text, they are deduplicated to a single row.
    """

    def find_affected_keys() -> DataFrame:
        grouped = verdict_fn(docs).groupBy(F.struct("doc_id", "row_key").alias("key"))
        verdicts_df = grouped.agg(
            F.every("kept").alias("all_stay"), F.some("kept").alias("one_stays")
        )
        return verdicts_df.where("NOT all_stay")

    affected_df = materialize_with_cleanup(docs.sparkSession, find_affected_keys)
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key")
    )
    keyed_df = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    filtered_df = keyed_df.join(
        broadcast_if_small(affected_df.select("key")), "key", "anti"
    )
    duplicate_keys_df = affected_df.where("one_stays").select("key")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df), "key", "semi"
        )
        filtered_df = filtered_df.union(
            duplicates_df.groupBy("key").agg(F.min_by("row", F.to_json("row")))
        )
    return filtered_df.select("row.*")
