"""Distributed row numbers and running totals without a single-task bottleneck.

A window over a whole table or a skewed group runs in one task. Here the sort column is split at
its approximate quantiles into buckets of similar size. Windows run within each bucket, offset by
the totals of the preceding buckets. Boundaries only affect load balancing: results are exact, and
because the boundaries are constants, task retries are deterministic.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from riskframe.functions.sql import aggregate, bucket_index, constant, quote
from riskframe.session import get_parallelism

_BUCKETS_PER_TASK = 4


def _bucket_bounds(frame: DataFrame, order_by: str) -> list[float]:
    num_buckets = _BUCKETS_PER_TASK * get_parallelism(frame.sparkSession)
    quantiles = constant(
        [i / num_buckets for i in range(1, num_buckets)], "array<double>"
    )
    sketch = frame.selectExpr(
        f"percentile_approx(double({order_by}), {quantiles}, {4 * num_buckets})"
    )
    return sorted(set(sketch.first()[0] or []))


def add_row_index(frame: DataFrame, key: str, name: str) -> DataFrame:
    """Prepend a consecutive, 0-based index column, ordered by a unique, non-null, numeric key."""
    bounds = _bucket_bounds(frame, quote(key))
    bucketed = frame.selectExpr("*", f"{bucket_index(quote(key), bounds)} AS _bucket")
    sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = list(
        accumulate((sizes.get(bucket, 0) for bucket in range(len(bounds))), initial=0)
    )
    local_index = f"row_number() OVER (PARTITION BY _bucket ORDER BY {quote(key)}) - 1"
    global_index = f"{constant(offsets, 'array<bigint>')}[_bucket] + {local_index} AS {quote(name)}"
    return bucketed.selectExpr(global_index, "* EXCEPT (_bucket)")


def add_running_totals(
    frame: DataFrame, groups: Sequence[str], order_by: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_before``, the sum over a group's preceding rows, and ``<measure>_total``.

    ``order_by`` is a numeric SQL expression that must be non-null and unique within a group, as it
    is after grouping by it. NULL keys form their own group. The input is scanned three times, so
    checkpoint it first.
    """
    bucket = bucket_index(order_by, _bucket_bounds(frame, order_by))
    group_key = f"struct({', '.join(map(quote, groups)) or '0'})"
    bucketed = frame.selectExpr(
        "*", f"struct({group_key} AS owner, {bucket} AS bucket) AS _slice"
    )

    bucket_totals = aggregate(
        bucketed, ["_slice"], *(f"sum({m}) AS {m}" for m in measures)
    )
    group_window = "PARTITION BY _slice.owner"
    offsets = bucket_totals.selectExpr(
        "_slice",
        *(
            f"sum({m}) OVER ({group_window} ORDER BY _slice.bucket) - {m} AS _{m}"
            for m in measures
        ),
        *(f"sum({m}) OVER ({group_window}) AS {m}_total" for m in measures),
    )
    running_window = f"PARTITION BY _slice ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return bucketed.join(offsets, "_slice").selectExpr(
        *map(quote, frame.columns),
        *(
            f"_{m} + sum({m}) OVER ({running_window}) - {m} AS {m}_before"
            for m in measures
        ),
        *(f"{m}_total" for m in measures),
    )


def median_from_totals_sql(value: str, count: str) -> str:
    """Return SQL for a group's exact median, given running totals of ``count`` by ``value``."""
    cumulative_count = f"{count}_before + {count}"
    lower = f"min(IF(2 * ({cumulative_count}) >= {count}_total, {value}, NULL))"
    upper = f"min(IF(2 * ({cumulative_count}) > {count}_total, {value}, NULL))"
    return f"(({lower} + {upper}) / 2)"
