"""Partial aggregation of NumPy state, for array-valued statistics.

Each task reduces its batches to one state per key, and the states for each key are then merged
sequentially. Memory usage depends on the state size, never on the number of rows or tasks.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

STATE_SCHEMA = StructType(
    [StructField("key", LongType()), StructField("state", BinaryType())]
)

# Approximate maximum number of states that a task merges per key.
MERGE_FAN_IN = 256

# Partial states are collected to the driver up to this total size, otherwise merged on executors.
MAX_COLLECTED_BYTES = 16 << 20

Batches = Iterable[pa.RecordBatch]
KeyedStates = Iterable[tuple[int, Any]]
BatchReader = Callable[[Batches], Iterable]


class Aggregation(NamedTuple):
    """Functions that compute keyed states from a chunk of rows, then merge and finalize them.

    States and results hold only plain values and arrays. ``state_bytes`` is their size per task.
    """

    measure: Callable[[Any], KeyedStates]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[int, Any], Any]
    state_bytes: int


def collect(
    frame: DataFrame,
    reader: BatchReader,
    *aggregations: Aggregation,
    partitions: int | None = None
) -> list[dict[int, Any]]:
    """Run the aggregations in one scan, using ``reader`` to convert batches to chunks of rows."""
    partitions = partitions or frame.rdd.getNumPartitions()
    if partitions * sum(a.state_bytes for a in aggregations) <= MAX_COLLECTED_BYTES:
        states = _compute_partial_states(frame, reader, aggregations).toArrow()
        results = _finalize_states(states.to_batches(), aggregations)
    else:
        results = decode(
            aggregate_distributed(frame, reader, aggregations, partitions)
            .toArrow()
            .to_batches()
        )
    by_aggregation: list[dict[int, Any]] = [{} for _ in aggregations]
    for composite_key, result in results:
        key, agg_idx = divmod(composite_key, len(aggregations))
        by_aggregation[agg_idx][key] = result
    return by_aggregation


def aggregate_distributed(
    frame: DataFrame,
    reader: BatchReader,
    aggregations: Sequence[Aggregation],
    partitions: int,
) -> DataFrame:
    """Return the aggregation results as a lazy DataFrame with ``STATE_SCHEMA``.

    ``partitions`` is the approximate input partition count. When it is large, states are merged in
    stages (tree aggregation), so no task has to read a state from every partition.
    """
    states = _compute_partial_states(frame, reader, aggregations)
    states_per_key = partitions
    while states_per_key > MERGE_FAN_IN:
        states_per_key = math.ceil(states_per_key / MERGE_FAN_IN)
        salted = states.repartition("key", F.spark_partition_id() % states_per_key)
        states = map_partitions_to_states(
            salted, lambda batches: _merge_states(decode(batches), aggregations)
        )
    num_tasks = min(partitions, frame.sparkSession.sparkContext.defaultParallelism)
    colocated = states.repartition(num_tasks, "key")
    return map_partitions_to_states(
        colocated, lambda batches: _finalize_states(batches, aggregations)
    )


def partition_by_key(states: DataFrame, num_keys: int) -> DataFrame:
    """Repartition states into one partition per key. Keys must be less than ``num_keys``."""
    return states.repartitionById(num_keys, F.expr("int(key)"))


def map_partitions_to_states(
    frame: DataFrame, func: Callable[[Batches], KeyedStates]
) -> DataFrame:
    """Apply ``func`` to each partition and serialize its keyed states as ``STATE_SCHEMA`` rows."""

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for key, state in func(batches):
            payload = pickle.dumps(state, pickle.HIGHEST_PROTOCOL)
            columns = [pa.array([key], pa.int64()), pa.array([payload], pa.binary())]
            yield pa.record_batch(columns, names=["key", "state"])

    return frame.mapInArrow(encode, STATE_SCHEMA)


def decode(batches: Batches) -> KeyedStates:
    """Deserialize ``STATE_SCHEMA`` rows into keyed states."""
    for batch in batches:
        for key, payload in zip(batch.column("key").to_pylist(), batch.column("state")):
            yield key, pickle.loads(payload.as_buffer())


def states_to_rdd(states: DataFrame) -> RDD:
    """Convert a ``STATE_SCHEMA`` DataFrame to an RDD of keyed states, preserving partitions."""
    return states.rdd.mapValues(pickle.loads)


def states_from_rdd(spark: SparkSession, states: RDD) -> DataFrame:
    """Convert an RDD of keyed states to a ``STATE_SCHEMA`` DataFrame."""
    return spark.createDataFrame(
        states.mapValues(pickle.dumps), STATE_SCHEMA, verifySchema=False
    )


def _compute_partial_states(
    frame: DataFrame, reader: BatchReader, aggregations: Sequence[Aggregation]
) -> DataFrame:
    """Compute per-task states, with composite keys that encode the key and aggregation index."""

    def compute_states(batches: Batches) -> KeyedStates:
        for chunk in reader(batches):
            for agg_idx, aggregation in enumerate(aggregations):
                for key, state in aggregation.measure(chunk):
                    yield key * len(aggregations) + agg_idx, state

    return map_partitions_to_states(
        frame, lambda batches: _merge_states(compute_states(batches), aggregations)
    )


def _merge_states(
    states: KeyedStates, aggregations: Sequence[Aggregation]
) -> KeyedStates:
    merged: dict[int, Any] = {}
    for composite_key, state in states:
        merge = aggregations[composite_key % len(aggregations)].merge
        merged[composite_key] = (
            merge(merged[composite_key], state) if composite_key in merged else state
        )
    return merged.items()


def _finalize_states(
    batches: Batches, aggregations: Sequence[Aggregation]
) -> KeyedStates:
    for composite_key, state in _merge_states(decode(batches), aggregations):
        key, agg_idx = divmod(composite_key, len(aggregations))
        yield composite_key, aggregations[agg_idx].finish(key, state)
