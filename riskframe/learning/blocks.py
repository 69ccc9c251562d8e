"""Training data stored as blocks of NumPy arrays, for fitting many models at once.

Cross-validation, tuning and feature selection fit dozens of models on overlapping rows, and each
iteration of a fit needs only sums over its rows. Two execution strategies produce the same
models:

- Distributed: the rows stay cached across the cluster, and one Spark job per iteration aggregates
  the sums for all models.
- Task-parallel: a model whose row count puts it under ``MAX_COPIED_BYTES`` has its rows copied to
  a dedicated task, and runs all iterations there without a Spark job for each.

The assignment of rows to blocks depends only on the data, never on the cluster.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskframe.functions.arrays import arrays_to_feature_major
from riskframe.functions.sql import typed_array
from riskframe.functions.values import flag
from riskframe.operators import partials
from riskframe.operators.packed import PackedTable
from riskframe.operators.sampling import ClassSizes
from riskframe.session import checkpoint, run_concurrently

# Rows per block and maximum values per partition. Small tables are still split into a few
# partitions, provided each one has enough rows.
BLOCK_ROWS = 30_000
MAX_PARTITION_VALUES = 16_000_000
FEW_PARTITIONS, MIN_TASK_ROWS = 8, 2_500

# Maximum bytes copied to a single-model task, including per-row working memory.
MAX_COPIED_BYTES = 128 << 20
_WORKING_BYTES_PER_ROW = 64

# Approximate number of slices merged into each block that is shared between models.
_SLICES_PER_PARTITION = 64

_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

PartialSums = tuple[np.ndarray, ...]


class Block(NamedTuple):
    """A batch of training rows, indexed by the last axis. Margins cover only their model's rows."""

    ids: np.ndarray
    columns: np.ndarray
    labels: np.ndarray
    members: np.ndarray
    margins: dict[int, np.ndarray] | None = None


BlockAggregator = Callable[[Block], Iterator[tuple[int, PartialSums]]]
SumsFinalizer = Callable[
    [int, PartialSums, PartialSums], tuple[PartialSums, PartialSums]
]


class BlockDataset(Protocol):
    """Interface through which learners access their training rows."""

    def total(self, measure: BlockAggregator, sum_bytes: int) -> dict[int, PartialSums]:
        """Sum ``measure``'s output by model in one pass; ``sum_bytes`` is its size per block."""


class ClusterBlocks:
    """Blocks cached on the executors. Lost blocks are recomputed deterministically.

    Blocks are read hundreds of times, so they are stored in an RDD, which passes them to tasks
    without conversion. A DataFrame would convert them to rows and then to Arrow on every pass.
    """

    checkpoint_every = 8

    def __init__(self, blocks: DataFrame, partitions: int):
        self._spark = blocks.sparkSession
        self._partitions = partitions
        self._updates = 0
        self._blocks = partials.states_to_rdd(blocks).persist(_STORAGE_LEVEL)
        self._decided: RDD | None = None
        self._replaced: list[RDD] = []

    def total(self, measure: BlockAggregator, sum_bytes: int) -> dict[int, PartialSums]:
        sums = self._blocks.mapPartitions(partial(_aggregate_blocks, measure))
        if self._partitions * sum_bytes > partials.MAX_COLLECTED_BYTES:
            sums = sums.partitionBy(self._partitions).mapPartitions(_sum_by_model)
        return dict(_sum_by_model(self._collect(sums)))

    def decide(
        self,
        measure: BlockAggregator,
        finalize: SumsFinalizer,
        num_models: int,
        first: bool,
    ) -> dict[int, PartialSums]:
        """Aggregate and ``finalize`` the sums on the executors, collecting only the results.

        Along with its result, ``finalize`` returns sums that are passed back to it on the next
        pass, unless that pass sets ``first`` to start a new series.
        """

        def finalize_partition(states: partials.KeyedStates) -> partials.KeyedStates:
            totals, previous = {}, {}
            for idx, (result, sums) in states:
                if result is None:
                    totals[idx] = add_sums(totals[idx], sums) if idx in totals else sums
                else:
                    previous[idx] = sums
            return (
                (idx, finalize(idx, sums, previous.get(idx, ())))
                for idx, sums in totals.items()
            )

        states = self._blocks.mapPartitions(partial(_aggregate_blocks, measure))
        states = states.mapValues(lambda sums: (None, sums))
        if self._decided is not None:
            states = states if first else states.union(self._decided)
            self._replaced.append(self._decided)
        by_model = states.partitionBy(min(num_models, self._partitions))
        self._decided = by_model.mapPartitions(finalize_partition).persist(
            _STORAGE_LEVEL
        )
        return dict(
            self._collect(self._decided.mapValues(lambda finalized: finalized[0]))
        )

    def deal_by_models(self, max_rows: int, row_sets: list[int]) -> None:
        """Repartition these row sets evenly across all cores, in blocks grouped by membership."""
        self._partitions = cores = self._spark.sparkContext.defaultParallelism
        distribute = partial(_distribute_round_robin, cores, max_rows, row_sets)
        shuffled = (
            self._blocks.unpersist()
            .mapPartitionsWithIndex(distribute)
            .partitionBy(cores)
        )
        self._blocks = shuffled.mapPartitions(
            partial(_coalesce_blocks, max_rows)
        ).persist(_STORAGE_LEVEL)

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Apply ``transform`` to every block as part of the next pass."""
        updated = self._blocks.mapValues(
            lambda fields: tuple(transform(Block(*fields)))
        )
        self._updates += 1
        if self._updates % self.checkpoint_every == 0:
            updated = partials.states_to_rdd(
                checkpoint(partials.states_from_rdd(self._spark, updated))
            )
        self._replaced.append(self._blocks)
        self._blocks = updated.persist(_STORAGE_LEVEL)

    def release(self) -> None:
        """Unpersist all cached RDDs."""
        for rdd in filter(None, [*self._replaced, self._blocks, self._decided]):
            rdd.unpersist()

    def _collect(self, states: RDD) -> partials.KeyedStates:
        collected = partials.states_from_rdd(self._spark, states).toArrow()
        while self._replaced:
            self._replaced.pop().unpersist()
        return partials.decode(collected.to_batches())


class LocalBlockDataset:
    """A single model's training rows, held in memory within its task."""

    def __init__(self, chunks: Iterable[Sequence[np.ndarray]], row_set: int):
        ids, columns, labels = map(np.hstack, zip(*chunks))
        self._block = Block(
            ids, columns, labels, np.broadcast_to(True, (row_set + 1, len(ids)))
        )

    def total(self, measure: BlockAggregator, sum_bytes: int) -> dict[int, PartialSums]:
        return dict(measure(self._block))

    def parts(self, max_rows: int) -> list[Block]:
        """Split the rows evenly into one or more blocks of at most ``max_rows`` rows."""
        num_parts = max(math.ceil(len(self._block.ids) / max_rows), 1)
        fields = (
            np.array_split(field, num_parts, axis=-1) for field in self._block[:-1]
        )
        return [Block(*part) for part in zip(*fields)]


class TrainingRows:
    """The rows of a table that match any of the SQL conditions, with class counts per condition."""

    def __init__(self, table: PackedTable, row_sets: Sequence[str]):
        self.table = table
        width = table.width
        num_conditions = len(row_sets)
        *self.sizes, union_sizes = count_class_sizes(
            table, [*row_sets, " OR ".join(map(flag, row_sets))]
        )
        self._count = sum(union_sizes)
        self._partitions = max(
            math.ceil(self._count * (width + num_conditions) / MAX_PARTITION_VALUES),
            min(1 + self._count // MIN_TASK_ROWS, FEW_PARTITIONS),
        )

        matched_df = table.frame.selectExpr(
            "id",
            "numbers",
            "tinyint(label) AS label",
            f"{_membership_flags(row_sets)} AS members",
        ).where("array_contains(members, true)")
        self._rows = matched_df.repartition(
            self._partitions, "id"
        ).sortWithinPartitions("id", "members")
        self._read = partial(_pack_blocks, width, num_conditions)

    def store(self, prepare: Callable[[Block], Block]) -> None:
        """Apply ``prepare`` once and checkpoint the blocks for reuse by all later fits."""
        self._rows, self._read = checkpoint(self._prepared(prepare)), _read

    def fit(
        self,
        learn: Callable[[BlockDataset, list], list],
        fits: Sequence[Any],
        prepare: Callable[[Block], Block] = lambda block: block,
        row_bytes: int | None = None,
    ) -> list:
        """Run ``learn`` and return one result per fit, as plain values and arrays.

        Each fit has a ``row_set``, the index of its SQL condition. ``prepare`` is applied once per
        block, and ``row_bytes`` is the size of a row's feature columns afterwards.
        """
        row_limit = MAX_COPIED_BYTES / (
            (row_bytes or 8 * self.table.width) + _WORKING_BYTES_PER_ROW
        )
        is_local = [
            self._count > 0 and sum(self.sizes[fit.row_set]) < row_limit for fit in fits
        ]
        packed = self._prepared(prepare)
        fit_distributed = partial(_fit_distributed, partitions=self._partitions)
        runners = [
            _fit_task_parallel if local else fit_distributed for local in is_local
        ]
        fits_by_runner = {
            runner: [fit for fit, assigned in zip(fits, runners) if assigned is runner]
            for runner in runners
        }
        jobs = (
            partial(runner, packed, learn, group)
            for runner, group in fits_by_runner.items()
        )
        results = dict(
            zip(fits_by_runner, map(iter, run_concurrently(self.table.spark, *jobs)))
        )
        return [next(results[runner]) for runner in runners]

    def _prepared(self, prepare: Callable[[Block], Block]) -> DataFrame:
        read_blocks = self._read

        def prepare_partition(batches: partials.Batches) -> partials.KeyedStates:
            return ((0, tuple(prepare(block))) for block in read_blocks(batches))

        return partials.map_partitions_to_states(self._rows, prepare_partition)


def count_class_sizes(table: PackedTable, row_sets: Sequence[str]) -> list[ClassSizes]:
    """Count the rows per class for each SQL condition in a single scan."""
    matches_df = table.frame.selectExpr(
        "label", f"posexplode({_membership_flags(row_sets)})"
    ).where("col")
    counts = {
        (idx, label): n
        for idx, label, n in matches_df.groupBy("pos", "label").count().collect()
    }
    return [
        ClassSizes(counts.get((idx, 0), 0), counts.get((idx, 1), 0))
        for idx in range(len(row_sets))
    ]


def add_sums(left: PartialSums, right: PartialSums) -> PartialSums:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(left, right))


def _sum_by_model(states: partials.KeyedStates) -> partials.KeyedStates:
    totals: dict[int, PartialSums] = {}
    for idx, sums in states:
        totals[idx] = add_sums(totals[idx], sums) if idx in totals else sums
    return iter(totals.items())


def _aggregate_blocks(
    measure: BlockAggregator, blocks: partials.KeyedStates
) -> partials.KeyedStates:
    return _sum_by_model(
        sums for _, fields in blocks for sums in measure(Block(*fields))
    )


def _distribute_round_robin(
    cores: int,
    max_rows: int,
    row_sets: list[int],
    partition: int,
    blocks: partials.KeyedStates,
) -> partials.KeyedStates:
    """Group rows by row-set membership, slice each group and assign slices to cores round-robin."""
    slice_counts = Counter()
    slice_size = math.ceil(max_rows / _SLICES_PER_PARTITION)
    for _, fields in blocks:
        members = Block(*fields).members[row_sets]
        order = np.lexsort(members)
        for group in np.split(
            order, np.flatnonzero(np.diff(members[:, order]).any(axis=0)) + 1
        ):
            if any(membership := members[:, group[0]].tobytes()):
                for indices in np.array_split(
                    group, math.ceil(len(group) / slice_size)
                ):
                    block_slice = [
                        field.take(indices, axis=-1) for field in fields[:-1]
                    ]
                    slice_counts[membership] += 1
                    yield (partition + slice_counts[membership]) % cores, (
                        membership,
                        block_slice,
                    )


def _coalesce_blocks(
    max_rows: int, dealt: partials.KeyedStates
) -> partials.KeyedStates:
    """Merge slices into blocks by row-set membership. Only very small groups share a block."""

    def concat_slices(slices: Iterable[list[np.ndarray]]) -> tuple[np.ndarray, ...]:
        return tuple(map(np.hstack, zip(*slices)))

    buffers = defaultdict(list)
    row_counts = Counter()
    small_groups = []
    for _, (membership, block_slice) in dealt:
        if row_counts[membership] + len(block_slice[0]) > max_rows:
            yield 0, concat_slices(buffers.pop(membership))
            row_counts[membership] = 0
        buffers[membership].append(block_slice)
        row_counts[membership] += len(block_slice[0])
    for membership, slices in buffers.items():
        if row_counts[membership] * _SLICES_PER_PARTITION > max_rows:
            yield 0, concat_slices(slices)
        else:
            small_groups.append(concat_slices(slices))
    yield from (
        (0, concat_slices(slices))
        for slices in batched(small_groups, _SLICES_PER_PARTITION)
    )


def _fit_distributed(
    packed: DataFrame,
    learn: Callable[[BlockDataset, list], list],
    fits: list,
    partitions: int,
) -> list:
    blocks = ClusterBlocks(packed, partitions)
    try:
        return learn(blocks, fits)
    finally:
        blocks.release()


def _fit_task_parallel(
    packed: DataFrame, learn: Callable[[BlockDataset, list], list], fits: Sequence[Any]
) -> list:
    def replicate_rows(batches: partials.Batches) -> partials.KeyedStates:
        for block in _read(batches):
            for idx, fit in enumerate(fits):
                chunk = [
                    field.compress(block.members[fit.row_set], axis=-1)
                    for field in block[:3]
                ]
                yield idx, (block.ids[0], chunk)

    def fit_model(batches: partials.Batches) -> partials.KeyedStates:
        states = sorted(partials.decode(batches), key=lambda state: state[1][0])
        idx = states[0][0]
        blocks = LocalBlockDataset(
            (chunk for _, (_, chunk) in states), fits[idx].row_set
        )
        states.clear()
        yield idx, learn(blocks, [fits[idx]])[0]

    replicated_df = partials.map_partitions_to_states(packed, replicate_rows)
    fitted_df = partials.map_partitions_to_states(
        partials.partition_by_key(replicated_df, len(fits)), fit_model
    )
    results = dict(partials.decode(fitted_df.toArrow().to_batches()))
    return [results[idx] for idx in range(len(fits))]


def _membership_flags(row_sets: Sequence[str]) -> str:
    return typed_array(map(flag, row_sets), "boolean")


def _pack_blocks(
    width: int, conditions: int, batches: partials.Batches
) -> Iterator[Block]:
    for chunk in _rebatch(batches):
        yield Block(
            chunk["id"].to_numpy().astype(np.uint64),
            arrays_to_feature_major(chunk["numbers"], width),
            chunk["label"].to_numpy(),
            arrays_to_feature_major(chunk["members"], conditions),
        )


def _read(batches: partials.Batches) -> Iterator[Block]:
    return (Block(*fields) for _, fields in partials.decode(batches))


def _rebatch(batches: partials.Batches) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= BLOCK_ROWS:
            yield table[:BLOCK_ROWS]
            table = table[BLOCK_ROWS:]
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)
