"""Exact deduplication with an extendible hash index on shared storage (Fagin et al., 1979).

Texts are duplicates if their bytes match after ASCII lowercasing. Each added batch of documents
creates a numbered generation in the index folder, which becomes visible only once it is complete:

``records``         The batch's rows. Duplicates that a task reads together share one entry, whose
                    text is stored once, so even a very large duplicate group yields few entries.
``directory.json``  Maps key prefixes to buckets. A bucket is split when it overflows, and the
                    directory doubles if that bucket's local depth equals the global depth.
``buckets``         One file per bucket, written by the task that owns its key range. Entries with
                    the same key are compared byte by byte, and hash collisions are chained.

Text is shuffled only for entries that share a key.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError
from riskframe.functions.sql import constant
from riskframe.llm.documents import select_batched_texts, row_key
from riskframe.llm.scratch import materialize, create_scratch_dir, write_and_reload
from riskframe.llm.words import (
    Batches,
    iter_text_chunks,
    sizes_to_offsets,
    find_run_starts,
)
from riskframe.operators.lookup import broadcast_if_small
from riskframe.sources.folders import (
    list_numbered_entries,
    publishing,
    read_json,
    write_json,
)

KEY_BITS = 63

# The directory has at most 2**MAX_DEPTH slots. At that limit, buckets may exceed their capacity.
MAX_DEPTH = 20

_RECORD_SCHEMA = """doc_id long, row_key long, entry long, key long, text_sha256 string, copies long,
    body binary"""
_ENTRY_COLUMNS = ["key", "generation", "entry", "doc_id", "row_key", "copies"]


@dataclass(frozen=True)
class Directory:
    """Maps key prefixes to buckets and tracks each bucket's local depth (shared prefix length)."""

    slots: list[int]
    depths: list[int]

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def bucket(self) -> Column:
        """Return the bucket id for the ``key`` column."""
        return F.expr(constant(self.slots, "array<int>"))[_key_prefix(self.depth)]

    def split_overfull(self, prefix_counts: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until they fit ``capacity`` or reach the prefix length of ``prefix_counts``."""
        slots, depths, offsets = (
            np.array(self.slots),
            list(self.depths),
            sizes_to_offsets(prefix_counts),
        )
        stack = [
            (slots[i], i * len(prefix_counts) // len(slots))
            for i in find_run_starts(slots)
        ]
        while stack:
            bucket, start = stack.pop()
            span = len(prefix_counts) >> depths[bucket]
            if span == 1 or offsets[start + span] - offsets[start] <= capacity:
                continue
            if 1 << depths[bucket] == len(slots):
                slots = slots.repeat(2)
            sibling = len(depths)
            middle = start + span // 2
            prefixes_per_slot = len(prefix_counts) // len(slots)
            slots[middle // prefixes_per_slot : (start + span) // prefixes_per_slot] = (
                sibling
            )
            depths[bucket] += 1
            depths.append(depths[bucket])
            stack += [(bucket, start), (sibling, middle)]
        return Directory(slots.tolist(), depths)


@dataclass(frozen=True)
class HashIndex:
    """A single-writer hash index stored in ``folder``, with up to ``capacity`` keys per bucket.

    Keys are the first ``key_bits`` bits of the text hash. Fewer bits mean longer collision chains
    and more text comparisons, but do not change the result.
    """

    spark: SparkSession
    folder: str
    capacity: int = 32_768
    key_bits: int = KEY_BITS

    def directory(self) -> Directory:
        """Load the latest directory. An empty index has a single bucket."""
        paths = self._paths("directory.json")
        return (
            Directory(**read_json(self.spark, paths[-1]))
            if paths
            else Directory([0], [0])
        )

    def add(self, docs: DataFrame) -> "HashIndex":
        """Add documents to the index. Existing texts are compared only if a new entry shares their key."""
        generation = len(self._paths("records")) + 1
        key_bits = self.key_bits
        texts_df = select_batched_texts(docs, row_key().alias("row_key"))
        hashed_df = texts_df.mapInArrow(
            lambda batches: _records(batches, key_bits), _RECORD_SCHEMA
        )
        with publishing(self.spark, f"{self.folder}/{generation:06d}") as staging_dir:
            added_df = write_and_reload(
                hashed_df.withColumn("generation", F.lit(generation)),
                f"{staging_dir}/records",
            )
            entries_df, records_df = (
                added_df.where("copies > 0").selectExpr(*_ENTRY_COLUMNS, "0 AS link"),
                added_df,
            )
            if generation > 1:
                entries_df = entries_df.unionByName(self._entries())
                records_df = records_df.unionByName(self._records())
            keys_df = materialize(
                entries_df.groupBy("key").agg(
                    ((F.count("*") > 1) & (F.max("generation") == generation)).alias(
                        "contested"
                    )
                )
            )
            directory = self._grown_directory(keys_df)
            write_and_reload(
                _partition_by_bucket(entries_df, records_df, keys_df, directory),
                f"{staging_dir}/buckets",
            )
            write_json(self.spark, f"{staging_dir}/directory.json", asdict(directory))
        return self

    def verdicts(self) -> DataFrame:
        """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every indexed row.

        Exactly one row is kept per duplicate group: the one with the largest ``doc_id``, with NULL
        sorting lowest. Identical rows count as duplicates.
        """
        group_window = Window.partitionBy("key", "link")
        priority = F.struct("doc_id", "row_key", "generation", "entry")
        resolved_df = self._entries().select(
            "generation",
            "entry",
            F.max("doc_id").over(group_window).alias("keep_id"),
            F.sum("copies").over(group_window).alias("group_size"),
            (priority == F.max(priority).over(group_window)).alias("wins"),
        )
        is_kept = (F.col("wins") & (F.col("copies") > 0)).alias("kept")
        joined_df = self._records().join(resolved_df, ["generation", "entry"])
        return joined_df.select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "row_key"
        )

    def _paths(self, name: str) -> list[str]:
        return [
            f"{self.folder}/{n}/{name}"
            for n in list_numbered_entries(self.spark, self.folder)
        ]

    def _records(self) -> DataFrame:
        return self.spark.read.parquet(*self._paths("records"))

    def _entries(self) -> DataFrame:
        paths = self._paths("buckets")
        if not paths:
            raise MissingInputError(f"nothing has been indexed in {self.folder}")
        return self.spark.read.parquet(paths[-1])

    def _grown_directory(self, keys_df: DataFrame) -> Directory:
        directory = self.directory()
        target_depth = (keys_df.count() // self.capacity).bit_length() + 4
        depth = max(directory.depth, min(target_depth, MAX_DEPTH, self.key_bits))
        prefixes, counts = keys_df.groupBy(_key_prefix(depth)).count().toArrow().columns
        prefix_counts = np.zeros(1 << depth, np.int64)
        prefix_counts[prefixes.to_numpy()] = counts.to_numpy()
        return directory.split_overfull(prefix_counts, self.capacity)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Find exact duplicates in ``docs`` using a temporary index; see :meth:`HashIndex.verdicts`."""
    spark = docs.sparkSession
    return HashIndex(spark, create_scratch_dir(spark)).add(docs).verdicts()


def _key_prefix(num_bits: int) -> Column:
    return F.shiftright("key", KEY_BITS - num_bits)


def _records(batches: Batches, key_bits: int) -> Iterator[pa.RecordBatch]:
    """Build index records. Only the row with the largest id per entry stores the text and ``copies``."""
    entry_id = TaskContext.get().partitionId() << 33
    for chunk in iter_text_chunks(batches, 8 << 20):
        chunk = chunk.sort_by([("doc_id", "descending"), ("row_key", "descending")])
        rows_by_text = defaultdict(list)
        for row_idx, text in enumerate(chunk["text"].cast(pa.binary()).to_pylist()):
            rows_by_text[text.lower()].append(row_idx)
        records = [None] * len(chunk)
        for body, (canonical_idx, *duplicate_indices) in rows_by_text.items():
            entry_id = entry_id + 1
            digest = hashlib.sha256(body).hexdigest()
            key = int(digest[:16], 16) >> (64 - key_bits) << (KEY_BITS - key_bits)
            records[canonical_idx] = (
                entry_id,
                key,
                digest,
                1 + len(duplicate_indices),
                body,
            )
            for row_idx in duplicate_indices:
                records[row_idx] = (entry_id, key, digest, 0, None)
        columns = dict(
            zip(("entry", "key", "text_sha256", "copies", "body"), zip(*records))
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "row_key": chunk["row_key"], **columns}
        )


def _partition_by_bucket(
    entries_df: DataFrame,
    records_df: DataFrame,
    keys_df: DataFrame,
    directory: Directory,
) -> DataFrame:
    """Return all entries with their collision chain positions, in one sorted partition per bucket."""
    colliding_keys_df = broadcast_if_small(keys_df.where("contested").select("key"))
    collisions_df = (
        records_df.where("copies > 0")
        .join(colliding_keys_df, "key", "semi")
        .select(*_ENTRY_COLUMNS, "body")
    )
    return (
        entries_df.join(colliding_keys_df, "key", "anti")
        .unionByName(collisions_df, allowMissingColumns=True)
        .repartitionById(len(directory.depths), directory.bucket())
        .sortWithinPartitions("key", "generation", "entry")
        .mapInArrow(_assign_chain_positions, entries_df.schema.toNullable())
    )


def _assign_chain_positions(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Assign chain positions. Input is sorted by key, so only one key's distinct texts are buffered."""
    current_key, chain = None, []
    for batch in batches:
        keys = batch["key"].to_pylist()
        chain_positions = batch["link"].to_pylist()
        bodies = batch["body"]
        for row_idx in np.flatnonzero(bodies.is_valid()):
            if keys[row_idx] != current_key:
                current_key, chain = keys[row_idx], []
            body = bodies[row_idx].as_py()
            if body not in chain:
                chain.append(body)
            chain_positions[row_idx] = chain.index(body)
        yield batch.select(_ENTRY_COLUMNS).append_column(
            "link", pa.array(chain_positions, pa.int32())
        )
