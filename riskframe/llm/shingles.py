"""Build shingle sets for documents that overlap enough with the corpus to be near-duplicates.

If a set has a Jaccard similarity of at least 75% with another, at most 25% of its shingles are
unique to it. Counting only the shingles in the lowest third of the hash space shows that most
documents exceed this limit, without generating any pairs. The filter can produce false positives,
but never drops a document that has a near-duplicate.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.hashing import GOLDEN_RATIO, splitmix64
from riskframe.llm.documents import select_batched_texts, row_key, text_or_empty
from riskframe.llm.scratch import materialize, release_shuffles
from riskframe.llm.words import (
    Batches,
    Words,
    iter_text_chunks,
    to_list_array,
    sizes_to_offsets,
    positions_within_runs,
    find_run_starts,
    run_sums,
)
from riskframe.operators.lookup import broadcast_if_small
from riskframe.session import get_parallelism

_RANGES_PER_TASK, _MIN_RANGES = 16, 1024

# A task loads one hash range at a time; each range holds fingerprints for at most this much text.
TEXT_BYTES_PER_RANGE = 64 << 20

# Sentinels: the fingerprint of a shingle known to be shared, and the row key of its placeholder.
_SHARED = _NOBODY = 0


@dataclass(frozen=True)
class Shingler:
    """Builds 64-bit shingles of ``width`` words. ``percent`` is the Jaccard threshold."""

    width: int
    percent: int

    def sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles and their offsets.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = Words.split(column)
        starts = sizes_to_offsets(words.counts + self.width)
        padded = np.zeros(starts[-1] + self.width, np.uint64)
        padded[np.arange(words.offsets[-1]) + self.width * words.owners()] = (
            words.hashes()
        )
        ngram_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.width):
            ngram_hashes = (
                ngram_hashes * GOLDEN_RATIO + padded[shift : shift + len(ngram_hashes)]
            )
        sizes = np.maximum(words.counts - self.width + 1, words.counts > 0)
        shingles = splitmix64(
            ngram_hashes[np.repeat(starts[:-1], sizes) + positions_within_runs(sizes)]
        )
        offsets = sizes_to_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.zeros(len(shingles) + 1, bool)
        is_first[find_run_starts(shingles)] = is_first[offsets] = True
        return shingles[is_first[:-1]], sizes_to_offsets(
            run_sums(is_first[:-1], offsets)
        )

    def _counted(self, shingles: np.ndarray) -> np.ndarray:
        """Return a mask that samples shingles at about 4/3 of the maximum unique fraction."""
        return (shingles >> 32) < ((100 - self.percent + 1) * 4 << 32) // 300

    def postings(self, batches: Batches, num_ranges: int) -> Iterator[pa.RecordBatch]:
        """Yield fingerprints and their row keys, grouped by hash range.

        A shingle duplicated within a chunk is sent to its range only once, which avoids skew.
        """
        for chunk in iter_text_chunks(batches, 4 << 20):
            shingles, offsets = self.sets(chunk["text"])
            is_sampled = self._counted(shingles)
            row_keys = np.repeat(chunk["row_key"].to_numpy(), np.diff(offsets))[
                is_sampled
            ]
            keys = (shingles[is_sampled] % (num_ranges << 32)).astype(np.int64)
            is_shared, placeholders = _find_duplicates(keys)
            keys[is_shared] = (row_keys[is_shared] % num_ranges) << 32 | _SHARED
            keys = np.r_[keys, placeholders]
            row_keys = np.r_[row_keys, np.full(len(placeholders), _NOBODY)]
            order = keys.argsort()
            keys, row_keys = keys[order], row_keys[order]
            bounds = np.r_[find_run_starts(keys >> 32), len(keys)]
            fingerprints = keys.astype(np.int32)
            list_columns = {
                "prints": to_list_array(fingerprints, bounds),
                "owners": to_list_array(row_keys, bounds),
            }
            yield pa.record_batch({"range": keys[bounds[:-1]] >> 32, **list_columns})

    def describe(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each row's shingle count, plus its set and digest if ``shared`` is high enough."""
        for chunk in iter_text_chunks(batches):
            shingles, offsets = self.sets(chunk["text"])
            sizes = np.diff(offsets)
            num_unshared = (
                run_sums(self._counted(shingles), offsets) - chunk["shared"].to_numpy()
            )
            candidate_mask = (sizes > 0) & (
                100 * (sizes - num_unshared) >= self.percent * sizes
            )
            digests = [
                (
                    hashlib.sha256(shingles[start:stop]).digest()[:16]
                    if is_candidate
                    else None
                )
                for is_candidate, (start, stop) in zip(
                    candidate_mask, pairwise(offsets)
                )
            ]
            candidate_shingles = shingles[np.repeat(candidate_mask, sizes)].view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row_key": chunk["row_key"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": to_list_array(
                        candidate_shingles, sizes_to_offsets(sizes * candidate_mask)
                    ),
                }
            )


def build_shingle_sets(docs: DataFrame, shingler: Shingler) -> DataFrame:
    """Return ``n_shingles`` per row, plus ``shingles`` and ``digest`` for duplicate candidates."""
    texts_df = select_batched_texts(docs, row_key().alias("row_key"))
    shared_counts_df = materialize(
        _count_shared_shingles(texts_df, shingler, choose_num_hash_ranges(docs))
    )
    release_shuffles(docs.sparkSession)
    joined_df = texts_df.join(
        broadcast_if_small(shared_counts_df), "row_key", "left"
    ).fillna(0, "shared")
    schema = "doc_id long, row_key long, n_shingles long, digest binary, shingles array<long>"
    return joined_df.mapInArrow(shingler.describe, schema)


def choose_num_hash_ranges(docs: DataFrame) -> int:
    """Choose enough hash ranges to keep all tasks busy and bound their memory at any corpus size."""
    (text_bytes,) = docs.agg(
        F.zeroifnull(F.sum(F.octet_length(text_or_empty())))
    ).first()
    ranges_for_parallelism = _RANGES_PER_TASK * get_parallelism(docs.sparkSession)
    return max(
        _MIN_RANGES, ranges_for_parallelism, -(-text_bytes // TEXT_BYTES_PER_RANGE)
    )


def _count_shared_shingles(
    rows: DataFrame, shingler: Shingler, num_ranges: int
) -> DataFrame:
    """Return an upper bound on how many of each row's sampled shingles occur in another row."""
    schema = "range long, prints array<int>, owners array<long>"
    return (
        rows.mapInArrow(lambda batches: shingler.postings(batches, num_ranges), schema)
        .groupBy("range")
        .applyInArrow(_rows_with_shared_shingles, "row_key long")
        .groupBy("row_key")
        .agg(F.count("*").alias("shared"))
    )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur more than once, and the distinct duplicated values."""
    order = values.argsort()
    starts = find_run_starts(values[order])
    counts = np.diff(np.r_[starts, len(values)])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    return is_duplicate, values[order[starts[counts > 1]]]


def _rows_with_shared_shingles(postings: pa.Table) -> pa.Table:
    fingerprints = postings["prints"].combine_chunks().flatten().to_numpy()
    row_keys = postings["owners"].combine_chunks().flatten().to_numpy()
    return pa.table(
        {
            "row_key": row_keys[
                _find_duplicates(fingerprints)[0] | (fingerprints == _SHARED)
            ]
        }
    )
