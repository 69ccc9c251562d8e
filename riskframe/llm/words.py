"""Splitting and hashing many texts at once, inside a task."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.functions.hashing import GOLDEN_RATIO, splitmix64

SPACE = ord(" ")

Batches = Iterable[pa.RecordBatch]


def _build_translation_table(separators: Iterable[str]) -> bytes:
    """A translation that lower-cases A-Z and turns the separators into spaces."""
    blanked = "".join(separators)
    before = string.ascii_uppercase + blanked
    after = string.ascii_lowercase + " " * len(blanked)
    return bytes.maketrans(before.encode(), after.encode())


WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    c for c in map(chr, range(128)) if not c.isalnum()
)
NON_LETTER_SPLIT_TABLE = _build_translation_table(
    c for c in map(chr, range(128)) if not c.isalpha()
)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, so that each part exceeds the budget by one row at most."""
    cuts = [*find_run_starts((np.cumsum(sizes) - sizes) // budget), len(batch)]
    return (batch.slice(start, stop - start) for start, stop in pairwise(cuts))


def release_memory() -> None:
    """Give freed memory back to the system; the allocators would keep it for the worker's life."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(
    batches: Batches, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The rows in parts of about that much ``text``, so that memory ignores the batch size."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy() + 64, max_bytes
        )
    release_memory()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the offsets between which each text lies."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... anew for each of some consecutive runs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a value differs from the one before it."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets; 0 for an empty run."""
    filled = offsets[1:] > offsets[:-1]
    found = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow column whose rows are the values between each two offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """The words of some texts, with A-Z lower-cased. Text i has ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes = WHITESPACE_SPLIT_TABLE) -> "Words":
        """Split at the bytes that ``table`` turns into spaces."""
        raw, bounds = get_text_buffers(texts)
        data = raw.tobytes().translate(table)
        inside = np.frombuffer(data, np.uint8) != SPACE
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
        return cls(data, starts, lengths, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Each word as bytes."""
        bounds = sizes_to_offsets(self.lengths).astype(np.int32)
        letters = self.data.translate(None, b" ")
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)

    def eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Up to eight bytes from each start as a number."""
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return windows[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        hashes = splitmix64(self.eight_bytes(self.starts, self.lengths))
        long = np.flatnonzero(self.lengths > 8)
        pieces = (self.lengths[long] - 1) // 8
        word = np.repeat(long, pieces)
        skipped = 8 * positions_within_runs(pieces) + 8
        rest = self.eight_bytes(
            self.starts[word] + skipped, self.lengths[word] - skipped
        )
        placed = splitmix64(splitmix64(rest) + skipped.astype(np.uint64) * GOLDEN_RATIO)
        hashes[long] += run_sums(placed, sizes_to_offsets(pieces))
        return hashes + self.lengths.astype(np.uint64) * GOLDEN_RATIO
