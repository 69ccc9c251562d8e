"""Vectorized byte-level byte-pair encoding (BPE) that applies merges to many words at once.

Each task collects the distinct words in a large block of documents and builds an inverted index
from mergeable token pairs to their positions. Merges are applied in rank order, each to all of its
positions in one step, and only pairs adjacent to a merged position are reindexed. No shuffle is
needed, and each word is encoded once per block regardless of its frequency.
"""

import base64
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import select_batched_texts
from riskframe.llm.words import (
    Batches,
    iter_text_chunks,
    to_list_array,
    sizes_to_offsets,
    positions_within_runs,
    release_memory,
    find_run_starts,
    split_batch,
    get_text_buffers,
)

# Pre-tokenization regex of the public 50k vocabularies. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_BOUNDARY, _ABSORBED, _NO_MERGE = -1, -2, -1


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer. Token ids are ranks; ``pairs`` lists every mergeable token pair."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Build a codec from a token-to-rank mapping, which must include every single byte."""
        merges = {
            (ranks[token[:i]] << 32) + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        merges[np.iinfo(np.int64).max] = _NO_MERGE
        pairs, pair_ranks = np.array(sorted(merges.items())).T.copy()
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        token_bytes = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(token_bytes, byte_ids, pairs, pair_ranks.astype(np.int32), pattern)

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a file with a Base64 token and rank per line (default: the 50k file in TOKENIZER_DIR)."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as ranks_file:
            entries = [line.split() for line in ranks_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(t): int(rank) for t, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_indices, word_counts = self._distinct_words(texts)
        release_memory()
        word_tokens = _MergeState(self, words).run()
        release_memory()
        tokens = word_tokens.take(word_indices)
        return to_list_array(
            tokens.values, tokens.offsets.to_numpy()[sizes_to_offsets(word_counts)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, preserving NULLs. Unknown ids raise an error."""
        offsets = ids.offsets.to_numpy()
        token_bytes = self.spellings.take(ids.values[offsets[0] : offsets[-1]])
        decoded = pc.binary_join(to_list_array(token_bytes, offsets - offsets[0]), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair, or ``_NO_MERGE`` if it is not mergeable."""
        pair_keys = (left.astype(np.int64) << 32) + right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NO_MERGE
        )

    def _distinct_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, list[int]]:
        """Return the distinct words, the word index of each occurrence, and word counts per text."""
        split_words = regex.compile(self.pattern).findall
        word_to_index = defaultdict(count().__next__)
        word_indices = array("i")
        word_counts = []
        for text in texts:
            words = split_words(text.as_py())
            word_indices.extend(map(word_to_index.__getitem__, words))
            word_counts.append(len(words))
        return (
            pa.array(list(word_to_index), pa.binary()),
            np.asarray(word_indices),
            word_counts,
        )


class _MergeState:
    """A doubly linked list of the tokens of many words, with an inverted index of mergeable pairs."""

    def __init__(self, codec: BytePairCodec, words: pa.Array):
        data, offsets = get_text_buffers(words)
        self.codec = codec
        self.tokens = np.insert(codec.byte_ids[data], offsets, _BOUNDARY)
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pending = np.full(len(positions), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for chunk in np.array_split(positions[:-1], len(positions) // (1 << 18) + 1):
            self._enter(chunk)

    def run(self) -> pa.ListArray:
        """Apply all pending merges, lowest rank first, and return the token ids of each word."""
        while self.due:
            rank = heapq.heappop(self.due)
            candidates = np.concatenate(self.index.pop(rank))
            valid_positions = candidates[self.pending[candidates] == rank]
            if len(valid_positions):
                self._merge(np.sort(valid_positions), rank)
            if self.due and self.due[0] < rank:
                raise ValueError(
                    f"token {self.due[0]} is ranked before its part {rank}"
                )
        tokens = self.tokens[self.tokens != _ABSORBED]
        boundaries = np.flatnonzero(tokens == _BOUNDARY)
        return to_list_array(
            tokens[tokens != _BOUNDARY], boundaries - np.arange(len(boundaries))
        )

    def _merge(self, left: np.ndarray, rank: int) -> None:
        overlaps = self.after[left[:-1]] == left[1:]
        if overlaps.any():
            # Pairs overlap in a run such as "aaaaa", so merge every other one, starting from the left.
            run_lengths = np.diff(np.flatnonzero(np.r_[True, ~overlaps, True]))
            left = left[positions_within_runs(run_lengths) % 2 == 0]
        right = self.after[left]
        successors = self.after[right]
        self.tokens[left], self.tokens[right], self.pending[right] = (
            rank,
            _ABSORBED,
            _NO_MERGE,
        )
        self.after[left], self.before[successors] = successors, left
        predecessors = self.before[left]
        self._enter(
            np.concatenate([left, predecessors[self.tokens[predecessors] != rank]])
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Earlier entries for them become stale."""
        ranks = self.codec.merge_ranks(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.pending[positions] = ranks
        mergeable = np.flatnonzero(ranks != _NO_MERGE)
        order = mergeable[ranks[mergeable].argsort()]
        positions, ranks = positions[order], ranks[order]
        starts = find_run_starts(ranks)
        spans = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), spans):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start:stop])


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    decode: bool = False,
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``token_ids``, plus ``decoded`` bytes if ``decode`` is set.

    No special tokens are added. Empty text yields no ids, and invalid UTF-8 is encoded as U+FFFD.
    ``block_bytes`` sets how much text is encoded at once; it affects task memory, not the result.
    """

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_chunks(batches, block_bytes):
            ids = codec.encode(block["text"])
            encoded = [pa.record_batch({"doc_id": block["doc_id"], "token_ids": ids})]
            yield from _with_decoded(encoded, codec) if decode else encoded

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if decode else ""
    )
    sanitized_df = select_batched_texts(docs).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return sanitized_df.mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes."""

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns("token_ids") for batch in _with_decoded(batches, codec)
        )

    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), "token_ids")
    return tokens_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def _with_decoded(batches: Batches, codec: BytePairCodec) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(
            batch, np.diff(batch["token_ids"].offsets.to_numpy()), 1 << 19
        ):
            yield chunk.append_column("decoded", codec.decode(chunk["token_ids"]))
