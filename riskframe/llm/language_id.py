"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusion). The predicted language is
the one whose static tree encodes the text in the fewest bits. Case, digits and punctuation carry
little signal, so text is lowercased and each run of non-letter ASCII characters becomes one space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.sql import create_literal_df
from riskframe.llm.documents import select_batched_texts, unit_hash
from riskframe.llm.words import (
    NON_LETTER_SPLIT_TABLE,
    SPACE,
    Batches,
    iter_text_chunks,
    sizes_to_offsets,
    run_sums,
    get_text_buffers,
)
from riskframe.session import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_ORDER = 6


class NgramLevel(NamedTuple):
    """Statistics for all contexts of one length.

    An n-gram packs a context and the next byte into an integer, with the next byte least
    significant.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, with levels ordered from the empty context to the longest."""

    levels: list[NgramLevel]

    @classmethod
    def from_counts(
        cls, top_order_ngrams: np.ndarray, ngram_counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build all levels from the counts of the highest-order n-grams.

        After an escape, bytes observed in a context are excluded from its parent. The bits saved
        depend only on the context, so they are subtracted from its escape cost up front.
        """
        levels = []
        parent_ngrams = np.zeros(1, np.int64)
        parent_probs = np.array([1 / 256])
        for length in range(order + 1):
            ngrams, ngram_idx = np.unique(
                _last_bytes(top_order_ngrams, length + 1), return_inverse=True
            )
            contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
            counts = np.bincount(ngram_idx, ngram_counts)
            escapes = np.bincount(context_idx)
            totals = np.bincount(context_idx, counts) + escapes
            excluded_probs = parent_probs[
                np.searchsorted(parent_ngrams, _last_bytes(ngrams, length))
            ]
            escape_bits = np.log2(
                totals / escapes * (1 - np.bincount(context_idx, excluded_probs))
            )
            parent_ngrams = ngrams
            parent_probs = counts / totals[context_idx]
            levels.append(
                NgramLevel(ngrams, -np.log2(parent_probs), contexts, escape_bits)
            )
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            matched, indices = _search_sorted_keys(level.grams, suffixes)
            bits[pending[matched]] += level.gram_bits[indices]
            pending = pending[~matched]
            escaped, indices = _search_sorted_keys(
                level.contexts, suffixes[~matched] >> 8
            )
            bits[pending[escaped]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        sample_size: int = 5000,
        max_grams: int = 2_000_000,
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``lang`` and a ``text`` containing at least one letter.

        Languages with more than ``sample_size`` rows are downsampled by hash to about that many
        whole texts. To bound the model size, ``max_grams`` is split evenly across languages and
        each keeps its most frequent n-grams. Fails if there are over ``MAX_LANGUAGES`` languages.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
        labelled_df = docs.select(
            "doc_id", "text", F.col("lang").cast("string")
        ).dropna(subset="lang")
        lang_counts = collect_bounded(
            labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
        fractions = [(lang, sample_size / num_docs) for lang, num_docs in lang_counts]
        rates_df = F.broadcast(
            create_literal_df(docs.sparkSession, fractions, "lang string, rate double")
        )
        sample_df = _select_valid_utf8_texts(labelled_df, "lang").join(rates_df, "lang")
        sample_df = sample_df.where(unit_hash("doc_id", "text") < F.col("rate")).select(
            "lang", "text"
        )
        ngram_counts = (
            sample_df.mapInArrow(
                lambda b: _count_ngrams(b, order), "lang string, gram long, seen long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("seen").alias("seen"))
        )
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("seen"), "gram")
        )
        max_per_lang = max(max_grams // max(len(lang_counts), 1), 1)
        top_ngrams = (
            ngram_counts.withColumn("place", rank)
            .where(F.col("place") <= max_per_lang)
            .toArrow()
        )
        trees = {}
        for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
            lang_ngrams = top_ngrams.filter(pc.field("lang") == lang)
            ngrams = lang_ngrams["gram"].to_numpy()
            counts = lang_ngrams["seen"].to_numpy()
            trees[lang] = ContextTree.from_counts(ngrams, counts, order)
        return cls(trees, order)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its posterior ``score`` and code length in ``bits``.

        Texts with no letters get ``und`` with score 0, as do all texts if the model is empty. Ties
        are broken by language name.
        """

        def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, 2 << 20):
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], **self._predict(chunk["text"])}
                )

        schema = "doc_id long, lang_pred string, score double, bits double"
        return _select_valid_utf8_texts(docs).mapInArrow(predict, schema)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose top language scores at least ``min_score``, keeping all columns.

        An empty model has no basis for rejection, so it keeps every text that contains a letter.
        """

        @F.arrow_udf("boolean")
        def is_identified(texts: pa.Array) -> pa.Array:
            if not self.trees:
                return pa.array(_has_letter(texts))
            chunks = iter_text_chunks([pa.record_batch({"text": texts})], 2 << 20)
            scores = np.concatenate(
                [self._predict(chunk["text"])["score"] for chunk in chunks]
            )
            return pa.array((scores > 0) & (scores >= min_score))

        return docs.where(
            is_identified(F.make_valid_utf8(F.coalesce("text", F.lit(""))))
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix of code lengths in bits.

        N-grams are deduplicated first, so each is looked up only once per tree.
        """
        ngrams, offsets = _extract_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        inverse = inverse[encoded.indices.to_numpy()]
        bits = (
            tree.code_lengths(unique_ngrams)[inverse] for tree in self.trees.values()
        )
        return np.column_stack([run_sums(byte_bits, offsets) for byte_bits in bits])

    def _predict(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        is_identifiable = _has_letter(texts) & bool(self.trees)
        languages = pa.array([*self.trees, UNDETERMINED])
        return {
            "lang_pred": languages.take(
                np.where(is_identifiable, bits.argmin(axis=1), len(self.trees))
            ),
            "score": is_identifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits": pa.array(min_bits, mask=~is_identifiable),
        }


def _select_valid_utf8_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return select_batched_texts(docs, *extra_cols).withColumn(
        "text", F.make_valid_utf8("text")
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _search_sorted_keys(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``wanted`` values found in sorted ``keys``, and their indices there."""
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[indices] == wanted
    return found, indices[found]


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and per-text offsets. Texts are padded with spaces."""
    raw_bytes, offsets = get_text_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    symbols = np.frombuffer(
        raw_bytes.tobytes().translate(NON_LETTER_SPLIT_TABLE), np.uint8
    )
    keep_mask = symbols != SPACE
    keep_mask[1:] |= symbols[:-1] != SPACE
    symbols = symbols[keep_mask]
    offsets = sizes_to_offsets(run_sums(keep_mask, offsets))
    ngrams = symbols.astype(np.int64)
    for lag in range(1, order + 1):
        symbols = np.roll(symbols, 1)
        symbols[offsets[offsets < len(symbols)]] = SPACE
        ngrams |= np.left_shift(symbols, 8 * lag, dtype=np.int64)
    return ngrams, offsets


def _count_ngrams(batches: Batches, order: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2 << 20):
        chunk = chunk.filter(_has_letter(chunk["text"]))
        for lang in chunk["lang"].unique():
            lang_texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            ngrams, counts = (
                pa.array(_extract_byte_ngrams(lang_texts, order)[0])
                .value_counts()
                .flatten()
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(counts)), "gram": ngrams, "seen": counts}
            )
