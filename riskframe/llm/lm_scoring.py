"""Document scoring with a maximum-entropy language model trained on a corpus.

Text is tokenized into words, with A-Z lowercased, followed by an end-of-text token. The most
frequent tokens get dedicated symbols. All others are hashed to shared symbols by prefix and suffix,
and split their symbol's probability in proportion to their add-one smoothed counts. This keeps the
model size fixed, while the token count table, which grows with the corpus, stays distributed.

Training uses iterative parameter mixing (McDonald et al., 2010): each shard runs gradient descent
from the same weights, and the updates are averaged. Sharding depends only on the data and updates
are summed as integers, so the model is reproducible on any cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.hashing import splitmix64
from riskframe.llm.documents import select_batched_texts, row_key, text_or_empty
from riskframe.llm.maxent import FAN_OUT, NUM_SYMBOLS, MaxEntropy, Sequences
from riskframe.llm.scratch import materialize, release_shuffles
from riskframe.llm.words import (
    Batches,
    Words,
    iter_text_chunks,
    to_list_array,
    sizes_to_offsets,
    run_sums,
)
from riskframe.operators import partials

DEDICATED_SYMBOLS = NUM_SYMBOLS // 2

# Quantization step for weight updates, which are transferred as 16-bit integers.
_WEIGHT_UNIT = 2.0**-11


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens and their counts, plus the total smoothed count of each symbol."""

    frequent: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, token_counts: DataFrame, top_k: int) -> "Vocabulary":
        """Build a vocabulary from the token count table, keeping the ``top_k`` most frequent."""
        total = 0
        distinct = 0
        masses = np.r_[
            np.zeros(DEDICATED_SYMBOLS), np.ones(NUM_SYMBOLS - DEDICATED_SYMBOLS)
        ]
        for row in (
            token_counts.groupBy("symbol").agg(F.sum("seen"), F.count("*")).collect()
        ):
            total = total + row[1]
            distinct = distinct + row[2]
            masses[row.symbol] += row[1] + row[2]
        candidates = token_counts.where(
            F.col("seen") >= _min_count_threshold(token_counts, top_k)
        )
        top_tokens = candidates.orderBy(F.desc("seen"), "token").limit(top_k).toArrow()
        top_counts = top_tokens["seen"].to_numpy()
        dedicated_masses = top_counts[:DEDICATED_SYMBOLS] + 1
        masses[: len(dedicated_masses)] = dedicated_masses
        np.subtract.at(
            masses,
            top_tokens["symbol"].to_numpy()[:DEDICATED_SYMBOLS],
            dedicated_masses,
        )
        return cls(
            top_tokens["token"].combine_chunks(), top_counts, masses, total, distinct
        )

    def look_up(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its index in ``frequent`` (-1 if absent)."""
        vocab_indices = (
            pc.index_in(tokens.spellings(), self.frequent).fill_null(-1).to_numpy()
        )
        symbols = vocab_indices.astype(int)
        shared_indices = np.flatnonzero(
            (vocab_indices < 0) | (vocab_indices >= DEDICATED_SYMBOLS)
        )
        symbols[shared_indices] = _rare_token_symbols(tokens, shared_indices)
        return symbols, vocab_indices


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy model together with the token counts of its training corpus."""

    counts: DataFrame
    vocabulary: Vocabulary
    model: MaxEntropy

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        num_rounds: int = 2,
        shard_tokens: int = 3_000_000,
        learning_rate: float = 0.25,
        row_bits: int = 13,
        broadcast_tokens: int = 1 << 17,
    ) -> "LanguageModel":
        """Train for one epoch, split into ``num_rounds`` rounds of averaging the shards' weights.

        Counts for the ``broadcast_tokens`` most frequent tokens are sent to every task, and the
        rest are looked up with a join. This setting affects the query plan but not the scores.
        """
        token_counts = materialize(
            select_batched_texts(docs)
            .mapInArrow(_count_tokens, "token binary, symbol long, seen long")
            .groupBy("token", "symbol")
            .agg(F.sum("seen").alias("seen"))
        )
        vocabulary = Vocabulary.of(
            token_counts, max(broadcast_tokens, DEDICATED_SYMBOLS)
        )
        model = MaxEntropy.unigram(vocabulary.masses, row_bits)
        num_shards = vocabulary.total // (num_rounds * shard_tokens) + 1
        keyed_df = docs.select(text_or_empty().alias("text"), row_key().alias("key"))
        for round_idx in range(num_rounds):
            release_shuffles(docs.sparkSession)
            sharded_df = (
                keyed_df.where(F.pmod("key", F.lit(num_rounds)) == round_idx)
                .repartitionById(num_shards, F.hash("key"))
                .sortWithinPartitions("key")
            )
            update = _average_weight_updates(
                sharded_df,
                num_shards,
                vocabulary,
                model,
                learning_rate / (round_idx + 1),
            )
            model = replace(model, weights=model.weights + update)
        release_shuffles(docs.sparkSession)
        return cls(token_counts, vocabulary, model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

        Scores are log10 probabilities of the whole text: ``base_score`` under an add-one unigram
        model and ``score`` under the trained model. An empty text consists of just the end-of-text
        token. Out-of-vocabulary tokens have a count of 0.
        """
        vocabulary, model = self.vocabulary, self.model
        schema = """doc_id long, n_tokens long, log_counts double, log_rest double,
            rare array<binary>"""
        partial_scores = select_batched_texts(docs).mapInArrow(
            lambda batches: _score_texts(batches, vocabulary, model), schema
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_stats = (
            partial_scores.select("row", F.explode("rare").alias("token"))
            .join(self.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("seen") + 1)).alias("log_found"),
            )
        )
        n_tokens = F.col("n_tokens")
        log_counts = F.col("log_counts") + F.zeroifnull("log_found")
        log_normalizer = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
        return (
            partial_scores.withColumn("rare", F.size("rare"))
            .join(rare_stats, "row", "left")
            .select(
                "doc_id",
                n_tokens,
                (n_tokens - F.col("rare") + F.zeroifnull("found")).alias("n_known"),
                F.lit(vocabulary.total).cast("long").alias("train_tokens"),
                (log_counts - n_tokens * log_normalizer).alias("base_score"),
                (log_counts + F.col("log_rest")).alias("score"),
            )
        )


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append an empty string as the end-of-text token."""
    words = Words.split(texts)
    starts, lengths = (
        np.insert(a, words.offsets[1:], 0) for a in (words.starts, words.lengths)
    )
    return Words(words.data, starts, lengths, sizes_to_offsets(words.counts + 1))


def _rare_token_symbols(tokens: Words, indices: np.ndarray) -> np.ndarray:
    """Hash the tokens at ``indices`` to shared symbols.

    The first two bytes determine the class, and the last two determine the member within it.
    """
    starts = tokens.starts[indices]
    lengths = tokens.lengths[indices]
    affix_len = np.minimum(lengths, 2)
    class_ids = splitmix64(tokens.eight_bytes(starts, affix_len)) % (
        (NUM_SYMBOLS - DEDICATED_SYMBOLS) // FAN_OUT
    )
    member_ids = (
        splitmix64(tokens.eight_bytes(starts + lengths - affix_len, affix_len))
        % FAN_OUT
    )
    return (DEDICATED_SYMBOLS + class_ids * FAN_OUT + member_ids).astype(np.int64)


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 8 << 20):
        tokens = _tokenize(chunk["text"])
        encoded = tokens.spellings().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        occurrence_indices = np.zeros(len(encoded.dictionary), int)
        occurrence_indices[token_ids] = np.arange(len(token_ids))
        symbols = _rare_token_symbols(tokens, occurrence_indices)
        counts = np.bincount(token_ids)
        yield pa.record_batch(
            {"token": encoded.dictionary, "symbol": symbols, "seen": counts}
        )


def _min_count_threshold(token_counts: DataFrame, top_k: int) -> int:
    """Return the largest power of two that at least ``top_k`` token counts reach, or 1 if none."""
    histogram = token_counts.groupBy(F.length(F.bin("seen"))).count().collect()
    for bit_length, num_tokens in sorted(histogram, reverse=True):
        top_k -= num_tokens
        if top_k <= 0:
            return 1 << (bit_length - 1)
    return 1


def _average_weight_updates(
    sharded_df: DataFrame,
    num_shards: int,
    vocabulary: Vocabulary,
    model: MaxEntropy,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition from the same initial weights and return the mean weight update."""
    dedicated_vocab = replace(
        vocabulary, frequent=vocabulary.frequent[:DEDICATED_SYMBOLS]
    )

    def iter_sequences(batches: Batches) -> Iterator[Sequences]:
        for chunk in iter_text_chunks(batches):
            tokens = _tokenize(chunk["text"])
            yield dedicated_vocab.look_up(tokens)[0], tokens.counts

    def train_partition(batches: Batches) -> list[np.ndarray]:
        quantized = np.rint(
            model.descend(iter_sequences(batches), learning_rate) / _WEIGHT_UNIT
        )
        return [
            quantized.clip(-32767, 32767)
            .astype(np.int16)
            .reshape(-1, *quantized.shape[2:])
        ]

    aggregation = partials.Aggregation(
        measure=enumerate,
        merge=lambda a, b: np.add(a, b, dtype=np.int64),
        finish=lambda _, quantized: (quantized * (_WEIGHT_UNIT / num_shards)).astype(
            np.float32
        ),
        state_bytes=2 * model.weights.size,
    )
    (table_updates,) = partials.collect(
        sharded_df, train_partition, aggregation, partitions=num_shards
    )
    update = np.zeros_like(model.weights)
    for table_idx, table_update in table_updates.items():
        update[divmod(table_idx, update.shape[1])] = table_update
    return update


def _score_texts(
    batches: Batches, vocabulary: Vocabulary, model: MaxEntropy
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores that omit rare-token counts, listing those tokens for a later join."""
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    log_masses = np.log10(np.maximum(vocabulary.masses, 1))
    for chunk in iter_text_chunks(batches, 2 << 20):
        tokens = _tokenize(chunk["text"])
        symbols, vocab_indices = vocabulary.look_up(tokens)
        log_rest = model.log_chances(symbols, tokens.counts) - log_masses[symbols]
        is_rare = vocab_indices < 0
        rare_offsets = sizes_to_offsets(run_sums(is_rare, tokens.offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.counts,
                "log_counts": run_sums(log_counts[vocab_indices], tokens.offsets),
                "log_rest": run_sums(log_rest, tokens.offsets),
                "rare": to_list_array(tokens.spellings().filter(is_rare), rare_offsets),
            }
        )
