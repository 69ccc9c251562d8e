"""Toxicity classifier trained with non-negative positive-unlabelled learning (Kiryo et al., 2017).

No negative labels are required. The risk on non-toxic text is estimated as the risk on unlabelled
text minus the contribution of its toxic fraction, the class prior. That estimate only turns
negative through overfitting, so it is clamped at zero, where it contributes no gradient.

The classifier is linear in binary term features: words, and their stems (fixed-length prefixes),
which generalise to other word forms. Second and third occurrences are separate terms, so a word
that also appears occasionally in non-toxic text can still be predictive when repeated. Weights are
non-negative, so adding non-toxic text to a document cannot lower its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.hashing import splitmix64
from riskframe.llm.documents import (
    select_batched_texts,
    bounded_sample,
    join_sample_texts,
)
from riskframe.llm.scratch import materialize
from riskframe.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Batches,
    Words,
    iter_text_chunks,
    to_list_array,
    positions_within_runs,
    find_run_starts,
    run_sums,
)

STEM_LENGTHS = (4, 5, 6, 7)
MAX_OCCURRENCES = 3

# A term is the hash of a word or stem, with its zero-based occurrence index stored in these bits.
_OCCURRENCE_BITS = 0b11

# Minimum log-likelihood ratio in favour of the positive examples for a term to become a feature.
MIN_EVIDENCE = 4.0

# Odds of toxicity for a text with no matching terms, relative to the prior odds of the corpus.
BLANK_ODDS = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds of toxicity is the bias plus the weights of a text's terms."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1. Empty texts get the minimum score."""

        def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                term_ids = _lookup_term_ids(chunk["text"], self.terms)
                weights = self.weights[term_ids.values.to_numpy()]
                score = _sigmoid(
                    self.bias + run_sums(weights, term_ids.offsets.to_numpy())
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": score})

        return select_batched_texts(docs).mapInArrow(
            predict, "doc_id long, score double"
        )


@dataclass(frozen=True)
class PositiveUnlabelledLearner:
    """Trains a :class:`ToxicityModel` with the given hyperparameters.

    Training uses hash samples of at most ``max_confirmed`` toxic and ``max_unlabelled`` unlabelled
    documents, and selects the ``max_terms`` terms with the highest log-likelihood ratio. The L2
    ``penalty`` is stronger for terms with a lower ratio. Each step drops a ``dropout`` fraction of
    a text's terms, so that toxic terms that usually co-occur are also detected individually.
    """

    max_confirmed: int = 10_000
    max_unlabelled: int = 30_000
    max_terms: int = 4096
    penalty: float = 4.0
    dropout: float = 0.5
    steps: int = 200
    rate: float = 0.3
    seed: int = 0

    def fit(
        self, docs: DataFrame, positive_ids: DataFrame, prior: float
    ) -> ToxicityModel:
        """Fit a model from the ``doc_id`` of toxic documents and the corpus's toxic fraction.

        IDs with no matching document are ignored. With no positives, every text scores the prior.
        """
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        sample_df = self._sample(docs, positive_ids)
        num_toxic, num_unlabelled = sample_df.agg(
            F.sum("toxic"), F.sum("unlabelled")
        ).first()
        if not num_toxic:
            return ToxicityModel(pa.array([], pa.int64()), np.zeros(0), _logit(prior))
        vocabulary = self._choose_terms(
            sample_df, num_toxic / (num_toxic + num_unlabelled)
        )
        terms = vocabulary["term"].combine_chunks()

        def featurize(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                term_ids = _lookup_term_ids(chunk["text"], terms)
                yield chunk.drop_columns("text").append_column("terms", term_ids)

        schema = "doc_id long, toxic long, unlabelled long, terms array<int>"
        examples = sample_df.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
        penalties = (
            self.penalty * prior / num_toxic / vocabulary["evidence"].to_numpy() ** 3
        )
        bias = _logit(prior) + float(np.log(BLANK_ODDS))
        return ToxicityModel(
            terms, self.minimise_risk(examples, prior, bias, penalties), bias
        )

    def minimise_risk(
        self, examples: pa.Table, prior: float, bias: float, penalties: np.ndarray
    ) -> np.ndarray:
        """Minimise the non-negative PU risk with sigmoid loss using Adam and return the weights."""
        doc_terms = examples["terms"].combine_chunks()
        doc_indices = pc.list_parent_indices(doc_terms).to_numpy()
        term_ids = doc_terms.values.to_numpy()
        toxic = examples["toxic"].to_numpy()
        unlabelled = examples["unlabelled"].to_numpy()
        pos_weights = prior * toxic / toxic.sum()
        neg_weights = unlabelled / unlabelled.sum() - pos_weights
        weights, first_moment, second_moment = np.zeros((3, len(penalties)))
        rng = np.random.default_rng(self.seed)
        for step in range(1, self.steps + 1):
            keep_mask = rng.random(len(term_ids)) >= self.dropout
            probs = _sigmoid(
                bias
                + np.bincount(doc_indices, keep_mask * weights[term_ids], len(examples))
            )
            loss_weights = (neg_weights if neg_weights @ probs > 0 else 0) - pos_weights
            term_grads = keep_mask * (loss_weights * probs * (1 - probs))[doc_indices]
            gradient = (
                np.bincount(term_ids, term_grads, len(weights)) + penalties * weights
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
            )
            weights = np.maximum(
                weights - self.rate * (1 - (step - 1) / self.steps) * direction, 0
            )
        return weights

    def _sample(self, docs: DataFrame, positive_ids: DataFrame) -> DataFrame:
        """Sample texts, with 0/1 columns for membership in the toxic and unlabelled samples."""

        def sample_ids(df: DataFrame, limit: int, toxic: int) -> DataFrame:
            ids = bounded_sample(
                df.select(F.col("doc_id").cast("long")).dropna(), limit
            )
            return ids.withColumns(
                {"toxic": F.lit(toxic), "unlabelled": F.lit(1 - toxic)}
            )

        ids_df = sample_ids(positive_ids, self.max_confirmed, 1).union(
            sample_ids(docs, self.max_unlabelled, 0)
        )
        labels_df = ids_df.groupBy("doc_id").agg(
            *(F.sum(c).alias(c) for c in ("toxic", "unlabelled"))
        )
        return materialize(join_sample_texts(docs, labels_df))

    def _choose_terms(self, sample_df: DataFrame, toxic_fraction: float) -> pa.Table:
        """Select the top terms overrepresented in toxic text, ranked by log-likelihood ratio."""
        counts_df = (
            sample_df.mapInArrow(
                _count_terms, "term long, toxic double, unlabelled double"
            )
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
        )
        toxic = F.col("toxic")
        unlabelled = F.col("unlabelled") + 1
        term_toxic_fraction = toxic / (toxic + unlabelled)
        llr = toxic * F.log(term_toxic_fraction / toxic_fraction)
        llr += unlabelled * F.log((1 - term_toxic_fraction) / (1 - toxic_fraction))
        candidates_df = counts_df.where(term_toxic_fraction > toxic_fraction).select(
            "term", llr.alias("evidence")
        )
        ranked_df = candidates_df.where(f"evidence >= {MIN_EVIDENCE}").orderBy(
            F.desc("evidence"), "term"
        )
        return ranked_df.limit(self.max_terms).toArrow()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _encode_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and stem."""
    words = Words.split(texts, PUNCTUATION_SPLIT_TABLE)
    doc_indices = [words.owners()]
    hashes = [words.hashes()]
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(words.lengths >= length)
        doc_indices.append(doc_indices[0][word_indices])
        hashes.append(
            splitmix64(words.eight_bytes(words.starts[word_indices], np.array(length)))
        )
    return (
        np.concatenate(doc_indices),
        np.concatenate(hashes).view(np.int64) & ~_OCCURRENCE_BITS,
    )


def _extract_occurrence_terms(
    doc_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return document indices and terms, sorted by document.

    Only the first ``MAX_OCCURRENCES`` occurrences of each hash in a document are kept.
    """
    encoded = pa.array(hashes).dictionary_encode()
    pairs = np.sort(doc_indices << 32 | encoded.indices.to_numpy())
    occurrence_indices = positions_within_runs(
        np.diff(np.r_[find_run_starts(pairs), len(pairs)])
    )
    within_limit = occurrence_indices < MAX_OCCURRENCES
    pairs = pairs[within_limit]
    occurrence_indices = occurrence_indices[within_limit]
    return pairs >> 32, pa.array(
        encoded.dictionary.to_numpy()[pairs.astype(np.int32)] | occurrence_indices
    )


def _lookup_term_ids(texts: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    """Return the vocabulary indices of the terms in each text."""
    doc_indices, hashes = _encode_words_and_stems(texts)
    matches = np.flatnonzero(
        pc.is_in(hashes, pa.array(vocabulary.to_numpy() & ~_OCCURRENCE_BITS))
    )
    doc_indices, terms = _extract_occurrence_terms(
        doc_indices[matches], hashes[matches]
    )
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    pairs = np.sort(doc_indices[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    return to_list_array(
        pairs.astype(np.int32), np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    )


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2 << 20):
        doc_indices, terms = _extract_occurrence_terms(
            *_encode_words_and_stems(chunk["text"])
        )
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        counts = {
            label: np.bincount(term_ids, chunk[label].to_numpy()[doc_indices]).astype(
                float
            )
            for label in ("toxic", "unlabelled")
        }
        yield pa.record_batch({"term": encoded.dictionary, **counts})
