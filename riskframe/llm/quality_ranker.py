"""Learn document quality from pairwise preferences with the Bradley-Terry model (1952).

A document's strength is linear in its text features, and the probability that one document is
preferred to another is the logistic function of their difference in strength. Preferences do not
identify an intercept, so the decision threshold is set at a quantile of the corpus's strengths.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import NotConvergedError
from riskframe.functions.hashing import GOLDEN_RATIO, splitmix64
from riskframe.llm.documents import (
    select_batched_texts,
    bounded_sample,
    join_sample_texts,
)
from riskframe.llm.scratch import materialize
from riskframe.llm.words import (
    Batches,
    Words,
    iter_text_chunks,
    to_list_array,
    find_run_starts,
    run_sums,
    get_text_buffers,
)

# Byte classes whose relative frequency in a text is a feature. All other bytes form one more class.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    *(char.encode() for char in string.punctuation),
)
REPEAT_WIDTHS = (1, 2, 3, 5)
NUM_FEATURES = len(BYTE_CLASSES) + 1 + len(REPEAT_WIDTHS) + 4

# Bin width of the strength histogram. The outermost bins are open-ended.
BIN_WIDTH = 1 / 256
MAX_BIN = 1 << 16


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Compute byte class, repetition, word length and word count features for each text."""
    data, offsets = get_text_buffers(column)
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(BYTE_CLASSES) + 1
    for class_id, members in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(members)] = class_id
    sizes = np.diff(offsets)
    flat_indices = (
        np.repeat(np.arange(len(column)) * num_classes, sizes) + byte_to_class[data]
    )
    byte_counts = np.bincount(
        flat_indices, minlength=len(column) * num_classes
    ).reshape(-1, num_classes)

    words = Words.split(column)
    hashes = words.hashes()
    text_indices = words.owners()
    adjacent_repeats = text_indices[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    word_counts = [
        *(
            _count_repeated_ngrams(hashes, text_indices, n, len(column))
            for n in REPEAT_WIDTHS
        ),
        np.bincount(adjacent_repeats, minlength=len(column)),
        run_sums(words.lengths <= 3, words.offsets),
        run_sums(words.lengths > 20, words.offsets),
    ]
    # Smooth the denominators to avoid extreme ratios for very short texts.
    byte_ratios = np.sqrt(byte_counts / (sizes[:, None] + 50))
    word_ratios = np.column_stack(word_counts) / (words.counts[:, None] + 10)
    return np.column_stack([byte_ratios, word_ratios, np.log1p(words.counts) / 10])


def _count_repeated_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, n: int, num_texts: int
) -> np.ndarray:
    """Count, for each text, the word n-grams that duplicate an earlier one in the same text."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(n):
        ngram_hashes = ngram_hashes * GOLDEN_RATIO + hashes[shift : shift + num_ngrams]
    keys = (
        text_indices[:num_ngrams].astype(np.uint64) << 44
        | splitmix64(ngram_hashes) >> 20
    )
    keys = np.sort(keys[text_indices[:num_ngrams] == text_indices[n - 1 :]])
    repeat_text_indices = np.delete(keys, find_run_starts(keys)) >> 44
    return np.bincount(repeat_text_indices.astype(np.int64), minlength=num_texts)


def build_preference_pairs(
    labels: DataFrame, max_examples: int = 10_000, pairs_per_doc: int = 4, seed: int = 0
) -> DataFrame:
    """Build (``better_id``, ``worse_id``) pairs from documents with ``label`` 1 and 0.

    Uses at most ``max_examples`` documents per label, each in at least ``pairs_per_doc`` pairs.
    """
    label_dfs = (
        labels.where(F.col("label") == label).select("doc_id").dropna()
        for label in (1, 0)
    )
    ids_by_label = [
        bounded_sample(df, max_examples).toArrow()[0].to_numpy() for df in label_dfs
    ]
    num_pairs = (
        pairs_per_doc * max(map(len, ids_by_label))
        if all(map(len, ids_by_label))
        else 0
    )
    rng = np.random.default_rng(seed)
    better_ids, worse_ids = (
        rng.permutation(np.resize(ids, num_pairs)) for ids in ids_by_label
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"better_id": better_ids, "worse_id": worse_ids})
    )


def fit_pairwise_logistic(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularized logistic regression to winner-minus-loser features by Newton's method."""
    weights = np.zeros(differences.shape[1])
    ridge = penalty * max(len(differences), 1)
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (differences.T * (error_probs * (1 - error_probs))) @ differences
        neg_gradient = differences.T @ error_probs - ridge * weights
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), neg_gradient)
        weights += step
        if np.abs(step).max() < 1e-9:
            return weights
    raise NotConvergedError("the ranking did not converge; raise the penalty")


@dataclass(frozen=True)
class Ranker:
    """A linear model of document strength, with one weight per text feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 50_000,
        penalty: float = 1e-4,
    ) -> "Ranker":
        """Fit on a hash sample of at most ``max_pairs`` (``better_id``, ``worse_id``) pairs.

        Pairs that reference a missing document are skipped. With no pairs, all strengths are 0.
        """

        def featurize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                offsets = np.arange(len(chunk) + 1) * NUM_FEATURES
                features = to_list_array(
                    extract_text_features(chunk["text"]).ravel(), offsets
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "features": features})

        sample_df = bounded_sample(
            preferences.select("better_id", "worse_id").dropna(), max_pairs
        )
        pairs = np.column_stack([ids.to_numpy() for ids in sample_df.toArrow().columns])
        doc_ids_df = docs.sparkSession.createDataFrame(
            pa.table({"doc_id": np.unique(pairs)})
        )
        schema = "doc_id long, features array<double>"
        feature_table = (
            join_sample_texts(docs, doc_ids_df)
            .mapInArrow(featurize_batches, schema)
            .toArrow()
            .sort_by("doc_id")
        )
        ids = feature_table["doc_id"].to_numpy()
        features = (
            feature_table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
        )
        better_idx, worse_idx = np.searchsorted(
            ids, pairs[np.isin(pairs, ids).all(axis=1)]
        ).T
        return cls(
            fit_pairwise_logistic(features[better_idx] - features[worse_idx], penalty)
        )

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``strength`` for every row."""

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                strength = (extract_text_features(chunk["text"]) * self.weights).sum(
                    axis=1
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "strength": strength})

        return select_batched_texts(docs).mapInArrow(
            score_batches, "doc_id long, strength double"
        )


@dataclass(frozen=True)
class Quantiles:
    """Thresholds between non-empty bins, each with its quantile and misclassification count."""

    cuts: np.ndarray
    shares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, strengths_df: DataFrame, labels: DataFrame) -> "Quantiles":
        """Compute quantiles from a histogram of all documents, including unlabeled ones."""
        mean_labels_df = labels.groupBy("doc_id").agg(F.avg("label").alias("good"))
        bin_index = F.greatest(F.floor(F.col("strength") / BIN_WIDTH), F.lit(-MAX_BIN))
        histogram_df = (
            strengths_df.join(mean_labels_df, "doc_id", "left")
            .groupBy(F.least(bin_index, F.lit(MAX_BIN)).alias("cell"))
            .agg(F.count("*"), F.sum("good"), F.sum(1 - F.col("good")))
        )
        histogram = np.nan_to_num(
            np.array(sorted(histogram_df.collect()) or [(0, 1, 0, 0)], float)
        )
        bin_centers = (histogram[:, 0] + 0.5) * BIN_WIDTH
        thresholds = np.r_[
            bin_centers[0] - 1,
            (bin_centers[:-1] + bin_centers[1:]) / 2,
            bin_centers[-1] + 1,
        ]
        cum_docs, cum_positives, cum_negatives = np.vstack(
            [np.zeros(3), histogram[:, 1:].cumsum(axis=0)]
        ).T
        return cls(
            thresholds,
            cum_docs / cum_docs[-1],
            cum_positives + cum_negatives[-1] - cum_negatives,
        )

    def separating_share(self) -> float:
        """Return the quantile with the fewest errors; ties go to the most central threshold."""
        best_indices = np.flatnonzero(self.errors == self.errors.min())
        midpoint = (self.cuts[best_indices[0]] + self.cuts[best_indices[-1]]) / 2
        return float(
            self.shares[
                best_indices[np.abs(self.cuts[best_indices] - midpoint).argmin()]
            ]
        )

    def at(self, share: float) -> float:
        """Return the strength threshold whose quantile is closest to ``share``."""
        return float(self.cuts[np.abs(self.shares - share).argmin()])


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Train on ``doc_id`` and ``label``; return ``doc_id``, ``strength`` and a 0 to 1 ``score``.

    The lowest-ranked ``drop_share`` of the corpus scores below ``pass_mark``; ties stay on the same
    side of the threshold. ``drop_share`` defaults to the fraction that best matches the labels, or
    0 if there are none. NULL labels are ignored. Empty texts are scored like any other.
    """
    ranker = Ranker.fit(docs, build_preference_pairs(labels))
    strengths_df = materialize(ranker.strengths(docs))
    quantiles = Quantiles.of(strengths_df, labels)
    threshold = quantiles.at(
        quantiles.separating_share() if drop_share is None else drop_share
    )
    log_odds = F.col("strength") - threshold + math.log(pass_mark / (1 - pass_mark))
    return strengths_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
