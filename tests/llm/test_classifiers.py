import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import jobs
from riskframe.llm.documents import bounded_sample
from riskframe.llm.quality_ranker import (
    Ranker,
    classify_quality,
    fit_pairwise_logistic,
    extract_text_features,
)
from riskframe.llm.toxicity import PositiveUnlabelledLearner
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, make_corpus, generate_text

# Synthetic data: every fifth text is corrupted with symbols; every tenth has a mock insult.
QUALITY_ROWS = [
    (i, generate_text(i, 80).replace(" ", " " if i % 5 else "$$ "))
    for i in range(100, 300)
]
TOXICITY_ROWS = [
    (i, generate_text(i, 80) + ("" if i % 10 else " Grumpkin!"))
    for i in range(100, 500)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def holdout_confusion_counts(spark, data_dir, predictions_df, label_col):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return row_multiset(
        predictions_df.where("held_out").join(labels_df, "doc_id"),
        label_col,
        "predicted",
    )


def test_quality_classifier_is_accurate_on_holdout(spark, data_dir):
    counts = holdout_confusion_counts(
        spark, data_dir, jobs.rank_quality(spark, data_dir), "quality"
    )
    assert counts[0, 0] > 5 and counts[0, 1] + counts[1, 0] <= 0.02 * counts.total()


def test_toxicity_classifier_detects_toxic_documents_in_holdout(spark, data_dir):
    counts = holdout_confusion_counts(
        spark, data_dir, jobs.detect_toxicity(spark, data_dir), "toxic"
    )
    assert counts[1, 1] > counts[1, 0] and counts[0, 1] <= 0.03 * counts[0, 0]


def test_pairwise_logistic_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_preferred = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = fit_pairwise_logistic(
        np.where(first_preferred[:, None], differences, -differences), 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_text_features_are_independent_of_batching():
    texts = ["a b a b a", "", "b a b", "a a", " ", "x"]
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched_features)


def test_ranker_learns_from_explicit_preferences(spark):
    pairs = [(i + 1, i) for i in range(100, 200, 5)] + [(101, 9999), (None, 100)]
    preferences_df = spark.createDataFrame(pairs, "better_id long, worse_id long")
    docs = make_corpus(spark, QUALITY_ROWS)
    lowest_ranked = (
        Ranker.fit(docs, preferences_df).strengths(docs).orderBy("strength").take(40)
    )
    assert all(row.doc_id % 5 == 0 for row in lowest_ranked)


def test_drop_share_controls_fraction_below_threshold(spark):
    labels_df = labels(spark, [(i, int(i % 5 > 0)) for i in range(100, 150)])
    scored_df = classify_quality(
        make_corpus(spark, QUALITY_ROWS), labels_df, drop_share=0.5, pass_mark=0.3
    )
    assert scored_df.where("score < 0.3").count() == pytest.approx(100, abs=6)


def test_quality_classifier_handles_edge_cases(spark):
    label_rows = [(i, int(i % 5 > 0)) for i in range(100, 150)] + [
        (7, 1),
        (7, 0),
        (2, None),
        (None, 1),
    ]
    docs = make_corpus(spark, QUALITY_ROWS + EDGE_CASE_ROWS, clashing=True)
    scored_df = classify_quality(docs, labels(spark, label_rows))
    assert row_multiset(
        scored_df.where("score BETWEEN 0 AND 1"), "doc_id"
    ) == row_multiset(docs, "doc_id")
    assert (
        scored_df.where("doc_id >= 100 AND (score >= 0.5) = (doc_id % 5 > 0)").count()
        == 200
    )


@pytest.mark.parametrize(
    "rows,label,passed", [(9, None, 9), (9, 1, 9), (9, 0, 0), (0, 1, 0)]
)
def test_quality_classifier_without_preference_pairs(spark, rows, label, passed):
    scored_df = classify_quality(
        make_corpus(spark, QUALITY_ROWS[:rows]), labels(spark, [(100, label)])
    )
    assert (scored_df.count(), scored_df.where("score >= 0.5").count()) == (
        rows,
        passed,
    )


def test_detects_unlabelled_and_padded_toxic_documents(spark):
    padded_row = (1000, f"{generate_text(0, 50_000)} grumpkins")
    docs = make_corpus(
        spark, [*TOXICITY_ROWS, *EDGE_CASE_ROWS, padded_row], clashing=True
    )
    positives_df = labels(
        spark, [(i, 1) for i in (*range(100, 250, 10), 100, None, 9999)]
    )
    scored_df = (
        PositiveUnlabelledLearner().fit(docs, positives_df, prior=0.1).score(docs)
    )
    assert row_multiset(
        scored_df.where("score BETWEEN 0 AND 1"), "doc_id"
    ) == row_multiset(docs, "doc_id")
    flagged_ids = {row.doc_id for row in scored_df.where("score > 0.3").collect()}
    assert flagged_ids == {*range(100, 500, 10), 1000}


def test_flags_repeated_term_but_not_single_occurrence(spark):
    # Synthetic data: every tenth text repeats a term that appears once in half of all texts.
    term_counts = {i: i % 2 if i % 10 else 3 for i in range(100, 500)}
    docs = make_corpus(
        spark,
        [(i, generate_text(i, 80) + " turnip" * n) for i, n in term_counts.items()],
    )
    positives_df = labels(spark, [(i, 1) for i in range(100, 300, 10)])
    model, repartitioned_model = (
        PositiveUnlabelledLearner().fit(docs.repartition(n), positives_df, 0.1)
        for n in (1, 5)
    )
    flagged_ids = {
        row.doc_id for row in model.score(docs).where("score > 0.3").collect()
    }
    assert flagged_ids == set(range(100, 500, 10))
    assert np.array_equal(model.weights, repartitioned_model.weights)


@pytest.mark.parametrize("rows", [TOXICITY_ROWS[:5], []], ids=["some", "empty"])
def test_scores_default_to_prior_without_positive_examples(spark, rows):
    docs = make_corpus(spark, rows)
    scored_df = (
        PositiveUnlabelledLearner().fit(docs, labels(spark, []), prior=0.2).score(docs)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.2] * len(rows)
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample, repartitioned_sample = (
        row_multiset(bounded_sample(spark.range(5000, numPartitions=n), 50))
        for n in (1, 7)
    )
    assert sample == repartitioned_sample and sample.total() == 50
