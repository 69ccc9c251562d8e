import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from riskframe.llm import jobs, maxent
from riskframe.llm.lm_scoring import LanguageModel
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    lower,
    generate_text,
    split_words,
)


def tokens(text):
    return [*split_words(lower(text)), None]


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(0)
    model = maxent.MaxEntropy.unigram(rng.random(maxent.NUM_SYMBOLS), row_bits=4)
    return replace(
        model, weights=rng.normal(0, 0.3, model.weights.shape).astype(np.float32)
    )


def test_token_counts_and_base_scores_match_reference(spark):
    training_rows = [*EDGE_CASE_ROWS, (20, generate_text(5, 500))]
    rows = [*training_rows, (21, "never seen " + generate_text(6, 300))]
    model = LanguageModel.fit(
        make_corpus(spark, training_rows, clashing=True), broadcast_tokens=600
    )
    vocab = Counter(token for row in training_rows for token in tokens(row[1]))
    assert len(vocab) > 2000

    def compute_expected_row(doc_id, text, *_):
        counts = [vocab[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (vocab.total() + len(vocab) + 1))
            for count in counts
        )
        return (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            vocab.total(),
            round(base_score, 4),
        )

    scored_rows = model.score(make_corpus(spark, rows, clashing=True)).collect()
    actual = Counter((*row[:4], round(row.base_score, 4)) for row in scored_rows)
    assert actual == Counter(compute_expected_row(*row) for row in rows)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_next_symbol_probabilities_sum_to_one(random_model):
    sequences = np.array(
        [(5, 900, 17, next_symbol) for next_symbol in range(maxent.NUM_SYMBOLS)]
    )
    log_probs = random_model.log_chances(sequences.ravel(), np.full(len(sequences), 4))
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_small_gradient_step_increases_likelihood(random_model):
    symbols = np.random.default_rng(1).integers(0, maxent.NUM_SYMBOLS, 300)
    lengths = np.array([100, 200])
    weight_delta = random_model.descend([(symbols, lengths)], rate=0.01)
    updated = replace(random_model, weights=random_model.weights + weight_delta)
    assert (
        updated.log_chances(symbols, lengths).sum()
        > random_model.log_chances(symbols, lengths).sum()
    )


@pytest.mark.parametrize("size", [1, 63, 64, 1000])
def test_sum_by_row_matches_numpy_add_at(size):
    rng = np.random.default_rng(size)
    expected = np.zeros((16, 3))
    values = rng.normal(size=(size, 3))
    row_indices = rng.integers(0, 16, size)
    np.add.at(expected, row_indices, values)
    np.testing.assert_allclose(
        maxent.sum_by_row(values, row_indices, 16), expected, atol=1e-12
    )


def test_model_learns_word_order_and_skip_grams(spark):
    def make_skip_gram_text(seed, closing_tokens):
        fillers = generate_text(seed, 100).split()
        pair_ids = (len(filler) % 4 // 2 for filler in fillers)
        return " ".join(
            f"{'xy'[idx]} {filler} {closing_tokens[idx]}"
            for idx, filler in zip(pair_ids, fillers)
        )

    model = LanguageModel.fit(
        make_corpus(spark, [(i, make_skip_gram_text(i, "pq")) for i in range(150)])
    )
    held_out_df = make_corpus(
        spark, [(0, make_skip_gram_text(-1, "pq")), (1, make_skip_gram_text(-1, "qp"))]
    )
    correct, swapped = sorted(model.score(held_out_df).collect())
    assert correct.score > swapped.score + 50
    assert correct.score > correct.base_score + 50


def test_model_is_independent_of_partitioning(spark):
    docs = make_corpus(spark, [(i, generate_text(i, 200)) for i in range(60)])
    baseline, repartitioned = (
        LanguageModel.fit(docs.repartition(n), shard_tokens=2000) for n in (1, 11)
    )
    assert baseline.model.weights.any()
    assert np.array_equal(baseline.model.weights, repartitioned.model.weights)


def test_model_fit_on_empty_corpus_has_zero_counts_and_finite_scores(spark):
    model = LanguageModel.fit(make_corpus(spark, []))
    assert model.score(make_corpus(spark, [])).count() == 0
    (row,) = model.score(make_corpus(spark, [(1, "a b")])).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and math.isfinite(row.score)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = jobs.score_documents(spark, data_dir).where("held_out")
    gain, count = held_out_df.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "count(*)"
    ).first()
    assert count > 100 and gain > 0.15
