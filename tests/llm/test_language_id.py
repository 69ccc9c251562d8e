import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from riskframe.llm import jobs
from riskframe.llm.language_id import LanguageIdentifier
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, make_corpus, generate_text


def reference_code_length(training_texts, text, order):
    """Return the code length in bits under byte-level PPM (escape method C, with exclusion)."""

    def get_context_byte_pairs(document):
        data = (" " * order + document + " ").encode()
        return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]

    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair for document in training_texts for pair in get_context_byte_pairs(document)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    training = {
        "aa": [generate_text(1, 90), generate_text(2, 40)],
        "bb": [generate_text(3, 70, ("ßu", "ré", "ka", "st"))],
    }
    docs = make_corpus(
        spark, [(0, text, lang) for lang, texts in training.items() for text in texts]
    )
    texts = [generate_text(4, 30), "k", "qé ßuka stré zzz"]
    actual = LanguageIdentifier.fit(docs, order).code_lengths(pa.array(texts))
    expected = [
        reference_code_length(samples, text, order)
        for text in texts
        for samples in training.values()
    ]
    assert actual.ravel() == pytest.approx(expected)


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out_df = (
        jobs.identify_languages(spark, data_dir).where("held_out").join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_handles_edge_case_rows(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS, clashing=True)
    identifier = LanguageIdentifier.fit(docs)
    predictions_df = identifier.identify(docs)
    assert row_multiset(
        predictions_df.where("score BETWEEN 0 AND 1"), "doc_id"
    ) == row_multiset(docs, "doc_id")
    assert {
        row.doc_id for row in predictions_df.where("lang_pred = 'und'").collect()
    } == {1, 2, 3, -8}
    identified_df = identifier.keep_identified(docs, min_score=0)
    assert (identified_df.columns, identified_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) - 4,
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = make_corpus(spark, [(1, "same words", "zz"), (2, "Same, words!", "aa")])
    predictions_df = LanguageIdentifier.fit(docs).identify(docs)
    assert row_multiset(predictions_df, "lang_pred", "score") == {("aa", 0.5): 2}


def test_empty_training_set_predicts_undetermined_language(spark):
    identifier = LanguageIdentifier.fit(make_corpus(spark, []))
    docs = make_corpus(spark, [(1, "word"), (2, "1")])
    assert identifier.identify(make_corpus(spark, [])).count() == 0
    assert row_multiset(identifier.identify(docs), "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert row_multiset(identifier.keep_identified(docs), "doc_id") == {(1,): 1}
