from collections import Counter

import pytest

import corpus_pipeline
from riskframe.llm import mixing
from riskframe.llm.scratch import materialize
from riskframe.operators import lookup
from tests.llm.samples import EDGE_CASE_ROWS, make_corpus, generate_text


def ids_after_each_stage(spark, docs):
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    return ids_by_stage


@pytest.mark.parametrize("broadcast_keys", [lookup.MAX_BROADCAST_KEYS, 0])
def test_each_stage_removes_only_expected_documents(spark, monkeypatch, broadcast_keys):
    for module in (lookup, mixing):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", broadcast_keys)
    clean_rows = [
        (i, generate_text(i, 100), "en", "ab"[i % 2]) for i in range(100, 140)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1].upper(), "en", "a"),
        (201, clean_rows[1][1] + " more", "en", "a"),
    ]
    rows = [*EDGE_CASE_ROWS, *clean_rows, *duplicate_rows]
    ids_by_stage = ids_after_each_stage(spark, make_corpus(spark, rows, clashing=True))
    assert Counter(row[0] for row in rows) - ids_by_stage["language_id"] == Counter(
        [1, 2, 3, -8]
    )
    assert ids_by_stage["language_id"] - ids_by_stage["exact_dedup"] == Counter(
        [4, 7, None, 100]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter([201])
    assert ids_by_stage["mix_sources"] != ids_by_stage["near_dedup"]
    assert (
        ids_by_stage["mix_sources"]
        <= ids_by_stage["near_dedup"] + ids_by_stage["near_dedup"]
    )
    assert ids_by_stage["tokenize"] == ids_by_stage["mix_sources"]


def test_empty_input_produces_empty_output(spark):
    assert not any(ids_after_each_stage(spark, make_corpus(spark, [])).values())


def test_end_to_end_tokens_decode_to_source_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir).join(docs, "doc_id")
    assert result_df.where("decoded_sha256 != sha2(text, 256)").count() == 0
    assert result_df.count() == pytest.approx(1.35 * docs.count(), rel=0.1)
