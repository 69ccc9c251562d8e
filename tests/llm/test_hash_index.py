import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import duckdb_sql, jobs
from riskframe.llm.documents import filter_documents
from riskframe.llm.hash_index import Directory, HashIndex, exact_copies
from tests.llm.samples import EDGE_CASE_ROWS, row_multiset, make_corpus, lower

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_dedup_results(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0))
    ):
        ids_by_text[lower(text)].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    )


def test_exact_dedup_job_matches_duckdb(spark, data_dir, duck):
    expected = Counter(duck.sql(duckdb_sql.EXACT_DUPLICATES_SQL).fetchall())
    assert row_multiset(jobs.find_exact_copies(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (30, "É"), (31, "é")], []], ids=["odd", "empty"]
)
def test_exact_dedup_handles_edge_cases(spark, rows):
    assert row_multiset(
        exact_copies(make_corpus(spark, rows, clashing=True)), *COLUMNS
    ) == reference_dedup_results(rows)


@pytest.mark.parametrize("key_bits", [3, 63])
def test_incremental_batches_split_buckets_and_resolve_hash_collisions(
    spark, tmp_path, key_bits
):
    rows = [(i, "hot" if i % 3 == 0 else f"Text {i % 170}") for i in range(600)]
    index = HashIndex(spark, str(tmp_path / "index"), capacity=6, key_bits=key_bits)
    assert row_multiset(
        index.add(make_corpus(spark, rows[:6])).verdicts(), *COLUMNS
    ) == reference_dedup_results(rows[:6])
    assert index.directory().depth == 0
    for batch in (rows[6:590], rows[590:]):
        index.add(make_corpus(spark, batch))
    assert row_multiset(index.verdicts(), *COLUMNS) == reference_dedup_results(rows)

    buckets_df = spark.read.parquet(str(tmp_path / "index/000003/buckets"))
    file_stats_df = buckets_df.groupBy("_metadata.file_name").agg(
        F.countDistinct("key"), F.countDistinct(index.directory().bucket())
    )
    assert file_stats_df.count() > 1
    assert all(
        num_keys <= 6 and num_buckets == 1
        for _, num_keys, num_buckets in file_stats_df.collect()
    )


def test_directory_splits_only_overflowing_buckets():
    directory = Directory([0], [0]).split_overfull(
        np.array([1, 0, 1, 0, 1, 1, 4, 3]), capacity=4
    )
    assert directory == Directory(slots=[0, 0, 0, 0, 1, 1, 2, 3], depths=[1, 2, 3, 3])


def test_filter_removes_duplicates_and_preserves_columns(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS, clashing=True)
    deduplicated_df = filter_documents(docs, exact_copies)
    assert deduplicated_df.columns == docs.columns
    distinct_texts = {lower(row[1]) for row in EDGE_CASE_ROWS}
    assert sorted(lower(row.text) for row in deduplicated_df.collect()) == sorted(
        distinct_texts
    )
