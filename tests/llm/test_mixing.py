import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm import jobs
from riskframe.llm.mixing import Mixture, allocate_capped_targets
from riskframe.llm.splitting_tree import allocate_shard_quotas, sample_hypergeometric
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_corpus,
    generate_text,
    split_words,
)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert allocate_capped_targets([10, 100, 90, 0], [3, 1, 2, 3], 1.5, 2) == [
        20,
        100,
        180,
        0,
    ]
    assert allocate_capped_targets([10, 10], [1, 0], 5, 2) == [20, 0]


def test_samples_follow_hypergeometric_distribution(spark):
    counts = row_multiset(
        spark.range(20_000).selectExpr(
            f"{sample_hypergeometric('7L', '12L', '8L', 'id')} AS k"
        )
    )
    for k in range(9):
        probability = math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8)
        assert counts[(k,)] / 20_000 == pytest.approx(
            probability, abs=0.012 * bool(probability)
        )


@pytest.mark.parametrize("shards", [1, 5, 300])
def test_shard_allocation_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = [100_000, 0, 1, 777, 5000]
    source_offsets = [0] * len(quotas)
    shard_sizes = Counter()
    for allocation in (
        allocate_shard_quotas(spark, quotas, shards, seed=3).orderBy("first").collect()
    ):
        assert allocation.first == source_offsets[allocation.source_no]
        source_offsets[allocation.source_no] += allocation.blocks
        shard_sizes[allocation.shard] += allocation.blocks
    assert source_offsets == quotas and sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_each_source_is_within_half_a_document_of_its_target(spark, data_dir):
    result_df = jobs.mix_sources(spark, data_dir)
    by_source = defaultdict(list)
    for row in result_df.collect():
        by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size)
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(r.taken for r in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
    first_rows = [rows[0] for rows in by_source.values()]
    assert sum(r.target for r in first_rows) == pytest.approx(
        1.5 * sum(r.source_size for r in first_rows)
    )


def test_shards_match_plan_and_source_proportions_regardless_of_partitioning(spark):
    docs = make_corpus(
        spark, [(i, generate_text(i, 10), "en", "aab"[i % 3]) for i in range(3000)]
    )
    settings = {"volume": 1.2, "max_passes": 3, "shard_words": 6000, "block_words": 40}
    mix, repartitioned_mix = (
        Mixture.plan(docs.repartition(n), lambda _: [1, 3], **settings) for n in (2, 9)
    )
    sharded_df = mix.apply(docs).select(
        "doc_id", F.spark_partition_id().alias("shard"), "source"
    )
    assert row_multiset(sharded_df, "doc_id", "shard") == row_multiset(
        repartitioned_mix.usage().select("doc_id", F.explode("shards"))
    )
    shard_stats = (
        sharded_df.groupBy("shard")
        .agg(F.count("*"), F.expr("avg(int(source = 'b'))"))
        .collect()
    )
    assert [(n, fraction) for _, n, fraction in shard_stats] == [
        pytest.approx((600, 0.75), rel=0.2)
    ] * 6


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "wordless", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    docs = make_corpus(spark, rows, clashing=True)
    mix = jobs.plan_training_mix(docs)
    usage_df, mixed_df = mix.usage(), mix.apply(docs)
    assert row_multiset(usage_df, "doc_id", "size") == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert mixed_df.columns == docs.columns
    sampled_word_count = sum(row.taken for row in usage_df.collect())
    assert (
        sum(len(split_words(row.text)) for row in mixed_df.collect())
        == sampled_word_count
    )
