import random
from collections import Counter
from itertools import combinations

import pytest

from riskframe.llm import duckdb_sql, jobs, shingles
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard import JaccardJoin
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_corpus,
    lower,
    generate_text,
    split_words,
)


def groups_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def word_shingles(text, width=5):
    words = split_words(lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, width=5, percent=75):
    shingle_sets = [word_shingles(row[1], width) for row in rows]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    )
    expected = Counter()
    for idx, component in groups_of(range(len(rows)), edges).items():
        root = min(component, key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i))
        expected[
            rows[idx][0],
            len(shingle_sets[idx]),
            rows[root][0],
            len(component),
            idx == root,
        ] += 1
    return expected


def found(spark, rows, **settings):
    docs = make_corpus(spark, rows, clashing=True)
    return row_multiset(JaccardJoin(**settings).components(docs).drop("row_key"))


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng.random(), rng.randint(0, 2)
        ).split()
    return " ".join(words)


def test_near_duplicate_job_matches_duckdb(spark, data_dir, duck):
    expected = Counter(duck.sql(duckdb_sql.NEAR_DUPLICATE_GROUPS_SQL).fetchall())
    assert row_multiset(jobs.group_near_copies(spark, data_dir)) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    assert found(spark, rows) == brute_force_similar_pairs(rows)


@pytest.mark.parametrize("settings", [{}, {"width": 2, "percent": 60}])
def test_transitive_and_near_threshold_pairs_match_brute_force(spark, settings):
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    texts = [
        generate_text(i, rng.choice([1, 4, 5, 6, 9, 20, 60, 150])) for i in range(40)
    ]
    texts += [
        f"{generate_text(-i, rng.randint(5, 40))} {passage}" for i in range(1, 40)
    ]
    for _ in range(400):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(0, 4)))
    texts += [generate_text("exactly three quarters", length) for length in (7, 8)]
    texts += [generate_text("just under", length) for length in (78, 103)]
    rows = list(enumerate(texts))
    assert found(spark, rows, **settings) == brute_force_similar_pairs(rows, **settings)


def test_each_edge_between_distinct_shingle_sets_is_emitted_once(spark):
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(i % 4, 100), rng, rng.randint(0, 3))
        for i in range(200)
    ]
    shingle_sets = [word_shingles(text) for text in texts]
    membership_df, edges_df = JaccardJoin().links(make_corpus(spark, enumerate(texts)))
    class_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    assert row_multiset(membership_df, "doc_id", "class.doc_id") == Counter(
        enumerate(class_ids)
    )
    expected = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(class_ids)), 2)
    )
    actual = [
        (*sorted([a.doc_id, b.doc_id]), similarity)
        for a, b, similarity in edges_df.collect()
    ]
    assert sorted(actual) == [edge for edge in expected if edge[2] >= 0.75]


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    original = generate_text("original", 150)
    candidate_counts = []
    rows = [(i, apply_random_edits(original, rng, i % 5)) for i in range(900)]
    original_verified = JaccardJoin._verified

    def spy_verified(self, candidates, shingle_sets):
        candidate_counts.append(candidates.count())
        return original_verified(self, candidates, shingle_sets)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    assert found(spark, rows) == brute_force_similar_pairs(rows)
    assert sum(candidate_counts) < 10 * len(rows)


def test_hash_range_count_scales_with_corpus_without_changing_results(
    spark, monkeypatch
):
    rng = random.Random(4)
    rows = [
        (i, apply_random_edits(generate_text(i % 20, 80), rng, i % 3))
        for i in range(50)
    ]
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_RANGE", 10)
    assert 10 * shingles.choose_num_hash_ranges(make_corpus(spark, rows)) >= sum(
        len(text) for _, text in rows
    )
    assert found(spark, rows) == brute_force_similar_pairs(rows)


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((399, leaf) for leaf in range(300, 399))]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labels_df = connected_components(edges_df, links_per_task=100)
    roots = {
        node: min(component) for node, component in groups_of(range(400), edges).items()
    }
    assert row_multiset(labels_df) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )
