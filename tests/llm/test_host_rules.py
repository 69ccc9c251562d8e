import random
from collections import Counter

import pytest

from riskframe.llm import duckdb_sql, jobs
from riskframe.llm.host_rules import apply_quality_rules, estimate_beta_prior
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_corpus,
    generate_text,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    chars = "".join(words)
    num_symbols = sum(char in "#*$%&|<>" for char in chars)
    return (
        doc_id,
        len(words),
        len(chars),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_duckdb(spark, data_dir, duck):
    actual = row_multiset(
        jobs.check_quality_rules(spark, data_dir), *COUNT_COLUMNS, "base_failed"
    )
    assert actual == Counter(duck.sql(duckdb_sql.TEXT_METRICS_SQL).fetchall())


def test_quality_rules_handle_edge_cases(spark):
    texts = ["a a a", "a a a a", "a b c A b c", "x y z | x y z <", "l\nl\r\nl\n \n \nl"]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 30)]
    result_df = apply_quality_rules(make_corpus(spark, rows, clashing=True))
    assert row_multiset(result_df, *COUNT_COLUMNS) == Counter(
        reference_counts(*row) for row in rows
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").count() == 0
    assert apply_quality_rules(make_corpus(spark, [])).count() == 0


def test_drops_passing_documents_from_low_quality_hosts_unless_sample_is_small(spark):
    hosts = [(f"site{i}.example", 40, 2 + i % 5) for i in range(30)]
    hosts += [("hot.example", 900, 90), ("https://WWW.spam.example/a?b", 40, 36)]
    hosts += [("small.example", 3, 2), (None, 10, 9)]
    rows = [
        (i, "short" if i < num_failures else generate_text(i, 60), "en", host)
        for host, num_docs, num_failures in hosts
        for i in range(num_docs)
    ]
    result_df = apply_quality_rules(make_corpus(spark, rows))
    assert result_df.count() == len(rows)
    assert row_multiset(result_df.where("NOT kept AND NOT base_failed"), "host") == {
        ("spam.example",): 4
    }


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(0)
    sizes = [rng.randint(1, 80) for _ in range(4000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    host_stats_df = spark.createDataFrame(hosts, "host_docs long, failures long")
    assert estimate_beta_prior(host_stats_df) == pytest.approx((2, 8), rel=0.12)
