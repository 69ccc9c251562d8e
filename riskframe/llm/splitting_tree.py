"""Allocate exact block counts to shards as a uniform shuffle would, using only the counts.

The root of a binary tree holds each source's block quota. Each node assigns a multivariate
hypergeometric sample of its blocks to the left half of its shards and the remainder to the right.
Each level is one Spark SQL projection, and all sampling is hash-based, so it is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import INFINITY, let_binding, create_literal_df

_RUNS_TYPE = "array<struct<source_no: int, first: bigint, blocks: bigint>>"

# Number of tree levels between repartitions of the nodes across the cluster.
_LEVELS_PER_STAGE = 8


def sample_hypergeometric(successes: str, pool: str, draws: str, seed: str) -> str:
    """Build SQL that samples the number of successes in ``draws`` from ``pool`` without replacement.

    Uses the Gumbel-max trick: select the outcome with the largest log-probability plus Gumbel noise.
    Outcomes far from the mean are skipped; by Hoeffding's bound, their total probability is < 1e-21.
    """
    mean = f"{draws} * ({successes} / {pool})"
    max_deviation = f"5 * sqrt(least({successes}, {draws}))"
    low = (
        f"greatest(0L, {draws} + {successes} - {pool}, floor({mean} - {max_deviation}))"
    )
    high = f"least({successes}, {draws}, ceil({mean} + {max_deviation}))"
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {float(1 << 52)}D"
    )
    pmf_ratio = f"({successes} - k) / (k + 1) * ({draws} - k) / ({pool} - {successes} - {draws} + k + 1)"
    next_state = f"""named_struct(
        'log_chance', race.log_chance + ln({pmf_ratio}),
        'best', greatest(race.best, noisy),
        'winner', IF(noisy > race.best, k, race.winner))"""
    return f"""aggregate(
        sequence({low}, {high}),
        named_struct('log_chance', 0D, 'best', -{INFINITY}, 'winner', 0L),
        (race, k) -> {let_binding("noisy", f"race.log_chance - ln(-ln({uniform}))", next_state)},
        race -> race.winner)"""


def allocate_shard_quotas(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Return a slot range (start ``first``, length ``blocks``) per ``shard`` and ``source_no``.

    A source's ranges cover its quota exactly once, and shard sizes differ by at most one block.
    """
    blocks_per_shard, remainder = divmod(sum(quotas), num_shards)

    def capacity_sql(low: str, high: str) -> str:
        return f"({high} - {low}) * {blocks_per_shard}L + least({high}, {remainder}) - least({low}, {remainder})"

    sample_sql = sample_hypergeometric(
        "run.blocks", "urn.pool", "urn.draws", f"{seed}L, low, high, run"
    )
    next_state = """named_struct(
        'pool', urn.pool - run.blocks,
        'draws', urn.draws - n,
        'picks', array_append(urn.picks, n))"""
    left_counts = f"""aggregate(
        runs,
        named_struct('pool', {capacity_sql("low", "high")}, 'draws', {capacity_sql("low", "middle")},
                     'picks', CAST(array() AS array<bigint>)),
        (urn, run) -> {let_binding("n", sample_sql, next_state)},
        urn -> urn.picks)"""
    left_child = _child_node_struct("low", "middle", "run.first", "n")
    right_child = _child_node_struct(
        "middle", "high", "run.first + n", "run.blocks - n"
    )

    runs = [
        {"source_no": i, "first": 0, "blocks": n} for i, n in enumerate(quotas) if n
    ]
    nodes_df = create_literal_df(
        spark, [(0, num_shards, runs)], f"low bigint, high bigint, runs {_RUNS_TYPE}"
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes_df = (
            nodes_df.selectExpr("*", "(low + high + 1) div 2 AS middle")
            .selectExpr(
                f"inline({let_binding('picks', left_counts, f'array({left_child}, {right_child})')})"
            )
            .where("low < high")
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                spark.sparkContext.defaultParallelism, "low"
            )
    return nodes_df.selectExpr("int(low) AS shard", "inline(runs)")


def _child_node_struct(low: str, high: str, first_slot: str, num_blocks: str) -> str:
    run = f"named_struct('source_no', run.source_no, 'first', {first_slot}, 'blocks', {num_blocks})"
    runs = f"filter(zip_with(runs, picks, (run, n) -> {run}), run -> run.blocks > 0)"
    return f"named_struct('low', {low}, 'high', {high}, 'runs', {runs})"
