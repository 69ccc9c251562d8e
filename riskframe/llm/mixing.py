"""Mix sources to target weights and produce shuffled shards of similar size, using only Spark SQL.

Each document is hashed to a sampling key in [0, 1), the ``ticket`` column. A source reaches its
target through zero or more full passes over its documents plus a partial pass up to a cutoff key.
Equal-width key ranges divide each source into blocks. A splitting tree allocates exact per-source
block counts to the shards, a permutation selects the blocks, and each shard is shuffled locally.
"""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.sql import constant, create_literal_df
from riskframe.llm.documents import WORD_PATTERN, row_key, texts, unit_hash
from riskframe.llm.scratch import materialize
from riskframe.llm.splitting_tree import allocate_shard_quotas
from riskframe.operators.lookup import MAX_BROADCAST_KEYS
from riskframe.session import collect_bounded

MAX_SOURCES = 20_000

# The cutoff of a partial pass is first narrowed down to one of this many sampling key bins.
_HISTOGRAM_BINS = 4096

# Maps source names, sorted in code-point order with NULL last, to their weights.
SourceWeightFn = Callable[[list[str | None]], Sequence[float]]


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_passes: float
) -> list[Fraction]:
    """Split ``volume * sum(sizes)`` by weight, redistributing any excess over a source's cap."""
    caps = [Fraction(max_passes) * size for size in sizes]
    weights = [Fraction(weight) for weight in weights]
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight of 0 or more")
    targets = [Fraction(0)] * len(sizes)
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, w in enumerate(weights) if w), key=lambda i: caps[i] / weights[i]
    ):
        targets[i] = min(caps[i], remaining_words * weights[i] / remaining_weight)
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: document sizes, passes per source and block-to-shard assignments.

    NULL is treated as a regular source. Documents without words are never sampled. Rows with the
    same id and text share a sampling key, so they are sampled together. A source deviates from its
    target by at most half the word count of one sampling key. Having more than ``MAX_SOURCES``
    sources raises an error.
    """

    sized: DataFrame
    sources: DataFrame
    blocks: DataFrame
    shards: int
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: SourceWeightFn,
        volume: float = 1.0,
        max_passes: float = 1.0,
        shard_words: int = 4_000_000,
        block_words: int = 8192,
        seed: int = 0,
    ) -> "Mixture":
        """Plan a mix of ``volume`` times the corpus word count, within ``max_passes`` per text."""
        spark = docs.sparkSession
        word_count = (
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
        )
        doc_sizes_df = materialize(
            texts(docs, _source_column()).select(
                "doc_id", "source", word_count, _sampling_key(seed)
            )
        )
        totals = collect_bounded(
            doc_sizes_df.groupBy("source").sum("size"), MAX_SOURCES, "sources"
        )
        totals.sort(key=lambda row: (row.source is None, row.source))
        names = [row[0] for row in totals]
        sizes = [row[1] for row in totals]
        targets = allocate_capped_targets(sizes, weight_fn(names), volume, max_passes)
        passes = [divmod(target, size or 1) for target, size in zip(targets, sizes)]
        cutoffs = _find_sampling_cutoffs(
            doc_sizes_df,
            {
                name: remainder
                for name, (_, remainder) in zip(names, passes)
                if remainder
            },
        )

        source_rows, quotas = [], []
        for i, name in enumerate(names):
            full_passes = passes[i][0]
            cutoff = cutoffs.get(name, 0.0)
            blocks_per_pass = -(-sizes[i] // block_words)
            source_rows.append(
                (
                    name,
                    i,
                    sizes[i],
                    float(targets[i]),
                    full_passes,
                    cutoff,
                    blocks_per_pass,
                )
            )
            quotas.append(
                full_passes * blocks_per_pass + math.ceil(cutoff * blocks_per_pass)
            )
        schema = """name string, source_no int, source_size long, target double,
            whole_passes int, stop double, blocks_per_pass long"""
        num_shards = max(math.ceil(sum(targets) / shard_words), 1)
        blocks_df = _assign_blocks_to_shards(spark, quotas, num_shards, seed)
        return cls(
            doc_sizes_df,
            create_literal_df(spark, source_rows, schema),
            blocks_df,
            num_shards,
            seed,
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size``, ``source_size``, ``target``, ``shards`` and words ``taken``."""
        keys_df = self.sized.where("size > 0").select("source", "ticket").distinct()
        shards = F.sort_array(F.collect_list("shard")).alias("shards")
        sampled_df = self._draw(keys_df).groupBy("source_no", "ticket").agg(shards)
        usage_df = _join_by_source(self.sized, self.sources).join(
            sampled_df, ["source_no", "ticket"], "left"
        )
        usage_df = usage_df.withColumn("shards", F.coalesce("shards", F.array()))
        sampled_words = (F.col("size") * F.size("shards")).alias("taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "shards"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Sample ``docs`` according to the plan, with one shuffled partition per shard."""
        non_empty_df = docs.where(F.col("text").rlike(WORD_PATTERN))
        sampled_df = self._draw(
            non_empty_df.select(
                _source_column(), _sampling_key(self.seed), F.struct("*").alias("row")
            )
        )
        keyed_df = sampled_df.select(
            "shard", F.xxhash64("ticket", "pass").alias("place"), "row"
        )
        partitioned_df = keyed_df.repartitionById(self.shards, "shard")
        return partitioned_df.sortWithinPartitions("place").select("row.*")

    def _draw(self, rows: DataFrame) -> DataFrame:
        """Emit each row once per pass that samples it, joined to its block's shard."""
        return (
            _join_by_source(rows, self.sources)
            .withColumn("pass", F.explode(F.sequence(F.lit(0), "whole_passes")))
            .where("pass < whole_passes OR ticket < stop")
            .withColumn(
                "block",
                F.expr("pass * blocks_per_pass + floor(ticket * blocks_per_pass)"),
            )
            .join(self.blocks, ["source_no", "block"])
        )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_key(seed: int) -> Column:
    return unit_hash(F.lit(seed), row_key()).alias("ticket")


def _join_by_source(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Broadcast join a lookup table with one row per ``name``, so at most ``MAX_SOURCES`` rows."""
    return rows.join(F.broadcast(lookup_df), F.col("source").eqNullSafe(F.col("name")))


def _find_sampling_cutoffs(
    doc_sizes_df: DataFrame, wanted: dict[str | None, Fraction]
) -> dict[str | None, float]:
    """Find each source's cutoff key, such that the word count below it is closest to ``wanted``."""

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("words")

    target_rows = [(name, float(word_count)) for name, word_count in wanted.items()]
    targets_df = create_literal_df(
        doc_sizes_df.sparkSession, target_rows, "name string, goal double"
    )
    binned_df = doc_sizes_df.withColumn(
        "cell", F.floor(F.col("ticket") * _HISTOGRAM_BINS)
    )
    total_words = F.sum("size").alias("words")
    cutoff_bins_df = (
        _join_by_source(
            binned_df.groupBy("source", "cell").agg(total_words), targets_df
        )
        .withColumn("rest", F.col("goal") - sum_preceding_words("cell"))
        .where("rest > 0 AND rest <= words")
        .selectExpr("name", "cell AS last_cell", "rest")
    )
    cutoffs_df = (
        _join_by_source(binned_df, cutoff_bins_df)
        .where("cell = last_cell")
        .groupBy("source", "cell", "rest", "ticket")
        .agg(total_words)
        .withColumn(
            "fits", sum_preceding_words("ticket") + F.col("words") / 2 <= F.col("rest")
        )
        .groupBy("source")
        .agg(F.expr(f"min(IF(fits, (cell + 1) / {_HISTOGRAM_BINS}, ticket))"))
    )
    return dict(cutoffs_df.collect())


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], shards: int, seed: int
) -> DataFrame:
    """Return ``source_no``, ``block`` and ``shard``. An affine permutation maps slots to blocks."""
    rng, permutations = random.Random(seed), []
    for quota in quotas:
        stride = rng.randint(1, max(quota, 1))
        while math.gcd(stride, quota) != 1:
            stride += 1
        permutations.append(
            {"stride": stride, "shift": rng.randint(0, quota), "quota": quota}
        )
    permutations_sql = constant(
        permutations, "array<struct<stride: decimal(19), shift: long, quota: long>>"
    )
    slots_df = allocate_shard_quotas(spark, quotas, shards, seed).selectExpr(
        "*",
        f"{permutations_sql}[source_no] AS own",
        "explode(sequence(first, first + blocks - 1)) AS slot",
    )
    block_sql = "bigint((slot * own.stride + own.shift) % own.quota) AS block"
    blocks_df = slots_df.selectExpr("source_no", block_sql, "shard")
    return blocks_df.hint("broadcast" if sum(quotas) <= MAX_BROADCAST_KEYS else "merge")
