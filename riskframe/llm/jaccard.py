"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global token ordering, two similar sets must share a token in their prefixes. Candidate
pairs are generated from the rarest-first prefixes and must also pass the prefix filters of other,
independent orderings before their full sets are compared (Rong et al., 2013).

Identical sets are deduplicated into one node. In a long posting list (the nodes that share a prefix
token), only a representative pivot node is compared with the others at first. Nodes that are
already connected are never compared again, so a large near-duplicate cluster needs a roughly linear
number of comparisons. All remaining candidates are eventually verified, so the connected components
match those of the full similarity graph.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import create_literal_df
from riskframe.llm.components import connected_components
from riskframe.llm.joins import salted_join
from riskframe.llm.scratch import materialize, release_shuffles
from riskframe.llm.shingles import Shingler, build_shingle_sets
from riskframe.operators.lookup import broadcast_if_small
from riskframe.session import get_parallelism

# A posting list is compared exhaustively once its unconnected pairs per node are within the
# allowance, which grows with each pass.
_FIRST_ALLOWANCE, _ALLOWANCE_GROWTH = 2, 128
_NODES_PER_TILE = 250


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``width``-word shingle sets are at least ``percent``% similar."""

    width: int = 5
    percent: int = 75
    orders: int = 3

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each row.

        A component's id is its smallest ``doc_id`` (NULLs last), and exactly one row with that id
        is kept. A text with no words never matches, not even an exact duplicate.
        """
        rows, classes, sets = self._prepare(docs)
        nonempty_rows = rows.where("digest IS NOT NULL")
        classes = materialize(_with_component(classes, self._connect(sets)))
        members = salted_join(
            nonempty_rows.drop("shingles"), classes, "digest", "copies", F.col("row")
        )
        members = materialize(members)
        sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key", "row")
        component_stats = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id"),
            F.count("*").alias("component_size"),
            F.min_by("row", sort_key).alias("keeper"),
        )
        component_stats = materialize(component_stats)
        joined_df = salted_join(
            members, component_stats, "component", "component_size", F.col("row")
        )
        doc_cols = ("doc_id", "row_key", "n_shingles")
        component_cols = ("component_id", "component_size", "row = keeper AS kept")
        return joined_df.selectExpr(*doc_cols, *component_cols).union(
            rows.where("digest IS NULL").selectExpr(*doc_cols, "doc_id", "1L", "true")
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's equivalence class, and all matching class pairs with ``similarity``.

        A class contains the rows with the same shingle set and is identified by the ``doc_id`` and
        ``row_key`` of one of them. The number of pairs is quadratic in the size of a near-duplicate
        cluster; use :meth:`components` if only the clusters are needed.
        """
        rows, classes, sets = self._prepare(docs)
        singleton_class = F.struct("doc_id", "row_key")
        nonempty_rows = rows.where("digest IS NOT NULL").drop("shingles")
        members = salted_join(nonempty_rows, classes, "digest", "copies", F.col("row"))
        singletons = rows.where("digest IS NULL").select(
            "doc_id", "n_shingles", singleton_class
        )
        pairs, _ = self._one_pass(self._postings(sets), sets, allowance=math.inf)
        for join_key, class_col in (("probe", "class_a"), ("target", "class_b")):
            pairs = pairs.join(
                classes.selectExpr(f"node AS {join_key}", f"class AS {class_col}"),
                join_key,
            )
        membership = members.select("doc_id", "n_shingles", "class").union(singletons)
        return membership, pairs.select("class_a", "class_b", "similarity")

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all rows, the classes of identical non-empty sets, and one set per class."""
        shingled_df = build_shingle_sets(docs, Shingler(self.width, self.percent))
        rows = materialize(
            shingled_df.withColumn("row", F.monotonically_increasing_id())
        )
        nonempty_rows = rows.where("digest IS NOT NULL")
        classes = materialize(
            nonempty_rows.groupBy("digest").agg(
                F.min("row").alias("node"),
                F.min(F.struct("doc_id", "row_key")).alias("class"),
                F.count("*").alias("copies"),
            )
        )
        nodes = nonempty_rows.selectExpr(
            "row AS node", "n_shingles AS size", "shingles"
        )
        distinct_nodes = nodes.join(
            broadcast_if_small(classes.select("node")), "node", "semi"
        )
        return rows, classes, self._ordered_sets(distinct_nodes)

    def _ordered_sets(self, nodes: DataFrame) -> DataFrame:
        """Compute each node's shared ``tokens`` and prefix per ordering (index 0 is rarest-first).

        Tokens unique to one node sort first in every ordering and cannot match, so only their count
        is stored.
        """
        occurrences = nodes.select("node", "size", F.explode("shingles").alias("token"))
        shared_tokens = materialize(
            occurrences.groupBy("token").count().where("count > 1")
        )
        release_shuffles(nodes.sparkSession)
        hash_orderings = [
            f"sort_array(transform(tokens, token -> xxhash64({order}, token)))"
            for order in range(1, self.orders)
        ]
        prefixes = (
            f"slice({order}, 1, size(tokens) - suffix)"
            for order in ["tokens", *hash_orderings]
        )
        return materialize(
            salted_join(occurrences, shared_tokens, "token", "count", F.col("node"))
            .groupBy("node", "size")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, token))).token AS tokens"
                ),
                F.expr("bit_xor(shiftleft(1L, int(token & 63))) AS parities"),
            )
            .withColumn("suffix", F.expr(f"int(({self.percent} * size - 1) div 100)"))
            .where("size(tokens) > suffix")
            .withColumn("alone", F.expr("size - size(tokens)"))
            .withColumn("prefixes", F.array(*map(F.expr, prefixes)))
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of the rarest-first prefix tokens.

        ``reach`` is the size of the largest set that can match, given the token's position.
        """
        max_overlap = "size - alone - position"
        return sets.selectExpr(
            "*", "posexplode(prefixes[0]) AS (position, token)"
        ).selectExpr(
            *("token", "node", "size", "alone", "parities", "node AS component"),
            f"({max_overlap}) * {100 + self.percent} div {self.percent} - size AS reach",
        )

    def _connect(self, sets: DataFrame) -> DataFrame:
        """Compute the connected components of the similarity graph."""
        postings = self._postings(sets)
        allowance = _FIRST_ALLOWANCE
        labels = create_literal_df(sets.sparkSession, [], "node long, component long")
        while True:
            edges, pending = self._one_pass(postings, sets, allowance)
            labels = connected_components(
                materialize(edges.drop("similarity")).union(labels)
            )
            if pending.isEmpty():
                return labels
            postings = materialize(_with_component(pending.drop("component"), labels))
            allowance *= _ALLOWANCE_GROWTH

    def _one_pass(
        self, postings: DataFrame, sets: DataFrame, allowance: float
    ) -> tuple[DataFrame, DataFrame]:
        """Run one pass and return the matching pairs and the postings deferred to the next pass."""
        release_shuffles(sets.sparkSession)
        token_stats = materialize(_find_unresolved_postings(postings, allowance))
        active_postings = salted_join(
            postings, token_stats, "token", "nodes", F.col("node")
        )
        active_postings = materialize(active_postings.where("reach >= smallest"))
        pending = active_postings.where("NOT finish AND node != pivot").select(
            *postings.columns
        )
        return self._verified(self._candidates(active_postings), sets), pending

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Generate unconnected candidate pairs that pass the size, positional and parity filters.

        Long posting lists are split into tiles, and each probe node is replicated to every tile. A
        bit of ``parities`` can differ between two sets only if one has a token that the other
        lacks.
        """
        max_tiles = get_parallelism(postings.sparkSession)
        num_tiles = F.least(
            F.ceil(F.col("nodes") / _NODES_PER_TILE), F.lit(max_tiles)
        ).cast("int")
        tiled_df = postings.withColumn("tiles", num_tiles)
        is_probe = "IF(finish, component != largest, node = pivot)"
        posting = f"struct(node, component, size, reach, alone, parities, {is_probe} AS probes)"
        probes = tiled_df.where(is_probe).selectExpr(
            "token", "explode(sequence(0, tiles - 1)) AS tile", f"{posting} AS a"
        )
        targets = tiled_df.selectExpr(
            "token", "pmod(hash(node), tiles) AS tile", f"{posting} AS b"
        )
        min_symmetric_diff = "a.alone + b.alone + bit_count(a.parities ^ b.parities)"
        return (
            probes.join(targets, ["token", "tile"])
            .where("a.component != b.component AND (a.node < b.node OR NOT b.probes)")
            .where("a.size <= b.reach AND b.size <= a.reach")
            .where(self._enough(f"(a.size + b.size - ({min_symmetric_diff})) div 2"))
            .groupBy(F.col("a.node").alias("probe"), F.col("b.node").alias("target"))
            .agg(F.max("tile").alias("tile"))
        )

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that pass every ordering's prefix filter and the exact Jaccard check.

        A common token is either in both prefixes or in the suffix of the set whose prefix ends
        first. Each probe's set is replicated per tile to avoid skew from joining all of a node's
        candidates in one task.
        """

        def select_join_side(join_key: str, alias: str) -> DataFrame:
            return sets.select(
                F.col("node").alias(join_key),
                F.struct("size", "suffix", "prefixes", "tokens").alias(alias),
            )

        probes = (
            candidates.select("probe", "tile")
            .distinct()
            .join(select_join_side("probe", "a"), "probe")
        )
        pairs = candidates.join(select_join_side("target", "b"), "target").join(
            probes, ["probe", "tile"]
        )
        for order in range(self.orders):
            prefix_overlap = (
                f"size(array_intersect(a.prefixes[{order}], b.prefixes[{order}]))"
            )
            pairs = pairs.where(
                self._enough(f"{prefix_overlap} + greatest(a.suffix, b.suffix)")
            )
        overlap = "size(array_intersect(a.tokens, b.tokens))"
        similarity = f"{overlap} / (a.size + b.size - {overlap}) AS similarity"
        return pairs.where(self._enough(overlap)).selectExpr(
            "probe", "target", similarity
        )

    def _enough(self, overlap: str) -> str:
        """Build a SQL predicate for whether ``overlap`` is enough for ``a`` and ``b`` to match."""
        return (
            f"({overlap}) * {100 + self.percent}L >= (a.size + b.size) * {self.percent}"
        )


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_df = df.join(labels, "node", "left")
    return labelled_df.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_postings(postings: DataFrame, allowance: float) -> DataFrame:
    """Return the tokens that span multiple components, and whether to ``finish`` each this pass."""
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("smallest"),
        F.max(F.struct(F.col("reach") / F.col("size"), "node")).alias("typical"),
    )
    num_unconnected_pairs = (F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2
    token_stats = component_stats.groupBy("token").agg(
        F.count("*").alias("parts"),
        F.sum("n").alias("nodes"),
        F.min("smallest").alias("smallest"),
        F.max("typical")["node"].alias("pivot"),
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        (num_unconnected_pairs <= float(allowance) * F.sum("n")).alias("finish"),
    )
    return token_stats.where("parts > 1").drop("parts")
