"""Exact Jaccard self-join of ordered sets using grouped prefix filtering (Bouros et al. 2012; Xiao et al. 2008).

Two similar sets must share a token in their *prefixes* (their rarest tokens). Sets with the same size and prefix
behave identically in every filter, so they are collapsed into a *group*. Groups that share a prefix token are
filtered by size and position, and only the remaining candidate pairs are expanded to their members and verified.

A cluster (*family*) of n near-duplicates has O(n^2) candidate pairs, so they are never materialized as rows. Instead,
similar sets are partitioned into blocks of bounded size. Spark joins groups to blocks on their tokens and replicates
each set to the blocks that may contain a match. A task then completes the join for one *tile*: the candidate sets
from a pair of blocks.

Connected components need only O(n) edges, so a trial pass first joins small random subsets of each family, which
connects most of it at linear cost. The full join then skips pairs that are already connected. Very large families
are processed in passes of increasing fan-out, so only sets that match almost none of a family are compared with all
of it.
"""

from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions.numbers import int_div, ceil_div
from logitloom.llm.components import connected_components
from logitloom.llm.tiles import all_links, link_totals, spanning_links
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.lookup import lookup_join
from logitloom.plans.ranking import top_per_group
from logitloom.plans.sizing import materialize

# Target number of tokens per block, and the minimum token count each set contributes when sizing blocks.
_BLOCK_TOKENS = 2**19
_LEAST_TOKENS = 2**13

# Minimum number of sets for a token to count as frequent or a component as large.
_CROWD = 32

# The trial pass assigns each set to up to this many frequent tokens, so that the subsets of a family overlap.
_TRIALS = 3

# Initial fan-out (blocks of a family compared with each block), and its growth factor until all blocks are covered.
_FIRST_BREADTH = 128
_WIDENING = 16
_FULL_BREADTH = 2**40


class GroupedPrefixJoin:
    """Self-join of stored ``node, size, shared`` rows from :func:`logitloom.llm.shingles.build_ordered_shingle_sets`.

    Hot tokens and groups are pre-aggregated. Their totals are joined back with ``lookup_join``, or from a checkpoint
    so that adaptive query execution can split the skewed join.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._threshold = threshold
        length = F.size("shared").cast("long")
        prefix_length = (
            length
            - ceil_div(F.col("size") * threshold.numerator, threshold.denominator)
            + 1
        )
        self._sets = (
            sets.filter(length > 0)
            .withColumns(
                {
                    "length": length,
                    "prefix": F.slice("shared", 1, prefix_length.cast("int")),
                }
            )
            .withColumn("group", F.xxhash64("size", "length", "prefix"))
        )
        self._groups = checkpoint(
            self._sets.groupBy("group", "size", "length", "prefix").agg(
                *_load_aggregates()
            )
        )
        postings = self._postings(self._groups)
        token_stats = postings.groupBy("token").agg(
            F.sum("sets").alias("sets"), F.sum("load").alias("load")
        )
        shared_postings = postings.select("group", "token").join(
            checkpoint(token_stats.filter("sets > 1")), "token"
        )
        top_tokens = top_per_group(
            shared_postings, ["group"], [F.desc("sets"), F.col("token")], _TRIALS
        )
        self._busiest = checkpoint(
            top_tokens.filter((F.col("place") == 1) | (F.col("sets") >= _CROWD))
        )

    def components(self) -> DataFrame:
        """Return ``node, component`` for all linked nodes except each component's smallest, which is used as its id."""
        assignments = connected_components(
            self._joined(self._trial_tiles(), spanning_links, "a long, b long")
        )
        fanout = _FIRST_BREADTH
        while True:
            members = self._families(assignments)
            new_edges = materialize(
                self._joined(
                    self._tiles(members, fanout), spanning_links, "a long, b long"
                )
            )
            if new_edges.rows:
                assignments = connected_components(assignments.union(new_edges.frame))
            if fanout >= (members.agg(F.max("blocks")).first()[0] or 0):
                return assignments
            fanout *= _WIDENING

    def links(self) -> DataFrame:
        """Return each similar pair of nodes once, as ``a, b, similarity``."""
        tiles = self._tiles(self._unconnected(), _FULL_BREADTH)
        return self._joined(tiles, all_links, "a long, b long, similarity double")

    def link_counts(self, copy_counts: DataFrame) -> DataFrame:
        """Return ``node, links`` for each linked node, weighting matches by the given ``node, copies`` counts."""
        tiles = self._tiles(
            self._unconnected().join(copy_counts, "node"), _FULL_BREADTH
        )
        partial_counts = self._joined(
            tiles, link_totals, "node long, links long", "copies"
        )
        return partial_counts.groupBy("node").agg(F.sum("links").alias("links"))

    def _unconnected(self) -> DataFrame:
        """Assign families with each set as a singleton component, so that no pair is skipped."""
        return self._families(
            self._sets.select("node", F.col("node").alias("component")).limit(0)
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Explode groups into one row per prefix ``token``.

        If this is the first token two sets share, only it and later tokens can overlap. ``reach`` is the size of the
        largest set that could still meet the threshold with that overlap.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        max_match_size = int_div(
            (F.col("length") - F.col("place")) * (numerator + denominator), numerator
        ) - F.col("size")
        return groups.select(
            "*", F.posexplode("prefix").alias("place", "token")
        ).withColumn("reach", max_match_size)

    def _trial_tiles(self) -> DataFrame:
        block = F.xxhash64(
            "token", F.pmod(F.xxhash64("node", "token"), _num_blocks_for_load("load"))
        )
        trial_sets = self._sets.select("node", "group", "size", "shared").join(
            self._busiest, "group"
        )
        return trial_sets.withColumns(
            {"component": F.col("node"), "block": block, "partner": block}
        )

    def _tiles(self, members: DataFrame, fanout: int) -> DataFrame:
        """Replicate each set to every block where the filters allow a match from a different component.

        If either family has more than ``fanout`` blocks, only evenly spaced block pairs are compared.
        """
        group_assignments = members.select(
            "group", "component", "family", "blocks"
        ).distinct()
        postings = self._postings(
            checkpoint(group_assignments.join(self._groups, "group"))
        )
        sole_component = F.when(
            F.min("component") == F.max("component"), F.min("component")
        )
        family_stats = postings.groupBy("token", "family", "blocks").agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            sole_component.alias("component"),
        )
        other = F.col("other")
        other_stats = checkpoint(
            family_stats.select(
                "token", F.struct(*family_stats.columns[1:]).alias("other")
            )
        )
        passes_filters = (F.col("size") <= other["reach"]) & (
            other["size"] <= F.col("reach")
        )
        candidate_pairs = (
            postings.join(other_stats, "token")
            .filter(passes_filters & ~F.col("component").eqNullSafe(other["component"]))
            .select(
                "group",
                "component",
                other["family"].alias("other_family"),
                other["blocks"].alias("other_blocks"),
            )
            .distinct()
        )
        candidates = members.join(checkpoint(candidate_pairs), ["group", "component"])
        block_index = F.pmod(F.xxhash64("node"), "blocks")
        stride = ceil_div(F.greatest("blocks", "other_blocks"), fanout)
        first = block_index % stride
        last = F.col("other_blocks") - 1
        return (
            candidates.join(self._sets.select("node", "size", "shared"), "node")
            .withColumn("block", F.xxhash64("family", block_index))
            .withColumn(
                "partner",
                F.explode(F.when(first <= last, F.sequence(first, last, stride))),
            )
            .withColumn("partner", F.xxhash64("other_family", "partner"))
        )

    def _families(self, assignments: DataFrame) -> DataFrame:
        """Return each set's ``component``, its ``family``, and the number of ``blocks`` the family is split into.

        A large component forms its own family, so its blocks are never compared with each other. Other sets are
        grouped by their most frequent prefix token.
        """
        top_tokens = self._busiest.filter("place = 1").select("group", "token")
        nodes = (
            self._sets.select("node", "group", "length")
            .join(top_tokens, "group")
            .join(assignments, "node", "left")
        )
        nodes = checkpoint(
            nodes.withColumn("component", F.coalesce("component", "node"))
        )
        large_components = materialize(
            nodes.groupBy("component").count().filter(F.col("count") >= _CROWD)
        )
        family = F.when(F.isnull("count"), F.col("token")).otherwise(F.col("component"))
        with_family = lookup_join(nodes, large_components, ["component"]).withColumn(
            "family", family
        )
        with_load = lookup_join(
            with_family,
            materialize(with_family.groupBy("family").agg(*_load_aggregates())),
            ["family"],
        )
        return checkpoint(
            with_load.select(
                "node",
                "group",
                "component",
                "family",
                _num_blocks_for_load("load").alias("blocks"),
            )
        )

    def _joined(
        self,
        tile_rows: DataFrame,
        join_fn: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
        *extra_cols: str
    ) -> DataFrame:
        tile_keys = F.least("block", "partner").alias("low"), F.greatest(
            "block", "partner"
        ).alias("high")
        tiles = tile_rows.select(
            *tile_keys,
            "block",
            "node",
            "group",
            "component",
            "size",
            "shared",
            *extra_cols
        )
        threshold = self._threshold
        return tiles.groupBy("low", "high").applyInArrow(
            lambda sets: join_fn(sets, threshold), schema
        )


def _load_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("sets"), F.sum(
        F.greatest("length", F.lit(_LEAST_TOKENS))
    ).alias("load")


def _num_blocks_for_load(load_col: str) -> Column:
    return ceil_div(F.col(load_col), _BLOCK_TOKENS)
