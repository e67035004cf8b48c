"""Near-duplicate detection using the Jaccard similarity of word shingles.

Text is split on ASCII whitespace, with A to Z lower-cased. A document's shingle set contains its distinct sequences
of ``width`` words, or a single shingle of all its words if it has fewer. Two documents are *linked* if their Jaccard
similarity is greater than or equal to ``threshold``; a *class* is a connected component of the link graph. The join
is exact, apart from 64-bit shingle hash collisions: candidates are never capped or sampled.
"""

from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logitloom.llm.frames import content_hash, require, unnest_columns, nest_columns
from logitloom.llm.prefix_join import GroupedPrefixJoin
from logitloom.llm.shingles import build_ordered_shingle_sets, text_hash
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.lookup import lookup_join
from logitloom.plans.ranking import top_per_group
from logitloom.plans.sizing import materialize


class NearDuplicates:
    """Similarity self-join over a table of documents.

    A null text or a text with no words has an empty shingle set and matches nothing, not even its exact duplicates.
    Texts are never truncated; a task needs roughly 20 times ``block_bytes`` of memory. Rows are identified by text,
    so repeated rows count as exact duplicates, and different texts sharing an id stay separate. A null id is never
    used as the id of a class that has a non-null one. Empty input produces empty results, and other columns do not
    affect matching, regardless of their names.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        width: int = 5,
        threshold: float = 0.8,
        block_bytes: int = 8 * 2**20,
        key: str = "doc_id",
        text: str = "text",
    ):
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        require(width > 0 and block_bytes > 0, "width and block_bytes must be above 0")
        require(0 < exact_threshold <= 1, "threshold must be above 0 and at most 1")
        self._documents = documents
        self._key = key
        self._text = text
        self._ids = checkpoint(
            documents.select(F.col(key).alias("id"), text_hash(text).alias("text_hash"))
        )
        self._sets = checkpoint(
            build_ordered_shingle_sets(
                documents.select(F.col(text).alias("text")),
                width,
                exact_threshold,
                block_bytes,
            )
        )
        self._join = GroupedPrefixJoin(self._sets, exact_threshold)

    def classes(self) -> DataFrame:
        """Return one row per document with its id, ``n_shingles`` and ``component_id`` (its class's smallest id)."""
        component_id = F.when(F.col("size") > 0, F.col("first.id")).otherwise(
            F.col("id")
        )
        return self._ids.join(self._classified, "text_hash").select(
            F.col("id").alias(self._key),
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id per class and breaking ties by content hash."""
        is_representative = (F.col("text_hash") == F.col("first.text_hash")).alias(
            "keeps"
        )
        duplicates = materialize(
            self._classified.filter("size > 0 AND members > 1").select(
                "text_hash", is_representative
            )
        )
        documents = self._documents
        nested = nest_columns(
            documents,
            text_hash=text_hash(self._text),
            id=F.col(self._key),
            draw=content_hash(documents, 0),
        )
        flagged = lookup_join(nested, duplicates, ["text_hash"])
        deduplicated = top_per_group(
            flagged.filter("keeps"),
            ["text_hash"],
            [F.asc_nulls_last("id"), F.col("draw")],
            1,
        )
        return unnest_columns(flagged.filter(F.isnull("keeps"))).union(
            unnest_columns(deduplicated)
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts as ``left_id, right_id, similarity``.

        Each text is identified by the smallest id among its exact duplicates. A cluster of n near-duplicates has
        O(n^2) links, so prefer :meth:`classes` unless you need the individual pairs.
        """
        left, right = (
            self._texts.select("node", "id").toDF(side, f"id_{side}") for side in "ab"
        )
        ids = F.sort_array(F.array("id_a", "id_b"))
        pairs = self._join.links().join(left, "a").join(right, "b")
        return pairs.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each document's id and ``n_links``, the number of other rows it matches, including exact duplicates.

        Links are counted within each task, so pairs are never materialized as rows. Unlike :meth:`classes`, this
        still compares every pair of distinct texts in a cluster.
        """
        texts = checkpoint(self._texts)
        texts_with_counts = texts.join(
            self._join.link_counts(texts.select("node", "copies")), "node", "left"
        )
        n_exact_duplicates = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
        n_links = (n_exact_duplicates + F.coalesce("links", F.lit(0))).alias("n_links")
        counts_by_text = checkpoint(texts_with_counts.select("text_hash", n_links))
        return self._ids.join(counts_by_text, "text_hash").select(
            F.col("id").alias(self._key), "n_links"
        )

    @cached_property
    def _texts(self) -> DataFrame:
        text_counts = self._ids.groupBy("text_hash").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        return self._sets.drop("shared").join(text_counts, "text_hash")

    @cached_property
    def _classified(self) -> DataFrame:
        """Each distinct text's set ``size`` and its class's representative (``first``) and row count (``members``)."""
        assignments = self._texts.join(self._join.components(), "node", "left")
        assignments = checkpoint(
            assignments.withColumn("component", F.coalesce("component", "node"))
        )
        representative = F.min(
            F.struct(F.isnull("id").alias("unnamed"), "id", "text_hash")
        )
        classes = checkpoint(
            assignments.groupBy("component").agg(
                representative.alias("first"), F.sum("copies").alias("members")
            )
        )
        return checkpoint(
            assignments.join(classes, "component").select(
                "text_hash", "size", "first", "members"
            )
        )
