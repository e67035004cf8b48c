"""Euclidean nearest-neighbour search using randomly rotated one-bit codes (RaBitQ, Gao and Long 2024).

Each vector is centred, normalized, randomly rotated and quantized to its sign bits. Combined with two scalars (the
distance from the centroid and the cosine similarity between the code and the unit vector), these bits give an
unbiased inner product estimate with an error bound. Exact distances are computed only for candidates that the bound
cannot rule out.

Queries and codes are both partitioned into blocks, and each task searches one pair of blocks at a time. Only the
centroid and the rotation matrix are broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logitloom.functions.numbers import is_finite
from logitloom.llm.frames import require, estimate_num_tasks
from logitloom.plans.checkpoints import checkpoint
from logitloom.plans.ranking import top_per_group

_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by the data centroid and a rotation into code space with orthonormal rows."""

    centre: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred, normalized and rotated vectors, and their distances from the centroid."""
        residuals = vectors - self.centre
        radii = np.linalg.norm(residuals, axis=1)
        return residuals / np.where(radii > 0, radii, 1)[:, None] @ self.rotation, radii

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, radius, and cosine similarity between its code and direction."""
        directions, radii = self.directions(vectors)
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        return (
            np.packbits(directions > 0, axis=1),
            radii,
            np.where(radii > 0, np.minimum(alignments, 1), 1),
        )

    def estimates(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        radii: np.ndarray,
        alignments: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated squared distances to the encoded vectors and standard error upper bounds."""
        num_bits = self.rotation.shape[1]
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        scales = 2 * radii / (alignments * math.sqrt(num_bits))
        errors = (
            2
            * radii
            * np.sqrt(1 - alignments**2)
            / (alignments * math.sqrt(num_bits - 1))
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            directions, norms = self.directions(
                queries[start : start + _QUERY_BATCH_SIZE]
            )
            for dot_products, norm in zip(
                directions.astype(np.float32) @ signs.T, norms, strict=True
            ):
                yield radii**2 + norm**2 - norm * scales * dot_products, norm * errors


@dataclass(frozen=True)
class CodeIndex:
    """A quantizer and ``count`` checkpointed rows with columns ``id, vector, code, radius, alignment``."""

    quantizer: Quantizer
    rows: DataFrame
    count: int


def build_index(
    vectors: DataFrame,
    *,
    min_bits: int = 256,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> CodeIndex:
    """Build an index by quantizing all valid vectors relative to their centroid.

    Codes use one bit per dimension. Short vectors are zero-padded to ``min_bits``, which tightens the error bounds.
    A row is dropped if its id is null, or if its vector is null, is all zeros, contains a null or non-finite value,
    or does not have the most common length. Duplicate rows are indexed separately. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, key, vector)
    most_common_length = (
        valid_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions, count = most_common_length or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    centroid = np.zeros(dimensions)
    for position, mean in (
        valid_vectors.select(F.posexplode("vector")).groupBy("pos").avg("col").collect()
    ):
        centroid[position] = mean
    num_bits = 64 * math.ceil(max(dimensions, min_bits) / 64)
    quantizer = Quantizer(
        centroid,
        np.linalg.qr(np.random.default_rng(seed).normal(size=(num_bits, dimensions)))[
            0
        ].T,
    )

    @F.arrow_udf("struct<code:binary,radius:double,alignment:double>")
    def encode(batch: pa.Array) -> pa.Array:
        codes, radii, alignments = quantizer.encode(_to_matrix(batch, dimensions))
        fields = [
            pa.array([code.tobytes() for code in codes], pa.binary()),
            pa.array(radii),
            pa.array(alignments),
        ]
        return pa.StructArray.from_arrays(fields, ["code", "radius", "alignment"])

    encoded = valid_vectors.withColumn("coded", encode("vector")).select(
        "id", "vector", "coded.*"
    )
    return CodeIndex(quantizer, checkpoint(encoded), count)


def search(
    index: CodeIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    confidence: float = 3.0,
    block_bytes: int = 32 * 2**20,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id, rank, neighbour_id, distance``.

    Distances are exact, in double precision, and ties are broken by the smaller id. A candidate is pruned only if
    its estimate exceeds the cutoff by more than ``confidence`` standard errors. Rows with the query's own id are
    excluded; if fewer than ``k`` candidates remain, all are returned. Invalid queries (see :func:`build_index`) and
    empty inputs produce no rows. Queries are deduplicated by id, keeping the smallest vector.
    """
    require(
        k > 0 and confidence >= 0 and block_bytes > 0,
        "k and block_bytes must be above 0, confidence at least 0",
    )
    quantizer = index.quantizer
    dimensions, num_bits = quantizer.rotation.shape
    valid_queries = _filter_valid_vectors(queries, key, vector).filter(
        F.size("vector") == dimensions
    )
    valid_queries = checkpoint(
        valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    bytes_per_vector = 8 * dimensions + 4 * num_bits
    num_query_blocks = max(
        1, math.ceil(valid_queries.count() * bytes_per_vector / block_bytes)
    )
    num_code_blocks = estimate_num_tasks(
        queries.sparkSession, index.count * bytes_per_vector, block_bytes
    )

    def search_tile(query_block: pa.Table, code_block: pa.Table) -> pa.Table:
        return _nearest_in_tile(quantizer, query_block, code_block, k, confidence)

    tile_keys = ("query_block", "code_block")
    left = valid_queries.select(
        "*",
        _assign_block(num_query_blocks).alias(tile_keys[0]),
        _explode_all_blocks(num_code_blocks).alias(tile_keys[1]),
    )
    right = index.rows.select(
        "*",
        _explode_all_blocks(num_query_blocks).alias(tile_keys[0]),
        _assign_block(num_code_blocks).alias(tile_keys[1]),
    )
    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, neighbour_id long, distance double"
    )
    top_k = top_per_group(
        candidates, ["query_id"], [F.col("distance"), F.col("neighbour_id")], k
    )
    return top_k.select(
        "query_id", F.col("place").alias("rank"), "neighbour_id", "distance"
    )


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    all_finite = F.forall(
        "vector", lambda component: component.isNotNull() & is_finite(component)
    )
    return rows.filter(
        F.col("id").isNotNull()
        & all_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks)).cast("int")


def _explode_all_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _nearest_in_tile(
    quantizer: Quantizer,
    query_block: pa.Table,
    code_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    """Find each query's top k in one tile, pruning by the k-th exact distance among the 2k smallest estimates."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(code_block):
        queries, vectors = (
            _to_matrix(t["vector"].combine_chunks(), len(quantizer.centre))
            for t in (query_block, code_block)
        )
        ids = code_block["id"].to_numpy()
        codes = np.frombuffer(
            b"".join(code_block["code"].to_numpy()), np.uint8
        ).reshape(len(code_block), -1)
        estimates = quantizer.estimates(
            queries,
            codes,
            code_block["radius"].to_numpy(),
            code_block["alignment"].to_numpy(),
        )
        for query_id, query, (approx_sq_distances, errors) in zip(
            query_block["id"].to_numpy(), queries, estimates, strict=True
        ):
            candidates = np.flatnonzero(ids != query_id)
            if len(candidates) > 2 * k:
                shortlist = candidates[
                    np.argpartition(approx_sq_distances[candidates], 2 * k)[: 2 * k]
                ]
                cutoff = np.sort(((vectors[shortlist] - query) ** 2).sum(axis=1))[k - 1]
                lower_bounds = approx_sq_distances - confidence * errors
                candidates = candidates[
                    lower_bounds[candidates]
                    <= max(cutoff, lower_bounds[shortlist].max())
                ]
            distances = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
            nearest = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(nearest), query_id),
                    ids[candidates[nearest]],
                    distances[nearest],
                )
            )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "neighbour_id", "distance"])
