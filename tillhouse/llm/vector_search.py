"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each file stores the exact vectors and a one-byte quantization cell per component. The cells bound each vector's score.
Exact vectors are read through a memory map in bound order, until no remaining candidate can beat the kth result.
Distance is the negated score, so the highest upper bound on score is the lowest lower bound on distance.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.storage import memory_map_arrays, write_arrays
from tillhouse.scratch import materialize_with_count

QUANTIZATION_CELLS = 64
BLOCK_COMPONENTS = 1 << 20
_QUERY_BLOCK_COMPONENTS = 1 << 16
_FILES_PER_STRIPE = 16
_BOUNDS_PER_BATCH = 1 << 21
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``: each ``embedding`` component times ``scale``, rounded down.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_valid = (
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return (
        embeddings.select("vec_id", "embedding")
        .filter(is_valid)
        .selectExpr("bigint(vec_id) AS vec_id", vector_expr)
    )


def write_approximation_files(
    vectors: DataFrame, output_dir: str, block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Index the output of :func:`quantize_embeddings` within its existing partitions, without a shuffle.

    ``output_dir`` must be a new directory on shared storage. Returns each file's ``path``; the list is also saved
    in that directory as ``manifest``.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _iter_vector_blocks(batches, block_components):
            yield pa.record_batch(
                {
                    "path": [
                        write_arrays(
                            output_dir, build_approximation_arrays(ids, matrix)
                        )
                    ]
                }
            )

    vectors.select("vec_id", "vector").mapInArrow(
        write_partition, "path string"
    ).write.parquet(f"{output_dir}/manifest")
    return vectors.sparkSession.read.schema("path string").parquet(
        f"{output_dir}/manifest"
    )


def search_top_k(queries: DataFrame, files: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` indexed vectors with the highest inner product for each query, excluding the query's own id.

    The columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. Shorter
    vectors are zero-padded, and scores are clamped to the int64 range. If ids are duplicated, each id pair appears
    once, with its best score. Work is split into tiles, each searching one block of queries against one stripe of files.
    """

    def build_query_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _iter_vector_blocks(batches, _QUERY_BLOCK_COMPONENTS):
            yield pa.record_batch({"ids": [ids], "components": [matrix.ravel()]})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, components, paths in zip(
                batch["ids"], batch["components"], batch["paths"]
            ):
                matrix = components.values.to_numpy().reshape(
                    len(ids), len(components) // len(ids)
                )
                accumulators = [
                    TopKAccumulator(query_id, k) for query_id in ids.as_py()
                ]
                for path in paths.as_py():
                    ApproximationFile(memory_map_arrays(path)).search(
                        matrix, accumulators
                    )
                results = [
                    (acc.query_id, vec_id, -distance)
                    for acc in accumulators
                    for distance, vec_id in acc.nearest
                ]
                yield pa.record_batch(
                    list(np.array(results, np.int64).reshape(-1, 3).T),
                    ["query_id", "vec_id", "score"],
                )

    blocks = queries.select("vec_id", "vector").mapInArrow(
        build_query_blocks, "ids array<bigint>, components array<bigint>"
    )
    (blocks, block_count), stripe_count = materialize_with_count(blocks), max(
        1, ceil(files.count() / _FILES_PER_STRIPE)
    )
    stripes = files.groupBy(F.expr(f"pmod(hash(path), {stripe_count}) AS stripe"))
    tiles = blocks.withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), F.lit(stripe_count - 1)))
    )
    tiles = tiles.join(stripes.agg(F.collect_list("path").alias("paths")), "stripe")
    partition_count = min(
        block_count * stripe_count,
        16 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    matches = tiles.repartition(max(1, partition_count)).mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    pairs = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def build_approximation_arrays(
    ids: np.ndarray, matrix: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the arrays for one approximation file, quantizing each dimension into equal-frequency cells."""
    boundaries = np.sort(matrix, axis=0)[
        np.linspace(0, len(matrix) - 1, QUANTIZATION_CELLS + 1).astype(int)
    ].T
    cells = np.zeros(matrix.shape, np.uint8)
    for dimension, dimension_boundaries in enumerate(boundaries):
        cells[:, dimension] = dimension_boundaries[1:-1].searchsorted(
            matrix[:, dimension], "right"
        )
    return {
        "ids": ids,
        "marks": boundaries.ravel(),
        "cells": cells.ravel(),
        "vectors": matrix.ravel(),
    }


class TopKAccumulator:
    """Tracks one query's ``k`` ``nearest`` vectors as (distance, id) pairs, and the number of exact vectors read."""

    def __init__(self, query_id: int, k: int):
        self.query_id = query_id
        self.k = k
        self.nearest = []
        self.reads = 0

    @property
    def radius(self) -> float:
        return self.nearest[-1][0] if len(self.nearest) == self.k else np.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        self.reads += len(ids)
        is_candidate = (scores >= -self.radius) & (ids != self.query_id)
        candidates = [
            (-score, vec_id)
            for score, vec_id in zip(
                scores[is_candidate].tolist(), ids[is_candidate].tolist()
            )
        ]
        distance_by_id = {
            vec_id: distance
            for distance, vec_id in sorted(self.nearest + candidates, reverse=True)
        }
        self.nearest = sorted(
            (distance, vec_id) for vec_id, distance in distance_by_id.items()
        )[: self.k]


class ApproximationFile:
    def __init__(self, arrays: dict[str, np.ndarray]):
        boundaries = arrays["marks"].reshape(-1, QUANTIZATION_CELLS + 1).astype(float)
        self._ids = arrays["ids"]
        shape = (len(arrays["ids"]), len(boundaries))
        self._vectors = arrays["vectors"].reshape(shape)
        self._largest = np.abs(boundaries).max(axis=1)
        cell_index = np.arange(len(boundaries)), arrays["cells"].reshape(shape)
        self._centres = ((boundaries[:, 1:] + boundaries[:, :-1]) / 2)[cell_index]
        # Widen the cells slightly so that floating-point rounding cannot make a bound too tight.
        self._radii = (np.diff(boundaries) / 2 + 1e-9 * self._largest[:, None])[
            cell_index
        ]

    def search(self, queries: np.ndarray, accumulators: list[TopKAccumulator]) -> None:
        """Update each query's top-k accumulator with the vectors in this file."""
        dimensions = self._vectors.shape[1]
        batch_size = max(1, _BOUNDS_PER_BATCH // max(self._vectors.shape))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size, :dimensions]
            batch = np.pad(batch, [(0, 0), (0, dimensions - batch.shape[1])])
            score_upper_bounds = (
                batch.astype(float) @ self._centres.T
                + np.abs(batch.astype(float)) @ self._radii.T
            )
            for query, lower_bounds, accumulator in zip(
                batch,
                -score_upper_bounds.clip(min=float(_LOWEST)),
                accumulators[start:],
            ):
                self._refine(query, lower_bounds, accumulator)

    def _refine(
        self, query: np.ndarray, lower_bounds: np.ndarray, accumulator: TopKAccumulator
    ) -> None:
        candidates = np.flatnonzero(lower_bounds <= accumulator.radius)
        candidates = candidates[lower_bounds[candidates].argsort()]
        batch_size = 4 * accumulator.k
        while len(candidates) and lower_bounds[candidates[0]] <= accumulator.radius:
            accumulator.offer(
                self._ids[candidates[:batch_size]],
                self._scores(query, candidates[:batch_size]),
            )
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size

    def _scores(self, query: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        if np.abs(query.astype(float)) @ self._largest < _HIGHEST / 2:
            return self._vectors[row_indices] @ query
        return (
            (self._vectors[row_indices].astype(object) @ query.astype(object))
            .clip(_LOWEST, _HIGHEST)
            .astype(np.int64)
        )


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], max_components: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, matrix) blocks of equal-length vectors, each limited to about ``max_components`` values."""
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(batch.nbytes for batch in buffered) < 8 * max_components
            and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
        batch = pa.concat_batches(buffered)
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            group = batch.filter(lengths == length)
            rows_per_block = max(1, max_components // max(1, length))
            matrix = group["vector"].flatten().to_numpy().reshape(len(group), length)
            for start in range(0, len(group), rows_per_block):
                yield group["vec_id"].to_numpy()[
                    start : start + rows_per_block
                ], matrix[start : start + rows_per_block]
