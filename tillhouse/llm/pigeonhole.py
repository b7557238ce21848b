"""Hamming-distance self-join using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
d - m + 1. Two fingerprints within distance d are then within the threshold in at least one partition. Every such
allocation gives exact results, so each fingerprint uses the one with the fewest estimated candidates and skips
partitions where its key is frequent.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import materialise_lookup

BITS = 64
BUCKET_LIMIT = 2048
_HISTOGRAM_BITS = 11
_PROBE_COST = 20
_BATCH_ROWS = 1 << 18

BitPositions = Sequence[int]


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all fingerprint pairs ``a`` < ``b`` within Hamming distance ``max_distance``.

    The input must be materialized and deduplicated on ``fingerprint``. A pair may appear once per bit partition.
    If ``num_partitions`` is omitted, a cost model chooses it. Buckets with more than ``bucket_limit`` fingerprints
    are never scanned: their few possible matches are enumerated and looked up instead, which bounds the work per
    fingerprint regardless of skew.
    """
    num_fingerprints, correlation = _compute_bit_statistics(fingerprints)
    bit_groups = group_bits(
        correlation,
        num_partitions or _cheapest_partition_count(num_fingerprints, max_distance),
    )
    planner = ProbePlanner(
        bit_groups, _build_histograms(fingerprints, bit_groups), max_distance
    )

    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in bit_groups)
    )
    index = fingerprints.select(
        F.col("fingerprint").alias("b"), F.posexplode(keys).alias("part", "key")
    )
    probes = fingerprints.select("fingerprint").mapInArrow(
        planner.probes, "a bigint, part int, key bigint"
    )
    is_match = f"a < b AND bit_count(a ^ b) <= {max_distance}"

    hot_keys = materialise_lookup(
        index.groupBy("part", "key")
        .count()
        .filter(f"count > {bucket_limit}")
        .drop("count")
    )
    if hot_keys.isEmpty():
        return probes.join(index, ["part", "key"]).filter(is_match).select("a", "b")
    scanned_pairs = probes.join(
        index.join(hot_keys, ["part", "key"], "left_anti"), ["part", "key"]
    )
    candidates = probes.join(hot_keys, ["part", "key"], "left_semi").mapInArrow(
        planner.completions, "a bigint, b bigint"
    )
    hot_key_pairs = candidates.join(
        fingerprints.selectExpr("fingerprint AS b"), "b", "left_semi"
    )
    return scanned_pairs.select("a", "b").unionByName(hot_key_pairs).filter(is_match)


def group_bits(correlation: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Greedily group correlated bits into partitions, seeding each with the most correlated unassigned bit."""
    affinity = np.abs(correlation)
    unassigned = list(range(BITS))
    bit_groups = []
    for width in _partition_widths(num_partitions):
        group = []
        for _ in range(width):
            group.append(
                unassigned.pop(
                    int(
                        affinity[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        bit_groups.append(group)
    return bit_groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each query, using dynamic programming over the partitions.

    ``costs[p, t, q]`` is the cost of threshold ``t`` in partition ``p`` for query ``q``, with ``t`` from 0 to the
    maximum distance. Threshold ``t`` uses ``t + 1`` budget units, which must sum to the maximum distance plus one.
    """
    num_partitions, budget, num_queries = costs.shape
    costs_by_units = np.concatenate(
        [np.zeros((num_partitions, 1, num_queries)), costs], axis=1
    )
    min_costs, choices = costs_by_units[0], []
    for partition_costs in costs_by_units[1:]:
        options = [
            partition_costs[: units + 1] + min_costs[units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(num_queries, budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_queries)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


class ProbePlanner:
    """Plans and generates each fingerprint's probes. Stores only a few small histograms, regardless of corpus size."""

    def __init__(
        self,
        bit_groups: list[list[int]],
        histograms: dict[tuple[int, ...], np.ndarray],
        max_distance: int,
    ):
        self._groups = bit_groups
        self._distances = range(max_distance + 1)
        self._total = max(1, next(iter(histograms.values())).sum())
        self._shares = {
            block: self._by_distance(counts) for block, counts in histograms.items()
        }

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        costs = [
            self._candidates(values, bits)
            + _PROBE_COST * _hamming_ball_sizes(len(bits), self._distances)[:, None]
            for bits in self._groups
        ]
        return allocate_thresholds(np.stack(costs))

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every join key within a fingerprint's threshold, for each bit partition."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for part, (bits, threshold) in enumerate(
                zip(self._groups, self.thresholds(values))
            ):
                for distance in self._distances:
                    queries = values[threshold >= distance]
                    for a, key in _generate_probe_batches(
                        queries, queries & _bit_mask(bits), bits, distance
                    ):
                        yield pa.record_batch(
                            {
                                "a": a,
                                "part": np.full(len(a), part, np.int32),
                                "key": key,
                            }
                        )

    def completions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Enumerate the full fingerprints that match a probe's key and are within the maximum distance of its query."""
        for batch in batches:
            values, parts, keys = (
                batch[name].to_numpy() for name in ("a", "part", "key")
            )
            for part, bits in enumerate(self._groups):
                queries = values[parts == part]
                other_bits = sorted(set(range(BITS)) - set(bits))
                centres = queries & _bit_mask(other_bits) | keys[parts == part]
                budget = self._distances[-1] - np.bitwise_count(
                    (queries ^ centres).view(np.uint64)
                )
                for distance in self._distances:
                    for a, b in _generate_probe_batches(
                        queries[budget >= distance],
                        centres[budget >= distance],
                        other_bits,
                        distance,
                    ):
                        yield pa.record_batch({"a": a[a < b], "b": b[a < b]})

    def _by_distance(self, counts: np.ndarray) -> np.ndarray:
        """Return the fraction of fingerprints at each exact Hamming distance from each value of a block."""
        values = np.arange(len(counts))
        bits = range(len(counts).bit_length() - 1)
        neighbour_counts = [
            counts[values[:, None] ^ _flip_masks(bits, distance)].sum(axis=1)
            for distance in self._distances
        ]
        return np.stack(neighbour_counts) / self._total

    def _candidates(self, values: np.ndarray, bits: BitPositions) -> np.ndarray:
        """Estimate the candidate count for each threshold, assuming a partition's blocks are independent."""
        combined_pmf, *other_pmfs = (
            self._shares[block][:, _extract_bits(values, block)]
            for block in _split_histogram_blocks(bits)
        )
        for pmf in other_pmfs:
            combined_pmf = np.stack(
                [
                    (combined_pmf[: d + 1] * pmf[d::-1]).sum(axis=0)
                    for d in self._distances
                ]
            )
        return self._total * combined_pmf.cumsum(axis=0)


def _compute_bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the pairwise bit correlation matrix."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack(
            [values[:, None] >> np.arange(BITS) & 1, np.ones(len(values))]
        )
        return (bits.T @ bits).astype(np.int64).ravel()

    counts = _aggregate_counts(
        fingerprints, count_cooccurrences, (BITS + 1) ** 2
    ).reshape(BITS + 1, -1)
    total = int(counts[BITS, BITS])
    joint_probs = counts[:BITS, :BITS] / max(total, 1)
    marginal_probs = counts[BITS, :BITS] / max(total, 1)
    stddev = np.sqrt(marginal_probs * (1 - marginal_probs)) + 1e-12
    return total, (joint_probs - np.outer(marginal_probs, marginal_probs)) / np.outer(
        stddev, stddev
    )


def _build_histograms(
    fingerprints: DataFrame, bit_groups: list[list[int]]
) -> dict[tuple[int, ...], np.ndarray]:
    blocks = [block for bits in bit_groups for block in _split_histogram_blocks(bits)]
    num_bins = 1 << _HISTOGRAM_BITS

    def count_block_values(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, block), minlength=num_bins)
                for block in blocks
            ]
        )

    counts = _aggregate_counts(
        fingerprints, count_block_values, len(blocks) * num_bins
    ).reshape(len(blocks), num_bins)
    return {block: row[: 1 << len(block)] for block, row in zip(blocks, counts)}


def _aggregate_counts(fingerprints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Sum the results of ``count_fn``, each a vector of ``size`` counts, over all fingerprints."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        aggregate_partition, "cell bigint, count bigint"
    )
    totals = np.zeros(size, np.int64)
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        totals[cell] = count
    return totals


def _cheapest_partition_count(num_rows: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Wider partitions need more probes but have smaller buckets, which pays off as the table grows.
    """

    def estimate_cost(num_partitions: int) -> float:
        distances = range(max_distance + 1)
        costs = np.stack(
            [
                _hamming_ball_sizes(w, distances) * (_PROBE_COST + num_rows / 2**w)
                for w in _partition_widths(num_partitions)
            ]
        )
        thresholds = allocate_thresholds(costs[:, :, None])[:, 0]
        return sum(
            row[threshold]
            for row, threshold in zip(costs, thresholds)
            if threshold >= 0
        )

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def _generate_probe_batches(
    queries: np.ndarray, centres: np.ndarray, bits: BitPositions, distance: int
) -> Iterator[tuple]:
    """Yield batches pairing each query with every value made by flipping ``distance`` of its centre's ``bits``."""
    if len(queries) and len(masks := _flip_masks(bits, distance)):
        step = max(1, _BATCH_ROWS // len(masks))
        for start in range(0, len(queries), step):
            yield queries[start : start + step].repeat(len(masks)), (
                centres[start : start + step, None] ^ masks
            ).ravel()


def _flip_masks(bits: BitPositions, distance: int) -> np.ndarray:
    return np.array(
        [_bit_mask(flipped_bits) for flipped_bits in combinations(bits, distance)],
        np.int64,
    )


def _bit_mask(bits: BitPositions) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _extract_bits(values: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _split_histogram_blocks(bits: BitPositions) -> list[tuple[int, ...]]:
    return [
        tuple(bits[start : start + _HISTOGRAM_BITS])
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _partition_widths(num_partitions: int) -> list[int]:
    return [(BITS + part) // num_partitions for part in range(num_partitions)]


def _hamming_ball_sizes(width: int, distances: range) -> np.ndarray:
    return np.cumsum([float(comb(width, distance)) for distance in distances])
