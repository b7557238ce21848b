from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    table_rows,
    split_words,
)
from tests.support import to_multiset
from tillhouse.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    find_hamming_pairs,
    group_bits,
)
from tillhouse.llm.queries import simhash_components
from tillhouse.llm.simhash import drop_near_duplicates, group_near_duplicates
from tillhouse.session import create_small_dataframe


def reference_fingerprint(text):
    words = [word.lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    """Group near-duplicates by brute force, returning a list of (id, text, fingerprint) tuples per group."""
    groups = []
    for doc_id, text in rows:
        fingerprint = reference_fingerprint(text)
        matches = [
            group
            for group in groups
            if any((fingerprint ^ row[2]).bit_count() <= 2 for row in group)
        ]
        groups = [
            *(group for group in groups if group not in matches),
            sum(matches, [(doc_id, text, fingerprint)]),
        ]
    return [sorted(group, key=lambda row: (row[0] is None, row[0])) for group in groups]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.fixture(scope="module")
def rows():
    """Return document rows, including a chain of small edits whose endpoints are far apart in Hamming distance."""
    rng = Random(4)
    words, texts = random_text(rng, 900).split(), []
    for _ in range(25):
        words[rng.randrange(900)] = random_text(rng, 1)
        texts += [" ".join(words), random_text(rng, 20)]
    return make_edge_case_rows([*texts, texts[1].upper(), texts[1], "two words"])


def test_allocate_thresholds_returns_cheapest_exact_allocation():
    costs = np.random.default_rng(1).exponential(size=(3, 5, 50)).cumsum(axis=1)
    candidates = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for query, actual in enumerate(allocate_thresholds(costs).T):
        assert tuple(actual) == min(
            candidates,
            key=lambda ts: sum(costs[p, t, query] for p, t in enumerate(ts) if t >= 0),
        )


def test_correlated_bits_share_a_partition():
    cluster_ids = np.arange(64) % 4
    groups = group_bits(np.where(cluster_ids[:, None] == cluster_ids, -0.8, 0.05), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_planner_skips_partition_for_skewed_value():
    groups = [list(range(start, start + 8)) for start in (0, 8, 16)]
    uniform = np.full(256, 4000)
    skewed = np.append(1_024_000 - 255, np.ones(255, int))
    planner = ProbePlanner(
        groups,
        dict(zip(map(tuple, groups), [skewed, uniform, uniform])),
        max_distance=2,
    )
    common, rare = planner.thresholds(np.array([0, 255])).T.tolist()
    assert (common[0], sorted(common[1:]), rare) == (-1, [0, 1], [2, -1, -1])


@pytest.mark.parametrize(
    ("distance", "partitions", "bucket_limit"),
    [(0, None, 999), (2, None, 999), (2, 2, 20), (2, 5, 20), (5, 4, 999)],
)
def test_finds_all_hamming_pairs_with_skewed_buckets(
    spark, distance, partitions, bucket_limit
):
    rng = Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]

    def flip_random_bits(centre):
        return to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )

    fingerprints = sorted(
        {flip_random_bits(centre) for centre in centres * 8 + centres[:1] * 200}
    )
    expected = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    assert (
        set(
            to_multiset(
                find_hamming_pairs(fingerprints_df, distance, partitions, bucket_limit)
            )
        )
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark, rows):
    groups = reference_groups(rows)
    assert any(
        (left[2] ^ right[2]).bit_count() > 2
        for group in groups
        for left, right in combinations(group, 2)
    )
    actual_df = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        (row[0], to_signed_int64(row[2]), group[0][0])
        for group in groups
        for row in group
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        group[0][:2] for group in reference_groups(rows)
    )


def test_simhash_components_matches_reference_on_sample_data(spark, data_root):
    groups = reference_groups(
        table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    )
    expected = [
        (row[0], f"{row[2]:016x}", group[0][0]) for group in groups for row in group
    ]
    assert to_multiset(
        simhash_components(spark, str(data_root / "sf0.001"))
    ) == to_multiset(expected)
