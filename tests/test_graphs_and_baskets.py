from collections import Counter
from itertools import combinations, pairwise
from math import ceil
from random import Random

import pytest

from tests.support import to_multiset
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import Baskets
from tillhouse.session import create_small_dataframe


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = list(range(400))
    star = [2**63 - 1, *range(1000, 1200)]
    ring = [-(2**63), -5, -4, -3]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring * 2),
        (5000, 5000),
        (None, 3),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, ring)
        for node in nodes
    )


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(
            create_small_dataframe(spark, [], "a bigint, b bigint")
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("min_support", "block_items"), [(1, 3), (4, 1), (6, 4), (6, 100)]
)
def test_frequent_itemsets_match_brute_force(spark, min_support, block_items):
    rng = Random(min_support)
    baskets = [
        rng.sample(range(16), rng.choice([1, 2, 3, 5, 6, 12])) for _ in range(45)
    ]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in [*items, items[0], None]
    ]
    itemsets_df = Baskets(
        create_small_dataframe(spark, rows, "basket int, item int"),
        min_support,
        block_items,
    ).frequent_sets(4)

    support_counts = Counter(
        s
        for items in baskets
        for size in (2, 3, 4)
        for s in combinations(sorted(items), size)
    )
    expected = [
        (items, count)
        for items, count in support_counts.items()
        if count >= min_support
    ]
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert to_multiset(
        (tuple(items), support) for items, support in itemsets_df.collect()
    ) == to_multiset(expected)


def test_large_basket_adds_support_without_pair_explosion(spark):
    num_items = 200_000
    large_basket_df = spark.range(num_items).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(num_items).selectExpr(
        "id DIV 2 AS basket", "id AS item"
    )
    pairs_df = Baskets(
        large_basket_df.union(two_item_baskets_df), min_support=2
    ).frequent_pairs()
    assert to_multiset(pairs_df.selectExpr("item_2 - item_1", "support")) == {
        (1, 2): num_items // 2
    }


def test_partition_count_scales_with_pair_count(spark, capsys):
    baskets_df = spark.range(1000).selectExpr("id DIV 5 AS basket", "id % 5 AS item")
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    pairs_per_task = 2000 // num_tasks
    pairs_df = Baskets(
        baskets_df, min_support=2, task_pairs=pairs_per_task
    ).frequent_pairs()
    pairs_df.explain()
    assert (
        f", {ceil(2000 / pairs_per_task)}), REPARTITION_BY_NUM"
        in capsys.readouterr().out
    )
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, 200) for pair in combinations(range(5), 2)
    )
