"""Exact frequent itemset mining for baskets of any size.

Baskets are stored as (``basket``, ``item``) rows. A basket's items are never collected into an array.
"""

from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import select_distinct_keys, enable_skew_split
from tillhouse.scratch import materialize, materialize_with_count
from tillhouse.session import union_all

BLOCK_ITEMS = 64
TASK_PAIRS = 1_000_000


class Baskets:
    """Baskets filtered to the items that occur in at least ``min_support`` baskets.

    ``supports`` holds each frequent ``item`` and its ``support``. Baskets with more than ``block_items`` frequent
    items are treated as large. ``task_pairs`` is the approximate maximum number of pairs generated per task.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_support: int,
        block_items: int = BLOCK_ITEMS,
        task_pairs: int = TASK_PAIRS,
    ):
        self.min_support = min_support
        self._block_items = block_items
        self._task_pairs = task_pairs
        self._all = materialize(
            enable_skew_split(
                rows.select("basket", "item").dropna(), "basket"
            ).distinct()
        )
        supports = self._all.groupBy("item").agg(F.expr("count(*) AS support"))
        self.supports = materialize(supports.filter(f"support >= {min_support}"))
        self._members = self._all.join(self.supports, "item", "left_semi")

    def count(self) -> int:
        """Return the number of baskets with at least one item, frequent or not."""
        return self._all.select("basket").distinct().count()

    def frequent_pairs(self) -> DataFrame:
        """Return the pairs ``item_1 < item_2`` found in at least ``min_support`` baskets, with their ``support``.

        Uses prefix filtering, as in set-similarity joins. For each item, up to ``min_support - 1`` of its largest
        baskets are deferred. A frequent pair must share a basket that is deferred for neither item, so candidates
        are generated only from those baskets, and the very largest baskets generate none. Deferred baskets are
        then checked only for the candidates that could still reach ``min_support``.
        """
        large_baskets = self._large_memberships()
        deferred = (
            large_baskets.filter("set_aside")
            .groupBy("item")
            .agg(F.collect_list("basket").alias("aside"))
        )
        deferred = enable_skew_split(deferred, "item")

        small_baskets = self._members.join(
            select_distinct_keys(large_baskets, "basket"), "basket", "left_anti"
        ).withColumn("blocks", F.lit(1))
        non_deferred = large_baskets.filter("NOT set_aside").select("basket", "item")
        block_counts = non_deferred.groupBy("basket").agg(
            F.expr(f"int(ceil(count(*) / {self._block_items})) AS blocks")
        )
        prefix_rows = small_baskets.unionByName(
            non_deferred.join(enable_skew_split(block_counts, "basket"), "basket")
        )
        prefix_rows = prefix_rows.join(
            deferred.selectExpr("item", "size(aside) AS slack"), "item", "left"
        )
        num_tasks = ceil(
            _count_pairs(
                small_baskets.select("basket").union(non_deferred.select("basket"))
            )
            / self._task_pairs
        )
        candidates = _count_pairs_in_blocks(prefix_rows, num_tasks).filter(
            f"seen + slack >= {self.min_support}"
        )

        for i in (1, 2):
            candidates = candidates.join(
                deferred.toDF(f"item_{i}", f"aside_{i}"), f"item_{i}", "left"
            )
        deferred_union = (
            "array_union(coalesce(aside_1, array()), coalesce(aside_2, array()))"
        )
        lookups = candidates.selectExpr(
            "item_1", "item_2", "seen", f"explode_outer({deferred_union}) AS basket"
        )
        for i in (1, 2):
            memberships = large_baskets.selectExpr(
                "basket", f"item AS item_{i}", f"true AS holds_{i}"
            )
            lookups = lookups.join(memberships, ["basket", f"item_{i}"], "left")
        support = F.expr("max(seen) + count_if(holds_1 AND holds_2) AS support")
        return (
            lookups.groupBy("item_1", "item_2")
            .agg(support)
            .filter(f"support >= {self.min_support}")
        )

    def frequent_sets(self, max_size: int) -> DataFrame:
        """Return the itemsets of size 2 to ``max_size`` that meet ``min_support``, as sorted ``items`` arrays.

        Itemsets grow one item at a time, as in Apriori (Agrawal and Srikant, 1994). Support is counted by looking
        up a candidate's new item in the baskets of its prefix, so a basket's subsets are never enumerated. Items
        are added in ascending order of support, so an item found in most baskets is looked up but not extended.
        """
        pairs = materialize(self._rarest_first(self.frequent_pairs()))
        levels = [pairs]
        occurrences = self._all.withColumnRenamed("item", "item_1")
        for size in range(3, max_size + 1):
            candidates, candidate_count = materialize_with_count(
                _candidates(levels[-1], pairs, size)
            )
            if not candidate_count:
                break
            if size == 3:
                occurrences = self._extend(
                    occurrences, candidates.select(*_item_columns(2)).distinct(), 2
                )
            occurrences = self._extend(occurrences, candidates, size)
            if size < max_size:
                occurrences = materialize(occurrences)
            supports = occurrences.groupBy(*_item_columns(size)).agg(
                F.expr("count(*) AS support")
            )
            levels.append(
                materialize(supports.filter(f"support >= {self.min_support}"))
            )

        itemsets = [
            level.select(F.sort_array(F.array(*_item_columns(n))), "support")
            for n, level in enumerate(levels, 2)
        ]
        return union_all(df.toDF("items", "support") for df in itemsets)

    def _large_memberships(self) -> DataFrame:
        """Return the rows of large baskets, flagging each item's largest baskets as deferred (``set_aside``)."""
        basket_sizes = (
            self._members.groupBy("basket")
            .count()
            .filter(f"count > {self._block_items}")
        )
        large_baskets = materialize(
            self._members.join(enable_skew_split(basket_sizes, "basket"), "basket")
        )
        size_rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("count"), "basket")
        )
        deferred = large_baskets.withColumn("place", size_rank).filter(
            f"place < {self.min_support}"
        )
        flagged = large_baskets.join(
            deferred.select("basket", "item", "place"), ["basket", "item"], "left"
        )
        return materialize(
            flagged.selectExpr("basket", "item", "place IS NOT NULL AS set_aside")
        )

    def _rarest_first(self, pairs: DataFrame) -> DataFrame:
        for i in (1, 2):
            pairs = pairs.join(
                self.supports.toDF(f"item_{i}", f"support_{i}"), f"item_{i}"
            )
        return pairs.selectExpr(
            "IF(support_1 <= support_2, item_1, item_2) AS item_1",
            "IF(support_1 <= support_2, item_2, item_1) AS item_2",
            "support",
        )

    def _extend(
        self, occurrences: DataFrame, candidates: DataFrame, size: int
    ) -> DataFrame:
        """Find the baskets containing each candidate, given the occurrences of itemsets with ``size - 1`` items."""
        memberships = self._all.withColumnRenamed("item", f"item_{size}")
        return occurrences.join(candidates, _item_columns(size - 1)).join(
            memberships, ["basket", f"item_{size}"], "left_semi"
        )


def _item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]


def _count_pairs(memberships: DataFrame) -> float:
    basket_sizes = memberships.groupBy("basket").agg(
        F.expr("double(count(*)) AS items")
    )
    return basket_sizes.agg(F.expr("sum(items * (items - 1) / 2)")).first()[0] or 0


def _count_pairs_in_blocks(memberships: DataFrame, num_tasks: int) -> DataFrame:
    """Count item co-occurrences as ``seen``, self-joining each basket in blocks of bounded size."""
    replicated = memberships.selectExpr(
        "*",
        "pmod(hash(item), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    left = replicated.selectExpr(
        "basket", "own AS row", "other AS column", "item AS item_1", "slack AS slack_1"
    )
    right = replicated.selectExpr(
        "basket", "other AS row", "own AS column", "item AS item_2", "slack AS slack_2"
    )
    join_keys = ["basket", "row", "column"]
    if num_tasks > memberships.sparkSession.sparkContext.defaultParallelism:
        # Spark would size these tasks by input rows, but their memory use depends on the pairs they generate.
        left = left.repartition(num_tasks, *join_keys)
        right = right.repartition(num_tasks, *join_keys)
    return (
        left.join(right, join_keys)
        .filter("item_1 < item_2")
        .groupBy("item_1", "item_2")
        .agg(
            F.expr("count(*) AS seen"),
            F.expr("max(greatest(slack_1, slack_2, 0)) AS slack"),
        )
    )


def _candidates(previous_level: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of ``size`` items whose subsets of ``size - 1`` items are all in ``previous_level``."""
    previous_level = previous_level.select(*_item_columns(size - 1))
    last_col, new_col = _item_columns(size)[-2:]
    candidates = previous_level.join(
        pairs.select("item_1", "item_2").toDF(last_col, new_col), last_col
    )
    for subset in combinations(_item_columns(size - 1), size - 2):
        candidates = candidates.join(
            previous_level.toDF(*subset, new_col), [*subset, new_col], "left_semi"
        )
    return candidates.select(*_item_columns(size))
