from datetime import datetime, timedelta
from decimal import Decimal, localcontext
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, settings
from tillhouse.operators.ordering import (
    OrderedGroups,
    with_global_row_number,
    apply_to_ordered_groups,
    with_quantile_bucket,
)
from tillhouse.session import create_small_dataframe

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("slice_rows", [7, 1000], ids=["sliced", "whole"])
def test_window_functions_match_brute_force(spark, slice_rows):
    rng = Random(0)
    start = datetime(2025, 3, 9, 2, 30)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 1, 2, i]),
            start + timedelta(microseconds=i),
            rng.choice([None, *range(99)]),
        )
        for i in rng.sample(range(1000), 150)
    ]
    df = create_small_dataframe(spark, rows, "key int, at timestamp_ntz, value int")
    sliced_flags = []

    def add_window_columns(groups, subset_df):
        sliced_flags.append(bool(groups.cuts))
        subset_df = groups.following(
            groups.previous(subset_df, "before", F.col("value")),
            "after",
            F.col("value"),
        )
        return groups.greatest_before(
            groups.rank(subset_df, "rank"), "greatest", F.col("value")
        )

    df = apply_to_ordered_groups(df, ["key"], "at", add_window_columns, slice_rows)
    assert any(sliced_flags) == (slice_rows == 7)

    def build_expected_row(key, timestamp, value):
        group = sorted(row[1:] for row in rows if row[0] == key)
        preceding = [v for t, v in group if t < timestamp]
        following = [v for t, v in group if t > timestamp]
        preceding_max = max((v for v in preceding if v is not None), default=None)
        return (
            key,
            timestamp,
            value,
            ([None] + preceding)[-1],
            (following + [None])[0],
            len(preceding) + 1,
            preceding_max,
        )

    assert to_multiset(df) == to_multiset(build_expected_row(*row) for row in rows)


def test_ties_share_a_rank_across_slices(spark):
    values = [1, 1, 2, 2, 2, 3, 5, 5]
    df = create_small_dataframe(
        spark, [(0, value) for value in values], "key int, value int"
    )
    ranked_df = OrderedGroups(["key"], "value", cuts=[2.0, 4.0]).rank(df, "rank")
    assert to_multiset(ranked_df) == to_multiset(
        (0, value, values.index(value) + 1) for value in values
    )


def test_row_numbers_and_running_sums_are_exact_across_partitions(spark):
    rng = Random(1)
    rows = [
        (i, Decimal(rng.choice(["0.01", "5.00", "5.00", "9" * 28 + ".99"])))
        for i in range(200)
    ]
    with settings(spark, NO_COALESCE_CONF):
        df = create_small_dataframe(spark, rows, "id int, amount decimal(31,2)")
        result = to_multiset(
            with_global_row_number(
                df, [F.desc("amount"), "id"], "place", running_sum_of="amount"
            )
        )
    with localcontext(prec=38):
        rows.sort(key=lambda row: (-row[1], row[0]))
        running_sums = list(accumulate(amount for _, amount in rows))
    assert result == to_multiset(
        (*row, i + 1, running_sums[i], running_sums[-1]) for i, row in enumerate(rows)
    )


@pytest.mark.parametrize(
    "values", [[], [4], [0] * 9, [0] * 6 + [1, 2, 3, 3, 9], list(range(23))]
)
def test_quantile_bucket_uses_count_of_strictly_smaller_values(spark, values):
    with settings(spark, NO_COALESCE_CONF):
        df = create_small_dataframe(spark, enumerate(values), "id int, value int")
        result = to_multiset(with_quantile_bucket(df, "value", "id", 5, "fifth"))
    assert result == to_multiset(
        (i, v, 1 + 5 * sum(o < v for o in values) // len(values))
        for i, v in enumerate(values)
    )
