from datetime import datetime, timedelta
from itertools import zip_longest
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, row_traffic, settings
from tillhouse.operators.join_spec import Join, JoinSpec
from tillhouse.operators.joins import as_of_join, with_membership_flag
from tillhouse.plans.wide import ORDER_LINES
from tillhouse.scratch import materialize
from tillhouse.session import create_small_dataframe

START = datetime(2025, 3, 9)


@pytest.mark.parametrize("extend_first", [False, True])
@pytest.mark.parametrize("max_comparisons", [1, 1000])
def test_as_of_join_matches_brute_force(spark, extend_first, max_comparisons):
    rng, history = Random(2), []
    for key, num_versions, unit in [
        (1, 40, timedelta(hours=1)),
        (2, 1, timedelta(hours=1)),
        (3, 9, timedelta.resolution),
    ]:
        starts = sorted(START + n * unit for n in rng.sample(range(60), num_versions))
        history += [
            (key, start, end, f"{key} from {start}")
            for start, end in zip_longest(starts, starts[1:])
        ]
    del history[5:8]
    event_times = [
        None,
        *(
            START + n * unit
            for n in range(-2, 64)
            for unit in (timedelta(hours=1), timedelta.resolution)
        ),
    ]
    facts = [
        (key, event_time) for key in (None, 1, 2, 3, 4) for event_time in event_times
    ]

    def get_expected_label(key, event_time):
        versions = [row for row in history if row[0] == key and event_time]
        for i, (_, start, end, text) in enumerate(versions):
            if (start <= event_time or extend_first and i == 0) and (
                end is None or event_time < end
            ):
                return text
        return None

    joined_df = as_of_join(
        create_small_dataframe(spark, facts, "key int, at timestamp_ntz"),
        create_small_dataframe(
            spark,
            history,
            "key int, valid_from timestamp_ntz, valid_to timestamp_ntz, text string",
        ),
        "key",
        "at",
        {"label": "text"},
        extend_first=extend_first,
        max_comparisons=max_comparisons,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*fact, get_expected_label(*fact)) for fact in facts
    )


def test_as_of_join_avoids_quadratic_comparisons_after_version_burst(spark):
    num_rows = 300_000
    start_expr = f"TIMESTAMP_NTZ '{START}'"
    history_df = spark.range(num_rows).selectExpr(
        "1 AS key",
        "id AS number",
        f"IF(id = 0, {start_expr} - INTERVAL 1 YEAR, {start_expr} + id * INTERVAL 1 MICROSECOND) AS valid_from",
        f"IF(id < {num_rows - 1}, {start_expr} + (id + 1) * INTERVAL 1 MICROSECOND, NULL) AS valid_to",
    )
    facts_df = spark.range(num_rows).selectExpr(
        "1 AS key", f"{start_expr} + (id + 1) * INTERVAL 1 HOUR AS at"
    )
    joined_df = as_of_join(facts_df, history_df, "key", "at", {"version": "number"})
    assert to_multiset(joined_df.groupBy("version").count()) == to_multiset(
        [(num_rows - 1, num_rows)]
    )


def test_sentinel_valid_from_does_not_skew_as_of_join_buckets(spark):
    """Comparing every fact with every version would take 10 ** 11 steps here."""
    num_rows = 300_000
    start_expr = f"TIMESTAMP_NTZ '{START}'"
    history_df = spark.range(num_rows).selectExpr(
        "1 AS key",
        "id AS number",
        f"IF(id = 0, TIMESTAMP_NTZ '0001-01-01', {start_expr} + id * INTERVAL 1 SECOND) AS valid_from",
        f"{start_expr} + (id + 1) * INTERVAL 1 SECOND AS valid_to",
    )
    facts_df = spark.range(num_rows).selectExpr(
        "1 AS key", "id", f"{start_expr} + (id + id % 2 / 2) * INTERVAL 1 SECOND AS at"
    )
    assert (
        as_of_join(facts_df, history_df, "key", "at", {"version": "number"})
        .filter("version = id")
        .count()
        == num_rows
    )


def test_as_of_join_does_not_shuffle_facts_for_small_extended_history(spark):
    validity_exprs = (
        f"TIMESTAMP_NTZ '{START}' AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
    )
    history_df = materialize(
        spark.range(2000).selectExpr(
            "id AS key", "md5(string(id)) AS text", *validity_exprs
        )
    )
    facts_df = materialize(
        spark.range(200_000).selectExpr(
            "id % 2000 AS key", "id", "TIMESTAMP_NTZ '2020-01-01' AS at"
        )
    )
    with row_traffic(spark) as metrics:
        joined_df = as_of_join(
            facts_df, history_df, "key", "at", {"label": "text"}, extend_first=True
        )
        assert joined_df.selectExpr("count(label)").first()[0] == 200_000
    assert metrics["shuffled"] < 10_000


def test_membership_flag_does_not_duplicate_rows_or_match_nulls(spark):
    df = create_small_dataframe(spark, [(1,), (2,), (None,)], "id int")
    members_df = create_small_dataframe(spark, [(1,), (1,), (None,)], "other int")
    assert to_multiset(
        with_membership_flag(df, "id", members_df, "known")
    ) == to_multiset([(1, True), (2, False), (None, False)])


@pytest.fixture
def tables(spark):
    return {
        "one": create_small_dataframe(
            spark, [(1, 10), (1, 10), (2, 20), (3, 5), (None, 30)], "id int, size int"
        ),
        "two": create_small_dataframe(
            spark,
            [(1, 7), (1, 15), (3, None), (4, 1), (4, 1), (None, 2)],
            "id int, weight int",
        ),
    }


@pytest.mark.parametrize(
    "on", ["a.id = b.id", "a.id = b.id AND size > weight", "a.size < b.weight"]
)
@pytest.mark.parametrize(
    "kind", ["inner", "left", "RIGHT OUTER", "full outer", "left semi", "anti"]
)
def test_join_spec_matches_equivalent_sql(spark, tables, kind, on):
    columns = {"left_id": "a.id", "doubled": "a.size * 2", "again": "c.size"}
    if kind not in ("left semi", "anti"):
        columns |= {"right_id": "b.id", "weight": "weight"}
    spec = JoinSpec(
        "one",
        "a",
        columns,
        [Join("two", "b", on, kind), Join("one", "c", "c.id = a.id + 1", "full")],
    )
    sql = f"SELECT {', '.join(columns.values())} FROM {{one}} a {kind} JOIN {{two}} b ON {on}"
    assert to_multiset(spec.build(tables)) == to_multiset(
        spark.sql(sql + " FULL JOIN {one} c ON c.id = a.id + 1", **tables)
    )


def test_from_dict_defaults_to_no_joins_and_left_join_type(tables):
    base_config = {"table": "one", "alias": "a", "columns": {"size": "a.size"}}
    assert JoinSpec.from_dict(base_config).build(tables).count() == 5
    spec = JoinSpec.from_dict(
        base_config | {"joins": [{"table": "two", "alias": "b", True: "a.id = b.id"}]}
    )
    assert spec.joins == (Join("two", "b", "a.id = b.id", "left"),)


@pytest.mark.parametrize(
    ("join", "complaint"),
    [
        ({"alias": "b"}, "no condition"),
        ({"alias": "b", "on": "  "}, "no condition"),
        ({"alias": "b", "on": "true", "type": "cross"}, "unknown join type"),
        ({"alias": "A", "on": "true"}, "aliases must differ"),
    ],
)
def test_rejects_invalid_join_specs(join, complaint):
    with pytest.raises(ValueError, match=complaint):
        JoinSpec.from_dict(
            {
                "table": "one",
                "alias": "a",
                "columns": {"x": "1"},
                "joins": [{"table": "two", **join}],
            }
        )


def test_select_prunes_only_unused_lookup_joins():
    assert ORDER_LINES.select("store_name").tables == {
        "orders",
        "order_items",
        "stores",
    }


def test_hot_key_in_large_lookup_join_does_not_skew_output_partitions(spark):
    tables = {
        "ids": spark.range(4000),
        "lines": spark.range(4000).selectExpr("id", "id DIV 3900 AS product"),
    }
    joins = [
        Join("lines", "b", "a.id = b.id", "inner"),
        Join("ids", "c", "b.product = c.id", lookup=True),
    ]
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = JoinSpec("ids", "a", {"product": "c.id"}, joins).build(tables)
        rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
    assert (
        rows_per_partition.total() == 4000 and max(rows_per_partition.values()) < 1000
    )


@pytest.mark.parametrize(
    "on", ["c.id = b.weight", "c.id = weight", "c.id = size", "c.id = b.id + a.size"]
)
@pytest.mark.parametrize("inner_on", ["a.id = b.id", "a.id = b.id AND size > 5"])
def test_large_lookup_join_matches_equivalent_sql(spark, tables, inner_on, on):
    tables |= {"ids": spark.range(12)}
    joins = [Join("two", "b", inner_on, "inner"), Join("ids", "c", on, lookup=True)]
    sql = f"SELECT a.size, c.id FROM {{one}} a JOIN {{two}} b ON {inner_on} LEFT JOIN {{ids}} c ON {on}"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = to_multiset(
            JoinSpec("one", "a", {"size": "a.size", "found": "c.id"}, joins).build(
                tables
            )
        )
    assert actual == to_multiset(spark.sql(sql, **tables))
