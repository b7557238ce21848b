import re
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    random_text,
    table_rows,
)
from tests.support import to_multiset, row_traffic, settings
from tillhouse.llm.decontamination import (
    SeedScheme,
    find_benchmark_overlaps,
    flag_contaminated,
    drop_contaminated,
)
from tillhouse.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_overlaps(rows, items):
    """Brute-force every alignment with every benchmark item, looking for 11 matching words in a 13-word window."""
    inverted_index = defaultdict(list)
    for item_id, text in set(items):
        for item_pos, word in enumerate(re.findall(r"[^\W_]+", (text or "").lower())):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in set(rows):
        matches = defaultdict(list)
        for doc_pos, word in enumerate(re.findall(r"[^\W_]+", (text or "").lower())):
            for item_id, item_pos in inverted_index.get(word, ()):
                matches[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, diagonal), positions in matches.items():
            if spans := [
                (first, last)
                for first, last in zip(positions, positions[10:])
                if last - first < 13
            ]:
                yield doc_id, item_id, spans[0][0], spans[-1][1] + 1, spans[0][
                    0
                ] - diagonal


@pytest.mark.parametrize(
    "limits",
    [(0, 128), (1 << 24, 128), (0, 0)],
    ids=["shuffled", "broadcast", "extended"],
)
def test_overlaps_match_brute_force_reference(spark, limits):
    rng = Random(1)
    items = [
        *((i, random_text(rng, rng.randrange(9, 40), 300)) for i in range(12)),
        (12, None),
        (None, ""),
    ]

    def make_noisy_excerpt():
        words = [
            w.upper() + "," if rng.random() > 0.15 else "other"
            for w in rng.choice(items[:12])[1].split()
        ]
        return " ".join(
            [
                random_text(rng, rng.randrange(3), 300),
                *words[rng.randrange(6) :],
                random_text(rng, 2, 300),
            ]
        )

    rows = make_edge_case_rows(make_noisy_excerpt() for _ in range(150))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = documents(spark, rows)
        benchmark_df = documents(spark, items + items, BENCHMARK_SCHEMA)
        actual = to_multiset(
            find_benchmark_overlaps(docs, benchmark_df, SeedScheme(), *limits).drop(
                "identity"
            )
        )
    assert 50 < len(actual) < 150
    assert actual == to_multiset(reference_overlaps(rows, items))


def test_flags_overlaps_with_two_substitutions_but_not_three(spark):
    item_words = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            len(positions),
            " ".join(
                "other" if i in positions else word for i, word in enumerate(item_words)
            ),
        )
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows),
        documents(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
    )
    assert to_multiset(flagged_df.select("doc_id", "contaminated")) == {
        (2, True): 78,
        (3, False): 286,
    }


def test_common_prefix_does_not_cause_join_explosion(spark):
    rng = Random(3)
    prefix = "which of the following best describes the"
    items = [(i, f"{prefix} {random_text(rng, 8, 10**6)}") for i in range(1000)]
    rows = [(i, f"{prefix} {random_text(rng, 8, 10**6)}") for i in range(300)] + [
        (300, items[7][1]),
        (301, prefix),
    ]
    docs = documents(spark, rows)
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)

    def count_shuffled_rows(**limits):
        with row_traffic(spark) as metrics:
            assert to_multiset(
                find_benchmark_overlaps(docs, benchmark_df, **limits).drop("identity")
            ) == to_multiset([(300, 7, 0, 15, 0)])
        return metrics["shuffled"]

    assert (
        0
        < count_shuffled_rows()
        < len(rows) * len(items) / 2
        < count_shuffled_rows(seed_places=len(items))
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedScheme(masks=("######",))


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    passage = random_text(Random(2), 20)
    clean_rows = make_edge_case_rows(["short"])
    docs = documents(
        spark, [*clean_rows, (0, passage), (None, f"{'la ' * 50_000}{passage}")]
    )
    benchmark_df = documents(spark, [(None, passage)], BENCHMARK_SCHEMA)
    result_df = drop_contaminated(docs, benchmark_df)
    assert result_df.columns == docs.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == docs.count()
    assert flag_contaminated(docs.limit(0), benchmark_df).isEmpty()


def test_contamination_query_matches_reference_without_python_udfs(
    spark, data_root, capsys
):
    sf_dir = data_root / "sf0.001"
    result_df = benchmark_contamination(spark, str(sf_dir))
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_query_plan(result_df, capsys)
    )
    rows = table_rows(sf_dir, "documents", "doc_id", "text")
    items = table_rows(sf_dir, "benchmark", "item_id", "text")
    contaminated_ids = {overlap[0] for overlap in reference_overlaps(rows, items)}
    assert contaminated_ids and to_multiset(
        result_df.select("doc_id", "contaminated")
    ) == to_multiset((i, i in contaminated_ids) for i, _ in rows)
