from math import floor, inf, nan
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents
from tests.support import assert_matches_sql_definition, to_multiset
from tillhouse.llm.queries import nearest_vectors
from tillhouse.llm.vector_search import (
    ApproximationFile,
    TopKAccumulator,
    build_approximation_arrays,
    quantize_embeddings,
    search_top_k,
    write_approximation_files,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_ROWS = [
    (900, None),
    (901, [1, None]),
    (902, [nan]),
    (903, [-inf, 1]),
    (None, [1]),
]


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    scores_by_query = {}
    for query_id, query in vectors:
        scores = scores_by_query.setdefault(query_id, {})
        for vec_id, vector in vectors:
            score = min(
                max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
            )
            scores[vec_id] = max(scores.get(vec_id, score), score)
    for query_id, scores in scores_by_query.items():
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


def make_mixed_rows():
    rng = Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(90)]
    rows += [
        (100 + i, [rng.choice([-1, 0, 1]) for _ in range(rng.randrange(8))])
        for i in range(40)
    ]
    rows += [(-i, rows[0][1]) for i in range(1, 60)]
    return [
        *rows,
        rows[5],
        (6, rows[7][1]),
        (800, [1e9, -1e-9]),
        (801, [3e9]),
        (802, [-3e9]),
    ]


@pytest.mark.parametrize(
    "rows",
    [make_mixed_rows(), make_mixed_rows()[-3:], []],
    ids=["ties and copies", "fewer than k", "none"],
)
def test_search_top_k_matches_brute_force(spark, tmp_path, rows):
    vectors = quantize_embeddings(
        documents(spark, rows + INVALID_ROWS, EMBEDDINGS_SCHEMA)
    )
    files = write_approximation_files(vectors, str(tmp_path), block_components=60)
    assert to_multiset(search_top_k(vectors, files, k=4)) == to_multiset(
        brute_force_top_k(rows, 4)
    )


def test_score_bounds_prune_most_exact_vector_reads():
    matrix = np.random.default_rng(0).normal(0, 32, (8000, 64)).astype(np.int64)
    top_k = TopKAccumulator(0, k=5)
    ApproximationFile(
        build_approximation_arrays(np.arange(len(matrix)), matrix)
    ).search(matrix[:1], [top_k])
    assert (
        top_k.nearest == sorted(zip(-matrix[1:] @ matrix[0], range(1, len(matrix))))[:5]
    )
    assert top_k.reads < 0.05 * len(matrix)


def test_nearest_vectors_matches_sql_definition(spark, data_root):
    assert_matches_sql_definition(
        nearest_vectors(spark, str(data_root / "sf0.1")),
        nearest_vectors,
        data_root / "sf0.1",
    )
