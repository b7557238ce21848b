from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_rows, random_text, split_words
from tests.support import assert_matches_sql_definition, to_multiset
from tillhouse.llm.queries import repeated_substrings
from tillhouse.llm.relative_lz import ReferenceBlock
from tillhouse.llm.substrings import remove_repeated_substrings


def reference_duplicate_positions(tokenized_docs, window):
    """Return, for each document, the word positions covered by n-grams that occur more than once in the corpus."""
    doc_ngrams = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        for ngrams in doc_ngrams
    ]


def make_reference_block(passages) -> ReferenceBlock:
    return ReferenceBlock(
        np.unique(np.concatenate(passages), return_inverse=True)[1],
        np.array([*map(len, passages)]),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=30), min_size=1, max_size=6
    ),
    st.integers(1, 6),
)
def test_duplicate_spans_match_brute_force(passages, window):
    actual = [set() for _ in passages]
    for passage_idx, start, end in zip(
        *make_reference_block(passages).duplicate_spans(window)
    ):
        actual[passage_idx].update(range(start, end))
    assert actual == reference_duplicate_positions(passages, window)


def test_finds_match_spanning_greedy_factor_boundary():
    block = make_reference_block([list("abcdef"), list("abcd"), list("cdef")])
    assert list(zip(*block.factors()))[:2] == [(0, 4), (4, 2)]
    assert next(zip(*block.duplicate_spans(4))) == (0, 0, 6)


@pytest.mark.parametrize(
    ("window", "block_words"), [(35, 1 << 19), (35, 400), (4, 200), (1, 1 << 19)]
)
def test_substring_removal_matches_brute_force(spark, window, block_words):
    rng = Random(window)
    shared_passages = [
        random_text(rng, num_words) for num_words in (20, 34, 35, 36, 90)
    ]
    texts = [
        f"{random_text(rng, rng.randrange(40))}\n{rng.choice(shared_passages)}\t{random_text(rng, 9)}"
        for _ in range(60)
    ]
    phrases = [random_text(rng, 35) + " ", random_text(rng, 3) + " "]
    rows = make_edge_case_rows(
        [
            *texts,
            phrases[0] * 2,
            phrases[1] * 13,
            "x " * 35,
            "y " * 36,
            random_text(rng, 3000, 2),
            shared_passages[4].upper(),
        ]
    )
    tokenized_docs = [split_words(text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            frozenset(removed),
            *(word for pos, word in enumerate(words) if pos not in removed),
        )
        for (doc_id, _), words, removed in zip(
            rows, tokenized_docs, reference_duplicate_positions(tokenized_docs, window)
        )
    ]
    actual = [
        (
            *row[:3],
            frozenset(pos for span in row.spans for pos in range(*span)),
            *split_words(row.text),
        )
        for row in remove_repeated_substrings(
            documents(spark, rows), window, block_words
        ).collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_preserves_whitespace_of_remaining_words(spark):
    docs_df = documents(spark, [(1, " a\n\nb c d\te "), (2, "b  c d")])
    assert to_multiset(
        remove_repeated_substrings(docs_df, window=3).select("doc_id", "text")
    ) == to_multiset([(1, " a\n\ne "), (2, "")])
    assert remove_repeated_substrings(docs_df.limit(0)).isEmpty()


def test_removes_all_words_from_duplicate_rows_with_null_id(spark):
    docs_df = documents(
        spark,
        [(None, random_text(Random(1), 200))] * 2000
        + [(1, random_text(Random(2), 200))],
    )
    cleaned_df = remove_repeated_substrings(docs_df).selectExpr(
        "doc_id", "n_removed", "size(spans)"
    )
    assert to_multiset(cleaned_df) == {(None, 200, 1): 2000, (1, 0, 0): 1}


def test_repeated_substrings_matches_sql_definition(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql_definition(
        repeated_substrings(spark, str(data_dir)), repeated_substrings, data_dir
    )
