from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    table_rows,
    split_words,
)
from tests.support import to_multiset
from tillhouse.llm.elias_fano import EliasFano
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.ngram_trie import PROBABILITY_BY_CODE, quantise
from tillhouse.llm.queries import language_model_scores
from tillhouse.llm.storage import memory_map_arrays, write_arrays


def rounded(probability: float) -> float:
    return probability and PROBABILITY_BY_CODE[quantise(np.array(probability))]


class ReferenceLanguageModel:
    """Counter-based reference n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order=3):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngram in self.windows(text):
                self.grams.update(ngram[start:] for start in range(len(ngram)))
                self.contexts.update(ngram[start:-1] for start in range(len(ngram)))
        self.followers = Counter(ngram[:-1] for ngram in self.grams)

    def windows(self, text):
        tokens = ("start", *(word.lower() for word in split_words(text)), "end")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram, quantiser=rounded):
        total = self.contexts[ngram[:-1]]
        num_successors = self.followers[ngram[:-1]]
        if len(ngram) == 1:
            return (self.grams[ngram] + 0.5) / (total + 0.5 * (num_successors + 1))
        backoff_prob = self.probability(ngram[1:], quantiser)
        if not total:
            return backoff_prob
        return (
            quantiser(max(0, self.grams[ngram] - 0.75) / total)
            + quantiser(0.75 * num_successors / total) * backoff_prob
        )

    def row(self, text):
        ngrams = Counter(self.windows(text))
        in_vocab_count = sum(
            count for ngram, count in ngrams.items() if ngram[-1:] in self.grams
        )
        scores = (
            sum(
                n * log10(self.probability(ngram[start:]))
                for ngram, n in ngrams.items()
            )
            for start in (-1, 0)
        )
        return ngrams.total(), in_vocab_count, self.contexts[()], *scores


def assert_same_scores(actual, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1:]))

    assert sort_rows(actual) == [pytest.approx(row) for row in sort_rows(expected)]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 62).flatmap(
        lambda bits: st.lists(st.integers(0, 2**bits), min_size=1, max_size=300)
    )
)
def test_elias_fano_lookups_match_sorted_array(numbers):
    values = np.array(sorted(numbers))
    sequence = EliasFano.encode(values)
    targets = np.concatenate([values, values + 1, values // 2, [2**63 - 1]])
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    positions, is_match = sequence.successor(targets)
    assert positions.tolist() == values.searchsorted(targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact_and_supports_memory_mapping(tmp_path):
    values = np.random.default_rng(0).integers(0, 200, 100_000).cumsum()
    mapped = EliasFano(
        **memory_map_arrays(
            write_arrays(f"file://{tmp_path}", EliasFano.encode(values)._asdict())
        )
    )
    assert (
        sum(array.nbytes for array in mapped) < 1.5 * len(values)
        and not mapped.low.flags.owndata
    )
    assert (mapped.at(np.arange(len(values))) == values).all()


def test_quantisation_error_is_within_tolerance():
    probabilities = np.logspace(-6, 0, 999)
    assert PROBABILITY_BY_CODE[quantise(probabilities)] == pytest.approx(
        probabilities, rel=0.09
    )


def test_smoothed_probabilities_sum_to_one_for_each_context():
    model = ReferenceLanguageModel(["a b a b c", "b a", ""])
    for context in [
        ("start",),
        ("start", b"a"),
        (b"a", b"b"),
        (b"c", b"a"),
        (b"a", b"new"),
    ]:
        words = [b"a", b"b", b"c", "end", b"new"]
        assert sum(
            model.probability((*context, word), float) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "shard_size"), [(2, 1 << 20), (3, 150), (5, 3000)])
def test_scores_match_reference_on_both_scoring_paths(
    spark, tmp_path, order, shard_size
):
    rng = Random(order)
    train_rows = make_edge_case_rows(
        random_text(rng, rng.randrange(80), 6).upper() for _ in range(40)
    )
    eval_rows = train_rows + [(100 + i, random_text(rng, 30, 8)) for i in range(20)]
    train_language_model(
        documents(spark, train_rows), str(tmp_path), order, shard_size=shard_size
    )
    model = ReferenceLanguageModel([text for _, text in train_rows], order)
    for max_mapped_bytes in (1 << 30, 0):
        actual = score_documents(
            documents(spark, eval_rows), str(tmp_path), max_mapped_bytes
        ).collect()
        assert_same_scores(
            actual, [(doc_id, *model.row(text)) for doc_id, text in eval_rows]
        )


@pytest.mark.parametrize("texts", [[], [None]], ids=["no rows", "no words"])
def test_handles_empty_training_corpus(spark, tmp_path, texts):
    train_language_model(documents(spark, enumerate(texts)), str(tmp_path))
    docs = documents(spark, [(1, "a b")])
    for max_mapped_bytes in (1 << 30, -1):
        assert to_multiset(
            score_documents(docs, str(tmp_path), max_mapped_bytes)
        ) == to_multiset([(1, *ReferenceLanguageModel(texts).row("a b"))])
    assert score_documents(docs.limit(0), str(tmp_path)).isEmpty()


def test_query_excludes_held_out_documents_from_training(spark, data_root):
    rows = table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 5 == 1
    }
    model = ReferenceLanguageModel(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    actual = language_model_scores(spark, str(data_root / "sf0.001")).collect()
    assert_same_scores(
        actual,
        [(doc_id, doc_id in held_out_ids, *model.row(text)) for doc_id, text in rows],
    )
