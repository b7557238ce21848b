from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import documents, table_rows
from tests.support import to_multiset
from tillhouse.llm.byte_network import PADDING, WINDOW, ByteNetwork, split_into_windows
from tillhouse.llm.language_id import filter_by_language_score, train_identifier
from tillhouse.llm.queries import predicted_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
WORDS_BY_LANGUAGE = {
    "aa": ["abc", "abcabc"],
    "bb": ["cba", "cbacba"],
    "cc": ["жу", "ук"],
}


def random_sentence(rng: Random, language: str, num_words: int = 30) -> str:
    return " ".join(rng.choices(WORDS_BY_LANGUAGE[language], k=num_words))


@pytest.fixture(scope="module")
def labelled():
    rng = Random(8)
    rows = [
        (None, random_sentence(rng, language), language)
        for language in ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 3
    ]
    return [*rows, rows[0], (1, None, "dd"), (1, "123", "ee"), (2, "xyz", None)]


@pytest.fixture(scope="module")
def identifier(spark, labelled):
    return train_identifier(
        documents(spark, labelled, LABELLED_SCHEMA), sample_rows=100, steps=100
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.initial(3, rng))
    )
    windows, _ = split_into_windows([rng.bytes(WINDOW) for _ in range(4)])
    labels = np.array([0, 1, 2, 1])

    def compute_loss(model):
        return -np.log(model.probabilities(windows)[np.arange(4), labels]).mean()

    for (name, param), gradient in zip(
        network._asdict().items(), network.gradients(windows, labels)
    ):
        step = (
            1e-7
            * rng.normal(size=param.shape)
            * (param != 0 if name == "filters" else 1)
        )
        loss_delta = compute_loss(
            network._replace(**{name: param + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3, abs=0)


def test_windows_cover_every_byte_once():
    texts = [b"", b"a", b"b" * WINDOW, bytes(range(200))]
    windows, offsets = split_into_windows(texts)
    assert [
        text_windows[:, :WINDOW].tobytes().rstrip(PADDING)
        for text_windows in np.split(windows, offsets[1:])
    ] == texts


def test_predicts_from_full_text_and_returns_undetermined_without_letters(
    spark, identifier
):
    rng = Random(9)
    mixed_text = (
        f"{random_sentence(rng, 'aa', 9000)} {random_sentence(rng, 'bb', 30_000)}"
    )
    digit_prefixed_text = f"{'1 ' * 5000}{random_sentence(rng, 'cc')}"
    expected = [
        (mixed_text, "bb"),
        (digit_prefixed_text, "cc"),
        ("ABC ABC", "aa"),
        (None, "und"),
        ("", "und"),
        ("1 €!", "und"),
    ] * 2
    docs = documents(
        spark, [(None, text, "cc") for text, _ in expected], LABELLED_SCHEMA
    )
    predictions = (
        docs.select("text", identifier.predict(docs).alias("p"))
        .select("text", "p.*")
        .collect()
    )
    assert to_multiset(row[:2] for row in predictions) == to_multiset(expected)
    assert all(
        row.score == 0 if row.language == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    filtered_df = filter_by_language_score(docs, identifier, min_score=0.85)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("text")
    ) == to_multiset(zip([digit_prefixed_text, "ABC ABC"] * 2))


def test_training_is_independent_of_row_order_and_ids(spark, labelled, identifier):
    reversed_df = documents(
        spark, [(7, *row[1:]) for row in reversed(labelled)], LABELLED_SCHEMA
    )
    retrained = train_identifier(reversed_df, sample_rows=100, steps=100)
    assert retrained.languages == identifier.languages == ("aa", "bb", "cc")
    assert np.allclose(retrained.network.weights, identifier.network.weights)


def test_empty_training_set_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "abc", None), (2, "12", "aa")], LABELLED_SCHEMA)
    untrained = train_identifier(docs)
    assert to_multiset(docs.select(untrained.predict(docs)["language"])) == {
        ("und",): 2
    }
    assert to_multiset(filter_by_language_score(docs, untrained).select("doc_id")) == {
        (1,): 1
    }


def test_held_out_accuracy_on_sample_data(spark, data_root):
    labels = dict(table_rows(data_root / "sf0.01", "documents", "doc_id", "lang"))
    held_out = (
        predicted_languages(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert {row.doc_id for row in held_out} == {
        i for i in labels if crc32(str(i).encode()) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
