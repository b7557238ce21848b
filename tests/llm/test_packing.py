from collections import Counter
from itertools import accumulate
from random import Random
from struct import pack
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, random_text, table_rows
from tests.support import to_multiset
from tillhouse.llm.packing import (
    decompose_length,
    default_tokenizer_path,
    pack_documents,
)
from tillhouse.llm.queries import packed_pieces
from tillhouse.llm.tokenizing import Definition, Encoder

TEXT_FRAGMENTS = [
    *"    \n\t\x1c\x85\xa0\u2003\u3000aé×ж1.-|\U0001f6d2中",
    "'s",
    "'",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_path = default_tokenizer_path().with_name(request.param)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillhouse.llm.tokenizing._KNOWN_BYTES", 5000)
        yield Encoder(Definition.read(tokenizer_path)), Tokenizer.from_file(
            str(tokenizer_path)
        )


def reference_chunks(rows, max_length):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        lengths = decompose_length(len(ids), max_length)
        for start, length in zip(accumulate(lengths, initial=0), lengths):
            yield doc_id, len(ids), start, length, pack(
                f"<{length}I", *ids[start : start + length]
            )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(both_encoders, texts):
    encoder, tokenizer = both_encoders
    actual = [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_decomposes_length_into_powers_of_two():
    assert [decompose_length(num_tokens, 8) for num_tokens in (1, 7, 8, 29)] == [
        [1],
        [4, 2, 1],
        [8],
        [8, 8, 8, 4, 1],
    ]


def test_sequences_cover_every_token_once_and_fill_batches(spark):
    rng = Random(7)
    rows = make_edge_case_rows(random_text(rng, rng.randrange(200)) for _ in range(60))
    actual = sorted(
        pack_documents(documents(spark, rows), None, 64, batch_tokens=256).collect(),
        key=lambda r: r[5],
    )
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        reference_chunks(rows, 64)
    )
    assert [row.sequence_id for row in actual] == list(range(len(actual)))
    length_counts = sorted(Counter(row.length for row in actual).items())
    assert [(row.length, row.batch) for row in actual] == [
        (n, i * n // 256) for n, count in length_counts for i in range(count)
    ]


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), max_length=1000)


def test_packing_query_matches_reference_on_sample_data(spark, data_root):
    chunks = reference_chunks(
        table_rows(data_root / "sf0.01", "documents", "doc_id", "text"), 2048
    )
    expected = [
        (doc_id, start, length, crc32(ids), num_tokens, 0)
        for doc_id, num_tokens, start, length, ids in chunks
    ]
    assert to_multiset(
        packed_pieces(spark, str(data_root / "sf0.01")).drop("sequence_id", "batch")
    ) == to_multiset(expected)
