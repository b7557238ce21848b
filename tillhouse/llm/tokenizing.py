"""Batch tokenization that runs the tokenizer only once per distinct word."""

import json
from collections.abc import Sequence
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 512
_TOKEN_CACHE_SCHEMA = pa.schema(
    {"piece": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
)
_KNOWN_BYTES = 24 << 20

# Character classes used to find split boundaries. Punctuation that occurs in special tokens counts as _OTHER_VISIBLE.
_BLANK, _LETTER, _SIGN, _OTHER_VISIBLE, _ENDS_LATIN_LETTER = range(1, 6)
_CHAR_CLASS_MEMBERS = {
    _BLANK: b" \t\r\n",
    _LETTER: ascii_letters.encode(),
    _SIGN: b'.,:;!?"()*#$%&/-',
    _OTHER_VISIBLE: range(0x21, 0x7F),
    _ENDS_LATIN_LETTER: [
        code for code in range(0x80, 0xC0) if bytes([0xC3, code]).decode().isalpha()
    ],
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, members in _CHAR_CLASS_MEMBERS.items()
            if code in members
        ),
        0,
    )
    for code in range(256)
)


class Definition(NamedTuple):
    """A tokenizer's JSON ``text`` and the byte length of each token (``None`` if boundary splitting is unsupported)."""

    text: str
    token_bytes: np.ndarray | None

    @classmethod
    def read(cls, path: str | Path) -> "Definition":
        text = Path(path).read_text(encoding="utf-8")
        if not _supports_boundary_splitting(json.loads(text)):
            return cls(text, None)
        vocabulary = Tokenizer.from_str(text).get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return cls(text, token_bytes)


class Encoder:
    """Caching encoder that returns the same ids as the tokenizer in ``definition``, without adding special tokens.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts can be split at
    those boundaries. Each distinct piece is encoded once and stored in a size-limited cache. Other tokenizer types
    fall back to encoding whole texts.
    """

    def __init__(self, definition: Definition):
        self._tokenizer = Tokenizer.from_str(definition.text)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = definition.token_bytes
        self._known = pa.record_batch([[], []], schema=_TOKEN_CACHE_SCHEMA)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        if self._token_bytes is None or not any(texts):
            return [self._ids(text) for text in texts]
        concatenated = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _find_split_boundaries(concatenated)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(concatenated)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._look_up(pieces.dictionary).take(pieces.indices)
        return np.split(
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[piece_offsets.searchsorted(text_offsets[1:-1])],
        )

    def _look_up(self, pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return the token ids for each of the distinct ``pieces``. A full cache evicts its newest entries first."""
        while self._known.nbytes > _KNOWN_BYTES:
            self._known = self._known[: len(self._known) // 2]
        piece_indices = (
            pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(pieces), -1)
        cache_rows[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        if len(misses := pieces.filter(cache_rows < 0)):
            cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(misses))
            self._known = pa.concat_batches(
                [
                    self._known,
                    pa.record_batch(
                        [misses, self._encode_each(misses)], _TOKEN_CACHE_SCHEMA
                    ),
                ]
            )
        return self._known["ids"].take(cache_rows)

    def _encode_each(self, pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Encode pieces that meet at split boundaries in one call, then separate their ids using token byte lengths."""
        piece_offsets = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1)
        concatenated = pieces.buffers()[2].to_pybytes()[: piece_offsets[-1]]
        is_batch_boundary = ~_find_split_boundaries(concatenated)[piece_offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        batch_offsets = piece_offsets[is_batch_boundary].tolist()
        ids = np.concatenate(
            [
                self._ids(concatenated[start:end])
                for start, end in zip(batch_offsets, batch_offsets[1:])
            ]
        )
        return pa.LargeListArray.from_arrays(
            self._token_bytes[ids].cumsum().searchsorted(piece_offsets, "right"), ids
        )

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _find_split_boundaries(text: bytes) -> np.ndarray:
    """Return a mask of split boundaries over all byte offsets, including the end offset.

    A boundary is where whitespace follows a visible character or punctuation follows a letter.
    """
    padded = b"\0\0" + text + b"\0"
    char_classes = np.frombuffer(padded.translate(_CHAR_CLASS_TABLE), np.uint8)
    lead_byte = np.frombuffer(padded, np.uint8)[:-2]
    previous = char_classes[1:-1]
    current = char_classes[2:]
    after_letter = (previous == _LETTER) | (lead_byte == 0xC3) & (
        previous == _ENDS_LATIN_LETTER
    )
    after_visible = (
        after_letter
        | (previous == _SIGN)
        | (previous == _OTHER_VISIBLE)
        | (0xC3 <= lead_byte) & (lead_byte <= 0xDF)
    )
    return after_visible & (current == _BLANK) | after_letter & (current == _SIGN)


def _supports_boundary_splitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens_are_safe = all(
        not (
            _find_split_boundaries(token["content"].encode()).any()
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        )
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and added_tokens_are_safe
    )
