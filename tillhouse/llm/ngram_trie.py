"""An Elias-Fano trie that stores one shard of an n-gram model (Pibiri and Venturini, 2017).

Each level stores its nodes grouped by parent, and ``pointers`` holds the start offset of each parent's children.
A child's word id is added to the last value before that range, so the whole level is one increasing sequence and a
child can be found by a successor search relative to its context. Probabilities are quantised to one byte each.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

from tillhouse.llm.elias_fano import EliasFano

NO_WORD = 0
CERTAIN, IMPOSSIBLE = 0, 255
_LOG10_RANGE = 14
# Maps each code to its probability. Resolution is highest near 1, where most of the probability mass lies.
PROBABILITY_BY_CODE = np.append(
    10.0 ** (-_LOG10_RANGE * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    neg_log_probs = -np.log10(probabilities.clip(10.0**-_LOG10_RANGE, 1))
    return np.rint((IMPOSSIBLE - 1) * np.sqrt(neg_log_probs / _LOG10_RANGE)).astype(
        np.uint8
    )


class TrieLevel(NamedTuple):
    """One trie level. ``shares`` holds discounted conditional probabilities and ``backoffs`` holds backoff weights."""

    pointers: EliasFano
    words: EliasFano
    shares: np.ndarray
    backoffs: np.ndarray

    def children(
        self, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node index for each (parent, word) pair, and whether that child exists."""
        start = self.pointers.at(parents)
        end = self.pointers.at(parents + 1)
        positions, is_match = self.words.successor(self.words.at(start) + words)
        return positions - 1, is_match & (start < positions) & (positions <= end)


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    get_word_counts: Callable[[np.ndarray], np.ndarray],
    discount: float,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Build a trie smoothed with absolute discounting.

    Returns the trie's arrays and a two-row matrix of its first-level word ids and their child counts.

    Each column of ``ngrams`` is an n-gram, padded with ``NO_WORD`` past the end of its text, and ``counts`` holds its
    frequency. All n-grams with the same two-word prefix must be in the same shard. A first word can appear in
    several shards, so its total count comes from ``get_word_counts``.
    """
    arrays = {}
    nodes = np.zeros(len(counts), np.int64)
    context_counts = counts.sum(keepdims=True)
    for depth in range(len(ngrams)):
        has_word = ngrams[depth] != NO_WORD
        ngrams, counts, radix = (
            ngrams[:, has_word],
            counts[has_word],
            int(ngrams[depth].max(initial=0)) + 1,
        )
        keys, nodes = np.unique(
            nodes[has_word] * radix + ngrams[depth], return_inverse=True
        )
        parents, words = np.divmod(keys, radix)
        fan_out = np.bincount(parents, minlength=len(context_counts))
        gaps = np.where(
            np.diff(parents, prepend=-1) > 0, words, np.diff(words, prepend=0)
        )
        for name, deltas in (("pointers", fan_out), ("words", gaps)):
            sequence = EliasFano.encode(np.append(0, deltas.cumsum()))
            arrays |= {
                f"{depth}.{name}.{field}": values
                for field, values in sequence._asdict().items()
            }

        if depth == 0:
            roots = [words]
            context_counts = get_word_counts(words)
            continue
        if depth == 1:
            roots.append(fan_out)
        else:
            arrays[f"{depth - 1}.backoffs"] = backoff_codes(
                fan_out, context_counts, discount
            )
        node_counts = np.bincount(nodes, counts)
        arrays[f"{depth}.shares"] = quantise(
            (node_counts - discount) / context_counts[parents]
        )
        context_counts = node_counts
    return arrays, np.stack(roots)


def backoff_codes(
    successor_counts: np.ndarray, context_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return quantised backoff weights: ``discount`` * distinct successors / context count, or 1 if there are none."""
    return quantise(
        np.where(successor_counts > 0, discount * successor_counts / context_counts, 1)
    )


def unseen_codes(ngrams: np.ndarray) -> np.ndarray:
    """Return the codes :func:`walk_trie` uses for unseen n-grams: probability 0 and backoff weight 1."""
    return np.tile(
        np.array([[IMPOSSIBLE], [CERTAIN]], np.uint8),
        (len(ngrams) - 1, ngrams.shape[1]),
    )


def walk_trie(arrays: Mapping[str, np.ndarray], ngrams: np.ndarray) -> np.ndarray:
    """Look up the probability and backoff codes for every prefix of two or more words in each column of ``ngrams``."""
    codes = unseen_codes(ngrams)
    active = np.arange(ngrams.shape[1])
    nodes = np.zeros(1, np.int64)
    for depth, words in enumerate(ngrams):
        level = _load_level(arrays, depth)
        nodes, found = level.children(nodes, words[active])
        nodes, active = nodes[found], active[found]
        for row, values in enumerate(
            (level.shares, level.backoffs), start=2 * depth - 2
        ):
            if values is not None:
                codes[row, active] = values[nodes]
    return codes


def _load_level(arrays: Mapping[str, np.ndarray], depth: int) -> TrieLevel:
    def load_sequence(name: str) -> EliasFano:
        return EliasFano(
            *(arrays[f"{depth}.{name}.{field}"] for field in EliasFano._fields)
        )

    probs = arrays.get(f"{depth}.shares")
    backoffs = arrays.get(f"{depth}.backoffs")
    return TrieLevel(load_sequence("pointers"), load_sequence("words"), probs, backoffs)
