"""Corpus word counts, stored in memory-mapped shards and keyed by each word's 64-bit hash."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ngram_trie import NO_WORD, backoff_codes
from tillhouse.llm.storage import memory_map_arrays, write_arrays
from tillhouse.llm.tasks import (
    hash_words,
    chunk_rows,
    map_to_columns,
    iter_rows,
    iter_runs,
    decompress_matrix,
)
from tillhouse.scratch import temporary

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = b""
_SHARD_FILE_SCHEMA = "shard bigint, file string"


def hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of ``texts`` and the token count of each text.

    A text's tokens are its words, with ASCII letters lowercased, followed by an end-of-text token.
    """
    token_hashes = [hash_words([*text.lower().split(), _END_TOKEN]) for text in texts]
    return np.concatenate(token_hashes), np.array(
        [len(hashes) for hashes in token_hashes]
    )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary hash-partitioned into shard ``files``, with ``None`` for empty shards.

    ``words`` is the distinct token count and ``tokens`` the total. Each shard ranks its words by count, and ids
    interleave the shards' ranks. This gives frequent words small ids, which compress well, without a global sort.
    """

    files: Sequence[str | None]
    words: int
    tokens: int

    def with_backoffs(
        self, successor_counts: DataFrame, output_dir: str, discount: float
    ) -> "Vocabulary":
        """Return a vocabulary whose shards also store each word's back-off weight.

        ``successor_counts`` holds ``packed`` matrices by ``shard``, with ids in the first row and counts in the second.
        """

        def write_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            arrays = memory_map_arrays(self.files[key[0].as_py()])
            distinct_successors = np.zeros_like(arrays["counts"])
            for _, packed in iter_rows(batches):
                ids, counts = decompress_matrix(packed)
                distinct_successors[(ids - 1) // len(self.files)] += counts
            arrays["backoffs"] = backoff_codes(
                distinct_successors, arrays["counts"], discount
            )
            yield pa.record_batch(
                {"shard": [key[0]], "file": [write_arrays(output_dir, arrays)]}
            )

        files = dict(
            successor_counts.select("shard", "packed")
            .groupBy("shard")
            .applyInArrow(write_shard, _SHARD_FILE_SCHEMA)
            .collect()
        )
        return replace(
            self, files=[files.get(shard) for shard in range(len(self.files))]
        )

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the 1-based id for each token hash, or ``NO_WORD`` if it is out of vocabulary."""
        unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        ids = np.full(len(unique_hashes), NO_WORD)
        for shard, indices in self._members(unique_hashes % len(self.files)):
            arrays = memory_map_arrays(self.files[shard])
            shard_rows = (
                arrays["hashes"].searchsorted(unique_hashes[indices], "right") - 1
            )
            is_known = arrays["hashes"][shard_rows] == unique_hashes[indices]
            ids[indices[is_known]] = (
                1 + arrays["ranks"][shard_rows[is_known]] * len(self.files) + shard
            )
        return ids[inverse_indices]

    def look_up(self, ids: np.ndarray, *array_names: str) -> np.ndarray:
        """Return one row per named array (``counts`` or ``backoffs``) with each id's value, or 0 for unknown ids."""
        values = np.zeros((len(array_names), len(ids)), np.int64)
        for shard, indices in self.by_shard(ids):
            arrays = memory_map_arrays(self.files[shard])
            ranks = (ids[indices] - 1) // len(self.files)
            for row, name in zip(values, array_names):
                row[indices] = arrays[name][ranks]
        return values

    def by_shard(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard with the indices of the ``ids`` it holds, skipping unknown ids."""
        return self._members(np.where(ids == NO_WORD, -1, (ids - 1) % len(self.files)))

    def _members(self, shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = shards.astype(np.min_scalar_type(-len(self.files))).argsort(
            kind="stable"
        )
        return (
            (shard, order[run])
            for shard, run in iter_runs(shards[order])
            if shard >= 0 and self.files[shard]
        )


def count_vocabulary(
    texts: DataFrame, output_dir: str, words_per_shard: int
) -> Vocabulary:
    """Count the tokens in the single binary column of ``texts`` and write the vocabulary shards to ``output_dir``."""

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunk_rows(rows):
            yield np.unique(
                hash_tokens([text for (text,) in chunk])[0], return_counts=True
            )

    def write_shard(key: tuple, words: pa.Table) -> pa.Table:
        words = words.sort_by([("count", "descending"), ("hash", "ascending")])
        hashes = words["hash"].to_numpy()
        arrays = {
            "hashes": np.sort(hashes),
            "ranks": hashes.argsort(),
            "counts": words["count"].to_numpy(),
        }
        return pa.table({"shard": [key[0]], "file": [write_arrays(output_dir, arrays)]})

    partial_counts = map_to_columns(texts, count_tokens, "hash bigint, count bigint")
    with temporary(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    ) as word_counts:
        vocabulary_size, token_count = word_counts.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        shard_count = max(1, ceil(vocabulary_size / words_per_shard))
        by_shard = word_counts.withColumn(
            "shard", F.pmod("hash", F.lit(shard_count))
        ).groupBy("shard")
        files = dict(by_shard.applyInArrow(write_shard, _SHARD_FILE_SCHEMA).collect())
    return Vocabulary(
        [files.get(shard) for shard in range(shard_count)], vocabulary_size, token_count
    )
