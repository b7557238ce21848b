"""An n-gram language model with interpolated absolute discounting, trained on every token of a corpus.

Tasks pre-aggregate and compress n-gram counts, then shuffle them to shards keyed by the first two words. This limits
skew: even the most frequent word is spread across all shards, and a frequent n-gram is sent only once per batch.
Each shard is stored as one memory-mapped Elias-Fano trie.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_bytes_column, doc_id_column
from tillhouse.llm.ngram_trie import (
    NO_WORD,
    PROBABILITY_BY_CODE,
    build_trie,
    unseen_codes,
    walk_trie,
)
from tillhouse.llm.storage import is_mounted, memory_map_arrays, write_arrays
from tillhouse.llm.tasks import (
    ddl_to_arrow_schema,
    chunk_rows,
    map_rows,
    map_to_columns,
    compress_matrix,
    iter_rows,
    iter_runs,
    decompress_matrix,
)
from tillhouse.llm.vocabulary import Vocabulary, count_vocabulary, hash_tokens
from tillhouse.scratch import materialize, temporary
from tillhouse.session import create_small_dataframe

SHARD_SIZE = 1 << 20
MAX_MAPPED_BYTES = 8 << 30
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHARD_SCHEMA = "shard bigint, file string, bytes bigint, followers array<struct<shard: bigint, packed: binary>>"
_SUMMARY_SCHEMA = (
    "order int, shards bigint, files array<string>, words bigint, tokens bigint"
)
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, unigram_score double, score double"


def train_language_model(
    docs: DataFrame,
    model_dir: str,
    order: int = 3,
    discount: float = 0.75,
    shard_size: int = SHARD_SIZE,
) -> None:
    """Train an unpruned model on all of ``docs`` and write it to ``model_dir``, a new directory on shared storage.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Null text is treated as
    empty, and rows are not deduplicated. Each shard holds about ``shard_size`` words or n-grams. If ``docs`` is
    empty, the model assigns probability 1 to every token.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount between 0 and 1"
        )
    texts = docs.select(text_bytes_column(docs))
    arrays_dir = f"{model_dir}/arrays"
    shard_schema = ddl_to_arrow_schema(_SHARD_SCHEMA)
    vocabulary = count_vocabulary(texts, arrays_dir, shard_size)
    model = _Model(order, max(1, ceil(vocabulary.tokens / shard_size)), vocabulary)

    def count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in chunk_rows(rows):
            hashes, lengths = hash_tokens([text for (text,) in batch])
            ngrams = model.grams(vocabulary.ids(hashes), lengths)
            ngram_counts = np.vstack([ngrams.distinct, np.bincount(ngrams.places)])
            yield from (
                (shard, compress_matrix(ngram_counts[:, shard_slice]))
                for shard, shard_slice in ngrams.shards.items()
            )

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngram_counts = _merge_ngram_counts(
            (decompress_matrix(packed) for _, packed in iter_rows(batches)),
            2 * shard_size,
        )
        trie, roots = build_trie(
            ngram_counts[:-1],
            ngram_counts[-1],
            lambda ids: vocabulary.look_up(ids, "counts")[0],
            discount,
        )
        successor_counts = [
            {"shard": shard, "packed": compress_matrix(roots[:, indices])}
            for shard, indices in vocabulary.by_shard(roots[0])
        ]
        path = write_arrays(arrays_dir, trie)
        size_bytes = sum(values.nbytes for values in trie.values())
        yield pa.record_batch(
            [[key[0].as_py()], [path], [size_bytes], [successor_counts]],
            schema=shard_schema,
        )

    partial_counts = map_rows(
        texts, count_ngrams, "shard int, packed binary"
    ).repartitionById(model.shards, "shard")
    with temporary(
        partial_counts.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    ) as shards_df:
        shards_df.drop("followers").write.parquet(f"{model_dir}/tries")
        final_vocabulary = vocabulary.with_backoffs(
            shards_df.select(F.inline("followers")), arrays_dir, discount
        )
    summary = (
        order,
        model.shards,
        final_vocabulary.files,
        final_vocabulary.words,
        final_vocabulary.tokens,
    )
    create_small_dataframe(docs.sparkSession, [summary], _SUMMARY_SCHEMA).write.parquet(
        f"{model_dir}/summary"
    )


def score_documents(
    docs: DataFrame, model_dir: str, mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Score each row of ``docs`` with the model in ``model_dir``. Null or empty text is scored as one end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities: ``unigram_score`` (word counts with add-0.5 smoothing) and ``score`` (the full model).

    If the tries are on a mounted file system and fit in ``mapped_bytes``, every task memory-maps them and no shuffle
    is needed. Otherwise, n-grams are shuffled by shard and each task reads one trie at a time. Both strategies
    produce the same scores.
    """
    order, num_shards, *vocabulary_fields = docs.sparkSession.read.parquet(
        f"{model_dir}/summary"
    ).first()
    model = _Model(order, num_shards, Vocabulary(*vocabulary_fields))
    tries = docs.sparkSession.read.parquet(f"{model_dir}/tries")
    texts = docs.select(doc_id_column(docs), text_bytes_column(docs))
    if (
        is_mounted(model_dir)
        and (tries.agg(F.sum("bytes")).first()[0] or 0) <= mapped_bytes
    ):
        return _score_map_side(
            texts, model, dict(tries.select("shard", "file").collect())
        )
    return _score_by_shard(texts, model, tries)


class _NgramBatch(NamedTuple):
    """A batch's ``distinct`` n-grams as sorted columns, each token's index into them, and each shard's slice."""

    distinct: np.ndarray
    places: np.ndarray
    shards: dict[int, slice]


@dataclass(frozen=True)
class _Model:
    order: int
    shards: int
    vocabulary: Vocabulary

    def lots(
        self, rows: Iterator[tuple]
    ) -> Iterator[tuple[Sequence, np.ndarray, np.ndarray]]:
        """Yield the document ids, flattened token ids and per-document token counts for each batch of rows."""
        for batch in chunk_rows(rows):
            doc_ids, texts = zip(*batch)
            hashes, lengths = hash_tokens(texts)
            yield doc_ids, self.vocabulary.ids(hashes), lengths

    def grams(self, ids: np.ndarray, lengths: np.ndarray) -> _NgramBatch:
        """Extract the n-gram starting just before each token. A text's end token is the next text's initial context."""
        remaining = lengths.cumsum().repeat(lengths) - np.arange(len(ids))
        words = [
            np.where(remaining > offset, np.roll(ids, -offset), NO_WORD)
            for offset in range(-1, self.order - 1)
        ]
        prefix_hashes = (
            words[0].view(np.uint64) * _HASH_MULTIPLIER ^ words[1].view(np.uint64)
        ) * _HASH_MULTIPLIER >> 32
        distinct, inverse = _distinct_columns(
            [prefix_hashes.view(np.int64) % self.shards, *words]
        )
        return _NgramBatch(distinct[1:], inverse, dict(iter_runs(distinct[0])))

    def scores(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        ngrams: _NgramBatch,
        codes_by_shard: Mapping[int, np.ndarray],
    ) -> list:
        """Compute the output columns after ``doc_id`` from the probability codes looked up in each shard."""
        codes = unseen_codes(ngrams.distinct)
        for shard, shard_codes in codes_by_shard.items():
            codes[:, ngrams.shards[shard]] = shard_codes
        counts, backoff_codes = self.vocabulary.look_up(ids, "counts", "backoffs")
        probs = unigram_probs = (counts + 0.5) / (
            self.vocabulary.tokens + 0.5 * (self.vocabulary.words + 1)
        )
        for offset, level_codes in enumerate(zip(codes[::2], codes[1::2])):
            # A token's context is the lower-order n-gram ending at the previous token.
            backoff_probs = PROBABILITY_BY_CODE[np.roll(backoff_codes, 1)] * probs
            prob_codes, backoff_codes = (
                np.roll(code_row[ngrams.places], offset) for code_row in level_codes
            )
            probs = PROBABILITY_BY_CODE[prob_codes] + backoff_probs
        token_metrics = (
            (counts > 0).astype(np.int64),
            np.log10(unigram_probs),
            np.log10(probs),
        )
        n_known, *log_probs = (
            np.add.reduceat(values, lengths.cumsum() - lengths)
            for values in token_metrics
        )
        return [
            lengths,
            n_known,
            np.full(len(lengths), self.vocabulary.tokens),
            *log_probs,
        ]


def _score_map_side(
    texts: DataFrame, model: _Model, trie_paths: Mapping[int, str]
) -> DataFrame:
    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tries = {shard: memory_map_arrays(path) for shard, path in trie_paths.items()}
        for doc_ids, ids, lengths in model.lots(rows):
            ngrams = model.grams(ids, lengths)
            lookup_shards = ngrams.shards.keys() & tries.keys()
            codes_by_shard = {
                shard: walk_trie(tries[shard], ngrams.distinct[:, ngrams.shards[shard]])
                for shard in lookup_shards
            }
            yield doc_ids, *model.scores(ids, lengths, ngrams, codes_by_shard)

    return map_to_columns(texts, score_partition, _SCORES_SCHEMA)


def _score_by_shard(texts: DataFrame, model: _Model, tries: DataFrame) -> DataFrame:
    def encode_batches(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_ids, compress_matrix(ids[None]), compress_matrix(lengths[None]))
            for doc_ids, ids, lengths in model.lots(rows)
        )

    def build_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch_id, packed_ids, packed_lengths in rows:
            ngrams = model.grams(
                decompress_matrix(packed_ids)[0], decompress_matrix(packed_lengths)[0]
            )
            yield from (
                (batch_id, shard, compress_matrix(ngrams.distinct[:, shard_slice]))
                for shard, shard_slice in ngrams.shards.items()
            )

    def look_up_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (shard, path), shard_requests in groupby(rows, key=lambda row: row[:2]):
            trie = memory_map_arrays(path)
            yield from (
                (
                    batch_id,
                    shard,
                    compress_matrix(walk_trie(trie, decompress_matrix(ngrams))),
                )
                for _, _, batch_id, ngrams in shard_requests
            )

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, packed_ids, packed_lengths, shard_results in rows:
            [ids], [lengths] = decompress_matrix(packed_ids), decompress_matrix(
                packed_lengths
            )
            codes_by_shard = {
                result["shard"]: decompress_matrix(result["codes"])
                for result in shard_results or ()
            }
            yield doc_ids, *model.scores(
                ids, lengths, model.grams(ids, lengths), codes_by_shard
            )

    batches = map_rows(
        texts, encode_batches, "doc_ids array<bigint>, ids binary, lengths binary"
    )
    batches = materialize(batches.withColumn("lot", F.monotonically_increasing_id()))
    requests = map_rows(
        batches.select("lot", "ids", "lengths"),
        build_requests,
        "lot bigint, shard bigint, grams binary",
    )
    routed_requests = requests.join(tries.hint("merge"), "shard").select(
        "shard", "file", "lot", "grams"
    )
    lookup_results = map_rows(
        routed_requests, look_up_ngrams, "lot bigint, shard bigint, codes binary"
    )
    results_by_batch = lookup_results.groupBy("lot").agg(
        F.collect_list(F.struct("shard", "codes")).alias("answers")
    )
    return map_to_columns(
        batches.join(results_by_batch, "lot", "left").drop("lot"),
        score_partition,
        _SCORES_SCHEMA,
    )


def _distinct_columns(matrix: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of ``matrix`` and each input column's index into them."""
    keys, key_range = 0, 1
    for row in matrix:
        radix = int(row.max()) + 1
        if key_range * radix >= 1 << 63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            key_range = len(unique_keys)
        keys = keys * radix + row
        key_range = key_range * radix
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return np.stack([row[unique_indices] for row in matrix]), inverse


def _merge_ngram_counts(
    blocks: Iterator[np.ndarray], merge_threshold: int
) -> np.ndarray:
    """Concatenate blocks that hold one n-gram per column, with counts in the last row.

    Counts for duplicate n-grams are summed whenever more than ``merge_threshold`` new columns have been buffered.
    """
    buffer, num_unmerged = [], 0
    for block in blocks:
        buffer.append(block)
        num_unmerged += block.shape[1]
        if num_unmerged > merge_threshold:
            *words, counts = np.hstack(buffer)
            distinct, inverse = _distinct_columns(words)
            buffer = [
                np.vstack([distinct, np.bincount(inverse, counts).astype(np.int64)])
            ]
            num_unmerged = 0
    return np.hstack(buffer)
