"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks according to the binary decomposition of its length, and chunks are bucketed by
length. Every chunk is a full sequence, so there is no padding and no cross-document attention.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_id_column, materialise_lookup, text_column
from tillhouse.llm.tasks import chunk_rows, map_rows
from tillhouse.llm.tokenizing import ID_TYPE, Definition, Encoder
from tillhouse.scratch import materialize

_CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, task int, serial bigint"


def default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def decompose_length(num_tokens: int, max_length: int) -> list[int]:
    """Split ``num_tokens`` into chunks of ``max_length``, followed by descending powers of two for the remainder."""
    num_full_chunks, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full_chunks + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path | None = None,
    max_length: int = 2048,
    end_id: int = 1,
    batch_tokens: int = 1 << 16,
) -> DataFrame:
    """Tokenize each row of ``docs``, append ``end_id``, and return one row per sequence.

    The columns are ``doc_id``, ``doc_tokens``, the chunk's ``start`` and ``length`` in tokens, its ``ids`` as
    little-endian uint32 values, ``sequence_id`` and ``batch``. Sequence ids are contiguous from 0, ordered by bucket
    from shortest to longest. Within a bucket, every ``batch`` except the last has ``batch_tokens`` tokens.

    Null or empty text produces one sequence containing only ``end_id``. Rows with null or duplicate ids are packed
    normally. Token data is never shuffled: each task numbers its own chunks, and only the counts are aggregated.
    """
    if max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    definition = Definition.read(tokenizer or default_tokenizer_path())

    def tokenize_and_chunk(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = Encoder(definition)
        partition_id = TaskContext.get().partitionId()
        end_token = np.array([end_id], ID_TYPE)
        bucket_counts = [0] * (max_length + 1)
        for batch in chunk_rows(rows):
            doc_ids, texts = zip(*batch)
            for doc_id, token_ids in zip(doc_ids, encoder.encode(texts)):
                ids = np.concatenate([token_ids, end_token], dtype=ID_TYPE)
                start = 0
                for length in decompose_length(len(ids), max_length):
                    yield doc_id, start, length, len(ids), ids[
                        start : start + length
                    ].tobytes(), partition_id, bucket_counts[length]
                    bucket_counts[length] += 1
                    start += length

    texts = docs.select(
        doc_id_column(docs), F.make_valid_utf8(text_column(docs)).cast("binary")
    )
    chunks = materialize(map_rows(texts, tokenize_and_chunk, _CHUNKS_SCHEMA))
    return chunks.join(_compute_bucket_offsets(chunks), ["length", "task"]).selectExpr(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        "before_bucket + before_task + serial AS sequence_id",
        f"(before_task + serial) DIV ({batch_tokens} DIV length) AS batch",
    )


def _compute_bucket_offsets(chunks: DataFrame) -> DataFrame:
    """For each bucket and task, count the chunks in shorter buckets and in the same bucket's earlier tasks."""
    counts = materialize(chunks.groupBy("length", "task").count())
    bucket_sizes = counts.groupBy("length").sum("count").collect()
    bucket_offset = sum(
        (
            F.when(F.col("length") > length, size).otherwise(0)
            for length, size in bucket_sizes
        ),
        F.expr("0L"),
    )
    task_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    return materialise_lookup(
        counts.select(
            "length",
            "task",
            bucket_offset.alias("before_bucket"),
            task_offset.alias("before_task"),
        )
    )
