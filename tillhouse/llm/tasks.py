"""Helpers for running Python in Spark tasks with bounded memory and compressing arrays passed between tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 4 << 20
_ROW_BYTES = 128
_CONVERSION_BATCH_ROWS = 64
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_udf(spark: SparkSession, ddl: str) -> Callable:
    """Return a decorator for an Arrow UDF that maps text arrays to arrays of type ``ddl``."""
    _limit_arrow_batch_size(spark)
    return F.arrow_udf(ddl)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields rows matching the schema ``ddl``."""
    return map_to_columns(
        df, lambda rows: (zip(*chunk) for chunk in chunk_rows(func(rows))), ddl
    )


def map_to_columns(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Iterable]], ddl: str
) -> DataFrame:
    """Like :func:`map_rows`, but ``func`` yields columnar batches with one array per column."""
    _limit_arrow_batch_size(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_rows(batches)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=schema)
        # The Python worker is reused, and the next operator's arrays cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.toDF(*(f"column_{index}" for index in range(len(df.columns)))).mapInArrow(
        map_partition, ddl
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _CONVERSION_BATCH_ROWS).columns
                )
            )


def chunk_rows(
    rows: Iterable[tuple], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[tuple]]:
    """Yield chunks of consecutive ``rows`` whose estimated size exceeds ``chunk_bytes`` by at most one row."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes, list))
        )
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64).view(np.int64)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of consecutive equal ``values``."""
    if len(values):
        boundaries = [
            0,
            *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
            len(values),
        ]
        yield from zip(
            values[boundaries[:-1]].tolist(), map(slice, boundaries, boundaries[1:])
        )


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers, after byte-shuffling it to group bytes of equal significance."""
    byte_width = max(1, (int(matrix.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        np.ascontiguousarray(matrix, "<i8")
        .view(np.uint8)
        .reshape(*matrix.shape, 8)[..., :byte_width]
    )
    return bytes([len(matrix), byte_width]) + zstandard.compress(
        np.ascontiguousarray(planes.transpose(0, 2, 1)), 1
    )


def decompress_matrix(compressed: bytes) -> np.ndarray:
    num_rows, byte_width = compressed[:2]
    planes = np.frombuffer(zstandard.decompress(compressed[2:]), np.uint8).reshape(
        num_rows, byte_width, -1
    )
    return sum(
        planes[:, byte_index].astype(np.int64) << 8 * byte_index
        for byte_index in range(byte_width)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``CHUNK_BYTES`` unless already configured, as each batch has several off-heap copies."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)
