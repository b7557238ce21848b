"""Shared column expressions and join helpers for identifying and filtering documents."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.scratch import materialize

MAX_BROADCAST_BYTES = 16 << 20


def text_column(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def text_bytes_column(docs: DataFrame) -> Column:
    """Return the text as UTF-8 bytes. ``bytes.split`` and ``bytes.lower`` handle only ASCII whitespace and A-Z."""
    return text_column(docs).cast("binary")


def doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("bigint").alias("doc_id")


def identity_column(docs: DataFrame) -> Column:
    """Return a non-null join key that uses a text hash to distinguish documents with null or duplicate ids."""
    return F.struct(
        doc_id_column(docs), F.xxhash64(text_column(docs)).alias("text_hash")
    )


def in_fold(docs: DataFrame, fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(docs["doc_id"].cast("string")) % folds).eqNullSafe(fold)


def materialise_lookup(
    df: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` for a join, adding a broadcast hint if its observed size is at most ``broadcast_bytes``.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    observation = Observation()
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("bytes")
    lookup_df = materialize(df.observe(observation, size_bytes))
    return (
        F.broadcast(lookup_df)
        if (observation.get["bytes"] or 0) <= broadcast_bytes
        else lookup_df
    )


def only(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep rows of ``docs`` whose ``identity`` is in ``selected`` (left semi join), preserving all columns."""
    return _matched(docs, selected, "left_semi")


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose ``identity`` is in ``rejected`` (left anti join), preserving all columns."""
    return _matched(docs, rejected, "left_anti")


def _matched(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    identities = materialise_lookup(keys_df.select("identity"))
    return docs.join(identities, identity_column(docs) == identities["identity"], how)
