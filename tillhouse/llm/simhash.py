"""Near-duplicate document detection with SimHash (Charikar, 2002). Shuffles fingerprints rather than text."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.documents import (
    text_bytes_column,
    identity_column,
    only,
    text_column,
    drop_rejected,
)
from tillhouse.llm.pigeonhole import BITS, find_hamming_pairs
from tillhouse.llm.tasks import text_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import enable_skew_split
from tillhouse.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_VOTE_BATCH_SIZE = 1 << 14


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits that are set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Text with fewer than ``shingle_words`` words forms
    a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``identity``, ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest
    id, null only if all ids are null) and ``leads`` (true for that canonical document and duplicates of its row).
    Null and blank texts have fingerprint zero. Fingerprints are deduplicated first, so exact copies generate no pairs.
    """

    @text_udf(docs.sparkSession, "bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    hashed_docs = docs.select(
        identity_column(docs).alias("identity"),
        simhash_udf(text_bytes_column(docs)).alias("fingerprint"),
    )
    hashed_docs = materialize(hashed_docs)
    sort_key = F.expr("struct(identity.doc_id IS NULL AS nameless, identity)")
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(find_hamming_pairs(distinct, max_distance))
    members = materialize(
        distinct.join(
            components.selectExpr("node AS fingerprint", "component"), "fingerprint"
        )
    )
    canonical_docs = enable_skew_split(
        members.groupBy("component").agg(F.min("first").alias("leader")), "component"
    )
    lookup = distinct.join(
        members.join(canonical_docs, "component").select("fingerprint", "leader"),
        "fingerprint",
        "left",
    )
    lookup = enable_skew_split(
        lookup.selectExpr("fingerprint", "coalesce(leader, first).identity AS leader"),
        "fingerprint",
    )
    columns = (
        "identity.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "identity = leader AS leads",
    )
    return hashed_docs.join(lookup, "fingerprint").selectExpr("identity", *columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the smallest id, nulls last.

    Ties between rows with the same id and text are broken arbitrarily. Null and blank texts form a single group.
    """
    counts = (
        group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("identity", "leads")
        .count()
    )
    duplicates = materialize(counts.filter("NOT leads OR count > 1"))
    unique_docs = drop_rejected(docs, duplicates)
    tied_identities = duplicates.filter("leads")
    if tied_identities.isEmpty():
        return unique_docs
    tied_docs = only(docs, tied_identities)
    keyed_rows = tied_docs.select(
        tied_docs["doc_id"],
        text_column(tied_docs).alias("text"),
        F.struct("*").alias("row"),
    )
    return unique_docs.union(
        keyed_rows.dropDuplicates(["doc_id", "text"]).select("row.*")
    )
