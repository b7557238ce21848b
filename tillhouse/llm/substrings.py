"""Exact substring deduplication: remove long repeated word sequences using relative Lempel-Ziv parsing.

Parsing every document against every reference block would take quadratic time, so the blocks are indexed by
minimizers (Roberts et al., 2004). A window's anchor is the minimum hash of its short shingles, and consecutive
windows with the same anchor form a passage. Identical windows have identical anchors, so a passage can only have a
long factor in the block that holds its anchor's passages, and is parsed against that block alone.
"""

import re
from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.documents import identity_column, materialise_lookup, text_column
from tillhouse.llm.relative_lz import ReferenceBlock
from tillhouse.llm.tasks import hash_words, chunk_rows, map_rows, map_to_columns
from tillhouse.operators.joins import enable_skew_split
from tillhouse.scratch import materialize, temporary

WINDOW_WORDS = 35
BLOCK_WORDS = 1 << 19
_SHINGLE_WORDS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_WITH_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")
_PASSAGE_SCHEMA = "doc_id bigint, text_hash bigint, start int, length int, anchor bigint, digest bigint"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across rows.

    Words are split on ASCII whitespace and are not normalized. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, the removed word ``spans`` (``start``, exclusive ``end``) and the remaining ``text``,
    in which words keep their trailing whitespace. Null texts are treated as empty. Duplicate rows also count as
    repeats, and all occurrences are removed. Each reference block holds about ``block_words`` words.
    """
    texts = docs.select(
        identity_column(docs).alias("identity"), text_column(docs).alias("text")
    )
    passages = _find_candidate_passages(texts, window)
    distinct = _deduplicate_passages(passages)
    hot_anchors = materialise_lookup(
        distinct.groupBy("anchor")
        .sum("length")
        .filter(F.col("sum(length)") > block_words)
    )
    if not hot_anchors.isEmpty():
        passages = materialize(
            _split_skewed_passages(passages, hot_anchors, texts, window)
        )
        distinct = _deduplicate_passages(passages)

    total_words = distinct.selectExpr("sum(length * least(copies, 2))").first()[0] or 1
    block_id = F.pmod(
        F.xxhash64("anchor"), F.lit(ceil(total_words / block_words))
    ).alias("block")
    text = F.array_join("words", " ").alias("text")
    blocks = (
        _with_words(distinct, texts)
        .select(block_id, "anchor", "digest", "copies", text)
        .groupBy("block")
    )
    factors = blocks.applyInArrow(
        lambda table: _find_long_factors(table, window),
        "anchor bigint, digest bigint, first bigint, last bigint",
    )
    matches_by_doc = passages.join(factors, ["anchor", "digest"]).groupBy("identity")
    # Duplicate rows share an identity, so use a set to keep the aggregate bounded by the size of one document.
    duplicate_spans = matches_by_doc.agg(
        F.expr("collect_set(array(start + first, start + last)) AS spans")
    )
    with_spans = texts.join(
        enable_skew_split(duplicate_spans, "identity"), "identity", "left"
    )
    ddl = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, text string"
    return map_rows(
        with_spans.selectExpr("identity.doc_id", "binary(text)", "flatten(spans)"),
        _remove_spans,
        ddl,
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Locate the passages whose anchor occurs more than once. Each has a ``digest`` instead of its words."""

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunk_rows(rows):
            doc_ids, text_hashes, contents = zip(*chunk)
            doc_indices, *columns = _split_into_passages(
                [hash_words(text.split()) for text in contents], window
            )
            yield pa.array(doc_ids, pa.int64()).take(doc_indices), np.array(
                text_hashes
            )[doc_indices], *columns

    extracted = map_to_columns(
        texts.selectExpr("identity.*", "binary(text)"),
        extract_passages,
        _PASSAGE_SCHEMA,
    )
    with temporary(extracted) as passages:
        repeated_anchors = enable_skew_split(
            passages.groupBy("anchor").count().filter("count > 1"), "anchor"
        )
        candidates = passages.join(repeated_anchors, "anchor", "left_semi").withColumn(
            "identity", F.struct("doc_id", "text_hash")
        )
        return materialize(candidates.drop("doc_id", "text_hash"))


def _split_into_passages(
    documents: list[np.ndarray], window: int
) -> tuple[np.ndarray, ...]:
    """Split word hashes into passages and return their document indices, starts, lengths, anchors and digests.

    A passage also ends when an occurrence of its anchor leaves the window. As a result, it contains no duplicate
    windows and is shorter than two windows, and a self-repeating text yields several passages with the same anchor.
    """
    doc_lengths = np.array([len(doc_hashes) for doc_hashes in documents])
    word_hashes = np.concatenate(documents).view(np.uint64)
    shingle_words = min(_SHINGLE_WORDS, window // 2 + 1)
    shingles = word_hashes
    for shift in range(1, shingle_words):
        shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + np.roll(
            word_hashes, -shift
        )
    anchors, width = shingles, 1
    while (step := min(width, window - shingle_words + 1 - width)) > 0:
        anchors = np.minimum(anchors, np.roll(anchors, -step))
        width = width + step

    doc_indices = np.arange(len(doc_lengths)).repeat(doc_lengths)
    offsets = (
        np.arange(len(word_hashes)) - (doc_lengths.cumsum() - doc_lengths)[doc_indices]
    )
    in_bounds = offsets + window <= doc_lengths[doc_indices]
    has_next = (
        (offsets + window < doc_lengths[doc_indices])
        & (anchors == np.roll(anchors, -1))
        & (anchors != shingles)
    )
    starts = np.flatnonzero(in_bounds & ~np.roll(has_next, 1))
    ends = np.flatnonzero(in_bounds & ~has_next) + window
    contents = map(
        memoryview(word_hashes).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64)
    return (
        doc_indices[starts],
        offsets[starts],
        ends - starts,
        anchors[starts].view(np.int64),
        digests.view(np.int64),
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return each passage's first occurrence and number of ``copies``, to avoid shuffling the words of duplicates."""
    first_occurrence = F.min(F.struct("identity", "start", "length")).alias("first")
    deduplicated = passages.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), first_occurrence
    )
    return materialize(deduplicated.select("anchor", "digest", "copies", "first.*"))


def _split_skewed_passages(
    passages: DataFrame, hot_anchors: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Split passages whose anchor would overflow a block into single windows, each anchored by its own hash."""
    skewed = passages.join(hot_anchors, "anchor", "left_semi")
    affected_texts = texts.join(
        materialise_lookup(skewed.select("identity").distinct()),
        "identity",
        "left_semi",
    )
    tokenized = _with_words(
        skewed.groupBy("identity", "start", "length").count(), affected_texts
    )
    words_expr = f"slice(words, shift + 1, {window})"
    windows = tokenized.selectExpr(
        "*", f"explode(sequence(0, length - {window})) AS shift"
    ).selectExpr(
        "identity",
        "start + shift AS start",
        f"{window} AS length",
        f"xxhash64({words_expr}) AS anchor",
        f"xxhash64(0, {words_expr}) AS digest",
        "explode(sequence(1, least(count, 2))) AS copy",
    )
    return passages.join(hot_anchors, "anchor", "left_anti").unionByName(
        windows.drop("copy")
    )


def _with_words(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``words`` of each passage, tokenizing each document once even if its row is duplicated."""
    passages_by_doc = passages.groupBy("identity").agg(
        F.collect_list(F.struct(*passages.drop("identity"))).alias("wanted")
    )
    with_text = passages_by_doc.join(texts, "identity").dropDuplicates(["identity"])
    tokenized = with_text.select(
        "identity",
        "wanted",
        F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"),
    )
    exploded = tokenized.select("identity", "words", F.inline("wanted"))
    return exploded.withColumn("words", F.expr("slice(words, start + 1, length)"))


def _find_long_factors(passages: pa.Table, window: int) -> pa.Table:
    """Parse one block. A duplicated passage is included twice: once to be parsed, and once to represent its copies."""
    block_texts = pa.concat_tables([passages, passages.filter(pc.field("copies") > 1)])[
        "text"
    ]
    words = pc.split_pattern(block_texts.combine_chunks(), " ")
    block = ReferenceBlock(
        words.flatten().dictionary_encode().indices.to_numpy(),
        words.value_lengths().to_numpy(),
    )
    row_indices, starts, ends = block.duplicate_spans(window)
    is_original = row_indices < len(passages)
    passage_keys = passages.select(["anchor", "digest"]).take(row_indices[is_original])
    return passage_keys.append_column("first", [starts[is_original]]).append_column(
        "last", [ends[is_original]]
    )


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, span_bounds in rows:
        if not span_bounds:
            yield doc_id, len(text.split()), 0, [], text
            continue
        words, spans = _WORD_WITH_WHITESPACE_PATTERN.findall(text), []
        for start, end in sorted(zip(span_bounds[::2], span_bounds[1::2])):
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], end)
            else:
                spans.append((start, end))
        gap_bounds = [0, *chain.from_iterable(spans), len(words)]
        retained_words = [
            word
            for start, end in zip(gap_bounds[::2], gap_bounds[1::2])
            for word in words[start:end]
        ]
        leading_whitespace = text[: len(text) - len(text.lstrip())]
        yield doc_id, len(words), len(words) - len(
            retained_words
        ), spans, leading_whitespace + b"".join(retained_words)
