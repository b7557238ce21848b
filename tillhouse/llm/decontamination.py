"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

Only the words selected by a mask are hashed, so a seed tolerates substitutions in its gaps. Corpus seeds are joined
to benchmark seeds, and each candidate match is verified by comparing the surrounding words. Only built-in Spark
functions are used. If the benchmark is small enough to broadcast, the corpus is scanned once and only matches are
shuffled.
"""

import json
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    MAX_BROADCAST_BYTES,
    identity_column,
    materialise_lookup,
    text_column,
    drop_rejected,
)
from tillhouse.operators.joins import enable_skew_split

MAX_SEED_OCCURRENCES = 128
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed settings. An overlap is ``window`` aligned words with at most ``substitutions`` changed or missing.

    In a mask, ``#`` marks a hashed word and ``-`` an ignored one. The masks must be lossless: for any placement of
    the substitutions, at least one mask must fit in the window without hashing a substituted word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self):
        if not all(
            mask.startswith("#") and mask.endswith("#") and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must begin and end with # and fit into the window")
        seed_placements = [
            {shift + offset for offset in offsets}
            for offsets in self.hashed
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in seed_placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def hashed(self) -> list[list[int]]:
        """The offsets of the hashed words in each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within its window."""
        return self.window - min(map(len, self.masks))

    def extensions(self, mask: int) -> list[tuple[int, ...]]:
        """Return each minimal set of context offsets that, if matched, extends a seed of ``mask`` to an overlap."""
        seed_offsets = {self.reach + offset for offset in self.hashed[mask]}
        window_starts = range(max(seed_offsets) + 1 - self.window, self.reach + 1)
        offset_sets = {
            tuple(sorted(window.difference(mismatches)))
            for window in (
                set(range(start, start + self.window)) for start in window_starts
            )
            for mismatches in combinations(window - seed_offsets, self.substitutions)
        }
        return sorted(offset_sets)


DEFAULT_SEED_SCHEME = SeedScheme()


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = DEFAULT_SEED_SCHEME,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    seed_places: int = MAX_SEED_OCCURRENCES,
) -> DataFrame:
    """Find spans in ``docs`` that overlap items in ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, compared in lowercase. Returns one row per document (``identity``,
    ``doc_id``), ``item_id`` and alignment: the document's words from ``start`` to ``end`` (exclusive) align with the
    item starting at word ``item_start``. A span shared by several items is attributed to the smallest id. Duplicate
    rows count once. Null texts and texts shorter than the required number of matching words have no overlaps.

    A seed that occurs in more than ``seed_places`` distinct benchmark contexts, such as a templated question prefix,
    is extended on both sides of the join. This limits fan-out: a document joins only to the items it overlaps, not
    to every item with that prefix.
    """
    benchmark_seeds = _extract_seeds(benchmark, benchmark["item_id"], scheme)
    first_occurrence = F.min(
        F.struct(
            F.col("owner").alias("item_id"), F.col("position").alias("item_position")
        )
    )
    seed_index = materialise_lookup(
        benchmark_seeds.groupBy("seed", "mask", "context").agg(
            first_occurrence.alias("place")
        ),
        broadcast_bytes,
    )
    doc_seeds = _extract_seeds(docs, identity_column(docs), scheme)
    seed_flags = seed_index.groupBy("seed").agg(
        (F.count("*") > seed_places).alias("crowded")
    )
    if not seed_flags.filter("crowded").isEmpty():
        seed_flags = materialise_lookup(seed_flags, broadcast_bytes)
        doc_seeds, seed_index = (
            _extend_frequent_seeds(df.join(seed_flags, "seed"), scheme)
            for df in (doc_seeds, seed_index)
        )
        seed_index = materialise_lookup(seed_index, broadcast_bytes)
    candidates = doc_seeds.join(
        seed_index.select("seed", F.col("context").alias("item_context"), "place"),
        "seed",
    )

    last_match_index = scheme.window - scheme.substitutions - 1
    matches_expr = (
        "filter(sequence(0, size(context) - 1), i -> context[i] = get(item_context, i))"
    )
    alignments = candidates.selectExpr(
        "owner AS identity",
        "place.item_id",
        "position - place.item_position AS diagonal",
        f"position - {scheme.reach} AS origin",
        f"{matches_expr} AS agreeing",
    )
    starts_expr = f"filter(agreeing, (at, i) -> get(agreeing, i + {last_match_index}) - at < {scheme.window})"
    ends_expr = f"filter(agreeing, (at, i) -> at - get(agreeing, i - {last_match_index}) < {scheme.window})"
    overlaps = alignments.groupBy("identity", "item_id", "diagonal").agg(
        F.expr(f"min(origin + array_min({starts_expr})) AS start"),
        F.expr(f"max(origin + array_max({ends_expr})) + 1 AS end"),
    )
    columns = (
        "identity",
        "identity.doc_id",
        "item_id",
        "start",
        "end",
        "start - diagonal AS item_start",
    )
    return overlaps.filter("start IS NOT NULL").selectExpr(*columns)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SEED_SCHEME
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` overlapped and ``longest_overlap`` for each row of ``docs``."""
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark, scheme).groupBy(
        "identity"
    )
    overlap_stats = overlaps_by_doc.agg(
        F.count_distinct("item_id").alias("items"), F.expr("max(end - start) AS words")
    )
    doc_stats = docs.select(identity_column(docs).alias("identity")).join(
        enable_skew_split(overlap_stats, "identity"), "identity", "left"
    )
    return doc_stats.selectExpr(
        "identity.doc_id",
        "words IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "bigint(coalesce(words, 0)) AS longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = DEFAULT_SEED_SCHEME
) -> DataFrame:
    """Drop rows of ``docs`` that overlap a benchmark item, preserving all columns. Rows with null text are kept."""
    return drop_rejected(docs, find_benchmark_overlaps(docs, benchmark, scheme))


def _extract_seeds(df: DataFrame, id_col: Column, scheme: SeedScheme) -> DataFrame:
    """Return one ``seed`` per ``mask`` and word ``position``, with the ``context`` words its windows can cover."""
    words = F.regexp_extract_all(F.lower(text_column(df)), F.lit(_WORD_PATTERN), 0)
    padded_words = F.concat(
        F.array_repeat(F.lit(None).cast("string"), scheme.reach), words
    )
    starts = F.expr(f"array_repeat(true, size(words) - {scheme.window - 1})")
    positions = df.select(id_col.alias("owner"), padded_words.alias("words")).select(
        "owner", "words", F.posexplode(starts).alias("position", "unused")
    )
    seeds = [
        F.xxhash64(
            F.lit(mask_index),
            *(
                F.expr(f"get(words, position + {scheme.reach + offset})")
                for offset in offsets
            ),
        )
        for mask_index, offsets in enumerate(scheme.hashed)
    ]
    context = F.expr(
        f"slice(words, position + 1, {scheme.reach + scheme.window}) AS context"
    )
    return positions.select(
        "owner",
        "position",
        F.posexplode(F.array(*seeds)).alias("mask", "seed"),
        context,
    )


def _extend_frequent_seeds(seeds: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Replace each frequent (``crowded``) seed with the hashes of its extensions that fit within the text."""
    extensions_json = json.dumps(
        [scheme.extensions(mask) for mask in range(len(scheme.masks))]
    )
    extensions = F.from_json(F.lit(extensions_json), "array<array<array<int>>>")[
        F.col("mask")
    ]
    in_bounds = F.filter(
        extensions,
        lambda offsets: F.forall(
            offsets, lambda offset: _context_word(offset).isNotNull()
        ),
    )
    hashes = F.transform(
        in_bounds,
        lambda offsets: F.xxhash64(offsets, F.transform(offsets, _context_word)),
    )
    return seeds.withColumn(
        "seed", F.explode(F.when(F.col("crowded"), hashes).otherwise(F.array("seed")))
    )


def _context_word(offset: Column) -> Column:
    return F.get("context", offset)
