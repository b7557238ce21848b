"""Language identification with a byte-level CNN, trained on a bounded sample and applied to full texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.byte_network import (
    PADDING,
    WINDOW,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from tillhouse.llm.documents import text_bytes_column, materialise_lookup, text_column
from tillhouse.llm.tasks import chunk_rows, text_udf

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_IS_LETTER_BYTE = np.array(
    [bytes([code]).isalpha() or 0x80 <= code < PADDING[0] for code in range(256)]
)
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over ``languages`` with a few thousand weights. Empty if there was no usable training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, docs: DataFrame) -> Column:
        """Return a struct column with each document's most probable ``language`` and its ``score`` from 0 to 1.

        The prediction depends only on ``text``. Window probabilities are averaged, weighted by letter count, and
        ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or has no letters,
        or if the identifier has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @text_udf(docs.sparkSession, "language string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = chunk_rows((_preprocess_text(text.as_py()),) for text in texts)
            probs = np.concatenate(
                [self._shares([text for (text,) in batch]) for batch in batches]
            )
            columns = [
                pa.array(self.languages).take(probs.argmax(axis=1)),
                pa.array(probs.max(axis=1)),
            ]
            return pa.StructArray.from_arrays(columns, ["language", "score"])

        return F.when(
            text_column(docs).rlike(_LETTER_PATTERN),
            predict_language(text_bytes_column(docs)),
        ).otherwise(undetermined)

    def _shares(self, texts: list[bytes]) -> np.ndarray:
        windows, text_offsets = split_into_windows(texts)
        letter_counts = (
            _IS_LETTER_BYTE[windows[:, :WINDOW]].sum(axis=1, keepdims=True) + 1e-9
        )
        weighted_sums = np.add.reduceat(
            self.network.probabilities(windows) * letter_counts, text_offsets
        )
        return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)


def train_identifier(
    docs: DataFrame,
    sample_rows: int = 8000,
    excerpt_chars: int = 1000,
    steps: int = 800,
) -> LanguageIdentifier:
    """Train an identifier on ``text`` and ``lang``, skipping duplicates and rows with no label or no letters.

    Training uses a stratified sample of at most ``sample_rows`` rows, split evenly across languages. Each row
    contributes an excerpt of at most ``excerpt_chars`` characters from a pseudorandom offset. Sampling is based on
    text hashes, so it is deterministic.
    """
    labelled = docs.select(
        docs["lang"].cast("string").alias("lang"), text_column(docs).alias("text")
    ).dropna()
    lang_counts = materialise_lookup(labelled.groupBy("lang").count())
    # A uniform hash in [0, 1) times the language's row count approximates a random rank within that language.
    ranked = labelled.join(lang_counts, "lang").selectExpr(
        "*",
        f"pmod(xxhash64(text), {_SAMPLING_RANGE}) / {_SAMPLING_RANGE} * count AS place",
    )
    sampled = ranked.filter(
        (F.col("place") < sample_rows / max(1, lang_counts.count()))
        & F.col("text").rlike(_LETTER_PATTERN)
    )
    start_expr = (
        f"1 + pmod(hash(text), greatest(1, length(text) - {excerpt_chars - 1}))"
    )
    excerpts = sampled.selectExpr(
        "place",
        "lang",
        f"binary(substr(text, {start_expr}, {excerpt_chars})) AS excerpt",
    )
    train_rows = (
        excerpts.distinct().orderBy("place", "lang").limit(sample_rows).collect()
    )
    if not train_rows:
        return LanguageIdentifier()
    languages, labels = np.unique(
        np.array([row.lang for row in train_rows], object), return_inverse=True
    )
    network = train_network(
        [_preprocess_text(row.excerpt) for row in train_rows], labels, steps
    )
    return LanguageIdentifier(tuple(languages), network)


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.4
) -> DataFrame:
    """Keep rows of ``docs`` whose language score is at least ``min_score``, preserving all columns.

    The default threshold keeps texts split evenly between two languages. Null texts and texts with no letters are
    always dropped. If the identifier has no languages, all other rows are kept.
    """
    docs_with_letters = docs.filter(text_column(docs).rlike(_LETTER_PATTERN))
    return (
        docs_with_letters.filter(identifier.predict(docs)["score"] >= min_score)
        if identifier.languages
        else docs_with_letters
    )


def _preprocess_text(text: bytes) -> bytes:
    """Lowercase the text and prepend a space so the first word has the same leading boundary as the rest."""
    return b" " + bytes(text).lower()
