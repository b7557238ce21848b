"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, URL schemes and identifier keywords. The parsers in
:mod:`tillhouse.llm.anchors` run only at those positions. Documents are processed map-side, so no shuffle is needed.
Invalid UTF-8 bytes are decoded as the Unicode replacement character.
"""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.anchors import RULES
from tillhouse.llm.documents import doc_id_column, text_column
from tillhouse.llm.tasks import map_rows, text_udf

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``) for each input row, including duplicates.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind in rule order, then by ``start``.
    Spans of the same kind never overlap, but spans of different kinds may. Null or empty text has no spans.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scanner = AnchorScanner()
        return ((doc_id, scanner.spans(text)) for doc_id, text in rows)

    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_rows(
        docs.select(doc_id_column(docs), F.make_valid_utf8(text_column(docs))),
        scan_partition,
        schema,
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. Null texts and other columns are unchanged.
    """

    @text_udf(docs.sparkSession, "string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = AnchorScanner()
        for texts in batches:
            yield pa.array(
                (
                    scanner.redact(text.as_py()) if text.is_valid else None
                    for text in texts
                ),
                pa.string(),
            )

    return docs.withColumn(
        "text", redact_texts(F.make_valid_utf8(docs["text"].cast("string")))
    )


class AnchorScanner:
    """A PII scanner backed by an Aho-Corasick automaton over the anchors of all rules."""

    def __init__(self):
        self._automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(RULES):
            for anchor in rule.anchors:
                self._automaton.add_word(anchor, (rule_index, len(anchor)))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        min_starts, matches = [0] * len(RULES), []
        for last_index, (rule_index, length) in self._automaton.iter(text):
            start = last_index + 1 - length
            if start >= min_starts[rule_index] and (
                result := RULES[rule_index].parse(
                    text, start, last_index + 1, min_starts[rule_index]
                )
            ):
                min_starts[rule_index] = result.end
                if result.valid:
                    matches.append((rule_index, result.start, result.end))
        return [
            (RULES[rule_index].kind, start, end)
            for rule_index, start, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])
