"""Format reply trees as ChatML training conversations with a loss mask, using only built-in Spark functions.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Special tokens begin with
``<|``, so message text is escaped by adding one backslash between those two characters, on top of any already there.
"""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import materialise_lookup
from tillhouse.llm.reply_trees import best_paths, chain_messages
from tillhouse.operators.joins import enable_skew_split
from tillhouse.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MAX_TREE_ROWS = 10_000
_MESSAGE_KEY = ["conv_id", "message_id"]
_MAX_TURN = (1 << 63) - 1
_PAGE_CHARS = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    messages: DataFrame,
    branches: int | None = 1,
    target_role: str = "assistant",
    tree_rows: int = MAX_TREE_ROWS,
) -> DataFrame:
    """Format one row per path selected by :func:`best_paths`. ``messages`` must also have ``role`` and ``text``.

    Returns ``conv_id``, ``branch``, ``score``, the ``formatted`` text and its ``loss_mask``, which holds the ``start``
    and exclusive ``end`` code point offsets of each ``target_role`` text. Null roles and texts become empty strings,
    and roles are percent-encoded. Duplicate message IDs are resolved by keeping the first row by role and text.

    A tree's texts are shuffled once, unless its message rows plus selected path rows exceed ``tree_rows``. Larger
    trees are partitioned by message and then by path to avoid skew, with the same result.
    """
    paths = materialize(best_paths(messages, branches))
    content = _select_message_content(messages, messages["message_id"])
    tree_sizes = (
        paths.select("conv_id")
        .union(content.select("conv_id"))
        .groupBy("conv_id")
        .count()
    )
    large_trees = materialise_lookup(
        tree_sizes.filter(F.col("count") > tree_rows).drop("count")
    )

    def format_subset(
        attach: Callable[[DataFrame, DataFrame], DataFrame], how: str
    ) -> DataFrame:
        return _format_paths(
            attach(*(df.join(large_trees, "conv_id", how) for df in (paths, content))),
            target_role,
        )

    small_df = format_subset(
        partial(_attach_content_by_tree, speaking=F.array(F.min("said"))), "left_anti"
    )
    return (
        small_df
        if large_trees.isEmpty()
        else small_df.union(format_subset(_attach_content_by_message, "left_semi"))
    )


def format_logs(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Format a flat log (``conv_id``, ``turn``, ``role``, ``text``) in the same way as :func:`format_conversations`.

    Each turn's parent is the previous turn. Duplicate rows are kept. Null turns sort last, and ties are ordered by
    role and text. Rows with a null ``conv_id`` are dropped. Texts are shuffled once.
    """
    content = _select_message_content(
        turns, F.coalesce(turns["turn"].cast("bigint"), F.lit(_MAX_TURN))
    )
    paths = best_paths(chain_messages(content))
    return _format_paths(
        _attach_content_by_tree(paths, content, speaking=F.collect_list("said")),
        target_role,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the text of each span in a loss mask.

    Seeking to a code point offset scans from the start of the string, so the text is first split into fixed-size pages.
    """

    def extract_span(span: Column, pages: Column) -> Column:
        first_page, last_page = (
            F.floor(span[bound] / _PAGE_CHARS).cast("int") for bound in ("start", "end")
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return unescape(
            F.substr(
                page_text, span["start"] % _PAGE_CHARS + 1, span["end"] - span["start"]
            )
        )

    # Bind the pages to a lambda argument so the split is evaluated once rather than per span.
    wrapped_pages = F.array(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    )
    return F.transform(
        wrapped_pages,
        lambda pages: F.transform(loss_mask, lambda span: extract_span(span, pages)),
    )[0]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss mask text, using only formatted ``conversations``."""
    parsed = conversations.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(masked_texts(F.col("formatted"), F.col("loss_mask")), "").alias(
            "learned"
        ),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
    )


def _select_message_content(df: DataFrame, message_id: Column) -> DataFrame:
    """Select the message key and a ``said`` struct of role and text, dropping rows with a null ``conv_id``."""
    role, text = (
        F.coalesce(df[name].cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    content = df.select(
        "conv_id", message_id.alias("message_id"), F.struct(role, text).alias("said")
    )
    return content.filter("conv_id IS NOT NULL")


def _attach_content_by_tree(
    paths: DataFrame, spoken: DataFrame, speaking: Column
) -> DataFrame:
    """Attach message content to each path position. The ``speaking`` aggregate lists the rows to keep per message.

    A join would shuffle by message. A union can be partitioned by ``conv_id``, which all downstream steps reuse.
    """
    positions = paths.select(
        "conv_id", "message_id", F.struct("branch", "score", "position").alias("place")
    )
    by_message = (
        positions.unionByName(spoken, allowMissingColumns=True)
        .repartition("conv_id")
        .groupBy(*_MESSAGE_KEY)
    )
    merged = by_message.agg(
        F.collect_list("place").alias("places"), speaking.alias("speaking")
    )
    return merged.select("conv_id", F.inline("places"), "speaking").withColumn(
        "said", F.explode("speaking")
    )


def _attach_content_by_message(paths: DataFrame, spoken: DataFrame) -> DataFrame:
    """Join deduplicated message content to each path position. AQE handles skew from messages on many paths."""
    deduplicated = spoken.groupBy(*_MESSAGE_KEY).agg(F.min("said").alias("said"))
    return paths.join(enable_skew_split(deduplicated, "message_id"), _MESSAGE_KEY)


def _format_paths(messages: DataFrame, target_role: str) -> DataFrame:
    turns = messages.select(
        "conv_id",
        "branch",
        "score",
        "position",
        "said",
        escape(F.col("said.text")).alias("text"),
    )
    turn = F.concat(
        F.lit(TURN_START),
        F.url_encode("said.role"),
        F.lit("\n"),
        "text",
        F.lit(TURN_END),
    )
    path_window = Window.partitionBy("conv_id", "branch").orderBy("position", "said")
    end = F.sum(F.length(turn)).over(
        path_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(TURN_END)
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", turn.alias("turn"))))[
        "turn"
    ]
    by_path = turns.withColumn("end", end).groupBy("conv_id", "branch")
    return by_path.agg(
        F.max("score").alias("score"),
        F.array_join(sorted_turns, "").alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("said.role") == target_role, span))
        ).alias("loss_mask"),
    )
