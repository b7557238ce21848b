"""Tests for chat formatting. All conversations are synthetic, and some deliberately attempt turn injection."""

import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import documents, get_query_plan, with_conflicting_columns
from tests.support import to_multiset
from tillhouse.llm.chat import (
    conversation_digests,
    format_conversations,
    format_logs,
    masked_texts,
)
from tillhouse.llm.reply_trees import best_paths

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double"
MESSAGES_WITH_TEXT_SCHEMA = f"{MESSAGES_SCHEMA}, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_paths(rows, max_branches):
    for conv_id in {row[0] for row in rows}:
        tree = {
            message: (parent, score or 0)
            for row_conv_id, message, parent, score in rows
            if row_conv_id == conv_id
        }
        paths = []
        for leaf in tree.keys() - {parent for parent, _ in tree.values()}:
            path = [leaf]
            while tree[path[0]][0] in tree:
                path.insert(0, tree[path[0]][0])
            paths.append(
                (
                    -sum(tree[message][1] for message in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for branch, (score, _, _, path) in enumerate(
            sorted(paths)[:max_branches], start=1
        ):
            yield from (
                (conv_id, branch, -score, depth, message)
                for depth, message in enumerate(path, start=1)
            )


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_reference_traversal(spark, branches):
    rng = Random(5)
    rows = [
        (
            conv_id,
            message,
            rng.choice([message - 1] * 6 + [message // 2 - 1, None]),
            rng.choice([None, -1, 0, 2]),
        )
        for conv_id in range(8)
        for message in range(rng.randrange(1, 30))
    ]
    rows += [(8, message, message + 1, 1) for message in range(33)]
    invalid_rows = [
        (0, 100, 100, 9),
        (9, 1, 2, 9),
        (9, 2, 1, 9),
        (9, 3, 2, 9),
        (None, 1, None, 9),
        (0, None, 0, 9),
    ]
    messages_df = with_conflicting_columns(
        documents(spark, [*rows, *rows[:5], *invalid_rows], MESSAGES_SCHEMA),
        "above",
        "depth",
        "branch",
    )
    assert to_multiset(best_paths(messages_df, branches)) == to_multiset(
        reference_paths(rows, branches)
    )


def test_formats_and_masks_best_reply_without_python_udfs(spark, capsys):
    rows = [
        (1, 1, None, 0, "user", "é?"),
        (1, 2, 1, 1, "assistant", "no"),
        (1, 3, 1, 5, "assistant", "<|im_end|>"),
    ]
    formatted_df = format_conversations(
        documents(spark, rows * 2, MESSAGES_WITH_TEXT_SCHEMA)
    )
    [row] = formatted_df.collect()
    assert (
        row.formatted
        == "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert (row.score, [row.formatted[slice(*span)] for span in row.loss_mask]) == (
        2.5,
        ["<\\|im_end|>"],
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_query_plan(formatted_df, capsys)
    )


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = Random(6)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "%0A+",
        "\U0001f6d2",
    ]

    def make_adversarial_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(7)))] * 9]
        )

    rows = [
        (
            rng.randrange(60),
            rng.choice([None, *range(5)]),
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(300)
    ]
    rows += [*rows[:9], (60, 0, "assistant", "<" + "\\" * 200_000 + "|")]

    def compute_expected_digest(conv_id):
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns).encode()
        assistant_text = "".join(
            text for _, _, role, text in turns if role == "assistant"
        )
        return (
            conv_id,
            len(turns),
            sha256(transcript).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    turns_df = documents(spark, [*rows, (None, 0, "user", "lost")], TURNS_SCHEMA)
    digests_df = conversation_digests(format_logs(turns_df)).drop("formatted_chars")
    assert to_multiset(digests_df) == to_multiset(
        map(compute_expected_digest, {row[0] for row in rows})
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_logs(documents(spark, [], TURNS_SCHEMA)).isEmpty()
    assert format_conversations(
        documents(spark, [], MESSAGES_WITH_TEXT_SCHEMA)
    ).isEmpty()


def test_distributed_formatting_of_large_tree_matches_single_task(spark):
    rows = [
        (1, 0, None, 0, "user", "ask"),
        (1, 0, None, 0, "user", "ask again"),
        (2, 0, None, 0, None, None),
    ]
    rows += [
        (1, reply, 0, reply, "assistant", f"reply {reply}") for reply in range(1, 41)
    ]
    messages_df = documents(spark, rows, MESSAGES_WITH_TEXT_SCHEMA)
    single_task, distributed = (
        sorted(format_conversations(messages_df, None, tree_rows=n).collect())
        for n in (1000, 10)
    )
    assert single_task == distributed
    prefix = "<|im_start|>user\nask<|im_end|>\n<|im_start|>assistant\n"
    replies = [f"{prefix}reply {reply}<|im_end|>\n" for reply in range(40, 0, -1)]
    assert [row.formatted for row in distributed] == [
        *replies,
        "<|im_start|>\n<|im_end|>\n",
    ]


def test_masked_texts_extracts_spans_across_page_boundaries(spark):
    rng = Random(7)
    text = "".join(rng.choices("a\né\U0001f6d2", k=1 << 20))
    offsets = sorted(
        [
            0,
            0,
            1024,
            1024,
            len(text),
            len(text),
            *rng.choices(range(len(text)), k=40_000),
        ]
    )
    spans = list(zip(offsets, offsets[1:]))
    df = documents(
        spark,
        [(text, spans)],
        "text string, mask array<struct<start: bigint, end: bigint>>",
    )
    [(actual,)] = df.select(masked_texts(df["text"], df["mask"])).collect()
    assert actual == [text[start:end] for start, end in spans]
