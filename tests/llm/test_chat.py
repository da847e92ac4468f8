"""Tests for chat formatting. All chat turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadflow.llm import queries, queries_sql
from roadflow.llm.chat import (
    END,
    PART,
    SEPARATOR,
    START,
    format_conversations,
    parse_turns,
    extract_trained_text,
)
from roadflow.llm.chat_digests import digest_conversations
from tests.llm.samples import (
    collect_sorted_by_id,
    run_corpus_sql,
    uses_python_worker,
    create_partitioned_df,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FOREIGN_CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
]


def parse_formatted_chat(formatted_df: DataFrame) -> DataFrame:
    text = col("text")
    return formatted_df.withColumns(
        {
            "read": parse_turns(text),
            "trained": extract_trained_text(text, col("loss_spans")),
        }
    )


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [
        (1, 2, "assistant", "\U0001f600 a\\b"),
        (1, 0, "user", "hi</s>"),
        (1, 3, "assistant", "more"),
        (1, 9, "user", "bye"),
    ]
    formatted_df = format_conversations(
        add_conflicting_columns(
            create_partitioned_df(rows, TURN_SCHEMA), "turns", "segment"
        )
    )
    assert not uses_python_worker(formatted_df)
    [row] = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>hi<\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>\U0001f600 a\\b<|im_part|>more<|im_end|>"
        "<|im_start|>user<|im_sep|>bye<|im_end|>"
    )
    assert row.n_messages == 3
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "\U0001f600 a\\b",
        "more",
    ]


def test_round_trip_handles_control_tokens_nulls_ties_and_duplicates(spark):
    rng = random.Random(1)
    fragments = [
        START,
        SEPARATOR,
        PART,
        END,
        *FOREIGN_CONTROL_TOKENS,
        *"<[\\|\n$é\ufeff",
        "/s>",
        "INST]",
        "im_end|>",
        "word",
    ]

    def generate_text() -> str | None:
        return rng.choice(
            [None, "", *["".join(rng.choices(fragments, k=rng.randint(1, 9)))] * 6]
        )

    turn_numbers = [None, *range(8)]
    roles = ["user", "assistant", "assistant", None, "", f"a{SEPARATOR}\nb"]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            generate_text(),
        )
        for _ in range(1200)
    ]
    rows += rows[:50]
    actual_rows = collect_sorted_by_id(
        parse_formatted_chat(
            format_conversations(
                create_partitioned_df(rows, TURN_SCHEMA), segment_turns=None
            )
        ),
        "conv_id",
    )
    assert {row.conv_id for row in actual_rows} == {row[0] for row in rows}
    for row in actual_rows:
        expected_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == row.conv_id
        )
        assert [tuple(turn) for turn in row.read] == [
            turn[2:] for turn in expected_turns
        ]
        assert row.trained == "".join(
            text for *_, role, text in expected_turns if role == "assistant"
        )
        assert (
            row.text.count(START)
            == row.n_messages
            == len(list(groupby(turn[2] for turn in expected_turns)))
        )
        assert not any(token in row.text for token in FOREIGN_CONTROL_TOKENS)


def test_formats_long_conversation_with_and_without_segmentation(spark):
    rows = [
        (1, n, ["user", "assistant"][n % 2], f"é{n} " * (200_000 if n == 7 else 5))
        for n in range(20_500)
    ]
    turns_df = create_partitioned_df(rows, TURN_SCHEMA)
    expected_trained_text = "".join(row[3] for row in rows[1::2])
    segments = collect_sorted_by_id(
        parse_formatted_chat(format_conversations(turns_df)), "segment"
    )
    assert [len(row.read) for row in segments] == [1000] * 20 + [500]
    assert "".join(row.trained for row in segments) == expected_trained_text
    assert [
        row.trained
        for row in parse_formatted_chat(format_conversations(turns_df, None))
        .select("trained")
        .collect()
    ] == [expected_trained_text]


@pytest.mark.parametrize("size", [1, 3, 50])
def test_segments_concatenate_to_full_text_for_any_size_and_turn_numbering(
    spark, either_scale, size
):
    rng = random.Random(size)
    roles = ["user", "assistant", "assistant", "<|odd|>", None]
    turn_numbers_by_conv = {
        1: range(-5, 140),
        2: [7] * 120,
        None: [None] * 110,
        3: [0, 10**9, None],
        4: [5],
    }
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            rng.choice(["", None, f"é{PART}", "</s> said"]),
        )
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for turn in turn_numbers
    ]
    turns_df = add_conflicting_columns(
        create_partitioned_df(rows, TURN_SCHEMA), "name", "place", "rank"
    )
    unsegmented_df = format_conversations(turns_df, None)
    segmented_df = format_conversations(turns_df, size)
    assert not uses_python_worker(segmented_df)

    segments = collect_sorted_by_id(
        segmented_df.withColumn("read", parse_turns(col("text"), col("open_role"))),
        "segment",
    )
    assert max(len(row.read) for row in segments) == size
    for conversation in unsegmented_df.collect():
        conv_segments = [row for row in segments if row.conv_id == conversation.conv_id]
        assert [(row.segment, row.n_segments) for row in conv_segments] == [
            (index, len(conv_segments)) for index in range(len(conv_segments))
        ]
        assert "".join(row.text for row in conv_segments) == conversation.text
        assert sum(row.n_messages for row in conv_segments) == conversation.n_messages
    assert collect_sorted_rows(
        digest_conversations(segmented_df)
    ) == collect_sorted_rows(digest_conversations(unsegmented_df))


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_conversations(create_partitioned_df([], TURN_SCHEMA))
    assert formatted_df.collect() == digest_conversations(formatted_df).collect() == []


def test_output_digests_match_sql_digests_of_input(spark, medium_dataset):
    actual_df = queries.conversation_digests(spark, medium_dataset)
    assert not uses_python_worker(actual_df)
    assert (
        collect_sorted_rows(actual_df)
        == run_corpus_sql(medium_dataset, queries_sql.CONVERSATION_DIGESTS)
        != []
    )
