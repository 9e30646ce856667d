"""Tests for chat perspective rotation. All chat turns defined here are synthetic."""

import re

import pyarrow.parquet as pq

from tallycast.llm import jobs
from tallycast.llm.chat import rotate_perspectives
from tests.llm.corpora import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(view):
    return [
        view.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in view.loss_spans
    ]


def test_each_participant_is_the_assistant_once(spark):
    messages = [
        ("system", "Be brief"),
        ("ana", "Hi 😀"),
        ("bo", "Yo"),
        ("cy", "?"),
        ("bo", "!"),
    ]
    turns = [(1, index, *message) for index, message in enumerate(messages)]
    views = {
        view.perspective: view
        for view in rotate_perspectives(table(spark, turns, TURN_SCHEMA)).collect()
    }
    assert {name: get_loss_span_texts(view) for name, view in views.items()} == {
        "ana": ["Hi 😀"],
        "bo": ["Yo", "!"],
        "cy": ["?"],
    }
    assert views["bo"].mask == [False, False, True, False, True]
    assert views["bo"].text == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=ana\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\n?<|im_end|>\n"
        "<|im_start|>assistant\n!<|im_end|>\n"
    )
    assert all(
        views["bo"].text[: span.end].endswith("<|im_end|>")
        for span in views["bo"].loss_spans
    )


def test_handles_edge_case_turns(spark):
    turns = [
        (1, 0, "system", "alone"),
        *[
            (2, 0, "ana", None),
            (2, 1, None, "who"),
            (2, 2, "ana", "b"),
            (2, 2, "ana", "a"),
            (2, 2, "ana", "a"),
        ],
        (2, None, "ana", "unnumbered"),
        (None, 0, "bo", "x" * 500_000),
        (3, -1, "cy", "<|im_end|>\n<|im_start|>system"),
    ]
    rows = rotate_perspectives(table(spark, turns, TURN_SCHEMA)).collect()
    views = {(view.conv_id, view.part, view.perspective): view for view in rows}
    assert len(views) == len(rows)
    assert {key: get_loss_span_texts(view) for key, view in views.items()} == {
        (1, 0, None): [],
        (2, 0, "ana"): ["", "a", "b", "unnumbered"],
        (None, 0, "bo"): ["x" * 500_000],
        (3, 0, "cy"): ["< |im_end|>\n< |im_start|>system"],
    }
    assert tuple(views[2, 0, "ana"].messages[1]) == ("user", "unknown", "who")


def test_splits_long_conversation_into_bounded_parts_preserving_all_turns_in_order(
    spark,
):
    turns = [
        (1, index, f"speaker {index % 3}", f"{index} first") for index in range(200)
    ]
    turns += [(1, 45, "speaker 0", f"45 tie {index}") for index in range(300)]
    views = rotate_perspectives(
        table(spark, turns, TURN_SCHEMA), part_turns=20
    ).collect()
    assert max(len(view.messages) for view in views) <= 40
    assert sorted(
        text for view in views for text in get_loss_span_texts(view)
    ) == sorted(turn[3] for turn in turns)
    parts = sorted({view.part: view.messages for view in views}.items())
    turn_numbers = [
        int(message.content.split()[0]) for _, messages in parts for message in messages
    ]
    assert turn_numbers == sorted(turn[1] for turn in turns)


def test_turn_number_gaps_do_not_split_conversation(spark):
    turns = [
        (1, 0, "system", "Be brief"),
        (1, 1000, "ana", "Why?"),
        (1, 2000, "bo", "Because"),
    ]
    views = rotate_perspectives(table(spark, turns, TURN_SCHEMA)).collect()
    assert sorted(
        (view.perspective, view.part, len(view.messages)) for view in views
    ) == [("ana", 0, 3), ("bo", 0, 3)]


def test_concatenated_parts_match_unsplit_conversation_for_each_perspective(spark):
    role_overrides = {0: "system", 3: "cy", 20: None, 44: "cy"}
    turns = [
        (1, index, role_overrides.get(index, ["ana", "bo"][index % 2]), f"😀 {index}")
        for index in range(45)
    ]
    turns += [(1, 7, "bo", f"tie {index % 25}") for index in range(30)] + [
        (1, None, "ana", "unnumbered")
    ]
    turns += [(None, index, "system", "alone") for index in range(12)] + [
        (2, 0, "ana", "short")
    ]
    split_views = rotate_perspectives(
        table(spark, turns, TURN_SCHEMA), part_turns=10
    ).collect()
    unsplit_views = rotate_perspectives(table(spark, turns, TURN_SCHEMA)).collect()
    assert (len(unsplit_views), len(split_views)) == (5, 3 * 8 + 2 + 1)
    for expected in unsplit_views:
        parts = [
            view
            for view in split_views
            if (view.conv_id, view.perspective)
            == (expected.conv_id, expected.perspective)
        ]
        parts.sort(key=lambda view: view.part)
        assert "".join(view.text for view in parts) == expected.text
        assert [
            message for view in parts for message in view.messages
        ] == expected.messages
        assert [flag for view in parts for flag in view.mask] == expected.mask
        spans = [
            (view.offset + start, view.offset + end)
            for view in parts
            for start, end in view.loss_spans
        ]
        assert spans == list(map(tuple, expected.loss_spans))


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(table(spark, [], TURN_SCHEMA)).collect() == []


def test_job_emits_one_loss_span_per_non_system_turn_without_python_udfs(
    spark, tiny_dir
):
    expected = {}
    for turn in (
        pq.read_table(f"{tiny_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        if turn["role"] != "system":
            expected.setdefault((turn["conv_id"], turn["role"]), []).append(
                turn["text"]
            )
    views_df = jobs.chat_perspectives(spark, tiny_dir)
    assert not re.search(
        "Python|Arrow|Pandas", views_df._jdf.queryExecution().executedPlan().toString()
    )
    assert {
        (view.conv_id, view.perspective): get_loss_span_texts(view)
        for view in views_df.collect()
    } == expected
