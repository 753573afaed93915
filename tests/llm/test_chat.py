"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bayledger.llm.chat import compute_conversation_digests, format_conversations
from bayledger.llm.chat_templates import DelimitedTurnTemplate, Message, render
from tests.builders import collect_sorted_rows
from tests.llm.samples import add_conflicting_columns

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["### ", "#", "</turn>", "<\\/turn>", "\\", "\n", ": ", "user", "0", "1", "😀"]
    ),
    max_size=8,
).map("".join)

DIALOGUE = [
    Message("user", "ok"),
    Message("assistant", "<think>hm</think>ok"),
    Message("user", 'say "ok"'),
    Message("assistant", "<think>so</think>fine"),
]


def make_turns_df(spark, rows: list[tuple]):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def extract_span_texts(rendering) -> list[str]:
    return [rendering.text[span.text_start : span.text_end] for span in rendering.spans]


def digest(*turns: tuple) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    ]
    return len(turns), hashes[0], len(loss_text), hashes[1]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.builds(Message, EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY), max_size=5
    )
)
def test_delimiters_in_text_are_escaped_and_round_trip(messages):
    template = DelimitedTurnTemplate()
    rendering = render(template, messages)
    assert template.parse(rendering.text) == messages
    assert (
        rendering.text.count("###") == rendering.text.count("</turn>") == len(messages)
    )
    assert list(map(template.unescape, extract_span_texts(rendering))) == [
        text for _, text in messages
    ]
    turns = [rendering.text[span.start : span.end] for span in rendering.spans]
    assert turns == [template([message]) for message in messages]
    assert not rendering.rewrites_history


def test_finds_spans_in_template_with_preamble_and_custom_escaping():
    def jsonl_template(messages):
        return "<s>" + "".join(
            f"{json.dumps([role, text])}\n" for role, text in messages
        )

    rendering = render(jsonl_template, DIALOGUE)
    assert not rendering.rewrites_history
    assert extract_span_texts(rendering) == [
        json.dumps(text)[1:-1] for _, text in DIALOGUE
    ]


def forgetful(messages):
    history = [
        (role, re.sub("<think>.*</think>", "", text)) for role, text in messages[:-1]
    ]
    return "".join(f"[{role}]{text}[end]" for role, text in [*history, messages[-1]])


def closing(messages):
    return "|".join(text for _, text in messages) + "</s>"


def windowed(messages):
    return "".join(f"[{role}]{text}" for role, text in messages[-2:])


@pytest.mark.parametrize(
    ("template", "expected"),
    [
        (forgetful, ["ok", "ok", 'say "ok"', "<think>so</think>fine"]),
        (closing, [text for _, text in DIALOGUE]),
        (windowed, ["", "", 'say "ok"', "<think>so</think>fine"]),
    ],
)
def test_history_rewriting_templates_are_detected_and_masked(template, expected):
    rendering = render(template, DIALOGUE)
    assert rendering.rewrites_history
    assert rendering.text == template(DIALOGUE)
    assert extract_span_texts(rendering) == expected


def test_edge_case_conversations_round_trip(spark):
    long_conversation = [
        (("user", "assistant")[turn % 2], f"turn {turn} ###") for turn in range(500)
    ]
    long_conversation[0] = ("system", "Be brief.")
    large_text = "very long </turn> " * 100_000
    rows = [
        *(
            (1, turn, *message)
            for turn, message in reversed(list(enumerate(long_conversation)))
        ),
        *[(2, 0, "assistant", "again")] * 20,
        *[(3, None, "assistant", "last"), (3, 1, None, None), (3, -1, "user", "")],
        *[(4, 0, "user", "b"), (4, 0, "user", "a"), (4, 0, "assistant", large_text)],
        (None, 0, "user", "nobody's"),
    ]

    examples_df = format_conversations(make_turns_df(spark, rows), window=8).cache()

    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert collect_sorted_rows(compute_conversation_digests(examples_df), *columns) == [
        (None, *digest(("user", "nobody's"))),
        (1, *digest(*long_conversation)),
        (2, *digest(*[("assistant", "again")] * 20)),
        (3, *digest(("user", ""), ("", ""), ("assistant", "last"))),
        (4, *digest(("assistant", large_text), ("user", "a"), ("user", "b"))),
    ]
    assert (
        examples_df.selectExpr("max(size(filter(turns, t -> NOT t.repeated)))").first()[
            0
        ]
        == 8
    )
    assert collect_sorted_rows(examples_df.filter("is_whole"), "conv_id") == [
        (None,),
        (3,),
        (4,),
    ]


def test_conversation_yields_one_example_regardless_of_turn_numbering(spark):
    def late_rewrite_template(messages):
        return "|".join(text for _, text in messages[len(messages) > 128 :])

    conversation = [(("user", "assistant")[turn % 2], str(turn)) for turn in range(129)]
    rows = [
        (step, step * turn, *message)
        for step in (1, 1000)
        for turn, message in enumerate(conversation)
    ]
    examples_df = format_conversations(
        make_turns_df(spark, rows), late_rewrite_template
    )
    assert (
        collect_sorted_rows(examples_df, "text", "rewrites_history")
        == [(late_rewrite_template(conversation), True)] * 2
    )


def test_window_splits_by_position_and_keeps_responses_with_prompts(spark):
    role_names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [
        (1, 1000 * turn, role_names[x], x) for turn, x in enumerate("suauuaauauauuua")
    ]

    def concat_template(messages):
        return "".join(text for _, text in messages)

    examples_df = format_conversations(
        make_turns_df(spark, rows), concat_template, window=4
    )

    parts = collect_sorted_rows(examples_df, "part", "text", "turns.repeated")
    assert [text for _, text, _ in parts] == ["suauuaa", "sua", "suauuua"]
    assert [sum(repeated) for *_, repeated in parts] == [0, 1, 1]


def test_accepts_any_callable_as_template(spark):
    turns_df = make_turns_df(spark, [(1, 0, "user", "hi"), (1, 1, "tool", "42")])
    (example,) = format_conversations(
        turns_df,
        lambda messages: " ".join(m.text for m in messages) + ".",
        trained_roles=["tool"],
    ).collect()
    assert (example.text, example.rewrites_history) == ("hi 42.", True)
    assert [(t.text_start, t.text_end) for t in example.turns if t.trained] == [(3, 5)]


def test_empty_input_returns_no_examples(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )
