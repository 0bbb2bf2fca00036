"""Test that turn tables and uncommon record layouts round-trip through chat formatting. All chat turns are synthetic."""

import json
from hashlib import sha256

from leaselens.llm.chat_layouts import canonical_turns
from leaselens.llm.chat_tables import digest_conversations, format_turns
from leaselens.llm.chat_template import format_chats
from tests.llm.corpus import TextGenerator, make_jvm_df, with_extra_columns


def records(spark, values):
    return make_jvm_df(
        spark, list(enumerate(map(json.dumps, values))), "id bigint, record string"
    )


def test_conversation_digests_match_python_reference(spark):
    generator = TextGenerator(1)
    fragments = ["</s>", "[INST]", "\\", "<", "\n", "ka", "😀", "[/TEXT]"]
    rows = [
        (
            generator.choice([1, 1, 1, 2, 3]),
            turn_index,
            generator.choice(["user", "assistant", "tool", None]),
            text,
        )
        for turn_index in range(300)
        for text in ["".join(generator.choices(fragments, k=turn_index % 5)) or None]
    ]
    turns = with_extra_columns(
        make_jvm_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        ),
        "part",
    )

    def compute_expected_digests(conv_id):
        conv_turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        return (
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    actual = {
        row.conv_id: row[1:5]
        for row in digest_conversations(format_turns(turns)).collect()
    }
    assert actual == {
        conv_id: compute_expected_digests(conv_id) for conv_id in (1, 2, 3)
    }


def test_converts_history_context_and_mixed_content_and_reports_unmapped_fields(spark):
    user_msg = {"role": "user", "content": '[{"text": "q"}]'}
    assistant_msg = {"role": "assistant", "content": "a"}
    expected_turns = [("user", user_msg["content"]), ("assistant", "a")]
    cases = [
        (
            {
                "instruction": user_msg["content"],
                "output": "a",
                "history": [[user_msg["content"], "a"]],
            },
            expected_turns * 2,
            [],
        ),
        (
            {"prompt": "q", "messages": [user_msg, assistant_msg], "id": 7},
            expected_turns,
            ["id", "prompt"],
        ),
        (
            {"instruction": "q", "context": "c", "response": "a"},
            [("user", "q\n\nc"), expected_turns[1]],
            [],
        ),
        (
            {
                "messages": [
                    user_msg,
                    assistant_msg | {"content": [{"type": "text", "text": "a"}]},
                ]
            },
            expected_turns,
            [],
        ),
        ({"context": None, "messages": [user_msg, assistant_msg]}, expected_turns, []),
    ]
    converted = canonical_turns(
        records(spark, [case[0] for case in cases]), ["id"]
    ).orderBy("id")
    assert converted.select("turns", "unmapped_fields").collect() == [
        case[1:] for case in cases
    ]


def test_long_conversation_keeps_all_loss_spans(spark):
    messages = [
        {"role": ["user", "assistant"][turn_index % 2], "content": str(turn_index)}
        for turn_index in range(60_000)
    ]
    row = format_chats(records(spark, [{"messages": messages}]), ["id"]).first()
    assert [
        row.text[start : start + length] for start, length in row.loss_spans
    ] == list(map(str, range(1, 60_000, 2)))
