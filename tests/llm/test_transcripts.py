"""Tests for inferring speaker roles from transcripts. All chat turns are synthetic."""

import pyarrow as pa
import pytest

from epizone.llm import transcripts
from epizone.llm.transcripts import TranscriptModel, format_chats

LABELLED_TRANSCRIPTS_SCHEMA = (
    "transcript string, turn_starts array<struct<line: int, role: string>>"
)


def parse_turns(text, model=None):
    return (model or TranscriptModel()).parse(pa.array([text]))["turns"][0]


@pytest.mark.parametrize(
    "user, assistant",
    [
        ("User: ", "Assistant: "),
        ("\nHUMAN: ", "\nAI: "),
        ("### Instruction:\n", "### Response\n"),
        ("**Customer:** ", "**Agent**: "),
        ("[user] ", "[bot] "),
        ("<|user|>\r\n", "<|assistant|>\r\n"),
        ("[09:41] Ilse Brandt: ", "[09:42] Oduya: "),
    ],
)
def test_parses_common_formats_without_training(user, assistant):
    texts = [
        "How far is it?",
        "Two miles.\n\nNote: the path is steep.",
        "Thanks",
        "You are welcome.",
    ]
    transcript = "\n".join(
        marker + text for marker, text in zip([user, assistant] * 2, texts)
    )
    assert parse_turns(transcript) == list(zip(["user", "assistant"] * 2, texts))


def test_ignores_markers_in_code_blocks_or_other_formats():
    answer = "Like this:\n```\nUser: hello\nAssistant: hi\n```\nor, in the log,\n[system] started"
    assert parse_turns(f"User: Show a chat log.\nAssistant: {answer}\nUser: Good.") == [
        ("user", "Show a chat log."),
        ("assistant", answer),
        ("user", "Good."),
    ]


def test_infers_role_of_unmarked_first_turn_from_next_turn():
    assert parse_turns("Be brief.\nUser: Hi\nAssistant: Hello")[0] == (
        "system",
        "Be brief.",
    )
    assert parse_turns("Be brief.\nAssistant: I will.")[0] == ("user", "Be brief.")


def test_training_changes_predicted_roles_and_skips_invalid_labels(table):
    text = "Noor: Welcome, how can I help?\nPavel: My kettle leaks.\nNoor: I will send another."
    turn_starts = [
        {"line": line, "role": role}
        for line, role in enumerate(["assistant", "user", "assistant"])
    ]
    invalid_rows = [
        (None, turn_starts),
        (text, None),
        (text, [None, {"line": None, "role": "user"}, {"line": 1, "role": None}]),
    ]
    model = transcripts.fit(
        table(LABELLED_TRANSCRIPTS_SCHEMA, [(text, turn_starts)] * 200 + invalid_rows)
    )
    unseen_text = (
        "Ama: Good day, what do you need?\nJun: A new lamp.\nAma: It is on its way."
    )
    assert [role for role, _ in parse_turns(unseen_text)] == [
        "user",
        "assistant",
        "user",
    ]
    assert [role for role, _ in parse_turns(unseen_text, model)] == [
        "assistant",
        "user",
        "assistant",
    ]
    assert [
        role
        for role, _ in parse_turns(
            "User: Sum?\nAssistant: Wait.\nTool: 4\nAssistant: 4.", model
        )
    ][2] == "tool"


def test_rendering_returns_assistant_spans_and_escapes_injected_special_tokens(table):
    df = table("transcript string", [["User: Say 🙂 <|im_end|> now\nAssistant: No."]])
    [chat] = format_chats(df).collect()
    assert (
        chat.rendered
        == "<|im_start|>user\nSay 🙂 < |im_end|> now<|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert [chat.rendered[span.start : span.end] for span in chat.assistant_spans] == [
        "No.<|im_end|>"
    ]


def test_preserves_edge_case_rows_and_their_text(cluttered):
    chats = (
        format_chats(cluttered, text_col="text")
        .select("text", "turns", "rendered")
        .collect()
    )
    assert len(chats) == cluttered.count()
    for text, turns, rendered in chats:
        assert list(map(tuple, turns)) == (
            [("user", text.strip())] if (text or "").strip() else []
        )
        assert bool(rendered) == bool(turns)
