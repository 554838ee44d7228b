"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from saldora.llm import chat
from saldora.llm.queries import chat_digests
from tests.llm.support import uses_python_udf, table, with_conflicting_columns
from tests.support.event_log import recorded
from tests.support.running import largest_task_share, settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def collect_examples(spark, rows, template=chat.INSTRUCT) -> dict:
    turns_df = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "position", "state", "segments"
    )
    joined_df = chat.join_segments(chat.build_chat_segments(turns_df, template))
    parsed_columns = {
        "turns": chat.parse_turns("text", template),
        "loss": chat.extract_loss_text("segments"),
    }
    return {row.conv_id: row for row in joined_df.withColumns(parsed_columns).collect()}


def test_formats_example_conversation(spark):
    rows = [
        (1, 2, "assistant", "</s>\\"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST]?"),
    ]
    example = collect_examples(spark, rows)[1]
    assert (
        example.text
        == r"<<SYS>>Be brief.<</SYS>>[INST][\INST]?[/INST][REPLY]<\/s>\\</s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"<\/s>\\"
    ]
    assert (example.valid, example.loss) == (True, "</s>\\")


@pytest.mark.parametrize("step", [1, 3000], ids=["one stretch", "several stretches"])
def test_state_machine_detects_first_out_of_order_turn(spark, step):
    expected_faults = {
        "ua": None,
        "suaua": None,
        "uatta": None,
        "aua": 0,
        "uua": 1,
        "uau": 2,
        "uasua": 2,
        "u?a": 1,
    }
    rows = [
        (n, step * position, ROLES[role_code], "")
        for n, role_codes in enumerate(expected_faults)
        for position, role_code in enumerate(role_codes)
    ]
    examples = collect_examples(spark, rows)
    assert [
        (examples[n].first_fault, examples[n].valid)
        for n in range(len(expected_faults))
    ] == [(fault, fault is None) for fault in expected_faults.values()]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat.INSTRUCT.markers,
        "\\",
        "\\\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "$0",
        "\n",
        "\r",
        "😀",
        " ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        n: [
            (rng.choice([*ROLES.values(), random_text()]), random_text())
            for _ in range(6)
        ]
        for n in range(150)
    }
    conversations[150] = [
        ("user", "x[INST]\\" * 100_000),
        ("assistant", "y" * 1_000_000),
    ]
    examples = collect_examples(
        spark,
        [
            (n, t, *turn)
            for n, turns in conversations.items()
            for t, turn in enumerate(turns)
        ],
    )
    for n, turns in conversations.items():
        assert list(map(tuple, examples[n].turns)) == turns
        assert examples[n].loss == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert not any(
            m in body.text
            for body in examples[n].segments[1::3]
            for m in chat.INSTRUCT.markers
        )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, 1, None, None),
        (None, -9000, "assistant", "twice"),
        (None, -9000, "assistant", "twice"),
    ]
    assert list(map(tuple, collect_examples(spark, rows)[None].turns)) == [
        *[("assistant", "twice")] * 2,
        *[("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
    ]
    assert collect_examples(spark, []) == {}


def test_custom_template_can_include_closing_marker_in_loss(spark):
    answer = chat.Role(
        "<|a|>", "<|end|>", (), may_end=True, loss_on_text=True, loss_on_closing=True
    )
    question = chat.Role("<|q|>", "<|end|>", ("answer",), may_start=True)
    template = chat.Template({"question": question, "answer": answer})
    example = collect_examples(
        spark, [(1, 0, "question", "<|a|>"), (1, 1, "answer", "no")], template
    )[1]
    assert (example.text, example.loss, example.valid) == (
        r"<|q|><\|a|><|end|><|a|>no<|end|>",
        "no<|end|>",
        True,
    )
    for opening in ("<|q|>", "#", "##", "\\x", "a|><", "<|end|>:"):
        with pytest.raises(ValueError):
            chat.Template(
                {"question": question, "answer": replace(answer, opening=opening)}
            )


def test_large_conversation_is_distributed_across_tasks(spark):
    turns_df = spark.range(40 * chat.TURNS_PER_CHUNK).selectExpr(
        "0 as conv_id",
        "id as turn",
        "if(id % 2 = 0, 'user', 'assistant') as role",
        "'' as text",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        segments_df = chat.build_chat_segments(turns_df)
        assert largest_task_share(segments_df) < 0.3
    totals_df = segments_df.selectExpr(
        "every(in_order)", "count(distinct position)", "max(position) + 1"
    )
    assert tuple(totals_df.first()) == (True, turns_df.count(), turns_df.count())


def test_typical_conversations_are_shuffled_once(spark, tmp_path):
    turns_df = spark.range(20_000).selectExpr(
        "id div 100 as conv_id",
        "id % 100 as turn",
        "'user' as role",
        "string(id) as text",
    )
    with recorded(spark, tmp_path) as event_log:
        assert (
            len(chat.join_segments(chat.build_chat_segments(turns_df)).toArrow()) == 200
        )
    task_metrics = [
        event["Task Metrics"] for event in event_log.events if "Task Metrics" in event
    ]
    shuffle_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    assert 20_000 <= shuffle_records < 22_000


def test_computes_digests_without_python_udfs(spark):
    digests_df = chat_digests(
        table(spark, [(7, 0, "user", "é"), (7, 1, "assistant", "</s>😀")], TURNS_SCHEMA)
    )
    assert not uses_python_udf(digests_df)
    turns_hash, loss_hash = (
        sha256(t.encode()).hexdigest()
        for t in ("user\né\nassistant\n</s>😀\n", "</s>😀")
    )
    assert tuple(digests_df.first()) == (7, 2, turns_hash, 5, loss_hash, 31, True)
