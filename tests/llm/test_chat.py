"""Tests for resolving chat event logs into messages and formatting them. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from doorstep.llm.chat import (
    DELETE,
    DELTA,
    EDIT,
    MESSAGE,
    REGENERATE,
    ChatTemplate,
    compute_conversation_digests,
    resolve_final_messages,
    format_chats,
)
from doorstep.sources.tables import create_small_dataframe
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[TURN]", "[SAYS]", "</s>", reserved=("[INST]", "<s>"))
INJECTED_TOKENS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "</s>",
    "[INST]",
    "[SAYS]",
    "[TURN]",
]
INJECTED_TOKENS += ["<", "[", "|im_end|>", "/s>"]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng, events, messages = random.Random(1), [], {}
    for seq in range(600):
        key = (rng.randrange(5), rng.randrange(12), rng.randrange(2))
        kind = rng.choice([MESSAGE, DELTA, DELTA, DELTA, EDIT, REGENERATE, DELETE])
        text = rng.choice([f"<{seq}>", None])
        events.append((*key, seq, kind, "user", text))
        if kind != DELTA:
            messages[key] = None if kind == DELETE else text or ""
        elif messages.setdefault(key, "") is not None:
            messages[key] += text or ""
    delivered_events = [
        *events,
        *events[::3],
        (0, 0, 0, 999, "typing", None, "x"),
        (0, 0, 0, 999, None, None, "x"),
    ]
    rng.shuffle(delivered_events)
    resolved_df = resolve_final_messages(
        create_small_dataframe(spark, delivered_events, EVENT_SCHEMA).withColumn(
            "part", lit("mine")
        ),
        4,
    ).drop("part")
    assert_same_rows(
        resolved_df,
        [(*key, "user", text) for key, text in messages.items() if text is not None],
    )


def test_handles_nulls_sequence_ties_and_empty_input(spark):
    events = [
        (None, None, None, 1, DELTA, None, "b"),
        (None, None, None, 1, DELTA, None, "a"),
    ]
    events += [(None, None, None, None, MESSAGE, None, ">")]
    events += [(1, 0, 0, 1, MESSAGE, "user", None), (1, 0, 0, 2, EDIT, None, None)]
    assert_same_rows(
        resolve_final_messages(create_small_dataframe(spark, events, EVENT_SCHEMA)),
        [(*[None] * 4, "", ">ab"), (1, 0, 0, 0, "user", "")],
    )
    assert compute_conversation_digests(
        format_chats(create_small_dataframe(spark, [], EVENT_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_formatting_round_trips_text_and_escapes_injected_tokens(spark, template):
    rng = random.Random(2)
    fragments = [*INJECTED_TOKENS, "\\", "\\\\", "$1", "\n", "😀", "é", " ok "]
    roles = ["user", "assistant", "assistant", "", "tool<|im_sep|>[SAYS]\\"]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 2, 7, 7, 300])
    }
    chats[5] = [("assistant", "long é</s>" * 100_000), ("assistant", "")]
    events = [
        (conv_id, i, 0, 0, MESSAGE, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_chats(
        create_small_dataframe(spark, events, EVENT_SCHEMA), template, turns_per_part=16
    )
    for part in formatted_df.collect():
        marker_counts = [
            part.formatted.count(marker)
            for marker in (template.opening, template.separator, template.closing)
        ]
        assert marker_counts == [part.n_turns] * 3 and part.n_turns <= 16
        assert not any(token in part.formatted for token in template.reserved)

    expected = []
    for conv_id, turns in chats.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex("".join(f"{r}\n{t}\n" for r, t in turns)),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    assert_same_rows(
        compute_conversation_digests(formatted_df, template).drop("formatted_chars"),
        expected,
    )


def test_formatted_text_loss_mask_and_physical_plan(spark):
    events_df = create_small_dataframe(
        spark,
        [
            (1, 0, 0, 0, MESSAGE, "user", "hi</s>"),
            (1, 1, 0, 1, DELTA, "assistant", "ok"),
        ],
        EVENT_SCHEMA,
    )
    formatted_df = format_chats(events_df, BRACKET_TEMPLATE, learn_closing=True)
    (row,) = formatted_df.collect()
    assert row.formatted == r"[TURN]user[SAYS]hi<\/s></s>[TURN]assistant[SAYS]ok</s>"
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "ok</s>"
    ]
    plan = get_physical_plan(format_chats(events_df))
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "fault",
    [
        {"closing": "$"},
        {"closing": "\\n"},
        {"opening": "<<a>>"},
        {"closing": "<|im_sep|>>"},
    ],
)
def test_rejects_template_vulnerable_to_token_injection(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
