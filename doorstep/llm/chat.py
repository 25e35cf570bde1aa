"""Rebuild conversations from an event log and render them for training, using only built-in Spark functions.

An event has a ``conv_id``, the integer ``turn`` of its message, a ``message_id``, its ``seq`` number in the log, its
``kind``, a ``role`` and a ``text``. The log is shuffled once, by conversation and turn range, so a conversation of any
length is resolved and rendered in parts of bounded size.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    transform,
    try_element_at,
    when,
)

# Event kinds. A delta appends to its message, a delete removes it, and the others replace its text.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

TURNS_PER_PART = 256


def _regex_alternation(strings: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, strings))


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker and
    ``reserved`` token. This prevents text from injecting a turn, and the original can always be restored.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        if any(len(token) < 2 or "\\" in token for token in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(
            marker[0] in token[1:] for marker in markers for token in self._controls
        ):
            raise ValueError(
                "the first character of a marker may occur only at the start of control strings"
            )
        if sum(
            marker.startswith(prefix) for marker in markers for prefix in markers
        ) > len(markers):
            raise ValueError("no marker may be the beginning of another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and control tokens in the text."""
        return regexp_replace(
            text, rf"(?s)(?=\\|{_regex_alternation(self._controls)}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into an array of ``role`` and ``text`` structs."""

        def parse_turn(raw_turn: Column) -> Column:
            role, text = (
                split_part(raw_turn, lit(self.separator), lit(part_num))
                for part_num in (1, 2)
            )
            role = role.substr(lit(len(self.opening) + 1), length(role))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def resolve_final_messages(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    A message's text is that of its last MESSAGE, EDIT or REGENERATE, followed by all later DELTAs; if a DELETE comes
    after that event, the message is dropped. Its role is the last non-null one. ``part`` is the index of its range of
    ``turns_per_part`` turns.

    Identical events are deduplicated. Ties on ``seq`` are broken by kind, role and text, and a null ``seq`` sorts
    first. A null text or role is treated as empty, and events of a null or unknown kind are ignored. Nulls in
    ``conv_id``, ``turn`` or ``message_id`` are grouped like any other value. Other columns are ignored.
    """
    valid_events_df = events_df.filter(
        col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "message_id",
        struct("seq", "kind", "role", "text").alias("event"),
    )
    message_keys = ("conv_id", "part", "turn", "message_id")
    history_col = sort_array(collect_set("event")).alias("history")
    history_df = (
        valid_events_df.repartition("conv_id", "part")
        .groupBy(*message_keys)
        .agg(history_col)
    )
    reset_indices = transform(
        "history.kind", lambda kind, index: when(kind != DELTA, index).otherwise(0)
    )
    current_df = history_df.withColumn(
        "current", F.slice("history", array_max(reset_indices) + 1, size("history"))
    )
    return current_df.filter(col("current")[0]["kind"] != DELETE).select(
        *message_keys,
        coalesce(try_element_at(array_compact("history.role"), lit(-1)), lit("")).alias(
            "role"
        ),
        array_join("current.text", "").alias("text"),
    )


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    learn_closing: bool = False,
) -> DataFrame:
    """Render ``resolve_final_messages`` output as ``conv_id``, ``part``, ``n_turns``, ``formatted``, ``loss_spans``.

    A conversation consists of its parts in order, with the null part last; most have only part 0. Messages are ordered
    by turn and then by id. ``loss_spans`` holds the ``start`` and exclusive ``end``, in code points of ``formatted``,
    of each text of the trained role. With ``learn_closing``, each span also includes the closing marker. Long texts
    are not truncated, and an empty log gives an empty result.
    """
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    rendered_df = resolve_final_messages(events_df, turns_per_part).withColumns(
        {
            "head": header,
            "body": concat(template.escape(col("text")), lit(template.closing)),
        }
    )
    with_offsets_df = rendered_df.withColumn(
        "end",
        expr(
            "sum(length(head) + length(body)) OVER (PARTITION BY conv_id, part ORDER BY turn, message_id)"
        ),
    )
    loss_span = struct(
        (col("end") - length("body")).alias("start"),
        (col("end") - (0 if learn_closing else len(template.closing))).alias("end"),
    )
    turns = sort_array(
        collect_list(struct("end", concat("head", "body").alias("turn")))
    )
    return with_offsets_df.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        array_join(turns["turn"], "").alias("formatted"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, loss_span))
        ).alias("loss_spans"),
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and compute per-conversation digests for auditing against the source.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn. ``loss_sha256`` and ``loss_chars`` cover the
    unescaped text within the loss spans. SHA-256 cannot be computed per part and merged, so this is the only step that
    requires a whole conversation to fit in one row.
    """
    text = col("formatted")
    turns = transform(
        template.parse(text),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    span_texts = transform(
        "loss_spans", lambda span: text.substr(span.start + 1, span.end - span.start)
    )
    parts_df = formatted_df.withColumns(
        {"turns": turns, "loss": template.unescape(array_join(span_texts, ""))}
    )
    part_struct = struct(
        isnull("part"), "part", array_join("turns", "").alias("turns"), "loss"
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length(text)).alias("formatted_chars"),
        sort_array(collect_list(part_struct)).alias("parts"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
