"""Conversation formatting for training, driven by a declarative chat template.

The template is a finite-state machine. Its state is the role of the previous turn; each turn is a
transition, which is validated against the template and emits three segments: the opening marker,
the escaped text and the closing marker, each with its loss flag. Everything runs as Spark SQL
expressions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    isnull,
    lag,
    lead,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    struct,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from saldora.llm.frames import column

ESCAPE = "\\"

# Longer conversations are split into chunks so that several tasks can format them.
TURNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Role:
    """A template state: a role's turn markers, allowed transitions and loss mask settings."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template: known ``roles``, and three markers for an unknown role's name and text."""

    roles: Mapping[str, Role]
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        """Reject markers that are ambiguous or could form across segment boundaries."""
        openings = [role.opening for role in self.roles.values()] + [self.other_role[0]]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            overlaps = any(other.startswith(marker[i:]) for i in range(1, len(marker)))
            if (
                len(marker) < 2
                or ESCAPE in marker
                or overlaps
                or (marker != other and marker in other)
            ):
                raise ValueError(
                    f"the marker {marker!r} cannot be told from text or from {other!r}"
                )

    @property
    def markers(self) -> list[str]:
        role_markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        ]
        return list(dict.fromkeys([*role_markers, *self.other_role]))


INSTRUCT = Template(
    {
        "system": Role("<<SYS>>", "<</SYS>>", ("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", ("assistant",), may_start=True),
        "assistant": Role(
            "[REPLY]", "</s>", ("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", ("assistant", "tool")),
    }
)


def build_chat_segments(
    turns: DataFrame,
    template: Template = INSTRUCT,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return each turn's ``conv_id``, zero-based ``position``, ``segments`` and ``in_order`` flag.

    A turn is out of order if the state machine has no transition for it, or if it is the last turn
    and its role may not end a conversation. It is still formatted, and its role becomes the next
    state. Rows are partitioned by chunk of turns (``stretch``); ``is_whole`` is true if the chunk
    holds the entire conversation.

    Turns are sorted by number (nulls last), then role, then text; duplicate rows are kept. A null
    role or text is treated as empty, text is never truncated, and rows with a null ID form one
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    normalized_turns = turns.select(
        column(id_column).alias("conv_id"),
        coalesce(column(turn_column).cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce(column(role_column), lit("")).alias("role"),
        coalesce(column(text_column), lit("")).alias("text"),
    )
    name_prefix, name_suffix, text_suffix = template.other_role
    fallback_opening = concat(
        lit(name_prefix), escape("role", template), lit(name_suffix)
    )
    segments = array(
        _segment(
            coalesce(_lookup_role_attribute(template, "opening"), fallback_opening),
            lit(False),
        ),
        _segment(
            escape("text", template), _lookup_role_attribute(template, "loss_on_text")
        ),
        _segment(
            coalesce(_lookup_role_attribute(template, "closing"), lit(text_suffix)),
            _lookup_role_attribute(template, "loss_on_closing"),
        ),
    )
    is_valid_transition = when(
        col("state").isNull(), _lookup_role_attribute(template, "may_start")
    ).otherwise(
        array_contains(
            _lookup_role_attribute(template, "followed_by", "state"), col("role")
        )
    )
    in_order = is_valid_transition & (
        ~col("is_last") | _lookup_role_attribute(template, "may_end")
    )
    return _with_states(normalized_turns).select(
        "conv_id",
        "position",
        segments.alias("segments"),
        in_order.eqNullSafe(True).alias("in_order"),
        "stretch",
        "is_whole",
    )


def join_segments(turn_segments: DataFrame) -> DataFrame:
    """Assemble the output of ``build_chat_segments`` into one training example per conversation.

    Each example has the formatted ``text``, its ``segments``, a ``valid`` flag and the position of
    the first out-of-order turn, if any (``first_fault``). Unlike the per-turn rows, an example must
    fit in a single value. Single-chunk conversations are aggregated within their existing
    partition, so only multi-chunk conversations are shuffled again.
    """
    agg_exprs = (
        expr(
            "flatten(sort_array(collect_list(struct(position, segments))).segments) segments"
        ),
        expr("min(if(in_order, null, position)) as first_fault"),
    )
    single_chunk = (
        turn_segments.filter("is_whole").groupBy("stretch", "is_whole").agg(*agg_exprs)
    )
    multi_chunk = (
        turn_segments.filter("not is_whole").groupBy("conv_id").agg(*agg_exprs)
    )
    return multi_chunk.union(
        single_chunk.select("stretch.conv_id", "segments", "first_fault")
    ).selectExpr(
        "conv_id",
        "array_join(segments.text, '') as text",
        "segments",
        "first_fault is null as valid",
        "first_fault",
    )


def escape(text: Column | str, template: Template = INSTRUCT) -> Column:
    """Double each backslash and insert a backslash after the first character of each marker."""
    escaped = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
    first_chars = "".join(sorted({re.escape(marker[0]) for marker in template.markers}))
    suffix_pattern = "|".join(
        f"(?<={re.escape(m[0])}){re.escape(m[1:])}" for m in template.markers
    )
    return regexp_replace(
        escaped, f"[{first_chars}](?={suffix_pattern})", "$0" + 2 * ESCAPE
    )


def unescape(text: Column | str) -> Column:
    return regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")


def parse_turns(text: Column | str, template: Template = INSTRUCT) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
    name_prefix, name_suffix, text_suffix = map(re.escape, template.other_role)
    openings = "|".join(re.escape(role.opening) for role in template.roles.values())
    closings = "|".join(re.escape(role.closing) for role in template.roles.values())
    turn_pattern = f"(?s)({openings}|{name_prefix}.*?{name_suffix})(.*?)(?:{closings}|{text_suffix})"
    role_by_opening = _literal_map(
        {role.opening: name for name, role in template.roles.items()}
    )

    def parse_turn(opening: Column, body: Column) -> Column:
        fallback_role = unescape(
            regexp_extract(opening, f"(?s){name_prefix}(.*){name_suffix}", 1)
        )
        role = coalesce(try_element_at(role_by_opening, opening), fallback_role)
        return struct(role.alias("role"), unescape(body).alias("text"))

    return zip_with(
        *(regexp_extract_all(text, lit(turn_pattern), group) for group in (1, 2)),
        parse_turn,
    )


def extract_loss_text(segments: Column | str) -> Column:
    """Concatenate and unescape the text of the segments that contribute to the loss."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _with_states(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, incoming ``state`` (null for the first turn) and ``is_last``.

    The state machine runs on each chunk of turns separately. For multi-chunk conversations, one
    summary row per chunk provides the initial state and position offset of the next chunk.
    """
    turns = turns.withColumn(
        "stretch", expr(f"struct(conv_id, turn div {TURNS_PER_CHUNK} as n)")
    )
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy("stretch.n")
    chunk_states = (
        turns.groupBy("stretch")
        .agg(
            expr("count(*) as turns"), expr("max(struct(turn, role)).role as last_role")
        )
        .select(
            "stretch",
            lag("last_role").over(conversation_window).alias("entry_state"),
            (F.sum("turns").over(conversation_window) - col("turns")).alias(
                "turns_before"
            ),
            lead("turns").over(conversation_window).alias("turns_next"),
        )
        .filter("turns_before > 0 or turns_next > 0")
    )
    joined = turns.join(chunk_states, "stretch", "left").withColumn(
        "is_whole", isnull("turns_before")
    )
    chunk_window = Window.partitionBy("stretch", "is_whole").orderBy(
        "turn", "role", "text"
    )
    return joined.withColumns(
        {
            "conv_id": col("stretch.conv_id"),
            "state": coalesce(lag("role").over(chunk_window), "entry_state"),
            "position": zeroifnull("turns_before")
            + row_number().over(chunk_window)
            - 1,
            "is_last": isnull(lead("role").over(chunk_window)) & isnull("turns_next"),
        }
    )


def _segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.eqNullSafe(True).alias("loss"))


def _lookup_role_attribute(
    template: Template, attribute: str, role_column: str = "role"
) -> Column:
    """Look up a template ``attribute`` for the role in ``role_column``; null for unknown roles."""
    values_by_role = {
        name: getattr(role, attribute) for name, role in template.roles.items()
    }
    return try_element_at(_literal_map(values_by_role), col(role_column))


def _literal_map(values: Mapping[str, object]) -> Column:
    def to_literal(value: object) -> Column:
        if isinstance(value, tuple):
            return lit(list(value)).cast("array<string>")
        return lit(value)

    return create_map(*(to_literal(part) for entry in values.items() for part in entry))
