"""Format conversations as training text using a finite-state machine over roles and a declarative template.

The state is the role of the previous turn. Each turn is validated against the template's
transitions and emitted as three segments: the role's opening marker, the escaped text, and the
closing marker, each with its loss flag. A turn with an invalid transition is flagged but still
formatted, and its role becomes the next state.

Long conversations are processed in blocks of turns. Each block takes its initial state from the
last turn of the previous block, so no task has to hold a whole conversation.
"""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = None
ESCAPE = "\\"
TURNS_PER_PART = 256


@dataclass(frozen=True)
class Role:
    """A role's turn markers, allowed preceding states and loss mask settings."""

    opening: str
    closing: str
    follows: Collection[str | None]
    may_end: bool = False
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions by name. For an unknown role, the three ``other`` markers delimit its name and text."""

    roles: Mapping[str, Role]
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: Collection[str] = ()

    def __post_init__(self) -> None:
        closings = {*(role.closing for role in self.roles.values()), *self.other[1:]}
        if len(set(self.openings) - closings) < len(self.openings):
            raise ValueError("Every role needs an opening marker of its own")
        for marker, other_marker in product(self.control_strings, repeat=2):
            overlaps = any(
                other_marker.startswith(marker[offset:])
                for offset in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or ESCAPE in marker
                or overlaps
                or (marker != other_marker and marker in other_marker)
            ):
                raise ValueError(
                    f"The control string {marker!r} could not be told from text or from {other_marker!r}"
                )

    @property
    def openings(self) -> list[str]:
        """The markers that start a turn."""
        return [*(role.opening for role in self.roles.values()), self.other[0]]

    @property
    def control_strings(self) -> list[str]:
        """All markers and reserved strings that must be escaped in text."""
        return sorted(
            {
                *self.openings,
                *(role.closing for role in self.roles.values()),
                *self.other,
                *self.reserved,
            }
        )

    def escape(self, text: Column) -> Column:
        """Double every backslash, and insert one after the first character of every control string."""
        replacements = [
            (ESCAPE, ESCAPE * 2),
            *(
                (marker, marker[0] + ESCAPE + marker[1:])
                for marker in self.control_strings
            ),
        ]
        return reduce(
            lambda escaped, replacement: F.replace(escaped, *map(F.lit, replacement)),
            replacements,
            text,
        )

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def by_role(
        self, role: Column, get_value: Callable[[Role], object], default: object
    ) -> Column:
        """Build a CASE expression that yields ``get_value(spec)`` for each known role, or ``default`` otherwise."""
        result = F.lit(default)
        for name, spec in self.roles.items():
            result = F.when(role == name, get_value(spec)).otherwise(result)
        return result


INSTRUCT = ChatTemplate(
    {
        "system": Role("[SYS]", "[/SYS]", follows=[START]),
        "user": Role("[INST]", "[/INST]", follows=[START, "system", "assistant"]),
        "assistant": Role(
            "[ANSWER]", "</s>", follows=["user", "tool"], may_end=True, loss=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=["assistant", "tool"]),
    },
    reserved=["<s>"],
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation part of at most ``turns_per_part`` turns: ``conv_id``,
    ``first_turn`` (the number of preceding turns), ``n_turns``, ``is_last``, ``segments`` (each a
    ``text`` and its ``loss`` flag), ``text`` (the concatenated segments) and ``violations`` (the positions
    of turns whose role is not allowed to follow the previous one or to end the conversation).

    A null text or role is treated as an empty string. Null turn numbers sort last, and ties are broken
    by role and text; duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1))
    block_turns = turns.select(
        F.struct(
            "conv_id",
            F.call_function("div", turn, F.lit(turns_per_part)).alias("number"),
        ).alias("block"),
        turn.alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    turns_with_state = (
        block_turns.hint("merge")
        .join(_compute_block_start_states(block_turns), "block")
        .withColumns(
            {
                "place": F.row_number().over(block_window) - 1,
                "state": F.coalesce(F.lag("role").over(block_window), "state"),
            }
        )
    )

    role = F.col("role")
    position = F.col("turns_before") + F.col("place")
    is_valid_transition = template.by_role(
        role, lambda spec: _is_one_of(F.col("state"), spec.follows), False
    )
    is_last = position + 1 == F.col("turns")
    passes_end_check = (
        template.by_role(role, lambda spec: spec.may_end, False) | ~is_last
    )
    formatted_turn = F.struct(
        position.alias("position"), _build_segments(template).alias("segments")
    )
    parts = turns_with_state.groupBy(
        "block", F.floor(F.col("place") / turns_per_part)
    ).agg(
        F.min(position).alias("first_turn"),
        F.count("*").alias("n_turns"),
        F.bool_or(is_last).alias("is_last"),
        F.flatten(F.sort_array(F.collect_list(formatted_turn))["segments"]).alias(
            "segments"
        ),
        F.sort_array(
            F.collect_list(F.when(~(is_valid_transition & passes_end_check), position))
        ).alias("violations"),
    )
    text = F.array_join("segments.text", "").alias("text")
    return parts.select(
        "block.conv_id",
        "first_turn",
        "n_turns",
        "is_last",
        "segments",
        text,
        "violations",
    )


def parse_turns(formatted: Column | str, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""
    formatted_turns = F.split(
        formatted, f"(?={'|'.join(map(re.escape, template.openings))})"
    )

    def strip_markers(formatted_turn: Column, opening: str, closing: str) -> Column:
        return F.substring(
            formatted_turn,
            len(opening) + 1,
            F.length(formatted_turn) - len(opening) - len(closing),
        )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    def parse_turn(formatted_turn: Column) -> Column:
        role_and_text = F.split(
            strip_markers(formatted_turn, template.other[0], template.other[2]),
            re.escape(template.other[1]),
        )
        parsed = build_turn(
            template.unescape(F.get(role_and_text, 0)), F.get(role_and_text, 1)
        )
        for name, spec in template.roles.items():
            known_role_turn = build_turn(
                F.lit(name), strip_markers(formatted_turn, spec.opening, spec.closing)
            )
            parsed = F.when(
                formatted_turn.startswith(spec.opening), known_role_turn
            ).otherwise(parsed)
        return parsed

    return F.transform(F.array_remove(formatted_turns, ""), parse_turn)


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = INSTRUCT
) -> Column:
    """Concatenate the segments that contribute to the loss, without separators, and unescape the result."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _compute_block_start_states(block_turns: DataFrame) -> DataFrame:
    """Return each block's initial ``state``, turn offset (``turns_before``) and conversation length (``turns``)."""
    last_role = F.max(F.struct("turn", "role"))["role"]
    blocks = block_turns.groupBy("block").agg(
        F.count("*").alias("size"), last_role.alias("last_role")
    )
    conversation_window = Window.partitionBy("block.conv_id")
    ordered_window = conversation_window.orderBy("block.number")
    return blocks.select(
        "block",
        F.lag("last_role").over(ordered_window).alias("state"),
        (F.sum("size").over(ordered_window) - F.col("size")).alias("turns_before"),
        F.sum("size").over(conversation_window).alias("turns"),
    )


def _is_one_of(state: Column, states: Collection[str | None]) -> Column:
    return F.coalesce(
        state.isin([name for name in states if name is not START]), F.lit(False)
    ) | (state.isNull() & F.lit(START in states))


def _build_segments(template: ChatTemplate) -> Column:
    role, (name_prefix, name_suffix, fallback_closing) = F.col("role"), template.other
    fallback_opening = F.concat(
        F.lit(name_prefix), template.escape(role), F.lit(name_suffix)
    )
    segments = [
        (
            template.by_role(role, lambda spec: spec.opening, fallback_opening),
            F.lit(False),
        ),
        (
            template.escape(F.col("text")),
            template.by_role(role, lambda spec: spec.loss, False),
        ),
        (
            template.by_role(role, lambda spec: spec.closing, fallback_closing),
            template.by_role(role, lambda spec: spec.closing_loss, False),
        ),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
