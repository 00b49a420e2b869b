"""Format conversations for fine-tuning using a declarative chat template.

A template is a finite-state machine over roles. Each role defines its allowed source states, its target state and the
markers that delimit its text. Since the state after a turn depends only on its role, all transitions can be
validated in parallel, and even a very long conversation can be split across many tasks.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    last,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
    zip_with,
)

from orderlake.llm.text import null_to_empty
from orderlake.operators.sequences import (
    RunningAggregate,
    with_sequence_columns,
    detect_skewed_groups,
    running_sum,
)

START_STATE = "start"
_INVALID_STATE = "stuck"


@dataclass(frozen=True)
class Role:
    opener: str
    closer: str
    allowed_in: tuple[str, ...]
    leads_to: str
    loss_on_text: bool = False
    loss_on_closer: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions by name and the valid final states. Conversations begin in :data:`START_STATE`.

    A turn with an unknown role is always an invalid transition. To avoid losing data, it is rendered with
    ``other_markers`` as: first marker, role, second marker, text, third marker.
    """

    roles: Mapping[str, Role]
    final_states: tuple[str, ...]
    other_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        openers = [role.opener for role in self.roles.values()] + [
            self.other_markers[0]
        ]
        if not self.roles or len(set(openers)) < len(openers):
            raise ValueError("a template needs roles, each with an opener of its own")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        for first, second in product(self.markers, repeat=2):
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or (first != second and second in first):
                raise ValueError(
                    f"{first!r} and {second!r} can overlap, so the output could not be read back"
                )

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opener, role.closer)
        )
        return sorted({*role_markers, *self.other_markers})

    def escape(self, text: Column) -> Column:
        """Escape text by doubling backslashes and inserting one after the first character of each marker."""
        return regexp_replace(
            text, rf"(?s)\\|(?={_markers_pattern(self.markers)}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""
        role_prefix, role_suffix, _ = map(re.escape, self.other_markers)
        openers = {role.opener: name for name, role in self.roles.items()}
        turn_pattern = lit(
            rf"(?s)({_markers_pattern(list(openers))}|{role_prefix}.*?{role_suffix})(.*?)(?:{_markers_pattern(self.markers)})"
        )

        def parse_turn(opener: Column, text: Column) -> Column:
            unknown_role = self.unescape(
                regexp_extract(opener, rf"(?s){role_prefix}(.*){role_suffix}", 1)
            )
            role = coalesce(
                *(when(opener == marker, name) for marker, name in openers.items()),
                unknown_role,
            )
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            parse_turn,
        )


INSTRUCT = ChatTemplate(
    roles={
        "system": Role(
            "[SYS]", "[/SYS]", allowed_in=(START_STATE,), leads_to="instructed"
        ),
        "user": Role(
            "[INST]",
            "[/INST]",
            allowed_in=(START_STATE, "instructed", "answered"),
            leads_to="asked",
        ),
        "assistant": Role(
            "<s>", "</s>", allowed_in=("asked",), leads_to="answered", loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", allowed_in=("answered",), leads_to="asked"),
    },
    final_states=("answered",),
)


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Apply the template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, emitting three segments per turn.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and then text. Duplicate rows count as separate
    turns. A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns with
    invalid transitions are kept. Other columns are ignored, and empty input gives no segments.

    Returns:
        ``conv_id``, the turn's zero-based ``position``, its ``role``, ``in_order`` (whether the transition is valid),
        the resulting ``state``, the ``part`` (0 opener, 1 text, 2 closer), its escaped ``text`` and the ``loss`` mask.
    """
    role = col("role")

    def map_role(
        get_value: Callable[[Role], Column | str | bool], default: Column | str | bool
    ) -> Column:
        cases = (
            when(role == name, get_value(spec)) for name, spec in template.roles.items()
        )
        return coalesce(*cases, lit(default))

    df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    df = df.withColumn("state", map_role(lambda spec: spec.leads_to, _INVALID_STATE))
    running_aggs = {
        "position": running_sum(lit(1)),
        "state_before": RunningAggregate(
            col("state"), lambda states: last(states, ignorenulls=True), coalesce
        ),
    }
    order = [asc_nulls_last("turn"), "role", "text"]
    sequenced = with_sequence_columns(
        df,
        ["conv_id"],
        order,
        detect_skewed_groups(df, ["conv_id"]),
        preceding=running_aggs,
    )

    role_prefix, role_suffix, closer = template.other_markers
    parts = [
        (
            map_role(
                lambda spec: spec.opener,
                concat(lit(role_prefix), template.escape(role), lit(role_suffix)),
            ),
            lit(False),
        ),
        (template.escape(col("text")), map_role(lambda spec: spec.loss_on_text, False)),
        (
            map_role(lambda spec: spec.closer, closer),
            map_role(lambda spec: spec.loss_on_closer, False),
        ),
    ]
    segments = [
        struct(lit(part).alias("part"), text.alias("text"), loss.alias("loss"))
        for part, (text, loss) in enumerate(parts)
    ]
    is_valid_transition = map_role(
        lambda spec: coalesce("state_before", lit(START_STATE)).isin(*spec.allowed_in),
        False,
    )
    validated = sequenced.withColumn("in_order", is_valid_transition)
    return validated.select(
        "conv_id", "position", "role", "in_order", "state", inline(array(*segments))
    )


def assemble_conversations(
    segments: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Aggregate the output of :func:`build_chat_segments` into one training example per conversation.

    Each conversation must fit in a single row.

    Returns:
        ``conv_id``, ``segments`` (an array of ``text`` and ``loss``), the full ``formatted`` text, ``first_fault`` (the
        position of the first invalid transition, or null) and ``is_complete`` (whether it ends in a final state).
    """
    sorted_segments = sort_array(
        collect_list(
            struct("position", "part", struct("text", "loss").alias("segment"))
        )
    )
    conversations = segments.groupBy("conv_id").agg(
        sorted_segments["segment"].alias("segments"),
        F.min(when(~col("in_order"), col("position"))).alias("first_fault"),
        max_by(col("state").isin(*template.final_states), "position").alias(
            "is_complete"
        ),
    )
    formatted = array_join(col("segments.text"), "").alias("formatted")
    return conversations.select(
        "conv_id", "segments", formatted, "first_fault", "is_complete"
    )


def _markers_pattern(markers: list[str]) -> str:
    return "|".join(map(re.escape, markers))
