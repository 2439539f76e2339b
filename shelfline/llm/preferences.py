"""Preference pairs for training: one prompt and two completions with loss masks, with built-in functions only.

The turns with which a chosen and a rejected conversation both begin are rendered once, as the prompt. What
each has after that is its completion, and its mask marks what the assistant says there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    struct,
    substr,
    transform,
    when,
)

from shelfline.operators.joins import attach
from shelfline.sources.scratch import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, its role, ``after_role``, its text, ``end`` and ``after_turn``. The default is ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.start), turn["role"], lit(self.after_role))

    def render(self, turns: Column) -> Column:
        closing = lit(self.end + self.after_turn)
        return array_join(
            transform(
                turns, lambda turn: concat(self.header(turn), turn["text"], closing)
            ),
            "",
        )

    def mask(self, turns: Column, skipped: Column) -> Column:
        """Where the trained role's texts and end markers lie, once the first ``skipped`` characters are gone."""

        def add(state: Column, turn: Column) -> Column:
            start = state["at"] + length(self.header(turn))
            end = start + length(turn["text"]) + len(self.end)
            longer = array_append(
                state["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, longer).otherwise(
                state["spans"]
            )
            return struct(
                (end + len(self.after_turn)).alias("at"), spans.alias("spans")
            )

        no_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(
            turns, struct((-skipped).alias("at"), no_spans.alias("spans")), add
        )["spans"]

    def is_imitated(self, turns: Column) -> Column:
        """Whether a turn holds one of the markers itself, and could so pass for several."""
        markers = array(
            *[lit(marker) for marker in (self.start, self.end) if marker.strip()]
        )
        return exists(
            turns,
            lambda turn: exists(markers, concat(turn["role"], turn["text"]).contains),
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Format the conversations that share a ``conv_id``. Both tables also have ``turn``, ``role`` and ``text``.

    Returns ``conv_id``; ``part``; ``n_prompt_turns``; ``prompt``; the completions ``chosen`` and ``rejected``;
    ``chosen_mask`` and ``rejected_mask``, lists of ``start`` and exclusive ``end`` in code points from 0; and a
    ``status``. A prompt followed by a completion is exactly that conversation, rendered. If both completions open
    with the trained role, its header is the end of the prompt.

    ``status`` is the first that applies of ``one_sided`` (a side has no turns), ``identical``, ``has_marker`` (a
    turn holds a template marker), ``no_prompt``, ``no_answer`` (a mask is empty) and ``ok``. No pair is dropped.

    A row covers ``turns_per_row`` turn numbers, so that no conversation has to fit into one task. A longer one goes
    on in rows with a higher ``part``, whose prompts and completions each continue those before; its sides must
    then number their common turns alike, and masks and status describe each row alone.

    Turns are compared by role and text, in the order of their numbers, a null number first. A null role or text is
    empty, repeated rows count once, and turns that tie are ordered by role and text. A null id is one more id.
    """
    turns = _prepare_turns(chosen, "chosen", turns_per_row).unionByName(
        _prepare_turns(rejected, "rejected", turns_per_row)
    )
    continued = materialize(turns.filter("part > 0").select("conv_id").distinct())
    forks = (
        _parts(attach(turns, continued, ["conv_id"], "left_semi"))
        .filter("n_common < greatest(size(chosen), size(rejected))")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    parts = attach(_parts(turns), materialize(forks), ["conv_id"])
    return _render_template(
        parts.withColumn("n_prompt_turns", expr("IF(part > fork, 0, n_common)")),
        template,
    )


def _prepare_turns(
    conversations: DataFrame, side: str, turns_per_row: int
) -> DataFrame:
    return conversations.selectExpr(
        "conv_id",
        f"greatest(CAST(turn AS long) div {turns_per_row}, 0) AS part",
        f"'{side}' AS side",
        "struct(CAST(turn AS long) AS turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS entry",
    )


def _parts(turns: DataFrame) -> DataFrame:
    """Both sides' turns in each part, and the number ``n_common`` with which they both begin."""
    lists = [
        expr(f"sort_array(collect_set(entry) FILTER (WHERE side = '{side}')) AS {side}")
        for side in SIDES
    ]
    alike = "zip_with(chosen, rejected, (one, other) -> one.role <=> other.role AND one.text <=> other.text)"
    n_common = expr(f"array_position(array_append({alike}, false), false) - 1").cast(
        "int"
    )
    return turns.groupBy("conv_id", "part").agg(*lists).withColumn("n_common", n_common)


def _render_template(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    shared = col("n_prompt_turns")
    rest = {side: F.slice(side, shared + 1, size(side)) for side in SIDES}
    openers = [get(side, shared) for side in SIDES]
    both_answer = (openers[0]["role"] == template.trained_role) & (
        openers[1]["role"] == template.trained_role
    )
    cue = when(
        both_answer & expr("fork IS NULL OR part = fork"), template.header(openers[0])
    ).otherwise("")
    fault = (
        when(least(*map(size, SIDES)) == 0, "one_sided")
        .when(greatest(*map(size, SIDES)) == col("n_common"), "identical")
        .when(template.is_imitated(concat(*SIDES)), "has_marker")
        .when(shared == 0, "no_prompt")
    )
    rendered = parts.select(
        "conv_id",
        "part",
        "n_prompt_turns",
        concat(template.render(F.slice("chosen", 1, shared)), cue).alias("prompt"),
        *[
            substr(template.render(rest[side]), length(cue) + 1).alias(side)
            for side in SIDES
        ],
        *[
            template.mask(rest[side], length(cue)).alias(f"{side}_mask")
            for side in SIDES
        ],
        fault.alias("status"),
    )
    otherwise = expr(
        "IF(least(size(chosen_mask), size(rejected_mask)) = 0, 'no_answer', 'ok')"
    )
    return rendered.withColumn("status", coalesce("status", otherwise))
