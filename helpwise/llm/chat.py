"""Chat formatting: conversations to text segments with loss flags."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are trained on and which role may follow which.

    Every marker begins with `control`.  Inside texts, `control` is written as
    `~1` and `~` as `~0`, so that no text can imitate a marker and the original
    can be restored.
    """

    control: str = "<|"
    open_turn: str = "<|im_start|>"
    close_turn: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: Column) -> Column:
        return F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit(self.control), F.lit("~1"))

    def unescape(self, text: Column) -> Column:
        return F.replace(F.replace(text, F.lit("~1"), F.lit(self.control)), F.lit("~0"), F.lit("~"))


def first_invalid_turn(turns: Column, template: ChatTemplate) -> Column:
    """Run the role automaton over `turns`; the position (from 0) of the first turn out of order, else null."""
    allowed = F.create_map(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after for _ in "kv"])

    def step(state: Column, turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        legal = allowed[F.concat(state["role"], F.lit(">"), role)].isNotNull()
        bad = F.coalesce(state["bad"], F.when(~legal, state["at"]))
        return F.struct(role.alias("role"), (state["at"] + 1).alias("at"), bad.alias("bad"))

    begin = F.struct(F.lit("start").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))
    return F.aggregate(turns, begin, step, lambda state: state["bad"])


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: (conv_id, segments, formatted, first_invalid_turn).

    `rows` has conv_id, turn, role and text.  `segments` is an array of (text,
    loss): for each turn its opening mark with the role, its escaped text and
    its closing mark, where only texts of trained roles carry loss.
    `formatted` joins them.  Turns run by number, ties by role and text; a null
    text or role is empty; repeated rows are repeated turns; rows with null
    conv_id form one conversation.  A conversation that breaks the turn order is
    formatted like any other and its first wrong turn is reported.
    """
    turns = (rows.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def segments(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        head = F.concat(F.lit(template.open_turn), F.replace(template.escape(role), F.lit("\n"), F.lit("~2")), F.lit("\n"))
        body = template.escape(F.coalesce(turn["text"], F.lit("")))
        parts = ((head, F.lit(False)), (body, role.isin(*template.trained)), (F.lit(template.close_turn), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return (turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                         first_invalid_turn(F.col("turns"), template).alias("first_invalid_turn"))
            .select("conv_id", "segments", F.array_join(F.col("segments")["text"], "").alias("formatted"),
                    "first_invalid_turn"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""
    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(1), line - 1), F.lit("~2"), F.lit("\n"))
        body = F.substring(part, line + 1, F.length(part) - line - len(template.close_turn))
        return F.struct(template.unescape(role).alias("role"), template.unescape(body).alias("text"))

    parts = F.split(formatted, "\\Q" + template.open_turn + "\\E")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
