"""Render conversations as training text that parses back to the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside a role, which would otherwise end the turn's header.
ROLE_BREAK = "<|line|>"
#: The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Give every ``<|`` in a text one backslash more: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``.

    An escaped text holds no control string, and ``unescape`` takes one backslash away again.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render_turn(role: Column, text: Column) -> Column:
    """One turn of the template; role and text are already free of control strings."""
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """Read the turns back from a rendered conversation: an array of role and text.

    The grammar needs no look-ahead: a turn ends at the first end mark, and its
    header at the first line break.
    """
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def parse(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.replace(F.substr(header, F.lit(len(TURN_START) + 1)), F.lit(ROLE_BREAK), F.lit("\n"))
        text = F.substr(turn, F.length(header) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parse)


def _parses_back(role: Column, text: Column) -> Column:
    """Whether a turn, rendered as it is, has no control string inside and parses to the same role and text."""
    read = parse_turns(render_turn(role, text))
    unmarked = ~F.contains(F.concat(role, text), F.lit("<|"))
    return unmarked & (F.size(read) == 1) & (read[0]["role"] == role) & (read[0]["text"] == text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` as one training text per conversation.

    Returns ``conv_id``, ``formatted`` and ``segments``, the same text in pieces
    with ``loss`` true on what the assistant wrote, so a trainer can mask the rest.
    Turns follow ``turn``; equal numbers follow role and text, and repeated rows
    stay repeated. Null roles and texts are empty, and a null id is a conversation
    of its own. Each turn is parsed back as it stands; where that does not give
    the same role and text, or where control strings occur, both are escaped. Other
    columns are ignored.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = _parses_back(F.col("role"), F.col("text"))
    shown_role = F.when(same, F.col("role")).otherwise(F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK)))
    shown_text = F.when(same, F.col("text")).otherwise(escape(F.col("text")))
    rows = rows.select("conv_id", F.struct("turn", "role", "text", shown_role.alias("shown_role"), shown_text.alias("shown_text")).alias("row"))
    rows = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def piece(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def pieces(row: Column) -> Column:
        return F.array(
            piece(F.concat(F.lit(TURN_START), row["shown_role"], F.lit("\n")), False),
            piece(row["shown_text"], row["role"] == LEARNED_ROLE),
            piece(F.lit(TURN_END + "\n"), False),
        )

    segments = F.flatten(F.transform("rows", pieces))
    return rows.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of ``format_conversations``' output, read back from it.

    ``turns_sha256`` covers role, line break, text, line break of every parsed
    turn; ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss mask.
    """
    turns = parse_turns(F.col("formatted"))
    learned = F.transform(F.filter("segments", lambda piece: piece["loss"]), lambda piece: unescape(piece["text"]))
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
