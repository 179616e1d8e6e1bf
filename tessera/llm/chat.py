"""Chat formatting: any known layout to canonical turns, and turns to training text.

The nested field paths of a table are hashed; the hash selects a declared mapping
from that layout to canonical turns (role, text). The template marks turns with
control strings that cannot occur inside a text, because texts are escaped
reversibly. The characters to train on are listed as spans.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, BODY, END = "<|start|>", "<|text|>", "<|end|>\n"


def _turn(role: str, text: str | Column) -> Column:
    return F.struct(F.lit(role).alias("role"), (F.col(text) if isinstance(text, str) else text).alias("text"))


def _messages(column: str, role: str, text: str) -> Column:
    names = F.create_map(*map(F.lit, ("human", "user", "gpt", "assistant", "bot", "assistant")))
    return F.transform(column, lambda m: F.struct(
        F.coalesce(names[F.coalesce(m[role], F.lit(""))], m[role]).alias("role"), m[text].alias("text")))


#: Field paths of a layout, and the turns of one of its rows. ``turn`` marks a layout with one row per turn.
LAYOUTS = {
    ("role", "text", "turn"): None,
    ("messages.content", "messages.role"): lambda: _messages("messages", "role", "content"),
    ("conversations.from", "conversations.value"): lambda: _messages("conversations", "from", "value"),
    ("input", "instruction", "output"): lambda: F.array(
        _turn("user", F.concat_ws("\n\n", "instruction", F.when(F.col("input") != "", F.col("input")))),
        _turn("assistant", "output")),
    ("instruction", "output"): lambda: F.array(_turn("user", "instruction"), _turn("assistant", "output")),
    ("completion", "prompt"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "completion")),
    ("prompt", "response"): lambda: F.array(_turn("user", "prompt"), _turn("assistant", "response")),
}


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all leaf fields, through arrays and structs."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix)
    if isinstance(schema, T.StructType):
        return {p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    return {prefix}


def fingerprint(paths) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(df: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text) in order.

    The layout is recognised by its field paths; other columns may be present and are
    left out. With one row per turn, rows are ordered by turn number, NULL first, and
    ties by role and text; repeated rows are turns of their own, and NULL is a
    conversation id like any other. NULL roles and texts become empty.
    """
    paths = field_paths(df.select([c for c in df.columns if c != conversation]).schema)
    # what the table has of each layout's fields; the layout with the most fields counts
    marks = [fingerprint(paths & set(layout)) for layout in sorted(LAYOUTS, key=len, reverse=True)]
    mapping = next((m for m in marks if m in _BY_FINGERPRINT), None)
    if mapping is None:
        raise ValueError(f"no mapping for a table with the fields {sorted(paths)}")
    turns = _BY_FINGERPRINT[mapping]
    if turns is None:
        rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
        found = df.groupBy(conversation).agg(rows.alias("turns"))
    else:
        found = df.select(conversation, turns().alias("turns"))
    return found.select(conversation, F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    """Replace what could be read as a control string."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&a")), F.lit("<|"), F.lit("&l"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(F.replace(text, F.lit("&l"), F.lit("<|")), F.lit("&a"), F.lit("&"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", train_on: str = "assistant") -> DataFrame:
    """The training text of every conversation and the spans to learn from.

    Returns the id, ``formatted`` and ``loss_spans``: start (from 0) and length, in
    characters, of each text whose role is ``train_on``. A conversation without turns
    gives an empty text.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(BODY)).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == train_on).alias("learn")))
    spans = "array<struct<start:long,length:long>>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin, size = done["at"] + F.length(part["head"]), F.length(part["text"]).cast("long")
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + len(END)).alias("at"),
                        F.when(part["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return (turns.select(conversation, parts.alias("parts"))
            .select(conversation,
                    F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
                    .alias("formatted"),
                    F.aggregate("parts", start, step, lambda done: done["spans"]).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p.startswith(START))
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 2 ** 31 - 1), BODY, 1)).alias("role"),
        unescape(F.substring_index(p, BODY, -1)).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
