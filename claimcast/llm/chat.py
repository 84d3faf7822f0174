"""Chat formatting: records of several layouts become one training text each.

The layout of a record is recognised by a fingerprint, a hash of its nested
field paths.  Each known fingerprint selects a declarative mapping that turns
the record into canonical turns (role, text).  The template then marks turns
with control strings; the same strings inside texts are escaped so that reading
the formatted text back gives the exact turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


def field_paths(kind: T.DataType, prefix: str = "") -> Iterator[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, f"{prefix}[]")
    else:
        yield prefix


def fingerprint(paths: Iterator[str] | list[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: Column | str, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).alias("role"), text.alias("text"))


def _messages(array: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(F.col(array), lambda m: _turn(m[role], m[text]))


def _exchange(*turns: tuple[str, str]) -> Callable[[], Column]:
    return lambda: F.array(*(_turn(role, F.col(column)) for role, column in turns))


def _instruction() -> Column:
    """An instruction with optional input; an empty input adds nothing."""
    more = F.when(F.coalesce(F.col("input"), F.lit("")) != "", F.concat(F.lit("\n\n"), F.col("input")))
    asked = F.concat(F.coalesce(F.col("instruction"), F.lit("")), F.coalesce(more, F.lit("")))
    return F.array(_turn("user", asked), _turn("assistant", F.col("output")))


def _shared_chat() -> Column:
    """Turns whose speakers are called human and gpt."""
    def role(name: Column) -> Column:
        return F.when(name == "human", "user").when(name == "gpt", "assistant").otherwise(name)

    return F.transform("conversations", lambda m: _turn(role(m["from"]), m["value"]))


@dataclass(frozen=True)
class Layout:
    """Field paths of a record layout, and the turns made from them."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]


LAYOUTS = (
    Layout(("prompt", "response"), _exchange(("user", "prompt"), ("assistant", "response"))),
    Layout(("prompt", "completion"), _exchange(("user", "prompt"), ("assistant", "completion"))),
    Layout(("question", "answer"), _exchange(("user", "question"), ("assistant", "answer"))),
    Layout(("system", "prompt", "response"),
           _exchange(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(("instruction", "output"), _exchange(("user", "instruction"), ("assistant", "output"))),
    Layout(("instruction", "input", "output"), _instruction),
    Layout(("messages[].role", "messages[].content"), _messages("messages", "role", "content")),
    Layout(("messages[].role", "messages[].text"), _messages("messages", "role", "text")),
    Layout(("conversations[].from", "conversations[].value"), _shared_chat),
)
BY_FINGERPRINT = {fingerprint(list(layout.paths)): layout for layout in LAYOUTS}
TURN_ROWS = fingerprint(["turn", "role", "text"])


def canonical_turns(records: DataFrame, id_column: str, fields: list[str] | None = None) -> DataFrame:
    """One row per conversation: id, turns (array of role and text).

    The fingerprint of ``fields`` (by default all columns but the id) selects the mapping.
    The layout of one row per turn (turn, role, text) is gathered by id, in order of turn,
    then role, then text, nulls first; repeated rows stay.  Null roles and texts become
    empty.  An unknown layout is an error that names its field paths.
    """
    fields = fields or [c for c in records.columns if c != id_column]
    paths = list(field_paths(records.select(*fields).schema))
    key = fingerprint(paths)
    if key == TURN_ROWS:
        rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
        out = records.groupBy(id_column).agg(rows.alias("turns"))
    elif key in BY_FINGERPRINT:
        out = records.select(id_column, BY_FINGERPRINT[key].turns().alias("turns"))
    else:
        raise ValueError(f"no mapping for the layout {sorted(paths)}")

    def clean(turn: Column) -> Column:
        return _turn(F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit("")))

    turns = F.transform("turns", clean)
    return out.select(id_column, F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))


def escape(text: Column) -> Column:
    """Add a backslash inside each ``<|``, so that none is left; ``unescape`` takes it out."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chat(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Apply the template to ``turns``: adds formatted and segments.

    ``segments`` cuts the formatted text into (text, trained) parts; ``trained`` is the loss
    mask and holds for the texts of ``trained_role`` alone.  Line breaks in roles are escaped
    too, since a role ends at the first one.  No turns give an empty text.
    """
    def parts(turn: Column) -> Column:
        role = escape(F.replace(F.replace(turn["role"], F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("trained")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("trained")))

    cut = conversations.withColumn("segments", F.flatten(F.transform("turns", parts)))
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        plain = F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        return _turn(F.replace(plain, F.lit("\\\\"), F.lit("\\")), unescape(text))

    starts = F.split(formatted, r"<\|im_end\|>\n")
    whole = F.filter(starts, lambda p: p.startswith(START))
    return F.transform(whole, lambda p: turn(F.substring(p, len(START) + 1, F.length(p))))


def chat_digests(formatted: DataFrame, id_column: str) -> DataFrame:
    """What a reader finds in formatted conversations: turn count, digests and lengths."""
    read = formatted.select(
        id_column, "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]),
                                 lambda s: unescape(s["text"])), "").alias("trained"))
    listed = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        id_column,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
