"""Turns conversation records of several layouts into one chat format with a loss mask.

Records come as lists of messages, as prompt and response, or as instruction,
input and output, also mixed in one table. The paths of the fields that a record
fills are hashed to a fingerprint; it selects the mapping, declared in
``LAYOUTS``, that gives the record's turns. A record that fills the fields of
several layouts has the first of them. Turns are then formatted as

    <|im_start|>ROLE
    TEXT<|im_end|>

Control strings of common templates inside a text get a backslash after their
first character, one more if there are some already, so that no text can pass for
a mark and reading gives it back unchanged.

Everything is made of Spark's own functions.
"""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_TYPE = "array<struct<role:string,text:string>>"
START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|im_break|>"

#: Strings that chat templates give a meaning; their first characters occur nowhere else in them.
CONTROL_STRINGS = (START, END, BREAK, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

#: Turns by layout, richer layouts first. Each layout has the field paths that its records fill, and its turns as SQL.
LAYOUTS = {
    "messages": (
        ("messages[].content", "messages[].role"),
        "transform(messages, m -> struct(m.role as role, m.content as text))",
    ),
    "conversations": (
        ("conversations[].from", "conversations[].value"),
        """transform(conversations, m -> struct(
            case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end as role, m.value as text))""",
    ),
    "prompt and response": (
        ("prompt", "response"),
        "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))",
    ),
    "prompt and completion": (
        ("completion", "prompt"),
        "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))",
    ),
    "instruction with input": (
        ("input", "instruction", "output"),
        r"array(struct('user' as role, concat(instruction, '\n\n', input) as text), struct('assistant' as role, output as text))",
    ),
    "instruction": (
        ("instruction", "output"),
        "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))",
    ),
}
_KNOWN_PATHS = sorted({path for paths, _ in LAYOUTS.values() for path in paths})


def field_paths(records: DataFrame) -> list[str]:
    """Nested field paths of a table, ``[]`` after an array."""

    def walk(kind, path: str) -> list[str]:
        if kind.typeName() == "array":
            return walk(kind.elementType, f"{path}[]")
        if kind.typeName() == "struct":
            return [p for f in kind.fields for p in walk(f.dataType, f"{path}.{f.name}" if path else f.name)]
        return [path]

    return walk(records.schema, "")


def _column(path: str) -> str:
    return re.split(r"[\[.]", path)[0]


def _fingerprints(present: list[str]) -> dict[str, list[Column]]:
    """The fingerprints that select each layout: one for every set of columns that a record can fill."""
    columns, found = sorted(set(map(_column, present))), {}
    for chosen in (c for n in range(1, len(columns) + 1) for c in combinations(columns, n)):
        filled = [path for path in present if _column(path) in chosen]
        name = next((name for name, (paths, _) in LAYOUTS.items() if set(paths) <= set(filled)), None)
        if name:
            found.setdefault(name, []).append(F.xxhash64(F.lit("\n".join(filled))))
    return found


def canonical_turns(records: DataFrame) -> DataFrame:
    """Adds ``layout`` and ``turns``, an array of (role, text), to records of any mix of known layouts.

    A field is filled if its outermost column isn't null; other columns don't
    matter. A record that fits no layout has null in both. Null roles and texts
    become empty. Columns named ``layout`` or ``turns`` are replaced.
    """
    present = [path for path in _KNOWN_PATHS if path in field_paths(records)]
    filled = F.array_compact(F.array(*(F.when(F.col(_column(p)).isNotNull(), p) for p in present)))
    fingerprint = F.xxhash64(F.array_join(filled, "\n")) if present else F.lit(None)
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS_TYPE)
    for name, fingerprints in _fingerprints(present).items():
        fits, mapping = fingerprint.isin(*fingerprints), F.expr(LAYOUTS[name][1])
        layout, turns = F.when(fits, name).otherwise(layout), F.when(fits, mapping).otherwise(turns)
    plain = F.transform(
        turns.cast(TURNS_TYPE),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    return records.select("*", layout.alias("_layout"), plain.alias("_turns")).drop("layout", "turns").withColumnsRenamed(
        {"_layout": "layout", "_turns": "turns"}
    )


def gather_messages(rows: DataFrame) -> DataFrame:
    """(conv_id, messages) from a row per turn with conv_id, turn, role and text.

    Turns are ordered by ``turn``, then role and text; repeated rows are repeated
    messages. A conversation is one row, so its text must fit one. Rows without a
    conv_id are one conversation.
    """
    message = F.struct("turn", "role", F.col("text").alias("content"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))


_HEADS, _TAILS = "<\\[", "|".join(sorted({re.escape(s[1:]) for s in CONTROL_STRINGS}, key=len, reverse=True))


def escape(text: Column) -> Column:
    """The text with one more backslash in each control string."""
    return F.regexp_replace(text, rf"([{_HEADS}])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([{_HEADS}])\\(\\*)({_TAILS})", r"$1$2$3")


def format_turns(turns: Column) -> Column:
    """A struct of ``formatted``, the chat text, and ``loss_spans``, where assistant texts stand in it.

    Spans are (start, length) in code points, without the marks around the text.
    """
    marked = F.transform(
        turns,
        lambda t: F.struct(
            (t["role"] == "assistant").alias("in_loss"),
            F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    tail = END + "\n"

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        span = F.array(F.struct(start.alias("start"), F.length(turn["body"]).alias("length")))
        return F.struct(
            (start + F.length(turn["body"]) + len(tail)).alias("at"),
            F.when(turn["in_loss"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.struct(
        F.array_join(F.transform(marked, lambda m: F.concat(m["head"], m["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate(marked, none, add, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as they were given."""
    blocks = F.filter(F.split(formatted, re.escape(END + "\n")), lambda block: block != "")

    def read(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.replace(F.substring(head, len(START) + 1, 1 << 30), F.lit(BREAK), F.lit("\n"))
        return F.struct(
            unescape(role).alias("role"), unescape(F.substr(block, F.length(head) + 2)).alias("text")
        )

    return F.transform(blocks, read)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped, in order."""
    spans = F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))
    return F.array_join(spans, "")
