"""Chat records of any common layout, as canonical turns and as text to train on.

A record's layout is recognised by a hash of its nested field paths, which
selects a declared mapping to (role, text) turns.  Turns are written in a
template whose control strings can't occur in a text: those in texts are
escaped, and reading undoes it exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import ship_package


class Layout(NamedTuple):
    """Where a layout keeps its turns: in a list (role and text fields), or in one field for each part."""

    turns: str | None = None
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()  # (field, role), in order; fields of equal role are joined
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout("turns", "role", "text"),
    Layout(fields=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")),
           optional=("system", "input")),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=("system",)),
    Layout(fields=(("question", "user"), ("answer", "assistant"))),
)
#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}

START, END = "<|turn|>", "<|end|>"
#: Control strings of this and other common templates; a backslash after the first character makes them plain text.
_CONTROL = re.compile(r"([<\[])(\\*)(\|\w+\|>|/?s>|/?INST\]|</?SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\|\w+\|>|/?s>|/?INST\]|</?SYS>>)")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


def paths(value: object, at: str = "") -> set[str]:
    """Nested field paths of a JSON value; all elements of a list share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in paths(v, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {p for v in value for p in paths(v, at + "[]")} or {at + "[]"}
    return {at}


def fingerprint(found: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(found)))


def _expected() -> dict[int, Layout]:
    table = {}
    for layout in LAYOUTS:
        if layout.turns:
            table[fingerprint({f"{layout.turns}[].{layout.role}", f"{layout.turns}[].{layout.text}"})] = layout
            table[fingerprint({f"{layout.turns}[]"})] = layout  # no turns
        names = {f for f, _ in layout.fields}
        for n in range(len(layout.optional) + 1 if names else 0):
            for absent in combinations(layout.optional, n):
                table[fingerprint(names - set(absent))] = layout
    return table


MAPPINGS = _expected()
_KNOWN = {p for x in LAYOUTS for p in (f"{x.turns}[].{x.role}", f"{x.turns}[].{x.text}", f"{x.turns}[]", *dict(x.fields))}


def canonical(record: dict) -> list[tuple[str, str]] | None:
    """The record's turns as (role, text), or None for an unknown layout.  Fields of no layout are ignored."""
    layout = MAPPINGS.get(fingerprint(paths(record) & _KNOWN))
    if layout is None:
        return None
    if layout.turns:
        return [(ROLES.get(t.get(layout.role) or "", t.get(layout.role) or ""), str(t.get(layout.text) or ""))
                for t in record[layout.turns]]
    turns: list[tuple[str, str]] = []
    for field, role in layout.fields:
        text = str(record.get(field) or "")
        if field in layout.optional and not text:
            continue
        if turns and turns[-1][0] == role:
            turns[-1] = (role, f"{turns[-1][1]}\n\n{text}")
        else:
            turns.append((role, text))
    return turns


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted text, and the loss mask: start and end of every assistant text in it, on end."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
        body = escape(text)
        if role == "assistant":
            mask += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    return [(json.loads(f'"{unescape(role)}"'), unescape(text)) for role, text in _TURN.findall(formatted)]


def formatted(records: DataFrame) -> DataFrame:
    """(conv_id, formatted, mask) of records given as (conv_id, record as JSON).

    Records of an unknown layout, unreadable and null ones have nulls in both
    columns.  A missing text is empty.
    """
    ship_package(records.sparkSession)

    def convert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text in frame["record"]:
                try:
                    record = json.loads(text) if text else None
                except ValueError:
                    record = None
                turns = canonical(record) if isinstance(record, dict) else None
                out.append((None, None) if turns is None else write_turns(turns))
            yield pd.DataFrame({"conv_id": frame["conv_id"], "formatted": [x for x, _ in out], "mask": [m for _, m in out]})
    return records.select("conv_id", "record").mapInPandas(convert, "conv_id long, formatted string, mask array<int>")


def turn_records(rows: DataFrame) -> DataFrame:
    """(conv_id, record) from a table with one row for each turn: conv_id, turn, role, text.

    Turns go by number (those without one first, equal numbers by role and
    text); repeated rows stay repeated turns.  Null roles and texts are empty.
    One conversation is one record, so it has to fit into a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.to_json(F.struct("turns")).alias("record"))


def digests(texts: DataFrame) -> DataFrame:
    """What formatted texts hold when read back: counts and hashes of their turns and of the text under the loss mask."""
    ship_package(texts.sparkSession)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, text, mask in zip(frame["conv_id"], frame["formatted"], frame["mask"]):
                text, mask = text or "", [] if mask is None else list(mask)
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2]))
                whole = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return texts.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
