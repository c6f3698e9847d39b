"""Chat formatting: conversations as training text, with exact spans of every turn.

A template is a black box that renders a list of turns. The span of a turn is
found by rendering the turns up to it and comparing with the output before:
what was added is the turn. Where earlier output changed instead, the template
rewrites history, and the conversation is marked, since masks laid over earlier
turns would no longer fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
PROBE = "\x00"
CONTEXT_TURNS = 3


@dataclass(frozen=True)
class Template:
    """render makes the text of a list of (role, text); unescape undoes what it did to control strings in a text."""

    render: Callable[[list[Turn]], str]
    unescape: Callable[[str], str]


def escape(text: str) -> str:
    """Break up control strings: every "<|" gets a second bar, which no control string has."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    """Undo `escape`."""
    return text.replace("<||", "<|")


def render_marked(turns: list[Turn]) -> str:
    """Each turn between start and end marks, its role on the first line."""
    return "".join(f"<|turn|>{escape(role).replace('\n', '<|/')}\n{escape(text)}<|end|>\n" for role, text in turns)


MARKED = Template(render_marked, unescape)


@dataclass
class Formatted:
    """Rendered text, the span of each turn's own text in it, and whether history was rewritten."""

    text: str
    spans: list[tuple[int, int]]
    rewrites_history: bool


def _added(template: Template, before: list[Turn], turn: Turn) -> tuple[str, int, int] | None:
    """What a turn adds to the output after the turns before it, and the span of its text in that."""
    head = template.render(before) if before else ""
    whole, empty, probe = (template.render([*before, (turn[0], text)]) for text in (turn[1], "", PROBE))
    if not (whole.startswith(head) and probe.startswith(head)):
        return None
    start = probe.find(PROBE, len(head)) - len(head)
    return whole[len(head):], start, start + len(whole) - len(empty)


def format_turns(template: Template, turns: list[Turn]) -> Formatted:
    """Render a conversation and locate every turn.

    A turn is first rendered after the few turns before it, which keeps long
    conversations linear. If those parts don't add up to the output of the whole
    conversation, the template looks further back, and each turn is rendered
    after all before it.
    """
    whole = template.render(turns) if turns else ""
    for context in (CONTEXT_TURNS, len(turns)):
        parts, spans, at = [], [], 0
        for i, turn in enumerate(turns):
            added = _added(template, turns[max(0, i - context):i], turn)
            if added is None:
                break
            parts.append(added[0])
            spans.append((at + added[1], at + added[2]))
            at += len(added[0])
        if len(parts) == len(turns) and "".join(parts) == whole:
            return Formatted(whole, spans, False)
    return Formatted(whole, [], True)


def _read_back(formatted: Formatted) -> Iterator[Turn]:
    """Role and text of each turn, from marked output alone."""
    at = 0
    for start, end in formatted.spans:
        role = formatted.text[at:start].rpartition("<|turn|>")[2].removesuffix("\n")
        yield unescape(role.replace("<|/", "\n")), unescape(formatted.text[start:end])
        at = end


def format_conversations(rows: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Conversations of rows (conv_id, turn, role, text) as text, one row each.

    text: the formatted conversation. loss_spans: the spans under the loss mask,
    the texts of loss_role. turns: what can be read back from the output. Turns
    go by their number; equal numbers by role and text, so repeated rows stay.
    Null roles and texts are empty. Rows without a conv_id form one conversation.
    A conversation is one text and is put together in one task.
    """
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("loss_spans", pa.list_(span)),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, turns in zip(*batch.columns, strict=True):
                made = format_turns(MARKED, [(x["role"], x["text"]) for x in turns.as_py()])
                back = list(_read_back(made))
                spans = [{"start": a, "end": b} for (a, b), (role, _) in zip(made.spans, back, strict=True) if role == loss_role]
                yield pa.RecordBatch.from_pylist([{
                    "conv_id": conv_id.as_py(), "text": made.text, "loss_spans": spans,
                    "turns": [{"role": role, "text": text} for role, text in back]}], schema)

    return whole.mapInArrow(render, "conv_id bigint, text string, loss_spans array<struct<start:bigint,end:bigint>>, "
                                    "turns array<struct<role:string,text:string>>")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of the formatted conversations: their turns and the text under the loss mask."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                loss = "".join(unescape(row["text"][x["start"]:x["end"]]) for x in row["loss_spans"])
                turns = "".join(f"{x['role']}\n{x['text']}\n" for x in row["turns"])
                sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
                out.append((row["conv_id"], len(row["turns"]), sha(turns), len(loss), sha(loss), len(row["text"])))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return format_conversations(rows).mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                                                         "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
