"""Conversations rendered by a chat template, with the spans that training should learn.

A template is a black box: a function from a list of ``(role, text)`` turns
to a string. To find where a turn lies in its output, the conversation is
rendered up to each turn in succession. What a render adds to the one before
is the turn's span. A template that changes earlier output as turns arrive has
no such spans; it is detected and reported.

Rendering all turns each time takes work that grows with the square of a
conversation's length. A template whose output for a turn depends on few turns
before it can say so in an attribute ``context``, their number; then only
those are rendered with each turn.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

PROBE = "\x00"

SPANS = "conv_id bigint, turn bigint, role string, formatted string, loss_start bigint, loss_end bigint, rewrites boolean"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites boolean"
)


def escape(text: str) -> str:
    """Text in which no control string of :func:`instruction_template` can occur."""
    return re.sub(r"([\\<\[])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def instruction_template(turns: list[tuple[str, str]]) -> str:
    """Marks turns as ``[INST] user [/INST]`` and ``assistant</s>``; other roles are named in their mark."""
    forms = {"user": "[INST] {} [/INST]", "assistant": "<s>{}</s>"}
    return "".join(
        forms[role].format(escape(text)) if role in forms else f"[ROLE {escape(role)}[TEXT]{escape(text)}[/ROLE]"
        for role, text in turns
    )


TURN = re.compile(
    r"\[INST\] (?P<user>(?:[^\\\[<]|\\.)*) \[/INST\]|<s>(?P<assistant>(?:[^\\\[<]|\\.)*)</s>"
    r"|\[ROLE (?P<role>(?:[^\\\[<]|\\.)*)\[TEXT\](?P<text>(?:[^\\\[<]|\\.)*)\[/ROLE\]",
    re.S,
)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`instruction_template` rendered."""
    return [
        (unescape(m["role"]), unescape(m["text"]))
        if m["role"] is not None
        else next((r, unescape(m[r])) for r in ("user", "assistant") if m[r] is not None)
        for m in TURN.finditer(formatted)
    ]


def locate_turn(old: str, new: str, probed: str) -> tuple[str, int, int] | None:
    """What a turn adds to the output, and where its text lies in that; None if earlier output changes.

    ``old`` and ``new`` are the renders before and with the turn; ``probed``
    is like ``new`` with ``PROBE`` in place of the turn's text.
    """
    if not new.startswith(old) or not probed.startswith(old):
        return None
    added, frame = new[len(old) :], probed[len(old) :]
    start = frame.rfind(PROBE)
    return added, start, len(added) - (len(frame) - start - len(PROBE))


def format_conversations(turns: DataFrame, template: Template, learn: str = "assistant") -> DataFrame:
    """One row per turn, in order: its formatted text and the part of it under the loss mask.

    ``turns`` has ``conv_id, turn, role, text``. ``formatted`` of all turns,
    joined, is the formatted conversation; ``loss_start`` and ``loss_end``
    delimit the text of ``learn`` turns and are null for others. A turn at
    which the template rewrites history has ``rewrites`` set, no span and an
    empty ``formatted``. A null role or text is an empty one; turns with
    equal numbers are ordered by role and text, and all are kept. Rows are
    streamed; for a template with a ``context``, a very long conversation
    needs no more memory than a short one.
    """
    context = getattr(template, "context", None)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, old = object(), deque(maxlen=context), ""
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in zip(*(batch[c].to_pylist() for c in batch.schema.names), strict=True):
                if conv_id != current:
                    current, before, old = conv_id, deque(maxlen=context), ""
                new, probed = (template([*before, (role, said)]) for said in (text, PROBE))
                found = locate_turn(old, new, probed)
                formatted, start, end = found or ("", None, None)
                learned = found is not None and role == learn
                rows.append(
                    (conv_id, turn, role, formatted, start if learned else None, end if learned else None, not found)
                )
                before.append((role, text))
                old = new if context is None else template([*before])
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema
            )

    schema = pa.schema(
        [
            ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
            ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("rewrites", pa.bool_()),
        ]
    )
    ordered = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        ordered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(render, SPANS)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the output of :func:`format_conversations`.

    ``turns_sha256`` covers role, line end, text and line end of every turn
    found in the formatted text; ``loss_sha256`` all text under the loss mask
    without its escapes. Rows must come in the order the formatting left them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, formatted, start, end, rewrites in zip(
                *(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end", "rewrites")),
                strict=True,
            ):
                if state is None or conv_id != current:
                    done += [(current, state)] if state else []
                    current = conv_id
                    state = {"turns": 0, "sha": hashlib.sha256(), "loss": 0, "learned": hashlib.sha256(), "chars": 0}
                    state["rewrites"] = False
                for role, text in read_turns(formatted):
                    state["turns"] += 1
                    state["sha"].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                if start is not None:
                    learned = unescape(formatted[start:end])
                    state["loss"] += len(learned)
                    state["learned"].update(learned.encode("utf-8", "replace"))
                state["chars"] += len(formatted)
                state["rewrites"] |= rewrites
            yield rows_of(done)
        yield rows_of([(current, state)] if state else [])

    def rows_of(done: list) -> pa.RecordBatch:
        columns = [
            [c for c, _ in done],
            [s["turns"] for _, s in done],
            [s["sha"].hexdigest() for _, s in done],
            [s["loss"] for _, s in done],
            [s["learned"].hexdigest() for _, s in done],
            [s["chars"] for _, s in done],
            [s["rewrites"] for _, s in done],
        ]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return formatted.mapInArrow(digest, DIGESTS)
