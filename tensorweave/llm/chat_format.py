"""Formatting of conversations as training text, and reading it back.

A template says how each role's turns are marked, which of them a model learns
to write, and which role may follow which. A finite-state machine over the roles
checks the order of turns while they are written out as segments, each with a
flag that says whether its text counts for the loss. Control strings inside
texts are escaped by a backslash, so a text can neither end its own turn nor
start another, and every turn can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

START = ""
SEGMENTS = "conv_id long, segment int, text string, learn boolean, in_order boolean"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


class Marks(NamedTuple):
    """How the turns of a role are marked, and whether their text counts for the loss."""

    opening: str
    closing: str
    learn: bool = False


class ChatTemplate(NamedTuple):
    """Marks of each role and the order in which roles may follow each other.

    ``other`` marks the turns of all further roles; their name stands in the
    first line. ``follows`` gives for each state, which is the last role or
    START, the roles that may come next; ``last`` are those that may end a
    conversation. A control string is a mark without the white space around it.
    Its first character may occur nowhere else in any control string.
    """

    roles: dict[str, Marks]
    other: Marks
    follows: dict[str, frozenset[str]]
    last: frozenset[str]

    def patterns(self) -> tuple[re.Pattern, re.Pattern]:
        """What escaping and unescaping look for: control strings with any or some backslashes."""
        strings = sorted({mark.strip() for m in (*self.roles.values(), self.other) for mark in m[:2]})
        starts = {s[0] for s in strings}
        if any(starts & set(s[1:]) or t.startswith(s) for s in strings for t in strings if t is not s):
            raise ValueError("a control string may not begin another one or hold its first character")
        found = [rf"{re.escape(s[0])}%s(?={re.escape(s[1:])})" for s in strings]
        return re.compile("|".join(f % r"\\*" for f in found)), re.compile("|".join(f % r"\\+" for f in found))


INSTRUCTIONS = ChatTemplate(
    roles={
        "system": Marks("[SYS] ", " [/SYS]\n"),
        "user": Marks("[INST] ", " [/INST]"),
        "assistant": Marks("[ANS] ", "</s>\n", learn=True),
    },
    other=Marks("[ROLE] ", " [/ROLE]\n"),
    follows={
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    },
    last=frozenset({"assistant"}),
)


class ChatFormat:
    """Writes turns as marked segments and reads them back."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.plain, self.escaped = template.patterns()
        self.closings = tuple(m.closing for m in (*template.roles.values(), template.other))

    def escape(self, text: str) -> str:
        return self.plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][:-1], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Text and loss flag of each segment of a turn."""
        marks = self.template.roles.get(role)
        if marks is None:
            marks = self.template.other
            text = role.replace("\\", "\\\\").replace("\n", "\\n") + "\n" + text
        if marks.learn:
            return [(marks.opening, False), (self.escape(text), True), (marks.closing, False)]
        return [(marks.opening + self.escape(text) + marks.closing, False)]

    def turns(self, segments: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Role and text of each turn that the segments of a conversation hold."""
        marked = {m.opening: (role, m) for role, m in self.template.roles.items()} | {self.template.other.opening: (None, self.template.other)}
        whole = ""
        for segment in segments:
            whole += segment
            role, marks = next((m for opening, m in marked.items() if whole.startswith(opening)), (None, None))
            if marks is None or len(whole) < len(marks.opening + marks.closing) or not whole.endswith(marks.closing):
                continue
            text = self.unescape(whole[len(marks.opening) : len(whole) - len(marks.closing)])
            if role is None:
                name, text = text.split("\n", 1)
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
            yield role, text
            whole = ""
        if whole:
            raise ValueError(f"no whole turn: {whole[:80]!r}")


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, bool, tuple]]:
    """Each row with its conversation and whether it is the first one there."""
    last = object()  # equal to no id
    for batch in batches:
        for row in batch.itertuples(index=False, name=None):
            yield row[0], row[0] != last, row[1:]
            last = row[0]


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Training text of all conversations, one row per segment.

    A conversation's text is its segments in order of ``segment``; ``learn``
    marks what counts for the loss. ``in_order`` is false where a turn's role
    may not follow the one before; such turns are written like any other.

    Needs conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by ``turn``, nulls first, then by role and text, and repeated rows
    stay. A null role or text counts as empty, and turns without a conv_id form
    one conversation. Rows of a conversation come out together and in order,
    and only one of its turns is in memory at a time.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, rows, number, state = ChatFormat(template), [], 0, START
        for conv, new, (role, text) in _conversations(batches):
            if new:
                number, state = 0, START
            role = role or ""
            in_order = role in template.follows.get(state, ())
            for part, learn in chat.segments(role, text or ""):
                rows.append((conv, number, part, learn, in_order))
                number += 1
            state = role
            if len(rows) >= 1_000:
                yield _frame(rows, SEGMENTS)
                rows = []
        yield _frame(rows, SEGMENTS)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.selectExpr("string(bigint(conv_id)) conv_id", "role", "text").mapInPandas(write, SEGMENTS)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    # ids travel as text, because pandas would turn a column with nulls into doubles
    return frame.assign(conv_id=pd.Series([None if c is None else int(c) for c in frame["conv_id"]], dtype="Int64"))


def in_conversation_order(segments: DataFrame) -> DataFrame:
    """Stored segments laid together by conversation, as ``chat_digests`` needs them."""
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")


def chat_digests(segments: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back and give checksums of their turns and of what is learnt.

    Takes the rows of ``format_chats`` as they come, or stored ones by way of
    ``in_conversation_order``. ``turns_sha256`` covers role, line break, text
    and line break of each turn, ``loss_sha256`` the unescaped text that counts
    for the loss. ``in_order`` says whether all turns, the last one included,
    obey the template's order.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, rows, conv, part = ChatFormat(template), [], None, None
        for conv_id, new, (text, learn, in_order) in _conversations(batches):
            if new:
                if part:
                    rows.append((conv, *part.result()))
                    if len(rows) >= 1_000:
                        yield _frame(rows, DIGESTS)
                        rows = []
                conv, part = conv_id, _Digest(chat)
            part.add(text, learn, in_order)
        if part:
            rows.append((conv, *part.result()))
        yield _frame(rows, DIGESTS)

    return segments.selectExpr("string(conv_id) conv_id", "text", "learn", "in_order").mapInPandas(read, DIGESTS)


class _Digest:
    """Running checksums of one conversation."""

    def __init__(self, chat: ChatFormat):
        self.chat, self.open = chat, []
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.role, self.in_order = START, True

    def add(self, text: str, learn: bool, in_order: bool) -> None:
        self.chars += len(text)
        self.in_order &= bool(in_order)
        if learn:
            learnt = self.chat.unescape(text)
            self.loss_chars += len(learnt)
            self.loss.update(learnt.encode())
        self.open.append(text)
        if text.endswith(self.chat.closings):
            for self.role, said in self.chat.turns(self.open):
                self.turns.update(f"{self.role}\n{said}\n".encode())
                self.n_turns += 1
            self.open = []

    def result(self) -> tuple:
        if self.open:
            raise ValueError(f"no whole turn: {self.open[0][:80]!r}")
        in_order = self.in_order and self.role in self.chat.template.last
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, in_order
