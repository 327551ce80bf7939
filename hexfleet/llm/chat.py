"""Chat formatting: conversations become marked-up text with loss flags.

A template declares the marks around each role's turns and which role may
follow which.  Texts are escaped, so a text that contains a mark can never be
taken for one and every formatted conversation can be parsed back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "conv_id BIGINT, segment_no BIGINT, segment STRING, in_loss BOOLEAN, in_order BOOLEAN"
SEGMENTS_PER_TURN = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Marks and turn order of a chat format.

    ``marks`` gives the opening and closing mark of each known role; other roles
    are written out between ``role_mark`` and ``text_mark`` and closed by
    ``end_mark``.  ``follows`` is the state machine over roles: the roles allowed
    after each role, with "" for the start.  A mark's first character must not
    occur again inside a mark, and no mark holds the escape character.
    """

    marks: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<sys>", "</sys>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    loss_roles: tuple[str, ...] = ("assistant",)
    role_mark: str = "<role>"
    text_mark: str = "<text>"
    end_mark: str = "</text>"
    escape_char: str = "\\"

    def __post_init__(self):
        controls = self._controls
        starts = {c[0] for c in controls}
        if any(set(c[1:]) & starts or self.escape_char in c or len(c) < 2 for c in controls):
            raise ValueError("a mark needs two characters, and may repeat neither a mark's first character nor the escape")
        if len({opening for opening, _ in self.marks.values()} | {self.role_mark}) <= len(self.marks):
            raise ValueError("each role needs an opening mark of its own")

    @property
    def _controls(self) -> list[str]:
        pairs = [mark for pair in self.marks.values() for mark in pair]
        return sorted({*pairs, self.role_mark, self.text_mark, self.end_mark}, key=len, reverse=True)

    @cached_property
    def _special(self) -> re.Pattern:
        controls = "|".join(map(re.escape, self._controls))
        return re.compile(f"{re.escape(self.escape_char)}|(?={controls}).", re.DOTALL)

    @cached_property
    def _token(self) -> re.Pattern:
        """An escaped character's escape, or a mark."""
        return re.compile("|".join([re.escape(self.escape_char), *map(re.escape, self._controls)]))

    def escape(self, text: str) -> str:
        """Break up every mark in ``text`` by an escape after its first character."""
        return self._special.sub(lambda m: m[0] + self.escape_char, text)

    def unescape(self, text: str) -> str:
        """The text that ``escape`` was given."""
        e = re.escape(self.escape_char)
        return re.sub(f"({e}){e}|{e}", lambda m: m[1] or "", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as (segment, in loss): its opening, its escaped text, its closing."""
        if role in self.marks:
            opening, closing = self.marks[role]
        else:
            opening, closing = self.role_mark + self.escape(role) + self.text_mark, self.end_mark
        return [(opening, False), (self.escape(text), role in self.loss_roles), (closing, False)]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted conversation."""
        roles = {opening: role for role, (opening, _) in self.marks.items()}
        turns, role, start, skip_to = [], None, 0, 0
        for m in self._token.finditer(formatted):
            if m.start() < skip_to:
                continue
            if m[0] == self.escape_char:
                # A doubled escape stands for one; a single one breaks up a mark.
                skip_to = m.end() + (formatted[m.end() : m.end() + 1] == self.escape_char)
            elif m[0] in roles:
                role, start = roles[m[0]], m.end()
            elif m[0] == self.role_mark:
                start = m.end()
            elif m[0] == self.text_mark:
                role, start = self.unescape(formatted[start : m.start()]), m.end()
            else:
                turns.append((role, self.unescape(formatted[start : m.start()])))
        return turns


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) into text segments.

    Returns conv_id, segment_no (from 0), segment, in_loss and in_order: false
    from the first turn on whose role the template doesn't allow there.  The
    segments of a conversation, joined in order, are its formatted text.  Turns
    are taken in order of turn, then role and text; repeated rows stay.  A null
    role or text counts as empty, null turns come first, and rows whose conv_id
    is null form one conversation.  An empty table gives no segments; other
    columns are ignored.

    Each conversation streams through one task row by row, so its length isn't
    bound by memory.  The segments of a conversation are in order in one partition.
    """
    template = template or ChatTemplate()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, state, in_order = object(), 0, "", True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv_id != current:
                    current, number, state, in_order = conv_id, 0, "", True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                for segment, in_loss in template.segments(role, text):
                    rows.append((conv_id, number, segment, in_loss, in_order))
                    number += 1
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["conv_id", "segment_no", "segment", "in_loss", "in_order"],
            )

    ordered = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "turn",
    )
    return (
        ordered.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(emit, SEGMENT_SCHEMA)
    )


def conversation_texts(segments: DataFrame) -> DataFrame:
    """One row per conversation of ``format_conversations``: conv_id, formatted (the
    whole text), loss_segments (array of the escaped texts under the loss mask) and
    in_order."""
    ordered = F.sort_array(F.collect_list(F.struct("segment_no", "segment", "in_loss")))
    return (
        segments.groupBy("conv_id")
        .agg(ordered.alias("s"), F.every("in_order").alias("in_order"))
        .select(
            "conv_id",
            F.array_join(F.col("s.segment"), "").alias("formatted"),
            F.transform(F.filter("s", lambda x: x["in_loss"]), lambda x: x["segment"]).alias("loss_segments"),
            "in_order",
        )
    )


def read_back(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Parse formatted conversations and fingerprint what they hold.

    ``segments`` must come straight from ``format_conversations``, whose order it
    relies on.  Returns per conversation: conv_id, n_turns, turns_sha256 (of role,
    newline, text, newline per turn), loss_chars and loss_sha256 (length and digest
    of the unescaped text under the loss mask), formatted_chars and in_order.
    """
    template = template or ChatTemplate()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conv_id = turns_hash = loss_hash = None
        n_turns = loss_chars = formatted_chars = 0
        in_order, turn = True, ""

        def close() -> None:
            if turns_hash is not None:
                row = (conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, in_order)
                done.append(row)

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            columns = list(zip(*done)) or [()] * len(names)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for new_id, number, segment, in_loss, ordered in zip(*(c.to_pylist() for c in batch.columns)):
                if number == 0:
                    close()
                    conv_id, turns_hash, loss_hash = new_id, hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = formatted_chars = 0
                    turn = ""
                formatted_chars += len(segment)
                in_order = ordered
                if in_loss:
                    text = template.unescape(segment)
                    loss_chars += len(text)
                    loss_hash.update(text.encode())
                turn += segment
                if number % SEGMENTS_PER_TURN == SEGMENTS_PER_TURN - 1:
                    for role, text in template.parse(turn):
                        n_turns += 1
                        turns_hash.update(f"{role}\n{text}\n".encode())
                    turn = ""
            yield flush()
        close()
        yield flush()

    return segments.mapInArrow(
        digest,
        "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
        "formatted_chars BIGINT, in_order BOOLEAN",
    )
