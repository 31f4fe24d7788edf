"""Format chats whose messages consist of typed parts: text, images, audio and documents.

A visitor walks over the parts of a message in order.  Text is escaped, so that nothing in it reads as
a control string; other parts leave a placeholder, a reference to the attachment and the number of
tokens that the placeholder expands to.  Every message becomes one segment, and a chat is the sequence
of its segments, so formatting needs no exchange and a chat of any length is never held in one piece.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Control strings of common chat templates, which tokenizers may treat as special wherever they stand.
RESERVED = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
CONTROLS = (TURN, END, *PLACEHOLDERS.values(), *RESERVED)

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENTS = "array<struct<position:int,kind:string,ref:string,tokens:long>>"

_INSIDE = "|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROLS)
_ESCAPE, _UNESCAPE = re.compile(_INSIDE), re.compile(_INSIDE.replace(r"\\*", r"\\+"))


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, also of escaped ones."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][1:], text)


@dataclass
class PartVisitor:
    """Collects the body of one message; one method for each kind of part."""

    pixels_per_token: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    body: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _text: list[str] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self._text.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.pixels_per_token) for side in ("width", "height"))
        self._attach(part, max(1, across * down))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, max(1, math.ceil((part["seconds"] or 0) * self.tokens_per_second)))

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(1, part["pages"] or 0) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self._flush()
        self.body.append(PLACEHOLDERS[part["kind"]])
        self.attachments.append({"position": len(self.attachments), "kind": part["kind"], "ref": part["ref"], "tokens": tokens})

    def _flush(self) -> None:
        # Neighbouring texts are escaped as one, or a control string could arise where they meet.
        self.body.append(escape("".join(self._text)))
        self._text.clear()

    def finish(self) -> str:
        self._flush()
        return "".join(self.body)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments, starts, ends, attachments = [], [], [], []
        for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
            visitor = PartVisitor()
            for part in parts or []:
                if part is not None:
                    visitor.visit(part)
            body = visitor.finish()
            name = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
            head = f"{TURN}{escape(name)}\n"
            segments.append(f"{head}{body}{END}\n")
            learned = role == "assistant"
            starts.append(len(head) if learned else None)
            ends.append(len(head) + len(body) if learned else None)
            attachments.append(visitor.attachments)
        kind = pa.list_(pa.struct([("position", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(segments, pa.string()), pa.array(starts, pa.int64()),
             pa.array(ends, pa.int64()), pa.array(attachments, kind)],
            ["conv_id", "turn", "segment", "loss_start", "loss_end", "attachments"])


def text_part(text: str = "text") -> Column:
    """A column of texts as messages of one text part each."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text")))


def format_messages(messages: DataFrame) -> DataFrame:
    """One segment for each message of ``conv_id``, ``turn``, ``role`` and ``parts`` (array of ``PART``).

    ``loss_start`` and ``loss_end`` bound the characters of the segment that a model learns to write: the
    body of assistant messages.  ``attachments`` lists the placeholders in order, with references and
    expanded token counts.  Null parts are skipped; a null role or text is empty, and parts of an
    unknown kind count as text.  Repeated rows give repeated segments; other columns are ignored.
    """
    slim = messages.select("conv_id", "turn", "role", "parts")
    ids = ", ".join(f"{c} {slim.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    return slim.mapInArrow(
        _format, f"{ids}, segment string, loss_start long, loss_end long, attachments {ATTACHMENTS}")


def parse_segment(segment: str) -> tuple[str, str]:
    """Role and text of the message that a segment was made from; placeholders stay in the text."""
    if not (segment.startswith(TURN) and segment.endswith(f"{END}\n")):
        raise ValueError("not a formatted message")
    role, body = segment[len(TURN):-len(END) - 1].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(body)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, state = None, None

    def row(kind: pa.DataType) -> pa.RecordBatch:
        n, turns, loss_chars, loss, chars = state
        values = [[n], [turns.hexdigest()], [loss_chars], [loss.hexdigest()], [chars]]
        return pa.RecordBatch.from_arrays([pa.array([current], kind), *map(pa.array, values)], names)

    kind = None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, segment, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_end"))):
            if state is None or conv != current:
                if state is not None:
                    yield row(kind)
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parse_segment(segment)
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[4] += len(segment)
            if start is not None:
                learned = unescape(segment[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
    if state is not None:
        yield row(kind)


def digest_chats(segments: DataFrame) -> DataFrame:
    """Read formatted chats back and sum up each: turns, text, and text under the loss mask.

    Segments of a chat are taken by ``turn`` (null first), equal turns by their text.  Rows stream
    through sorted, with a running digest as the only state, so a chat may be of any length.
    """
    ordered = (segments.select("conv_id", "turn", "segment", "loss_start", "loss_end")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment"))
    conv = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_digest, f"conv_id {conv}, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
