"""Repair the structure of damaged conversations with the cheapest edits.

A sound conversation is empty, or it has at most one system message and then user and assistant in turn.
Rows are kept, given another role or deleted, and empty messages are inserted.  Which edits are best is a
shortest path through a graph with one layer for each row and one node for each state of that pattern.

Every path has one whole number as its weight.  Its high digits are the cost.  Its low digits spell the
edits, one digit for each, from a fixed place downwards and with zeros behind the last.  So the smallest
number is the cheapest path and, among those, the one whose edits come first in the alphabet.

The rows of a conversation stream by in order.  After some rows the low digits are replaced by the rank of
the path among the (at most four) paths that are still open.  That keeps numbers short however long the
conversation is: two paths over the same rows that cost the same always differ before either ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, and of a truncated text that stays.
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: Digits of the edits in alphabetical order; 0 stands behind the last edit.
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}

#: States of the pattern: nothing yet, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role, by its initial, that may follow each state beside a first system message.
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STATE_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
SOUND_NEIGHBOURS = {"su", "ua", "au"}

#: Rows, and characters of text, after which paths are ranked.
SEGMENT_ROWS, SEGMENT_CHARS = 32, 1 << 22
#: At most two insertions before a row can be part of a cheapest path.
INSERTIONS = 2
DIGITS = (SEGMENT_ROWS + 1) * (1 + INSERTIONS)
RANK_AT, COST_AT = 3 * DIGITS, 3 * DIGITS + 3

WHITE_SPACE = " \t\n\x0b\x0c\r"

REPAIRS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class Path:
    """A cheapest path to one state: its weight, its number of edits since the last ranking, and its past."""

    __slots__ = ("weight", "edits", "past")

    def __init__(self, weight: int, edits: int, past: tuple):
        self.weight, self.edits, self.past = weight, edits, past

    def then(self, letter: str, cost: int) -> Path:
        digit = LETTERS[letter] << 3 * (DIGITS - 1 - self.edits)
        return Path(self.weight + (cost << COST_AT) + digit, self.edits + 1, self.past)

    @property
    def letters(self) -> str:
        return "".join("?DIKR"[self.weight >> 3 * (DIGITS - 1 - i) & 7] for i in range(self.edits))


def _offer(paths: dict[int, Path], state: int, path: Path) -> None:
    if state not in paths or path.weight < paths[state].weight:
        paths[state] = path


class Conversation:
    """Takes the messages of one conversation in order and finds its repair."""

    def __init__(self):
        self.turns, self.n_turns = [], 0
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self._seen: set[bytes] = set()
        self._before: str | None = None
        # The past of a path: its state then, the text hashed so far, and its edits as a chain of pieces.
        self._paths = {START: Path(0, 0, (START, hashlib.sha256(), None))}
        self._rows: list[tuple[str, str]] = []
        self._chars = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn]
            self.n_turns += not self.n_turns or turn != self.turns[1]
            self.turns[1] = turn
        initial = role[:1]
        self.illegal += self._before is not None and self._before + initial not in SOUND_NEIGHBOURS
        self._before = initial
        # One short digest for each message is all that is remembered of the texts.
        content = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        last = text.rstrip(WHITE_SPACE)[-1:]
        blank, duplicate = not last, content in self._seen
        truncated = not blank and not duplicate and last not in ".!?"
        self._seen.add(content)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += truncated
        self._step(initial, not (blank or duplicate), TRUNCATED * truncated)
        self._rows.append((role, text))
        self._chars += len(text)
        if len(self._rows) == SEGMENT_ROWS or self._chars > SEGMENT_CHARS:
            self._rank()

    def _with_insertions(self) -> dict[int, Path]:
        paths = dict(self._paths)
        for _ in range(INSERTIONS):
            for state, path in list(paths.items()):
                _offer(paths, STATE_AFTER[NEXT[state]], path.then("I", INSERT))
        return paths

    def _step(self, initial: str, may_stay: bool, extra: int) -> None:
        after: dict[int, Path] = {}
        for state, path in self._with_insertions().items():
            _offer(after, state, path.then("D", DELETE))
            if may_stay:
                if initial == NEXT[state] or (initial == "s" and state == START):
                    _offer(after, STATE_AFTER[initial], path.then("K", extra))
                _offer(after, STATE_AFTER[NEXT[state]], path.then("R", REROLE + extra))
        self._paths = after

    def _settled(self, path: Path) -> tuple:
        """The past of ``path`` with its newest edits added, and the text of these hashed."""
        state, digest, chain = path.past
        digest, rows, letters = digest.copy(), iter(self._rows), path.letters
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(rows)
            if letter == "D":
                continue
            initial = role[:1] if letter == "K" else NEXT[state]
            role = role if letter == "K" else ROLES[initial]
            line = f"{role}:{text}" if state == START else f"\n{role}:{text}"
            digest.update(line.encode("utf-8", "surrogatepass"))
            state = STATE_AFTER[initial]
        return state, digest, (chain, letters)

    def _rank(self) -> None:
        low = (1 << COST_AT) - 1
        order = sorted(path.weight & low for path in self._paths.values())
        for path in self._paths.values():
            rank = order.index(path.weight & low)
            path.past, path.edits = self._settled(path), 0
            path.weight = (path.weight >> COST_AT << COST_AT) + (rank << RANK_AT)
        self._rows, self._chars = [], 0

    def result(self) -> tuple:
        paths = self._with_insertions()
        best = min((p for s, p in paths.items() if s in (START, ASSISTANT)), key=lambda p: p.weight)
        _, digest, chain = self._settled(best)
        pieces = []
        while chain:
            chain, letters = chain
            pieces.append(letters)
        gaps = self.turns[1] - self.turns[0] + 1 - self.n_turns if self.turns else 0
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, best.weight >> COST_AT,
                "".join(reversed(pieces)), digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in REPAIRS.split(", ")]
    kinds = [*[pa.int64()] * 6, pa.string(), pa.string()]
    current, state, kind, done = None, None, None, []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [kind, *kinds])], ["conv_id", *names])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if state is None or conv != current:
                if state is not None:
                    done.append((current, *state.result()))
                current, state = conv, Conversation()
            if role is not None or text is not None:
                state.add(turn, role or "", text or "")
        if done:
            yield batch_of(done)
            done = []
    if state is not None:
        yield batch_of([(current, *state.result())])


ORDER = ("turn", "role", "text")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that make it sound.

    ``messages`` has ``conv_id``, ``turn`` (an integer), ``role`` and ``text``.  Messages are taken by turn, null
    first, and equal turns by role and text.  ``gaps`` counts the turns that are missing.  A message is blank,
    or repeats an earlier one (``duplicate``), or ends without a full stop, exclamation or question mark
    (``truncated``); blank ones and duplicates must go.  ``illegal`` counts neighbours whose roles don't follow
    each other.  ``audit`` has a letter for each edit in order: D deletes a row, I inserts an empty message, K
    keeps a row and R changes its role.  ``repaired_sha256`` is the digest of the sound conversation, a line
    ``role:text`` for each message.

    A null role or text is empty.  A row without both is no message; it only makes its conversation appear.
    Other columns are ignored, and an empty table gives an empty table.  Rows stream by sorted; of a
    conversation only a digest and an edit for each message are kept.
    """
    ordered = (messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", *ORDER))
    return ordered.mapInArrow(_repair, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {REPAIRS}")


def repaired_messages(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The sound conversations, one row for each message: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    ``repairs`` is what ``repair_conversations`` found for the same ``messages``.
    """
    by_order = Window.partitionBy("conv_id").orderBy(*ORDER)
    rows = (messages.where("role IS NOT NULL OR text IS NOT NULL").withColumn("turn", F.col("turn").cast("long"))
            .select("conv_id", F.row_number().over(by_order).alias("row"), "role", "text"))
    edits = repairs.where("audit != ''").select(
        "conv_id", (F.length(F.translate("audit", "D", "")) % 2).alias("with_system"), F.posexplode(F.split("audit", "")).alias("at", "edit"))
    so_far = Window.partitionBy("conv_id").orderBy("at")
    edits = edits.select(
        "conv_id", "with_system", "edit", F.count_if(F.col("edit") != "I").over(so_far).alias("row"),
        (F.count_if(F.col("edit") != "D").over(so_far) - 1).alias("position")).where("edit != 'D'")
    # User and assistant take turns, so a place says whose it is.
    turn = F.when((F.col("position") - F.col("with_system")) % 2 == 0, "user").otherwise("assistant")
    own = edits.withColumn("conv", F.col("conv_id")).drop("conv_id").join(
        rows, F.col("conv").eqNullSafe(F.col("conv_id")) & (edits["row"] == rows["row"]) & (F.col("edit") != "I"), "left")
    return own.select(F.col("conv").alias("conv_id"), "position",
                      F.when(F.col("edit") == "K", F.coalesce("role", F.lit(""))).otherwise(turn).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text"))
