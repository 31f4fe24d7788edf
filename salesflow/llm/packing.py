"""Pack tokenized examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments (pieces of examples) and so many tokens that bear
loss.  That is vector bin packing: of the examples at hand, the one goes into the open sequence whose
needs point most in the direction of the room that is left (the largest dot product).  What no whole
example fills is filled by cutting one, so every sequence is full but the last of a task, whose tokens are
dealt to sequences with a power of two as their length.

A task packs the rows of its own partition as they stream by.  It keeps a pool of examples and one open
sequence, never a whole partition, and a task that is repeated gives the same sequences.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Examples among which a task chooses, and the tokens at which it stops to take up more.
POOL_EXAMPLES, POOL_TOKENS = 256, 1 << 20
#: Words whose tokens a task remembers, and the longest word among them.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 64
#: Rows and bytes of tokens in a batch of results.
BATCH_ROWS, BATCH_BYTES = 4096, 4 << 20

#: How the vocabulary marks a token that ends a word.
WORD_END = "</w>"

PIECES = "start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


class WordTokens(dict):
    """Token ids of words between ASCII white space, as little-endian bytes, each word encoded once.

    It suits byte-level vocabularies that mark the ends of words and drop case and white space: there a text's
    tokens are those of its words.  Plain words go through the faster of two encoders, which knows the mark
    as a zero byte; whatever holds unusual characters goes through the vocabulary's own.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._exact = Tokenizer.from_str(vocabulary)
        # Vocabulary files write a byte as itself where it is a printable character, others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
        ranks = {}
        for token, rank in json.loads(vocabulary)["model"]["vocab"].items():
            body = token.removesuffix(WORD_END)
            ranks[bytes(map(byte_of.__getitem__, body)) + b"\0" * (body != token)] = rank
        self._plain = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        lower = word.lower() if word.isascii() else "".join([c.lower() for c in unicodedata.normalize("NFC", word)])
        if lower.isalpha():
            found = self[lower] if lower != word else np.array(self._plain.encode_ordinary(f"{word}\0"), "<u4").tobytes()
        elif lower[-1] in ".,;:!?" and lower[:-1].isalpha():
            found = self[lower[:-1]] + self[lower[-1]]
        else:
            found = np.array(self._exact.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
                self[""] = b""
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        for space in "\t\n\x0b\x0c\r":
            text = text.replace(space, " ")
        return b"".join(map(self.__getitem__, text.split(" ")))


@dataclass(frozen=True)
class Limits:
    """The most that one sequence holds."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("limits are positive")


@dataclass
class Example:
    """What is left of an example: its ids from ``start``, of which those from ``loss_from`` bear loss."""

    doc: object
    ids: np.ndarray
    loss_from: int
    total: int
    start: int = 0

    @property
    def tokens(self) -> int:
        return len(self.ids) - self.start

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.loss_from))

    def cut(self, length: int) -> Example:
        """The next ``length`` tokens as an example of their own; the rest stays."""
        piece = Example(self.doc, self.ids[:self.start + length], self.loss_from, self.total, self.start)
        self.start += length
        return piece


@dataclass
class Packer:
    """Turns a stream of examples into sequences, each a list of pieces."""

    limits: Limits
    pool: list[Example] = field(default_factory=list)

    def __post_init__(self):
        self._all = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        self._needs = np.zeros((0, 3))

    def _take_up(self, examples: Iterator[Example]) -> None:
        fresh, tokens = [], int(self._needs[:, 0].sum())
        while len(self.pool) + len(fresh) < POOL_EXAMPLES and tokens < POOL_TOKENS:
            example = next(examples, None)
            if example is None:
                break
            fresh.append(example)
            tokens += example.tokens
        if fresh:
            self.pool += fresh
            self._needs = np.concatenate([self._needs, [self._need(e) for e in fresh]])

    @staticmethod
    def _need(example: Example) -> tuple[int, int, int]:
        return example.tokens, 1, example.loss(example.tokens)

    def _fill(self) -> list[Example]:
        """One sequence from the pool: whole examples as long as any fits, then a piece of another."""
        room, pieces = self._all.copy(), []
        while self.pool and room.min() > 0:
            fits = (self._needs <= room).all(1)
            likeness = self._needs / self._all @ (room / self._all)
            if room[1] == 1:  # the last segment goes to what fills most
                fits &= self._needs[:, 0] == room[0]
            if fits.any():
                i = int(np.where(fits, likeness, -1).argmax())
                pieces.append(self.pool.pop(i))
                self._needs = np.delete(self._needs, i, 0)
            else:
                i = int(likeness.argmax())
                example = self.pool[i]
                free = max(0, example.loss_from - example.start)
                pieces.append(example.cut(int(min(example.tokens, room[0], free + room[2]))))
                self._needs[i] = self._need(example)
                if not example.tokens:
                    del self.pool[i]
                    self._needs = np.delete(self._needs, i, 0)
            last = pieces[-1]
            room -= self._need(last)
        return pieces

    def sequences(self, examples: Iterable[Example]) -> Iterator[list[Example]]:
        examples = iter(examples)
        self._take_up(examples)
        while self.pool:
            pieces = self._fill()
            if sum(p.tokens for p in pieces) == self.limits.tokens:
                yield pieces
            else:
                yield from powers_of_two(pieces)
            if 2 * len(self.pool) < POOL_EXAMPLES:
                self._take_up(examples)


def powers_of_two(pieces: list[Example]) -> Iterator[list[Example]]:
    """Deal the tokens of a sequence to sequences whose lengths are powers of two, the longest first."""
    left, pieces = sum(p.tokens for p in pieces), list(pieces)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            piece = pieces[0].cut(min(room, pieces[0].tokens))
            room -= piece.tokens
            part.append(piece)
            if not pieces[0].tokens:
                pieces.pop(0)
        yield part


def _pack(vocabulary, limits: Limits, end: int):
    tokens, segments, loss_tokens = limits.tokens, limits.segments, limits.loss_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What is sent stays in the Python process, so later tasks there find the words that earlier ones encoded.
        sent = vocabulary.value
        if "words" not in sent:
            sent["words"] = WordTokens(sent["file"])
        words, last, doc_type = sent["words"], np.array([end], "<u4").tobytes(), None

        def examples() -> Iterator[Example]:
            nonlocal doc_type
            for batch in batches:
                doc_type = batch.schema.field(0).type
                for doc, text, prompt in zip(*batch.columns):
                    before = words.encode(prompt.as_py() or "")
                    ids = np.frombuffer(before + words.encode(text.as_py() or "") + last, "<u4")
                    yield Example(doc.as_py(), ids, len(before) // 4, len(ids))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [doc_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            names = ["doc_id", "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        first = TaskContext.get().partitionId() << 32
        rows, size = [], 0
        for n, pieces in enumerate(Packer(Limits(tokens, segments, loss_tokens)).sequences(examples())):
            offset = 0
            for p in pieces:
                ids = p.ids[p.start:].tobytes()
                rows.append((p.doc, p.start, p.tokens, ids, p.loss(p.tokens), p.total, first + n, offset))
                offset += p.tokens
                size += len(ids)
            if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)
    return run


def default_vocabulary() -> str:
    """The vocabulary of words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_examples(docs: DataFrame, limits: Limits = Limits(), vocabulary: str | None = None, end: int = 2) -> DataFrame:
    """Pieces of all rows of ``docs``, each with its place in a training sequence.

    A row is its ``prompt`` (if there is such a column), its ``text`` and the id ``end``; the tokens behind
    the prompt bear loss.  ``start`` and ``length`` place a piece in the tokens of its row, which number
    ``doc_tokens``; ``ids`` holds it as little-endian 32-bit numbers, and ``offset`` is where it stands in the
    sequence ``sequence_id``.  Every token lies in exactly one piece.  A sequence is full, or its length is a
    power of two.

    ``vocabulary`` is a tokenizer file of the kind that drops white space.  A null or empty text gives the
    id ``end`` alone; repeated rows are packed one by one, other columns are ignored, and an empty table
    gives an empty table.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:  # some megabytes, whatever the corpus
        sent = docs.sparkSession.sparkContext.broadcast({"file": file.read()})
    prompt = F.col("prompt") if "prompt" in docs.columns else F.lit(None).cast("string")
    slim = docs.select("doc_id", "text", prompt.alias("prompt"))
    return slim.mapInArrow(_pack(sent, limits, end), f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences, with a checksum of its tokens."""
    pieces = pack_examples(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
