"""Token counts of documents that stay right under edits without encoding the whole text again.

The tokenizer first splits a text into pre-tokens (words, numbers, signs) and encodes each by itself.  So
a document's count is a sum over pre-tokens.  A segment tree keeps it: its leaves hold the characters and
tokens of some dozens of pre-tokens, every other node the sums of its two children.  An edit goes down
the tree to the leaves it touches, encodes them and what little beside them it can influence, and updates
the sums on the way up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

LEAF_PRETOKENS = 64
#: Pre-tokens whose counts a task remembers; most words of a corpus are among them.
REMEMBERED = 200_000
#: How far beyond its own end the rule for white space looks before it ends a pre-token.
LOOK_AHEAD = 2

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

EDITS = "array<struct<start:int,length:int,text:string>>"
TREE = "struct<chars:array<int>,tokens:array<int>>"


class TokenCounter:
    """Counts tokens of pre-tokens with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: bytes):
        import regex
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self._known: dict[str, int] = {}

    def count(self, pretoken: str) -> int:
        n = self._known.get(pretoken)
        if n is None:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            n = self._known[pretoken] = len(self._encoding.encode_ordinary(pretoken))
        return n


class TokenTree:
    """A segment tree over the pre-tokens of one text; node i has the children 2 * i and 2 * i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.n_leaves = len(chars) // 2

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> TokenTree:
        parts = counter.pattern.findall(text)
        cuts = np.arange(0, len(parts), LEAF_PRETOKENS)
        n_leaves = 1 << max(0, len(cuts) - 1).bit_length()
        chars, tokens = np.zeros(2 * n_leaves, np.int32), np.zeros(2 * n_leaves, np.int32)
        if len(parts):
            chars[n_leaves:n_leaves + len(cuts)] = np.add.reduceat(np.fromiter(map(len, parts), np.int32, len(parts)), cuts)
            tokens[n_leaves:n_leaves + len(cuts)] = np.add.reduceat(np.fromiter(map(counter.count, parts), np.int32, len(parts)), cuts)
        level = n_leaves
        while level > 1:
            for sums in (chars, tokens):
                sums[level // 2:level] = sums[level:2 * level:2] + sums[level + 1:2 * level:2]
            level //= 2
        return cls(chars, tokens)

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.n_leaves:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - int(self.chars[leaf]), tokens - int(self.tokens[leaf])
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, text: str, start: int, length: int, new: str, counter: TokenCounter) -> tuple[str, int]:
        """Replace ``length`` characters at ``start`` of ``text``; gives the text and how much was encoded."""
        start = min(max(start, 0), len(text))
        length = min(max(length, 0), len(text) - start)
        edited = text[:start] + new + text[start + length:]
        moved = len(new) - length
        first, begin = self._leaf_at(max(0, start - LOOK_AHEAD))
        # From a border of old pre-tokens behind the edit, the text and so its pre-tokens are as before.
        last, old_end = first, begin + int(self.chars[first])
        at, tokens, sizes = begin, 0, []
        for match in counter.pattern.finditer(edited, begin):
            while old_end < start + length or old_end + moved < at:
                if last + 1 >= 2 * self.n_leaves:
                    break
                last += 1
                old_end += int(self.chars[last])
            if at > begin and at == old_end + moved and old_end >= start + length:
                break
            at, n = match.end(), counter.count(match[0])
            tokens += n
            sizes.append((at - match.start(), n))
        while last + 1 < 2 * self.n_leaves and old_end + moved < at:
            last += 1
            old_end += int(self.chars[last])
        if len(sizes) > 4 * LEAF_PRETOKENS * (last - first + 1):  # leaves would grow without end
            grown = TokenTree.of(edited, counter)
            self.chars, self.tokens, self.n_leaves = grown.chars, grown.tokens, grown.n_leaves
            return edited, len(edited)
        share = -(-len(sizes) // (last - first + 1)) or 1
        for i, leaf in enumerate(range(first, last + 1)):
            own = sizes[i * share:(i + 1) * share]
            self._set(leaf, sum(c for c, _ in own), sum(n for _, n in own))
        return edited, at - begin


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _with_counter(docs: DataFrame, vocabulary: str | None, added: str,
                  work: Callable[[TokenCounter, pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    with open(vocabulary or default_vocabulary(), "rb") as file:  # about a megabyte, whatever the corpus
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    new = StructType.fromDDL(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks.value)
        for batch in batches:
            own = [c for c in batch.schema.names if c not in new.names]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *work(counter, batch)], [*own, *new.names])

    return docs.mapInArrow(run, StructType([*(f for f in docs.schema if f.name not in new.names), *new]))


def _tree_arrays(trees: list[TokenTree]) -> pa.Array:
    kind = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
    return pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], kind)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and the ``token_tree`` that ``edit_documents`` needs to keep it right.

    ``vocabulary`` is a file of ranks for byte-level encoding.  A null or empty text has no tokens.  Input
    columns of the two names are replaced.
    """
    def work(counter: TokenCounter, batch: pa.RecordBatch) -> list[pa.Array]:
        trees = [TokenTree.of(text.as_py() or "", counter) for text in batch.column("text")]
        return [_tree_arrays(trees), pa.array([t.total for t in trees], pa.int64())]

    return _with_counter(docs.drop("token_tree", "n_tokens"), vocabulary, f"token_tree {TREE}, n_tokens long", work)


def edit_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply the ``edits`` of each row to its ``text``, and bring ``n_tokens`` and ``token_tree`` up to date.

    Edits follow one another; each replaces ``length`` characters from ``start`` by ``text``, in the text as
    the ones before left it.  Places beyond the text are moved to its end, and null edits are skipped.
    ``n_encoded`` tells how many characters had to be encoded.  A null text counts as empty.
    """
    def work(counter: TokenCounter, batch: pa.RecordBatch) -> list[pa.Array]:
        texts, trees, encoded = [], [], []
        for text, edits, tree in zip(batch.column("text"), batch.column("edits"), batch.column("token_tree")):
            text, done = text.as_py() or "", 0
            tree = TokenTree(*(tree[k].values.to_numpy().copy() for k in ("chars", "tokens")))
            for edit in edits.as_py() or []:
                if edit is not None:
                    text, n = tree.edit(text, edit["start"] or 0, edit["length"] or 0, edit["text"] or "", counter)
                    done += n
            texts.append(text)
            trees.append(tree)
            encoded.append(done)
        return [pa.array(texts, pa.string()), _tree_arrays(trees), pa.array([t.total for t in trees], pa.int64()),
                pa.array(encoded, pa.int64())]

    return _with_counter(docs, vocabulary, f"text string, token_tree {TREE}, n_tokens long, n_encoded long", work)
