"""Find benchmark items verbatim in documents, by suffix arrays of the documents' words.

Each block of documents is a shard.  Its suffixes are sorted to the depth of a window (10 words), and
every suffix of every benchmark item is looked up by binary search; neighbouring finds join into the
longest verbatim matches.  Before sorting, suffixes that begin unlike all benchmark suffixes are left
out, which for most documents is nearly all of them.

The benchmark is sent to the tasks in blocks of bounded size, with one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.textblocks import ALPHANUMERIC, Rolling, blocks, covered, window_starts

#: Most bytes of benchmark text that one pass sends to the tasks.
BENCHMARK_BLOCK_BYTES = 8 << 20
#: Words by which suffixes are left out before sorting, and the bits of their hash that are compared.
PREFIX_WORDS, PREFIX_BITS = 4, 22

SPANS = "array<struct<start:long,end:long>>"


def _padded(words: np.ndarray, at: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` words of the suffixes at ``at``; 0 beyond the end of their text."""
    index = at[:, None] + np.arange(width)
    return np.where(index < ends[:, None], words[np.minimum(index, len(words) - 1)], np.uint64(0))


class BenchmarkSuffixes:
    """All windows of some items: ``width`` words each, or the whole item if that is shorter."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.width = width
        self.names = [name for name, _ in items]
        rows, depths, owners = [np.zeros((0, width), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in blocks(pa.array([text for _, text in items], pa.string())):
            block.lower_ascii()
            block.find_words(ALPHANUMERIC)
            words, sizes = block.word_hashes(), np.diff(block.word_bounds)
            short = np.flatnonzero((sizes > 0) & (sizes < width))
            at = np.concatenate([window_starts(block.word_bounds, width), block.word_bounds[short]])
            owner = np.searchsorted(block.word_bounds, at, "right") - 1
            if len(at):
                rows.append(_padded(words, at, block.word_bounds[owner + 1], width))
                depths.append(np.minimum(sizes[owner], width))
                owners.append(owner + block.first_row)
        rows, depths, owners = map(np.concatenate, (rows, depths, owners))
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        which = which.ravel()
        self.depths = np.zeros(len(self.rows), np.int64)
        self.depths[which] = depths
        pairs = np.unique(np.stack([which, owners], 1), axis=0)
        self.owners, self.owner_bounds = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.rows) + 1))
        self._mark_beginnings()

    def _mark_beginnings(self) -> None:
        self.prefix = min(PREFIX_WORDS, int(self.depths.min())) if len(self.rows) else PREFIX_WORDS
        self.begins = np.zeros(1 << PREFIX_BITS, bool)
        if len(self.rows):
            flat, at = Rolling(self.rows.ravel(), "words"), np.arange(len(self.rows)) * self.width
            self.begins[flat.of(at, at + self.prefix) >> np.uint64(64 - PREFIX_BITS)] = True

    def packed(self) -> dict:
        """Plain arrays to send to the tasks, which need no class of this package to read them.

        They hold each word once, as most stand in ``width`` windows, and not what is quickly made anew.
        """
        words, at = np.unique(self.rows, return_inverse=True)
        state = {k: v for k, v in self.__dict__.items() if k not in ("rows", "begins")}
        return state | {"words": words, "at": at.ravel().astype(np.min_scalar_type(max(1, len(words))))}

    @classmethod
    def unpacked(cls, state: dict) -> BenchmarkSuffixes:
        suffixes = cls.__new__(cls)
        suffixes.__dict__.update({k: v for k, v in state.items() if k not in ("words", "at")})
        suffixes.rows = state["words"][state["at"]].reshape(-1, suffixes.width)
        suffixes._mark_beginnings()
        return suffixes

    def _search(self, shard: np.ndarray, after: bool) -> np.ndarray:
        """For each window, the first sorted suffix that is not before it (or that is after it)."""
        low, high = np.zeros(len(self.rows), np.int64), np.full(len(self.rows), len(shard))
        inside = np.arange(self.width) < self.depths[:, None]
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = shard[np.minimum(middle, len(shard) - 1)]
            differs = (found != self.rows) & inside
            first = differs.argmax(1)[:, None]
            less = np.take_along_axis(found, first, 1)[:, 0] < np.take_along_axis(self.rows, first, 1)[:, 0]
            right = np.where(differs.any(1), less, after)
            low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and the word positions at which they occur, for texts given by ``bounds``."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = window_starts(bounds, self.prefix)
        if not len(at) or not len(self.rows):
            return none
        at = at[self.begins[Rolling(words, "words").of(at, at + self.prefix) >> np.uint64(64 - PREFIX_BITS)]]
        if not len(at):
            return none
        suffixes = _padded(words, at, bounds[np.searchsorted(bounds, at, "right")], self.width)
        order = np.lexsort(suffixes.T[::-1])
        suffixes = suffixes[order]
        low = self._search(suffixes, after=False)
        n = self._search(suffixes, after=True) - low
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(np.arange(len(n)), n), at[order[np.repeat(low, n) + nth]]


def _search_block(suffixes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = BenchmarkSuffixes.unpacked(suffixes.value)
        for batch in batches:
            for block in blocks(batch.column(0)):
                rows = slice(block.first_row, block.first_row + block.n_texts)
                block.lower_ascii()
                block.find_words(ALPHANUMERIC)
                bounds = block.word_bounds
                window, at = tests.find(block.word_hashes(), bounds)
                text = np.searchsorted(bounds, at, "right") - 1
                spans, items = batch.column(1)[rows].to_pylist(), batch.column(2)[rows].to_pylist()
                hit = covered(at, tests.depths[window], int(bounds[-1])) if len(at) else None
                seen = np.unique(np.stack([text, window], 1), axis=0)
                cuts = np.searchsorted(seen[:, 0], np.arange(block.n_texts + 1))
                for i in np.unique(text).tolist():
                    own = hit[bounds[i]:bounds[i + 1]]
                    for span in spans[i]:  # of earlier passes
                        own[span["start"]:span["end"]] = True
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
                    spans[i] = [{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
                    owners = {o for w in seen[cuts[i]:cuts[i + 1], 1]
                              for o in tests.owners[tests.owner_bounds[w]:tests.owner_bounds[w + 1]].tolist()}
                    items[i] = sorted({*items[i], *(n for o in owners if (n := tests.names[o]) is not None)})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(spans, batch.schema.field(1).type),
                     pa.array(items, batch.schema.field(2).type), pa.array(np.diff(bounds)), batch.column(4)[rows]],
                    ["text", "hits", "items", "n_words", "rest"])
    return run


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (word spans [start, end) that occur in an item) and ``items``.

    A hit is an occurrence of ``width`` consecutive words of an item, or of a whole shorter item; words
    are compared in lower case without punctuation.  ``items`` has the ids, as sorted strings, of all
    items with a hit.  Input columns of these three names are replaced.  A null or empty text has no
    words; an item without words is never found, and one without an id gives hits but isn't listed.
    Repeated rows of either table are fine.  An empty benchmark gives no hits.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BENCHMARK_BLOCK_BYTES + 1
    block_of: Column = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    added = ("hits", "items", "n_words")
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c != "text" and c not in added}
    state = docs.select("text", F.array().cast(SPANS).alias("hits"), F.array().cast("array<string>").alias("items"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`").alias(name) for c, name in others.items())).alias("rest"))
    schema = state.schema

    def search(found: DataFrame, i: int) -> DataFrame:
        part = [(r["item_id"], r["text"]) for r in items.where(block_of == i).collect()]
        return found.mapInArrow(_search_block(spark.sparkContext.broadcast(BenchmarkSuffixes(part, width).packed())), schema)

    found = reduce(search, range(n_blocks), state)
    return found.select(*(c if c == "text" else F.col("rest")[others[c]].alias(c) for c in docs.columns if c not in added), *added)


def benchmark_text_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
