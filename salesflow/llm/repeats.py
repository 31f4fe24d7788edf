"""Find every window of a fixed width that occurs more than once in a corpus.

A corpus has a window at nearly every position, far too many to exchange one by one.  So each window is
anchored at a position inside it that depends on nothing but its content; neighbouring windows mostly
share their anchor.  Windows meet in three passes, each taking up only what the one before left open:

1. *Ranges*, all neighbouring windows of one anchor, meet by what stands at the anchor.  Ranges whose
   whole text agrees repeat each other; a range that is alone drops out, and most are.
2. Ranges that share an anchor but not their text are cut into *pieces* of a few windows, at fixed
   distances from the anchor.  They meet by the text that all windows of a piece have in common.
3. Pieces that share this and still differ are compared window by window, where they have met.

Copies within a block of texts are settled where they are read, so a passage that very many documents
share sends one row per block through each exchange and not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salesflow.llm.textblocks import Block, Rolling, blocks, mix
from salesflow.storage import stage

#: Windows in a piece.
PIECE = 8

#: What is known of a row before it meets others: nothing; it repeats; it stands for several copies.
NEW, REPEATS, STANDS_FOR_COPIES = 0, 1, 2

#: Rows without an id are numbered from here on for the search: behind usual ids, and away from round or extreme ones.
FREE_IDS = 0x75D18E2B00000000

#: ``place`` holds the first window in its upper half and the number of windows in its lower one.
ROWS = "key long, content long, doc long, place long, state byte"


class Anchored(NamedTuple):
    """The windows of a block: ``starts``, their ``anchors`` and what stands there (``keys``)."""

    items: Rolling
    bounds: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray


def leftmost_min(values: np.ndarray, width: int) -> np.ndarray:
    """At i, the position of the first least value in values[i:i + width]; short at the end by width - 1."""
    have, at = 1, np.arange(len(values))
    while have < width:
        step = min(have, width - have)
        if len(values) <= step:
            return at[:0]
        left = values[:-step] <= values[step:]
        values, at = np.where(left, values[:-step], values[step:]), np.where(left, at[:-step], at[step:])
        have += step
    return at


def _settle_copies(key: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray, every: bool) -> np.ndarray:
    """States of the rows of one block, those equal in key and content being copies.

    The earliest copy goes on for the others.  The same place met twice (a repeated row) is no copy.
    """
    both = mix(key + mix(content))
    order = np.argsort(both)
    same = both[order][1:] == both[order][:-1]
    state, member = np.zeros(len(both), np.int8), np.zeros(len(both), bool)
    member[order[1:][same]] = True
    member[order[:-1][same]] = True
    at = np.flatnonzero(member)
    if len(at):
        at = at[np.lexsort((start[at], doc[at], both[at]))]
        head = np.append(True, both[at][1:] != both[at][:-1])
        head_of = at[np.flatnonzero(head)[np.cumsum(head) - 1]]
        later = (doc[at] != doc[head_of]) | (start[at] != start[head_of])
        state[at[later]] = REPEATS
        if every:
            state[head_of[later]] = STANDS_FOR_COPIES
    return state


def _joined(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adjoining stretches of windows of one document made one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + n)[order]
    if not len(doc):
        return doc, start, end
    head = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])))
    return doc[head], start[head], np.maximum.reduceat(end, head) - start[head]


def _rows(key: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray, every: bool,
          windows: Callable[[np.ndarray], pa.Array] | None = None) -> pa.RecordBatch:
    state = _settle_copies(key, content, doc, start, every)
    # A later copy is needed no more, except that its document has to lose it.
    going, known = np.flatnonzero(state != REPEATS), state == REPEATS
    k_doc, k_start, k_n = _joined(doc[known], start[known], n[known])
    lone = mix(k_doc.astype(np.uint64) + mix(k_start.astype(np.uint64)))  # meets nothing, spreads evenly
    both = lambda a, b: np.concatenate([a[going], b])
    columns = {
        "key": both(key, lone).view(np.int64), "content": both(content, lone).view(np.int64), "doc": both(doc, k_doc),
        "place": both(start << 32 | n, k_start << 32 | k_n),
        "state": both(state, np.full(len(k_doc), REPEATS, np.int8)),
    }
    arrays = {name: pa.array(x) for name, x in columns.items()}
    if windows:
        arrays["windows"] = pa.concat_arrays([windows(going), pa.nulls(len(k_doc), pa.list_(pa.int64()))])
    return pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def _ranges(anchored: Callable[[Block], Anchored | None], width: int, every: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                if (found := anchored(block)) is None:
                    continue
                head = np.flatnonzero(np.append(True, found.anchors[1:] != found.anchors[:-1]))
                n, lo = np.diff(np.append(head, len(found.starts))), found.starts[head]
                text = np.searchsorted(found.bounds, lo, "right") - 1
                yield _rows(found.keys[head], found.items.of(lo, lo + n - 1 + width), ids[block.first_row + text],
                            lo - found.bounds[text], n, every)
    return run


def _pieces(anchored: Callable[[Block], Anchored | None], width: int, every: bool):
    size = min(PIECE, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                if (found := anchored(block)) is None:
                    continue
                places = batch.column(2).slice(block.first_row, block.n_texts)
                per_text = np.diff(places.offsets.to_numpy())
                places = places.flatten().to_numpy()
                lo, n = (places >> 32) + np.repeat(found.bounds[:-1], per_text), places & 0xFFFFFFFF
                each = np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                each = np.unique(each)  # of repeated rows
                if not len(each):
                    continue
                anchor = found.anchors[np.searchsorted(found.starts, each)]
                piece = (anchor - each) // size
                head = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])))
                lo, n = each[head], np.diff(np.append(head, len(each)))
                last = anchor[head] - piece[head] * size  # where the last window of a whole piece starts
                text = np.searchsorted(found.bounds, lo, "right") - 1
                windows = found.items.of(each, each + width).view(np.int64)

                def windows_of(rows: np.ndarray, head=head, n=n, windows=windows) -> pa.Array:
                    offsets = np.append(0, np.cumsum(n[rows]))
                    at = np.repeat(head[rows] - offsets[:-1], n[rows]) + np.arange(offsets[-1])
                    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(windows[at]))

                yield _rows(found.items.of(last, last - size + 1 + width), found.items.of(lo, lo + n - 1 + width),
                            ids[block.first_row + text], lo - found.bounds[text], n, every, windows_of)
    return run


def _elsewhere(every: bool) -> Column:
    """Is there an equal row at an earlier place (or at any other)?"""
    same = Window.partitionBy("key", "content").orderBy("doc", "place")
    start = F.struct("doc", F.shiftright("place", 32))
    other = F.first(start).over(same) != start
    if every:
        whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        other = other | (F.last(start).over(whole) != start)
    return other


def _meet(rows: DataFrame, every: bool) -> DataFrame:
    """Keep the rows that are repeated (``repeats``) or share their key with other content (``open``)."""
    by_key = Window.partitionBy("key")
    return (rows.withColumn("repeats", _elsewhere(every) | (F.col("state") != NEW))
            .withColumn("open", F.min("content").over(by_key) != F.max("content").over(by_key))
            .where("repeats OR open"))


def with_long_ids(docs: DataFrame) -> DataFrame:
    """``docs`` itself where that is so: a renamed column would keep later joins from sharing an exchange."""
    return docs if docs.schema["doc_id"].dataType == LongType() else docs.withColumn("doc_id", F.col("doc_id").cast("long"))


def repeated_windows(docs: DataFrame, anchored: Callable[[Block], Anchored | None], width: int, every: bool) -> DataFrame:
    """``docs`` (long ``doc_id``, ``text``, ``rest``) with ``places``: its stretches of repeated windows, null if none.

    With ``every``, all occurrences of a repeated window count; without, only those after the first by
    (doc_id, start).  Rows without an id are documents of their own, behind all others.  Rows that share an id
    are taken as copies of one row and don't repeat each other.
    """
    named = docs.where("doc_id IS NOT NULL")
    # Stored, as the texts are read several times and have to keep their numbers.
    nameless = stage(docs.where("doc_id IS NULL").select(
        (F.monotonically_increasing_id() + F.lit(FREE_IDS)).alias("doc_id"), "text", "rest"), "rows-without-id")
    if not nameless.isEmpty():
        marked = lambda rows, has_id: rows.select("doc_id", "text", F.struct("rest", F.lit(has_id).alias("has_id")).alias("rest"))
        found = _search(marked(named, True).union(marked(nameless, False)), anchored, width, every)
        return found.select(F.when(F.col("rest.has_id"), F.col("doc_id")).alias("doc_id"), "text", "places", "rest.rest")
    return _search(named, anchored, width, every)


def _search(named: DataFrame, anchored: Callable[[Block], Anchored | None], width: int, every: bool) -> DataFrame:
    """``repeated_windows`` of rows that all have an id."""
    # The first of equal rows still stands for its text in later passes, and so do all with ``every``.
    needed = F.col("open") if every else F.col("open") & ~F.col("repeats")
    ranges = stage(_meet(named.select("doc_id", "text").mapInArrow(_ranges(anchored, width, every), ROWS), every)
                   .select("doc", "place", "repeats", needed.alias("open")), "ranges")
    gather = lambda rows: rows.groupBy("doc").agg(F.collect_list("place").alias("places"))

    # This join takes all columns so that it shares the exchange of the texts with the last one.
    inside = (named.join(gather(ranges.where("open")), F.col("doc_id") == F.col("doc"))
              .select("doc_id", "text", "places", "rest"))
    pieces = _meet(inside.mapInArrow(_pieces(anchored, width, every), f"{ROWS}, windows array<long>"), every)
    one_by_one = F.transform("windows", lambda content, i: F.struct(
        content.alias("content"), (F.shiftleft(F.shiftright("place", 32) + i, 32) + 1).alias("place")))
    whole = F.array(F.struct("content", "place"))
    windows = (pieces.select("key", "doc", "repeats", F.explode(F.when(needed & F.col("windows").isNotNull(), one_by_one).otherwise(whole)).alias("w"))
               .select("key", "doc", "repeats", "w.content", "w.place")
               .withColumn("repeats", F.col("repeats") | _elsewhere(every)))
    found = gather(ranges.where("repeats").select("doc", "place").union(windows.where("repeats").select("doc", "place")))
    return named.join(found, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "places", "rest")
