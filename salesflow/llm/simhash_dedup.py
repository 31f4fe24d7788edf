"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is out of the question, so they meet at anchors.  The anchors are the code
words of the Hamming code of length 31, laid over each half of the fingerprint.  That code covers the
space with radius 1: every half lies within one bit of exactly one anchor, its *home*.  If two
fingerprints differ in at most 2 bits, one of their halves differs in at most 1, and so the home of the
one is within 1 + 1 bits of the other.  Every fingerprint is therefore copied to all anchors within 2
bits (16 at most for each half) and compared there with those at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.components import connected_components
from salesflow.storage import stage

SEED = 42
_BYTE_LANES = np.uint64(0x0101010101010101)
#: Bits 0-30 of a half carry the code; bit i has the number i + 1, and a code word's numbers cancel out.
_CODE_BITS = 31


def _shingle_hashes(text: str, width: int) -> list[int]:
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return []
    joined, hash_of = b" ".join(words), xxhash.xxh64_intdigest
    ends, at = [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-1])]
    return [hash_of(joined[a:b], SEED) for a, b in zip(starts, ends[min(width, len(words)) - 1:])]


def _majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    counts = np.zeros((8, 8), np.int64)
    cuts = np.arange(0, len(hashes), 255)  # a byte lane holds up to 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LANES, cuts)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a text without words has fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                hashes = _shingle_hashes(text.as_py() or "", shingle_words)
                found.append(_majority_bits(np.array(hashes, np.uint64)) if hashes else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    slim = docs.select("doc_id", "text")
    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each 31-bit number, the anchor at home and all anchors within 2 bits (repeats possible)."""
    number = np.zeros(len(half), np.int64)
    for i in range(_CODE_BITS):
        number ^= np.where((half >> i) & 1, i + 1, 0)
    flip = lambda n: np.where(n > 0, np.int64(1) << np.maximum(n - 1, 0), 0)
    home = half ^ flip(number)
    visited = [home]
    for i in range(1, _CODE_BITS + 1):  # two bits whose numbers together give the word's own
        other = number ^ i
        visited.append(np.where((number > 0) & (i < other), half ^ flip(np.full_like(half, i)) ^ flip(other), home))
    return home, np.stack(visited, 1)


def _deal_to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 1 << 15):
            part = prints[at:at + (1 << 15)]
            for side in (0, 1):
                home, visited = _anchors((part >> (32 * side)) & ((1 << _CODE_BITS) - 1))
                order = np.sort(visited, 1)
                new = np.append(np.ones((len(part), 1), bool), order[:, 1:] != order[:, :-1], 1)
                row, column = np.nonzero(new)
                anchor = order[row, column]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor * 2 + side), pa.array(part[row]), pa.array(anchor == home[row])],
                    ["anchor", "fingerprint", "home"])


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` (0 to 3) bits.

    3 differing bits also leave a half with at most one, so the same anchors serve them.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors of this code find up to 3 differing bits")
    dealt = prints.select("fingerprint").distinct().mapInArrow(
        _deal_to_anchors, "anchor long, fingerprint long, home boolean")
    home = dealt.where("home").select("anchor", F.col("fingerprint").alias("a"))
    visitor = dealt.select("anchor", F.col("fingerprint").alias("b"))
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Spark sizes both sides by the few bytes of the stored fingerprints and would broadcast all their copies.
    return (home.join(visitor.hint("merge"), "anchor").where(near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``max_bits`` bits, the row's own included.  Equal fingerprints stand for each other, so copies are
    never paired up.  Null, empty and blank texts have fingerprint 0 and are linked like any others.
    Rows may share an id; a null id gets its group's smallest id, or null if there is none.  Other
    columns are ignored, and an empty table gives an empty table.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    groups = connected_components(close_fingerprints(prints, max_bits).select("a", "b"))
    # The smallest id of each fingerprint first, then of each component: no group of rows is gathered.
    classes = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
               .join(groups, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    # Merged, as equal fingerprints are stored in far fewer bytes than a broadcast of their rows takes.
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (as hex digits) and group of near duplicates of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
