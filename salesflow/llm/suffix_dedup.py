"""Remove long byte strings that already occurred, by a depth-limited radix sort of suffixes.

Two documents share a passage of at least ``width`` bytes exactly where two suffixes agree in their
first ``width`` bytes, so suffixes need ordering only to that depth.  The sort goes digit by digit, the
most significant first, and a suffix leaves it as soon as nothing else has its digits:

* the first digit of a suffix is the least (by hash) of the 24-byte strings in its first ``width`` bytes.
  Neighbouring suffixes mostly share it, so a whole range of them is dealt out as one row;
* the second digit is most of the ``width`` bytes, dealt out for a few neighbouring suffixes at a time;
* only suffixes that still have company are ordered one by one, by all their ``width`` bytes.

Groups that are equal at full depth are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.repeats import Anchored, leftmost_min, repeated_windows, with_long_ids
from salesflow.llm.textblocks import Block, window_starts

DIGIT_BYTES = 24


def _first_digits(width: int):
    digit = min(DIGIT_BYTES, width)

    def anchored(block: Block) -> Anchored | None:
        starts = window_starts(block.bounds, width)
        if not len(starts):
            return None
        items, begin = block.byte_hashes(), np.arange(len(block.data) - digit + 1)
        strings = items.of(begin, begin + digit)
        anchors = leftmost_min(strings, width - digit + 1)[starts]
        return Anchored(items, block.bounds, starts, anchors, strings[anchors])
    return anchored


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kept, sizes, spans = batch.column(0), [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                sizes.append(len(data))
                if not places.is_valid:
                    kept.append(data)
                    spans.append([])
                    continue
                places = np.sort(places.values.to_numpy())
                lo = places >> 32
                hi = np.maximum.accumulate(lo + (places & 0xFFFFFFFF) - 1 + width)
                head = np.flatnonzero(np.append(True, lo[1:] > hi[:-1]))
                lo, hi = lo[head], np.append(hi[head[1:] - 1], hi[-1])
                edges = [0, *np.stack([lo, hi], 1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in zip(lo.tolist(), hi.tolist())])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_bytes", "kept", "removed"])
    return run


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and a smaller position.  Returns ``doc_id``,
    ``n_bytes`` of the UTF-8 text, ``kept`` (the remaining bytes; a cut can split a character) and
    ``removed`` (maximal removed spans as [start, end) in bytes).  ``doc_id`` must be an integer; other
    columns are ignored.  A null text is empty.  Rows without an id come after all others; rows that
    share an id are taken as copies of one row and get the same result.  An empty table gives an empty table.
    """
    docs = with_long_ids(docs).select("doc_id", "text", F.lit(True).alias("rest"))
    found = repeated_windows(docs, _first_digits(width), width, every=False)
    return found.mapInArrow(
        _cut(width), "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")


def repeated_bytes_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occurred earlier are removed."""
    cut = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
