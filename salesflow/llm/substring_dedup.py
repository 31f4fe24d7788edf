"""Remove word passages that occur more than once, found by recompression.

Recompression shortens a sequence in rounds.  A round first names each run of one symbol, then each
pair of neighbours whose first symbol is a *left* and whose second is a *right* symbol.  Names are
hashes of what they stand for, so all tasks of a Spark job give the same name to the same stretch
without exchanging a table of names.

A run can reach out of a passage and be longer in one copy than in another.  So recompression is
restricted: only symbols of up to 1, 2, 4 ... words take part in a round, and a longer run stays as it is.
Whether a symbol begins at a word is then decided by a fixed number of words on either side (``reach_of``),
whatever stands beyond them, and equal passages have equal symbols except near their ends.

Every window of ``width`` words is anchored at one of the symbol borders in its interior, the least by
hash of the words that decided it.  Shared symbol borders reveal repeats, and the text around them verifies
them (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.repeats import Anchored, leftmost_min, repeated_windows, with_long_ids
from salesflow.llm.textblocks import SPACE_SEPARATED, Block, Rolling, blocks, covered, mix

#: A third round would be decided by 14 words on either side, which leaves few places for an anchor in 35 words.
ROUNDS = 2
NO_BORDER = np.uint64(2**64 - 1)


def reach_of(rounds: int) -> int:
    """Words on either side that decide a symbol border after some rounds.

    Each of the two steps of a round looks at one more symbol of up to 2**round words.
    """
    return 2 * (2**rounds - 1)


def symbol_starts(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Positions at which a symbol begins after some rounds; texts are compressed apart.

    A run pairs up with itself only as a whole, so its inner words are no borders.
    """
    names, starts = words, np.arange(len(words))
    breaks = np.zeros(len(words) + 1, bool)
    breaks[bounds] = True
    for turn in range(rounds):
        if len(names) < 2:
            break
        short = np.diff(starts, append=len(words)) <= 2**turn
        joins = ~breaks[starts[1:]] & short[1:] & short[:-1] & (names[1:] == names[:-1])
        if joins.any():
            head = np.flatnonzero(np.append(True, ~joins))
            length = np.diff(np.append(head, len(names))).astype(np.uint64)
            names = np.where(length > 1, mix(names[head] + length * np.uint64(0xC2B2AE3D27D4EB4F)), names[head])
            starts = starts[head]
            short = np.diff(starts, append=len(words)) <= 2**turn
        side = (mix(names + np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
        pairs = np.flatnonzero(~breaks[starts[1:]] & short[1:] & short[:-1] & ~side[:-1] & side[1:])
        names = names.copy()
        names[pairs] = mix(names[pairs] * np.uint64(3) + mix(names[pairs + 1]))
        stay = np.ones(len(names), bool)
        stay[pairs + 1] = False
        names, starts = names[stay], starts[stay]
    return starts


def _anchored_at_symbols(width: int):
    reach = min(reach_of(ROUNDS), (width - 1) // 2)
    rounds = max(r for r in range(ROUNDS + 1) if reach_of(r) <= reach)

    def anchored(block: Block) -> Anchored | None:
        block.find_words(SPACE_SEPARATED)
        starts = block.window_starts(width)
        if not len(starts):
            return None
        words = block.word_hashes()
        items, values = Rolling(words, "words"), np.full(len(words), NO_BORDER)
        border = symbol_starts(words, block.word_bounds, rounds)
        border = border[(border >= reach) & (border + reach <= len(words))]
        values[border] = items.of(border - reach, border + reach)
        anchors = leftmost_min(values, width - 2 * reach + 1)[starts + reach]
        keys = values[anchors]
        bare = keys == NO_BORDER  # a run all through the middle: such a window is anchored at its own start
        anchors[bare], keys[bare] = starts[bare], items.of(starts[bare], starts[bare] + width)
        return Anchored(items, block.word_bounds, starts, anchors, keys)
    return anchored


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows = slice(block.first_row, block.first_row + block.n_texts)
                block.find_words(SPACE_SEPARATED)
                n_words = np.diff(block.word_bounds)
                removed = np.zeros(block.n_texts, np.int64)
                kept = batch.column(1)[rows].to_pylist()
                for i, places in enumerate(batch.column(2)[rows]):
                    if not places.is_valid:
                        continue
                    first, n = block.word_bounds[i], int(n_words[i])
                    places = places.values.to_numpy()
                    gone = covered(places >> 32, (places & 0xFFFFFFFF) - 1 + width, n)
                    removed[i] = gone.sum()
                    # A removed run takes the white space behind it along, so kept words stay apart.
                    edge = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
                    begin = np.append(block.starts[first:first + n], block.bounds[i + 1])
                    cuts = np.stack([begin[:n][edge[:-1] == 1], begin[edge == -1]], 1).ravel().tolist()
                    edges = [block.bounds[i], *cuts, block.bounds[i + 1]]
                    kept[i] = b"".join(block.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kept, pa.string()), batch.column(3)[rows], pa.array(n_words), pa.array(removed)],
                    ["text", "rest", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once.

    All occurrences go, the first included; windows are judged on the input.  Returns the columns of
    ``docs`` with ``text`` cut, ``n_words`` of the input and ``n_removed`` (columns of these two names are
    replaced).  ``doc_id`` must be an integer.  A null text has no words and stays null.  Rows without
    an id are documents of their own; rows that share an id are taken as copies of one row, which don't
    repeat each other.  An empty table gives an empty table.
    """
    if width < 3:
        raise ValueError("a passage has three words or more")
    added = ("n_words", "n_removed")
    others = [c for c in docs.columns if c != "text" and c not in added]
    slim = with_long_ids(docs.withColumn("rest", F.struct(*others))).select("doc_id", "text", "rest")
    found = repeated_windows(slim, _anchored_at_symbols(width), width, every=True)
    rest = slim.schema["rest"].dataType.simpleString()
    cut = found.mapInArrow(_cut(width), f"text string, rest {rest}, n_words long, n_removed long")
    return cut.select(*(c if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns if c not in added), *added)


def repeated_passages_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur elsewhere are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
