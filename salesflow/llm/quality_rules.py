"""Quality rules: drop documents that mostly repeat themselves.

Rolling hashes find the n-grams of several lengths and the lines that occur earlier in the same text;
a text is rejected when too many of its characters lie inside such repeats, when it is very short, or
when symbols crowd out its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesflow.llm.textblocks import SPACE_SEPARATED, Block, Rolling, blocks, byte_class, covered

#: Largest share of characters that may lie in n-grams seen earlier in the text, by n-gram length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines seen earlier in the text.
LINE_LIMIT = 0.20
#: Most symbols per word.
SYMBOL_LIMIT = 0.10
MIN_WORDS = 10
#: Largest percentage of words inside 5-word windows that occur twice or more.
REPEAT_WORDS_PERCENT = 20

SYMBOLS = byte_class([(ord(c), ord(c)) for c in "#*$%&|<>"])

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, dup_line_share double, dup_ngram_share double")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more, and did it occur earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def _measure(block: Block, limits: dict[int, float]) -> dict[str, np.ndarray]:
    block.find_words(SPACE_SEPARATED)
    n, words = block.n_texts, np.diff(block.word_bounds)
    in_word = SPACE_SEPARATED[block.data] & ((block.data & 0xC0) != 0x80)
    chars_before = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(in_word, out=chars_before[1:])
    word_chars = chars_before[block.ends] - chars_before[block.starts]
    chars = chars_before[block.bounds[1:]] - chars_before[block.bounds[:-1]]
    total = np.maximum(chars, 1)
    hashes = block.byte_hashes()
    text = block.text_of_word
    salt = text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)  # one text's keys never meet another's

    breaks = np.flatnonzero(block.data == 0x0A)
    line_start = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    line_start = line_start[line_start < len(block.data)]
    line_end = np.append(line_start[1:], len(block.data))
    line_end -= (line_end > line_start) & (block.data[line_end - 1] == 0x0A) if len(line_end) else 0
    line_text = np.searchsorted(block.bounds, line_start, "right") - 1
    filled = np.searchsorted(block.starts, line_end) > np.searchsorted(block.starts, line_start)
    line_start, line_end, line_text = line_start[filled], line_end[filled], line_text[filled]
    _, later = _repeats(hashes.of(line_start, line_end) + line_text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    line_chars = chars_before[line_end] - chars_before[line_start]
    n_dup_lines = np.bincount(line_text[later], minlength=n)
    line_share = np.bincount(line_text[later], weights=line_chars[later], minlength=n) / total

    rolling = Rolling(hashes.of(block.starts, block.ends), "words")
    n_repeat, worst, fails = np.zeros(n, np.int64), np.zeros(n), np.zeros(n, bool)
    at = block.window_starts(5)
    for width in sorted({5, *limits}):
        at = at[np.searchsorted(block.word_bounds, at, "right") == np.searchsorted(block.word_bounds, at + width - 1, "right")]
        again, later = _repeats(rolling.of(at, at + width) + salt[at])
        if width == 5:
            n_repeat = np.bincount(text[covered(at[again], 5, len(text))], minlength=n)
        if width in limits:
            inside = covered(at[later], width, len(text))
            share = np.bincount(text[inside], weights=word_chars[inside], minlength=n) / total
            worst, fails = np.maximum(worst, share), fails | (share > limits[width])
        at = at[again]  # a longer n-gram can only repeat where its beginning does
    n_symbols = block.per_text(SYMBOLS[block.data])
    base_failed = (words < MIN_WORDS) | (100 * n_repeat > REPEAT_WORDS_PERCENT * words)
    kept = ~(base_failed | fails | (line_share > LINE_LIMIT) | (n_symbols > SYMBOL_LIMIT * words))
    return {"n_words": words, "word_chars": chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat, "base_failed": base_failed, "kept": kept,
            "dup_line_share": line_share, "dup_ngram_share": worst}


def measure_repetition(docs: DataFrame, limits: dict[int, float] = NGRAM_LIMITS) -> DataFrame:
    """``docs`` with its measures of repetition and the verdict ``kept``; a single pass, no shuffle.

    Input columns with the name of a measure are replaced.  A null or empty text has no words and fails.
    Repeated rows are judged alike, and an empty table gives an empty table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = _measure(block, limits)
                own = batch.slice(block.first_row, block.n_texts)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *map(pa.array, found.values())], [*own.schema.names, *found])

    measures = StructType.fromDDL(SCHEMA)
    kept = docs.select(*(c for c in docs.columns if c not in measures.names))
    return kept.mapInArrow(run, StructType([*kept.schema, *measures]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return measure_repetition(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
