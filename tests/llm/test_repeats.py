"""Removal of repeated text against brute force over every window."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from salesflow.llm.substring_dedup import reach_of, remove_repeated_passages, symbol_starts
from salesflow.llm.suffix_dedup import remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bytes_left(texts: list[str | None], width: int) -> list[bytes]:
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            window = data[i:i + width]
            if window in seen:
                gone[i:i + width] = [True] * width
            seen.add(window)
        out.append(bytes(b for b, g in zip(data, gone) if not g))
    return out


def words_left(texts: list[str | None], width: int) -> list[list[str]]:
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - width + 1):
            if counts[tuple(w[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append([x for x, g in zip(w, gone) if not g])
    return out


@pytest.mark.parametrize("width", [1, 20, 100])
def test_repeated_bytes_equal_brute_force(odd_docs, odd_texts, width):
    rows = {r["doc_id"]: r for r in remove_repeated_bytes(odd_docs, width).collect()}
    assert [bytes(rows[i]["kept"]) for i in range(len(odd_texts))] == bytes_left(odd_texts, width)
    for i, text in enumerate(odd_texts):
        assert rows[i]["n_bytes"] == len((text or "").encode())
        assert sum(s["end"] - s["start"] for s in rows[i]["removed"]) == rows[i]["n_bytes"] - len(rows[i]["kept"])


@pytest.mark.parametrize("width", [3, 9, 35])
def test_repeated_passages_equal_brute_force(odd_docs, odd_texts, width):
    rows = {r["doc_id"]: r for r in remove_repeated_passages(odd_docs, width).collect()}
    assert [WORD.findall(rows[i]["text"] or "") for i in range(len(odd_texts))] == words_left(odd_texts, width)
    assert rows[0]["text"] is None


def test_repeated_rows_are_one_document_and_rows_without_id_are_searched(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in remove_repeated_passages(docs).collect()] == [0, 0]
    assert {bytes(r["kept"]) for r in remove_repeated_bytes(docs).collect()} == {text.encode()}

    other = text.replace("w", "v")
    docs = docs.union(spark.createDataFrame([(None, text), (None, other), (None, other)], docs.schema))
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_passages(docs).collect()) == [(0, 50)] * 3 + [(1, 50)] * 2
    assert sorted((r["doc_id"] or 0, bytes(r["kept"])) for r in remove_repeated_bytes(docs).collect()) == [
        (0, b""), (0, b""), (0, other.encode()), (1, text.encode()), (1, text.encode())]


def test_passages_beside_runs_of_different_length_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    texts = []
    for i in range(150):
        # Made-up tables and rulers: runs of a word or of a group of words reach into the passage.
        before, after = (["x", "| 0", "a b c", "- - = ="][k] for k in rng.integers(0, 4, 2))
        shared = " ".join(f"p{i}w{k}" for k in range(rng.integers(5, 30)))
        for copy in range(2):
            n, m = rng.integers(10, 40, 2)
            texts.append(" ".join([f"head{i}.{copy}", *[before] * n, shared, *[after] * m, f"tail{i}.{copy}"]))
    texts += [" ".join(["x"] * n + [f"s{k}" for k in range(20)]) for n in (20, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert [WORD.findall(rows[i]) for i in range(len(texts))] == words_left(texts, 35)


@pytest.mark.parametrize("rounds", [1, 2, 3])
def test_symbol_borders_depend_on_the_words_in_reach_alone(rounds):
    reach, rng, seen = reach_of(rounds), np.random.default_rng(4), {}
    for n_words in (2, 3, 5) * 40:
        words = np.repeat(rng.integers(1, n_words + 1, 400), rng.integers(1, 4, 400)).astype(np.uint64)
        words = np.concatenate([words, np.tile(words[:rng.integers(1, 6)], 20), words[:200]])
        starts = set(symbol_starts(words, np.array([0, len(words)]), rounds).tolist())
        for i in range(reach, len(words) - reach):
            around = words[i - reach:i + reach].tobytes()
            assert seen.setdefault(around, i in starts) == (i in starts)


def test_equal_passages_have_equal_symbols_inside():
    rng = np.random.default_rng(3)
    shared = rng.integers(1, 6, 400).astype(np.uint64)
    borders = []
    for seed in (1, 2):
        around = np.random.default_rng(seed).integers(1, 6, 50).astype(np.uint64)
        words = np.concatenate([around, shared, around])
        starts = symbol_starts(words, np.array([0, len(words)])) - 50
        borders.append(set(starts[(starts >= 40) & (starts < 360)].tolist()))
    assert borders[0] == borders[1] and len(borders[0]) < 320
