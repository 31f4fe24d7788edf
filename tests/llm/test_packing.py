"""Packed sequences against the tokens of every text, and their limits."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesflow.llm.packing import Example, Limits, Packer, WordTokens, default_vocabulary, pack_examples

ODD = ("İstanbul ΣΑΣ don't it's x's 12 ab12 a b \x1c ﬁ <|endoftext|> a<|endoftext|>b ́ x\0y ..., 'S 'll ll. ß Éa 日本語 👍🏽 a.b .a")


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return default_vocabulary()


@pytest.fixture(scope="module")
def tokens_of(vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_tokens_of_words_are_the_tokens_of_the_text(vocabulary, tokens_of, odd_texts):
    with open(vocabulary, encoding="utf-8") as file:
        words = WordTokens(file.read())
    for text in [*odd_texts, ODD, ODD.replace(" ", "\n\t"), ODD.upper()]:
        assert np.frombuffer(words.encode(text or ""), "<u4").tolist() == tokens_of(text)


@pytest.mark.parametrize("limits", [Limits(64, 64, 64), Limits(64, 3, 64), Limits(64, 5, 20), Limits(7, 1, 7)])
def test_every_limit_holds_and_no_token_is_lost(limits):
    rng = random.Random(3)
    lengths = [rng.choice([1, 2, 5, 30, 63, 64, 65, 400]) for _ in range(700)]
    examples = [Example(i, np.arange(n, dtype="<u4"), n // 3, n) for i, n in enumerate(lengths)]
    found, full = defaultdict(list), 0
    for pieces in Packer(limits).sequences(iter(examples)):
        total = sum(p.tokens for p in pieces)
        assert len(pieces) <= limits.segments and total <= limits.tokens
        assert sum(p.loss(p.tokens) for p in pieces) <= limits.loss_tokens
        assert total == limits.tokens or total & (total - 1) == 0
        full += total == limits.tokens
        for p in pieces:
            found[p.doc] += p.ids[p.start:].tolist()
    assert {i: sorted(ids) for i, ids in found.items()} == {i: list(range(n)) for i, n in enumerate(lengths)}
    assert full or limits.loss_tokens < limits.tokens


def test_rows_of_odd_texts_are_packed_whole(spark, vocabulary, tokens_of, odd_docs, odd_texts):
    docs = odd_docs.union(odd_docs).selectExpr("*", "'x' AS start", "'y' AS ids")
    rows = pack_examples(docs, Limits(256, 512, 256)).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == r["loss_tokens"] == len(r["ids"]) // 4
    for i, text in enumerate(odd_texts):
        ids = [*tokens_of(text), 2]
        covered = sorted(pieces[i])
        assert all(part == ids[start:start + len(part)] for start, part in covered)
        assert sorted(k for start, part in covered for k in range(start, start + len(part))) == sorted([*range(len(ids))] * 2)
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert pack_examples(docs.limit(0)).count() == 0


def test_prompts_bear_no_loss(spark, vocabulary, tokens_of):
    # Made-up instruction data.
    rows = [(1, "say hello", "hello there"), (2, None, "alone"), (3, "only a question", None)]
    found = Counter()
    for r in pack_examples(spark.createDataFrame(rows, "doc_id int, prompt string, text string")).collect():
        found[r["doc_id"]] += r["loss_tokens"]
    assert found == {i: len(tokens_of(text)) + 1 for i, _, text in rows}
