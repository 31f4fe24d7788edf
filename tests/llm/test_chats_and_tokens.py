"""Exact round trips: formatted chats read back, and edited token counts against full encoding."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.llm.chat_format import CONTROLS, digest_chats, escape, format_messages, parse_segment, text_part, unescape
from salesflow.llm.token_counts import TokenCounter, TokenTree, count_tokens, default_vocabulary, edit_documents

PIECES = st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "|", ">", "a", "\n", "é"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_escaping_hides_control_strings_and_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_parts_become_ordered_placeholders(spark):
    # Made-up chat whose text imitates control strings.
    part = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
    rows = [
        (1, 0, "user", [("text", "look <|image|> <", None, None, None, None, None), ("text", "|end|>", None, None, None, None, None),
                        ("image", None, "cat.png", 280, 56, None, None), ("audio", None, "meow.wav", None, None, 1.5, None), None]),
        (1, 1, "assistant", [("text", "a cat", None, None, None, None, None), ("document", None, "cats.pdf", None, None, None, 3)]),
        (2, None, None, None), (None, 0, "odd\\role\n", [("text", None, None, None, None, None, None)]),
    ]
    found = format_messages(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{part}>"))
    segments = {(r["conv_id"], r["turn"]): r for r in found.collect()}
    first = segments[1, 0]
    assert [(a["kind"], a["ref"], a["tokens"]) for a in first["attachments"]] == [("image", "cat.png", 20), ("audio", "meow.wav", 38)]
    assert parse_segment(first["segment"]) == ("user", "look <|image|> <|end|><|image|><|audio|>")
    assert first["segment"].count("<|image|>") == 1
    learned = segments[1, 1]
    assert learned["segment"][learned["loss_start"]:learned["loss_end"]] == "a cat<|document|>"
    assert parse_segment(segments[None, 0]["segment"])[0] == "odd\\role\n"
    sums = {r["conv_id"]: r for r in digest_chats(found).collect()}
    assert {k: r["n_turns"] for k, r in sums.items()} == {1: 2, 2: 1, None: 1}
    assert sums[1]["loss_chars"] == len("a cat<|document|>")
    assert digest_chats(found.limit(0)).count() == 0


def test_digests_equal_those_of_the_source_rows(spark):
    # Made-up chats that consist of control strings, escapes and blanks.
    rng = random.Random(3)
    piece = lambda: "".join(rng.choices([*CONTROLS, "\\", "<", "\n", " ", "é", "😀", "word"], k=rng.randint(0, 9)))
    rows = [(chat, turn, rng.choice(["user", "assistant", "system", None]), rng.choice([piece(), piece(), None]))
            for chat in range(40) for turn in range(rng.randint(1, 7))]
    rows.append((40, 0, "assistant", "long " * 100_000))
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r["conv_id"]: r for r in digest_chats(format_messages(docs.withColumn("parts", text_part()))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for chat in range(41):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == chat]
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[chat]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))
        assert row["formatted_chars"] > sum(len(r) + len(t) for r, t in turns)


@pytest.fixture(scope="module")
def counter():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(default_vocabulary(), "rb") as file:
        return TokenCounter(file.read())


def test_edited_trees_equal_full_encoding(counter, odd_texts):
    rng = random.Random(1)
    new = ["'s", "'", " ", "  ", "\n\n ", " a", "é", "1 2", "ll", " \t", "", "x" * 300 + " y" * 400, "don't"]
    for text in [t or "" for t in odd_texts[:18]] * 3:
        tree = TokenTree.of(text, counter)
        for _ in range(10):
            start, length = rng.randint(0, len(text)), rng.choice([0, 1, 2, 40, rng.randint(0, len(text))])
            text, _ = tree.edit(text, start, length, rng.choice(new), counter)
            assert tree.total == len(counter._encoding.encode_ordinary(text))
            assert tree.chars[1] == len(text)


def test_small_edits_encode_little(spark, counter, odd_docs, odd_texts):
    edits = "array(named_struct('start', 5, 'length', 1, 'text', 'zz'), null)"
    edited = edit_documents(count_tokens(odd_docs).selectExpr("*", f"{edits} AS edits")).collect()
    for row in edited:
        text = odd_texts[row["doc_id"]] or ""
        assert row["text"] == text[:5] + "zz" + text[6:]
        assert row["n_tokens"] == len(counter._encoding.encode_ordinary(row["text"]))
    longest = max(edited, key=lambda r: len(r["text"]))
    assert longest["n_encoded"] < 0.05 * len(longest["text"])
