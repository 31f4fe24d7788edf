"""Repairs against a search through all edits, written with plain costs and strings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from salesflow.llm.chat_repair import SEGMENT_ROWS, Conversation, repair_conversations, repaired_messages

WORD = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(rows):
    """Cost, edits and messages of the best repair, by comparing whole edit strings."""
    faults, seen = [], set()
    for role, text in rows:
        filled = WORD.findall(text)
        faults.append("blank" if not filled else "duplicate" if (role, text) in seen else "truncated" if filled[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        moves = [(3, "I", {"u": "user", "a": "assistant"}[r], "", i, r) for r in follows[last] if r != "s"] if inserted < 3 else []
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            extra = 3 * (fault == "truncated")
            moves.append((4, "D", None, None, i + 1, last))
            if fault in ("", "truncated"):
                if role[:1] and role[:1] in follows[last]:
                    moves.append((extra, "K", role, text, i + 1, role[:1]))
                moves += [(3 + extra, "R", {"u": "user", "a": "assistant"}[r], text, i + 1, r) for r in follows[last] if r != "s"]
        for cost, letter, role, text, at, state in moves:
            rest = best(at, state, inserted + 1 if letter == "I" else 0)
            if rest is not None:
                options.append((cost + rest[0], letter + rest[1], ((role, text), *rest[2]) if role is not None else rest[2]))
        return min(options, key=lambda o: o[:2]) if options else None
    return faults, best(0, "", 0)


def made_up(rng, n):
    """A made-up chat with every kind of fault."""
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", " ", "u"]
    return [(rng.choice(roles[:rng.choice([3, 5, 9])]), rng.choice(["Yes.", "No!", "Well", " ", "", "Why? \n", f"{rng.random()}."])) for _ in range(n)]


def test_repairs_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(4)
    for k in range(600):
        rows = made_up(rng, rng.randint(0, 9) if k % 20 else rng.choice([SEGMENT_ROWS, SEGMENT_ROWS + 1, 3 * SEGMENT_ROWS + 5]))
        chat = Conversation()
        for role, text in rows:
            chat.add(None, role, text)
        gaps, blank, duplicate, truncated, illegal, cost, audit, digest = chat.result()
        faults, (least, edits, messages) = cheapest(rows)
        assert (cost, audit) == (least, edits), rows
        assert digest == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in messages).encode()).hexdigest()
        assert [blank, duplicate, truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert gaps == 0


def test_conversations_are_repaired_in_order_of_their_turns(spark):
    rng = random.Random(8)
    rows = [(conv, turn, role, text, "x") for conv in range(40) for turn, (role, text) in enumerate(made_up(rng, rng.randint(1, 70)))]
    rows += [(50, 3, "user", "Late.", "x"), (50, None, "user", "First?", "x"), (50, 9, "assistant", "End.", "x"), (50, 9, "assistant", "End.", "x"),
             (51, 4, None, None, "x"), (None, 1, "assistant", None, "x"), (None, 2, None, "Yes.", "x")]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string").repartition(5)
    repairs = repair_conversations(messages)
    found = {r["conv_id"]: r for r in repairs.collect()}
    chats = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if role is not None or text is not None:
            chats[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(found) == {*chats, 51}
    sound = defaultdict(list)
    for r in sorted(repaired_messages(messages, repairs).collect(), key=lambda r: r["position"]):
        sound[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    for conv, chat in chats.items():
        _, (cost, audit, kept) = cheapest([row[1:] for row in sorted(chat)])
        assert (found[conv]["cost"], found[conv]["audit"]) == (cost, audit)
        assert sound[conv] == [f"{r}:{t}" for r, t in kept]
        assert found[conv]["repaired_sha256"] == hashlib.sha256("\n".join(sound[conv]).encode()).hexdigest()
    assert found[50]["gaps"] == 5 and found[50]["duplicate"] == 1
    assert tuple(found[51])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(messages.limit(0)).count() == 0
