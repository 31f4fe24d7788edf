"""Filter interactions against applying the filters one by one, in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from salesflow.llm.filter_audit import audit_filters, count_failures

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, labels):
    failing = {}
    for k, (doc, text, _) in enumerate(rows):
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)}
        failing[k] = {f for f, failed in fails.items() if failed}
    found, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        for order in permutations("ABCDE"):
            left = {k for k, row in enumerate(rows) if (row[2] or "") == part}
            whole = set(left)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in failing[k]}
                left -= gone
                known = [labels.get(rows[k][0], (0, 0)) for k in gone]
                shapley[part, f] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in failing[k] for k in whole) - len(gone), sum(failing[k] == {f} for k in whole),
                    sum(good for good, _ in known), sum(toxic for _, toxic in known)]
    return {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in found.items()}


@pytest.mark.parametrize("times", [1, 2])
def test_every_order_equals_filters_applied_one_by_one(spark, odd_docs, odd_texts, times):
    long, many = " ".join(f"w{i}" for i in range(210)), " ".join(f"w{i % 90}" for i in range(230))
    texts = [*odd_texts, long, long, f"{long} #", f"{long} #", many, many.upper(), f"{many} |", long.upper(), "", None, long]
    rows = [(i, t, [None, "", "en", "de"][i % 4]) for i, t in enumerate(texts)] * times + [(None, long, "en"), (None, "x", "en")]
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, len(texts), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).selectExpr("*", "1 AS n", "2 AS good")
    known = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in labels.items()] * times, "doc_id long, quality int, toxic int")
    found = audit_filters(count_failures(docs, known), "ABCDE").collect()
    expected = brute_force(rows, labels)
    assert len(found) == len(expected)
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] for r in found} == expected
    assert audit_filters(count_failures(docs.limit(0), known), "ABCDE").count() == 0
