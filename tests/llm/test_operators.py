"""Quality rules, near duplicates, decontamination, licences, quality model and mixing on small rows."""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from salesflow.llm.components import connected_components
from salesflow.llm.decontamination import BenchmarkSuffixes, find_benchmark_text
from salesflow.llm.license_scan import NOTICES, scan_licenses
from salesflow.llm.mixing import MAX_COPIES, mix_sources, n_words, weighted_targets
from salesflow.llm.quality_model import score_quality
from salesflow.llm.quality_rules import LINE_LIMIT, NGRAM_LIMITS, SYMBOL_LIMIT, measure_repetition
from salesflow.llm.simhash_dedup import close_fingerprints, near_duplicate_groups
from salesflow.storage import stage

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures_equal_brute_force(odd_docs, odd_texts):
    rows = {r["doc_id"]: r for r in measure_repetition(odd_docs).collect()}
    for i, text in enumerate(odd_texts):
        words, seen, n_lines = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                n_lines += line in seen
                seen.add(line)
        counts = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        inside = {k for j in range(len(words) - 4) if counts[tuple(words[j:j + 5])] > 1 for k in range(j, j + 5)}
        row = rows[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), n_lines, len(inside))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_verdicts_equal_brute_force(spark, odd_texts):
    plain = odd_texts[-1].split()
    texts = [*odd_texts, "# | $5 & <b> *x* 100%", " ".join(plain[:40]) + " $ # *", " ".join(plain[:12]) + " ||| &&& <>"]
    texts += [" ".join([*plain[:n], *plain[100:107], *plain[n:60], *plain[100:107]]) for n in (5, 30)]
    texts += ["\n".join([" ".join(plain[i:i + 4]) for i in range(0, 40, 4)] + [" ".join(plain[:4])] * n) for n in (1, 2, 4)]
    rows = {r["doc_id"]: r for r in measure_repetition(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        total, fails, worst = max(1, sum(map(len, words))), False, 0
        for n, limit in NGRAM_LIMITS.items():
            seen, inside = set(), set()
            for j in range(len(words) - n + 1):
                gram = tuple(words[j:j + n])
                inside |= set(range(j, j + n)) if gram in seen else set()
                seen.add(gram)
            share = sum(len(words[k]) for k in inside) / total
            fails, worst = fails or share > limit, max(worst, share)
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        in_lines = sum(len("".join(WORD.findall(line))) for k, line in enumerate(lines) if line in lines[:k]) / total
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        row = rows[i]
        assert row["n_symbols"] == symbols
        assert (row["dup_ngram_share"], row["dup_line_share"]) == pytest.approx((worst, in_lines))
        assert row["kept"] == (not (row["base_failed"] or fails or in_lines > LINE_LIMIT or symbols > SYMBOL_LIMIT * len(words)))
    assert {r["kept"] for r in rows.values()} == {True, False}


def test_near_duplicate_groups_equal_brute_force(odd_docs, odd_texts):
    prints = []
    for text in odd_texts:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[j:j + 3]), 42) for j in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    rows = {r["doc_id"]: r for r in near_duplicate_groups(odd_docs).collect()}
    assert [rows[i]["fingerprint"] % 2**64 for i in range(len(prints))] == prints
    assert [rows[i]["component_id"] for i in range(len(prints))] == group


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_anchors_find_every_close_pair(spark, bits):
    import random
    rng = random.Random(bits)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (0, 1, 2, 3, 4, 5)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    found = close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bits)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
    assert {tuple(r) for r in found.collect()} == expected


def _uppermost_join(df) -> str:
    return next(line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line)


def test_copies_of_fingerprints_at_the_anchors_are_not_broadcast(spark):
    prints = stage(spark.range(500).select(F.xxhash64("id").alias("fingerprint")), "fingerprints")
    assert "SortMergeJoin" in _uppermost_join(close_fingerprints(prints))


def test_documents_are_not_broadcast_to_name_their_group(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("always the same text").alias("text"))
    assert "SortMergeJoin" in _uppermost_join(near_duplicate_groups(docs))


def test_components_of_a_long_chain_and_of_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert connected_components(chain.limit(0)).count() == 0


def test_benchmark_text_equals_brute_force(spark, odd_docs, odd_texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = odd_texts[8].split()
    items = [(1, " ".join(long[20:50]).upper()), (2, "tick, tock!"), (3, None), (4, " ".join(long[20:50])), (None, long[5]), (5, "-")]
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").lower())
        width = min(10, len(words))
        for j in range(len(words) - width + 1 if words else 0):
            windows[tuple(words[j:j + width])].add(item)
    rows = {r["doc_id"]: r for r in find_benchmark_text(odd_docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(odd_texts):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, found = set(), set()
        for width in (1, 2, 10):
            for j in range(len(words) - width + 1):
                if owners := windows.get(tuple(words[j:j + width])):
                    hit.update(range(j, j + width))
                    found |= owners
        assert {k for s in rows[i]["hits"] for k in range(s["start"], s["end"])} == hit
        assert rows[i]["items"] == sorted(str(x) for x in found if x is not None)
        assert rows[i]["n_words"] == len(words)


def test_licences_are_found_among_other_text(spark, odd_texts):
    filler = odd_texts[-1]
    rows = [(i, f"{filler[:100 * i]} x {notice.upper()} {filler[:50]}") for i, notice in enumerate(NOTICES.values())]
    rows += [(100, filler), (101, None), (102, "Released under"), (103, f"{NOTICES['MIT']} {NOTICES['ISC']}")]
    found = {(r["doc_id"], r["license"]) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {*enumerate(NOTICES), (103, "MIT"), (103, "ISC")}


def test_licences_are_found_by_the_texts_of_real_files(spark):
    gnu = ("# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} as "
           "published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.")
    texts = {
        'Copyright (c) 2020 Someone\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this '
        'software and associated documentation files (the "Software"), to deal\nin the Software without restriction': {"MIT"},
        "## License\nThis project is licensed under the MIT License - see the LICENSE file for details.": {"MIT"},
        gnu.format(":", "General Public License", ",", "3"): {"GPL-3.0"},
        gnu.format(";", "General Public License", ";", "2"): {"GPL-2.0"},
        gnu.format(";", "Lesser General Public License", ";", "2.1"): {"LGPL-2.1"},
        gnu.format(":", "Lesser General Public License", ",", "3"): {"LGPL-3.0"},
        gnu.format(":", "Affero General Public License", ",", "3"): {"AGPL-3.0"},
        " * This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": {"LGPL-3.0"},
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM": {"CC0-1.0"},
        " * you may not use this file except in compliance with the License.\n * SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "#!/bin/sh\n# SPDX-License-Identifier: ISC\nset -e": {"ISC"},
        "The SPDX license identifier of a file may be missing.": set(),
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/ for the terms.": {"CC-BY-NC-SA-4.0"},
        "The general public needs no license to read this program, which is free of charge.": set(),
    }
    found = defaultdict(set)
    for row in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[row["doc_id"]].add(row["license"])
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def _word_runs(text: str | None, n: int) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def test_licence_windows_equal_brute_force(spark, odd_docs, odd_texts):
    """Every window of every text against every notice, with notices cut out of the texts and partly spoilt."""
    long, shared = odd_texts[-1].split(), odd_texts[8].split()
    spoilt = [*long[200:212], "other", *long[213:240]]
    notices = {"whole": " ".join(long[100:130]), "spoilt": " ".join(spoilt), "shared": [" ".join(shared[35:60]), "tick tock"],
               "one": "É", "absent": "no such words here at all", "half": " ".join([*long[300:310], *shared[:10]])}
    expected = {}
    for name, some in notices.items():
        for notice in [some] if isinstance(some, str) else some:
            size = min(5, len(_word_runs(notice, 1)))
            wanted = _word_runs(notice, size)
            for doc, text in enumerate(odd_texts):
                runs, n = _word_runs(text, size), len(wanted)
                share = max((len(set(wanted) & set(runs[i:i + 2 * n])) / len(set(wanted)) for i in range(0, len(runs), n)), default=0)
                if share >= 0.8:
                    expected[doc, name] = max(share, expected.get((doc, name), 0))
    assert {name for _, name in expected} == {"whole", "spoilt", "shared", "one"}
    found = {(r["doc_id"], r["license"]): r["containment"] for r in scan_licenses(odd_docs, notices).collect()}
    assert found == pytest.approx(expected)
    assert scan_licenses(odd_docs.limit(0), notices).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(odd_docs, {"blank": "--"})


def test_licences_are_found_in_every_row_of_an_id(spark):
    words = NOTICES["ISC"].split()
    parts = [" ".join(words[:12]), " ".join(words[8:])]  # too little of the notice
    rows = [(i, text) for i in (1, None) for text in (*parts, NOTICES["ISC"], *parts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = scan_licenses(docs, {"ISC": NOTICES["ISC"]}).collect()
    assert {(r["doc_id"], r["license"], r["containment"]) for r in found} == {(1, "ISC", 1.0), (None, "ISC", 1.0)}


def test_quality_scores_agree_with_labels(spark, sf001):
    scored = score_quality(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet").join(scored, "doc_id")
    right, n = labels.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert n > 300 and right > 0.95


def test_targets_fill_up_and_copies_meet_them(spark):
    rows = [(i, "w " * (5 + i * 7919 % 60), f"s{min(i % 9, 4)}" if i % 50 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while True:
        level = (1.5 * sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > MAX_COPIES * sizes[s]}
        if not over:
            break
        target |= {s: MAX_COPIES * sizes[s] for s in over}
        free -= over
    target |= {s: level * weight[s] for s in free}
    mixed = mix_sources(docs).collect()
    taken = defaultdict(int)
    for r in mixed:
        assert 0 <= r["copies"] <= MAX_COPIES and r["target"] == pytest.approx(target[r["source"]])
        taken[r["source"]] += r["copies"] * r["size"]
    for s in order:
        assert taken[s] == pytest.approx(target[s], abs=70)
    assert sorted((r["doc_id"], r["copies"]) for r in mix_sources(docs.repartition(7)).collect()) == sorted(
        (r["doc_id"], r["copies"]) for r in mixed)


def test_word_counts_and_targets_of_odd_rows(spark, odd_docs, odd_texts):
    counted = {r["doc_id"]: r["n"] for r in odd_docs.select("doc_id", n_words().alias("n")).collect()}
    assert [counted[i] for i in range(len(odd_texts))] == [len(WORD.findall(t or "")) for t in odd_texts]
    empty = weighted_targets(spark.createDataFrame([("a", 0)], "source string, size long")).first()
    assert empty["target"] == 0


OPERATORS = {
    "quality rules": (measure_repetition, ["kept", "n_words"]),
    "quality model": (score_quality, ["score", "kept"]),
    "mix": (mix_sources, ["size", "copies"]),
    "benchmark text": (lambda d: find_benchmark_text(d, d.select(F.col("doc_id").alias("item_id"), "text")), ["hits", "items"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_repeated_rows_and_empty_tables(odd_docs, name):
    operator, added = OPERATORS[name]
    clashing = odd_docs.select("*", *(F.lit("mine").alias(c) for c in added), F.lit(1).alias("doc"), F.lit(2).alias("rest"))
    found = operator(clashing.union(clashing))
    assert all(found.columns.count(c) == 1 for c in added)
    assert {"doc", "rest"} <= set(found.columns)
    assert found.count() == 2 * odd_docs.count()
    assert operator(clashing.limit(0)).count() == 0


def test_what_is_sent_to_tasks_needs_no_package_there():
    packed = BenchmarkSuffixes([("a", "one two three"), ("b", None)], 10).packed()
    assert b"salesflow" not in pickle.dumps(packed)
    assert (BenchmarkSuffixes.unpacked(packed).rows == BenchmarkSuffixes([("a", "one two three")], 10).rows).all()
