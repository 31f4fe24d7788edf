"""Find licence notices in documents by MinHash over overlapping windows of the text.

Words are compared in lower case without punctuation.  Windows are twice as long as the notice looked for
and overlap by half, so that some window holds any occurrence whole.  A window and a notice are compared
where one of BANDS minimum hashes agrees.  A window that holds 80 % of a notice has a similarity of 0.36
or more with it, which BANDS bands of one row miss in less than one case in a million.  What they retrieve is then verified by the exact share of the notice's shingles in the window.

A notice of fewer than SHINGLE_WORDS words, such as the tag of a source file, is a single shingle of its own
length, which has to be there word for word.

A minimum can only agree where the window holds the very shingle that is the notice's minimum.  So the
scan first marks those shingles, and builds windows only around them.  All of it is DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.license_texts import LICENSE_TEXTS

SHINGLE_WORDS = 5
BANDS = 32
MIN_CONTAINMENT = 0.8
#: Notices are a list that someone keeps by hand; beyond this many they would need a join of their own.
MAX_NOTICES = 2000

#: One short notice for each of some licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-3.0": "This work is licensed under the {GNU General Public License, version 3}.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

#: All that is searched for: the short notices, standard headers and permission texts.
ALL_NOTICES = {name: [*filter(None, [NOTICES.get(name)]), *texts] for name, texts in LICENSE_TEXTS.items()}


def _shingles(text: Column, lengths: Iterable[int] = (SHINGLE_WORDS,)) -> Column:
    """Hashes of all runs of so many words, in order, one length after the other; shorter texts have none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    runs = lambda w, n: F.when(F.size(w) >= n, F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.xxhash64(
        *(F.element_at(w, (i + k).cast("int")) for k in range(n))))).otherwise(F.array().cast("array<bigint>"))
    # A single-element transform binds the words, so that they are split once.
    return F.flatten(F.transform(F.array(words), lambda w: F.concat(*(runs(w, n) for n in lengths))))


def _longest_shingles(text: Column) -> Column:
    """The shingles of each length that a text has, the longest first; as many lists as the longest has words."""
    return F.filter(F.array(*(_shingles(text, [n]) for n in range(SHINGLE_WORDS, 0, -1))), lambda s: F.size(s) > 0)


def _minima(shingles: str) -> Column:
    """For each band, the shingle whose hash is the least (with that hash)."""
    def least(band: int) -> Column:
        return F.array_min(F.transform(
            shingles, lambda s: F.struct(F.xxhash64(s, F.lit(band)).alias("hash"), s.alias("shingle"))))
    return F.array(*map(least, range(BANDS)))


def scan_licenses(docs: DataFrame, notices: dict[str, str | list[str]] = ALL_NOTICES) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``n_windows`` for every notice found in a document.

    A licence has one notice or several; what a notice has in braces (five words or more) must be there word
    for word.  ``containment`` is the largest share of a notice's shingles in one window, at least 0.8, and
    ``n_windows`` counts the windows of all notices.  A notice of fewer than five words must be there word for
    word; one without words is an error, and so are more than MAX_NOTICES.  Null or empty texts hold no notice.
    Rows that share an id are reported together; other columns are ignored, and an empty table gives an empty table.
    """
    texts = [(name, text) for name, some in notices.items() for text in ([some] if isinstance(some, str) else some)]
    if not 0 < len(texts) <= MAX_NOTICES:
        raise ValueError(f"between 1 and {MAX_NOTICES} notices can be searched for")
    spark = docs.sparkSession
    listed = [(i, name, text, re.findall(r"\{(.*?)\}", text)) for i, (name, text) in enumerate(texts)]
    known = (spark.createDataFrame(listed, "notice int, license string, text string, fixed array<string>")
             .withColumn("runs", _longest_shingles(F.col("text")))
             .select("notice", "license", F.size("runs").alias("words"), F.get("runs", F.lit(0)).alias("wanted"),
                     F.flatten(F.transform("fixed", lambda text: _shingles(text))).alias("fixed"))
             .select("*", F.size("wanted").alias("length"), _minima("wanted").alias("minima")))
    marks: dict[int, set[int]] = {}
    lengths = {SHINGLE_WORDS}
    for row in known.select("words", "length", "minima.shingle").collect():
        if not row["words"]:
            raise ValueError("a notice has no words")
        lengths.add(row["words"])
        marks.setdefault(row["length"], set()).update(row["shingle"])

    among = lambda s, some: s.isin(*sorted(some))
    every = set().union(*marks.values())
    marked = (docs.select("doc_id", _shingles(F.col("text"), sorted(lengths)).alias("shingles"))
              .where(F.exists("shingles", lambda s: among(s, every)))
              .withColumn("spots", F.filter(F.transform("shingles", lambda s, i: F.when(
                  among(s, every), F.struct(s.alias("shingle"), i.alias("at")))), lambda spot: spot.isNotNull())))
    # For a notice of n shingles, window w holds the 2 * n shingles from w * n on.
    windows = lambda n: F.transform(
        F.array_distinct(F.flatten(F.transform(
            F.transform(F.filter("spots", lambda spot: among(spot["shingle"], marks[n])), lambda spot: F.floor(spot["at"] / n)),
            lambda w: F.array(w, F.greatest(w - 1, F.lit(0)))))),
        lambda w: F.struct(F.lit(n).alias("length"), w.alias("window"), F.slice(
            "shingles", (w * n + 1).cast("int"), F.lit(2 * n)).alias("held")))
    around = (marked.select("doc_id", F.explode(F.concat(*map(windows, sorted(marks)))).alias("w"))
              .select("doc_id", "w.*").withColumn("signature", _minima("held")))
    bands = lambda minima: F.posexplode(F.transform(minima, lambda m: m["hash"])).alias("band", "hash")
    retrieved = (around.select("doc_id", "length", "window", "held", bands("signature"))
                 .join(F.broadcast(known.select("notice", "license", "length", "wanted", "fixed", bands("minima"))), ["length", "band", "hash"])
                 .where(F.size(F.array_except("fixed", "held")) == 0))
    share = F.size(F.array_intersect("wanted", "held")) / F.size(F.array_distinct("wanted"))
    # A window is retrieved by several bands, and rows that share an id have windows of the same number.
    return (retrieved.select("doc_id", "license", "notice", "window", share.alias("containment")).where(F.col("containment") >= MIN_CONTAINMENT)
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.count_distinct("notice", "window").alias("n_windows")))


def licenses_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
