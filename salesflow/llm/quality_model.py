"""A quality classifier that needs no labelled documents.

Several rough rules (*labellers*) each vote good or bad on a document, or abstain.  Where they overlap,
their agreement tells how far each can be trusted: expectation-maximisation estimates the accuracies
and, from them, how likely each document is good.  These posteriors then train a linear scorer on hashed
strings of three bytes, which judges every document from its text alone and generalises beyond the rules.

Rules and scorer read whole texts of all documents.  The driver only sees how often each combination of
votes occurs (3 to the number of rules at most) and the features of a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.llm.textblocks import SPACE_SEPARATED, Block, blocks, byte_class
from salesflow.storage import stage

#: Documents that the scorer is trained on, drawn by a hash of their id.
TRAINING_DOCS = 4000
FEATURES = 4096
EM_ROUNDS = 100

ABSTAIN, BAD, GOOD = 0, 1, 2

#: Rules that look for one defect: above the bound a document is bad, else they abstain.
DEFECTS = {
    "symbols per word": 0.15,
    "exclamation marks per word": 0.3,
    "share of capitals": 0.5,
    "separators per word": 0.2,
    "words equal to the one before": 0.2,
    "words without a letter": 0.3,
}
#: One rule looks at the whole: a share of plain, changing words below the first bound is bad, above the
#: second it is good.
PROSE_BOUNDS = 0.7, 0.9
N_LABELLERS = len(DEFECTS) + 1
#: Votes that each labeller is credited with before any are counted: right, wrong.
PRIOR_VOTES = 8.0, 2.0

_SYMBOLS = byte_class([(ord(c), ord(c)) for c in "#*$%&<>{}=\\~^"])
_LETTERS = byte_class([(0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
_CAPITALS, _EXCLAMATION, _SEPARATOR = byte_class([(0x41, 0x5A)]), byte_class([(0x21, 0x21)]), byte_class([(0x7C, 0x7C)])


def _repeated_words(block: Block) -> np.ndarray:
    """Flags of the words that equal the one before them in their text."""
    hashes, text = block.word_hashes(), block.text_of_word
    return np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))[:len(hashes)]


def _votes(block: Block) -> np.ndarray:
    """One number for each text, with a digit to the base 3 for each labeller."""
    block.find_words(SPACE_SEPARATED)
    words = np.maximum(np.diff(block.word_bounds), 1)
    count = lambda table: block.per_text(table[block.data])
    per_word = lambda flags: np.bincount(block.text_of_word[flags], minlength=block.n_texts) / words
    letters = np.concatenate([[0], np.cumsum(_LETTERS[block.data])])
    n_letters, again = letters[block.ends] - letters[block.starts], _repeated_words(block)
    measures = [count(_SYMBOLS) / words, count(_EXCLAMATION) / words, count(_CAPITALS) / np.maximum(count(_LETTERS), 1),
                count(_SEPARATOR) / words, per_word(again), per_word(n_letters == 0)]
    plain = per_word((n_letters >= block.ends - block.starts - 1) & (n_letters > 0) & ~again)
    bad, good = PROSE_BOUNDS
    code = np.where(plain < bad, BAD, np.where(plain > good, GOOD, ABSTAIN))
    for measure, bound in zip(measures, DEFECTS.values()):
        code = 3 * code + np.where(measure > bound, BAD, ABSTAIN)
    return np.where(np.diff(block.word_bounds) > 0, code, BAD * 3 ** (N_LABELLERS - 1))


def estimate_posteriors(codes: np.ndarray, counts: np.ndarray, n_labellers: int = N_LABELLERS) -> np.ndarray:
    """How likely a document with each combination of votes is good.

    A labeller that votes is right with a probability of its own, independently of the others; whether it
    votes says nothing.  Each round estimates these accuracies from the posteriors and then the
    posteriors from the accuracies.
    """
    votes = codes[:, None] // 3 ** np.arange(n_labellers)[::-1] % 3
    accuracy = np.full(n_labellers, PRIOR_VOTES[0] / sum(PRIOR_VOTES))
    for _ in range(EM_ROUNDS):
        weight = np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-np.clip(((votes == GOOD) * weight - (votes == BAD) * weight).sum(1), -50, 50)))
        right = (votes == GOOD) * good[:, None] + (votes == BAD) * (1 - good[:, None])
        accuracy = (((right * counts[:, None]).sum(0) + PRIOR_VOTES[0])
                    / (((votes != ABSTAIN) * counts[:, None]).sum(0) + sum(PRIOR_VOTES)))
    return good


def _feature_of_bytes(data: np.ndarray) -> np.ndarray:
    """The feature of each string of three bytes."""
    three = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
    return (three * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)


def _text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of all hashed strings, and at the end that of repeated words."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            block.find_words(SPACE_SEPARATED)
            again = np.bincount(block.text_of_word[_repeated_words(block)], minlength=block.n_texts)
            again = again / np.maximum(np.diff(block.word_bounds), 1)
            rows = []
            for i in range(block.n_texts):
                data = block.data[block.bounds[i]:block.bounds[i + 1]]
                seen = np.bincount(_feature_of_bytes(data), minlength=FEATURES) if len(data) > 2 else np.zeros(FEATURES)
                rows.append(np.append(seen / max(1, len(data) - 2), again[i]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("votes").slice(block.first_row, block.n_texts), pa.array(rows, pa.list_(pa.float32()))],
                ["votes", "features"])


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 1200, rate: float = 1.0, decay: float = 1e-5) -> np.ndarray:
    """Weights (the last is the bias) of a logistic regression on soft labels, by accelerated descent."""
    if not len(features):
        return np.zeros(features.shape[1] + 1)
    scale = 1 / np.sqrt(features.var(0) + 1e-8)  # even steps for rare and common features
    x, w = np.hstack([features * scale, np.ones((len(features), 1), np.float32)]).astype(np.float32), np.zeros(features.shape[1] + 1, np.float32)
    step = rate * 4 / max(1e-9, float((x**2).sum(1).mean()))
    speed = np.zeros_like(w)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - good
        speed = 0.9 * speed - step * (x.T @ error.astype(np.float32) / len(x) + decay * w)
        w = w + speed
    return np.append(w[:-1] * scale, w[-1]).astype(np.float64)


def _score(weights) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = weights.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                sums = np.zeros(len(block.data) + 1)
                if len(block.data) > 2:
                    np.cumsum(own[_feature_of_bytes(block.data)], out=sums[1:-2])
                first, size = block.bounds[:-1], np.diff(block.bounds) - 2
                last = np.where(size > 0, block.bounds[1:] - 2, first)
                block.find_words(SPACE_SEPARATED)
                again = np.bincount(block.text_of_word[_repeated_words(block)], minlength=block.n_texts)
                score = ((sums[last] - sums[first]) / np.maximum(size, 1) + own[-1]
                         + own[-2] * again / np.maximum(np.diff(block.word_bounds), 1))
                score = np.where(size > 0, score, -50.0)
                rows = batch.slice(block.first_row, block.n_texts)
                score = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(score), pa.array(score >= 0.5)], [*rows.schema.names, "score", "kept"])
    return run


def score_quality(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``docs`` with ``score``, how likely the text is good, and ``kept`` (a score of at least one half).

    Columns of these two names are replaced.  Null texts and texts of under three bytes score 0.  Repeated
    rows score alike.  An empty table gives an empty table.  At most ``training_docs`` documents train the
    scorer; the labellers' accuracies come from all.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                own = batch.column("doc_id").slice(block.first_row, block.n_texts)
                yield pa.RecordBatch.from_arrays([own, pa.array(_votes(block))], ["doc_id", "votes"])

    slim = docs.select("doc_id", "text")
    votes = stage(slim.mapInArrow(vote, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, votes long"), "votes")
    counted = votes.groupBy("votes").count().orderBy("votes").collect()
    codes, counts = (np.array([r[i] for r in counted], np.int64) for i in (0, 1))
    posterior = dict(zip(codes.tolist(), estimate_posteriors(codes, counts).tolist())) if counted else {}

    drawn = votes.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    sample = (slim.join(F.broadcast(drawn), "doc_id").select("votes", "text")
              .mapInArrow(_text_features, "votes long, features array<float>").limit(2 * training_docs).toArrow())
    features = sample["features"].combine_chunks()
    features = features.flatten().to_numpy().reshape(-1, FEATURES + 1) if len(features) else np.zeros((0, FEATURES + 1), np.float32)
    weights = fit_scorer(features, np.array([posterior[v] for v in sample["votes"].to_pylist()]))

    kept = docs.select(*(c for c in docs.columns if c not in ("score", "kept")))
    schema = StructType([*kept.schema, *StructType.fromDDL("score double, kept boolean")])
    return kept.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(weights)), schema)


def quality_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
