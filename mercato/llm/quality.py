"""Quality scores from attention over the passages of a document.

Only whole documents carry labels, yet a few bad passages can decide one.  This is a
multiple-instance problem: each passage of ``PASSAGE`` words is encoded, a gated attention
weight says how much it matters, and the weighted mean of the encodings is scored.  Encoder,
attention and score are fitted together from the document labels.

A passage is described by the shares of its bytes by kind (each ASCII punctuation mark is a
kind of its own) and by how often a word equals one of the four before it.

Scoring is one pass that moves no text between tasks.  Texts without words, null ones included,
have no passage and get the score of the bias alone.  Repeated rows get equal scores, an empty
table gives an empty result, and without labels all scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.training import PARTS, Adam, average_rounds, labelled_sample, sigmoid
from mercato.llm.words import WHITE_SPACE, hash_words, slices, split_words
from mercato.session import ensure_checkpoint_dir

#: At most this many labelled documents are used for training.
TRAINING_ROWS = 20_000
PASSAGE = 64
HIDDEN = 16
#: Passes over the examples; each takes at least LEAST_STEPS steps in every task.
LEAST_STEPS = 60
ROUNDS = 8
THRESHOLD = 0.3
LAGS = 4


def _byte_kinds() -> tuple[np.ndarray, int]:
    kinds = np.zeros(256, np.int64)
    kinds[ord("a"):ord("z") + 1] = 1
    kinds[ord("A"):ord("Z") + 1] = 2
    kinds[ord("0"):ord("9") + 1] = 3
    kinds[128:] = 4
    kinds[WHITE_SPACE] = 5
    marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    kinds[marks] = np.arange(6, 6 + len(marks))
    return kinds, 6 + len(marks)


_KINDS, _N_KINDS = _byte_kinds()
FEATURES = _N_KINDS + LAGS


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the index of each text's first passage."""
    words = split_words(column, WHITE_SPACE)
    within = np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts)
    heads = np.flatnonzero(within % PASSAGE == 0)
    first = np.searchsorted(heads, words.first)
    if not len(heads):
        return np.zeros((0, FEATURES)), first
    tails = np.append(heads[1:], len(words.starts)) - 1
    starts, ends = words.starts[heads], words.ends[tails]
    owner = np.zeros(len(words.data) + 1, np.int32)
    owner[starts] = 1
    owner = np.maximum(np.cumsum(owner)[:-1] - 1, 0)
    kinds = np.bincount(owner * _N_KINDS + _KINDS[words.data], minlength=len(heads) * _N_KINDS)
    shares = kinds.reshape(-1, _N_KINDS) / np.maximum(1, ends - starts)[:, None]
    hashes = hash_words(words)
    repeats = [np.add.reduceat(np.concatenate([np.zeros(min(lag, len(hashes)), bool), hashes[lag:] == hashes[:-lag]])
                               & (within >= lag), heads, dtype=float) / (tails + 1 - heads)
               for lag in range(1, LAGS + 1)]
    return np.sqrt(np.column_stack([np.minimum(shares, 1), *repeats])), first


def start_params(seed: int = 0) -> list[np.ndarray]:
    """Encoder, attention (content, gate, weight), score weights and bias."""
    random = np.random.default_rng(seed)
    shapes = [(FEATURES + 1, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,)]
    return [random.normal(0, 1 / np.sqrt(shape[0]), shape) for shape in shapes] + [np.zeros(1)]


def forward(params: list[np.ndarray], features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The score of each text before the sigmoid, and what its gradient needs."""
    encoder, content, gate, weight, out, bias = params
    n, counts = len(first) - 1, np.diff(first)
    bag = np.repeat(np.arange(n), counts)
    encoded = np.tanh(features @ encoder[:-1] + encoder[-1])
    said, let = np.tanh(encoded @ content), sigmoid(encoded @ gate)
    logits = (said * let) @ weight
    top = np.full(n, -np.inf)
    np.maximum.at(top, bag, logits)
    share = np.exp(logits - top[bag])
    share /= np.bincount(bag, share, n)[bag]
    pooled = np.column_stack([np.bincount(bag, share * h, n) for h in encoded.T])
    return pooled @ out + bias[0], (bag, encoded, said, let, share, pooled)


def gradients(params: list[np.ndarray], features: np.ndarray, kept: tuple, error: np.ndarray) -> list[np.ndarray]:
    """Gradients for ``error``, the derivative of the loss by each text's raw score."""
    encoder, content, gate, weight, out, _ = params
    bag, encoded, said, let, share, pooled = kept
    by_logit = share * error[bag] * ((encoded - pooled[bag]) @ out)
    mixed = by_logit[:, None] * weight
    by_said, by_let = mixed * let * (1 - said**2), mixed * said * let * (1 - let)
    by_encoded = (share * error[bag])[:, None] * out + by_said @ content.T + by_let @ gate.T
    raw = by_encoded * (1 - encoded**2)
    return [np.vstack([features.T @ raw, raw.sum(0)]), encoded.T @ by_said, encoded.T @ by_let,
            (said * let).T @ by_logit, pooled.T @ error, np.array([error.sum()])]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        features, first = passages(batch.column("text"))
        flat = pa.array(features.ravel())
        offsets = pa.array((first * FEATURES).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, flat), batch.column("label")],
                                         ["features", "label"])


def _fit(start: list[np.ndarray], frame: pd.DataFrame, step: int) -> list[np.ndarray]:
    params = [p.copy() for p in start]
    adam, random = Adam(params, 0.01 / (1 + step) ** 0.5), np.random.default_rng(step)
    bags = [row.reshape(-1, FEATURES) for row in frame["features"]]
    labels = frame["label"].to_numpy()
    batches = max(1, len(frame) // 64)
    for _ in range(max(5, LEAST_STEPS // batches)):
        order = random.permutation(len(bags))
        for rows in np.array_split(order, batches):
            features = np.concatenate([bags[i] for i in rows])
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in rows])])
            raw, kept = forward(params, features, first)
            error = (sigmoid(raw) - labels[rows]) / len(rows)
            adam.update([g + 1e-5 * p for g, p in zip(gradients(params, features, kept, error), params, strict=True)])
    return params


def train(docs: DataFrame, labels: DataFrame, rows: Column, sample: int = TRAINING_ROWS) -> list[np.ndarray]:
    """Fit the model on up to ``sample`` labelled documents among those that ``rows`` admits."""
    ensure_checkpoint_dir(docs.sparkSession)
    examples = (labelled_sample(docs, labels, "quality", rows, sample)
                .mapInArrow(_examples, "features array<double>, label double").repartition(PARTS).checkpoint())
    start = start_params()
    trained = average_rounds(examples, start, _fit, ROUNDS)
    return [np.zeros_like(p) for p in start] if trained is start else trained


def _score(params: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        raw, _ = forward(params, *passages(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(raw))], ["doc_id", "score"])


def score(docs: DataFrame, params: list[np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of every row."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_score, params), f"doc_id {doc_id}, score double")


def is_held_out() -> Column:
    """Documents that training never sees: a fifth, chosen by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score(docs, train(docs, labels, ~is_held_out())).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
