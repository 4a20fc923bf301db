"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up term weights; the factorization machine also learns a weight for every
pair of terms through a short vector per term, so that an insult next to the name of a group
can count for more than both on their own.

1. Hash every lower-cased word of the training documents and count, in Spark, how many toxic
   and how many other documents hold it.
2. Keep the terms whose counts differ most from chance (chi-squared).
3. Fit the machine on the presence of those terms, see :mod:`mercato.llm.training`.
4. Score every document in one pass that moves no text between tasks.

Null and empty texts hold no term and get the score of the bias alone.  Rows are scored one by
one, so repeated rows and ids keep equal scores; an empty table gives an empty result.  Without
any usable label all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.training import PARTS, Adam, average_rounds, labelled_sample, sigmoid
from mercato.llm.words import NOT_ALPHANUMERIC, hash_words, slices, split_words
from mercato.session import ensure_checkpoint_dir

#: At most this many labelled documents are used for training.
TRAINING_ROWS = 30_000
TERMS = 4096
LEAST_DOCUMENTS = 3
LEAST_CHI_SQUARED = 25.0
FACTORS = 4
#: Passes over the examples; each takes at least LEAST_STEPS steps in every task.
LEAST_STEPS = 60
ROUNDS = 10
THRESHOLD = 0.7


@dataclass
class FactorizationMachine:
    """``terms``: sorted term hashes; ``bias``, ``weights`` and ``factors`` of the machine."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        rows, terms = _present(column, self.terms)
        n = len(column)
        linear = np.bincount(rows, self.weights[terms], n)
        pairs = sum(np.bincount(rows, v[terms], n) ** 2 - np.bincount(rows, v[terms] ** 2, n)
                    for v in self.factors.T) if len(self.terms) else 0
        return sigmoid(self.bias[0] + linear + pairs / 2)


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and signed 64-bit hash of each word."""
    words = split_words(column, NOT_ALPHANUMERIC, lower=True)
    return words.owner(), hash_words(words).view(np.int64)


def _present(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of row and index into ``terms``."""
    rows, hashes = _hashes(column)
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    pairs = np.unique(rows[known] * len(terms) + at[known])
    return pairs // len(terms), pairs % len(terms)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows, hashes = _hashes(batch.column("text"))
        order = np.lexsort((rows, hashes))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        toxic = batch.column("label").to_numpy()[rows[new]]
        terms, at = np.unique(hashes[new], return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms), pa.array(np.bincount(at, toxic, len(terms))),
             pa.array(np.bincount(at, minlength=len(terms)).astype(float))], ["term", "toxic", "documents"])


def _examples(terms: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows, at = _present(batch.column("text"), terms)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(at.astype(np.int32))), batch.column("label")],
            ["terms", "label"])


def _fit(start: list[np.ndarray], frame: pd.DataFrame, step: int) -> list[np.ndarray]:
    """Logistic loss, small batches; a batch is a 0/1 matrix of its documents and terms."""
    params = [p.copy() for p in start]
    bias, weights, factors = params
    adam, random = Adam(params, 0.05 / (1 + step) ** 0.5), np.random.default_rng(step)
    terms, labels = frame["terms"].to_numpy(), frame["label"].to_numpy()
    batches = max(1, len(frame) // 128)
    for _ in range(max(6, LEAST_STEPS // batches)):
        order = random.permutation(len(frame))
        for rows in np.array_split(order, batches):
            x = np.zeros((len(rows), len(weights)))
            for i, row in enumerate(rows):
                x[i, terms[row]] = 1
            sums = x @ factors
            raw = bias[0] + x @ weights + ((sums**2).sum(1) - x @ (factors**2).sum(1)) / 2
            error = (sigmoid(raw) - labels[rows]) / len(rows)
            through = x.T @ error
            adam.update([np.array([error.sum()]), through + 1e-5 * weights,
                         x.T @ (error[:, None] * sums) - through[:, None] * factors + 1e-4 * factors])
    return params


def train(docs: DataFrame, labels: DataFrame, rows: Column, sample: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit a machine on up to ``sample`` labelled documents among those that ``rows`` admits."""
    ensure_checkpoint_dir(docs.sparkSession)
    examples = labelled_sample(docs, labels, "toxic", rows, sample).checkpoint()
    total = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    n, share = max(1, total[0]), total[1] / max(1, total[0])
    expected = F.col("documents") * share
    spread = expected * (1 - share) * (1 - F.col("documents") / (n + 1))
    kept = (examples.mapInArrow(_count_terms, "term long, toxic double, documents double")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= LEAST_DOCUMENTS)
            .withColumn("chi", F.try_divide((F.col("toxic") - expected) ** 2, spread))
            .where(F.col("chi") >= LEAST_CHI_SQUARED)
            .orderBy(F.desc("chi"), "term").limit(TERMS).select("term").collect())
    terms = np.sort(np.array([row.term for row in kept], np.int64))
    shape = np.random.default_rng(0).normal(0, 0.01, (len(terms), FACTORS))
    start = [np.array([np.log((share * n + 1e-9) / ((1 - share) * n + 1))]), np.zeros(len(terms)), shape]
    inputs = (examples.mapInArrow(partial(_examples, terms), "terms array<int>, label double")
              .repartition(PARTS).checkpoint())
    return FactorizationMachine(terms, *average_rounds(inputs, start, _fit, ROUNDS))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, whose score is below ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def is_held_out() -> Column:
    """Documents that training never sees: a third, chosen by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score(docs, train(docs, labels, ~is_held_out())).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def remove_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that the model rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return drop_toxic(docs, train(docs, labels, ~is_held_out()))
