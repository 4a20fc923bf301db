"""Fitting small models on Spark by repeated averaging of locally trained parameters."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 4


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, train: Column, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents that ``train`` admits.

    The rows are those with the least hash of their id, so the choice neither depends on the
    order of the tables nor favours any source.  The ids are at most ``rows`` and are broadcast,
    so that no text is shuffled.  Exact copies of a text count once, so that a much copied one
    does not outweigh the others.
    """
    ids = (labels.select("doc_id", F.col(label).cast("double").alias("label"))
           .where(train & F.col("doc_id").isNotNull() & F.col("label").isNotNull())
           .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")
            .withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
            .dropDuplicates(["digest", "label"]).drop("digest"))


def average_rounds(examples: DataFrame, params: list[np.ndarray],
                   fit: Callable[[list[np.ndarray], pd.DataFrame, int], list[np.ndarray]],
                   rounds: int) -> list[np.ndarray]:
    """Train ``params`` on ``examples`` in ``rounds`` passes.

    In each pass every one of ``PARTS`` tasks trains a copy on its own share of the examples
    and the mean of the copies, weighted by their examples, starts the next pass.  Only
    parameters travel to Spark's driver.  ``examples`` must be a bounded table.
    """
    for step in range(rounds):
        start = params

        def local(frames: Iterator[pd.DataFrame], start=start, step=step) -> Iterator[pd.DataFrame]:
            frame = pd.concat([pd.DataFrame(), *frames])
            if len(frame):
                yield pd.DataFrame({"n": [len(frame)], "params": [pickle.dumps(fit(start, frame, step))]})

        copies = [(row.n, pickle.loads(row.params))
                  for row in examples.mapInPandas(local, "n long, params binary").collect()]
        if not copies:
            return params
        total = sum(n for n, _ in copies)
        params = [sum(n / total * copy[i] for n, copy in copies) for i in range(len(params))]
    return params


class Adam:
    """Adaptive moment steps for a list of arrays, changed in place."""

    def __init__(self, params: list[np.ndarray], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.mean = [np.zeros_like(p) for p in params]
        self.square = [np.zeros_like(p) for p in params]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for p, g, m, s in zip(self.params, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
