"""Exact ranked search of all documents for text items, over posting lists in geometric blocks.

A term's share in a score grows with its rarity and its frequency in the document, and falls with
the document's length, in integers throughout.  Documents stay where Spark reads them:

1. One pass counts the documents, their terms, and the documents that hold each term of the items.
2. In a second pass, every task indexes its own documents.  Each term's posting list is clustered:
   every ``BLOCK``-th posting is a centre, and the others join the centre with the greatest inner
   product.  A block keeps the coordinatewise maximum of its documents.
3. An item takes its terms from the heaviest to the lightest.  A block is skipped only when its
   maxima bound every score in it below the item's current last place; the documents of the other
   blocks are scored in full.  A document is bounded in the list of its heaviest term, where the
   block's maxima cover all of its terms, so nothing that belongs to the result is missed.
4. The best of every task meet in one ranking per item.

Null, empty and wordless texts are never found and don't count as documents.  Rows without id take
no part in the result, repeated rows are documents of their own, and every distinct row of the items is
ranked on its own.  Equal scores go by ascending id.  Other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.words import NOT_ALPHANUMERIC, hash_words, slices, split_words

RESULTS = 10
BLOCK = 64
#: Postings that a task indexes at once; a longer document is indexed whole.
POSTINGS = 1_000_000
#: Text of the items that Spark's driver and every task hold at once; further items take further passes.
ITEM_BYTES = 1 << 20


@dataclass
class Items:
    """Items as term numbers, the rarest term first.

    ``keys`` holds the sorted hashes of all terms and ``number`` the number of each, ``terms`` and
    ``weights`` the distinct terms of each item and their weights, repeats included.
    """

    ids: list
    keys: np.ndarray
    number: np.ndarray
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    documents: int
    words: int

    def partners(self) -> list[np.ndarray]:
        """For each term, itself and the lighter terms that share an item with it."""
        found: list[list[np.ndarray]] = [[] for _ in self.keys]
        for terms in self.terms:
            for i, term in enumerate(terms):
                found[term].append(terms[i:])
        return [np.unique(np.concatenate(f)) for f in found]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges in turn, and the range that each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), owner


def _frequencies(column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text; then text, place in ``keys`` and occurrences of each term that a text holds."""
    words = split_words(column, NOT_ALPHANUMERIC, lower=True)
    hashes = hash_words(words)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = keys[at] == hashes
    pairs, times = np.unique(words.owner()[known] * len(keys) + at[known], return_counts=True)
    return words.counts, pairs // len(keys), pairs % len(keys), times


class BlockedPostings:
    """Index of some documents: ``sizes`` terms each, and ``row``, ``term`` and ``times`` of every posting."""

    def __init__(self, items: Items, partners: list[np.ndarray], ids: np.ndarray, sizes: np.ndarray,
                 row: np.ndarray, term: np.ndarray, times: np.ndarray):
        order = np.lexsort([term, row])
        self.ids, self.row, self.term = ids, row[order], term[order]
        length = 25 + 75 * sizes * items.documents // items.words
        times = times[order].astype(np.int64)
        self.impact = 1_000_000_000 * times // (1000 * times + 8 * length[self.row])
        self.first = np.searchsorted(self.row, np.arange(len(ids) + 1))
        # Blocks of each term: the rows of its postings in block order, where blocks start, and maxima.
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        by_term = np.argsort(self.term, kind="stable")
        heads = np.flatnonzero(np.diff(self.term[by_term], prepend=-1))
        column = np.full(len(partners), -1)
        for start, end in zip(heads, np.append(heads[1:], len(by_term)), strict=True):
            postings = by_term[start:end]
            own = int(self.term[postings[0]])
            column[partners[own]] = np.arange(len(partners[own]))
            at, owner = _ranges(postings, self.first[self.row[postings] + 1])
            place = column[self.term[at]]
            shares = np.zeros((len(postings), len(partners[own])), np.int64)
            shares[owner[place >= 0], place[place >= 0]] = self.impact[at[place >= 0]]
            column[partners[own]] = -1
            rows, cuts = self.row[postings], np.zeros(1, np.int64)
            if len(postings) > BLOCK:
                near = shares.astype(np.float32)
                centre = np.argmax(near @ near[::BLOCK].T, axis=1)
                order = np.argsort(centre, kind="stable")
                rows, shares = rows[order], shares[order]
                cuts = np.flatnonzero(np.diff(centre[order], prepend=-1))
            self.blocks[own] = rows, cuts, np.maximum.reduceat(shares, cuts, axis=0)

    def improve(self, best: tuple[np.ndarray, np.ndarray], terms: np.ndarray, weights: np.ndarray,
                dense: np.ndarray, partners: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids among ``best`` and these documents; ``dense`` is all zeros."""
        dense[terms] = weights
        seen = np.zeros(len(self.ids), bool)
        for i, term in enumerate(terms):
            if term not in self.blocks:
                continue
            rows, cuts, maxima = self.blocks[term]
            bounds = maxima[:, np.searchsorted(partners[term], terms[i:])] @ weights[i:]
            bar = best[0][k - 1] if len(best[0]) == k else 1
            open_ = np.repeat(bounds >= bar, np.diff(np.append(cuts, len(rows))))
            rows = rows[open_]
            rows = rows[~seen[rows]]
            if len(rows):
                seen[rows] = True
                at, owner = _ranges(self.first[rows], self.first[rows + 1])
                scores = np.add.reduceat(self.impact[at] * dense[self.term[at]], np.flatnonzero(
                    np.diff(owner, prepend=-1)))
                scores, ids = np.append(best[0], scores), np.append(best[1], self.ids[rows])
                order = np.lexsort([ids, -scores])[:k]
                order = order[scores[order] > 0]
                best = scores[order], ids[order]
        dense[terms] = 0
        return best


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        if texts and size + len(row.text) > ITEM_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if texts:
        yield ids, texts


def _count(docs: DataFrame, ids: list, texts: list[str]) -> Items | None:
    """Weigh the terms of the items over all documents; None if there is nothing to find."""
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
    hashes = hash_words(words)
    keys = np.unique(hashes)
    if not len(keys):
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, total = np.zeros(len(keys), np.int64), 0, 0
        for batch in slices(batches, "text"):
            sizes, _, at, _ = _frequencies(batch.column("text"), keys)
            holders += np.bincount(at, minlength=len(keys))
            documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array([*range(len(keys)), -1, -2]), pa.array([*holders.tolist(), documents, total])], ["what", "n"])

    counted = docs.select("text").mapInArrow(run, "what long, n long").groupBy("what").agg(F.sum("n").alias("n"))
    counts = {row.what: row.n for row in counted.collect()}
    documents, total = counts.get(-1, 0), counts.get(-2, 0)
    if not documents:
        return None
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts[i] + 1))) for i in range(len(keys))])
    order = np.argsort(-weight, kind="stable")
    number = np.argsort(order)
    found = [np.unique(number[np.searchsorted(keys, hashes[a:b])], return_counts=True)
             for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return Items(ids, keys, number, [t for t, _ in found], [weight[order[t]] * n for t, n in found], documents, total)


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) of each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0.
    """
    spark, parts = docs.sparkSession, []
    schema = f"item long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    id_type = items.schema["item_id"].dataType.simpleString()
    for ids, texts in _item_blocks(items):
        counted = _count(docs, ids, texts)
        if counted is None:
            continue
        shared = spark.sparkContext.broadcast(counted)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            partners, dense = items.partners(), np.zeros(len(items.keys), np.int64)
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.terms)
            held, postings = [], 0

            def merge() -> None:
                before = np.cumsum([0, *(len(h[0]) for h in held)])
                parts = [np.concatenate(p) for p in zip(*held, strict=True)]
                parts[2] = parts[2] + np.repeat(before[:-1], [len(h[2]) for h in held])
                index = BlockedPostings(items, partners, *parts)
                for i, (terms, weights) in enumerate(zip(items.terms, items.weights, strict=True)):
                    best[i] = index.improve(best[i], terms, weights, dense, partners, k)

            for batch in slices(batches, "text"):
                sizes, row, at, times = _frequencies(batch.column("text"), items.keys)
                held.append((batch.column("doc_id").to_numpy(zero_copy_only=False), sizes, row, items.number[at], times))
                postings += len(row)
                if postings >= POSTINGS:
                    merge()
                    held, postings = [], 0
            if postings:
                merge()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best)), [len(b[0]) for b in best])),
                 pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[0] for b in best]))],
                ["item", "doc_id", "score"])

        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {id_type}")
        found = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, schema)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        parts.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                     .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not parts:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every item of the folder's ``benchmark`` table."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"),
                  spark.read.parquet(f"{data_dir}/benchmark.parquet"))
