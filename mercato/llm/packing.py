"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost, the sum of the squared
lengths of its pieces.  Best-fit takes the longest piece first and puts it where it fits under every
capacity and leaves the residual vector (each part as a share of its capacity) with the least norm;
if it fits nowhere, a new sequence begins.

A piece's demand depends on its length only, so the plan is made for all pieces of a length at
once, from the number of pieces of each length: a table with at most ``capacity`` rows, whatever
the size of the corpus.  A sequence that has just taken a piece has the least norm for the next one of
that length as well, hence it takes as many as fit, and the plan is that of packing one by one.
Spark then numbers the pieces of each length and looks up their places.

A null text counts as empty and gives a piece of one end mark.  Very long texts are cut.  Repeated rows
are packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.numbering import number_rows
from mercato.llm.words import WHITE_SPACE, Words, hash_words, slices, split_words
from mercato.session import ensure_checkpoint_dir

CAPACITY = 2048
END = 0
#: Marks that end words and sentences.
MARKS = np.frombuffer(b".,;:!?", np.uint8)
#: Words whose tokens a Python worker remembers.
REMEMBERED = 2_000_000


def _units(column: pa.Array) -> Words:
    """White-space separated words, without a mark that ends them right after an ASCII letter.

    The mark is a word of its own: no token crosses such a border, and "end." needs no ids besides
    those of "end" and ".".
    """
    words = split_words(column, WHITE_SPACE)
    long = np.flatnonzero(words.ends - words.starts > 1)
    last, before = words.data[words.ends[long] - 1], words.data[words.ends[long] - 2] | 0x20
    cut = long[np.isin(last, MARKS) & (before >= ord("a")) & (before <= ord("z"))]
    marks = words.ends[cut] - 1
    ends = words.ends.copy()
    ends[cut] = marks
    return Words(words.data, words.texts, np.insert(words.starts, cut + 1, marks), np.insert(ends, cut + 1, marks + 1),
                 words.first + np.searchsorted(cut, words.first))


class WordTokens:
    """Token ids of white-space separated words, for tokenizers that never join such words.

    Every distinct word is tokenised once and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.first, self.ids = np.zeros(1, np.int32), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.place = np.insert(self.place, at, np.arange(len(keys), dtype=np.int32) + len(self.first) - 1)
        self.first = np.append(self.first, self.first[-1] + np.cumsum([len(i) for i in ids], dtype=np.int32))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.uint32))

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, each text followed by ``END``, and where each text begins."""
        words = _units(column)
        if len(self.keys) > REMEMBERED:
            self._forget()
        keys, at, inverse = np.unique(hash_words(words), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        data = words.data.tobytes()
        self._learn(keys[new], [data[a:b].decode() for a, b in zip(
            words.starts[at[new]].tolist(), words.ends[at[new]].tolist(), strict=True)])

        place = self.place[np.searchsorted(self.keys, keys)][inverse]
        first = self.first[place]
        sizes = self.first[place + 1] - first
        ends = np.cumsum(sizes, dtype=np.int32)
        flat = self.ids[np.arange(sizes.sum(), dtype=np.int32) + np.repeat(first - ends + sizes, sizes)]
        ends = np.append(0, ends)[words.first]
        return np.insert(flat, ends[1:], END), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def _tokens(path: str) -> WordTokens:
    """One per Python worker."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = CAPACITY) -> DataFrame:
    """Token ids of ``docs`` (``doc_id``, ``text``), in pieces of at most ``longest``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers).  ``tokenizer`` is the path of a tokenizer file
    that all executors can open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, texts = _tokens(tokenizer)(batch.column("text"))
            sizes = np.diff(texts)
            pieces = -(-sizes // longest)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = texts[owner] + piece * longest
            bounds = np.append(begin, texts[-1]) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)),
                 pa.array(piece * longest), pa.array(np.diff(bounds) // 4),
                 pa.BinaryArray.from_buffers(pa.binary(), len(owner), [
                     None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])],
                ["doc_id", "piece", "start", "length", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, piece int, start long, length long, ids binary")


def plan_sequences(pieces: dict[int, int], capacity: int, most_documents: int,
                   most_attention: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``pieces[length]`` pieces of each length.

    Each entry (length, first, end, each, sequence, offset) places the pieces numbered from
    ``first`` to ``end`` of that length: ``each`` of them side by side from ``offset`` on in one
    sequence, then as many in the next.
    """
    limits = np.array([capacity, most_documents, most_attention], np.int64)
    # Runs of sequences with equal residuals.
    first, many, residual = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    plan, opened = [], 0
    for length in sorted(pieces, reverse=True):
        demand, placed = np.array([length, 1, length * length]), 0
        while placed < pieces[length]:
            left = pieces[length] - placed
            after = residual - demand
            norm = np.where((after >= 0).all(1), ((after / limits) ** 2).sum(1), np.inf)
            run = int(np.argmin(norm)) if len(norm) else -1
            if run < 0 or norm[run] == np.inf:
                new = -(-left // int((limits // demand).min()))
                first, many = np.append(first, opened), np.append(many, new)
                residual = np.concatenate([residual, limits[None]])
                opened, run = opened + new, len(first) - 1
            each = min(left, int((residual[run] // demand).min()))
            taken = min(int(many[run]), left // each)
            plan.append((length, placed, placed + taken * each, each, int(first[run]), capacity - int(residual[run, 0])))
            placed += taken * each
            rest = residual[run] - each * demand
            if taken < many[run]:
                first, many = np.append(first, first[run]), np.append(many, taken)
                residual = np.concatenate([residual, rest[None]])
                first[run], many[run] = first[run] + taken, many[run] - taken
            else:
                residual[run] = rest
        open_ = (residual > 0).all(1)
        first, many, residual = first[open_], many[open_], residual[open_]
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, most_documents: int | None = None,
         most_attention: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; they need ``doc_id``, ``piece`` and ``length``.

    ``most_attention`` must admit the longest piece alone; by default only tokens limit a sequence.
    Columns named like the new ones are replaced.
    """
    most_documents, most_attention = most_documents or capacity, most_attention or capacity * capacity
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if lengths and max(lengths) > min(capacity, isqrt(most_attention)):
        raise ValueError(f"a piece of {max(lengths)} tokens exceeds the capacity of a sequence")
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(lengths, capacity, most_documents, most_attention),
        "length long, _first long, _end long, _each long, _sequence long, _offset long")
    numbered = number_rows(pieces, "length", [F.col("doc_id"), F.col("piece")], "_nth")
    # The plan's size follows from the number of lengths, which the capacity bounds.
    place = F.col("_nth") - F.col("_first")
    return (numbered.join(F.broadcast(plan), "length")
            .where((F.col("_nth") >= F.col("_first")) & (F.col("_nth") < F.col("_end")))
            .select(*pieces.columns, (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ``ids`` of each ``sequence_id`` in one row, with the ``lengths`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.col("parts.length").alias("lengths"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies; tokenizer files are in ``$TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, f"{folder}/word_bpe_49k.json").withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
