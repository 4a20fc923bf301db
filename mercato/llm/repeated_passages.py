"""Removing passages that occur more than once, with suffix trees over groups of suffixes.

A window is ``window`` consecutive words of one document.  Every word that lies in a window whose
words also start anywhere else is removed.  Two suffixes of the corpus share a window exactly if
their common node in the suffix tree lies at least ``window`` words deep, so the tree is needed
only down to that depth, and can be built in parts:

1. The suffixes are split by a prefix of variable length, which ends with the sequence of ``SEED``
   words that has the least hash among the first ``window`` words.  Equal windows have equal
   prefixes, hence meet in one group, and neighbouring suffixes mostly share their seed, so one
   stretch of text stands for many suffixes.
2. Seeds that occur once cannot start a repeat; Spark's counts drop them before any text is moved.
3. The stretches that are left are counted, so that a passage copied a million times is one row,
   and sent to the task of their seed.  Sorting their suffixes gives the leaves of each subtree in
   order; neighbours that agree in ``window`` words lie below one deep internal node.
4. The repeated windows go back to their documents by joins.

Null texts have no words.  Repeated rows repeat each other's windows.  Documents shorter than a
window stay whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import WHITE_SPACE, Words, hash_runs, hash_words, slices, split_words

WINDOW = 35
SEED = 8
#: Texts that share a window also share a run of this many words that stands for it.
PASSAGE = 20
#: Stretches that a task turns into subtrees at once, but for a larger group.
CHUNK = 50_000


def _strings(words: Words, starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray | None = None) -> pa.Array:
    """One string per range of words: those words (only the ``chosen`` ones) joined by spaces."""
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    owner = np.repeat(np.arange(len(starts)), sizes)
    if chosen is not None:
        at, owner = at[chosen[at]], owner[chosen[at]]
    lengths = words.ends[at] - words.starts[at] + 1
    ends = np.cumsum(lengths)
    source = np.repeat(words.starts[at] - ends + lengths, lengths) + np.arange(lengths.sum())
    data = np.append(words.data, np.uint8(0))[source]
    data[ends - 1] = 0x20
    # The space after the last word of each string is left out.
    last = np.ones(len(at), bool)
    last[:-1] = owner[1:] != owner[:-1]
    kept = np.ones(len(data), bool)
    kept[ends[last] - 1] = False
    totals = np.bincount(owner, lengths, len(starts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(0, totals - 1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kept]))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first least value among ``width`` entries from each entry on stands."""
    best, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        n = len(best) - step
        right = best[step:] < best[:n]
        best, at, size = np.where(right, best[step:], best[:n]), np.where(right, at[step:], at[:n]), size + step
    return at


def _stretches(words: Words, window: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First suffix, number of suffixes, seed position and seed hash of each stretch.

    A stretch is a longest run of suffixes of one text that share their seed.
    """
    suffixes = np.flatnonzero(words.left() >= window)
    none = np.zeros(0, np.int64)
    if not len(suffixes):
        return none, none, none, none
    seeds = hash_runs(hash_words(words), seed)
    at = _least(seeds, window - seed + 1)[suffixes]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (suffixes[1:] != suffixes[:-1] + 1)
    heads = np.flatnonzero(new)
    return suffixes[heads], np.diff(np.append(heads, len(at))), at[heads], seeds[at[heads]].view(np.int64)


def _seeds(window: int, seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), WHITE_SPACE)
        _, _, at, seeds = _stretches(words, window, seed)
        owner = np.searchsorted(words.first, at, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds), batch.column("row_key").take(pa.array(owner)),
             pa.array((at - words.first[owner]).astype(np.int32))], ["seed", "row_key", "at"])


def _flat(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Owner of each element of a list column, and the elements."""
    owner = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    return owner, column.flatten()


def _repeated_stretches(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), WHITE_SPACE)
        first, count, at, seeds = _stretches(words, window)
        texts, marks = _flat(batch.column("marks"))
        kept = np.isin(at, words.first[texts] + marks.to_numpy())
        first, count, seeds = first[kept], count[kept], seeds[kept]
        owner = np.searchsorted(words.first, first, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds), _strings(words, first, count + window - 1),
             batch.column("row_key").take(pa.array(owner)), pa.array((first - words.first[owner]).astype(np.int32))],
            ["seed", "stretch", "row_key", "first"])


def _subtrees(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated suffixes of each distinct stretch as bits; the rows come sorted by seed."""
    held: list[pa.RecordBatch] = []

    def leaves(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        column = table.column("stretch").chunk(0)
        copies, seeds = table.column("copies").to_numpy(), table.column("seed").to_numpy()
        words = split_words(column, WHITE_SPACE)
        at = np.flatnonzero(words.left() >= window)
        owner = words.owner()[at]
        # The path from the root to depth ``window``, in steps of up to seven words.
        hashes = hash_words(words)
        steps = [hash_runs(hashes, min(7, window - i))[at + i] for i in range(0, window, 7)]
        order = np.lexsort([*steps[::-1], seeds[owner]])
        node = np.zeros(len(at), np.int64)
        differs = np.zeros(max(0, len(at) - 1), bool)
        for path in (seeds[owner], *steps):
            differs |= path[order][1:] != path[order][:-1]
        node[order[1:]] = np.cumsum(differs)
        repeated = np.bincount(node, copies[owner])[node] > 1 if len(at) else np.zeros(0, bool)
        bits = np.zeros(len(column), np.int64)
        np.bitwise_or.at(bits, owner[repeated], np.int64(1) << (at - words.first[owner])[repeated])
        found = pa.array(np.flatnonzero(bits))
        return pa.RecordBatch.from_arrays([table.column("seed").chunk(0).take(found), table.column("id").chunk(0).take(
            found), pa.array(bits[bits != 0])], ["seed", "id", "bits"])

    for batch in slices(batches, "stretch"):
        held.append(batch)
        if sum(map(len, held)) >= CHUNK:
            table = pa.Table.from_batches(held)
            seeds = table.column("seed").to_numpy()
            whole = int(np.searchsorted(seeds, seeds[-1]))
            if whole:
                yield leaves(table.slice(0, whole))
                held = table.slice(whole).to_batches()
    if held:
        yield leaves(pa.Table.from_batches(held))


def _keep_rest(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), WHITE_SPACE)
        change = np.zeros(len(words.starts) + 1, np.int64)
        texts, repeats = _flat(batch.column("repeats"))
        if len(texts):
            first = words.first[texts] + repeats.field("first").to_numpy()
            bits = repeats.field("bits").to_numpy()
            for i in range(window - SEED + 1):
                starts = first[bits >> i & 1 == 1] + i
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
        kept = np.cumsum(change)[:-1] == 0
        removed = np.diff(np.concatenate([[0], np.cumsum(~kept)])[words.first])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), _strings(words, words.first[:-1], words.counts, kept),
             pa.array(words.counts), pa.array(removed.astype(np.int64))], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, the kept words as ``text`` (joined by spaces), ``n_words`` and ``n_removed``."""
    if not SEED <= window <= SEED + 62:
        raise ValueError(f"window must be {SEED} to {SEED + 62} words")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    seeds = docs.mapInArrow(partial(_seeds, window, SEED), "seed long, row_key long, at int")
    repeated = seeds.groupBy("seed").count().where("count > 1").select("seed")
    marks = (seeds.join(repeated, "seed", "left_semi").groupBy("row_key")
             .agg(F.collect_set("at").alias("marks")))
    # Both joins with the texts deal them out alike, so that Spark shuffles them once.
    stretches = docs.join(marks.hint("shuffle_hash"), "row_key").select("doc_id", "text", "row_key", "marks").mapInArrow(
        partial(_repeated_stretches, window), "seed long, stretch string, row_key long, first int")
    trees = (stretches.groupBy("seed", "stretch").agg(F.count("*").alias("copies"))
             .withColumn("id", F.xxhash64("stretch")).repartition("seed").sortWithinPartitions("seed")
             .mapInArrow(partial(_subtrees, window), "seed long, id long, bits long"))
    repeats = (stretches.select("seed", F.xxhash64("stretch").alias("id"), "row_key", "first")
               .join(trees, ["seed", "id"]).groupBy("row_key")
               .agg(F.collect_set(F.struct("first", "bits")).alias("repeats")))
    none = F.array().cast("array<struct<first:int,bits:bigint>>")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(repeats.hint("shuffle_hash"), "row_key", "left")
            .select("doc_id", "text", F.coalesce("repeats", none).alias("repeats"))
            .mapInArrow(partial(_keep_rest, window), f"doc_id {doc_id}, text string, n_words long, n_removed long"))


def shared_passages(docs: DataFrame, key: str, window: int = WINDOW) -> DataFrame:
    """``key`` and ``link`` of every document and passage that it shares with another one.

    Documents with a window in common have a link in common.  ``key`` is a whole number.
    """
    found = (docs.select("text", F.col(key).cast("long").alias("row_key"))
             .mapInArrow(partial(_seeds, window, PASSAGE), "seed long, row_key long, at int")
             .select(F.col("row_key").alias(key), F.col("seed").alias("link")).distinct())
    return found.join(found.groupBy("link").count().where("count > 1").select("link"), "link", "left_semi")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are removed, and the digest of the words that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
