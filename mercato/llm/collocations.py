"""Phrases whose words occur together more often than their parts suggest, from suffix subtrees.

Counting every phrase alone would need a row per phrase and place.  A suffix tree of the corpus, cut
off ``longest`` words below its root, holds all counts at once: the occurrences of a phrase are the
leaves below its node.  The tree is built in independent parts:

1. Words are counted by a hash of constant range.  A phrase is at most as frequent as each word in
   it, so suffixes end before the first rare word.
2. The suffixes are split by a prefix of variable length, which ends with the first word that has at
   most ``GROUP`` occurrences; so the leaves of a subtree fit in memory.  Prefixes are dealt to groups.
3. Each group's task reads its suffixes in order, equal ones merged, and takes the leaf totals of every
   node.  Nodes above a split get a part of their total from each side, and Spark adds these up.

The score of a phrase compares its count with those of its two parts, at the cut where it is least.
Arithmetic is exact for counts of any size.

Letters A-Z count as lower case.  A null text has no words and a null language counts as ``und``.
Repeated rows count each time, texts are read whole, other columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.words import WHITE_SPACE, hash_runs, hash_words, mix, slices, split_words
from mercato.session import ensure_checkpoint_dir

LEAST = 30
LONGEST = 4
PHRASES = 2000
SCALE = 2_000_000
#: A phrase goes if a longer one that holds it has this share of its count, in percent.
COVERED = 80
#: Occurrences below one prefix that a task takes at once.
GROUP = 1_000_000
GROUPS = 4096
#: Bits of the hash by which words are counted.  Words that share a hash only look more frequent than they
#: are, so that suffixes end later than they could; counts of phrases stay exact.
HASH_BITS = 26

UNKNOWN = "und"
SEPARATORS = WHITE_SPACE.copy()
SEPARATORS[list(b".,;:!?")] = True
BREAKS = SEPARATORS.copy()
BREAKS[list(b" \t")] = False
_BLANK = np.zeros(256, bool)
_BLANK[ord(" ")] = True


@dataclass
class WordClasses:
    """One bit per hash of a word: has it the least number of occurrences, and has it more than ``GROUP``?"""

    frequent: np.ndarray
    hot: np.ndarray

    @staticmethod
    def of(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - HASH_BITS)
        return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences by hash, and with a null hash by language."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), SEPARATORS, lower=True)
        places, counts = np.unique(hash_words(words) >> np.uint64(64 - HASH_BITS), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.nulls(len(places), pa.string()), batch.column("lang").cast(pa.string())]),
             pa.concat_arrays([pa.array(places.astype(np.int32)), pa.nulls(len(batch), pa.int32())]),
             pa.array(np.append(counts, words.counts))], ["lang", "place", "n"])


def _classes(counts: DataFrame, least: int) -> WordClasses:
    """At most ``2 ** (HASH_BITS - 6)`` rows reach Spark's driver."""
    bit = F.expr("shiftleft(1L, place & 63)")
    rows = (counts.where("place is not null").groupBy(F.expr("shiftright(place, 6)").alias("at"))
            .agg(F.bit_or(F.when(F.col("n") >= least, bit).otherwise(0)).alias("frequent"),
                 F.bit_or(F.when(F.col("n") > GROUP, bit).otherwise(0)).alias("hot")).toPandas())
    found = WordClasses(*np.zeros((2, 1 << HASH_BITS - 6), np.uint64))
    found.frequent[rows["at"]] = rows["frequent"].to_numpy(np.int64).view(np.uint64)
    found.hot[rows["at"]] = rows["hot"].to_numpy(np.int64).view(np.uint64)
    return found


def _leaves(shared: Broadcast[WordClasses], longest: int, groups: int,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct suffixes of each batch, each word followed by a blank, with the group of their prefix."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), SEPARATORS, lower=True)
        hashes, owner = hash_words(words), words.owner()
        frequent, hot = (shared.value.of(bits, hashes) for bits in (shared.value.frequent, shared.value.hot))
        piece = np.cumsum(BREAKS[words.data])[words.starts] if len(hashes) else np.zeros(0, np.int64)
        goes_on = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1]) & frequent[1:]
        lang = batch.column("lang_key").to_numpy().view(np.uint64)[owner]
        depth, joined = frequent.astype(np.int8), frequent
        keys, prefix, above = hashes, hashes, np.ones(len(hashes), bool)
        for size in range(1, longest + 1):
            run = hash_runs(hashes, size)
            # The size keeps apart "x x x" and "x x x x", whose halves are alike.
            run = mix(run + lang[:len(run)] + np.uint64(size))
            if size > 1:
                joined = joined[:len(run)] & goes_on[size - 2:]
                depth[:len(run)] += joined
            reached = np.zeros(len(hashes), bool)
            reached[:len(run)] = joined
            run = np.append(run, hashes[len(run):])
            keys = np.where(reached, run, keys)
            # The prefix grows as long as all of its words are hot.
            prefix = np.where(reached & above, run, prefix)
            above[:max(0, len(above) - size + 1)] &= hot[size - 1:]
        places = np.flatnonzero(depth)
        _, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
        # Suffixes that begin alike stand together, so that shuffle files compress well.
        second = np.append(hashes[1:], hashes[:1])
        order = np.lexsort([second[places[first]], hashes[places[first]]])
        places, counts = places[first][order], counts[order]
        sizes = depth[places].astype(np.int64)
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(places - ends + sizes, sizes)
        all_words = pa.StringArray.from_buffers(
            len(hashes), pa.py_buffer(np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32)),
            pa.py_buffer(words.data[~SEPARATORS[words.data]]))
        texts = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), all_words.take(pa.array(at)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(owner[places])),
             pa.array((prefix[places] % np.uint64(groups)).astype(np.int32)),
             pc.binary_join_element_wise(pc.binary_join(texts, " "), "", " "), pa.array(counts)],
            ["lang", "subtrees", "suffix", "n"])


def _nodes(shared: Broadcast[WordClasses], least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaf totals of the nodes of subtrees whose suffixes come in order.

    Rare nodes are left out, unless their leaves may go on in another batch or group.
    """
    for batch in slices(batches, "suffix"):
        words = split_words(batch.column("suffix"), _BLANK)
        if not len(words.starts):
            continue
        hashes, counts, depth = hash_words(words), batch.column("n").to_numpy(), words.counts
        hot = shared.value.of(shared.value.hot, hashes)
        lang = pc.dictionary_encode(batch.column("lang")).indices.to_numpy()
        split = np.ones(len(depth), bool)
        for size in range(1, int(depth.max()) + 1):
            rows = np.flatnonzero(depth >= size)
            split[rows] &= hot[words.first[rows] + size - 1]
            path = hash_runs(hashes, size)[words.first[rows]]
            new = np.ones(len(rows), bool)
            new[1:] = (path[1:] != path[:-1]) | (lang[rows][1:] != lang[rows][:-1])
            heads = np.flatnonzero(new)
            totals = np.add.reduceat(counts[rows], heads)
            kept = (totals >= least) | split[rows[heads]]
            kept[[0, -1]] = True
            at, totals = rows[heads[kept]], totals[kept]
            stop = words.ends[words.first[at] + size - 1] - words.texts[at]
            text = batch.column("suffix").take(pa.array(at)).to_pylist()
            phrases = [t.encode()[:end].decode() for t, end in zip(text, stop.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(at)), pa.array(phrases, pa.string()),
                 pa.array(np.full(len(at), size, np.int32)), pa.array(totals)], ["lang", "phrase", "size", "n"])


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of ``docs`` (``text``, ``lang``) with ``least`` occurrences, and the words of each ``lang``.

    The first table has ``lang``, ``phrase``, ``size`` (1 to ``longest`` words) and ``n``, the second
    ``lang`` and ``n``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_key"))
    counts = (docs.select("text", "lang").mapInArrow(_count_words, "lang string, place int, n long")
              .groupBy("lang", "place").agg(F.sum("n").alias("n")).where(F.col("place").isNull() | (F.col("n") >= least))
              .checkpoint())
    totals = counts.where("place is null").select("lang", "n")
    groups = GROUPS + (totals.agg(F.sum("n")).first()[0] or 0) // GROUP
    shared = docs.sparkSession.sparkContext.broadcast(_classes(counts, least))
    nodes = (docs.mapInArrow(partial(_leaves, shared, longest, groups), "lang string, subtrees int, suffix string, n long")
             .repartition("subtrees").sortWithinPartitions("lang", "suffix").select("lang", "suffix", "n")
             .mapInArrow(partial(_nodes, shared, least), "lang string, phrase string, size int, n long"))
    phrases = nodes.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return phrases, totals


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED,
                 most: int = PHRASES) -> DataFrame:
    """The ``most`` best phrases of two words and more of each language.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of the
    parts at the cut that scores least), ``n`` (words of the language) and ``score``: ``SCALE * a /
    (l + r)``, rounded down.  A phrase goes if a longer one that holds it occurs at least ``covered`` percent
    as often.
    """
    phrases, totals = count_phrases(docs, least, longest)
    phrases = phrases.checkpoint()
    words, size = F.split("phrase", " "), F.col("size")
    part = lambda start, length: F.array_join(F.slice(F.col("words"), start, length), " ")
    wide = phrases.where("size > 1").withColumn("words", words)
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = (wide.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, size - F.col("k")).alias("right"))
            .join(counts.withColumnsRenamed({"part": "left", "part_n": "l"}), ["lang", "left"])
            .join(counts.withColumnsRenamed({"part": "right", "part_n": "r"}), ["lang", "right"])
            .withColumn("score", F.expr(f"cast({SCALE} * cast(a as decimal(24,0)) div (l + r) as bigint)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = (wide.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or 100 * cast(longer as decimal(24,0)) < {covered} * cast(a as decimal(24,0))"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the folder's ``documents`` table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
