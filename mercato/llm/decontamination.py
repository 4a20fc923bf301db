"""Finding and removing benchmark passages with a suffix automaton of the test items.

All items go into one generalised suffix automaton over words.  A document's words stream
through it; the state always stands for the longest run of words, ending here, that occurs in
some item, and its length is known.  A window is ``window`` consecutive words of an item, or a
whole shorter item; every place where a window occurs in a document is found.

Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters.  A run of
document words that no item uses sends the automaton back to its root, so only stretches of
known words that are long enough for some window are streamed; the rest is skipped in numpy.

The automaton is broadcast.  It holds at most ``BLOCK_WORDS`` item words (or one longer item);
larger benchmarks are handled in several such blocks, one after the other, with the hits so far
written to the checkpoint folder in between.

Null texts have no words.  Items without words have no window.  Items with equal ids count as
one item; an item without id marks words but is not counted.  Repeated documents get equal
results, an empty benchmark marks nothing, an empty table of documents gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import NOT_ALPHANUMERIC, Words, hash_words, slices, split_words
from mercato.session import ensure_checkpoint_dir

WINDOW = 10
BLOCK_WORDS = 200_000
#: Documents lose their benchmark passages; those covered to more than this share go entirely.
MOST_COVERAGE = 0.5


class PassageIndex:
    """Suffix automaton of several word sequences, with the items of each window."""

    def __init__(self, items: Iterable[tuple[str | None, list[int]]], window: int = WINDOW):
        items = [(name, words) for name, words in items if words]
        self.window = window
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, np.searchsorted(self.vocabulary, np.array(words, np.uint64)).tolist())
                 for name, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: For each state that ends a window: window length and the items that hold it.
        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for name, words in coded:
            size = min(window, len(words))
            state = matched = 0
            for i, word in enumerate(words):
                state, matched = self._step(state, matched, word)
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.windows.setdefault(at, {}).setdefault(size, set()).add(name)
        self.shortest = min((size for sizes in self.windows.values() for size in sizes), default=0)
        #: The nearest state on the way to the root, itself included, that ends a window.
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """Append a word after state ``last``; returns the state of the longer sequence."""
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter sequences of ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The longest known run that ends with ``word``."""
        while word not in self.next[state]:
            state = self.link[state]
            if state == -1:
                return 0, 0
            matched = self.length[state]
        return self.next[state][word], matched + 1

    def hits(self, words: Words) -> tuple[np.ndarray, list[set[str | None]]]:
        """For each word whether a window covers it, and for each text the items found."""
        covered = np.zeros(len(words.starts) + 1, np.int64)
        found: list[set[str | None]] = [set() for _ in words.counts]
        if not self.windows or not len(words.starts):
            return covered[:-1] > 0, found
        hashes = hash_words(words)
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[codes] == hashes
        opens, closes = known.copy(), known.copy()
        opens[1:] &= ~known[:-1]
        closes[:-1] &= ~known[1:]
        edges = words.first[(words.first > 0) & (words.first < len(known))]
        opens[edges] = known[edges]
        closes[edges - 1] = known[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        texts = np.searchsorted(words.first, starts, "right") - 1
        for start, end, text in zip(starts.tolist(), ends.tolist(), texts.tolist(), strict=True):
            state = matched = 0
            for at, word in enumerate(codes[start:end].tolist(), start + 1):
                state, matched = self._step(state, matched, word)
                holder = self.nearest[state]
                while holder != -1:
                    for size, names in self.windows[holder].items():
                        if size <= matched:
                            covered[at - size] += 1
                            covered[at] -= 1
                            found[text] |= names
                    holder = self.nearest[self.link[holder]]
        return np.cumsum(covered)[:-1] > 0, found


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[int]]]]:
    """The items as word hashes, in blocks that Spark's driver holds one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            hashed = pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)),
                                              pa.array(hash_words(words).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item"), hashed], ["item", "words"])

    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    for row in items.mapInArrow(run, "item string, words array<long>").toLocalIterator():
        if block and size + len(row.words) > block_words:
            yield block
            block, size = [], 0
        block.append((row.item, [w % 2**64 for w in row.words]))
        size += len(row.words)
    if block:
        yield block


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` as the struct ``row``, with ``text``, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the hit words of each text as ranges of word positions (start, end, start,
    end, ...), ``items`` the ids of the items found.
    """
    spark = docs.sparkSession
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"),
                         F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("spans"),
                         F.array().cast("array<string>").alias("items"))
    blocks = 0
    for block in _blocks(benchmark, block_words):
        if blocks:
            ensure_checkpoint_dir(spark)
            marked = marked.checkpoint()
        blocks += 1
        index = spark.sparkContext.broadcast(PassageIndex(block, window))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
                hit, found = index.value.hits(words)
                spans, items = [], []
                for i, (spans_so_far, items_so_far) in enumerate(zip(
                        batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)):
                    own = hit[words.first[i]:words.first[i + 1]].copy()
                    for start, end in zip(spans_so_far[::2], spans_so_far[1::2], strict=True):
                        own[start:end] = True
                    edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
                    spans.append(edges.astype(np.int32))
                    items.append(sorted({*items_so_far, *(found[i] - {None})}))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("text"), pa.array(words.counts),
                     pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                    ["row", "text", "n_words", "spans", "items"])

        marked = marked.mapInArrow(run, marked.schema)
    return marked if blocks else mark_passages(docs, _no_items(spark), window)


def _no_items(spark: SparkSession) -> DataFrame:
    """A benchmark of one item without words: it marks nothing, but the words are counted."""
    return spark.range(1).select(F.lit(None).cast("string").alias("item_id"), F.lit("").alias("text"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    most_coverage: float = MOST_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    A document loses the text from the first to the last hit word of each span.  It goes
    entirely when more than ``most_coverage`` of its words are hit.  ``n_chars``, if present,
    follows the new text; documents without a hit stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            raw = split_words(batch.column("text"), NOT_ALPHANUMERIC).data
            texts, keep = batch.column("text").to_pylist(), []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                first, hit = words.first[i], sum(spans[1::2]) - sum(spans[::2])
                keep.append(hit <= most_coverage * words.counts[i])
                if spans and keep[-1]:
                    cuts = [words.texts[i]]
                    for start, end in zip(spans[::2], spans[1::2], strict=True):
                        cuts += [words.starts[first + start], words.ends[first + end - 1]]
                    cuts.append(words.texts[i + 1])
                    texts[i] = b"".join(raw[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2], strict=True)).decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()),
                 pa.array([bool(s) for s in batch.column("spans").to_pylist()])],
                ["row", "text", "cut"]).filter(pa.array(keep))

    marked = mark_passages(docs, benchmark, window).select("row", "text", "spans")
    schema = marked.select("row", "text", F.lit(True).alias("cut")).schema
    cut = marked.mapInArrow(run, schema)
    columns = []
    for field in docs.schema:
        value = F.col("row").getField(field.name)
        if field.name == "text":
            value = F.col("text")
        elif field.name == "n_chars":
            value = F.when(F.col("cut"), F.length("text").cast(field.dataType)).otherwise(value)
        columns.append(value.alias(field.name))
    return cut.select(*columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document overlaps with the benchmark.

    ``items_sha256`` is the digest of the ids of the items found, sorted as text and joined by
    commas.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                      F.lit(0).cast("long"), lambda total, x: total + x)
    return marked.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the passages of the folder's ``benchmark`` table."""
    return remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
