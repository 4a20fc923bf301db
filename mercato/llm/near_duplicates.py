"""Groups of near-duplicate texts: a similarity join of shingle sets that treats sizes apart.

A text's set holds its distinct runs of ``shingle`` words.  Two texts are linked when the Jaccard
similarity of their sets is at least ``percent`` / 100.  The join looks for common subsets instead
of common single shingles:

* **Small sets.** Up to a certain size, linked sets differ by one shingle at most.  Each small set
  lists itself and its subsets with one shingle less; a set that equals a subset of another is
  linked to it without further checks.
* **Large sets.** Allowing two differences would square the number of subsets, so from that size on
  inverted lists are cheaper.  Their keys are parts of a set: shingles are dealt to more parts
  than linked sets of that size can differ in, so linked sets have a part in common.  Parts hold
  several shingles, hence a passage that many texts share doesn't fill a list by itself.

Texts with equal sets are one node throughout.  Lists are not expanded into all pairs:

1. Linked sets share more than one list, and every set knows how many at least.  Sets on fewer
   lists leave, the others leave their longest lists but for one more than they can spare.  This
   ends the lists of passages that many texts share.
2. Sets that still share lists, directly or through others, are a family.  Each is compared with
   one member, the family's pivot, and keeps its difference from the pivot's set.
3. Two sets of which at most one is linked to the pivot can only be linked if their differences
   overlap by about half.  Inverted lists of the differences, rarest shingles first, find these
   pairs.  Edits are rarely shared, so copies with separate edits seldom meet.  Of those that do,
   only pairs on enough common lists are compared.

All comparisons are exact.

Null texts and texts without words have an empty set, which is linked with nothing.  Texts with
fewer than ``shingle`` words have one shingle, the whole text.  Repeated rows are linked.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.words import WHITE_SPACE, hash_runs, hash_words, mix, slices, split_words
from mercato.session import ensure_checkpoint_dir, stored

SHINGLE = 4
PERCENT = 85
#: What counts as a near copy when a corpus is thinned out.
CORPUS_SHINGLE = 5
CORPUS_PERCENT = 80
#: Large sets are dealt to parts by size class; each class ends at this multiple of the last.
CLASS_RATIO = 1.5
#: Parts beyond the differences allowed: this share of them and ``SPARE_PARTS`` more.  Linked sets
#: agree in more parts than these, so each set can leave as many of its longest lists.  The more it can
#: leave, the longer a passage may be that texts share without being compared.
SPARE_SHARE = 0.5
SPARE_PARTS = 4
#: Up to this many chosen texts are picked from the documents without shuffling all of them.
BROADCAST_ROWS = 500_000


def small_size(percent: int) -> int:
    """The largest size up to which linked sets differ by one shingle at most."""
    size = 1
    while 100 * size < percent * (size + 2):
        size += 1
    return size


def _classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Upper end, number of parts and number of spare parts of each size class."""
    ends = [small_size(percent)]
    while ends[-1] < largest:
        ends.append(int(ends[-1] * CLASS_RATIO) + 1)
    ends = np.array(ends[1:] or [ends[0] + 1], np.int64)
    # Sets of sizes a, b with similarity t differ in (1 - t) / (1 + t) * (a + b) shingles at most.
    differences = 2 * ends * (100 - percent) // (100 + percent)
    spare = (differences * SPARE_SHARE).astype(np.int64) + SPARE_PARTS
    return ends, differences + 1 + spare, spare


def _shingles(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of row and shingle hash, sorted."""
    words = split_words(column, WHITE_SPACE, lower=True)
    hashes = hash_words(words)
    at = np.flatnonzero(words.left() >= shingle)
    rows, found = [words.owner()[at]], [hash_runs(hashes, shingle)[at]]
    for n in range(1, shingle):
        short = np.flatnonzero(words.counts == n)
        rows.append(short)
        found.append(mix(hash_runs(hashes, n)[words.first[short]] + np.uint64(n)))
    owner, shingles = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return owner[new], shingles[new]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the ranges of ``values`` that begin at ``first``; the last entry is the end."""
    return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[first])


def _nodes(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Range of shingles per row, their weights, the sum of weights, and the node (hash of the set)."""
    owner, shingles = _shingles(column, shingle)
    first = np.searchsorted(owner, np.arange(len(column) + 1))
    weights = mix(shingles ^ np.uint64(0xA0761D6478BD642F))
    sums = _sums(weights, first)
    return first, weights, sums, mix(sums + np.diff(first).astype(np.uint64))


def _sizes(shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        first, _, _, nodes = _nodes(batch.column("text"), shingle)
        sizes = np.diff(first)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes),
             pa.array(nodes.view(np.int64), mask=sizes == 0)], ["doc_id", "row_key", "n_shingles", "node"])


#: Kinds of lists; ``PART`` + k is the kind of size class k.
WHOLE, SUBSET, PART = 0, 1, 2


def _keys(percent: int, shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists that each node is on: key, node, kind (``PART`` and up: one per size class) and ``need``.

    A node shares at least ``need`` lists of one such kind with each larger set it is linked to.
    """
    small = small_size(percent)
    for batch in slices(batches, "text"):
        first, weights, sums, nodes = _nodes(batch.column("text"), shingle)
        sizes = np.diff(first)
        _, distinct = np.unique(nodes, return_index=True)
        chosen = np.zeros(len(sizes), bool)
        chosen[distinct] = sizes[distinct] > 0
        owner = np.repeat(np.arange(len(sizes)), sizes)
        keys, holders, kinds, needs = [], [], [], []

        def add(key: np.ndarray, rows: np.ndarray, kind: int, need: np.ndarray | None = None,
                found=(keys, holders, kinds, needs), nodes=nodes) -> None:
            need = np.ones(len(key), np.int32) if need is None else need.astype(np.int32)
            for column, values in zip(found, (mix(key + np.uint64(kind >= PART)), nodes[rows],
                                              np.full(len(key), kind, np.int8), need), strict=True):
                column.append(values)

        rows = np.flatnonzero(chosen & (sizes <= small))
        add(sums[rows] + sizes[rows].astype(np.uint64), rows, WHOLE)
        less = (chosen & (sizes <= small) & (100 * (sizes - 1) >= percent * sizes))[owner]
        rows = owner[less]
        add(sums[rows] - weights[less] + (sizes[rows] - 1).astype(np.uint64), rows, SUBSET)

        ends, parts, spare = _classes(percent, int(sizes.max(initial=0) * 100 // percent) + 1)
        lowest = -(-percent * (small + 1) // 100)
        own = np.searchsorted(ends, sizes)
        above = np.searchsorted(ends, sizes * 100 // percent)
        for k in range(len(ends)):
            # A set is also on the lists of the next class if a larger linked set may be there.
            rows = np.flatnonzero(chosen & (sizes >= lowest) & (own <= k) & (above >= k))
            if not len(rows):
                continue
            place = np.full(len(sizes), -1)
            place[rows] = np.arange(len(rows))
            inside = place[owner] >= 0
            m = int(parts[k])
            part = ((weights[inside] >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
            at = place[owner[inside]] * m + part
            order = np.argsort(at, kind="stable")
            bounds = np.searchsorted(at[order], np.arange(len(rows) * m + 1))
            held = np.diff(bounds).reshape(-1, m)
            key = _sums(mix(weights[inside][order]), bounds).reshape(-1, m)
            key = mix(key + np.arange(m, dtype=np.uint64)) + np.uint64(k)
            # Empty parts say little and are left out, unless so many are empty that no other may agree.
            empty = (held == 0).sum(1)
            many = empty > spare[k]
            on = (held > 0) | many[:, None]
            add(key[on], np.repeat(rows, on.sum(1)), PART + k,
                np.repeat(np.where(many, 1, 1 + spare[k] - empty), on.sum(1)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(holders).view(np.int64)),
             pa.array(np.concatenate(kinds)), pa.array(np.concatenate(needs))], ["key", "node", "kind", "need"])


def _differences(shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set sizes of ``text`` and ``pivot_text``, and the shingles that only one of them has."""
    for batch in slices(batches, "text"):
        pairs = [_shingles(batch.column(c), shingle) for c in ("text", "pivot_text")]
        size, pivot_size = (np.bincount(owner, minlength=len(batch)) for owner, _ in pairs)
        owner, shingles = (np.concatenate(x) for x in zip(*pairs, strict=True))
        order = np.lexsort((shingles, owner))
        owner, shingles = owner[order], shingles[order]
        twice = (owner[1:] == owner[:-1]) & (shingles[1:] == shingles[:-1])
        single = np.ones(len(owner), bool)
        single[1:] &= ~twice
        single[:-1] &= ~twice
        offsets = np.searchsorted(owner[single], np.arange(len(batch) + 1)).astype(np.int32)
        only = pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles[single].view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("family"), batch.column("node"), pa.array(size), pa.array(pivot_size), only],
            ["family", "node", "size", "pivot_size", "only"])


def _small(rows: DataFrame) -> DataFrame:
    """``rows`` (of a few numbers each), to be sent to every task if there are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _thinned(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same nodes: each node and its other centres are linked to its least centre.

    The members of a large group are on many lists, each with a centre of its own, but these centres are few.
    """
    least = F.min("centre").over(Window.partitionBy("node"))
    return (links.select("centre", "node").distinct().withColumn("_least", least)
            .select(F.col("_least").alias("centre"), F.explode(F.array("node", "centre")).alias("node"))
            .where("centre <> node").distinct())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node in ``links`` (``centre``, ``node``)."""
    links = _thinned(links)
    both = links.union(links.select("node", "centre")).toDF("node", "other").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), F.col("component").alias("near")), "other")
                .groupBy("node").agg(F.min("near").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("near"))
        # The label of a label is at most as large and cuts long chains in half.
        jumps = labels.select(F.col("node").alias("near"), F.col("component").alias("jump"))
        moved = lower.join(jumps, "near", "left").select(
            "node", F.least("near", "jump").alias("component"), (F.least("near", "jump") < F.col("component")).alias("moved"))
        moved = stored(moved)
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _shared_lists(keys: DataFrame) -> DataFrame:
    """Of the parts' lists, those by which linked nodes can still be found: ``key`` and ``node``.

    Two linked nodes share at least ``need`` lists of a kind.  If each leaves the ``need`` - 1
    longest of its lists, in an order that is the same for all, they still share one.
    """
    held = Window.partitionBy("node", "kind")
    length = F.count("*").over(Window.partitionBy("key"))
    enough = (keys.withColumn("_held", F.count("*").over(held)).where("_held >= need")
              .withColumn("_length", length).where("_length > 1"))
    return (enough.withColumn("_place", F.row_number().over(held.orderBy(F.desc("_length"), "key")))
            .where("_place >= need").select("key", "node")
            .withColumn("_length", length).where("_length > 1").drop("_length"))


def _far_links(compared: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of a family of which at least one is not linked to the pivot.

    With sets X, Y and pivot P, X and Y differ exactly where their differences from P differ.  If Y
    is not linked to P, a link between X and Y therefore needs an overlap of these differences that
    X can tell from its own size and difference alone (``need``).
    """
    some = compared.where("far").select("family").distinct()
    members = compared.where(F.size("only") > 0).join(some, "family", "left_semi")
    less, more = 100 - percent, 100 + percent
    own = members.select(
        "family", "node", "far", "size", F.size("only").alias("apart"), F.explode("only").alias("shingle"),
        (F.floor((more * F.size("only") + less * (F.col("pivot_size") - F.col("size"))) / (2 * more)) + 1).alias("need"))
    holders = Window.partitionBy("family", "shingle")
    node = Window.partitionBy("family", "node")
    own = (own.withColumn("_far", F.sum(F.col("far").cast("long")).over(holders))
           .withColumn("_all", F.count("*").over(holders)).where("_far > 0 and _all > 1").checkpoint())
    first = (own.where(F.col("_far") > F.col("far").cast("long"))
             .withColumn("_held", F.count("*").over(node)).where("_held >= need")
             .withColumn("_place", F.row_number().over(node.orderBy(F.desc("_far"), "shingle")))
             .where("_place >= need").select("family", "shingle", "node", "size", "apart", "need", "far").checkpoint())
    # Two far sets both know how much they must share, so both leave their most frequent shingles.
    near, both = (rows.drop("far").withColumnsRenamed({c: f"other_{c}" for c in ("size", "apart", "need")} | {"node": "other"})
                  for rows in (first.where("not far"), first.where("far")))
    whole = own.where("far").select("family", "shingle", "node", "size", "apart", F.lit(1).cast("long").alias("need"))
    met = (whole.join(near, ["family", "shingle"])
           .unionByName(first.where("far").drop("far").join(both, ["family", "shingle"]).where("node < other")))
    # Linked sets differ by ``allowed`` at most, and so do their sizes and their distances from the pivot.
    allowed = F.floor(less * (F.col("size") + F.col("other_size")) / more)
    unlike = F.greatest(F.abs(F.col("size") - F.col("other_size")), F.abs(F.col("apart") - F.col("other_apart")))
    # Of the shingles that both differences hold, those left out are fewer than the larger ``need``.
    common = F.ceil((F.col("apart") + F.col("other_apart") - allowed) / 2) - F.greatest("need", "other_need") + 1
    pairs = (met.where(unlike <= allowed).groupBy("node", "other", common.alias("common"))
             .agg(F.count("*").alias("_met")).where("_met >= common").select("node", "other"))
    sets = members.select("node", "size", "only")
    others = members.select(F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("only").alias("other_only"))
    apart = F.size("only") + F.size("other_only") - 2 * F.size(F.array_intersect("only", "other_only"))
    return (pairs.join(sets, "node").join(others, "other")
            .where(more * apart <= less * (F.col("size") + F.col("other_size")))
            .select(F.col("other").alias("centre"), "node"))


def _components(docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles`` and ``component`` (null for empty sets) of every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", _row_key().alias("row_key"))
    sizes = docs.mapInArrow(partial(_sizes, shingle), f"doc_id {doc_id}, row_key long, n_shingles long, node long").checkpoint()
    by_key = Window.partitionBy("key")
    lists = (docs.select("text").mapInArrow(partial(_keys, percent, shingle), "key long, node long, kind byte, need int")
             .repartition("key").dropDuplicates(["key", "node", "kind"])
             .withColumn("_length", F.count("*").over(by_key)).where("_length > 1").drop("_length").checkpoint())
    # A list of small sets holds one whole set at most, and sets that have it as a subset.
    whole = F.min(F.when(F.col("kind") == WHOLE, F.col("node"))).over(by_key)
    links = lists.where(F.col("kind") < PART).withColumn("centre", whole).where("centre <> node").select("centre", "node")

    shared = _shared_lists(lists.where(F.col("kind") >= PART)).checkpoint()
    ties = shared.withColumn("centre", F.min("node").over(by_key)).where("centre <> node").select("centre", "node")
    families = connected(ties).withColumnRenamed("component", "family")
    # The member on the most and longest lists is likely to be near to most others.
    weight = shared.withColumn("_length", F.count("*").over(by_key)).groupBy("node").agg(F.sum("_length").alias("weight"))
    pivots = (families.join(weight, "node").groupBy("family")
              .agg(F.max(F.struct("weight", "node"))["node"].alias("pivot")))
    chosen = (families.join(pivots, "family").join(sizes.groupBy("node").agg(F.min("row_key").alias("row_key")), "node")
              .select("family", "node", "row_key", (F.col("node") == F.col("pivot")).alias("is_pivot")).checkpoint())
    texts = docs.select("row_key", "text").join(_small(chosen), "row_key").drop("row_key")
    pivot_texts = texts.where("is_pivot").select("family", F.col("text").alias("pivot_text")).dropDuplicates(["family"])
    compared = (texts.join(pivot_texts, "family")
                .select("family", "node", "text", "pivot_text")
                .mapInArrow(partial(_differences, shingle), "family long, node long, size long, pivot_size long, only array<long>")
                .dropDuplicates(["node"]).withColumn("far", (100 + percent) * F.size("only") > (100 - percent) * (F.col("size") + F.col("pivot_size")))
                .checkpoint())
    near = compared.where("not far").join(pivots, "family").where("pivot <> node").select(F.col("pivot").alias("centre"), "node")
    labels = connected(links.union(near).union(_far_links(compared, percent)))
    return sizes.join(labels, "node", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component", "node").alias("component"))


def group_near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id among all texts reachable by links."""
    rows = _components(docs, percent, shingle)
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group, the one with the least id; all columns stay.

    Documents with an empty set are groups of their own.  Rows that agree in id and text are one
    document.
    """
    kept = (_components(docs, CORPUS_PERCENT, CORPUS_SHINGLE).groupBy(F.coalesce("component", "row_key"), F.col("component").isNull())
            .agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("_row_key")).select("_row_key"))
    return (docs.withColumn("_row_key", _row_key()).join(kept.hint("shuffle_hash"), "_row_key", "left_semi")
            .dropDuplicates(["_row_key"]).drop("_row_key"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
