"""Interleaving sources so that every stretch of the corpus holds them in target weights.

The rows of each source are cut into blocks, and the corpus is laid out slot by slot, one block
each.  With weight w, block i of a source may not come before slot floor(i / w) and must come
before slot ceil((i + 1) / w).  Taking the open block with the earliest deadline meets every
deadline, because the weights add up to one; after any number of slots each source is then less
than one block away from its target share (proportionate fair scheduling).

Every source has a weight of its own, and the rows without source form one more.  Weights are
whole numbers over their sum, so release times and deadlines are exact.  The schedule is laid out
by one task that reads a row per source and keeps only the next block of each; it writes a row
per block, which the documents find by a join.  When a source runs out, its slots go to open
blocks of others or stay empty, so every row appears exactly once.

Null or empty texts are rows like any other; repeated rows each get a place; an empty table gives
an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.numbering import number_rows
from mercato.session import ensure_checkpoint_dir

BLOCK_ROWS = 16
#: A source's weight follows its rows to this power: below 1, small sources are favoured.
TEMPERATURE = 0.5
#: Weights are rounded to whole parts this much smaller than the weight of a single row.
PARTS = 1 << 24
#: Up to this many sources or blocks go to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
BATCH_ROWS = 50_000


def schedule(blocks: list[int], parts: list[int]) -> Iterator[tuple[int, int, int]]:
    """(source, block of the source, slot) in order of slots, for sources of weight part / sum of parts."""
    total, slot, done, opened = sum(parts), 0, [0] * len(parts), []
    waiting = [(0, source) for source, count in enumerate(blocks) if count]
    while waiting or opened:
        if not opened:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            heapq.heappush(opened, (-(-(done[source] + 1) * total // parts[source]), source))
        _, source = heapq.heappop(opened)
        yield source, done[source], slot
        done[source] += 1
        slot += 1
        if done[source] < blocks[source]:
            heapq.heappush(waiting, (done[source] * total // parts[source], source))


def _slots(block_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sources = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    placed = schedule([-(-rows // block_rows) for _, rows, _ in sources], [part for *_, part in sources])
    while some := list(islice(placed, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some, strict=True)],
                                         ["_source", "block", "slot"])


def source_weights(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """``source``, its number ``_source`` (0, 1, 2, ...), ``_rows``, and its weight as whole ``_part``."""
    counts = docs.groupBy("source").agg(F.count("*").alias("_rows")).withColumns({
        "_part": F.round(F.pow(F.col("_rows").cast("double"), F.lit(temperature)) * PARTS).cast("long"), "_all": F.lit(0)})
    return number_rows(counts, "_all", [F.col("source")], "_source").drop("_all")


def place(docs: DataFrame, order: list[Column], temperature: float = TEMPERATURE,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` as the struct ``row``, with ``weight``, ``block``, ``slot`` and ``place`` in the block.

    ``order`` decides which rows of a source come first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sources = source_weights(docs, temperature).checkpoint()
    count, total, blocks = sources.agg(
        F.count("*"), F.sum("_part"), F.sum(F.ceil(F.col("_rows") / block_rows))).first()
    slots = (sources.select("_source", "_rows", "_part").coalesce(1)
             .mapInArrow(partial(_slots, block_rows), "_source long, block long, slot long"))
    weights = sources.select(F.col("source").alias("_name"), "_source", (F.col("_part") / F.lit(total)).alias("weight"))
    if count <= BROADCAST_ROWS:
        weights = F.broadcast(weights)
    if (blocks or 0) <= BROADCAST_ROWS:
        slots = F.broadcast(slots)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       *[c.alias(f"_order{i}") for i, c in enumerate(order)])
    rows = rows.join(weights, F.col("row.source").eqNullSafe(F.col("_name"))).drop("_name")
    numbered = number_rows(rows, "_source", [F.col(f"_order{i}") for i in range(len(order))], "_index")
    return (numbered.withColumn("block", F.floor(F.col("_index") / block_rows)).join(slots, ["_source", "block"])
            .select("row", "block", "slot", (F.col("_index") % block_rows).cast("int").alias("place"), "weight"))


def _order() -> list[Column]:
    return [F.xxhash64("doc_id"), F.col("doc_id")]


def mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document stands in the mix: its source's weight, block, slot and place."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return place(docs, _order()).select("row.doc_id", "row.source", "weight", "block", "slot", "place")


def position_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` in mixed order, with their ``position`` in it: unique and rising, with gaps.

    A column of that name in ``docs`` is replaced.
    """
    position = (F.col("slot") * BLOCK_ROWS + F.col("place")).alias("position")
    return place(docs.drop("position"), _order()).select("row.*", position).orderBy("position")


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` in mixed order: sorted by slot over all partitions and inside each."""
    return position_documents(spark, docs, data_dir).drop("position")
