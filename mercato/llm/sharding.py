"""Dealing documents to shards of equal size that keep linked documents together.

Documents are linked when they have the same link key: equal texts, or for a corpus without
copies the group that :func:`linked_groups` finds among documents that share passages.  Balanced
label propagation starts from a random shard for each document.  In each round a join tells every
document in which open shard most of its links are, and it asks to move there.  A shard admits
whole groups up to its quota; those that it turns away ask again in the next round.  Groups too
large for one shard ask first and fill one shard after another.  Afterwards documents are moved
from overfull shards to the others, unlinked ones first, until the numbers of rows differ by one
at most.

Every row gets a shard and a slot; the slots of a shard are 0, 1, 2, ... without gaps.  A null
text counts as empty.  Repeated rows are linked documents like any other copies.  With fewer rows
than shards some shards stay empty; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.numbering import BUCKETS, number_rows
from mercato.llm.repeated_passages import shared_passages
from mercato.session import ensure_checkpoint_dir

SHARDS = 8
ROUNDS = 12
#: Rounds in which documents and their links agree on groups.
GROUP_ROUNDS = 6
#: Up to this many slim rows go to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _cases(key: Column, values: list[int | float]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), key.cast("int") + 1)


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def linked_groups(links: DataFrame, key: str, rounds: int = GROUP_ROUNDS) -> DataFrame:
    """``key`` and ``group`` of every document in ``links``, a table of ``key`` and ``link``.

    Label propagation between documents and links: each link takes the label that most of its
    documents have, and each document the label with most weight among its links.  A link weighs
    less the more documents it has, so a passage that many share does not outweigh a rare one.
    No pair of documents is ever formed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(key, "link").distinct().checkpoint()
    labels = links.select(key).distinct().withColumn("group", F.col(key)).checkpoint()
    for _ in range(rounds):
        leading = (links.join(labels, key).groupBy("link", "group").agg(F.count("*").alias("n"))
                   .groupBy("link").agg(F.max(F.struct("n", -F.col("group")))["col2"].alias("label"), F.sum("n").alias("n"))
                   .select("link", (-F.col("label")).alias("group"), F.floor(F.lit(1 << 30) / F.col("n")).alias("weight"))
                   .checkpoint())
        following = (links.join(_small(leading), "link").groupBy(key, "group").agg(F.sum("weight").alias("weight"))
                     .groupBy(key).agg(F.max(F.struct("weight", -F.col("group")))["col2"].alias("label"))
                     .select(key, (-F.col("label")).alias("new")))
        moved = labels.join(following, key).checkpoint()
        labels = moved.select(key, F.col("new").alias("group"))
        if moved.where(F.col("group") != F.col("new")).isEmpty():
            break
    return labels


def shard_rows(rows: DataFrame, link: str, order: list[str], shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to slim ``rows``.

    ``link`` names the column that linked rows share (not null), ``order`` columns that tell rows
    apart; they spread the rows and decide who moves first.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    state = rows.withColumn("shard", F.pmod(F.xxhash64(*order), F.lit(shards)).cast("int"))
    total = rows.count()
    most = -(-total // shards)
    linked = state.groupBy(link).count().where("count > 1").select(link, F.lit(True).alias("linked"))
    state = (state.join(linked, link, "left").fillna(False, ["linked"])
             .withColumn("settled", ~F.col("linked")).checkpoint())
    for step in range(rounds):
        room = [most] * shards
        for row in state.where("linked and settled").groupBy("shard").count().collect():
            room[row["shard"]] -= row["count"]
        open_shards = [s for s in range(shards) if room[s] > 0]
        # Ties between shards are broken by a hash, so that no shard is preferred overall.
        rank = F.when(_cases(F.col("shard"), room) > 0, F.struct("n", F.xxhash64(link, "shard"), "shard"))
        asks = (state.where("not settled").groupBy(link, "shard").agg(F.count("*").alias("n"))
                .groupBy(link).agg(F.sum("n").alias("_size"), F.max(rank)["shard"].alias("goal")))
        if open_shards:
            other = F.pmod(F.xxhash64(link), F.lit(len(open_shards)))
            asks = asks.withColumn("goal", F.coalesce("goal", _cases(other, open_shards)))
        asks = asks.checkpoint()
        largest = asks.agg(F.max("_size")).first()[0]
        if largest is None or not open_shards:
            break
        # Groups that fill a good part of a shard go first, while there is room for them.
        if largest * 4 > most:
            asks = asks.where(F.col("_size") * 4 > most)
        asked = {row["goal"]: row["n"] for row in asks.groupBy("goal").agg(F.sum("_size").alias("n")).collect()}
        share = [min(1.0, max(0, room[s]) / asked[s]) if s in asked else 0.0 for s in range(shards)]
        alone = F.col("_size") > _cases(F.coalesce("goal", F.lit(0)), room)
        draw = F.pmod(F.when(alone, F.xxhash64(F.lit(step), *order)).otherwise(F.xxhash64(F.lit(step), link)),
                      F.lit(1 << 30)) / float(1 << 30)
        moves = F.col("goal").isNotNull() & ~F.col("settled") & (draw < _cases(F.coalesce("goal", F.lit(0)), share))
        state = (state.join(asks, link, "left").withColumn("moves", F.coalesce(moves, F.lit(False)))
                 .withColumns({"shard": F.when(F.col("moves"), F.col("goal")).otherwise(F.col("shard")),
                               "settled": F.col("settled") | F.col("moves")})
                 .drop("_size", "goal", "moves").checkpoint())
    return _level(state, order, shards, total)


def _level(state: DataFrame, order: list[str], shards: int, total: int) -> DataFrame:
    """Move the last rows of overfull shards, unlinked ones first, to the shards with room."""
    held = {(row.shard, row.linked): row.n for row in state.groupBy("shard", "linked").agg(
        F.count("*").alias("n")).collect()}
    first = [held.get((s, True), 0) for s in range(shards)]
    load = [first[s] + held.get((s, False), 0) for s in range(shards)]
    quota = [total // shards] * shards
    for s in sorted(range(shards), key=lambda s: (-first[s], -load[s], s))[:total % shards]:
        quota[s] += 1
    before = [sum(max(0, load[t] - quota[t]) for t in range(s)) for s in range(shards)]
    numbered = number_rows(state.withColumn("_part", F.col("shard") * 2 + F.when(F.col("linked"), 0).otherwise(1)),
                           "_part", [F.col(c) for c in order], "_index")
    slot = F.col("_index") + F.when(F.col("linked"), 0).otherwise(_cases(F.col("shard"), first))
    surplus = slot - _cases(F.col("shard"), quota)
    moved = surplus + _cases(F.col("shard"), before)
    place, start = F.when(surplus < 0, _place(F.col("shard"), slot)), 0
    for s in range(shards):
        if (free := quota[s] - load[s]) > 0:
            place = place.when(moved < start + free, _place(F.lit(s), moved - start + load[s]))
            start += free
    return (numbered.withColumn("_place", place).drop("shard", "_part", "_index", "linked", "settled")
            .withColumns({"shard": F.col("_place.shard"), "slot": F.col("_place.slot")}).drop("_place"))


def _place(shard: Column, slot: Column) -> Column:
    return F.struct(shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, UTF-8 ``size`` (plus one), ``text_crc32``, ``shard`` and ``slot`` of every document.

    The law of the result is ``rows``: the shards' row counts differ by one at most.
    ``grown_shard`` is null, because the shard depends on all documents, not on the id alone.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.struct(F.crc32(text.cast("binary")), F.xxhash64(text)).alias("link"))
    return shard_rows(rows, "link", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def deal_documents(docs: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` in place of their ``position``, sorted by both.

    ``position`` is a unique whole number from 0; the slots of each shard follow it.  ``links``
    holds the ``position`` of documents and a ``link`` that linked ones share.  Columns named
    ``shard`` or ``slot`` in ``docs`` are replaced.
    """
    rows = (docs.select("position").join(linked_groups(links, "position"), "position", "left")
            .select("position", F.coalesce("group", "position").alias("link")).checkpoint())
    dealt = shard_rows(rows, "link", ["position"], shards).select("position", "shard")
    last = rows.agg(F.max("position")).first()[0] or 0
    slots = number_rows(dealt, "shard", [F.col("position")], "slot",
                        F.floor(F.col("position") / (last // BUCKETS + 1))).checkpoint()
    return docs.drop("shard", "slot").join(_small(slots), "position").drop("position").orderBy("shard", "slot")


def shard_positioned_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in their shards, in mixed order; those that share passages stay together."""
    return deal_documents(docs, shared_passages(docs, "position"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in ``documents``."""
    return shard_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
