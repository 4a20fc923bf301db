"""Corpus operators against brute force on small texts that the tests make up."""

import math
import random
import re
import zlib
from functools import partial

import pytest
from pyspark.sql import functions as F

from mercato.llm import (
    decontamination, license_scan, license_texts, mixing, near_duplicates, nearest, quality, repeated_passages,
    secret_scan, sharding, toxicity,
)

SPACES = r"[^\x20\x09-\x0D]+"


def words_of(text, pattern=SPACES, lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(pattern, text)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, nulls, empty and very long texts."""
    rng = random.Random(5)
    words = ["Élan", "the", "of", "night", "x", "harbour", "Zoë", "42", "réseau", "a-b", "longerwordthaneight", "!!", "ß"]
    prose = lambda n: [rng.choice(words) + str(rng.randrange(40)) for _ in range(n)]
    base, passage = prose(150), prose(60)
    made = [None, None, "", " \n\t ", "one", "one", "One two", "one two three", " ".join(base), " ".join(base)]
    for edits in (1, 1, 2, 3, 4, 6, 9, 15):
        copy = list(base)
        for at in rng.sample(range(len(copy)), edits):
            copy[at] = "edited"
        made.append("  ".join(copy))
    for n in (5, 8, 9, 12, 15, 16, 20):
        short = prose(n)
        made += [" ".join(short), " ".join([*short, "end"]), " ".join(["start", *short[1:]])]
    made += ["\n".join(prose(n) + passage + prose(n)) for n in (0, 10, 80)]
    made += ["again " * 500, "w" * 70_000, " ".join(prose(20_000))]
    return [*enumerate(made), (3, made[8]), (8, made[8]), (None, made[9]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves."""
    return spark.createDataFrame(texts, "doc_id long, text string").select(
        "doc_id", "text", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
        F.lit(1).alias("row"), F.lit("x").alias("spans"), F.lit(2).alias("slot")).repartition(3)


def same(found, wanted):
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, wanted))


def test_repeated_windows_are_removed(docs, texts):
    seen, split = {}, [words_of(t) for _, t in texts]
    for words in split:
        for i in range(len(words) - 34):
            seen[tuple(words[i:i + 35])] = seen.get(tuple(words[i:i + 35]), 0) + 1
    wanted = []
    for (doc_id, _), words in zip(texts, split, strict=True):
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        wanted.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    same(repeated_passages.remove_repeats(docs).collect(), wanted)


def near_groups(texts, percent=85, shingle=4):
    """Id, set size and group of every text, by comparing all pairs."""
    sets = []
    for _, text in texts:
        w = words_of(text, lower=True)
        sets.append({tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((d for (d, _), h in zip(texts, group, strict=True) if h == g and d is not None), default=None)
             for g in group}
    return [(d, len(s), least[g] if s else d) for (d, _), s, g in zip(texts, sets, group, strict=True)]


def test_near_duplicates_match_all_pairs(docs, texts):
    same(near_duplicates.group_near_duplicates(docs).collect(), near_groups(texts))


@pytest.mark.parametrize("percent, shingle", [(85, 4), (80, 5)])
def test_copies_around_the_threshold_match_all_pairs(spark, percent, shingle):
    """Made-up copies of texts that are absent themselves; some copies are copied and edited again."""
    rng, made = random.Random(11), []
    for length in (60, 120, 200):
        copies = [[f"w{rng.randrange(5000)}" for _ in range(length)]]
        for _ in range(60):
            copy = list(rng.choice(copies[:1] * 5 + copies))
            for at in rng.sample(range(length), rng.randrange(1, length // 14)):
                copy[at:at + rng.randrange(2)] = [f"e{rng.randrange(5000)}"]
            copies.append(copy)
        made += [" ".join(copy) for copy in copies[1:]]
    texts = list(enumerate(made))
    wanted = near_groups(texts, percent, shingle)
    assert 3 < len({group for *_, group in wanted}) < len(texts)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), percent, shingle)
    same(found.collect(), wanted)


def test_texts_with_a_long_passage_in_common_are_not_compared(spark):
    # Made-up words: one passage of 120 words, followed by 180 words of each text's own.
    passage = [f"w{i}" for i in range(120)]
    texts = [(" ".join([*passage, *(f"own{t}x{i}" for i in range(180))]),) for t in range(60)]
    keys = (spark.createDataFrame(texts, "text string")
            .mapInArrow(partial(near_duplicates._keys, 85, 4), "key long, node long, kind byte, need int"))
    assert near_duplicates._shared_lists(keys).isEmpty()


def test_a_group_with_many_centres_keeps_few_links(spark):
    # Made-up links: 200 nodes, each linked to the same 20 centres; two nodes apart from them.
    links = spark.createDataFrame([(c, n) for c in range(20) for n in range(100, 300)] + [(900, 901)], "centre long, node long")
    assert near_duplicates._thinned(links).count() <= 220
    found = {r.node: r.component for r in near_duplicates.connected(links).collect()}
    assert found == {n: 0 for n in [*range(20), *range(100, 300)]} | {900: 900, 901: 900}


def test_a_copy_with_a_fifth_appended_goes(spark):
    # Made-up words; the texts share 296 of 356 runs of five words.
    text = " ".join(f"w{i}" for i in range(300))
    longer = " ".join([text, *(f"x{i}" for i in range(60))])
    table = spark.createDataFrame([(1, text), (2, longer), (3, "other words")], "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(spark, table, "").collect()} == {1, 3}


def test_one_document_of_each_group_stays(spark, docs):
    kept = near_duplicates.drop_near_duplicates(spark, docs, "")
    groups = near_duplicates.group_near_duplicates(kept).where("n_shingles > 0")
    assert kept.schema == docs.schema
    assert groups.count() == groups.select("component_id").distinct().count()


def test_benchmark_windows_are_found_and_cut(spark, docs, texts):
    items = [(1, " ".join(words_of(texts[8][1])[20:50])), (2, "ONE two"), (3, None), (4, "..."), (None, "start"), (2, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern, wanted = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", []
    for doc_id, text in texts:
        words, hit, found = words_of(text, pattern, True), set(), set()
        for item, item_text in items:
            own = words_of(item_text, pattern, True)
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    found |= {str(item)} - {"None"}
        wanted.append((doc_id, len(words), sorted(found), sorted(hit)))
    for block_words in (200_000, 15):
        marked = decontamination.mark_passages(docs, benchmark, block_words=block_words)
        got = [(r.row.doc_id, r.n_words, r["items"], [j for a, b in zip(r.spans[::2], r.spans[1::2], strict=True)
                                                      for j in range(a, b)]) for r in marked.collect()]
        same(got, wanted)
    cleaned = decontamination.remove_passages(docs, benchmark)
    assert cleaned.schema == docs.schema
    assert decontamination.mark_passages(cleaned, benchmark.where("item_id = 1")).where("size(spans) > 0").isEmpty()
    assert decontamination.mark_passages(docs, benchmark.limit(0)).where("size(spans) > 0").isEmpty()


def test_nearest_vectors_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 2)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.5, rng.random()]) for _ in range(6)]) for i in range(400)]
    odd = [(400, None), (500, [1.0, None]), (600, [math.nan] * 6), (700, [math.inf] * 6), (None, [1.0] * 6), (800, []), rows[0], rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = nearest.integer_vectors(table)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    wanted = []
    for q in range(0, 400, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    same(nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect(), wanted)


@pytest.mark.parametrize("sizes", [[5000, 3000, 1000, 20], [9000, *range(900, 919)], [40_000, *[30] * 250]])
def test_mixing_keeps_every_prefix_near_its_targets(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, n int")
    docs = table.select(F.explode(F.sequence(F.lit(1), "n")).alias("doc_id"), "source")
    placed = mixing.place(docs, [F.col("doc_id")]).select("row.source", "weight", "block", "slot", "place").collect()
    assert len(placed) == sum(sizes)
    total = sum(n**0.5 for n in sizes)
    slots = {}
    for r in placed:
        target = sizes[int(r.source[1:])] ** 0.5 / total
        assert r.weight == pytest.approx(target, rel=1e-6)
        # Before and after its slot, the source is less than one block away from its target.
        assert abs(r.block - target * r.slot) < 1 + 1e-6 and abs(r.block + 1 - target * (r.slot + 1)) < 1 + 1e-6
        assert slots.setdefault(r.slot, (r.source, r.block)) == (r.source, r.block)


def test_mixing_keeps_all_rows(spark):
    rows = spark.createDataFrame([(i % 90, None if i % 7 == 0 else f"s{i % 3}") for i in range(900)], "doc_id long, source string")
    mixed = mixing.mix_documents(spark, rows, "")
    assert mixed.exceptAll(rows).isEmpty() and mixed.count() == 900
    assert mixing.mix_documents(spark, rows.limit(0), "").isEmpty()


def test_shards_are_even_and_keep_copies_together(spark, docs, texts):
    made = spark.range(1000).select("id", F.when(F.col("id") < 330, "hot").otherwise(F.concat(
        F.lit("t"), (F.col("id") / 3).cast("int").cast("string"))).alias("text")).toDF("doc_id", "text")
    for table, n in ((made, 1000), (docs, len(texts)), (docs.limit(0), 0), (docs.limit(3), 3)):
        shards, groups = {}, {}
        for r in sharding.shard_documents(spark, table, "").collect():
            shards.setdefault(r.shard, []).append(r.slot)
            groups.setdefault((r.text_crc32, r.size), set()).add(r.shard)
        sizes = [len(shards.get(s, [])) for s in range(8)]
        assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
        assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
        if n == 1000:
            assert len(groups.pop((zlib.crc32(b"hot"), 4))) <= 4
            assert sum(len(g) > 1 for g in groups.values()) <= 0.1 * len(groups)


def test_shards_hold_texts_in_mixed_order_and_keep_shared_passages_together(spark):
    # Made-up documents: each four share a passage, all of them a common one.
    words = lambda name, n: " ".join(f"{name}.{i}" for i in range(n))
    made = [(i, f"s{i % 3}", " ".join([words(f"own{i}", 30), words(f"group{i % 400}", 45), words("all", 40)])) for i in range(1600)]
    table = spark.createDataFrame(made, "doc_id long, source string, text string")
    mixed = mixing.position_documents(spark, table, "").checkpoint()
    found = sharding.shard_positioned_documents(spark, mixed, "")
    assert found.columns == ["doc_id", "source", "text", "shard", "slot"]
    rows, position = found.collect(), {r.doc_id: r.position for r in mixed.collect()}
    assert sorted((r.doc_id, r.source, r.text) for r in rows) == made
    groups = {}
    for shard in range(8):
        held = sorted((r.slot, position[r.doc_id]) for r in rows if r.shard == shard)
        assert [slot for slot, _ in held] == list(range(200)) and held == sorted(held, key=lambda x: x[1])
    for r in rows:
        groups.setdefault(r.doc_id % 400, set()).add(r.shard)
    assert sum(len(g) > 1 for g in groups.values()) <= 0.1 * len(groups)
    assert sharding.shard_positioned_documents(spark, mixed.limit(0), "").isEmpty()


def test_earlier_positions_and_shards_are_replaced(spark):
    made = [(i, "s", f"text {i}", -1, "old", -1) for i in range(40)]
    table = spark.createDataFrame(made, "doc_id long, source string, text string, position long, shard string, slot long")
    mixed = mixing.position_documents(spark, table, "").checkpoint()
    found = sharding.shard_positioned_documents(spark, mixed, "")
    assert found.columns == ["doc_id", "source", "text", "shard", "slot"]
    same(found.select("shard", "slot").collect(), [(shard, slot) for shard in range(8) for slot in range(5)])


def test_secrets_have_their_positions(spark):
    # All credentials here are made up for the test.
    rng = random.Random(1)
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48))
    rows = [(1, f"é😀 Password = 'abcdef' {key} tail"), (2, None), (3, "token: abc"), (4, "AKIA" + "A1" * 8 + " " + "0a" * 12),
            (5, "anordinarybutverylongwordinlowercaseletters"), (6, "0123456789" * 3), (1, f"é😀 Password = 'abcdef' {key} tail")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = lambda r: tuple([tuple(s) for s in r[k]] for k in ("assign", "access", "hex", "random"))
    same([(r.doc_id, *spans(r)) for r in found],
         [(1, [(3, 21)], [], [], [(23, 71)])] * 2 + [(2, [], [], [], []), (3, [], [], [], []),
          (4, [], [(0, 20)], [(21, 45)], []), (5, [], [], [], []), (6, [], [], [(0, 30)], [])])


def test_licenses_are_known_in_other_spellings(spark):
    mit = license_texts.LICENSES[1][1]
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("\n", "  ")), (2, None), (3, ""),
            (4, "x\nreleased under the *MIT licence*\ny"), (5, mit + " but")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = license_scan.known_licenses(spark)
    same(license_scan.find_licenses(docs, known).collect(),
         [(1, 0, "MIT"), (1, 3, "MIT"), (2, 0, None), (3, 0, None), (4, 0, None), (4, 2, "MIT"), (5, 0, None)])
    assert license_scan.find_licenses(docs, known.limit(0)).where("license_id is not null").isEmpty()


def test_usual_license_files_and_notices_are_known(spark):
    texts = dict(license_texts.full_texts()[::-1])
    isc, bsd = (next(text for name, text in license_texts.LICENSES if name == wanted) for wanted in ("ISC", "BSD-3-Clause"))
    holder = "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n"
    rows = [(name, text) for name, text in texts.items()] + [
        ("ISC", f"ISC License\n\n{holder}{isc}"), ("BSD-3-Clause", f"BSD 3-Clause License\n\n{holder}{bsd}"),
        ("BSD-3-Clause", holder + bsd.replace("the copyright holder nor", "Person Ltd. nor").replace("1. ", "* ").replace(
            "2. ", "* ").replace("3. ", "* ")),
        ("Apache-2.0", "This project is licensed under the Apache License 2.0."),
        ("GPL-2.0-or-later", "Distributed under the terms of the GNU General Public License, version 2 or later"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"), (None, "This isn't under the MIT License\n" + holder + isc)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.known_licenses(spark)).where("line = 0").collect()
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    same([(r.doc_id, r.license_id) for r in found], [(i, name) for i, (name, _) in enumerate(rows)])


def test_other_scripts_are_part_of_a_text(spark):
    notice = "Licensed under CC BY 4.0."
    rows = [(i, f"{text}\n{notice}") for i, text in enumerate(["Это длинный текст.", "这是一篇很长的文章。", "هذا نص طويل", "यह एक लंबा लेख है"])]
    rows.append((9, f"Это текст (c) 2020\n{notice}"))
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.known_licenses(spark))
    same(found.collect(), [(i, line, "CC-BY-4.0" if line else None) for i, _ in rows for line in (0, 2)])


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: toxic ones hold an invented insult, poor ones are full of marks."""
    rng = random.Random(2)
    prose = lambda: [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 200))]
    rows = []
    for i in range(900):
        words, toxic, good = prose(), i % 6 == 0, i % 5 != 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Grubnik", "flarnhead,"])
        rows.append((i, " ".join(words if good else [w + "##" for w in words]), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(4)
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


@pytest.mark.parametrize("module, label, threshold", [(toxicity, "toxic", 0.7), (quality, "quality", 0.3)])
def test_models_score_texts_they_have_not_seen(spark, labelled, docs, module, label, threshold):
    table, labels = labelled
    model = module.train(table, labels, ~module.is_held_out())
    held_out = module.score(table, model).join(labels, "doc_id").where(module.is_held_out())
    right = held_out.where((F.col("score") >= threshold) == (F.col(label) == 1)).count()
    assert right >= 0.95 * held_out.count()
    scores = [r.score for r in module.score(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    untrained = module.train(table, labels.limit(0), F.lit(True))
    assert {round(r.score, 6) for r in module.score(docs, untrained).collect()} <= {0.0, 0.5}


def test_toxic_documents_go(labelled, docs):
    table, labels = labelled
    model = toxicity.train(table, labels, F.lit(True))
    kept = toxicity.drop_toxic(table, model).join(labels, "doc_id")
    assert kept.where("toxic = 1").count() <= 3 and kept.where("toxic = 0").count() == labels.where("toxic = 0").count()
    assert toxicity.drop_toxic(docs, model).schema == docs.schema
