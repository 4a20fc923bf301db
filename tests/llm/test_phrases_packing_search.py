"""Phrases, packing and ranked search against brute force on small texts that the tests make up."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm import collocations, lexical_search, packing

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: repeated phrases, null, empty, wordless and very long texts, repeated rows."""
    rng = random.Random(11)
    words = ["The", "the", "Élan", "of", "night", "x", "x", "Zoë", "42", "a-b", "l'été", "it's", "<|endoftext|>", "—",
             "\x01z"]
    marks = ["", "", "", "", ",", ".", "!", "\n", "  ", "\t"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
    made = [None, "", " \n\t ", "?!.", "one", "again " * 700, "w" * 9000, prose(9000)]
    made += [prose(rng.randrange(1, 90)) for _ in range(60)]
    made += [made[9], made[9]]
    return [(i, text, [None, "en", "de"][i % 3]) for i, text in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame(texts, "doc_id long, text string, lang string").select(
        "*", F.lit(1).alias("offset"), F.lit("x").alias("rank"), F.lit("y").alias("score"),
        F.lit(2).alias("n")).repartition(3)


def best_phrases(texts, least, most):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                counts[lang].update(tuple(words[i:j]) for j in range(i + 1, min(i + 4, len(words)) + 1))
    best = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p in frequent.keys() - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        best += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return best


@pytest.mark.parametrize("group", [1_000_000, 300, 0])
def test_phrases_equal_direct_counts(docs, texts, monkeypatch, group):
    monkeypatch.setattr(collocations, "GROUP", max(1, group))
    found = [tuple(row) for row in collocations.collocations(docs, least=5, most=40).collect()]
    wanted = best_phrases(texts, 5, 40)
    assert len(wanted) > 60
    assert sorted(found) == sorted(wanted)


def test_scores_of_huge_counts_are_exact(spark, monkeypatch):
    huge = 9_000_000_000_000_000_001
    phrases = spark.createDataFrame(
        [("en", "a b", 2, huge // 2), ("en", "a", 1, huge // 2), ("en", "b", 1, huge // 2 - 7)],
        "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", huge)], "lang string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: (phrases, totals))
    row = collocations.collocations(phrases).first()
    assert row.score == 2_000_000 * (huge // 2) // (huge // 2 * 2 - 7)


def test_pieces_hold_the_ids_of_whole_texts(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, wanted = Tokenizer.from_file(path), []
    for doc_id, text, _ in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 500):
            part = ids[at:at + 500]
            wanted.append((doc_id, at // 500, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    pieces = packing.token_pieces(docs, path, 500)
    found = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids")).collect()
    assert sorted(tuple(row) for row in found) == sorted(wanted)
    packed = packing.pack(pieces, 500)
    rows = packing.sequences(packed).collect()
    assert len(rows) == -(-sum(w[3] for w in wanted) // 500)
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 2000 for row in rows)
    assert Counter(n for row in rows for n in row.lengths) == Counter(w[3] for w in wanted)


def one_by_one(lengths, limits):
    """Best-fit with a sequence per entry."""
    open_ = []
    for n in sorted(lengths, reverse=True):
        fits = [(sum(((r - d) / c) ** 2 for r, d, c in zip(bin_, (n, 1, n * n), limits)), i)
                for i, bin_ in enumerate(open_) if all(r >= d for r, d in zip(bin_, (n, 1, n * n)))]
        at = min(fits)[1] if fits else len(open_)
        if not fits:
            open_.append(list(limits))
        open_[at] = [r - d for r, d in zip(open_[at], (n, 1, n * n))]
    return sorted(open_)


@pytest.mark.parametrize("limits", [(40, 40, 1600), (40, 3, 1600), (40, 6, 900), (64, 64, 1024)])
def test_plan_is_that_of_packing_one_by_one(limits):
    rng = random.Random(3)
    lengths = [rng.choice([1, 1, 2, 3, 5, 8, 13, 17, 21, 29, 30]) for _ in range(400)]
    left, numbers = defaultdict(lambda: list(limits)), defaultdict(list)
    for length, first, end, each, sequence, offset in packing.plan_sequences(Counter(lengths), *limits):
        for i in range(end - first):
            bin_ = left[sequence + i // each]
            assert limits[0] - bin_[0] == offset + i % each * length
            bin_[:] = [r - d for r, d in zip(bin_, (length, 1, length * length))]
            numbers[length].append(first + i)
    assert all(sorted(found) == list(range(lengths.count(length))) for length, found in numbers.items())
    assert min(min(bin_) for bin_ in left.values()) >= 0
    assert sorted(left.values()) == one_by_one(lengths, limits)


def test_too_long_pieces_and_empty_tables(spark):
    pieces = "doc_id long, piece int, length long"
    with pytest.raises(ValueError, match="exceeds the capacity"):
        packing.pack(spark.createDataFrame([(1, 0, 30)], pieces), 40, most_attention=100)
    assert packing.pack(spark.createDataFrame([], pieces)).collect() == []
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert collocations.collocations(empty).collect() == []
    assert lexical_search.search(empty, items).collect() == []
    assert lexical_search.search(spark.createDataFrame([(1, "a", "en")], empty.schema), items.limit(0)).collect() == []


@pytest.mark.parametrize("postings, item_bytes", [(1_000_000, 1 << 20), (60, 50)])
def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch, postings, item_bytes):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    items = [(1, "the night of nights"), (2, "ÉLAN x x X the 42"), (3, "unheard"), (4, None), (5, "?"), (6, "zoë"),
             (7, "a b été it s endoftext w")]
    words = {doc_id: re.findall(TERM, lower(text)) for doc_id, text, _ in texts}
    held = {doc_id: Counter(w) for doc_id, w in words.items() if w}
    n, total = len(held), sum(map(len, words.values()))
    df, wanted = Counter(t for c in held.values() for t in c), []
    for item_id, text in items:
        scores = []
        for doc_id, tf in held.items():
            m = 25 + 75 * len(words[doc_id]) * n // total
            weigh = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in re.findall(TERM, lower(text)) if t in tf)
            scores += [(-score, doc_id)] if score else []
        wanted += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(row) for row in found.collect()) == sorted(wanted)
