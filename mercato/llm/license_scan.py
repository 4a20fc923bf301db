"""Recognising licences by the digest of their canonical text.

A text is brought to canonical form: lower case, copyright lines removed, everything but
letters and digits (of any script) dropped, and equivalent spellings made one.  Its digest is then
joined with the digests of known licences and notices.  Both the entire text of a document and
each of its lines are looked up, so a document that is a licence and a notice inside other text
are both found.

Only DataFrame functions are used.  The result has a row with ``line`` 0 for the entire text of
every document, whose ``license_id`` is null if it is no known licence, and a row for each line
that is one.  Null and empty texts have no licence; repeated rows get equal rows; an empty table
of documents gives an empty result, an empty table of licences finds none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.license_texts import (
    ENDORSEMENT, EQUIVALENT_WORDS, LICENSES, NOTICE, TITLE, full_texts, notices,
)

COPYRIGHT_LINE = r"(?imU)^\W*(copyright\s*(\(c\)|©|\d)|\(c\)\s*(copyright\b|\d)|©).*$|^\W*all\s+rights\s+reserved\W*$"


#: Up to this many known texts go to every task; more are joined by a shuffle.
BROADCAST_ROWS = 100_000


def canonical(text: Column) -> Column:
    """Letters and digits of a text in canonical form; line breaks stay."""
    marked = F.lit(False)
    for mark in ("opyright", "OPYRIGHT", "(c)", "(C)", "©", "ights reserved", "ights Reserved", "IGHTS RESERVED"):
        marked = marked | text.contains(mark)
    text = F.when(marked, F.regexp_replace(text, COPYRIGHT_LINE, "")).otherwise(text)
    text = F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\n]+", ""))
    for other, usual in EQUIVALENT_WORDS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def digest(canonical_text: Column) -> Column:
    """SHA-256 of a canonical text, whatever its line breaks."""
    return F.sha2(F.replace(canonical_text, F.lit("\n")).cast("binary"), 256)


def notice_digest(canonical_text: Column) -> Column:
    """Digest of a canonical text; the usual beginnings of notices count as the same."""
    begins = F.substring(canonical_text, 1, 60).contains("under")
    return digest(F.when(begins, F.regexp_replace(canonical_text, NOTICE, "licensedunder")).otherwise(canonical_text))


def entire(canonical_text: Column) -> Column:
    """A canonical text as one line, without a title and without the holder's name in its conditions."""
    text = F.when(F.substring(canonical_text, 1, 80).contains("license"),
                  F.regexp_replace(canonical_text, TITLE, "")).otherwise(canonical_text)
    text = F.replace(text, F.lit("\n"))
    return F.when(text.contains("neitherthename"), F.regexp_replace(text, ENDORSEMENT, "neitherthename")).otherwise(text)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licences and notices that come with the library."""
    return spark.createDataFrame(LICENSES + full_texts() + notices(), "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 1; 0: the entire text) and ``license_id``.

    If several licences share a digest, the first by name is reported.
    """
    listed = (known.select(notice_digest(entire(canonical(F.col("text")))).alias("digest"), "license_id")
              .where(F.col("digest") != digest(F.lit(""))).groupBy("digest").agg(F.min("license_id").alias("license_id")))
    if listed.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    texts = docs.select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("words"))
    units = texts.select("doc_id", F.posexplode(F.concat(
        F.array(notice_digest(entire(F.col("words")))), F.transform(F.split("words", "\n"), notice_digest))).alias("line", "digest"))
    return (units.join(listed, "digest", "left")
            .where("line = 0 or license_id is not null").select("doc_id", "line", "license_id"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents and of their lines, by the library's own list."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_licenses(docs, known_licenses(spark))
