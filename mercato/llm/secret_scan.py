"""Finding credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to a password-like name, access key ids and long hexadecimal runs.
Each text is cut at the matches of a pattern; the lengths of the pieces give the positions.

All other runs of 20 or more key characters go through a battery of tests.  Each asks whether
the run could still be ordinary writing in its encoding (hexadecimal, base 32 or base 64):

* the chi-squared distance of its characters from a uniform alphabet is as large as in writing;
* it changes between lower case, upper case and digits as seldom as writing does;
* neighbouring characters are correlated, as in counters, ladders and repeated characters.

A run counts as random only if all three are rejected, so its p-value is the largest of the
three.  Over all runs of all documents the Benjamini-Hochberg rule keeps the expected share of
false finds under ``FALSE_SHARE``.  Longer runs hold more evidence, so p-values are weighted by
length.

Only DataFrame functions are used.  A null text counts as empty and gives a row without spans;
repeated rows get equal rows; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import ensure_checkpoint_dir

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ASSIGNED_LENGTH = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"
KEY_RUN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Expected share of false finds among the random strings reported.
FALSE_SHARE = 0.01
#: P-values are kept as whole hundredths of their negative decimal logarithm, up to this many.
MOST_BINS = 30_000
#: In writing, two letters drawn at random agree this often; in a uniform alphabet 1 / size.
LETTER_AGREEMENT = 0.065
#: In writing, this share of neighbouring characters differ in kind.
KIND_CHANGES = 0.12
#: A correlation of neighbours from here on marks an ordered string.
ORDERED = 0.8


def _matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (in characters, end exclusive) and ``value`` of each match."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    span = "struct<start:int,end:int,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def add(total: Column, piece: Column) -> Column:
        begin = total["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        one = F.array(F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(total["found"], one.cast(f"array<{span}>")).alias("found"))

    return F.filter(F.aggregate(pieces, start, add, lambda total: total["found"]), lambda x: x["value"].isNotNull())


def _normal(z: Column) -> Column:
    """Share of a normal distribution below ``z``, by its logistic approximation."""
    z = F.greatest(F.lit(-20.0), F.least(F.lit(20.0), z))
    return 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z * z * z))


def _p_value(value: Column) -> Column:
    """How well the run agrees with ordinary writing; small for random strings."""
    n = F.length(value).cast("double")
    alphabet = (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(16.0))
                .when(value.rlike("^[A-Z2-7]+$"), F.lit(32.0)).otherwise(F.lit(64.0)))
    characters = F.split(value, "")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(value, c)), F.lit(2.0)))
    excess = n * F.greatest(alphabet * LETTER_AGREEMENT - 1, F.lit(0.5))
    uniform = _normal((squares * alphabet / n - n - (alphabet - 1) - excess)
                      / F.sqrt(2 * (alphabet - 1) + 4 * excess))

    kinds = F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
                        "A" * 26 + "a" * 26 + "0" * 10 + "----")
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) - 1
    runs = _normal((n * KIND_CHANGES - changes) / F.sqrt(n * KIND_CHANGES * (1 - KIND_CHANGES)))

    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda total, c: total + (c - mean) * (c - mean))
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                       lambda a, b: (a - mean) * (b - mean))
    together = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)
    correlation = F.coalesce(F.try_divide(F.abs(together), spread), F.lit(1.0))
    # Fisher's transform makes the correlation's spread the same everywhere.
    serial = _normal((F.atanh(F.least(correlation, F.lit(0.999))) - F.atanh(F.lit(ORDERED))) * F.sqrt(n - 3))
    return F.greatest(uniform, runs, serial)


def _least_bin(counts: dict[int, int], share: float) -> int:
    """The Benjamini-Hochberg bound as the least bin that is still reported."""
    total, seen, least = sum(counts.values()), 0, MOST_BINS + 1
    for at in sorted(counts, reverse=True):
        seen += counts[at]
        if 10 ** (-at / 100) <= share * seen / total:
            least = at
    return least


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and the arrays ``assign``, ``access``, ``hex`` and ``random`` of spans."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_matches(text, ASSIGNMENT), lambda x: F.length(
        F.regexp_extract(x["value"], ASSIGNMENT, 2)) >= ASSIGNED_LENGTH)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    # Most texts are ruled out by one character that every match holds, or by having no long run.
    runs = docs.select("doc_id", "text", F.when(text.rlike(KEY_RUN), _matches(text, KEY_RUN)).otherwise(none).alias("random"),
                       F.when(text.contains(":") | text.contains("="), assigned).otherwise(none).alias("assign"))
    long = F.size("random") > 0
    spans = runs.select(
        "doc_id", "random", "assign",
        F.when(long & text.contains("AKIA"), _matches(text, ACCESS_KEY)).otherwise(none).alias("access"),
        F.when(long, _matches(text, HEXADECIMAL)).otherwise(none).alias("hex")).checkpoint()
    new = F.filter("random", lambda x: ~F.exists(F.concat("assign", "access", "hex"), lambda known: (
        known["start"] < x["end"]) & (x["start"] < known["end"])))

    def tested(x: Column) -> Column:
        # The weight of a run is its length in units of 32 characters.
        weighted = _p_value(x["value"]) * 32 / F.length(x["value"])
        at = F.floor(-100 * F.log10(F.greatest(weighted, F.lit(1e-300)))).cast("int")
        return F.struct(x["start"].alias("start"), x["end"].alias("end"),
                        F.greatest(at, F.lit(0)).alias("bin"))

    def bare(name: str) -> Column:
        return F.transform(name, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias(name)

    found = spans.select("doc_id", bare("assign"), bare("access"), bare("hex"),
                         F.transform(new, tested).alias("random"))
    counts = found.select(F.explode("random.bin").alias("bin")).groupBy("bin").count().collect()
    least = _least_bin({row["bin"]: row["count"] for row in counts}, false_share)
    return found.withColumn("random", F.filter("random", lambda x: x["bin"] >= least)).select(
        "doc_id", "assign", "access", "hex", bare("random"))


def _listing(kinds: list[str]) -> Column:
    """The spans of ``kinds`` as ``kind:start:end``, by start and then in the order of ``kinds``."""
    def numbered(i: int) -> Column:
        return F.transform(kinds[i], lambda x: F.struct(x["start"].alias("start"), F.lit(i).alias("kind"),
                                                        x["end"].alias("end")))

    spans = F.concat(*[numbered(i) for i in range(len(kinds))])
    names = F.array(*[F.lit(kind) for kind in kinds])
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per known form, the digest of their spans, and all spans of every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listing(["assign", "access", "hex"]).cast("binary"), 256).alias("base_sha256"),
        _listing(["assign", "access", "hex", "random"]).alias("spans"))
