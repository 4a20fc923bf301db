"""Column expressions shared by the jobs; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space that cleaning strips from both ends of text: ASCII blanks and
# control separators, next line, no-break space and the Unicode space, line and
# paragraph separators.  The same pattern is valid in Java and RE2 syntax.
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
EDGE_WHITESPACE = r"\A" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"

MONEY = T.DecimalType(18, 2)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode blanks included."""
    return F.regexp_replace(col_(c), EDGE_WHITESPACE, "")


def zero_pad(c: str | Column, width: int = 5) -> Column:
    """Trim a zip prefix and left-pad it with zeros when shorter than ``width``.

    Longer values are kept whole (``lpad`` alone would cut them).
    """
    s = strip_ws(c)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def money(c: str | Column) -> Column:
    """Cast to the decimal money type used by every output."""
    return col_(c).cast(MONEY)


def as_timestamp_ntz(df: DataFrame, name: str) -> Column:
    """The column as a zone-less timestamp; text that is not a valid time becomes null."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.StringType):
        return F.try_to_timestamp(c).try_cast(T.TimestampNTZType())
    return c.try_cast(T.TimestampNTZType())


def as_whole_int(df: DataFrame, name: str) -> Column:
    """A measure as int: truncated toward zero; null, NaN, infinite or bad text give 0."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    as_double = c.try_cast(T.DoubleType()) if not isinstance(dtype, T.DoubleType) else c
    finite = F.when(~F.isnan(as_double), as_double)
    return F.coalesce(finite.try_cast(T.IntegerType()), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio that is null, not an error, when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_money(c: Column) -> Column:
    """Round half up to 2 decimals as money, going through decimal first.

    Averages are computed as high-scale decimals so the half-up rule applies
    to the exact value, not to a binary double near it.
    """
    return F.round(c.cast(T.DecimalType(38, 10)), 2).cast(MONEY)


def exact_mean(sum_col: Column, count_col: Column) -> Column:
    """sum / count as a decimal with 10 fractional digits (null for an empty group)."""
    return F.try_divide(sum_col.cast(T.DecimalType(38, 10)), count_col.cast(T.DecimalType(20, 0)))
