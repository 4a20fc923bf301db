"""Reading and writing tables: Parquet, headed CSV, JSON documents and JDBC."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from mercato.sources.schemas import RAW_SCHEMAS


class MissingTableError(FileNotFoundError):
    """A required input table is absent or unreadable."""


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below a folder."""
    files, target = _file_system(spark, path)
    return int(files.getContentSummary(target).getLength())


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``.

    A missing or unreadable table raises :class:`MissingTableError` at once,
    so a job fails before it computes anything.
    """
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the files now, not at the first action
    except AnalysisException as exc:
        raise MissingTableError(f"table {name!r} not readable at {path}: {exc}") from exc
    return df


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  files: int | None = None, mode: str = "overwrite") -> None:
    """Write a mart as Parquet, replacing earlier output.

    ``files`` caps the number of output files with ``coalesce`` (no shuffle);
    ``partition_by`` lays the table out in folders for partition pruning.
    """
    out = df.coalesce(files) if files else df
    # Static mode replaces the whole table, partitions without new rows included.
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a table with headed CSV that survives any text.

    Values holding a separator, quote or line break are quoted with doubled
    quotes; empty text is written as ``""`` and null as nothing, so the two
    stay distinct; leading and trailing blanks are kept.
    """
    (df.write.mode("overwrite")
       .option("header", True).option("escape", '"').option("escapeQuotes", True)
       .option("emptyValue", '""').option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .option("encoding", "UTF-8")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV, binding columns by header name, not position.

    Files are read as text columns named by their headers and then cast to the
    declared type of the column with the same name; columns the schema does
    not name pass through as text.  An unquoted empty field is null and a
    quoted ``""`` is empty text: the parser marks the former with a NUL
    character, which ordinary text never holds.  Multi-line values need
    ``multiLine``, which makes a file unsplittable, so convert such inputs to
    Parquet once.
    """
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("emptyValue", "").option("nullValue", "\u0000")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("enforceSchema", False).option("inferSchema", False)
           .option("mode", "FAILFAST")
           .csv(path))
    if schema is None:
        return raw
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise MissingTableError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[
        F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
        if f.dataType != T.StringType() else F.col(f"`{f.name}`")
        for f in schema.fields
    ], *[F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()])


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table exported as CSV, with that table's declared schema."""
    return read_csv(spark, path, RAW_SCHEMAS[table])


def write_documents(df: DataFrame, path: str, id_col: str = "_id") -> None:
    """Replace a document collection, one JSON document per ``_id``.

    Rows are first reduced to one per id, so the collection never holds an id
    twice even if the input repeats one.
    """
    (df.dropDuplicates([id_col]).write.mode("overwrite")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .option("ignoreNullFields", False)
       .json(path))


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a document collection back with an explicit schema."""
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .json(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite") -> None:
    """Overwrite a warehouse table over JDBC."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def register_sources(spark: SparkSession, sources: dict[str, tuple[str, str, dict]],
                     schemas: dict[str, str] | None = None) -> None:
    """Make tables from different stores joinable in one SQL query.

    ``sources`` maps a view name to ``(format, path_or_url, options)``, for
    example ``{"reviews": ("json", "/x/reviews", {})}``; each becomes a
    temporary view of this session.  With an entry in ``schemas`` only those
    columns are read, and documents need not be scanned for their schema.
    """
    for name, (fmt, location, options) in sources.items():
        reader = spark.read.format(fmt).options(**(options or {}))
        if name in (schemas or {}):
            reader = reader.schema(schemas[name])
        df = reader.load() if fmt == "jdbc" else reader.load(location)
        df.createOrReplaceTempView(name)
