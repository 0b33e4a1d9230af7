"""Delimited text at the edges: typed reads bound by header name, and writes with one header.

Reading binds columns by the names in the header, never by position: the files are
read with their header as string columns (reading the header is one line, not an
inference pass), every declared column is selected by name and cast to its declared
type.  ``enforceSchema=false`` makes every further file's header be checked against
the first one, so a file with other or reordered columns fails the read instead of
silently shifting values.  Filters and projections applied afterwards still prune the
parse.

Quoting follows RFC 4180 (a quote inside a quoted value is doubled), leading and
trailing spaces are kept, and null is written as an empty unquoted field.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from shoprec.sources.missing import raise_unless_missing
from shoprec.schemas import EVENT_SCHEMA, RATING_HISTORY_SCHEMA

COMMA = ","
TAB = "\t"
# Timestamps at the edges: whole seconds for raw logs, microseconds for prepared ratings.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"
RATING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'"
HEADER_FOLDER = "_header"

_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Separator by extension; a trailing '.gz' is read transparently by Spark.
_EXTENSION = re.compile(r"\.(csv|tsv)(\.gz)?$")
SEPARATORS = {"csv": COMMA, "tsv": TAB}


def separator_for(paths: Sequence[str]) -> str:
    """The one separator all paths imply; mixed or unknown extensions raise ``ValueError``."""
    if isinstance(paths, str):
        paths = [paths]
    if not paths:
        raise ValueError("no paths given")
    kinds = set()
    for p in paths:
        m = _EXTENSION.search(p)
        if not m:
            raise ValueError(f"unsupported file extension: {p}")
        kinds.add(m.group(1))
    if len(kinds) != 1:
        raise ValueError(f"paths mix formats: {sorted(kinds)}")
    return SEPARATORS[kinds.pop()]


def _typed(column: str, field) -> F.Column:
    c = F.col(f"`{column}`")
    if isinstance(field.dataType, TimestampType):
        # Accepts 'yyyy-MM-dd HH:mm:ss[.ffffff] UTC' and other ISO forms with a zone.
        return c.cast("timestamp").alias(field.name)
    return c.cast(field.dataType).alias(field.name)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    sep: str | None = None,
    header_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read delimited files with a header into ``schema``'s columns, bound by name.

    ``sep`` defaults to the separator the extensions imply.  A declared column missing
    from the header raises ``ValueError`` before any data is read; columns not declared
    are ignored.  ``header_names`` reads header-less files whose names are kept apart.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    sep = sep or separator_for(path_list)
    reader = spark.read.options(**_TEXT_OPTIONS).option("sep", sep).option("mode", "FAILFAST")
    if header_names is None:
        raw = reader.option("header", "true").option("enforceSchema", "false").csv(path_list)
    else:
        names = list(header_names)
        raw = reader.option("header", "false").schema(", ".join(f"`{n}` string" for n in names)).csv(path_list)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"header lacks declared columns {missing}: {path_list}")
    return raw.select(*[_typed(f.name, f) for f in schema.fields])


def read_mixed_headers(spark: SparkSession, paths: Sequence[str], schema: StructType, sep: str | None = None) -> DataFrame:
    """Read files whose headers list the columns in different orders, binding each by name.

    Files are grouped by their header line (one small read per file, only control data
    reaches the driver); each group is read as one scan and the groups are unioned.
    """
    path_list = list(paths)
    sep = sep or separator_for(path_list)
    groups: dict[str, list[str]] = {}
    for path in path_list:
        first = spark.read.text(path).where("trim(value) != ''").limit(1).collect()
        groups.setdefault(first[0]["value"] if first else "", []).append(path)
    parts = [read_delimited(spark, group, schema, sep) for header, group in groups.items() if header]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_events(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Raw monthly event logs (``.csv``, ``.tsv``, optionally gzipped) as typed events.

    With ``columns``, only those are required in the header and only those are parsed.
    """
    if not columns:
        return read_delimited(spark, paths, EVENT_SCHEMA)
    by_name = {f.name: f for f in EVENT_SCHEMA.fields}
    unknown = [c for c in columns if c not in by_name]
    if unknown:
        raise ValueError(f"not event columns: {unknown}")
    return read_delimited(spark, paths, StructType([by_name[c] for c in columns]))


def read_ratings(spark: SparkSession, paths: str | Sequence[str], schema: StructType = RATING_HISTORY_SCHEMA) -> DataFrame:
    """Prepared ratings from delimited text with a header."""
    return read_delimited(spark, paths, schema)


def writer(df: DataFrame, sep: str = COMMA, header: bool = True, timestamp_format: str = EVENT_TIME_FORMAT):
    return (
        df.write.options(**_TEXT_OPTIONS)
        .option("sep", sep)
        .option("header", "true" if header else "false")
        .option("timestampFormat", timestamp_format)
        .option("nullValue", "")
        .option("emptyValue", '""')
    )


def write_by_source(
    df: DataFrame,
    path: str,
    partition_col: str = "source",
    sep: str = COMMA,
    timestamp_format: str = RATING_TIME_FORMAT,
) -> None:
    """One folder per value of ``partition_col``, delimited with a header.

    Dynamic partition overwrite replaces only the folders of the values being written,
    so rewriting one month leaves every other month as it was.
    """
    (
        writer(df, sep, True, timestamp_format)
        .partitionBy(partition_col)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .csv(path)
    )


def read_by_source(spark: SparkSession, path: str, schema: StructType, partition_col: str = "source") -> DataFrame:
    """Read back a :func:`write_by_source` folder; the partition folder names give ``partition_col``."""
    data_fields = StructType([f for f in schema.fields if f.name != partition_col])
    try:
        raw = (
            spark.read.options(**_TEXT_OPTIONS)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("sep", COMMA)
            .option("basePath", path)
            .csv(path)
        )
    except AnalysisException as error:
        raise_unless_missing(error)
        # A write of no rows leaves no partition folders: the table is empty.
        return spark.createDataFrame([], schema)
    if partition_col not in raw.columns:
        return spark.createDataFrame([], schema)
    typed = [_typed(f.name, f) for f in data_fields.fields]
    # Read again with declared strings: inferred, the folder of month 01 would become month 1.
    strings = ", ".join(f"`{c}` string" for c in raw.columns)
    raw = spark.read.options(**_TEXT_OPTIONS).option("header", "true").option("enforceSchema", "false").schema(strings).csv(path)
    return raw.select(partition_col, *typed).select(
        *[f.name for f in schema.fields]
    )


def write_merged(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    sep: str = COMMA,
    timestamp_format: str = RATING_TIME_FORMAT,
) -> None:
    """One merged delimited table with a single header, however many parts are written.

    The data parts are written in parallel without headers; the header line is written
    once into ``_header`` inside the table folder (hidden from Spark readers), so the
    concatenation ``_header/*`` then ``part-*`` is one valid file with one header.
    ``mode='append'`` adds parts under the same header line; the default overwrite
    replaces the table.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    if mode == "append":
        df = _in_stored_order(df, path, sep)
    writer(df, sep, False, timestamp_format).mode(mode).csv(path)
    header = sep.join(df.columns)
    (
        spark.createDataFrame([(header,)], "value string")
        .coalesce(1)
        .write.mode("overwrite")
        .text(f"{path.rstrip('/')}/{HEADER_FOLDER}")
    )


def _in_stored_order(df: DataFrame, path: str, sep: str) -> DataFrame:
    """``df`` with its columns in the order of the table at ``path``, if there is one."""
    try:
        stored = df.sparkSession.read.text(f"{path.rstrip('/')}/{HEADER_FOLDER}").first()
    except AnalysisException as error:
        raise_unless_missing(error)
        return df
    names = stored["value"].split(sep)
    if sorted(names) != sorted(df.columns):
        raise ValueError(f"{path} has the columns {names}, not {df.columns}")
    return df.select(*names)


def read_merged(spark: SparkSession, path: str, schema: StructType, sep: str = COMMA) -> DataFrame:
    """Read a :func:`write_merged` table, binding columns by the names in its header."""
    header_line = spark.read.text(f"{path.rstrip('/')}/{HEADER_FOLDER}").first()
    if header_line is None:
        raise ValueError(f"no header in {path}")
    names = header_line["value"].split(sep)
    return read_delimited(spark, path, schema, sep=sep, header_names=names)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as a single text file, one value per line, in ``column`` order.

    Only for small, bounded lists (such as days): the rows are sorted into one task.
    Every line, the last included, ends with a newline.
    """
    df.select(F.col(column).cast("string").alias("value")).repartition(1).sortWithinPartitions("value").write.mode(
        "overwrite"
    ).text(path)
