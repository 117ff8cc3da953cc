"""File sources and sinks: JSON lines, delimited text, plain text and Parquet.

Readers take a declared schema whenever the types matter, so there is no
inference pass over the data. Writers always name a save mode and a codec;
they refuse an existing target unless the caller asks for another mode.
Delimited text is written and read with options that make the round trip
lossless: an explicit null token, no whitespace trimming, RFC-style quote
doubling and multi-line records.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.text import java_regex_literal
from tablekit.operators.records import SchemaMismatch, conform_schema

JSON_CODECS = ("none", "bzip2", "gzip", "lz4", "snappy", "deflate")
SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")
READ_MODES = ("permissive", "dropMalformed", "failFast")

# Delimited text marks null as an unquoted empty field and "" as a quoted
# one. On read the parser hands back this marker for unquoted empty fields,
# so only a value made of this one control character could be mistaken.
UNQUOTED_EMPTY = "\u0000"


# ----------------------------------------------------------------- JSON


def read_json(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    mode: str = "permissive",
    date_format: str | None = None,
    single_quotes: bool = True,
    **options: str,
) -> DataFrame:
    """JSON lines; with a schema, keys match field names exactly and absent keys read as null.

    Without a schema Spark infers one (an extra pass over the files).
    ``mode`` decides what a malformed line does: permissive nulls it,
    dropMalformed skips it, failFast raises.
    """
    reader = spark.read.option("mode", mode).option("allowSingleQuotes", single_quotes)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(
    df: DataFrame, path: str, mode: str = "errorifexists", codec: str = "none", keep_nulls: bool = False
) -> None:
    """JSON lines; null fields are left out of each object unless ``keep_nulls``."""
    if codec not in JSON_CODECS:
        raise ValueError(f"unknown codec {codec!r}")
    df.write.mode(mode).option("compression", codec).option("ignoreNullFields", not keep_nulls).json(path)


def json_keys_present(spark: SparkSession, path: str | Sequence[str], names: Iterable[str]) -> DataFrame:
    """Which of ``names`` occur as a top-level key in at least one line (one scan)."""
    wanted = list(names)
    lines = spark.read.text(path)
    keys = lines.select(F.explode(F.json_object_keys("value")).alias("key"))
    return keys.where(F.col("key").isin(wanted)).distinct()


def read_json_records(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    required: Iterable[str],
    date_format: str | None = None,
    check_columns: bool = True,
) -> DataFrame:
    """JSON lines bound to a record type.

    Fails when a declared column occurs in no line, when a line does not
    parse or a value does not fit its declared type (failFast), and when
    a required field is null. The column check is one extra scan of the
    text that keeps at most one row per declared name; pass
    ``check_columns=False`` to skip it when the producer is trusted.
    """
    if check_columns:
        names = [f.name for f in schema.fields]
        found = {r["key"] for r in json_keys_present(spark, path, names).collect()}
        missing = [n for n in names if n not in found]
        if missing and not spark.read.text(path).isEmpty():
            raise SchemaMismatch(f"missing declared columns: {', '.join(missing)}")
    df = read_json(spark, path, schema, mode="failFast", date_format=date_format)
    return conform_schema(df, schema, required)


def count_under_read_modes(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    modes: Sequence[str] = READ_MODES,
    date_format: str | None = None,
) -> DataFrame:
    """Rows kept by a JSON read under each malformed-record policy.

    Every column is referenced by the count, so each line is fully parsed
    (a bare ``count()`` parses nothing and would keep malformed lines).
    A policy that raises gets ``rows`` null and ``failed`` true.
    """

    def one(mode: str) -> tuple:
        df = read_json(spark, path, schema, mode=mode, date_format=date_format)
        try:
            # to_json over every column: a count of a never-null expression
            # would be folded to count(1) and prune the parse away.
            n = df.select(F.count(F.to_json(F.struct(*[F.col(c) for c in df.columns])))).first()[0]
            return mode, int(n), False
        except Exception as error:
            if "MALFORMED_RECORD" not in str(error):
                raise
            return mode, None, True

    # The reads are independent; run them side by side.
    with ThreadPoolExecutor(max_workers=len(modes) or 1) as pool:
        results = list(pool.map(one, modes))
    return spark.createDataFrame(results, "mode string, rows bigint, failed boolean")


# ------------------------------------------------------ delimited text


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    header: bool = True,
    mode: str = "errorifexists",
    rows_per_file: int = 0,
) -> None:
    """Delimited text that reads back unchanged with ``read_delimited``.

    ``rows_per_file`` bounds the files (0: no bound), as one task reads a
    whole file where values can hold line breaks.

    Values holding the separator, quotes or line breaks are quoted, quotes
    inside are doubled, padding is kept, null is an empty field and the
    empty string a quoted empty field, so the two stay distinct.
    """
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", header)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str,
    sep: str = "\t",
    header: bool = True,
    date_format: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Typed delimited text, read with the options ``write_delimited`` uses.

    ``multi_line`` allows line breaks inside quoted values; such files are
    read whole by one task each, so large exports should be many files.
    """
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("nullValue", UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "permissive")
    )
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(path)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
    date_format: str | None = None,
    null_value: str = "",
) -> DataFrame:
    """Comma-separated text with a header; empty fields are null.

    Without a schema, names come from the header and types from an
    inference pass over the data.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("nullValue", null_value)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "errorifexists") -> None:
    """Comma-separated text where null and empty values are both empty fields."""
    df.write.mode(mode).option("header", header).option("sep", sep).option("nullValue", "").option(
        "emptyValue", ""
    ).csv(path)


# ---------------------------------------------------------- plain text


def _typed_field(raw: Column, dtype: T.DataType, date_format: str | None) -> Column:
    value = F.when(raw != "", raw)
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.DateType):
        return F.try_to_date(value, date_format) if date_format else F.try_to_date(value)
    return value.try_cast(dtype)


def text_to_records(
    lines: DataFrame,
    schema: T.StructType,
    sep: str = ",",
    header_line: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Split delimited lines into typed records.

    Lines equal to ``header_line`` are dropped (every file may start with
    one); other lines are kept whatever their case. Fields are split at
    ``sep`` (a plain character, not a pattern), an empty field is null and
    a field that does not parse as its type is null.
    """
    value = F.col("value")
    if header_line is not None:
        lines = lines.where(value != header_line)
    parts = F.split(value, java_regex_literal(sep), -1)
    cols = [
        _typed_field(F.get(parts, i), f.dataType, date_format).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return lines.select(*cols)


# ------------------------------------------------------------- Parquet


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", codec: str = "snappy", max_records_per_file: int | None = None
) -> None:
    """Parquet with a named codec; ``max_records_per_file`` caps file size for very large parts."""
    writer = df.write.mode(mode).option("compression", codec)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def data_file_count(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``files``: the data files (``part-*``) in a written folder.

    Only file paths are listed; the binary-file source does not read
    contents when ``content`` is not selected.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    return files.agg(F.count(F.lit(1)).alias("files"))
