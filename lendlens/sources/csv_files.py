"""Read and write CSV files with headers, preserving text values exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from lendlens.functions.csv_fields import split_fields, unquote
from lendlens.functions.names import column
from lendlens.functions.numeric import finite
from lendlens.functions.text import null_if_in
from lendlens.operators.ordered import SizedTable, with_running_aggregates
from lendlens.sources import files

# Values that CSV tools commonly interpret as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN")

# Spark's CSV reader cannot split files in multiLine mode, so keep the files small.
_ROWS_PER_FILE = 1_000_000

# Use standard CSV quoting (embedded quotes doubled). Spark defaults to backslashes and trimming.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Validate each file's header and fail on malformed records.
_STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new folder of CSV files, each with a header."""
    writer = df.write.partitionBy(*partition_by)
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path
    )


def read_text_csv(
    spark: SparkSession, path: str, number_as: str | None = None
) -> DataFrame:
    """Read CSV files with a common header as strings, preserving ``01``, ``NA`` and blanks.

    Records with the wrong field count raise an error. Large files are always split across tasks,
    which requires a shuffle if an initial scan finds multiline quoted fields. If ``number_as`` is
    set, prepend a column of that name with an ID based on each record's position in the files.
    """
    files.require_path(spark, path, "the CSV files")
    lines = spark.read.text(path, lineSep="\n")
    is_multiline = not lines.where(_has_unbalanced_quotes() == 1).isEmpty()
    df = spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=is_multiline
    ).csv(path)
    column_names = [name.removesuffix("\r") for name in df.columns]
    record_id = F.monotonically_increasing_id()
    value_cols = [F.coalesce(column(name), F.lit("")) for name in df.columns]
    if is_multiline:
        df, record_id = _parse_and_validate_fields(
            _merge_multiline_records(lines), column_names
        ), F.col("line")
        value_cols = [F.col("fields")[i] for i in range(len(column_names))]
    id_cols = [record_id.alias(number_as)] if number_as else []
    return df.select(
        *id_cols, *[col.alias(name) for col, name in zip(value_cols, column_names)]
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_id`` and ``line_text`` columns.

    Materialize the result before use. The first line of each file has that file's lowest ID.
    """
    files.require_path(spark, path, "the CSV files")
    # Spark does not assign IDs in file split order, so set a high bit on all but the first split.
    split_offset = F.when(F.col("_metadata.file_block_start") > 0, 2**62).otherwise(0)
    return spark.read.text(path).select(
        (F.monotonically_increasing_id() + split_offset).alias("line_id"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("value").alias("line_text"),
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read the output of ``write_csv`` with an explicit schema.

    Types are not inferred, so codes are never cast to numbers. Null tokens, NaN and infinities
    become null. A header or value that does not match the schema raises an error.
    """
    files.require_path(spark, path, "the CSV files")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, lineSep="\n", multiLine=True
    )
    return reader.csv(path).select(
        *[_restore_column(f, null_tokens).alias(f.name) for f in schema]
    )


def _restore_column(field: StructField, null_tokens: Sequence[str]) -> Column:
    if isinstance(field.dataType, StringType):
        return null_if_in(column(field.name), null_tokens)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return finite(column(field.name))
    return column(field.name)


def _has_unbalanced_quotes() -> Column:
    """Return 1 if the line has an odd number of quotes, otherwise 0."""
    return (
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    ) % 2


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records with ``file``, starting ``line``, ``value`` and ``is_header``.

    Only the first and last lines of a multiline record have an odd number of quotes. A running
    count of these lines, computed across splits and then within each, assigns lines to records.
    """
    indexed_lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        _has_unbalanced_quotes().alias("odd"),
        "value",
    )
    split_counts = SizedTable.measure(
        indexed_lines.groupBy("file", "split").agg(F.sum("odd").alias("odd"))
    )
    offsets = with_running_aggregates(split_counts, ["file"], ["split"], ["odd"]).rows
    # Seed each split's running count with an offset row that sorts before the split's lines.
    offset_rows = offsets.select("file", "split", F.col("odd_before").alias("odd"))
    split_window = Window.partitionBy("file", "split").orderBy("line")
    annotated_lines = indexed_lines.unionByName(
        offset_rows, allowMissingColumns=True
    ).withColumns(
        {
            "n_before": F.sum("odd").over(split_window) - F.col("odd"),
            "is_header": (F.col("split") == 0)
            & (F.count("line").over(split_window) == 1),
        }
    )
    is_single_line = (F.col("n_before") % 2 == 0) & (F.col("odd") == 0)
    annotated_lines = annotated_lines.where(F.isnotnull("line"))
    parts = F.sort_array(
        F.collect_list(F.struct("split", "line", "value", "is_header"))
    )
    multiline_records = (
        annotated_lines.where(~is_single_line)
        .groupBy("file", F.expr("n_before div 2"))
        .agg(parts.alias("parts"))
        .selectExpr(
            "file",
            "parts[0].line",
            r"array_join(parts.value, '\n')",
            "parts[0].is_header",
        )
    )
    return (
        annotated_lines.where(is_single_line)
        .select("file", "line", "value", "is_header")
        .union(multiline_records)
    )


def _parse_and_validate_fields(
    records: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Parse data records into unquoted ``fields``; fail on a header or field count mismatch."""
    text = F.regexp_replace("value", r"\r\z", "")
    unquoted_fields = F.transform(split_fields(text), unquote)
    parsed_df = records.where(text != "").withColumn("fields", unquoted_fields)
    fields = F.col("fields")
    is_header = F.col("is_header")
    is_valid = F.when(is_header, fields == F.lit(list(column_names))).otherwise(
        F.size(fields) == len(column_names)
    )
    mismatch_error = F.raise_error(
        F.format_string("A record does not fit the header in %s", "file")
    )
    validated_records = F.when(is_valid, F.when(~is_header, F.array(fields))).otherwise(
        mismatch_error
    )
    return parsed_df.select("line", F.explode(validated_records).alias("fields"))
