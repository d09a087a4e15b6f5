"""Parse CSV files with differing headers from a DataFrame of raw lines.

The input has ``file_id``, ``line_id`` (lowest for a file's header) and ``line_text``. Lines are
never collected per file: each header is reduced to a compact column layout and joined back to its
lines, so a very large file can be processed in parallel across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.csv_fields import split_fields, unquote
from lendlens.functions.text import standard_name_of
from lendlens.operators.joins import join_lookup
from lendlens.sources.scratch import checkpoint

STATUS_OK = "ok"

_LINE_IDS_PER_PART = 1_000_000


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, with its ``fields`` and standardized ``names``.

    Both arrays are null if the header has malformed quoting.
    """
    headers = lines.groupBy("file_id").agg(
        F.min("line_id").alias("header_id"),
        F.min_by("line_text", "line_id").alias("header"),
    )
    fields = F.transform(split_fields(F.col("header")), unquote)
    names = F.transform("fields", standard_name_of)
    return headers.withColumn("fields", fields).withColumn("names", names)


def check_headers(
    lines: DataFrame, expected: Sequence[str], unused: Sequence[str]
) -> DataFrame:
    """Report each file's column counts and its missing, extra and duplicate column names."""
    names = F.col("names")
    renamed = F.filter(
        F.zip_with("fields", names, lambda old, new: old != new), lambda x: x
    )
    n_dropped = F.array_size(F.array_intersect(names, F.lit(list(unused))))
    duplicates = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    return read_headers(lines).select(
        "file_id",
        F.array_size(names).alias("n_columns"),
        F.array_size(renamed).alias("n_renamed"),
        n_dropped.alias("n_dropped"),
        (len(unused) - n_dropped).alias("n_skipped"),
        _join_names(F.array_except(F.lit(list(expected)), names)).alias(
            "missing_names"
        ),
        _join_names(F.array_except(names, F.lit([*expected, *unused]))).alias(
            "extra_names"
        ),
        _join_names(duplicates).alias("clashing_names"),
    )


def split_lines(
    lines: DataFrame, columns: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return each non-header line with its ``status`` and, if ``ok``, its still-quoted ``fields``.

    The other statuses are ``bad_file`` (the header is malformed, has duplicate names or lacks a
    ``required`` column), ``blank``, ``repeated_header`` and ``malformed``. ``positions`` holds the
    zero-based index of each of ``columns`` in the file's ``header``, or -1 if it is missing.
    """
    names, line = F.col("names"), F.col("line_text")
    has_required = (
        F.size(F.array_except(F.lit(list(required)).cast("array<string>"), names)) == 0
    )
    layouts = read_headers(lines).select(
        "file_id",
        "header_id",
        "header",
        F.array_size(names).alias("n_fields"),
        (has_required & (F.array_distinct(names) == names)).alias("usable"),
        F.transform(
            F.lit(list(columns)),
            lambda name: F.array_position(names, name).cast("int") - 1,
        ).alias("positions"),
    )
    status = (
        F.when(~F.col("usable").eqNullSafe(True), "bad_file")
        .when(line == "", "blank")
        .when(line == F.col("header"), "repeated_header")
        .when(F.array_size("fields") == F.col("n_fields"), STATUS_OK)
        .otherwise("malformed")
    )
    return (
        join_lookup(lines, checkpoint(layouts), ["file_id"], "inner")
        .where(F.col("line_id") != F.col("header_id"))
        .withColumn("fields", split_fields(line))
        .withColumn("status", status)
        .withColumn("fields", F.when(F.col("status") == STATUS_OK, F.col("fields")))
        .select(
            "line_id", "file_id", "status", "header", "line_text", "fields", "positions"
        )
    )


def parse_lines(lines: DataFrame, columns: Sequence[str], required: str) -> DataFrame:
    """Parse lines into string ``columns``, keeping the IDs and status from ``split_lines``."""
    field_exprs = [
        f"get(fields, positions[{i}]) AS field_{i}" for i in range(len(columns))
    ]
    fields_df = split_lines(lines, columns, [required]).selectExpr("*", *field_exprs)
    values = [
        unquote(F.col(f"field_{i}")).alias(name) for i, name in enumerate(columns)
    ]
    return fields_df.select("line_id", "file_id", "status", *values)


def count_by_status(lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each file and status."""
    aggregates = [
        F.count("*").alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
    ]
    return lines.groupBy("file_id", "status").agg(*aggregates)


def build_output_files(lines: DataFrame, added_columns: Sequence[str]) -> DataFrame:
    """Append numeric columns to the lines from ``split_lines`` and partition them for writing.

    Each file is split by ``part`` into bounded chunks, each sorted and starting with the header.
    """
    parts_df = lines.withColumn("part", F.floor(F.col("line_id") / _LINE_IDS_PER_PART))
    header = F.concat_ws(",", "header", F.lit(list(added_columns))).alias("text")
    body = F.concat_ws(
        ",", "line_text", *[F.col(name).cast("string") for name in added_columns]
    )
    return (
        parts_df.select("file_id", "part", header)
        .distinct()
        .unionByName(
            parts_df.select("file_id", "part", "line_id", body.alias("text")), True
        )
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_id")
        .drop("line_id")
    )


def _join_names(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), "|")
