"""Deduplicate lines shared by many documents, such as headers, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.functions.names import column, quote_identifier
from lendlens.llm.rows import ROW, pack_rows, unpack_rows
from lendlens.llm.words import WHITE_SPACE, lower_ascii
from lendlens.operators.joins import join_null_safe, join_lookup
from lendlens.sources.scratch import checkpoint

# The text hash distinguishes rows with duplicate or null ids.
_ROW_KEY = ["id", "text_hash"]
_DIGEST_BYTES = 16


def find_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 3,
    min_chars: int = 20,
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based positions) and ``kept_text`` to every row.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` characters that appears in at least ``min_documents`` documents is dropped from
    every document except the one with the largest id, which keeps all its occurrences.

    A null or empty text counts as one empty line and is left unchanged. Texts are not truncated.
    Rows with the same id count as one document and are all returned. Rows with a null id do not
    count toward ``min_documents``, but still have common lines removed. Existing output columns
    are overwritten, and empty input returns no rows.
    """
    flagged = _flag_common_lines(docs, id_col, text_col, min_documents, min_chars)
    row = F.col(ROW)
    for name in ("n_lines", "dropped_lines", "kept_text"):
        row = row.withField(name, F.col(name))
    return unpack_rows(flagged.withColumn(ROW, row))


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 3,
    min_chars: int = 20,
) -> DataFrame:
    """Replace each text with ``kept_text`` from ``find_common_lines``; keep all rows and columns."""
    flagged = _flag_common_lines(docs, id_col, text_col, min_documents, min_chars)
    row = F.col(ROW).withField(quote_identifier(text_col), F.col("kept_text"))
    return unpack_rows(flagged.withColumn(ROW, row))


def _flag_common_lines(
    docs: DataFrame, id_col: str, text_col: str, min_documents: int, min_chars: int
) -> DataFrame:
    rows = pack_rows(docs, id=column(id_col), text_hash=F.xxhash64(column(text_col)))
    text = F.col(ROW)[text_col]
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    dropped = _dropped_positions(_line_digests(rows, lines, min_chars), min_documents)
    empty_array = F.array().cast("array<int>")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
    )
    reassembled = F.array_join(
        F.transform(kept_positions, lambda i: F.col("lines")[i]), "\n"
    )
    return (
        join_null_safe(rows, dropped, _ROW_KEY, "left")
        .withColumns(
            {"lines": lines, "dropped_lines": F.coalesce("dropped_lines", empty_array)}
        )
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn(
            "kept_text",
            F.when(F.size("dropped_lines") > 0, reassembled).otherwise(text),
        )
    )


def _line_digests(rows: DataFrame, lines: Column, min_chars: int) -> DataFrame:
    """Checkpoint one row with a 128-bit digest per line of at least ``min_chars`` characters."""
    exploded = rows.select(
        *_ROW_KEY, F.posexplode_outer(lines).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    digest = F.substring(
        F.unhex(F.sha2(lower_ascii(F.col("line")), 256)), 1, _DIGEST_BYTES
    )
    long_lines = exploded.withColumn("line", stripped).where(
        F.length("line") >= min_chars
    )
    return checkpoint(long_lines.select(*_ROW_KEY, "position", digest.alias("digest")))


def _dropped_positions(lines: DataFrame, min_documents: int) -> DataFrame:
    doc_counts = lines.groupBy("digest").agg(
        F.count_distinct("id").alias("n_documents"), F.max("id").alias("keeper")
    )
    common = checkpoint(
        doc_counts.where(F.col("n_documents") >= min_documents).drop("n_documents")
    )
    dropped = join_lookup(lines, common, ["digest"], "inner").where("NOT id <=> keeper")
    positions = F.sort_array(F.collect_set("position"))
    return dropped.groupBy(*_ROW_KEY).agg(positions.alias("dropped_lines"))
