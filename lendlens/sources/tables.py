"""Locate and read a job's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlens.functions.names import column
from lendlens.loans import APPLICATION_ID, LOAN_ID
from lendlens.sources import files
from lendlens.sources.versions import VersionedTable

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 256 * 2**10


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's latest version, falling back to ``<name>.parquet``."""
    latest_version = VersionedTable(spark, data_dir, name).latest()
    path = (
        latest_version.data_path
        if latest_version
        else files.join(data_dir, f"{name}.parquet")
    )
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Cannot find the table '{name}' in {data_dir}")
    return path


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table; raise ``FileNotFoundError`` with its name if it is missing.

    Set ``spread`` for jobs with expensive per-row work. If the table has too few row groups to
    use the available cores, it is then repartitioned by its first column, which must be its key.
    Large tables are never repartitioned.
    """
    path = resolve_table_path(spark, data_dir, name)
    df = spark.read.parquet(path)
    if spread:
        n_files, n_bytes = files.size(spark, path)
        n_partitions = min(
            spark.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES
        )
        if n_partitions > 2 * max(n_files, n_bytes // _ROW_GROUP_BYTES):
            return df.repartition(n_partitions, column(df.columns[0]))
    return df


def read_loans(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a loan table. Tables cleaned from the register use the application ID as the loan ID."""
    return read_table(spark, data_dir, name, spread).withColumnRenamed(
        APPLICATION_ID, LOAN_ID
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
