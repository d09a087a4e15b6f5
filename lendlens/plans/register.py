"""Data quality checks on the raw register, where all values are still strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.functions.numeric import sum_where
from lendlens.functions.text import is_whole_number, null_if_in, parse_decimal, strip
from lendlens.loans import ACTION, APPLICATION_ID, LENDER, OUTCOME, REGISTER_BLANKS
from lendlens.operators import quality, sketches
from lendlens.operators.cleaning import to_binary_label
from lendlens.operators.columns import (
    ColumnRoles,
    preview,
    require_columns,
    standardize_names,
)
from lendlens.operators.distributions import (
    Distributions,
    unpivot_columns,
    count_values,
    resolve_column_names,
    pad_missing_columns,
)
from lendlens.operators.quantiles import describe
from lendlens.plans.cleaning import FIRST_STEP, flag_invalid_loans, parse_applications
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table

NO_LENDER = "(none)"


def raw_data_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the register's shape and the counts and shares of approved and denied applications.

    Also writes a summary of each column's type and its values in the first three records.
    """
    raw_df, roles = _read_register(spark, data_dir)
    preview_values = dict(preview(raw_df, APPLICATION_ID).collect())
    Outputs(spark, output_dir).write_summary(
        "register_columns",
        {
            name: {"type": dtype, "first": preview_values.get(name, [])}
            for name, dtype in raw_df.dtypes
        },
    )
    action = parse_decimal(strip(F.col(ACTION)))
    outcome = to_binary_label(action, loans.APPROVED_ACTIONS, loans.DENIED_ACTIONS)
    outcomes_df = require_columns(raw_df, [ACTION]).select(outcome.alias(OUTCOME))
    counts_df = outcomes_df.agg(
        F.count_if(F.col(OUTCOME) == 1).alias("approve"),
        F.count_if(F.col(OUTCOME) == 0).alias("deny"),
        F.count(OUTCOME).alias("decided"),
        F.count("*").alias("total_rows"),
    )
    return counts_df.unpivot(
        ["decided", "total_rows"], None, "outcome", "n_applications"
    ).select(
        "outcome",
        "n_applications",
        F.try_divide("n_applications", "decided").alias("share"),
        "total_rows",
        F.lit(len(roles.columns)).alias("total_columns"),
    )


def raw_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type from all of its values, without sampling."""
    raw_df, roles = _read_register(spark, data_dir)
    cell = F.col("cell")
    type_conditions = {
        "n_missing": _is_blank(cell),
        "n_whole": is_whole_number(cell),
        "n_decimal": parse_decimal(cell).isNotNull(),
        "n_text": F.lit(True),
    }
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(F.col("n_decimal") > 0, "double")
        .when(F.col("n_whole") > 0, "bigint")
        .otherwise("empty")
    )
    ordinal = F.array_position(F.lit(list(roles.columns)), F.col("column_name")).cast(
        "int"
    )
    # Values repeat heavily, so it is faster to aggregate first and classify each value once.
    value_counts_df = pad_missing_columns(count_values(raw_df, roles), roles)
    return _count_by_value_type(value_counts_df, type_conditions, "column_name").select(
        "column_name",
        ordinal.alias("ordinal"),
        *type_conditions,
        inferred_type.alias("inferred_type"),
    )


def numeric_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable values and values rejected in parsing, by lender, numeric column and reason."""
    raw_df, _ = _read_register(spark, data_dir)
    roles = ColumnRoles(categorical=loans.MEASURES)
    cell = F.col("cell")
    zero_coded_positions = [
        loans.MEASURES.index(name) for name in loans.ZERO_CODED_MEASURES
    ]
    type_conditions = {
        "n_blank": _is_blank(cell),
        "n_exempt": cell.isin(*loans.EXEMPT_TOKENS),
        "n_zero_code": (cell == "0") & F.col("position").isin(zero_coded_positions),
        "n_usable": parse_decimal(cell) >= 0,
        "n_negative": parse_decimal(cell) < 0,
        "n_unreadable": F.lit(True),
    }
    values_df = unpivot_columns(_with_lender(raw_df), roles, ["lender"]).withColumn(
        "n", F.lit(1)
    )
    return resolve_column_names(
        _count_by_value_type(values_df, type_conditions, "lender", "position"), roles
    ).select(
        "lender",
        "column_name",
        "n_blank",
        "n_exempt",
        "n_zero_code",
        "n_unreadable",
        "n_negative",
        "n_usable",
    )


def lender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lender's volume, approval rate, median loan amount and valid loan count."""
    raw_df, _ = _read_register(spark, data_dir, spread=True)
    is_decided = F.isnotnull(OUTCOME)
    flagged_df = flag_invalid_loans(
        parse_applications(_with_lender(raw_df)), spare=["lender"]
    )
    count_conditions = {
        "n_filed": F.lit(True),
        "n": is_decided,
        "n_approved": F.col(OUTCOME) == 1,
        "n_usable": is_decided & F.isnull(FIRST_STEP),
    }
    amount_counts = Distributions.of(
        flagged_df.withColumn("amount", F.when(is_decided, F.col("loan_amount"))),
        ColumnRoles(numeric=("amount",)),
        ["lender"],
        count_conditions,
    )
    totals_df = amount_counts.rows.groupBy("lender").agg(
        *[F.sum(name).alias(name) for name in count_conditions]
    )
    return totals_df.join(describe(amount_counts, [50]), "lender").selectExpr(
        "lender",
        "n_filed",
        "n AS n_decided",
        "try_divide(n_approved, n) AS approval_rate",
        "p50 AS median_loan_amount",
        "n_usable",
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and empty rows, duplicate, constant and empty columns, and missing values."""
    raw_df, roles = _read_register(spark, data_dir)
    repartitioned_df, _ = _read_register(spark, data_dir, spread=True)
    value_counts_df = count_values(raw_df, roles, blanks=REGISTER_BLANKS)
    return quality.compute_quality_counts(
        repartitioned_df, roles, blanks=REGISTER_BLANKS, counts=value_counts_df
    )


def duplicate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that duplicate an earlier record in every column except the application id."""
    raw_df, _ = _read_register(spark, data_dir, spread=True)
    duplicates_df = quality.find_duplicate_rows(raw_df, APPLICATION_ID, REGISTER_BLANKS)
    return duplicates_df.withColumnRenamed("first_key", f"first_{APPLICATION_ID}")


def similar_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of columns that are equal in at least 95% of the records."""
    raw_df, roles = _read_register(spark, data_dir, spread=True)
    return quality.find_similar_columns(
        raw_df, roles, blanks=REGISTER_BLANKS
    ).selectExpr(
        "least(earlier, later) AS column_a",
        "greatest(earlier, later) AS column_b",
        "n_equal",
        "n_equal / n_rows AS equal_share",
        "n_equal = n_rows AS identical",
    )


def constant_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's most frequent value, and flag empty and (almost) constant columns."""
    raw_df, roles = _read_register(spark, data_dir)
    value_counts_df = pad_missing_columns(
        count_values(raw_df, roles, blanks=REGISTER_BLANKS), roles
    )
    return quality.classify_columns(value_counts_df).select(
        "column_name",
        "missing_count",
        "distinct_count",
        "top_value",
        "top_share",
        "verdict",
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count; twenty or fewer suggests a categorical column."""
    raw_df, roles = _read_register(spark, data_dir)
    estimates_df = sketches.estimate_cardinality(raw_df, roles.columns, REGISTER_BLANKS)
    return estimates_df.withColumn(
        "few_values", F.col("distinct_estimate") <= sketches.LOW_CARDINALITY_THRESHOLD
    )


def _read_register(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, ColumnRoles]:
    raw_df = standardize_names(read_table(spark, data_dir, "applications", spread))
    return raw_df, ColumnRoles(
        categorical=tuple(name for name in raw_df.columns if name != APPLICATION_ID)
    )


def _is_blank(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*loans.BLANK_TOKENS)


def _with_lender(raw_df: DataFrame) -> DataFrame:
    lender = F.coalesce(
        null_if_in(strip(F.col(LENDER)), loans.BLANK_TOKENS), F.lit(NO_LENDER)
    )
    return require_columns(raw_df, [LENDER]).withColumn("lender", lender)


def _count_by_value_type(
    values_df: DataFrame, type_conditions: Mapping[str, Column], *group_columns: str
) -> DataFrame:
    """Classify each trimmed ``cell`` by its first matching condition; sum ``n`` by group and type."""
    type_index = F.coalesce(
        *[F.when(condition, i) for i, condition in enumerate(type_conditions.values())]
    )
    aggregations = [
        sum_where(F.col("n"), F.col("kind") == i).alias(name)
        for i, name in enumerate(type_conditions)
    ]
    return (
        values_df.withColumn("cell", strip(F.col("category")))
        .select(*group_columns, "n", type_index.alias("kind"))
        .groupBy(*group_columns)
        .agg(*aggregations)
    )
