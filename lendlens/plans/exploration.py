"""Exploratory data analysis (EDA) of decided loans, producing the source table for each chart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.functions.numeric import percent
from lendlens.functions.scores import is_binary_label
from lendlens.loans import HAS_CO_APPLICANT, LOAN_ID, OUTCOME
from lendlens.operators import categories, quantiles, sketches, summaries
from lendlens.operators.columns import ColumnRoles, require_columns, get_string_columns
from lendlens.operators.distributions import (
    Distributions,
    unpivot_columns,
    resolve_column_names,
    pad_missing_columns,
)
from lendlens.operators.ordered import SizedTable, with_group_aggregates
from lendlens.session import run_concurrently
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import read_loans, read_table

# Columns selected for detailed analysis.
MAIN_MEASURES = ("loan_amount", "property_value", "income", "loan_term")
MAIN_CODES = (
    "applicant_age",
    "loan_purpose",
    HAS_CO_APPLICANT,
    "conforming_loan_limit",
)
MAIN_FLAGS = (OUTCOME, HAS_CO_APPLICANT)

PERCENTILES = (25, 50, 75, 95, 99)
TRIM_PERCENTILE = 99
TRIMMED_BINS = 250
LOG_BINS = 200


@dataclass(frozen=True)
class _ExplorationInputs:
    """Input data for the EDA. Most output tables need only value counts for a subset of columns."""

    spark: SparkSession
    data_dir: str
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> _ExplorationInputs:
        return cls(spark, data_dir, read_loans(spark, data_dir, "explored_loans"))

    @property
    def roles(self) -> ColumnRoles:
        return ColumnRoles.of(self.rows, without=[LOAN_ID])

    @property
    def checked_codes(self) -> list[str]:
        return [
            name
            for name in get_string_columns(self.rows)
            if name not in loans.PLACE_COLUMNS
        ]

    def labels(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "code_labels")

    def count(self, names: Sequence[str], *by: str) -> Distributions:
        require_columns(self.rows, [*names, *by])
        return Distributions.of(self.rows, ColumnRoles.of(self.rows, names), by)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all 13 EDA tables and return an overview with one row per column.

    The loans are scanned only twice: once for value counts and once for correlations.
    """
    inputs = _ExplorationInputs.read(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    roles, labels = inputs.roles, inputs.labels()
    is_denied, is_approved = (F.col(OUTCOME).eqNullSafe(outcome) for outcome in (0, 1))
    count_conditions = {
        "n": F.lit(True),
        "n0": is_denied,
        "n1": is_approved,
        "n_other": ~(is_denied | is_approved),
    }
    overall = Distributions.of(
        require_columns(inputs.rows, [OUTCOME]), roles, counts=count_conditions
    )
    by_outcome = overall.split(OUTCOME, {0: "n0", 1: "n1", None: "n_other"})
    statistics = checkpoint(quantiles.describe(overall, PERCENTILES))
    overview = checkpoint(_build_overview(overall, statistics, labels))
    table_builders: dict[str, Callable[[], DataFrame]] = {
        "box_statistics": partial(_compute_boxplot_stats, by_outcome),
        "trimmed_histograms": partial(_build_trimmed_histograms, overall),
        "log_histograms": partial(
            _build_log_histograms, overall.only(loans.LOG_MEASURES).rows
        ),
        "correlation_matrix": partial(_compute_correlations, inputs.rows),
        "numeric_by_outcome": partial(_summarize_numeric_by_outcome, by_outcome),
        "numeric_summary": partial(_build_numeric_summary, statistics),
        "outlier_summary": partial(_build_outlier_summary, statistics, roles),
        "missing_summary": partial(summaries.missing_report, overview, roles),
        "zero_summary": partial(summaries.zero_report, statistics, roles),
        "outcome_and_co_applicant_shares": partial(
            _compute_flag_shares, overall, labels
        ),
        "category_distribution": partial(
            _compute_category_distribution, overall, labels
        ),
        "approval_rate_by_category": partial(
            _compute_approval_rates, by_outcome, labels
        ),
        "category_value_check": partial(
            _check_code_labels, overall.only(inputs.checked_codes), labels
        ),
    }

    def write_table(name: str) -> None:
        outputs.table(name).write(table_builders[name]())

    run_concurrently(spark, [partial(write_table, name) for name in table_builders])
    return overview.drop("n_rows")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by their count of null, NaN or infinite values."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    return summaries.missing_values(inputs.rows, inputs.roles)


def zero_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zeros per numeric column to help detect zeros used as missing-value placeholders."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    return summaries.count_zeros(inputs.rows, inputs.roles.numeric)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation and quantiles of each numeric column."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    return _build_numeric_summary(
        quantiles.describe(inputs.count(inputs.roles.numeric), PERCENTILES)
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quantiles in one pass, with at most 0.1% rank error."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    return sketches.estimate_percentiles(inputs.rows, inputs.roles.numeric, PERCENTILES)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the negative values and upper tail of each numeric column."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    statistics = quantiles.describe(inputs.count(inputs.roles.numeric), PERCENTILES)
    return _build_outlier_summary(statistics, inputs.roles)


def trimmed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the main numeric columns, excluding values above the 99th percentile."""
    return _build_trimmed_histograms(
        _ExplorationInputs.read(spark, data_dir).count(MAIN_MEASURES)
    )


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log-scale histograms of the long-tailed numeric columns, including outliers."""
    roles = ColumnRoles(numeric=loans.LOG_MEASURES)
    loans_df = require_columns(
        _ExplorationInputs.read(spark, data_dir).rows, roles.columns
    )
    return _build_log_histograms(
        resolve_column_names(unpivot_columns(loans_df, roles), roles).withColumn(
            "n", F.lit(1)
        )
    )


def numeric_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare means and medians of the main numeric columns between denied and approved loans."""
    return _summarize_numeric_by_outcome(
        _ExplorationInputs.read(spark, data_dir).count(MAIN_MEASURES, OUTCOME)
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the main numeric columns by outcome, excluding the top 1%."""
    return _compute_boxplot_stats(
        _ExplorationInputs.read(spark, data_dir).count(MAIN_MEASURES, OUTCOME)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for the main numeric columns and the outcome."""
    return _compute_correlations(_ExplorationInputs.read(spark, data_dir).rows)


def outcome_and_co_applicant_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the shares of loans by outcome and by co-applicant, under readable names."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    return _compute_flag_shares(inputs.count(MAIN_FLAGS), inputs.labels())


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for the main categorical columns, with code descriptions."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    return _compute_category_distribution(inputs.count(MAIN_CODES), inputs.labels())


def approval_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the codes in each main categorical column by approval rate."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    return _compute_approval_rates(inputs.count(MAIN_CODES, OUTCOME), inputs.labels())


def category_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all non-geographic codes with their descriptions to help detect unexpected values."""
    inputs = _ExplorationInputs.read(spark, data_dir)
    return _check_code_labels(inputs.count(inputs.checked_codes), inputs.labels())


def _build_overview(
    overall: Distributions, statistics: DataFrame, labels: DataFrame
) -> DataFrame:
    categorical = overall.categorical()
    labeled_df = pad_missing_columns(
        categories.with_code_descriptions(categorical.rows, labels), categorical.roles
    )
    categorical_stats = labeled_df.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.expr("sum(if(category IS NULL, n, 0)) AS missing_count"),
        F.count("category").alias("n_categories"),
        F.count("meaning").alias("n_labelled"),
    )
    role = (
        F.when(F.col("column_name") == OUTCOME, "target")
        .when(overall.roles.is_numeric(), "numeric")
        .otherwise("categorical")
    )
    return statistics.unionByName(categorical_stats, allowMissingColumns=True).select(
        "column_name",
        role.alias("column_role"),
        "missing_count",
        percent(F.col("missing_count"), F.col("n_rows")).alias("missing_percent"),
        "mean",
        F.col("p50").alias("median"),
        "p99",
        "zero_count",
        "negative_count",
        "n_categories",
        "n_labelled",
        "n_rows",
    )


def _build_numeric_summary(statistics: DataFrame) -> DataFrame:
    percentile_cols = [f"p{p}" for p in PERCENTILES]
    return statistics.select(
        "column_name",
        "n_values",
        "mean",
        "std",
        "min_value",
        *percentile_cols,
        "max_value",
    )


def _build_outlier_summary(statistics: DataFrame, roles: ColumnRoles) -> DataFrame:
    tail_stats = statistics.select(
        "column_name",
        "negative_count",
        percent(F.col("negative_count"), F.col("n_values")).alias("negative_percent"),
        F.col("p50").alias("median"),
        "p95",
        "p99",
        "max_value",
    )
    return summaries.rank_columns(tail_stats, roles, "p99")


def _trim_outliers(counts: Distributions) -> Distributions:
    """Select the main numeric columns, drop negative incomes, then trim each column's top 1%."""
    is_valid = (F.col("column_name") != "income") | (F.col("number") >= 0)
    return quantiles.trim_upper_tail(
        counts.only(MAIN_MEASURES).where(is_valid), TRIM_PERCENTILE
    )


def _build_trimmed_histograms(overall: Distributions) -> DataFrame:
    return summaries.compute_histogram(
        _trim_outliers(overall).rows, TRIMMED_BINS, p99=F.max("cutoff")
    )


def _build_log_histograms(counts: DataFrame) -> DataFrame:
    value = F.col("number")
    log_scaled_df = counts.where(value >= 0).withColumns(
        {"original": value, "number": F.log1p(value)}
    )
    return summaries.compute_histogram(
        log_scaled_df, LOG_BINS, original_max=F.max("original")
    )


def _summarize_numeric_by_outcome(by_outcome: Distributions) -> DataFrame:
    agg_exprs = [
        F.max(F.when(F.col(OUTCOME) == outcome, F.col(stat_col))).alias(
            f"{outcome_name}_{stat_name}"
        )
        for outcome, outcome_name in enumerate(("denied", "approved"))
        for stat_name, stat_col in (("mean", "mean"), ("median", "p50"))
    ]
    statistics = quantiles.describe(by_outcome.only(MAIN_MEASURES), [50])
    padded_stats = pad_missing_columns(statistics, ColumnRoles(numeric=MAIN_MEASURES))
    return padded_stats.groupBy("column_name").agg(*agg_exprs)


def _compute_boxplot_stats(by_outcome: Distributions) -> DataFrame:
    boxplot_stats = quantiles.compute_boxplot_stats(
        _trim_outliers(by_outcome.where(is_binary_label(F.col(OUTCOME))))
    )
    return boxplot_stats.select(
        "column_name",
        *[name for name in boxplot_stats.columns if name != "column_name"],
    )


def _compute_correlations(explored: DataFrame) -> DataFrame:
    return summaries.compute_correlations(explored, [*MAIN_MEASURES, OUTCOME])


def _compute_flag_shares(overall: Distributions, labels: DataFrame) -> DataFrame:
    flag_counts = (
        categories.with_code_descriptions(overall.only(MAIN_FLAGS).rows, labels)
        .where(F.isnotnull("meaning"))
        .groupBy("column_name", "meaning")
        .agg(F.sum("n").alias("n_loans"))
    )
    table = SizedTable(flag_counts, overall.table.max_rows)
    return with_group_aggregates(
        table, ["column_name"], {"total": F.sum("n_loans")}
    ).rows.select(
        *flag_counts.columns, percent(F.col("n_loans"), F.col("total")).alias("percent")
    )


def _compute_category_distribution(
    overall: Distributions, labels: DataFrame
) -> DataFrame:
    counts = categories.compute_frequencies(overall.only(MAIN_CODES)).rows
    return categories.with_labels(counts, labels).selectExpr(
        "column_name", "place", "category AS code", "label", "n AS n_loans", "percent"
    )


def _compute_approval_rates(by_outcome: Distributions, labels: DataFrame) -> DataFrame:
    rates = categories.compute_outcome_rates(by_outcome.only(MAIN_CODES), OUTCOME)
    return categories.with_labels(rates, labels).selectExpr(
        "column_name",
        "category AS code",
        "label",
        "n AS n_loans",
        "percent AS approval_percent",
        "place",
    )


def _check_code_labels(overall: Distributions, labels: DataFrame) -> DataFrame:
    counts = categories.compute_frequencies(overall)
    # Skip age columns: ranges such as 25-34 need no description.
    labeled_counts = counts.with_rows(
        categories.with_code_descriptions(counts.rows, labels, skip=loans.AGE_COLUMNS)
    )
    has_labels_agg = {"column_has_labels": F.bool_or(F.isnotnull("meaning"))}
    return with_group_aggregates(
        labeled_counts, ["column_name"], has_labels_agg
    ).rows.selectExpr(
        "column_name",
        "place",
        "category AS code",
        "meaning",
        "column_has_labels",
        "n AS n_loans",
        "percent",
    )
