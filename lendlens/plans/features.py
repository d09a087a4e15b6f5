"""Feature engineering, dataset splitting and class balancing for model training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.functions.numeric import clip, log1p, ratio_percent
from lendlens.functions.scores import is_binary_label
from lendlens.learning.encoding import encode_features, assign_feature_indices
from lendlens.learning.stages import PersistableTransformer
from lendlens.loans import LOAN_ID, OUTCOME, SEED
from lendlens.operators import sampling
from lendlens.operators.categories import unseen
from lendlens.operators.columns import (
    ColumnRoles,
    get_common_columns,
    require_columns,
    get_string_columns,
)
from lendlens.operators.distributions import Distributions, count_values
from lendlens.plans.cleaning import decided_applications, filter_valid_loans
from lendlens.session import run_concurrently
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_loans, read_table

TRIAL_SAMPLE_ROWS = 300
SUBSETS = ("train", "holdout")


def derive_features(get_column: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Build log and loan-to-value feature expressions, resolving inputs with ``get_column``."""
    ltv_ratio = ratio_percent(get_column("loan_amount"), get_column("property_value"))
    return {
        **{f"log_{name}": log1p(get_column(name)) for name in loans.LOG_MEASURES},
        loans.LOAN_TO_VALUE: clip(ltv_ratio, 0.0, loans.MAX_LOAN_TO_VALUE),
    }


def add_features(loans_df: DataFrame) -> DataFrame:
    """Add any missing derived features and drop categorical columns not used as features."""
    require_columns(loans_df, loans.LOG_MEASURES)
    missing_features = {
        name: expr
        for name, expr in derive_features().items()
        if name not in loans_df.columns
    }
    return loans_df.drop(*loans.NON_FEATURE_CODES).withColumns(missing_features)


class LoanFeatures(PersistableTransformer):
    """Apply ``add_features`` as the first pipeline stage to avoid training-serving skew."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_features(dataset)


def compute_holdout_size(n_rows: int) -> int:
    """Return the default holdout size, capped at 20% of the rows for small tables."""
    return min(loans.HOLDOUT_ROWS, n_rows // 5)


def assign_train_holdout(loans_df: DataFrame, key_col: str, n_rows: int) -> Column:
    """Return a column randomly assigning the ``n_rows`` loans to ``train`` or ``holdout``."""
    is_holdout = sampling.in_exact_sample(
        loans_df, key_col, compute_holdout_size(n_rows), SEED, "holdout"
    )
    return F.when(is_holdout, "holdout").otherwise("train")


def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the ``features`` table from the raw register in a single pass.

    The summary records the row count after each stage; counting reads only the action column.
    """
    outputs = Outputs(spark, output_dir)
    raw_df = read_table(spark, data_dir, "applications", spread=True)
    decided_df = decided_applications(raw_df)
    features_df, n_raw, n_decided = run_concurrently(
        spark,
        [
            lambda: outputs.publish(
                "features", add_features(filter_valid_loans(decided_df))
            ),
            raw_df.count,
            decided_df.count,
        ],
    )
    n_valid = features_df.count()
    outputs.write_summary(
        "stage_rows",
        {"raw": n_raw, "decided": n_decided, "usable": n_valid, "features": n_valid},
    )
    return features_df


def build_features_and_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add features and write the loans to disjoint ``train`` and ``holdout`` tables.

    Returns both splits, identified by the ``subset`` column. The summary records the table shapes.
    """
    outputs = Outputs(spark, output_dir)
    loans_df = _read_model_loans(spark, data_dir)
    n_rows = loans_df.count()
    features_df = add_features(loans_df)
    split_df = features_df.withColumn(
        "subset", assign_train_holdout(loans_df, LOAN_ID, n_rows)
    )
    published_df = outputs.publish_split("feature_rows", split_df, "subset", SUBSETS)
    n_holdout = compute_holdout_size(n_rows)
    sizes = {"full": n_rows, "train": n_rows - n_holdout, "holdout": n_holdout}
    outputs.write_summary(
        "feature_shapes",
        {
            name: {"rows": size, "columns": len(features_df.columns)}
            for name, size in sizes.items()
        },
    )
    return published_df


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag two exact-size random samples: one for training and a small one for trial runs."""
    loans_df = _read_model_loans(spark, data_dir).select(LOAN_ID, OUTCOME)
    sample_sizes = {
        "in_sample": loans.TRAINING_SAMPLE_ROWS,
        "in_trial_sample": TRIAL_SAMPLE_ROWS,
    }
    return loans_df.withColumns(
        {
            name: sampling.in_exact_sample(loans_df, LOAN_ID, size, SEED, "sample")
            for name, size in sample_sizes.items()
        }
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the loans into training and test sets, approximately 80/20."""
    subset = sampling.assign_train_test(LOAN_ID, loans.TEST_FRACTION, SEED)
    return _read_model_loans(spark, data_dir).select(
        LOAN_ID, OUTCOME, subset.alias("subset")
    )


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every loan to one of five reproducible folds of about equal size."""
    fold = sampling.assign_fold(LOAN_ID, loans.N_FOLDS, SEED)
    return _read_model_loans(spark, data_dir).select(
        LOAN_ID, OUTCOME, fold.alias("fold")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign class weights so that approved and denied loans have equal total weight."""
    labeled_df = _read_model_loans(spark, data_dir).where(
        is_binary_label(F.col(OUTCOME))
    )
    class_counts = sampling.count_by_class(labeled_df, OUTCOME)
    return labeled_df.select(
        LOAN_ID,
        OUTCOME,
        sampling.class_size(OUTCOME, class_counts).alias("class_rows"),
        sampling.class_weight(OUTCOME, class_counts).alias("weight"),
    )


def balance_by_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the minority class, write ``balanced_loans`` and return per-loan copy counts."""
    labeled_df = _read_model_loans(spark, data_dir).where(
        is_binary_label(F.col(OUTCOME))
    )
    n_copies = sampling.oversampling_factor(
        LOAN_ID, OUTCOME, sampling.count_by_class(labeled_df, OUTCOME), SEED
    )
    Outputs(spark, output_dir).table("balanced_loans").write(
        sampling.repeat_rows(labeled_df, n_copies)
    )
    return labeled_df.select(LOAN_ID, OUTCOME, n_copies.alias("copies"))


def feature_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the ``encoding`` table of one-hot indices and numeric scaling parameters."""
    loans_df = _read_model_loans(spark, data_dir)
    encoding_df = assign_feature_indices(
        loans_df, ColumnRoles.of(loans_df, without=[LOAN_ID, OUTCOME])
    )
    return Outputs(spark, output_dir).publish("encoding", encoding_df)


def encode_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the saved encoding to uploaded loans, producing a sparse matrix for non-Spark models.

    An encoding is fitted only if the output directory has none, so feature indices stay stable.
    """
    encoding_table = Outputs(spark, output_dir).table("encoding")
    encoding_df = (
        encoding_table.read()
        if encoding_table.latest()
        else feature_encoding(spark, data_dir, output_dir)
    )
    uploads_df = read_table(spark, data_dir, "upload_rows")
    roles = ColumnRoles.of(uploads_df, without=["row_id", "upload_id", OUTCOME])
    return encode_features(uploads_df, "row_id", roles, encoding_df)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories in each upload that are absent from the training data."""
    uploads_df = read_table(spark, data_dir, "upload_rows")
    training_df = _read_model_loans(spark, data_dir)
    roles = ColumnRoles.of(
        uploads_df,
        get_common_columns(uploads_df, training_df, get_string_columns(uploads_df)),
    )
    return unseen(
        Distributions.of(uploads_df, roles, ["upload_id"]),
        count_values(training_df, roles),
    )


def _read_model_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(
        read_loans(spark, data_dir, "model_loans"), [LOAN_ID, OUTCOME]
    )
