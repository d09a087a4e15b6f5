"""End-to-end serving pipelines: training through upload monitoring, and CSV file scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.functions.csv_fields import unquote
from lendlens.functions.text import null_if_in, parse_decimal, standard_name, strip
from lendlens.learning.candidates import QUICK_SEARCH, Candidate
from lendlens.loans import DECISION, LOAN_ID, OUTCOME, PROBABILITY, THRESHOLD
from lendlens.operators import csv_lines, profiles
from lendlens.operators.additive import AdditiveModels
from lendlens.operators.columns import ColumnRoles
from lendlens.operators.distributions import Distributions
from lendlens.operators.drift import compare_groups
from lendlens.operators.joins import join_lookup
from lendlens.plans.features import derive_features
from lendlens.plans.scoring import ServedModel, newest_model, make_model_scorer
from lendlens.plans.training import get_model_folder, select_model
from lendlens.plans.uploads import BASELINE, MONITOR, ROLE, UPLOAD, UploadMonitor
from lendlens.session import run_concurrently
from lendlens.sources.csv_files import NULL_TOKENS
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import read_loans, read_table, resolve_table_path

FILE_ID = "file_id"

_PREDICTION_COLUMNS = (PROBABILITY, DECISION, THRESHOLD)


def serve_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Candidate] = QUICK_SEARCH,
    monitored: Sequence[str] = loans.MONITORED_COLUMNS,
) -> DataFrame:
    """Train and save the best model, then reload it to score and monitor the uploads.

    Returns every row of an accepted upload with its prediction and its upload's drift. Requests
    processed by an earlier run on the same output folder keep their original predictions.
    """
    outputs = Outputs(spark, output_dir)
    source_path = resolve_table_path(spark, data_dir, "model_loans")
    select_model(
        read_loans(spark, data_dir, "model_loans"),
        LOAN_ID,
        source_path,
        outputs,
        candidates,
    )
    requests_df, upload_rows_df = (
        read_table(spark, data_dir, name) for name in ("uploads", "upload_rows")
    )
    monitor = UploadMonitor(spark, outputs.folder(MONITOR).path, monitored)
    monitor.handle(
        requests_df, upload_rows_df, make_model_scorer(get_model_folder(outputs).load())
    )
    drift_columns = (BASELINE, "n_compared", "n_drifted", "probability_distance")
    drift_df = monitor.ledger().select(UPLOAD, *drift_columns)
    return join_lookup(monitor.decisions().drop(BASELINE), drift_df, [UPLOAD]).select(
        "row_id", UPLOAD, ROLE, OUTCOME, PROBABILITY, DECISION, *drift_columns
    )


def serve_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitored: Sequence[str] = loans.FILE_MONITORED_COLUMNS,
) -> DataFrame:
    """Score CSV files of any schema with the latest model, and compute drift from the first file.

    ``scored_files`` has each file's original header and fields plus the three prediction columns,
    ``not_scored`` counts the other lines by file and reason, and ``file_drift`` has each compared
    file's distances. Fields are used as provided; a derived feature is computed only for a
    file that lacks it. Only ``monitored`` columns with values in both files are compared.
    """
    outputs = Outputs(spark, output_dir)
    latest_model = newest_model(read_table(spark, data_dir, "saved_models"))
    terms_df = read_table(spark, data_dir, "model_terms").where(
        F.col("model_id") == F.lit(latest_model and latest_model.model_id)
    )
    # Safe to collect: there is a term per category, but only as many features as a file has columns.
    features = terms_df.select("feature", F.isnull("category")).distinct().collect()
    feature_specs = {
        f"{'number' if is_numeric else 'code'}:{feature}": (
            standard_name(feature),
            is_numeric,
        )
        for feature, is_numeric in sorted(features)
        if standard_name(feature) != OUTCOME
    }
    monitored_specs = {
        name: (name, name in loans.NUMERIC_FIELDS)
        for name in monitored
        if name not in _PREDICTION_COLUMNS
    }
    lines_df = _parse_fields(
        read_table(spark, data_dir, "csv_lines", spread=True),
        feature_specs | monitored_specs,
    )
    model = ServedModel(None)
    if latest_model:
        type_prefix = F.when(F.isnull("category"), "number:").otherwise("code:")
        prefixed_terms_df = terms_df.withColumn(
            "feature", F.concat(type_prefix, "feature")
        )
        models = AdditiveModels.prepare(
            {latest_model.model_id: latest_model.intercept}, prefixed_terms_df, lines_df
        )
        model = ServedModel(latest_model.model_id, models)

    is_valid = F.col("status") == csv_lines.STATUS_OK
    scored_df = checkpoint(model(lines_df.where(is_valid)).drop(*feature_specs))
    unscored_df = lines_df.where(~is_valid | F.lit(latest_model is None)).replace(
        csv_lines.STATUS_OK, "no_model", "status"
    )
    output_lines_df = csv_lines.build_output_files(scored_df, _PREDICTION_COLUMNS)
    drift_df, *_ = run_concurrently(
        spark,
        [
            lambda: _report_file_drift(scored_df, monitored, outputs),
            lambda: outputs.write_json(
                "not_scored", csv_lines.count_by_status(unscored_df)
            ),
            lambda: outputs.write_lines(
                "scored_files", output_lines_df, [FILE_ID, "part"]
            ),
        ],
    )
    return drift_df.select(
        "line_id",
        FILE_ID,
        "sent_fields",
        PROBABILITY,
        DECISION,
        "compared_columns",
        "drifted_columns",
    )


def _parse_fields(
    lines_df: DataFrame, field_specs: Mapping[str, tuple[str, bool]]
) -> DataFrame:
    """Parse and checkpoint CSV lines. ``field_specs`` maps new columns to (field, is_numeric)."""
    field_names = sorted(
        {*(name for name, _ in field_specs.values()), *loans.LOG_MEASURES}
    )

    def get_position(name: str) -> Column:
        return F.col("positions")[field_names.index(name)]

    def get_string(name: str) -> Column:
        return null_if_in(F.get("fields", get_position(name)), NULL_TOKENS)

    def get_number(name: str) -> Column:
        return parse_decimal(strip(F.get("fields", get_position(name))))

    measures = {f"_{name}": get_number(name) for name in loans.LOG_MEASURES}
    derived_features = derive_features(lambda name: F.col(f"_{name}"))

    def resolve_value(name: str, is_numeric: bool) -> Column:
        if is_numeric and name in derived_features:
            return F.when(get_position(name) < 0, derived_features[name]).otherwise(
                get_number(name)
            )
        return get_number(name) if is_numeric else get_string(name)

    return checkpoint(
        csv_lines.split_lines(lines_df, field_names)
        .withColumn("fields", F.transform("fields", unquote))
        .withColumns({**measures, "sent_fields": F.array_join("fields", "|")})
        .withColumns(
            {column: resolve_value(*spec) for column, spec in field_specs.items()}
        )
        .drop("fields", "positions", *measures)
    )


def _report_file_drift(
    scored_df: DataFrame, monitored: Sequence[str], outputs: Outputs
) -> DataFrame:
    """Write the per-file drift report and add the compared and drifted column names to each line."""
    is_baseline = F.col(FILE_ID) == F.lit(scored_df.agg(F.min(FILE_ID)).first()[0])
    counts = Distributions.of(
        scored_df, ColumnRoles.of(scored_df, monitored), [FILE_ID]
    )
    distances_df = checkpoint(compare_groups(counts, is_baseline))
    records_df = profiles.build_drift_records(distances_df, [FILE_ID])
    outputs.write_json("file_drift", profiles.nest_records(records_df, [FILE_ID]))
    conditions = {"compared_columns": F.lit(True), "drifted_columns": F.col("drifted")}
    aggregations = [
        F.collect_list(F.when(condition, F.col("column_name"))).alias(name)
        for name, condition in conditions.items()
    ]
    return join_lookup(
        scored_df, distances_df.groupBy(FILE_ID).agg(*aggregations), [FILE_ID]
    ).withColumns(
        {
            name: F.when(~is_baseline, F.concat_ws("|", F.sort_array(name)))
            for name in conditions
        }
    )
