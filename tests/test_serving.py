"""Tests for serving trained models, external models and CSV files with arbitrary schemas."""

import csv
import json
import math
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlens.learning.candidates import Linear
from lendlens.loans import DECISION, PROBABILITY, THRESHOLD
from lendlens.operators.outside_models import ExternalModel, score_with_model
from lendlens.plans import serving, uploads_sql
from lendlens.plans.scoring import score_with_outside_model, make_model_scorer
from lendlens.plans.training import get_model_folder
from lendlens.plans.uploads import MONITOR, UploadMonitor
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table
from tests.helpers import auc, run_sql, table, values
from tests.odd_tables import write_tables
from tests.test_drift import documents, wasserstein


def read_csv_rows(folder):
    return [
        row
        for path in sorted(folder.rglob("part-*"))
        for row in csv.reader(path.open())
    ]


@pytest.fixture(scope="module")
def served(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("service")
    result = serving.serve_trained_model(
        spark, sample_dir, output_dir, [Linear("linear")]
    )
    return Outputs(spark, output_dir), result.toPandas()


def test_trained_model_scores_and_monitors_accepted_uploads(sample_dir, served):
    columns, ledger = run_sql(
        sample_dir, f"FROM ({uploads_sql.UPLOAD_LEDGER}) WHERE n_rows > 0"
    )
    rows_by_upload = dict(list(served[1].groupby("upload_id")))
    assert len(rows_by_upload) == len(ledger)
    for entry in (dict(zip(columns, row)) for row in ledger):
        rows = rows_by_upload[entry["upload_id"]]
        assert (len(rows), set(rows.upload_role)) == (
            entry["n_rows"],
            {entry["upload_role"]},
        )
        if entry["upload_role"] == "baseline":
            assert rows.iloc[:, -4:].isna().all(axis=None)
        else:
            baseline = rows_by_upload[entry["baseline_upload_id"]]
            distance = wasserstein(baseline[PROBABILITY], rows[PROBABILITY])
            assert list(set(rows.probability_distance)) == [pytest.approx(distance)]
            assert set(rows.n_compared) == {entry["n_compared"]}
    labeled = served[1].dropna(subset="loan_approved")
    assert auc(labeled.loan_approved, labeled[PROBABILITY]) > 0.75


def test_writes_csv_and_report_for_each_accepted_upload(spark, sample_dir, served):
    step = Path(
        UploadMonitor(spark, served[0].folder(MONITOR).path).steps.version().path
    )
    input_columns = (
        read_table(spark, sample_dir, "upload_rows").drop("upload_id").columns
    )
    lines = [
        line
        for path in step.glob("reports/part-*")
        for line in path.read_text().splitlines()
    ]
    reports = {
        report["upload_id"]: report["metrics"] for report in map(json.loads, lines)
    }
    for (upload_id, role), rows in served[1].groupby(["upload_id", "upload_role"]):
        header, *scored_rows = read_csv_rows(
            step / "scored_csv" / f"upload_id={upload_id}"
        )
        assert header == [*input_columns, PROBABILITY, DECISION, THRESHOLD]
        assert sum(row != header for row in scored_rows) == len(rows)
        metrics = {record["metric"] for record in reports[upload_id]}
        assert {"duplicated_rows", "quantile", "category_shares"} < metrics
        assert ("drift" in metrics) == (role == "current")
        profiled = {record["column_name"] for record in reports[upload_id]}
        assert "income" in profiled and ("county_code" in profiled) == (
            role == "baseline"
        )


def test_scorer_uses_supplied_features_and_derives_missing_ones(
    spark, sample_dir, served
):
    score = make_model_scorer(get_model_folder(served[0]).load())
    rows = (
        read_table(spark, sample_dir, "upload_rows")
        .where("income BETWEEN 1 AND 500")
        .limit(20)
    )
    derived, supplied, overridden = (
        values(score(df).select(PROBABILITY))
        for df in (
            rows.drop("log_income"),
            rows.withColumn("log_income", F.log1p("income")),
            rows.withColumn("log_income", F.lit(-1.0)),
        )
    )
    assert derived == supplied
    assert all(
        first != second for first, second in zip(derived, overridden, strict=True)
    )


def test_csv_serving_preserves_input_and_reports_rejected_lines(
    spark, tiny_dir, tmp_path
):
    # Three synthetic CSV files.
    csv_files = [
        [
            "My Ref,Income,property_type",
            '"a,""1""", 50 ,flat',
            "b,NA,house",
            "too,short",
        ],
        ["property-type,income,note", "boat,70,01"],
        ["income,INCOME", "1,2"],
    ]
    texts = [
        (file_id, text) for file_id, lines in enumerate(csv_files) for text in lines
    ]
    lines = [
        {"line_id": i, "file_id": f, "line_text": text}
        for i, (f, text) in enumerate(texts)
    ]
    folder = write_tables(
        tiny_dir, tmp_path / "tables", csv_lines=lambda _: lines[::-1]
    )
    result = serving.serve_csv_files(
        spark, folder, tmp_path, ["property_type", "interest_rate"]
    )
    assert {(row.file_id, *row[-2:]) for row in result.collect()} == {
        (0, None, None),
        (1, "property_type", "property_type"),
    }
    scored = read_csv_rows(
        Path(Outputs(spark, tmp_path).folder("scored_files").version().path)
    )
    assert scored[0] == [
        "My Ref",
        "Income",
        "property_type",
        PROBABILITY,
        DECISION,
        THRESHOLD,
    ]
    assert [row[:3] for row in scored] == list(
        csv.reader([*csv_files[0][:3], *csv_files[1]])
    )
    rejected = {
        (d["file_id"], d["status"]) for d in documents(spark, tmp_path, "not_scored")
    }
    assert rejected == {(0, "malformed"), (2, "bad_file")}
    assert [
        report["file_id"] for report in documents(spark, tmp_path, "file_drift")
    ] == [1]


def test_external_model_receives_only_feature_columns(spark, tiny_dir):
    def load(payload):
        excluded_columns = set(payload.decode().split())
        return lambda batch: [len(excluded_columns & set(batch.columns))] * len(batch)

    model = ExternalModel(b"row_id upload_id loan_approved", load)
    assert set(
        values(score_with_outside_model(spark, tiny_dir, model).select(PROBABILITY))
    ) == {0}


def test_non_numeric_and_non_finite_predictions_become_null(spark):
    predictions = [0.5, None, math.nan, math.inf, "failed"]
    model = ExternalModel(
        b"", lambda _: lambda batch: [predictions[i] for i in batch["at"]]
    )
    result = score_with_model(table(spark, "at int", *range(5)), model, ["at"], "p")
    assert values(result.select("p")) == [0.5, None, None, None, None]


def test_predictor_must_return_one_prediction_per_row(spark):
    model = ExternalModel(b"", lambda _: lambda batch: [0.5] * (len(batch) + 1))
    with pytest.raises(Exception, match="must answer once for each"):
        score_with_model(spark.range(3), model, ["id"], "p").collect()


def test_external_model_is_loaded_once_per_process(spark):
    def load(_):
        load_id = os.getpid() + int.from_bytes(os.urandom(3)) / 2**24
        return lambda batch: [load_id] * len(batch)

    df = spark.range(0, 64, numPartitions=64)
    load_ids = set(
        values(score_with_model(df, ExternalModel(b"", load), ["id"], "p").select("p"))
    )
    assert len(load_ids) == len(set(map(int, load_ids))) < 64
