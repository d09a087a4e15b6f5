"""End-to-end tests from raw register ingestion to model serving, including failure recovery."""

import pytest
from pyspark.sql import functions as F

from lendlens import cli
from lendlens.learning.candidates import BoostedTrees, Linear
from lendlens.plans import cleaning_sql, training, workflow
from lendlens.plans.exploration import category_distribution
from lendlens.plans.ingest import import_register
from lendlens.plans.submissions import reset_baseline, submit_upload
from lendlens.plans.tracking import run_comparison
from lendlens.session import CODEGEN_SETTINGS
from lendlens.sources.csv_files import read_text_csv
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table
from lendlens.sources.versions import VersionedTable
from tests.helpers import auc, run_sql, settings, values
from tests.odd_tables import write_tables

SMALL_SEARCH = [
    BoostedTrees("boost_1", 3, 0.4, 5),
    Linear("linear_1"),
    Linear("linear_2", 10.0),
]


def test_model_search_saves_best_model_and_logs_run(spark, sample_dir, tmp_path):
    scored = training.train_and_select_model(
        spark, sample_dir, tmp_path, SMALL_SEARCH
    ).toPandas()
    test_rows = scored[scored.subset == "test"]
    outputs = Outputs(spark, tmp_path)
    leaderboard = read_text_csv(
        spark, outputs.folder("leaderboard").version().path
    ).toPandas()
    (run,) = run_comparison(spark, tmp_path).collect()

    assert 0.17 < len(test_rows) / len(scored) < 0.23
    stacks = {"stack_all", "stack_best_of_family"}
    assert (
        set(leaderboard.model_name)
        == {candidate.name for candidate in SMALL_SEARCH} | stacks
    )
    assert leaderboard.auc.astype(float).is_monotonic_decreasing
    assert set(leaderboard.n_rows.astype(int)) == {len(scored) - len(test_rows)}
    assert set(scored.leader) == {leaderboard.model_name[0]} == {run.leader_model_id}
    assert run.test_auc == pytest.approx(
        auc(test_rows.loan_approved, test_rows.probability)
    )
    assert run.test_auc > 0.77
    assert run.model_path == training.get_model_folder(outputs).version().path


def test_downsampling_applies_only_to_training_rows(spark, tiny_dir, tmp_path):
    scored = training.train_and_select_model(
        spark, tiny_dir, tmp_path, [Linear("linear")], 150
    )
    logged = dict(
        read_table(spark, tmp_path, "run_log")["entry_name", "entry_value"].collect()
    )
    assert logged["train_rows"] == "150"
    assert logged["test_rows"] == str(scored.where("subset = 'test'").count())


def test_workflow_resumes_from_failed_stage(spark, sample_dir, tmp_path, monkeypatch):
    outputs = Outputs(spark, tmp_path)
    candidates = [Linear("linear")]

    def run_workflow():
        result = workflow.training_workflow(spark, sample_dir, tmp_path, candidates)
        return result.orderBy("application_id").toPandas()

    def get_versions(*names):
        return [
            [version.number for version in outputs.folder(name).versions()]
            for name in names
        ]

    with monkeypatch.context() as patch:
        failure = F.raise_error(F.lit("executor lost for good")).cast("int")
        patch.setattr(
            workflow, "usable_stored_loans", lambda df: df.withColumn("x", failure)
        )
        with pytest.raises(Exception, match="executor lost for good"):
            run_workflow()
    assert get_versions("explored_loans", "model_loans", "train", "models") == [
        [1],
        [],
        [],
        [],
    ]

    resumed, repeated = run_workflow(), run_workflow()
    assert get_versions("explored_loans", "train", "holdout", "models") == [[1]] * 4
    assert resumed.equals(repeated)

    valid_ids = {
        row[0] for row in run_sql(sample_dir, cleaning_sql.VALID_APPLICATIONS)[1]
    }
    decided_ids = {
        row[0] for row in run_sql(sample_dir, cleaning_sql.DECIDED_APPLICATIONS)[1]
    }
    by_stage = resumed.groupby("reached").application_id.agg(set)
    holdout = resumed[resumed.subset == "holdout"]
    assert (by_stage["features"], by_stage["explored"]) == (
        valid_ids,
        decided_ids - valid_ids,
    )
    assert len(resumed) == read_table(spark, sample_dir, "applications").count()
    assert len(holdout) == len(valid_ids) // 5
    assert auc(holdout.loan_approved, holdout.probability) > 0.74


def test_changed_register_creates_new_versions_and_retains_previous(
    spark, tiny_dir, tmp_path
):
    subset_dir = write_tables(
        tiny_dir, tmp_path / "smaller", applications=lambda rows: rows[:600]
    )
    folder = tmp_path / "outputs"
    first, second = (
        workflow.versioned_stage_tables(spark, data_dir, folder).collect()
        for data_dir in (tiny_dir, subset_dir)
    )
    assert {row.version for row in first} == {1} and {
        row.version for row in second
    } == {2}
    for row in (*first, *second):
        assert (
            VersionedTable(spark, folder, row.table_name).read(row.version).count()
            == row.n_rows
        )
    log = read_table(spark, folder, "run_log").select("entry_value", "entry_name")
    for name in ("train_version", "changed_holdout_version"):
        assert sorted(values(log.where(F.col("entry_name") == name))) == ["1", "2"]


def test_end_to_end_from_register_import_to_upload_monitoring(
    spark, tiny_dir, tmp_path
):
    def export(df, file_name):
        df.drop("application_id").toPandas().to_csv(tmp_path / file_name, index=False)
        return str(tmp_path / file_name)

    raw_df = read_table(spark, tiny_dir, "applications")
    service = str(tmp_path / "service")
    source_df = raw_df.withColumnRenamed("co_applicant_age", "co-applicant_age")
    imported_df = import_register(spark, export(source_df, "register.csv"), service)
    assert (imported_df.columns, imported_df.count()) == (
        raw_df.columns,
        raw_df.count(),
    )

    workflow.versioned_stage_tables(spark, service, service)
    assert "1: Home purchase" in values(
        category_distribution(spark, service).select("label")
    )
    holdout, drifted = (
        read_table(spark, service, name) for name in ("holdout", "changed_holdout")
    )
    invalid_df = holdout.withColumn("loan_approved", F.lit("yes"))
    extra_cols = {
        "Loan ID": F.format_string("0%s", "application_id"),
        "interest_rate": F.lit(4.5),
    }
    holdout = holdout.withColumns(extra_cols)
    drifted = drifted.withColumns(extra_cols)
    first = submit_upload(spark, export(holdout, "holdout.csv"), service).first()
    scored_df = read_text_csv(spark, first.scored_csv)
    assert sorted(values(scored_df.select("loan_id"))) == sorted(
        values(holdout.select("Loan ID"))
    )
    second = submit_upload(
        spark, export(drifted.drop("income"), "changed.csv"), service
    ).first()
    third = submit_upload(spark, export(invalid_df, "garbled.csv"), service).first()
    assert (first.upload_role, first.n_evaluated) == ("baseline", holdout.count())
    assert (second.upload_role, second.n_compared) == (
        "current",
        9,
    ) and second.n_drifted >= 2
    assert (third.upload_role, third.verdict) == ("rejected", "bad_outcome")
    assert reset_baseline(spark, service).first().upload_role == "reset"


def test_cli_runs_job_and_saves_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "--show",
            "2",
            "--save",
            str(tmp_path),
            "cleaning_funnel",
            "--data-dir",
            tiny_dir,
        ]
    )
    assert "n_removed" in capsys.readouterr().out
    assert VersionedTable(spark, tmp_path).read().count() == 18


def test_cli_help_lists_every_job():
    assert {"training_workflow", "submit_upload", "stream_score_uploads"} < set(
        cli.discover_jobs()
    )
    assert all(name in cli.build_parser().format_help() for name in cli.discover_jobs())
    with pytest.raises(SystemExit):
        cli.main(["drift_report"])


def test_workflow_applies_codegen_settings_before_first_stage(
    spark, tmp_path, monkeypatch
):
    def raise_with_conf_value(df):
        raise InterruptedError(spark.conf.get(conf_key))

    ((conf_key, expected),) = CODEGEN_SETTINGS.items()
    spark.range(1).write.parquet(str(tmp_path / "applications.parquet"))
    monkeypatch.setattr(workflow, "decided_applications", raise_with_conf_value)
    with settings(spark, CODEGEN_SETTINGS), pytest.raises(
        InterruptedError, match=f"^{expected}$"
    ):
        spark.conf.unset(conf_key)
        workflow.training_workflow(spark, str(tmp_path), tmp_path / "out")
