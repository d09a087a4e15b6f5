"""Scoring service: score uploads, use the first as the baseline and report drift in later ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.numeric import finite
from lendlens.functions.scores import is_binary_label
from lendlens.loans import MONITORED_COLUMNS, MONITORED_INPUTS, OUTCOME, PROBABILITY
from lendlens.operators import profiles
from lendlens.operators.columns import ColumnRoles, map_columns
from lendlens.operators.distributions import Distributions, count_values
from lendlens.operators.drift import compare_groups, drift_verdict
from lendlens.operators.joins import join_lookup
from lendlens.operators.ordered import (
    SizedTable,
    with_running_aggregates,
    with_group_aggregates,
)
from lendlens.operators.sampling import exclude_keys
from lendlens.plans.evaluation import SUMMARY_COLUMNS, summarize
from lendlens.plans.monitoring import get_monitored_roles
from lendlens.plans.scoring import Scorer, ServedModel
from lendlens.session import run_concurrently
from lendlens.sources import files
from lendlens.sources.csv_files import write_csv
from lendlens.sources.outputs import Outputs
from lendlens.sources.scratch import checkpoint
from lendlens.sources.tables import read_table
from lendlens.sources.versions import Journal, Version

MONITOR = "monitor"
UPLOAD = "upload_id"
ROLE = "upload_role"
BASELINE = "baseline_upload_id"
ARRIVAL_ORDER = ("received_at", UPLOAD)

_REPORT_KEY = (BASELINE, UPLOAD)


def validate(requests_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Add row statistics to each request and a ``verdict`` on whether it can be scored."""
    inputs = ColumnRoles.of(rows, MONITORED_INPUTS)
    populated_columns = [
        F.when(F.count(c) > 0, F.lit(c))
        for c in MONITORED_INPUTS
        if c in inputs.columns
    ]
    has_outcome = F.count(OUTCOME) > 0
    n_bad_outcomes = F.when(
        has_outcome, F.count("*") - F.count_if(is_binary_label(F.col(OUTCOME)))
    )
    stats_df = (
        map_columns(rows, inputs.numeric, finite)
        .groupBy(UPLOAD)
        .agg(
            F.count("*").alias("n_rows"),
            has_outcome.alias("has_outcome"),
            n_bad_outcomes.alias("n_bad_outcomes"),
            F.concat_ws(",", *populated_columns).alias("monitored_columns"),
        )
    )
    verdict = (
        F.when(F.isnull("file_name"), "no_file")
        .when(~F.col("file_name").rlike(r"(?i)\.csv\z"), "not_csv")
        .when(F.col("n_rows") == 0, "empty")
        .when(F.col("n_bad_outcomes") > 0, "bad_outcome")
        .otherwise("ok")
    )
    defaults = {
        "n_rows": 0,
        "has_outcome": False,
        "n_bad_outcomes": 0,
        "monitored_columns": "",
    }
    return (
        requests_df.join(stats_df, UPLOAD, "left")
        .fillna(defaults)
        .withColumn("verdict", verdict)
    )


def assign_roles(validated: SizedTable, active_baseline_id: int | None) -> DataFrame:
    """Classify requests in arrival order as reset, rejected, baseline or current.

    Resets split the requests into segments. The first accepted upload in a segment is its
    baseline, unless it is the first segment and a baseline from earlier requests is still active.
    """
    is_reset = F.col("kind") == "reset"
    is_accepted = ~is_reset & (F.col("verdict") == "ok")
    flagged = validated.with_rows(
        validated.rows.withColumn("resets", is_reset.cast("int"))
    )
    segments = with_running_aggregates(flagged, [], ARRIVAL_ORDER, sums=["resets"])
    first_accepted_id = F.min_by(UPLOAD, F.when(is_accepted, F.struct(*ARRIVAL_ORDER)))
    prior_baseline_id = F.when(
        F.col("resets_before") == 0, F.lit(active_baseline_id).cast("long")
    )
    baseline_id = F.when(is_accepted, F.coalesce(prior_baseline_id, "first"))
    role = (
        F.when(is_reset, "reset")
        .when(~is_accepted, "rejected")
        .when(F.col(UPLOAD) == baseline_id, "baseline")
        .otherwise("current")
    )
    return with_group_aggregates(
        segments, ["resets_before"], {"first": first_accepted_id}
    ).rows.select(
        *ARRIVAL_ORDER,
        role.alias(ROLE),
        F.when(~is_reset, F.col("verdict")).alias("verdict"),
        baseline_id.alias(BASELINE),
    )


class UploadMonitor:
    """Processes requests exactly once, persisting its state to a folder to survive restarts.

    Each ``handle`` call commits one step: a version containing only that step's output, with a
    manifest recording the active baseline and current upload. An interrupted step has no
    manifest, so it leaves the state unchanged. For each accepted upload, a step writes the scored
    rows to ``scored_csv`` and a JSON document to ``reports``.

    A reset invalidates the baseline, the current predictions and all reports. Only the ledger and
    the decision log include history from before the reset.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        monitored: Sequence[str] = MONITORED_COLUMNS,
    ):
        self.spark, self.monitored = spark, monitored
        self.steps = Journal(spark, folder)

    def handle(self, requests_df: DataFrame, rows: DataFrame, score: Scorer) -> None:
        """Process all new requests as a single batch, using one set of Spark jobs."""
        last_step = self.steps.latest()
        state = last_step.manifest if last_step else {"held": {}, "highest_id": 0}
        # Skip the ledger read in the usual case where all IDs are above the high-water mark.
        if (
            last_step
            and not requests_df.where(F.col(UPLOAD) <= state["highest_id"]).isEmpty()
        ):
            requests_df = exclude_keys(requests_df, self.ledger(), UPLOAD)
        pending = SizedTable.measure(requests_df.dropDuplicates([UPLOAD]))
        if last_step and pending.max_rows == 0:
            return
        # The range predicate is pushed down, so the scan can skip rows from other uploads.
        min_id, max_id = pending.rows.agg(F.min(UPLOAD), F.max(UPLOAD)).first()
        rows = rows.where(F.col(UPLOAD).between(F.lit(min_id), F.lit(max_id)))
        validated = SizedTable(validate(pending.rows, rows), pending.max_rows)
        roles_df = checkpoint(
            assign_roles(validated, state["held"].get("baseline", {}).get(UPLOAD))
        )

        with self.steps.new_version(
            highest_id=max(state["highest_id"], max_id or 0)
        ) as step:
            accepted_df = roles_df.where(F.isnotnull(BASELINE)).select(
                UPLOAD, ROLE, BASELINE
            )
            scored_df = score(join_lookup(rows, accepted_df, [UPLOAD], "inner"))
            self._report(step, roles_df, step.write(scored_df, "predictions"))
            step.manifest["held"] = _get_next_state(
                roles_df, state["held"], step.number
            )

    def ledger(self) -> DataFrame:
        """Return every processed request with its role and any summary and drift verdict."""
        return self.steps.read_all("ledger")

    def decisions(self) -> DataFrame:
        """Return the full history of scored rows with their predictions."""
        return self.steps.read_all("predictions")

    def next_upload_id(self) -> int:
        """Return an ID not used by any processed request."""
        last_step = self.steps.latest()
        return last_step.manifest["highest_id"] + 1 if last_step else 1

    def drift_history(self) -> DataFrame:
        """Return the drift distances of every upload compared since the last reset."""
        return self._since_reset("drift")

    def reports(self) -> DataFrame:
        """Return the JSON reports for the active baseline and every upload compared against it."""
        return self._since_reset("reports", "json")

    def baseline(self) -> DataFrame | None:
        """Return the predictions for the active baseline, if any."""
        return self._held("baseline", "predictions")

    def baseline_profile(self) -> DataFrame | None:
        """Return the profiles of all columns in the active baseline, if any."""
        return self._held("baseline", "profiles")

    def current(self) -> DataFrame | None:
        """Return predictions for the latest upload compared against the active baseline, if any."""
        return self._held("current", "predictions")

    def current_drift(self) -> DataFrame | None:
        """Return the drift distances of the current upload, if any."""
        return self._held("current", "drift")

    def _held(self, role: str, table: str) -> DataFrame | None:
        last_step = self.steps.latest()
        entry = last_step.manifest["held"].get(role) if last_step else None
        if entry is None:
            return None
        df = self.steps.version(entry["step"]).read(self.spark, table)
        return df.where(F.col(UPLOAD) == entry[UPLOAD])

    def _since_reset(self, table: str, file_format: str = "parquet") -> DataFrame:
        last_step = self.steps.version()
        baseline = last_step.manifest["held"].get(
            "baseline", {UPLOAD: None, "step": last_step.number}
        )
        df = self.steps.read_all(table, baseline["step"], file_format)
        return df.where(F.col(BASELINE) == F.lit(baseline[UPLOAD]))

    def _report(
        self, step: Version, roles_df: DataFrame, predictions_df: DataFrame
    ) -> None:
        """Write all outputs derived from the step's predictions."""
        is_baseline = F.col(UPLOAD) == F.col(BASELINE)
        export_df = predictions_df.drop(ROLE, BASELINE)
        (drift_df, current_profiles_df), baseline_profile_dfs, summaries_df, _ = (
            run_concurrently(
                self.spark,
                [
                    partial(self._compare, step, predictions_df, is_baseline),
                    partial(
                        self._profile_baselines, step, predictions_df.where(is_baseline)
                    ),
                    lambda: checkpoint(
                        summarize(predictions_df, UPLOAD).select(
                            UPLOAD, *SUMMARY_COLUMNS
                        )
                    ),
                    partial(
                        write_csv,
                        export_df,
                        files.join(step.path, "scored_csv"),
                        [UPLOAD],
                    ),
                ],
            )
        )
        probability_distance = F.max(
            F.when(F.col("column_name") == PROBABILITY, F.col("distance"))
        )
        verdicts_df = drift_df.groupBy(UPLOAD, BASELINE).agg(
            *drift_verdict(), probability_distance.alias("probability_distance")
        )
        ledger_df = roles_df.drop(BASELINE).join(
            summaries_df.join(verdicts_df, UPLOAD, "left"), UPLOAD, "left"
        )
        record_dfs = [
            profiles.build_drift_records(drift_df, _REPORT_KEY),
            current_profiles_df,
            *baseline_profile_dfs,
        ]
        reports_df = profiles.nest_records(
            reduce(DataFrame.unionByName, record_dfs), _REPORT_KEY
        )
        run_concurrently(
            self.spark,
            [
                partial(step.write, ledger_df, "ledger"),
                partial(step.write_json, reports_df, "reports"),
            ],
        )

    def _compare(
        self, step: Version, predictions_df: DataFrame, is_baseline: Column
    ) -> list[DataFrame]:
        """Return drift distances and profile records for non-baseline uploads' monitored columns."""
        column_roles = get_monitored_roles(predictions_df, self.monitored)
        counts_df = step.write(
            count_values(predictions_df, column_roles, _REPORT_KEY), "counts"
        )
        # For a baseline from an earlier step, only its stored value counts are needed.
        if (baseline_counts_df := self._held("baseline", "counts")) is not None:
            counts_df = counts_df.unionByName(baseline_counts_df)
        distributions = Distributions.from_counts(counts_df, column_roles, _REPORT_KEY)
        profile_inputs = predictions_df.where(~is_baseline), distributions.where(
            ~is_baseline
        )
        return run_concurrently(
            self.spark,
            [
                lambda: step.write(compare_groups(distributions, is_baseline), "drift"),
                lambda: profiles.build_full_profile(*profile_inputs).records,
            ],
        )

    def _profile_baselines(
        self, step: Version, baselines_df: DataFrame
    ) -> list[DataFrame]:
        """Profile all columns of the step's new baselines, if any, and return the records."""
        if baselines_df.isEmpty():
            return []
        column_roles = ColumnRoles.of(
            baselines_df, without=["row_id", UPLOAD, ROLE, BASELINE]
        )
        profile = profiles.build_full_profile(
            baselines_df, Distributions.of(baselines_df, column_roles, _REPORT_KEY)
        )
        step.write(profile.columns.drop(BASELINE), "profiles")
        return [profile.records]


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload before scoring: file type, row count, outcomes and monitored columns."""
    requests_df = read_table(spark, data_dir, "uploads").where(F.col("kind") != "reset")
    return validate(requests_df, read_table(spark, data_dir, "upload_rows")).select(
        UPLOAD,
        "n_rows",
        "has_outcome",
        "n_bad_outcomes",
        "verdict",
        "monitored_columns",
    )


def monitor_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    monitored: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Run the scoring service on all pending requests and return its ledger."""
    requests_df, upload_rows_df = (
        read_table(spark, data_dir, name) for name in ("uploads", "upload_rows")
    )
    model = ServedModel.load(spark, data_dir, upload_rows_df)
    monitor = UploadMonitor(
        spark, Outputs(spark, output_dir).folder(MONITOR).path, monitored
    )
    # Without a model, leave the requests pending so they are processed once one is available.
    monitor.handle(
        requests_df.where(F.lit(model.model_id is not None)), upload_rows_df, model
    )
    return monitor.ledger().select(
        UPLOAD,
        ROLE,
        "n_rows",
        "approved_rate",
        "mean_probability",
        BASELINE,
        "n_compared",
        "n_drifted",
        "dataset_drift",
    )


def _get_next_state(
    roles_df: DataFrame, held: dict[str, dict], step: int
) -> dict[str, dict]:
    """Return the ID and step of the active baseline and current upload after these requests."""
    newest_first = [F.desc(name) for name in ARRIVAL_ORDER]
    last_request = (
        roles_df.where(F.col(ROLE) != "rejected").orderBy(*newest_first).first()
    )
    if last_request is None:
        return held
    if last_request[ROLE] == "reset":
        return {}
    is_same_baseline = held.get("baseline", {}).get(UPLOAD) == last_request[BASELINE]
    baseline = (
        held["baseline"]
        if is_same_baseline
        else {UPLOAD: last_request[BASELINE], "step": step}
    )
    if last_request[ROLE] == "baseline":
        return {"baseline": baseline}
    return {
        "baseline": baseline,
        "current": {UPLOAD: last_request[UPLOAD], "step": step},
    }
