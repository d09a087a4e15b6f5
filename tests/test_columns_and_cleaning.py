"""Test schema operators, value cleaning and row validation with synthetic rows for each rule."""

import math

import pytest
from pyspark.sql import functions as F

from lendlens import loans
from lendlens.operators import cleaning, columns, screening
from lendlens.plans import cleaning_sql, drills, features, ingest, register
from lendlens.plans.cleaning import (
    clean_for_exploration,
    clean_for_model,
    cleaning_funnel,
    decided_applications,
    filter_valid_loans,
)
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    table,
    values,
)


def test_missing_columns_are_reported_or_raise(spark):
    df = table(spark, "a int, b int")
    result_df, dropped, not_found = columns.drop_columns(df, ["a", "c"])
    assert (result_df.columns, dropped, not_found) == (["b"], ["a"], ["c"])
    with pytest.raises(ValueError, match="lacks needed columns: c"):
        columns.drop_columns(df, ["a", "c"], strict=True)
    with pytest.raises(ValueError, match="share none"):
        columns.get_common_columns(df, df.drop("a"), ["a", "c"])


def test_standardize_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="aus_1"):
        columns.standardize_names(table(spark, "`aus-1` int, `AUS 1` int"))


def test_preview_returns_first_records_by_key(spark):
    df = table(spark, "id int, code string", (9, "z"), (2, None), (1, "a"))
    assert columns.preview(df, "id", 2).collect() == [
        ("id", ["1", "2"]),
        ("code", ["a", None]),
    ]


def test_swap_pair_falls_back_to_first_two_numeric_columns(spark):
    df = table(
        spark,
        "row_id bigint, loan_approved int, code string, a double, b int, c double",
    )
    assert drills.get_swap_pair(df) == ("a", "b")
    with_income_df = df.withColumns(
        {"loan_to_value_ratio": F.col("a"), "income": F.col("a")}
    )
    assert drills.get_swap_pair(with_income_df) == ("income", "loan_to_value_ratio")
    with pytest.raises(ValueError, match="two numeric columns"):
        drills.get_swap_pair(df.drop("a", "b"))
    with pytest.raises(ValueError, match="loan_approved"):
        drills.get_swap_pair(df.drop("loan_approved"))


def test_swap_columns_round_trips(spark):
    df = table(spark, "a double, b double", (1.0, None), (math.inf, 2.0))
    swapped_df = columns.swap_columns(df, "a", "b")
    assert swapped_df.collect() == [(None, 1.0), (2.0, math.inf)]
    assert columns.swap_columns(swapped_df, "a", "b").collect() == df.collect()


def test_coerce_numbers_handles_string_and_numeric_types(spark):
    df = table(
        spark, "a string, b double, c int", ("1e3", math.nan, 2), ("Exempt", 1.5, None)
    )
    coerced_df = cleaning.coerce_numbers(df, ["a", "b", "c", "absent"])
    assert_same_rows(coerced_df.collect(), [(1000.0, None, 2.0), (None, 1.5, None)])


def test_null_passes_forbid_values_but_fails_require_non_negative(spark):
    df = table(spark, "x double", 0.0, -0.0, 5.0, -1.0, None, math.inf)

    def get_valid_values(rule):
        return values(screening.filter_valid_rows(df, [rule]))

    assert get_valid_values(screening.forbid_values("x", [0])) == [
        5.0,
        -1.0,
        None,
        math.inf,
    ]
    assert get_valid_values(screening.require_non_negative("x")) == [0.0, 0.0, 5.0]
    assert None not in get_valid_values(screening.forbid_missing(["x"]))


def test_type_casting_accepts_raw_names_and_passes_through_unknown_columns(spark):
    raw_df = table(
        spark,
        "`Action Taken` string, `co-applicant_age` string, conforming_loan_limit string,"
        " state_code string, income int, `aus-1` string, `note.1` string",
        (" 01", "9999 ", "NA", "NA", 7, "1", " kept "),
        ("3.0", "8888", "C", "QE", None, "1", "n/a"),
        ("4", "25-34", "C", "QE", 1, "1", ""),
        ("1.5", "25-34", "C", "QE", 1, "1", ""),
    )
    typed_df = decided_applications(raw_df)
    assert typed_df.columns[-3:] == ["co_applicant_age", "has_co_applicant", "note.1"]
    assert typed_df.collect() == [
        (1, 1, 7.0, None, "NA", "No_co_applicant", "0", "kept"),
        (3, 0, None, "QE", "C", "Not_applicable", "1", None),
    ]


def test_cleaning_prunes_unused_columns_and_avoids_shuffle(spark, tiny_dir):
    cleaned_df = filter_valid_loans(
        decided_applications(read_table(spark, tiny_dir, "applications"))
    )
    scan = cleaned_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert set(scan.requiredSchema().names()) == {"application_id", *loans.KEPT_COLUMNS}
    assert "Exchange" not in get_physical_plan(cleaned_df)


def test_filter_valid_loans_is_idempotent(spark, odd_dir):
    valid_df = filter_valid_loans(read_table(spark, odd_dir, "explored_loans"))
    assert_same_rows(filter_valid_loans(valid_df).collect(), valid_df.collect())


def test_funnel_counts_each_loan_at_first_failed_rule(spark, odd_dir):
    funnel_df = cleaning_funnel(spark, odd_dir).drop("description")
    assert_matches_sql(funnel_df, odd_dir, cleaning_sql.FUNNEL_COUNTS)


def test_stages_chain_through_shared_directory_and_write_summaries(
    spark, tiny_dir, tmp_path
):
    explored_df = clean_for_exploration(spark, tiny_dir, tmp_path)
    valid_df = clean_for_model(spark, tmp_path, tmp_path)
    features.prepare_training_data(spark, tiny_dir, tmp_path)
    typing_summary, screening_summary, stage_counts = map(
        Outputs(spark, tmp_path).read_summary,
        ("typing_summary", "screening_summary", "stage_rows"),
    )
    n_raw = read_table(spark, tiny_dir, "applications").count()
    assert typing_summary["rows_before"] == stage_counts["raw"] == n_raw
    assert (
        typing_summary["rows_after"] == stage_counts["decided"] == explored_df.count()
    )
    assert (
        len(typing_summary["dropped_columns"]),
        typing_summary["columns_not_found"],
    ) == (72, [])
    assert {
        "column_name": "income",
        "type": "double",
        "role": "numeric",
    } in typing_summary["columns"]
    assert (
        screening_summary["steps"][-1]["n_after"]
        == stage_counts["features"]
        == valid_df.count()
    )
    null_counts = {
        name: sum(row[name] is None for row in valid_df.collect())
        for name in loans.CODES
    }
    assert screening_summary["missing_values"] == {
        name: n for name, n in null_counts.items() if n
    }


def test_clean_for_model_raises_on_missing_column(spark, tiny_dir, tmp_path):
    explored_df = read_table(spark, tiny_dir, "explored_loans")
    Outputs(spark, tmp_path).publish("explored_loans", explored_df.drop("county_code"))
    with pytest.raises(ValueError, match="county_code"):
        clean_for_model(spark, tmp_path)


def test_raw_data_check_previews_three_values_per_column(spark, tiny_dir, tmp_path):
    register.raw_data_check(spark, tiny_dir, tmp_path)
    raw_df = read_table(spark, tiny_dir, "applications")
    summary = Outputs(spark, tmp_path).read_summary("register_columns")
    assert list(summary) == raw_df.columns
    first_lenders = [row.lei for row in raw_df.orderBy("application_id").take(3)]
    assert summary["lei"] == {"type": "string", "first": first_lenders}


def test_every_ingested_line_is_loaded_or_reported_as_rejected(
    spark, odd_dir, tmp_path
):
    lines_df = ingest.raw_csv_ingest(spark, odd_dir, tmp_path)
    report_df = spark.read.json(
        Outputs(spark, tmp_path).folder("not_loaded").version().path
    )
    n_loaded = read_table(spark, tmp_path, "applications").count()
    assert n_loaded + sum(values(report_df.select("n_lines"))) == lines_df.count()
    statuses = set(values(report_df.select("status")))
    assert statuses == {"bad_file", "blank", "repeated_header", "malformed"}
    assert 0 < clean_for_exploration(spark, tmp_path).count() < n_loaded


def test_change_summary_reports_swapped_columns_and_means(spark, tiny_dir, tmp_path):
    swapped_df = drills.make_changed_data(spark, tiny_dir, tmp_path)
    summary = Outputs(spark, tmp_path).read_summary("change_summary")
    first, second = summary["columns"]
    assert summary["pair"] == ["loan_amount", "property_value"]
    assert first["n_rows"] == swapped_df.count()
    assert first["changed_mean"] == second["original_mean"] != first["original_mean"]
