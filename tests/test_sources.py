"""Tests for versioned outputs, CSV I/O, the shared checkpoint directory and the run log."""

import csv
import math
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlens.plans.ingest import import_lines, raw_csv_ingest
from lendlens.plans.tracking import run_comparison
from lendlens.session import run_concurrently
from lendlens.sources import files, run_log, scratch, upserts
from lendlens.sources.csv_files import read_text_csv, read_typed_csv, write_csv
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table
from lendlens.sources.versions import Journal, VersionedTable
from tests.helpers import assert_same_rows, settings, table, values


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 90).isNull()
    )


def test_reads_latest_version_and_retains_previous(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    target.write(spark.range(1))
    target.write(spark.range(2))
    assert (target.read().count(), target.read(1).count()) == (2, 1)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    target.write(spark.range(3))
    with pytest.raises(Exception, match="is not true"):
        target.write(make_failing_df(spark))
    assert target.read().count() == 3
    assert target.publish(spark.range(5)).count() == 5


def test_version_without_manifest_is_uncommitted(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "v000007"))
    target = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="no finished version"):
        target.read()
    assert target.write(spark.range(1)).number == 8


@pytest.mark.parametrize("rows", [[], [("01", 2**40, 1.5)]])
def test_partitioned_table_round_trip_preserves_schema_and_rows(spark, tmp_path, rows):
    df = table(spark, "code string, part bigint, x double", *rows)
    stored_df = VersionedTable(spark, tmp_path).publish(df, ["code", "part"])
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df.collect(), rows)


def test_refresh_rebuilds_only_when_the_source_changes(spark, tmp_path):
    target = VersionedTable(spark, tmp_path)
    versions = [
        target.refresh(source, lambda: spark.range(1)).number for source in "aab"
    ]
    assert versions == [1, 1, 2]


def test_read_table_finds_published_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'loans'"):
        read_table(spark, tmp_path, "loans")
    Outputs(spark, tmp_path).publish("loans", spark.range(4))
    assert read_table(spark, tmp_path, "loans").count() == 4


def test_directory_fingerprint_changes_only_when_files_change(spark, tmp_path):
    spark.range(3).write.mode("append").parquet(str(tmp_path))
    first, second = (files.fingerprint(spark, tmp_path) for _ in range(2))
    spark.range(3).write.mode("append").parquet(str(tmp_path))
    assert first == second != files.fingerprint(spark, tmp_path)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = files.write_text(spark, tmp_path, "note.txt", "d\xe9j\xe0")
    with pytest.raises(FileExistsError):
        files.write_text(spark, tmp_path, "note.txt", "other")
    assert files.read_text(spark, path) == "d\xe9j\xe0"


def test_checkpoints_and_default_outputs_use_shared_directory(spark):
    shared_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    scratch.checkpoint(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(Outputs(spark).path).parent == shared_dir


def test_cluster_requires_explicit_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate text from characters that CSV parsers treat specially.
    rng, special_chars = random.Random(3), "a \t,\"'\\\n\r#\ufeff\xe9\u3000\x85\0"

    def make_random_text():
        return "".join(rng.choices(special_chars, k=rng.randrange(1, 6)))

    rows = [(make_random_text(), i, make_random_text()) for i in range(3000)] + [
        ("01", -1, "x" * 50_000)
    ]
    df = table(spark, "first string, id bigint, last string", *rows)
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        read_typed_csv(spark, str(tmp_path / "csv"), df.schema).collect(), rows
    )


def test_csv_round_trip_converts_null_tokens_and_non_finite_values_to_null(
    spark, tmp_path
):
    rows = [
        (1, "NA", math.nan),
        (2, "", math.inf),
        (3, None, None),
        (4, " NA", 0.1 + 0.2),
    ]
    df = table(spark, "id int, code string, x double", *rows)
    write_csv(df, str(tmp_path / "csv"))
    result = read_typed_csv(spark, str(tmp_path / "csv"), df.schema).collect()
    assert sorted(result) == [
        (1, None, None),
        (2, None, None),
        (3, None, None),
        rows[3],
    ]


def test_typed_csv_fails_on_missing_files_and_header_mismatch(spark, tmp_path):
    schema = StructType.fromDDL("a int, b int")
    with pytest.raises(FileNotFoundError, match="CSV files"):
        read_typed_csv(spark, str(tmp_path / "absent"), schema)
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_typed_csv(spark, str(tmp_path), schema).collect()


def test_raw_csv_fields_are_read_as_strings(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        'co-applicant,no. 2\n01,NA\n, x \n"a ""b"", c","1\n2"\n'
    )
    raw_df = read_text_csv(spark, str(tmp_path), number_as="n").orderBy("n").drop("n")
    assert raw_df.columns == ["co-applicant", "no. 2"]
    assert raw_df.collect() == [("01", "NA"), ("", " x "), ('a "b", c', "1\n2")]


def test_multiline_csv_file_is_split_across_tasks(spark, tmp_path):
    fields = ["plain", "", 'a "b"\n\nc,d', "x\r\ny", '\n"', "long\n" * 900]
    records = [
        (str(i), fields[i % 5], fields[i % 4 if i % 97 else 5]) for i in range(400)
    ]
    with (tmp_path / "raw.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("id", "first\nremark", "second"), *records])
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, split_conf):
        raw_df = read_text_csv(spark, str(tmp_path), number_as="n")
        rows = sorted(raw_df.withColumn("task", F.spark_partition_id()).collect())
    assert [row[1:-1] for row in rows] == records
    assert len({row.task for row in rows}) > 4


@pytest.mark.parametrize(
    "text", ["a,b\n1,2\n1,2,3\n", 'a,b\n1,"\n"\n1\n', 'a,b\n1,"open\n']
)
def test_raw_csv_fails_on_malformed_record(spark, tmp_path, text):
    (tmp_path / "ragged.csv").write_text(text)
    with pytest.raises(Exception, match="ragged.csv"):
        read_text_csv(spark, str(tmp_path)).collect()


def test_ingests_files_with_different_headers_across_input_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("action_taken,Income\n" + "1,10\n" * 3000)
    (tmp_path / "b.csv").write_text("income,action-taken\n\n" + "30,3\n" * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        import_lines(spark, str(tmp_path), tmp_path / "lake")
    grouped = raw_csv_ingest(spark, tmp_path / "lake").groupBy(
        "status", "action_taken", "income"
    )
    expected = [
        ("ok", "1", "10", 3000),
        ("ok", "3", "30", 500),
        ("blank", None, None, 1),
    ]
    assert_same_rows(grouped.count().collect(), expected)


def test_versioned_table_takes_precedence_over_plain_parquet(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "loans.parquet"))
    assert read_table(spark, tmp_path, "loans").count() == 2
    VersionedTable(spark, tmp_path, "loans").write(spark.range(5))
    assert read_table(spark, tmp_path, "loans").count() == 5


def test_journal_skips_uncommitted_version(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    journal.write(spark.range(1))
    with pytest.raises(ZeroDivisionError), journal.new_version() as failed_version:
        failed_version.write(spark.range(7, 8))
        raise ZeroDivisionError
    journal.write(spark.range(1, 2))
    assert journal.numbers() == [1, 3] and sorted(values(journal.read_all())) == [0, 1]


def test_upserts_keep_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_UPDATES", 2)
    target = upserts.UpsertTable(spark, tmp_path, "figures", ["key"])
    for rows in ([("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [(None, 4)]):
        target.upsert(table(spark, "key string, n int", *rows))
    assert dict(target.read().collect()) == {"a": 3, "b": 2, None: 4}
    assert Journal(spark, tmp_path, "figures").numbers() == [3, 4]


def test_run_comparison_flags_best_run_and_latest_model(spark, tmp_path):
    run_ids = [
        run_log.append_run(
            spark,
            tmp_path,
            {"dataset_path": "d"},
            {"test_auc": auc},
            {"model_path": "m"},
        )
        for auc in (0.7, 0.8, None)
    ]
    comparison = run_comparison(spark, tmp_path)
    assert values(comparison.where("best_for_dataset")) == [run_ids[1]]
    assert values(comparison.where("newest_model AND test_auc IS NULL")) == [run_ids[2]]


def test_run_log_merge_handles_out_of_order_and_replayed_entries(spark, tmp_path):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    batches = [
        [(5, 1, late, "metric", "auc", "0.8"), (1, 1, early, "param", "seed", "1")],
        [(9, 1, early, "metric", "auc", "stale"), (2, 1, early, "param", "seed", None)],
        [(3, 2, early, "param", "seed", "7"), (1, 1, early, "param", "seed", "1")],
    ]
    target = VersionedTable(spark, tmp_path)
    for batch in (*batches, batches[0]):
        merged = run_log.merge_entries(
            target, table(spark, run_log.ENTRY_SCHEMA, *batch)
        )
    current = merged.select("entry_id", "entry_value").collect()
    assert sorted(current) == [(2, None), (3, "7"), (5, "0.8")]
