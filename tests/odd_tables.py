"""Build deliberately corrupted copies of the sample tables. All injected values are synthetic.

The data covers the edge cases the jobs must handle: nulls, NaN and infinities, padded and
unparseable strings, unknown codes, outcomes other than 0 and 1, malformed CSV lines, ties, and skew
from duplicates that make up a third of a table. Keys stay unique, and rows that share an ID stay
identical.
"""

import math
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LOAN_TABLES = (
    "applications",
    "application_changes",
    "csv_lines",
    "explored_loans",
    "model_loans",
    "uploads",
    "upload_rows",
    "scored_loans",
    "candidate_scores",
    "saved_models",
    "model_terms",
    "code_labels",
    "run_log",
)

EDGE_CASE_TEXTS = (
    *(None, "", " ", "NA", " NA", "n/a", "None", "nan", "NaN", "U", "Exempt", "EXEMPT"),
    *(
        "0",
        "0.0",
        "-0",
        "01",
        "+1",
        "1.0",
        "3e0",
        "2.",
        ".5",
        "-7",
        "1.5",
        "1e999",
        "1e-999",
    ),
    *(
        "1d",
        "0x1p1",
        "inf",
        "1,250",
        "\uff11",
        "1234567890123456789",
        "1\n",
        "\u20031\u2028",
    ),
    *(
        "10",
        "11",
        "\xa015\u3000",
        "1111",
        "8888",
        "\t9999",
        "Not_applicable",
        "No_co_applicant",
    ),
    *(
        "\xe9",
        "e\u0301",
        "\U0001f3e0",
        "\uffee",
        'say "hi"',
        "two\r\nlines",
        "back\\slash",
        "#1",
    ),
)
EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    -0.5,
    0.65,
    1.0,
    1.5,
    3e9,
)
INVALID_OUTCOMES = (None, 2, -1)

EDGE_CASE_FILES = (
    (
        '\u3000Action-Taken ,"Loan Amount","a ""b"", c",income,,\xc9tat',
        '1,"2,5","x",,,',
        '"",""""," a ",01,"",NA',
        "",
        "1,2,3",
        '1,2,3,4,5,"open',
        '1,2,3,4,5,a"b',
        '1,2,3,4,5,"a"b',
        '\u3000Action-Taken ,"Loan Amount","a ""b"", c",income,,\xc9tat',
        '1,"' + 'long ""text"", ' * 2000 + '",3,4,5,6',
    ),
    ("action_taken", "1", "", '""', " ", "1,"),
    ("action_taken,aus-1,AUS_1,aus 1", "1,2,3,4"),
    ("income,lei", "1,2"),
    ('action_taken,"income', "1,2"),
    ("", "1"),
    ("action_taken,income",),
    (
        "Loan Amount,property_value,log_income,income,loan_type,interest-rate,property_type",
        '\u3000 5e4,0,NA,9,"", 4.5 ,flat',
        "-3,1d,2.5,0.0, 1,None,n/a",
    ),
)

_NOON = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_tables(source, target, **transforms):
    """Copy the loan tables, applying any transforms (keyed by table name) to their rows."""
    Path(target).mkdir(exist_ok=True)
    for name in LOAN_TABLES:
        table = pq.read_table(Path(source, f"{name}.parquet"))
        if name in transforms:
            table = pa.Table.from_pylist(
                transforms[name](table.to_pylist()), table.schema
            )
        pq.write_table(table, Path(target, f"{name}.parquet"))
    return str(target)


def write_null_tables(source, target):
    """Copy the loan tables with every nullable column set to null."""

    def keep_columns(*names):
        return lambda rows: [{name: row[name] for name in names} for row in rows]

    return write_tables(
        source,
        target,
        applications=keep_columns("application_id"),
        application_changes=keep_columns(
            "change_id", "delivery_id", "application_id", "retracted"
        ),
        explored_loans=keep_columns(
            "loan_id", "action_taken", "loan_approved", "has_co_applicant"
        ),
        upload_rows=keep_columns("row_id", "upload_id"),
        scored_loans=keep_columns("score_id", "batch_id", "scored_at"),
        candidate_scores=keep_columns("score_id", "model_name", "fold"),
        run_log=keep_columns("entry_id", "run_id", "logged_at", "kind", "entry_name"),
    )


def write_edge_case_tables(source, target, seed=7):
    rng = random.Random(seed)

    def corrupt(rows, key, fraction, allow_nulls=True, non_nullable=()):
        for name in rows[0]:
            example = next((row[name] for row in rows if row[name] is not None), "")
            edge_cases = {str: EDGE_CASE_TEXTS, float: EDGE_CASE_NUMBERS}.get(
                type(example), ()
            )
            edge_cases = INVALID_OUTCOMES if name == "loan_approved" else edge_cases
            edge_cases = [
                value
                for value in edge_cases
                if allow_nulls and name not in non_nullable or value is not None
            ]
            for row in rows:
                if edge_cases and rng.random() < fraction:
                    row[name] = rng.choice(edge_cases)
        hot_row = rng.choice(rows)
        return shuffle_rows(
            rows + [{**hot_row, key: -i} for i in range(1, len(rows) // 2)]
        )

    def shuffle_rows(rows):
        return rng.sample(rows, len(rows))

    def add_duplicates(rows):
        return shuffle_rows(
            rows + [rows[0]] * (len(rows) // 2) + rng.sample(rows, len(rows) // 10)
        )

    def corrupt_scored_loans(rows):
        unique_rows = list({row["score_id"]: row for row in rows}.values())
        return add_duplicates(corrupt(unique_rows, "score_id", 0.08))

    def corrupt_candidate_scores(rows):
        unique_rows = list(
            {(row["score_id"], row["model_name"]): row for row in rows}.values()
        )
        for row in rng.sample(unique_rows, len(unique_rows) // 30):
            row["probability"] = rng.choice(EDGE_CASE_NUMBERS)
        tied_rows = [
            {**row, "model_name": "boost"}
            for row in unique_rows
            if row["model_name"] == "boost_1"
        ]
        return add_duplicates(unique_rows + tied_rows)

    def corrupt_csv_lines(rows):
        lines = [
            (file_id, text)
            for file_id, texts in enumerate(EDGE_CASE_FILES)
            for text in texts
        ]
        extra_rows = [
            {"line_id": i, "file_id": f, "line_text": t}
            for i, (f, t) in enumerate(lines)
        ]
        return shuffle_rows(rows + extra_rows)

    def corrupt_upload_rows(rows):
        outcomes = {
            row["row_id"]: row["loan_approved"]
            for row in rows
            if row["upload_id"] != 104
        }
        rows = corrupt(rows, "row_id", 0.08)
        for row in rows:
            row["loan_approved"] = outcomes.get(row["row_id"], row["loan_approved"])
        return [*rows, {**rows[0], "row_id": 0, "upload_id": 999}]

    def corrupt_model_terms(rows):
        for row in rng.sample(rows, len(rows) // 20):
            row[rng.choice(("center", "weight"))] = rng.choice(
                (math.nan, math.inf, -math.inf)
            )
        invalid_terms = (
            ("loan_approved", None),
            ("loan_approved", "1"),
            ("income", "0.0"),
        )
        return rows + [
            {
                "model_id": 14,
                "feature": feature,
                "category": code,
                "center": 0.0,
                "weight": 3.0,
            }
            for feature, code in (
                *invalid_terms,
                ("loan_type", None),
                ("loan_type", ""),
            )
        ]

    def corrupt_code_labels(rows):
        extra_labels = (
            ("has_co_applicant", "01", rows[3]["meaning"]),
            ("applicant_age", ">74", "Old"),
        )
        return rows + [
            dict(zip(("column_name", "code", "meaning"), entry))
            for entry in extra_labels
        ]

    def corrupt_run_log(rows):
        entry_keys = sorted({(row["kind"], row["entry_name"]) for row in rows})
        entry_values = (
            None,
            "",
            "0.9",
            "0.90",
            "9e-1",
            " 0.95",
            "NaN",
            "1e999",
            "a",
            "a",
            "b",
        )
        for entry_id in range(1500):
            kind, name = rng.choice(entry_keys)
            rows.append(
                {
                    "entry_id": entry_id,
                    "run_id": rng.randrange(40),
                    "logged_at": _NOON.replace(minute=rng.randrange(3)),
                    "kind": rng.choice((kind, kind, kind, "param")),
                    "entry_name": name,
                    "entry_value": rng.choice(entry_values),
                }
            )
        return add_duplicates(rows)

    return write_tables(
        source,
        target,
        applications=lambda rows: corrupt(rows, "application_id", 0.03),
        application_changes=lambda rows: corrupt(rows, "change_id", 0.01),
        csv_lines=corrupt_csv_lines,
        explored_loans=lambda rows: corrupt(
            rows, "loan_id", 0.05, non_nullable=("loan_approved", "has_co_applicant")
        ),
        model_loans=lambda rows: corrupt(rows, "loan_id", 0.05, allow_nulls=False),
        uploads=shuffle_rows,
        upload_rows=corrupt_upload_rows,
        scored_loans=corrupt_scored_loans,
        candidate_scores=corrupt_candidate_scores,
        model_terms=corrupt_model_terms,
        code_labels=corrupt_code_labels,
        run_log=corrupt_run_log,
    )
