"""Edge-case input tables with nulls, duplicates, hot keys and boundary values, split across files.

All data quality issues are synthetic.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa

from duecast.schema import ACCOUNT_FIELDS, BRONZE_COLUMNS
from tests.support import make_account, write_input_file, read_table

EDGE_CASE_ACCOUNTS = [
    dict.fromkeys(BRONZE_COLUMNS),
    {**dict.fromkeys(BRONZE_COLUMNS), "id": -7, "default_payment": 1},
    *(
        make_account(id=age, age=age)
        for age in (0, 1, 18, 24, 25, 29, 30, 31, 35, 50, 65, 100, 101)
    ),
    *(
        make_account(id=200, credit_limit=limit)
        for limit in (-1.0, -0.5, 0.0, 5e4, 15e4, 3e5)
    ),
    *(
        make_account(
            id=300, credit_limit=1e5, bill_amt_1=bill, default_payment=int(bill) % 2
        )
        for bill in (
            -5.0,
            5.0,
            19_996.0,
            29_996.0,
            30_000.0,
            80_000.0,
            80_004.0,
            80_005.0,
        )
    ),
    *(make_account(id=400, default_payment=label) for label in (None, -1, 2)),
]

EDGE_CASE_FILES = {
    "header_only.csv": ["ID,AGE"],
    "no_id.csv": ["AGE,Y", "30,1", ",", "AGE,Y"],
    "twice.csv": [
        'X5,"a ""b"", c",AGE,_c0,X24,Y',
        '1,"x,""y""",2,"3",1,0,9',
        "",
        "4",
        '1,2,3,"ID"',
    ],
    "spaces.csv": ["ID,Y", "1,0", "   ", "2,1"],
    "blank_header.csv": ["", "ID,Y", "1,0"],
    "lower_case.csv": ["id,age", "1,2"],
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> str:
    rng = random.Random(5)

    def load_rows(name: str, nullable_columns=()) -> list[dict]:
        rows = read_table(source_dir, name).to_pylist()
        for row in rows:
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.03}
            )
        return rows

    def write_shuffled(name: str, rows: list[dict]) -> None:
        rng.shuffle(rows)
        schema = read_table(source_dir, name).schema
        for part in range(3):
            write_input_file(
                output_dir, name, pa.Table.from_pylist(rows[part::3], schema)
            )

    accounts = load_rows("bronze_accounts", BRONZE_COLUMNS)
    hot_id = next(row["id"] for row in accounts if row["id"])
    hot_accounts = [{**row, "id": hot_id} for row in accounts[:400]]
    write_shuffled(
        "bronze_accounts", accounts + hot_accounts + accounts[:30] + EDGE_CASE_ACCOUNTS
    )

    uploads = load_rows(
        "upload_rows", read_table(source_dir, "upload_rows").column_names
    )
    write_shuffled(
        "upload_rows", uploads + [{**row, "_c0": "77"} for row in uploads[:150]]
    )

    edge_case_lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in EDGE_CASE_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ]
    write_shuffled("csv_lines", load_rows("csv_lines") + edge_case_lines)

    events = load_rows(
        "application_events", ["applied_at", "branch_id", *ACCOUNT_FIELDS]
    )
    for event in events[::3]:
        event.update(
            application_id=5, branch_id=7001, applied_at=datetime(2025, 2, 11, 0, 3, 20)
        )
    events[1].update(
        event_id=-(2**62), application_id=-(2**62), applied_at=datetime(1969, 12, 31)
    )
    write_shuffled("application_events", events)

    scores = load_rows("prediction_log", ["id", "probability", "actual"])
    for score in scores[::3]:
        score.update(id=hot_id, probability=0.5)
    singleton_model_row = {
        **scores[1],
        "prediction_id": -1,
        "model_name": "Used once",
        "probability": 0.3,
    }
    write_shuffled(
        "prediction_log",
        scores
        + scores[:400]
        + 300 * [scores[450]]
        + [{**singleton_model_row, "actual": 1}],
    )

    write_shuffled("scoring_requests", load_rows("scoring_requests", ["body"]))
    write_shuffled("model_nodes", load_rows("model_nodes"))
    return str(output_dir)
