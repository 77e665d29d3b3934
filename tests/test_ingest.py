"""Tests for upload and CSV ingestion. All malformed values are synthetic."""

import gzip

import pyarrow as pa
import pytest

from duecast.layers.bronze import UnknownSchemaError, daily_bronze, validate_bronze_rows
from duecast.layers.silver import daily_silver
from duecast.plans import ingest, layers, warehouse
from duecast.schema import BRONZE, CSV_LINE_COLUMNS, GOLD
from duecast.sources.inputs import MissingInputError
from duecast.sources.store import TableStore
from tests.support import (
    make_account,
    make_arrow_table,
    assert_same_rows,
    write_input_file,
    make_df,
    read_table,
)

# Each case is (raw value, expected double, expected lenient integer, expected strict integer).
FIELD_PARSING_CASES = [
    ("35", 35.0, 35, 35),
    (" 35  ", 35.0, 35, 35),
    ("+27", 27.0, 27, 27),
    ("-027", -27.0, -27, -27),
    ("2.0", 2.0, 2, None),
    ("2.", 2.0, 2, None),
    (".5", 0.5, None, None),
    ("5e+04", 5e4, 50_000, None),
    ("1200E-2", 12.0, 12, None),
    ("0e99", 0.0, 0, None),
    ("1e-30", 1e-30, None, None),
    ("1e-400", 0.0, None, None),
    ("2.00000000000000000000001", 2.0, None, None),
    ("2.00000000000000000000000", 2.0, 2, None),
    ("2147483648", 2.0**31, None, None),
    ("1e300", 1e300, None, None),
    *(
        (invalid, None, None, None)
        for invalid in ("", " ", "-", "1-2", ".", "e5", "NaN", "Infinity")
    ),
    *((invalid, None, None, None) for invalid in ("12,500", "2d", "0x1F", "４２")),
    *(
        (invalid, None, None, None)
        for invalid in ("\t7", "7\n", "1e999", "1e99999999999", "9" * 400)
    ),
]


@pytest.fixture(scope="module")
def upload(spark):
    rows = [
        (str(i), raw_value, raw_value)
        for i, (raw_value, *_) in enumerate(FIELD_PARSING_CASES)
    ]
    return spark.createDataFrame(rows, "_c0 string, x1 string, x5 string")


def test_lenient_load_sets_unparseable_values_to_null(upload):
    actual = daily_bronze(upload).orderBy("id").select("credit_limit", "age").collect()
    assert actual == [
        (double, integer) for _, double, integer, _ in FIELD_PARSING_CASES
    ]


def test_strict_load_rejects_invalid_rows_and_preserves_raw_values(upload):
    loaded, rejected = (df.collect() for df in validate_bronze_rows(upload))
    assert sorted(row.age for row in loaded) == sorted(
        n for *_, n in FIELD_PARSING_CASES if n is not None
    )
    assert {row.age: row.bad_cells for row in rejected} == {
        raw_value: "age,credit_limit" if double is None else "age"
        for raw_value, double, _, integer in FIELD_PARSING_CASES
        if integer is None
    }


def test_ids_preserve_64_bit_precision(spark):
    rows = [("9007199254740993",), ("9007199254740993.0",), ("9223372036854775808",)]
    ids = daily_bronze(spark.createDataFrame(rows, "ID string")).select("id").collect()
    assert [row.id for row in ids] == [2**53 + 1, 2**53 + 1, None]


@pytest.mark.parametrize("heading", ["Y", "x24", "default.payment.next.month"])
def test_accepts_label_header_aliases(spark, heading):
    bronze_df = daily_bronze(spark.createDataFrame([("7", "1")], ["_c0", heading]))
    assert bronze_df.select("id", "default_payment").collect() == [(7, 1)]


def test_missing_input_or_unknown_schema_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a delivery")
    for job in (ingest.bronze_ingest_upload, ingest.bronze_ingest_csv):
        with pytest.raises(MissingInputError):
            job(spark, str(tmp_path))
    with pytest.raises(UnknownSchemaError):
        daily_bronze(spark.createDataFrame([("a",)], ["colour"]))


def test_loaded_rejected_and_skipped_row_counts_reconcile(spark, odd_tables, tmp_path):
    loaded_count = warehouse.warehouse_bronze(spark, odd_tables, str(tmp_path)).count()
    rejected_count = TableStore(spark, str(tmp_path)).read(warehouse.QUARANTINE).count()
    ids = read_table(odd_tables, "upload_rows")["_c0"].to_pylist()
    assert rejected_count and loaded_count + rejected_count + ids.count(
        None
    ) + ids.count("ID") == len(ids)


def test_csv_directory_input_matches_csv_lines_table(
    spark, odd_tables, tmp_path, setting
):
    lines = read_table(odd_tables, "csv_lines").sort_by("line_no").to_pylist()
    for line in lines:
        line["file_name"] = f"a+b {line['file_name']}"
    csv_dir = tmp_path / "files [1]"
    csv_dir.mkdir()
    for line in lines:
        with open(
            csv_dir / line["file_name"], "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line["line_text"] + "\r\n")
    parquet_dir = write_input_file(
        tmp_path / "table", "csv_lines", make_arrow_table(lines, CSV_LINE_COLUMNS)
    )
    setting("spark.sql.files.maxPartitionBytes", 3_000)
    for job in (ingest.bronze_ingest_csv, ingest.csv_delivery_audit):
        assert_same_rows(job(spark, str(csv_dir)), job(spark, parquet_dir))


def test_audit_includes_all_csv_files_and_ignores_others(spark, tmp_path):
    csv_bytes = b"ID,Y\n1,0\n   \n2,1\n"
    files = {
        "a.csv": csv_bytes,
        "a.csv.bak": csv_bytes,
        "b.Csv": csv_bytes,
        "c.csv.gz": gzip.compress(csv_bytes),
    }
    for name, content in {**files, "empty.csv": b""}.items():
        (tmp_path / name).write_bytes(content)
    audit_df = ingest.csv_delivery_audit(spark, str(tmp_path))
    assert sorted(
        audit_df.select("file_name", "records", "target_status", "gate").collect()
    ) == [
        *((name, 3, "FAIL", "BLOCKED") for name in ("a.csv", "b.Csv", "c.csv.gz")),
        ("empty.csv", 0, "PASS", "BLOCKED"),
    ]


def test_empty_upload_does_not_overwrite_bronze(spark, small_tables, tmp_path):
    output = str(tmp_path / "output")
    row_count = ingest.bronze_ingest_upload(spark, small_tables, output).count()
    empty_source = write_input_file(
        tmp_path, "upload_rows", read_table(small_tables, "upload_rows")[:0]
    )
    with pytest.raises(MissingInputError, match="no accounts"):
        ingest.bronze_ingest_upload(spark, empty_source, output)
    assert TableStore(spark, output).read(BRONZE).count() == row_count > 0


def test_audit_history_upserts_by_file_name(spark, tmp_path):
    output = str(tmp_path / "output")
    for day, files in enumerate(
        [{"a": "ID\n1", "b": "ID\n1"}, {"b": "ID\n1\n2", "c": "ID"}]
    ):
        csv_dir = tmp_path / f"day-{day}"
        csv_dir.mkdir()
        for name, text in files.items():
            (csv_dir / f"{name}.csv").write_text(text)
        audit_df = ingest.csv_delivery_audit(spark, str(csv_dir), output)
        assert {row.file_name[0] for row in audit_df.collect()} == set(files)
    history = (
        TableStore(spark, output)
        .read(ingest.DELIVERY_AUDIT)
        .orderBy("file_name")
        .collect()
    )
    assert [(row.file_name[0], row.records) for row in history] == [
        ("a", 1),
        ("b", 2),
        ("c", 0),
    ]
    assert history[0].audited_at < history[1].audited_at


def test_gold_upload_merge_is_idempotent(spark, odd_tables, tmp_path):
    first_df, second_df = (
        layers.gold_upload_merge(spark, odd_tables, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)
    assert second_df.select("row_action").distinct().count() == 3
    assert len(TableStore(spark, str(tmp_path)).read(GOLD).columns) == 45


def test_merge_rewrites_only_affected_gold_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    accounts_df = make_df(spark, [make_account(id=n) for n in range(9)])
    layers.write_gold(store, daily_silver(accounts_df).repartitionByRange(9, "id"))
    files_before = set(store.read(GOLD).inputFiles())
    upload_df = spark.createDataFrame(
        [("4", "77"), ("4", "78"), ("50", "79")], ["ID", "AGE"]
    )
    layers.merge_upload(store, upload_df, accounts_df)

    gold_df = TableStore(spark, str(tmp_path)).read(GOLD)
    assert len(files_before) == 9 and len(files_before - set(gold_df.inputFiles())) == 1
    expected = [(4, 77), (4, 78), (50, 79), *((n, 41) for n in range(9) if n != 4)]
    assert sorted(gold_df.select("id", "age").collect()) == sorted(expected)


def test_warehouse_run_is_idempotent(spark, small_tables, tmp_path):
    def run_and_snapshot() -> dict[str, pa.Table]:
        warehouse.warehouse_run(spark, small_tables, str(tmp_path / "new" / "folder"))
        store = TableStore(spark, str(tmp_path / "new" / "folder"))
        assert warehouse.LOADED_AT in store.read(warehouse.GOLD).columns
        return {
            name: store.read(name).drop(warehouse.LOADED_AT).toArrow()
            for name in store.tables()
        }

    first = run_and_snapshot()
    second = run_and_snapshot()
    assert len(second) == 5
    for name, table in second.items():
        assert_same_rows(table, first[name])
