"""Tests for jobs that read layers written by upstream jobs to folders or the catalog."""

import uuid

import pyarrow.compute as pc
import pytest

from duecast.operators.quality import NON_EMPTY_ROW_COUNT_RANGE, QualityGateError
from duecast.plans import ingest, layers, quality, refresh
from duecast.schema import BRONZE, GOLD, SILVER
from duecast.sources.catalog import CatalogSchema
from duecast.sources.store import MissingTableError, TableStore
from tests.support import assert_same_rows, write_input_file, run_in_duckdb


@pytest.fixture
def schema(spark) -> CatalogSchema:
    return CatalogSchema(spark, f"layers_{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def uploaded_book(small_tables, tmp_path_factory) -> str:
    accounts = run_in_duckdb(small_tables, "bronze_ingest_upload")
    return write_input_file(
        tmp_path_factory.mktemp("uploaded"), "bronze_accounts", accounts
    )


def test_quality_gate_fails_when_stored_silver_table_is_missing_a_row(
    spark, small_tables, uploaded_book, tmp_path
):
    folder = str(tmp_path)
    store = TableStore(spark, str(tmp_path))
    ingest.bronze_ingest_upload(spark, small_tables, folder)
    silver_df = layers.silver_transform(spark, folder, folder)
    gold_df = layers.gold_features(spark, folder, folder)
    assert_same_rows(gold_df, run_in_duckdb(uploaded_book, "gold_features"))
    quality.quality_gate(spark, folder, NON_EMPTY_ROW_COUNT_RANGE, enforce=True)

    store.replace(SILVER, silver_df.offset(1))
    with pytest.raises(QualityGateError, match="Silver:record_count_consistency"):
        quality.quality_gate(spark, folder, NON_EMPTY_ROW_COUNT_RANGE, enforce=True)
    assert layers.gold_features(spark, folder).count() == gold_df.count() - 1


def test_refresh_audits_stored_layers_after_each_stage(
    spark, small_tables, uploaded_book, schema
):
    audits_df = refresh.stored_layer_refresh(spark, small_tables, schema.name)
    failed_checks_df = audits_df.filter(
        "check_name = 'record_count_consistency' AND status = 'FAIL'"
    )
    assert sorted(
        failed_checks_df.select("after_stage", "layer", "gate").collect()
    ) == [
        ("ingest", "Silver", "BLOCKED"),
        ("silver", "Gold", "BLOCKED"),
    ]
    expected = run_in_duckdb(uploaded_book, "quality_log")
    final_audit_df = audits_df.filter(
        "after_stage = 'gold' AND gate = 'PASSED'"
    ).select(expected.column_names)
    is_comparable = pc.field("check_name") != "record_count_range"
    assert_same_rows(
        final_audit_df.toArrow().filter(is_comparable), expected.filter(is_comparable)
    )
    assert_same_rows(schema.read(quality.QUALITY_LOG).drop("run_at"), audits_df)

    source = f"catalog:{schema.name}"
    upstream_files = [schema.read(table).inputFiles() for table in (BRONZE, SILVER)]
    assert refresh.stored_layer_refresh(spark, source, stages=["gold"]).count() == 37
    assert [
        schema.read(table).inputFiles() for table in (BRONZE, SILVER)
    ] == upstream_files
    assert_same_rows(schema.read(GOLD), run_in_duckdb(uploaded_book, "gold_features"))
    features_df = layers.feature_matrix(spark, source)
    assert_same_rows(features_df, run_in_duckdb(uploaded_book, "feature_matrix"))


def test_stage_with_missing_input_raises_and_preserves_output(spark, schema):
    schema.replace(GOLD, spark.range(3))
    with pytest.raises(MissingTableError, match="silver"):
        refresh.run_stage(schema, "gold")
    assert schema.read(GOLD).count() == 3


def test_catalog_query_returns_latest_data_after_each_replace(spark, schema, tmp_path):
    schema.create(str(tmp_path / "my tables"))
    for df in (
        spark.range(5),
        spark.range(0),
        spark.range(2).selectExpr("id", "'x' AS more"),
    ):
        schema.replace("numbers", df)
        assert_same_rows(spark.sql(f"SELECT * FROM {schema.name}.numbers"), df)
