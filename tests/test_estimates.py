"""Tests that approximate jobs stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from duecast.plans import drift, monitoring, profiles
from tests.support import run_in_duckdb, read_table


def test_approximate_quartiles(spark, odd_tables):
    accounts = read_table(odd_tables, "bronze_accounts")
    rows = profiles.bronze_describe_approx(spark, odd_tables).collect()
    assert {row.column_name for row in rows} == set(accounts.column_names)
    for row in rows:
        values = accounts[row.column_name].drop_null().to_numpy()
        assert row.non_null == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for probability, quartile in {
            0.25: row.p25,
            0.5: row.p50,
            0.75: row.p75,
        }.items():
            assert np.sum(values < quartile) <= (probability + 0.001) * len(values) + 1
            assert np.sum(values <= quartile) >= (probability - 0.001) * len(values) - 1


def test_approximate_psi_is_close_to_exact(spark, tables):
    exact = (
        run_in_duckdb(tables, "application_drift")
        .to_pandas()
        .set_index("feature")
        .psi.to_dict()
    )
    rows = drift.application_drift_approx(spark, tables).collect()
    assert {row.feature: row.psi for row in rows} == pytest.approx(exact, abs=0.01)
    assert {row.current_records for row in rows} == {
        len(read_table(tables, "application_events"))
    }


def test_approximate_auc(spark, odd_tables):
    exact = run_in_duckdb(odd_tables, "model_performance_log").to_pylist()
    rows_by_model = {
        row.model_name: row
        for row in monitoring.roc_auc_approx(spark, odd_tables).collect()
    }
    assert len(rows_by_model) == len(exact)
    for expected in exact:
        row = rows_by_model[expected["model_name"]]
        assert row.defaults + row.non_defaults == expected["records"]
        assert row.auc == pytest.approx(expected["auc"], abs=0.001)


def test_approximate_distinct_application_counts(spark, tables):
    ids_by_scope = defaultdict(list)
    for event in read_table(tables, "application_events").to_pylist():
        for scope in (("branch", event["branch_id"]), ("all", None)):
            ids_by_scope[scope].append(event["application_id"])
    rows = profiles.unique_applications_approx(spark, tables).collect()
    assert len(rows) == len(ids_by_scope)
    for row in rows:
        ids = ids_by_scope[row.scope, row.branch_id]
        assert row.unique_applications <= row.events == len(ids)
        assert row.unique_applications == pytest.approx(len(set(ids)), rel=0.05, abs=2)
