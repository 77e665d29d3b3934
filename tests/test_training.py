"""Tests for training jobs, evaluated on holdout data against the untrained baseline risk score."""

import logging

import numpy as np
import pandas as pd
import pytest

from duecast.models import storage, trees
from duecast.sources.inputs import Inputs
from duecast.sources.store import TableStore
from tests.support import (
    read_table,
)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def test_model_export_round_trips_and_overwrites_previous_export(
    spark, tables, tmp_path
):
    model = storage.serving_model(Inputs(spark, tables))
    for model_to_export in ([trees.constant(1.0)], model):
        storage.export_model(
            TableStore(spark, str(tmp_path)), model_to_export, "trees", 10, None
        )
    reloaded_model = storage.load_exported_model(spark, str(tmp_path))
    for tree, reloaded_tree in zip(model, reloaded_model, strict=True):
        assert all(map(np.array_equal, tree, reloaded_tree))
