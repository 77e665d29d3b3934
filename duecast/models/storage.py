"""Load deployed tree models and export trained ones, stored as node tables."""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import literal, sql_literals
from duecast.models.trees import LEAF, Tree
from duecast.operators.frames import extend
from duecast.schema import FEATURES, MODEL_NODE_COLUMNS, to_ddl
from duecast.sources.inputs import Inputs, MissingInputError
from duecast.sources.store import MissingTableError, TableStore

# Cap the model size, since it is sent to every executor. This many nodes take about 100 MB.
MAX_NODES = 2_000_000
EXPORT_TABLE = "serving_model"
EXPORT_VERSION = "1.0.0"


class ModelError(RuntimeError):
    """Raised when a model is missing or invalid."""


def _lookup_positions(known: Iterable, values: pd.Series) -> np.ndarray:
    positions = pd.Index(known).get_indexer(values)
    if (positions < 0).any():
        raise ModelError(
            f"the model has an unknown {values.name}: {values[positions < 0].iloc[0]}"
        )
    return positions


def nodes_to_trees(nodes_df: DataFrame) -> list[Tree]:
    """Convert a node table to a list of trees, ordered by ``tree_no``."""
    nodes_pdf = (
        nodes_df.select(*MODEL_NODE_COLUMNS).limit(MAX_NODES + 1).toArrow().to_pandas()
    )
    if not 0 < len(nodes_pdf) <= MAX_NODES:
        raise ModelError(f"a model must have between 1 and {MAX_NODES} nodes")
    nodes_pdf = nodes_pdf.sort_values(["tree_no", "depth", "node_id"])
    index_in_tree = nodes_pdf.groupby("tree_no").cumcount().to_numpy()
    columns = (
        _lookup_positions(["leaf", *FEATURES], nodes_pdf.feature) + LEAF,
        nodes_pdf.threshold.to_numpy(),
        index_in_tree[_lookup_positions(nodes_pdf.node_id, nodes_pdf.yes_id)],
        index_in_tree[_lookup_positions(nodes_pdf.node_id, nodes_pdf.no_id)],
        nodes_pdf.leaf_value.to_numpy(),
        nodes_pdf.cover.to_numpy(),
    )
    tree_boundaries = np.flatnonzero(index_in_tree == 0)[1:]
    return list(map(Tree, *(np.split(column, tree_boundaries) for column in columns)))


def trees_to_nodes(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Convert trees to a node table. Parent nodes must precede their children."""
    feature_names = {LEAF: "leaf", **dict(enumerate(FEATURES))}
    rows = []
    for tree_no, tree in enumerate(trees, 1):
        root_id, depths = len(rows) + 1, {0: 0}
        for node, (feature, threshold, yes, no, value, cover) in enumerate(zip(*tree)):
            split = (feature_names[feature], threshold, root_id + yes, root_id + no)
            rows.append((root_id + node, tree_no, depths[node], *split, value, cover))
            depths[yes] = depths[no] = depths[node] + 1
    table = pa.table(dict(zip(MODEL_NODE_COLUMNS, map(list, zip(*rows)))))
    return spark.createDataFrame(table, to_ddl(MODEL_NODE_COLUMNS))


def export_model(
    store: TableStore,
    trees: Sequence[Tree],
    model_type: str,
    training_rows: int | None,
    auc: float | None,
) -> None:
    """Overwrite the export in ``store``. Trees and metadata share a table to stay consistent."""
    export_df = extend(
        trees_to_nodes(store.spark, trees).coalesce(1),
        model_type=literal(model_type),
        n_features=literal(len(FEATURES)),
        feature_names=f"array({sql_literals(FEATURES)})",
        training_samples=f"bigint({literal(training_rows)})",
        auc_score=f"double({literal(auc)})",
        version=literal(EXPORT_VERSION),
    )
    store.replace(EXPORT_TABLE, export_df)


def _read_export(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return TableStore(spark, folder).read(EXPORT_TABLE)
    except MissingTableError:
        raise ModelError(f"no model has been exported to {folder}") from None


def load_model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of metadata for the model exported to ``folder``."""
    return _read_export(spark, folder).where("node_id = 1").drop(*MODEL_NODE_COLUMNS)


def load_exported_model(spark: SparkSession, folder: str) -> list[Tree]:
    """Load the trees of the model exported to ``folder``."""
    return nodes_to_trees(_read_export(spark, folder))


def serving_model(inputs: Inputs, export_folder: str | None = None) -> list[Tree]:
    """Load the model from ``export_folder`` if given, otherwise load the deployed model."""
    if export_folder:
        return load_exported_model(inputs.spark, export_folder)
    try:
        return nodes_to_trees(inputs.model_nodes())
    except MissingInputError as exc:
        raise ModelError(f"no model is deployed: {exc}") from None
