"""Labelled feature datasets for model training and evaluation."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from duecast.layers.features import select_model_features
from duecast.models.binning import TreeRows
from duecast.models.split import (
    TEST_CONDITION,
    TRAIN_CONDITION,
    with_folds,
    with_train_test_split,
)
from duecast.operators.frames import ensure_parallelism
from duecast.schema import LABEL
from duecast.sources.scratch import materialize_as_parquet

# Concurrent writers let a task write each ``side`` partition without sorting its rows first.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def _select_feature_rows(
    gold: DataFrame, usable_df: DataFrame, *keep_cols: str
) -> DataFrame:
    return ensure_parallelism(
        select_model_features(usable_df, "id", f"{LABEL} AS actual", *keep_cols),
        scan=gold,
    )


@dataclass(frozen=True)
class Dataset:
    """Train and test sets with ``id``, ``gender``, ``actual`` and the feature columns.

    ``gender`` is used only for fairness reports and is never a model input. ``tree_rows`` is the
    training set representation shared by all tree models.
    """

    train: DataFrame
    test: DataFrame
    train_rows: int
    train_defaults: int
    tree_rows: TreeRows = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "tree_rows", TreeRows(self.train))

    @classmethod
    def from_gold(cls, gold: DataFrame) -> "Dataset":
        """Split the usable gold rows and materialize them, since training reads them repeatedly."""
        features_df = _select_feature_rows(
            gold, with_train_test_split(gold), "side", "gender"
        )
        materialized_df = materialize_as_parquet(
            features_df, "side", settings=_CONCURRENT_WRITERS_CONF
        )
        train_df, test_df = (
            materialized_df.filter(condition).drop("side")
            for condition in (TRAIN_CONDITION, TEST_CONDITION)
        )
        return cls(
            train_df,
            test_df,
            *train_df.selectExpr("count(*)", "count_if(actual = 1)").first(),
        )

    @property
    def train_default_rate(self) -> float:
        """The default rate of the training set, or 0 if it is empty."""
        return self.train_defaults / max(self.train_rows, 1)

    @property
    def has_both_classes(self) -> bool:
        """Whether the training set contains both defaults and non-defaults."""
        return 0 < self.train_defaults < self.train_rows


def class_weight(train_df: DataFrame) -> float:
    """Return the positive class weight that balances the classes, or 1 if either is absent."""
    defaults, non_defaults = train_df.selectExpr(
        "count_if(actual = 1)", "count_if(actual = 0)"
    ).first()
    return non_defaults / defaults if defaults and non_defaults else 1.0


def build_fold_dataset(gold: DataFrame, fold_col: str) -> DataFrame:
    """Return ``id``, ``actual``, ``fold``, ``side`` and features where ``fold_col`` is not null."""
    folds_df = with_folds(gold).filter(f"{fold_col} IS NOT NULL")
    side_expr = "IF(tuning_fold IS NULL, 'test', 'train') AS side"
    return materialize_as_parquet(
        _select_feature_rows(gold, folds_df, f"{fold_col} AS fold", side_expr)
    )
