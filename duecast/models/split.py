"""Deterministic, stratified 80/20 train/test split and fold assignment by account id.

Within each label, ids are ranked by a seeded hash and the first 20% are held out. All rows of an
id go to the same split, so a repeated account cannot leak from the training set into the test set.
"""

from pyspark.sql import DataFrame

from duecast.functions.expressions import window_sum, literal, preceding_sum
from duecast.operators.frames import extend, summarise
from duecast.operators.joins import SkewAwareLookup
from duecast.operators.ranking import with_positions
from duecast.schema import LABEL
from duecast.sources.scratch import checkpoint_df

SEED = 42
CV_FOLDS = 5
TUNING_FOLDS = 3
USABLE_CONDITION = f"id IS NOT NULL AND {LABEL} IN (0, 1)"
TRAIN_CONDITION = "side = 'train'"
TEST_CONDITION = "side = 'test'"

_ID_HASH_EXPR = f"md5(concat('{SEED}:', id))"
# Hashes are uniform, so the first four hex digits spread ids evenly over 65,536 buckets.
_HASH_PREFIX_TEMPLATE = "left({draw}, 4)"
_TEST_ID_COUNT_EXPR = "(group_rows + 4) DIV 5"


def _hash_usable_ids(accounts_df: DataFrame) -> DataFrame:
    ids_df = summarise(
        accounts_df.filter(USABLE_CONDITION),
        ["id"],
        stratum=f"max({LABEL})",
        usable_rows="count(*)",
    )
    return extend(
        extend(ids_df, draw=_ID_HASH_EXPR),
        slice=_HASH_PREFIX_TEMPLATE.format(draw="draw"),
    )


def assign_splits(accounts_df: DataFrame) -> DataFrame:
    """Return one row per usable id with ``stratum``, ``usable_rows``, ``side`` and its folds.

    ``cv_fold`` divides all ids into five folds; ``tuning_fold`` divides training ids into three.
    """
    holdout_condition = f"rows_before < {_TEST_ID_COUNT_EXPR}"
    return with_positions(
        checkpoint_df(_hash_usable_ids(accounts_df)), ["stratum"], ["draw", "id"]
    ).selectExpr(
        "id",
        "stratum",
        "usable_rows",
        f"IF({holdout_condition}, 'test', 'train') AS side",
        f"int(1 + rows_before % {CV_FOLDS}) AS cv_fold",
        f"IF({holdout_condition}, NULL, int(1 + rows_before % {TUNING_FOLDS})) AS tuning_fold",
    )


def with_folds(accounts_df: DataFrame) -> DataFrame:
    """Return the usable rows with ``cv_fold`` and ``tuning_fold`` joined on id."""
    fold_lookup = SkewAwareLookup(
        assign_splits(accounts_df).select("id", "cv_fold", "tuning_fold"), "id"
    )
    return fold_lookup.attach_to(accounts_df.filter(USABLE_CONDITION))


def with_train_test_split(accounts_df: DataFrame) -> DataFrame:
    """Return the usable rows with their ``side``, without ranking all ids or shuffling the rows.

    Both strata have their test cutoff about 20% into the hash range. Rows below the cutoff
    buckets are test rows, and rows above them are training rows. Only the ids in that narrow
    boundary range are ranked and looked up.
    """
    bucket_counts_df = summarise(
        _hash_usable_ids(accounts_df), ["stratum", "slice"], ids="count(*)"
    )
    bucket_offsets_df = extend(
        bucket_counts_df,
        start=preceding_sum("ids", ["stratum"], ["slice"]),
        group_rows=window_sum("ids", ["stratum"]),
    )
    cutoffs = (
        bucket_offsets_df.selectExpr(
            "stratum", "slice", "ids", f"{_TEST_ID_COUNT_EXPR} - start AS test_ids"
        )
        .filter("test_ids BETWEEN 1 AND ids")
        .collect()
    )
    usable_df = extend(
        accounts_df.filter(USABLE_CONDITION),
        slice=_HASH_PREFIX_TEMPLATE.format(draw=_ID_HASH_EXPR),
    )
    if not cutoffs:
        return extend(usable_df, side="'train'").drop("slice")

    min_bucket, max_bucket = (
        literal(agg(cutoff.slice for cutoff in cutoffs)) for agg in (min, max)
    )
    boundary_condition = f"slice BETWEEN {min_bucket} AND {max_bucket}"
    holdout_condition = " OR ".join(
        f"stratum = {cutoff.stratum} AND (slice, place) <= ({literal(cutoff.slice)}, {cutoff.test_ids})"
        for cutoff in cutoffs
    )
    rank_expr = "row_number() OVER (PARTITION BY stratum, slice ORDER BY draw, id)"
    boundary_test_df = extend(
        _hash_usable_ids(usable_df.filter(boundary_condition)), place=rank_expr
    ).filter(holdout_condition)
    test_id_lookup = SkewAwareLookup(
        boundary_test_df.selectExpr("id", "true AS held_out"), "id"
    )
    flagged_df = test_id_lookup.attach_to(usable_df, only_where=boundary_condition)
    side_expr = f"IF(slice < {min_bucket} OR held_out, 'test', 'train')"
    return extend(flagged_df, side=side_expr).drop("slice", "held_out")
