"""Champion/challenger release job that compares the deployed model with a retrained one."""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import literal
from duecast.functions.labels import SERVICE_LABEL_RULES
from duecast.layers.features import select_model_features
from duecast.models import storage
from duecast.models.dataset import Dataset
from duecast.models.families import WEIGHTED_MODEL_TYPE, Boosted, score_with_each
from duecast.models.scoring import margins_column
from duecast.models.split import USABLE_CONDITION, with_train_test_split
from duecast.operators import metrics
from duecast.operators.frames import extend, reindex_by_key
from duecast.plans.layers import load_gold
from duecast.plans.reporting import log, report
from duecast.schema import LABEL
from duecast.sources.inputs import Inputs
from duecast.sources.store import TableStore

RELEASE_PREDICTIONS = "release_predictions"
DEPLOYED, RETRAINED = "deployed", "retrained"


def _compute_test_aucs(
    dataset: Dataset, models: dict[str, Boosted]
) -> dict[str, float | None]:
    counts = metrics.evaluate(score_with_each(dataset.test, models), ["model"])
    aucs = reindex_by_key(counts, "model", models).selectExpr(
        "model", *metrics.build_metric_exprs("auc")
    )
    return dict(report("test AUC", aucs))


def model_release_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Retrain the weighted model, release it if it beats the deployed one, and rescore accounts.

    The retrained model must have a strictly higher exact AUC on the test set. Retraining is
    skipped if the training or test set is missing a class. The released model overwrites the
    export in ``output``, which any scoring job can load through its ``model`` argument.
    """
    inputs = Inputs(spark, source)
    store = TableStore(spark, output)
    gold = load_gold(inputs)
    dataset = Dataset.from_gold(gold)
    models = {DEPLOYED: Boosted(storage.serving_model(inputs, model))}
    if (
        dataset.has_both_classes
        and dataset.test.select("actual").distinct().count() == 2
    ):
        models[RETRAINED] = Boosted.fit(dataset)

    aucs = _compute_test_aucs(dataset, models)
    if RETRAINED in aucs and aucs[RETRAINED] > aucs[DEPLOYED]:
        released_name = RETRAINED
        metadata = (WEIGHTED_MODEL_TYPE, dataset.train_rows)
    else:
        released_name = DEPLOYED
        metadata = ("deployed trees", None)
    log.info("the %s model is released", released_name)
    storage.export_model(
        store, models[released_name].trees, *metadata, aucs[released_name]
    )

    ensembles = {name: candidate.trees for name, candidate in models.items()}
    ensembles["default"] = storage.load_exported_model(spark, store.root.path)
    probability_exprs = {f"{RETRAINED}_probability": "double(NULL)"} | {
        f"{name}_probability": f"1 / (1 + exp(-margins[{i}]))"
        for i, name in enumerate(ensembles)
    }
    unusable_df = gold.filter(f"({USABLE_CONDITION}) IS NOT TRUE")
    accounts = with_train_test_split(gold).unionByName(
        unusable_df, allowMissingColumns=True
    )
    accounts = select_model_features(accounts, "id", f"{LABEL} AS actual", "side")
    scored = accounts.withColumn("margins", margins_column(list(ensembles.values())))
    predictions = extend(scored, **probability_exprs).selectExpr(
        "id",
        "actual",
        "side",
        "deployed_probability",
        "retrained_probability",
        f"{literal(released_name)} AS released",
        "default_probability",
        f"{SERVICE_LABEL_RULES.of('default_probability')} AS risk_label",
    )
    return store.replace(RELEASE_PREDICTIONS, predictions)


JOBS = (model_release_run,)
