"""Jobs that train, evaluate and save a churn model from a stored feature table and its ID lists."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.model import evaluation, explain, training
from ebbwatch.model.classifier import ChurnModel
from ebbwatch.model.inputs import feature_names, input_schema
from ebbwatch.operators import ranking, splits
from ebbwatch.plans import common
from ebbwatch.settings import DEFAULT_BOOSTING, DEFAULT_SHARES, Boosting, SplitShares
from ebbwatch.sources import files, schemas
from ebbwatch.sources.filesystem import child
from ebbwatch.sources.scratch import materialize


class TrainedModel(NamedTuple):
    """A saved model, its scores for all splits, and its evaluation results on the test set."""

    model: ChurnModel
    scores: DataFrame
    split_balance: DataFrame
    history: DataFrame
    holdout_report: DataFrame
    roc_curve: DataFrame
    precision_recall_curve: DataFrame
    feature_importance: DataFrame


def run_training(
    spark: SparkSession,
    processed_dir: str,
    model_dir: str,
    shares: SplitShares = DEFAULT_SHARES,
    params: Boosting = DEFAULT_BOOSTING,
    refit: bool = False,
    schema: StructType = schemas.USER_FEATURES,
    rate_train: bool = False,
) -> TrainedModel:
    """Train on the full feature table.

    Args:
        spark: The Spark session.
        processed_dir: The directory where `run_features` wrote the table and the ID lists.
        model_dir: The output directory for the model, per-round history, scores and test results.
        shares: The validation fraction and the seed. The ID lists define the test set.
        params: The boosting parameters.
        refit: Whether to retrain on the combined train and validation sets once early
            stopping has chosen the number of trees.
        schema: The feature table schema. Declare additional columns here to use them as features.
        rate_train: Whether the stored history includes per-round metrics for the train set as
            well as the validation set.
    """
    raw_features = files.CsvInput(
        spark, child(processed_dir, common.USER_FEATURES)
    ).read(schema)
    features = files.restore_empty_keys(raw_features, "user_id")
    return _train_and_test(
        features, processed_dir, model_dir, shares, params, refit, rate_train
    )


def run_compact_training(
    spark: SparkSession,
    processed_dir: str,
    model_dir: str,
    shares: SplitShares = DEFAULT_SHARES,
    params: Boosting = DEFAULT_BOOSTING,
    refit: bool = False,
    rate_train: bool = False,
) -> TrainedModel:
    """Like `run_training`, but on the `run_compact_features` table, whose features may be null."""
    features = files.read_parquet(spark, child(processed_dir, common.COMPACT_FEATURES))
    return _train_and_test(
        features, processed_dir, model_dir, shares, params, refit, rate_train
    )


def read_training_history(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the per-round training history, adding the saved model's `test_ap` to the best round."""
    path = child(model_dir, common.TRAINING_HISTORY)
    test_ap = F.lit(read_test_metric(spark, model_dir, "average_precision")).cast(
        "double"
    )
    history = files.read_csv(spark, path, schemas.TRAINING_HISTORY)
    return history.withColumn("test_ap", F.when(F.col("is_best"), test_ap))


def read_test_metric(
    spark: SparkSession, model_dir: str, metric_name: str
) -> float | None:
    """Read the test set `auc` or `average_precision` of a stored run."""
    report = files.CsvInput(spark, child(model_dir, common.HOLDOUT_REPORT))
    return report.read(schemas.build_schema(**{metric_name: schemas.DOUBLE})).first()[
        metric_name
    ]


def _train_and_test(
    features: DataFrame,
    processed_dir: str,
    model_dir: str,
    shares: SplitShares,
    params: Boosting,
    refit: bool,
    rate_train: bool,
) -> TrainedModel:
    spark = features.sparkSession
    feature_columns = input_schema(
        features.schema, feature_names(features.schema)
    ).names
    users = _assign_splits_from_id_files(features, processed_dir, shares)
    split_balance = common.report("split", splits.split_balance(users))
    training_result, model = _fit(users, feature_columns, params, refit)

    scores_path = child(model_dir, common.SPLIT_SCORES)
    files.write_parquet(
        model.score(users).select(schemas.SPLIT_SCORES.names), scores_path
    )
    scores = files.read_parquet(spark, scores_path, schemas.SPLIT_SCORES)
    test_scores = scores.filter(F.col("split") == splits.TEST)

    def export_report(df: DataFrame, name: str, *sort_columns: str) -> DataFrame:
        return common.export_csv(df.orderBy(*sort_columns), child(model_dir, name))

    _, *reports = common.run_concurrently(
        spark,
        lambda: model.save(spark, child(model_dir, common.MODEL), params),
        lambda: export_report(
            training.learning_curve(users, training_result, rate_train),
            common.TRAINING_HISTORY,
            "round",
        ),
        lambda: export_report(
            common.report("test", evaluation.holdout_report(test_scores)),
            common.HOLDOUT_REPORT,
            "threshold_pct",
        ),
        lambda: export_report(
            ranking.roc_curve(test_scores), common.ROC_CURVE, "point_no"
        ),
        lambda: export_report(
            ranking.precision_recall_curve(test_scores),
            common.PRECISION_RECALL_CURVE,
            "predicted",
        ),
        lambda: export_report(
            common.report("importance", explain.feature_importance(spark, model)),
            common.FEATURE_IMPORTANCE,
            "kind",
            "rank",
        ),
    )
    return TrainedModel(model, scores, split_balance, *reports)


def _fit(
    users: DataFrame, feature_columns: list[str], params: Boosting, refit: bool
) -> tuple[training.TrainingResult, ChurnModel]:
    """Train with early stopping, and return the training result and the final model.

    Training leaves cores idle between its many short jobs, so for large tables the refit runs
    concurrently and is then truncated to the selected number of rounds. This produces the same
    trees as training for only those rounds.
    """
    train = partial(training.train, users, feature_columns, params)
    train_users = users.filter(F.col("split") == splits.TRAIN)
    if refit and training.should_fit_once(train_users.count(), params):
        refit_all_rounds = partial(
            training.refit_rounds, users, feature_columns, params.max_rounds, params
        )
        result, full_model = common.run_concurrently(
            users.sparkSession, train, refit_all_rounds
        )
        return result, full_model.first_rounds(result.model.rounds)
    result = train()
    return result, (
        training.refit(users, result.model, params) if refit else result.model
    )


def _assign_splits_from_id_files(
    features: DataFrame, processed_dir: str, shares: SplitShares
) -> DataFrame:
    """Assign splits to users in the stored ID lists, sampling the validation set from train IDs."""
    train_ids, test_ids = (
        files.read_id_list(features.sparkSession, child(processed_dir, name))
        for name in (common.TRAIN_IDS, common.TEST_IDS)
    )
    assignments = materialize(
        splits.assign_splits_from_ids(features, train_ids, test_ids)
    )
    is_test = F.col("split") == splits.TEST
    fractions = {splits.VALIDATION: shares.validation}
    train_val_users = splits.stratified_split(
        assignments.filter(~is_test), fractions, shares.seed
    )
    return train_val_users.unionByName(assignments.filter(is_test))
