"""Champion/challenger retraining on the store's labeled records. A candidate is promoted only if it performs better."""

from datetime import timedelta

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.operators.metrics import CONFUSION_COLUMNS, format_metrics_record
from cardiolake.risk.classifiers import random_forest
from cardiolake.risk.evaluation import measure_models
from cardiolake.risk.model import with_probability
from cardiolake.risk.training import TrainingSet, trainable
from cardiolake.schema import FIELDS, STUDY_KEY
from cardiolake.sources.models import save_model
from cardiolake.sources.scratch import checkpoint
from cardiolake.sources.tables import replace_json

CURRENT, CANDIDATE = "current", "candidate"
TEST_DAYS = 14


def split_by_time(
    store: DataFrame, test_days: int = TEST_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split the store's trainable records into train and test sets, holding out the last ``test_days`` days of data.

    Documents are deduplicated on their record fields and dated by when they were first scored, so a repeatedly
    scored record never appears in both sets.
    """
    timestamped = trainable(store).filter(F.col("scored_at").isNotNull())
    records = checkpoint(
        timestamped.groupBy(*FIELDS).agg(F.min("scored_at").cast("date").alias("day"))
    )
    (last_day,) = records.agg(F.max("day")).first()
    in_test_period = F.col("day") > F.lit(
        last_day and last_day - timedelta(days=test_days)
    )
    return records.filter(~in_test_period).drop("day"), records.filter(
        in_test_period
    ).drop("day")


def run_champion_challenger(
    study: DataFrame,
    store: DataFrame,
    model_path: str,
    metrics_path: str,
    test_days: int = TEST_DAYS,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Train a candidate on the study and older stored records, and compare it with the saved model on recent ones.

    The candidate replaces the saved model only if its ROC AUC is strictly higher. The resulting ``serving`` model's
    metrics are written as JSON. Returns one row per model, with ``training_rows`` known only for the candidate.
    """
    current_model = PipelineModel.load(model_path)
    train_records, test_records = split_by_time(store, test_days)
    training_set = TrainingSet.of(
        trainable(study).unionByName(train_records, allowMissingColumns=True),
        [*STUDY_KEY, *FIELDS],
    )
    candidate_model = training_set.fit(classifier or random_forest())

    scored = with_probability(
        with_probability(test_records, current_model, CURRENT),
        candidate_model,
        CANDIDATE,
    )
    metrics = measure_models(scored, [CURRENT, CANDIDATE])
    auc_by_model = dict(metrics.select("model_name", "auc_roc").collect())
    serving_name = (
        CANDIDATE
        if None not in auc_by_model.values()
        and auc_by_model[CANDIDATE] > auc_by_model[CURRENT]
        else CURRENT
    )
    if serving_name == CANDIDATE:
        save_model(candidate_model, model_path)
    replace_json(
        format_metrics_record(
            metrics.filter(F.col("model_name") == serving_name), "test_rows"
        ),
        metrics_path,
    )
    return metrics.select(
        "model_name",
        F.when(F.col("model_name") == CANDIDATE, training_set.rows)
        .cast("bigint")
        .alias("training_rows"),
        F.col("total").alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("test_diseased"),
        *CONFUSION_COLUMNS,
        "auc_roc",
        (F.col("model_name") == serving_name).alias("serving"),
    )
