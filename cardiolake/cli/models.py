"""Commands that train models and apply them to the store."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.cli.command import (
    CSV_OPTION,
    METRICS_OPTION,
    OUTPUT_OPTION,
    SAVED_MODEL_OPTION,
    STORE_OPTION,
    TARGET_OPTION,
    TEXTS_OPTION,
    command,
    path_option,
    cli_option,
)
from cardiolake.intake.lines import parse_csv_batch
from cardiolake.intake.records import get_training_records
from cardiolake.risk import scoring
from cardiolake.risk.classifiers import logistic_regression, random_forest
from cardiolake.risk.evaluation import choose_forest, train_and_evaluate
from cardiolake.risk.explain import explain_high_risk
from cardiolake.risk.retraining import TEST_DAYS, run_champion_challenger
from cardiolake.risk.training import trainable
from cardiolake.schema import FIELDS, LINE_KEY, STUDY_KEY, TABLE_SCHEMAS
from cardiolake.sources.csv_files import read_csv_lines, read_inferred_csv
from cardiolake.sources.models import save_model
from cardiolake.sources.scratch import checkpoint
from cardiolake.sources.tables import (
    read_documents,
    read_parquet,
    replace_json,
    replace_table,
)
from cardiolake.text.classifier import (
    accuracy_report,
    fit_classifier,
    holdout_predictions,
)
from cardiolake.text.terms import deduplicate_texts, collect_stop_words

CLASSIFIERS = {"forest": random_forest, "logistic": logistic_regression}

_NEW_MODEL_OPTION = path_option(
    "--model", "the folder for the model; an older one there is replaced", replaced=True
)
_INFER_TYPES_OPTION = cli_option(
    "--infer-types",
    "infer the types of clean files that share one header",
    action="store_true",
)
_CLASSIFIER_OPTION = cli_option(
    "--classifier", "default: forest", choices=CLASSIFIERS, default="forest"
)
_STOP_WORDS_OPTION = cli_option(
    "--stop-words", "Parquet files with a column word; default: Spark's Spanish list"
)


@command(
    CSV_OPTION,
    _NEW_MODEL_OPTION,
    METRICS_OPTION,
    _CLASSIFIER_OPTION,
    _INFER_TYPES_OPTION,
)
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the risk model on labelled CSV files, and save it with its holdout metrics."""
    classifier = CLASSIFIERS[args.classifier]()
    return train_and_evaluate(
        *_load_labelled_records(spark, args), args.model, args.metrics, classifier
    )


@command(CSV_OPTION, _NEW_MODEL_OPTION, _INFER_TYPES_OPTION)
def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the random forest size on labelled CSV files, and save the best model."""
    return choose_forest(*_load_labelled_records(spark, args), args.model)


@command(
    path_option("--study", "Parquet files of labelled records"),
    STORE_OPTION,
    path_option(
        "--model",
        "the folder of the serving model, which a better one replaces",
        replaced=True,
    ),
    METRICS_OPTION,
    cli_option(
        "--test-days",
        f"the store's last days, to test on; default: {TEST_DAYS}",
        type=int,
        default=TEST_DAYS,
    ),
)
def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain with the outcomes in the store, and promote the new model only if it outperforms the serving model."""
    study = read_parquet(spark, args.study, TABLE_SCHEMAS["study_records"])
    return run_champion_challenger(
        study,
        read_documents(spark, args.store),
        args.model,
        args.metrics,
        args.test_days,
    )


@command(STORE_OPTION, SAVED_MODEL_OPTION, TARGET_OPTION)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore the entire store with a saved model, and write the result to a new table."""
    replace_table(
        scoring.rescore(
            read_documents(spark, args.store), PipelineModel.load(args.model)
        ),
        args.target,
    )


@command(STORE_OPTION, SAVED_MODEL_OPTION, OUTPUT_OPTION)
def explain(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the top contributing features for each document that a saved random forest classifies as high risk."""
    return explain_high_risk(read_documents(spark, args.store), args.model)


@command(TEXTS_OPTION, _STOP_WORDS_OPTION, _NEW_MODEL_OPTION)
def train_text(spark: SparkSession, args: Namespace) -> None:
    """Train and save the sentiment classifier."""
    model = fit_classifier(*_load_corpus(spark, args))
    if model is None:
        raise ValueError(f"{args.texts} has no labelled text")
    save_model(model, args.model)


@command(TEXTS_OPTION, _STOP_WORDS_OPTION, METRICS_OPTION)
def evaluate_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the sentiment classifier on a holdout set."""
    return replace_json(
        accuracy_report(holdout_predictions(*_load_corpus(spark, args))), args.metrics
    )


def _load_labelled_records(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Sequence[str]]:
    """Return the training records and their unique key columns."""
    if args.infer_types:
        records_with_ids = read_inferred_csv(spark, args.csv).withColumn(
            "record_id", F.monotonically_increasing_id()
        )
        return (
            checkpoint(trainable(records_with_ids).select(*STUDY_KEY, *FIELDS)),
            STUDY_KEY,
        )
    return (
        checkpoint(
            get_training_records(parse_csv_batch(read_csv_lines(spark, args.csv)))
        ),
        LINE_KEY,
    )


def _load_corpus(spark: SparkSession, args: Namespace) -> tuple[DataFrame, list[str]]:
    texts = deduplicate_texts(spark.read.parquet(args.texts))
    if args.stop_words:
        return texts, collect_stop_words(spark.read.parquet(args.stop_words))
    return texts, StopWordsRemover.loadDefaultStopWords("spanish")


COMMANDS = (train, tune, retrain, rescore, explain, train_text, evaluate_text)
