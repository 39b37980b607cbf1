"""Sentiment classifier: multinomial naive Bayes over hashed TF-IDF features, saved as a single pipeline."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.functions.draws import split_name
from cardiolake.functions.numbers import ratio_or_zero
from cardiolake.operators.layout import collect_bounded
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.sources.scratch import checkpoint
from cardiolake.text.terms import BUCKETS, idf_stage, filter_labelled, term_stages

MAX_CLASSES = 1000
WEIGHTS_SCHEMA = "sentiment string, bucket int, label_index int, log_prior double, idf double, log_weight double"


def fit_classifier(
    texts: DataFrame, stop_words: Sequence[str], max_classes: int = MAX_CLASSES
) -> PipelineModel | None:
    """Fit the classifier on the labelled rows of deduplicated ``texts``, or return ``None`` if there are none.

    Raises an error if there are more than ``max_classes`` classes. Classes are indexed by descending frequency,
    then in code point order, and ties between posteriors resolve to the lower index. The model's label indexer
    raises an error on unseen sentiments.
    """
    preprocessing_stages = term_stages(stop_words)
    examples = checkpoint(
        PipelineModel(preprocessing_stages)
        .transform(filter_labelled(texts))
        .select("sentiment", "term_counts")
    )
    class_counts = collect_bounded(
        examples.groupBy("sentiment").count(), max_classes, "different sentiments"
    )
    if not class_counts:
        return None
    classes = [
        name
        for name, _ in sorted(
            class_counts, key=lambda row: (-row["count"], row.sentiment)
        )
    ]
    training_stages = [
        idf_stage(),
        StringIndexerModel.from_labels(
            classes, "sentiment", "label", handleInvalid="error"
        ),
        NaiveBayes(
            featuresCol="weights",
            probabilityCol="posteriors",
            modelType="multinomial",
            smoothing=1.0,
        ),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=classes),
    ]
    return PipelineModel(
        [*preprocessing_stages, *Pipeline(stages=training_stages).fit(examples).stages]
    )


def classify(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted`` class of each ``body`` and its posterior as ``confidence``; null without a model."""
    if model is None:
        return texts.withColumns(
            {
                "predicted": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    # Sentiment may be null or unseen, so rename it temporarily: the label indexer is skipped if its input is absent.
    classified = model.transform(
        texts.withColumnRenamed("sentiment", "given")
    ).withColumnRenamed("given", "sentiment")
    confidence = F.array_max(vector_to_array("posteriors")).alias("confidence")
    return classified.select(*texts.columns, "predicted", confidence)


def extract_model_weights(
    spark: SparkSession, model: PipelineModel | None
) -> DataFrame:
    """Return the model's fitted parameters, with one row per class and hash bucket."""
    if model is None:
        return create_local_dataframe(spark, WEIGHTS_SCHEMA, [])
    *_, idf_model, indexer, nb_model, _ = model.stages
    idf, log_priors, log_weights = (
        param.toArray().tolist()
        for param in (idf_model.idf, nb_model.pi, nb_model.theta)
    )
    rows = [
        (
            sentiment,
            bucket,
            index,
            log_priors[index],
            idf[bucket],
            log_weights[index][bucket],
        )
        for index, sentiment in enumerate(indexer.labels)
        for bucket in range(BUCKETS)
    ]
    return create_local_dataframe(spark, WEIGHTS_SCHEMA, rows)


def holdout_predictions(texts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Train on 80% of the labelled texts and predict the other 20%, returning both sets with their ``split``."""
    labelled = filter_labelled(texts).withColumn("split", split_name(["text_id"]))
    train_df, test_df = (
        labelled.filter(F.col("split") == name) for name in ("train", "test")
    )
    predictions = classify(test_df, fit_classifier(train_df, stop_words))
    return predictions.unionByName(train_df, allowMissingColumns=True).select(
        "text_id", "sentiment", "split", "predicted"
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test set's size, accuracy and confusion matrix."""
    test_predictions = predictions.filter(F.col("split") == "test")
    confusion_counts = test_predictions.groupBy("sentiment", "predicted").agg(
        F.count("*").alias("texts")
    )
    correct_count = F.sum(
        F.when(F.col("sentiment") == F.col("predicted"), F.col("texts"))
    )
    return confusion_counts.agg(
        F.coalesce(F.sum("texts"), F.lit(0)).alias("test_texts"),
        ratio_or_zero(correct_count, F.sum("texts")).alias("accuracy"),
        F.sort_array(F.collect_list(F.struct("sentiment", "predicted", "texts"))).alias(
            "confusion"
        ),
    )
