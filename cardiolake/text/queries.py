"""Text processing jobs over a data directory. Output files are written to the shared scratch directory."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.sources.models import save_model
from cardiolake.sources.scratch import checkpoint, scratch_path
from cardiolake.sources.tables import read_table, replace_json
from cardiolake.text import classifier, terms


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's lowercase tokens, before and after stop word removal."""
    return terms.with_terms(*_read_corpus(spark, data_dir)).select(
        "text_id", "tokens", "kept_tokens"
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's term counts over 2048 hash buckets."""
    return terms.bucket_counts(terms.with_terms(*_read_corpus(spark, data_dir)))


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hash bucket's inverse document frequency and number of colliding tokens."""
    return terms.bucket_report(terms.with_terms(*_read_corpus(spark, data_dir)))


def text_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's TF-IDF feature vector, as used by the classifier."""
    return terms.tfidf_vectors(terms.with_terms(*_read_corpus(spark, data_dir)))


def sentiment_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by TF-IDF weight for each sentiment."""
    return terms.top_terms(terms.with_terms(*_read_corpus(spark, data_dir)))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then reload it and return its weights."""
    model = classifier.fit_classifier(*_read_corpus(spark, data_dir))
    if model is not None:
        path = scratch_path(spark, "sentiment-model")
        save_model(model, path)
        model = PipelineModel.load(path)
    return classifier.extract_model_weights(spark, model)


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of unlabelled texts with a classifier trained on the labelled ones."""
    texts, stop_words = _read_corpus(spark, data_dir)
    model = classifier.fit_classifier(texts, stop_words)
    unlabelled = texts.filter(F.col("sentiment").isNull() & F.lit(model is not None))
    return classifier.classify(unlabelled, model).select(
        "text_id", "predicted", "confidence"
    )


def evaluate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier on a holdout set, write the accuracy report as JSON and return the predictions."""
    predictions = checkpoint(
        classifier.holdout_predictions(*_read_corpus(spark, data_dir))
    )
    replace_json(
        classifier.accuracy_report(predictions),
        scratch_path(spark, "sentiment-metrics"),
    )
    return predictions


def _read_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    texts = terms.deduplicate_texts(read_table(spark, data_dir, "sentiment_texts"))
    return texts, terms.collect_stop_words(read_table(spark, data_dir, "stop_words"))
