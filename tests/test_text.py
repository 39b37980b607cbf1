"""Tests for sentiment classifier behaviour not covered by the reference SQL."""

from collections import Counter

import pytest
from pyspark.ml import PipelineModel

from cardiolake.plain_sql import load_plain_sql
from cardiolake.sources.models import save_model
from cardiolake.text.classifier import accuracy_report, classify, fit_classifier
from cardiolake.text.queries import evaluate_sentiment_model, text_tfidf_vectors
from tests.support import frame, sql_rows, read_table_rows, write_tables


def make_texts_df(spark, *pairs):
    rows = (
        {"text_id": text_id, "body": body, "sentiment": sentiment}
        for text_id, (body, sentiment) in enumerate(pairs)
    )
    return frame(spark, "sentiment_texts", rows)


def test_holdout_predictions_match_model_fitted_on_training_split(
    spark, any_dir, tmp_path
):
    predictions_df = evaluate_sentiment_model(spark, any_dir)
    actual = predictions_df.collect()
    labelled_rows = [
        row
        for row in read_table_rows(any_dir, "sentiment_texts")
        if row["sentiment"] is not None
    ]
    assert sorted(row[:2] for row in actual) == sorted(
        {(row["text_id"], row["sentiment"]) for row in labelled_rows}
    )
    assert all(row.predicted is None for row in actual if row.split == "train")

    holdout_predictions = {
        row.text_id: row.predicted for row in actual if row.split == "test"
    }
    masked_rows = [
        row | {"sentiment": None} if row["text_id"] in holdout_predictions else row
        for row in labelled_rows
    ]
    masked_dir = write_tables(
        tmp_path,
        sentiment_texts=masked_rows,
        stop_words=read_table_rows(any_dir, "stop_words"),
    )
    assert holdout_predictions == {
        row["text_id"]: row["predicted"]
        for row in sql_rows(masked_dir, load_plain_sql("classify_sentiment"))
    }

    confusion_counts = Counter(
        (row.sentiment, row.predicted) for row in actual if row.split == "test"
    )
    num_correct = sum(
        count
        for (sentiment, predicted), count in confusion_counts.items()
        if sentiment == predicted
    )
    confusion_matrix = sorted(
        (*label_pair, count) for label_pair, count in confusion_counts.items()
    )
    assert accuracy_report(predictions_df).collect() == [
        (
            len(holdout_predictions),
            num_correct / max(len(holdout_predictions), 1),
            confusion_matrix,
        )
    ]


def test_saved_model_classifies_raw_text_and_rejects_unseen_label(spark, tmp_path):
    train_df = make_texts_df(
        spark, ("bien el genial", "positivo"), ("mal el fatal", "negativo")
    )
    save_model(fit_classifier(train_df, ["el"]), str(tmp_path))
    model = PipelineModel.load(str(tmp_path))

    classified_df = classify(
        make_texts_df(
            spark, ("EL\tGenial", "irónico"), ("fatal " * 50_000, None), (None, None)
        ),
        model,
    )
    actual = classified_df.orderBy("text_id").collect()
    assert [row.predicted for row in actual] == ["positivo", "negativo", "negativo"]
    assert [row.confidence for row in actual[1:]] == [1.0, 0.5]
    with pytest.raises(Exception, match="Unseen label"):
        model.transform(make_texts_df(spark, ("bien", "irónico"))).select(
            "label"
        ).collect()


def test_single_class_model_always_predicts_that_class(spark):
    texts_df = make_texts_df(spark, ("bien", "positivo"), ("mal", None))
    classified_df = classify(texts_df, fit_classifier(texts_df, []))
    assert (
        classified_df.select("predicted", "confidence").collect()
        == [("positivo", 1.0)] * 2
    )


def test_tfidf_weights_are_zero_without_labelled_texts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sentiment_texts=[{"text_id": 1, "body": "uno dos uno"}]
    )
    (vector,) = text_tfidf_vectors(spark, data_dir).collect()
    assert (len(vector.buckets), vector.weights) == (2, [0.0, 0.0])
