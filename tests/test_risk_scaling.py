"""Test how training and scoring are distributed across tasks as tables grow, using synthetic records."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cardiolake.risk.encoding import fit_encoder, inline_encoding, with_mean_imputation
from tests import support


def make_study_df(spark, num_rows, notes=3):
    """Build synthetic study records with ``notes`` distinct values of ``resting_ecg``."""
    record_id = F.col("record_id")
    default_cols = {name: F.lit(value) for name, value in support.PATIENT.items()}
    overrides = {
        "age": record_id % 70,
        "heart_disease": record_id % 2,
        "resting_ecg": F.concat(F.lit("note "), record_id % notes),
    }
    return spark.range(num_rows).toDF("record_id").withColumns(default_cols | overrides)


def test_high_cardinality_or_modified_encoders_are_not_inlined(spark):
    assert inline_encoding(fit_encoder(make_study_df(spark, 100, notes=100))) is None
    encoder = fit_encoder(make_study_df(spark, 10))
    assert inline_encoding(encoder) is not None
    assert inline_encoding(with_mean_imputation(encoder, [1.0] * 6)) is None
    encoder.stages[2].setDropLast(True)
    assert inline_encoding(encoder) is None
