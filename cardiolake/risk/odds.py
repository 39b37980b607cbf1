"""Odds ratios from a ridge logistic regression, summarizing the study in a form familiar to clinicians."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScaler, VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.risk.classifiers import LABEL, RIDGE_PENALTY, logistic_regression
from cardiolake.risk.encoding import FEATURES_COLUMN, vector_slots
from cardiolake.risk.training import TrainingSet
from cardiolake.schema import OUTCOME
from cardiolake.sources.scratch import checkpoint

ODDS_SCHEMA = "term string, spread double, odds_ratio double"
# The weights are accurate to roughly this gradient norm divided by the ridge penalty.
GRADIENT_TOLERANCE = 1e-11


def odds_ratios(records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Compute each term's odds ratio per standard deviation (``spread``).

    Returns one row per numeric feature and known category value, plus one for the intercept. The result is empty
    unless both outcome classes are present.
    """
    spark = records.sparkSession
    if records.select(OUTCOME).distinct().count() < 2:
        return create_local_dataframe(spark, ODDS_SCHEMA, [])
    training_set = TrainingSet.of(records, key_columns)
    terms = {
        index: name
        for index, (_, name) in enumerate(vector_slots(training_set.encoder))
        if name
    }
    sliced = VectorSlicer(
        inputCol=FEATURES_COLUMN, outputCol="terms", indices=list(terms)
    ).transform(training_set.examples)
    scaler = StandardScaler(inputCol="terms", outputCol=FEATURES_COLUMN).fit(
        sliced.drop(FEATURES_COLUMN)
    )
    examples = scaler.transform(sliced.drop(FEATURES_COLUMN))

    model = logistic_regression(tolerance=1e-9).fit(examples)
    weights = _newton_step(
        examples,
        training_set.rows,
        np.append(model.coefficients.toArray(), model.intercept),
    )
    stddevs = [*scaler.std.toArray(), None]
    return create_local_dataframe(
        spark,
        ODDS_SCHEMA,
        zip([*terms.values(), "intercept"], stddevs, np.exp(weights), strict=True),
    )


def _newton_step(
    examples: DataFrame, row_count: int, weights: np.ndarray
) -> np.ndarray:
    """Refine the weights (intercept last) with one Newton step.

    Spark's solver stops at about five correct digits, and this step doubles that. It is solved with the conjugate
    gradient method, which needs only Hessian-vector products, so each task holds just its rows' non-zero entries
    and one value per term, regardless of the number of terms.
    """
    vector = F.unwrap_udt(FEATURES_COLUMN)
    indices = F.coalesce(
        vector["indices"], F.transform(vector["values"], lambda _, index: index)
    )
    sparse_examples = checkpoint(
        examples.select(
            indices.alias("places"), vector["values"].alias("values"), LABEL
        )
    )
    penalty = np.append(np.full(len(weights) - 1, RIDGE_PENALTY), 0)

    residual = (
        _loss_derivative(sparse_examples, weights) / row_count + penalty * weights
    )
    step, direction = np.zeros_like(weights), residual
    for _ in range(2 * len(weights)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= GRADIENT_TOLERANCE**2:
            break
        hessian_product = (
            _loss_derivative(sparse_examples, weights, direction) / row_count
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return weights - step


def _loss_derivative(
    sparse_examples: DataFrame, weights: np.ndarray, direction: np.ndarray | None = None
) -> np.ndarray:
    """Return the summed logistic loss's gradient at ``weights``, or its Hessian-vector product given ``direction``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights))
        for batch in batches:
            row_indices = batch["places"].value_parent_indices().to_numpy()
            term_indices, values = (
                batch[name].flatten().to_numpy() for name in ("places", "values")
            )
            margins = (
                np.bincount(row_indices, values * weights[term_indices], len(batch))
                + weights[-1]
            )
            probabilities = (1 + np.tanh(margins / 2)) / 2
            if direction is None:
                multipliers = probabilities - batch[LABEL].to_numpy()
            else:
                projections = (
                    np.bincount(
                        row_indices, values * direction[term_indices], len(batch)
                    )
                    + direction[-1]
                )
                multipliers = probabilities * (1 - probabilities) * projections
            sums += np.append(
                np.bincount(
                    term_indices, values * multipliers[row_indices], len(weights) - 1
                ),
                multipliers.sum(),
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    totals = (
        sparse_examples.mapInArrow(compute_partial_sums, "place bigint, amount double")
        .groupBy("place")
        .sum("amount")
    )
    return np.array([total for _, total in sorted(totals.collect())])
