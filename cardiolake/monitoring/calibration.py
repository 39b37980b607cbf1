"""Calibration of predicted probabilities against observed outcomes, and recalibration with Platt scaling."""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardiolake.functions.labels import has_outcome, is_diseased
from cardiolake.functions.times import week_start
from cardiolake.operators.layout import collect_bounded
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.schema import OUTCOME
from cardiolake.sources.scratch import checkpoint

CALIBRATION_BINS = 10
CORRECTIONS_SCHEMA = "week_start date, documents bigint, slope double, odds_factor double, loss_before double, loss_after double"
# Upper bound on the number of weeks from year 1 to year 9999.
MAX_WEEKS = 522_000
MAX_ITERATIONS = 200
# Newton's method converges quadratically, so once a step reduces the loss by less than this, further gains are negligible.
CONVERGENCE_TOLERANCE = 1e-12


def calibration_bins(predictions: DataFrame) -> DataFrame:
    """Compute the mean probability, observed disease rate and Brier score in ten equal-width probability bins."""
    probability = F.col("probability")
    outcome = F.col(OUTCOME)
    bin_no = F.least(
        F.floor(probability * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
    ).cast("int")
    return (
        predictions.filter(has_outcome() & probability.between(0, 1))
        .groupBy(bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("documents"),
            F.count_if(is_diseased()).alias("diseased"),
            F.avg(probability).alias("mean_probability"),
            F.avg(outcome).alias("disease_rate"),
            F.avg((probability - outcome) ** 2).alias("brier_score"),
        )
    )


def fit_weekly_platt_scaling(predictions: DataFrame) -> DataFrame:
    """Fit Platt scaling per week by minimising logistic loss: calibrated odds = ``odds_factor * odds ** slope``.

    All weeks are fitted together with Newton's method. Each iteration is one aggregation that returns six values per
    week, so even a very large week is distributed across all executors. If the two classes' probabilities do not
    overlap (separation), there is no optimum and the fitted values are null.
    """
    points = checkpoint(_weekly_points(predictions))
    weeks = collect_bounded(_weekly_summaries(points), MAX_WEEKS, "weeks")
    solvers = {week.week_start: _Search.begin(week) for week in weeks if week.overlap}
    _minimise_loss(points, solvers)

    def build_result_row(week: Row) -> tuple:
        slope, odds_factor, loss = (
            solvers[week.week_start].result(week)
            if week.overlap
            else (None, None, None)
        )
        return (
            week.week_start,
            week.documents,
            slope,
            odds_factor,
            week.loss_before,
            loss,
        )

    return create_local_dataframe(
        predictions.sparkSession, CORRECTIONS_SCHEMA, map(build_result_row, weeks)
    )


def _weekly_points(predictions: DataFrame) -> DataFrame:
    """Aggregate by week and probability into the ``logit``, the document count ``n`` and the ``diseased`` count."""
    probability = F.col("probability")
    return (
        predictions.filter(
            F.col("scored_at").isNotNull()
            & has_outcome()
            & (probability > 0)
            & (probability < 1)
        )
        .groupBy(week_start(F.col("scored_at")).alias("week_start"), probability)
        .agg(F.count("*").alias("n"), F.count_if(is_diseased()).alias("diseased"))
        .withColumn("logit", F.log(probability) - F.log1p(-probability))
    )


def _weekly_summaries(points: DataFrame) -> DataFrame:
    diseased_prob = F.when(F.col("diseased") > 0, F.col("probability"))
    healthy_prob = F.when(F.col("diseased") < F.col("n"), F.col("probability"))
    return points.groupBy("week_start").agg(
        F.sum("n").alias("documents"),
        _mean_per_document(_logistic_loss(F.col("logit"))).alias("loss_before"),
        _mean_per_document(F.col("diseased")).alias("disease_rate"),
        _mean_per_document(F.col("n") * F.col("logit")).alias("centre"),
        (
            (F.min(diseased_prob) < F.max(healthy_prob))
            & (F.min(healthy_prob) < F.max(diseased_prob))
        ).alias("overlap"),
    )


@dataclass
class _Search:
    """Newton solver state for one week's fit of ``point[0] + point[1] * (logit - centre)``.

    Centring the logits keeps the problem well conditioned.
    """

    centre: float
    point: np.ndarray
    step: np.ndarray
    loss: float = math.inf
    done: bool = False

    @classmethod
    def begin(cls, week: Row) -> "_Search":
        """Initialise from the uncalibrated probabilities, unless the week's base rate gives a lower loss."""
        rate = week.disease_rate
        base_rate_loss = -rate * math.log(rate) - (1 - rate) * math.log1p(-rate)
        initial_params = (
            (week.centre, 1.0)
            if week.loss_before < base_rate_loss
            else (math.log(rate / (1 - rate)), 0.0)
        )
        return cls(week.centre, np.array(initial_params), np.zeros(2))

    def trial(self) -> list[float]:
        return [*(self.point + self.step), self.centre]

    def advance(self, evaluation: Row) -> None:
        """Accept the trial point and compute the next Newton step, or halve the step if the loss increased."""
        if not evaluation.loss <= self.loss + CONVERGENCE_TOLERANCE:
            self.step = self.step / 2
            return
        gradient = np.array(evaluation.gradient)
        hessian = np.array([evaluation.curvature[:2], evaluation.curvature[1:]])
        self.point, self.loss = self.point + self.step, evaluation.loss
        self.step = -np.linalg.solve(hessian, gradient)
        self.done = -gradient @ self.step < CONVERGENCE_TOLERANCE

    def result(self, week: Row) -> tuple[float, float, float]:
        """Return the fitted slope, odds factor and loss."""
        intercept, slope = self.point + self.step
        return (
            slope,
            np.exp(intercept - slope * self.centre),
            min(self.loss, week.loss_before),
        )


def _minimise_loss(points: DataFrame, solvers: dict[date, _Search]) -> None:
    x, z, probability, n = map(F.col, ("x", "z", "chance", "n"))
    residual = n * probability - F.col("diseased")
    weight = n * probability * (1 - probability)
    agg_exprs = (
        _mean_per_document(_logistic_loss(z)).alias("loss"),
        F.array(*map(_mean_per_document, (residual, residual * x))).alias("gradient"),
        F.array(*map(_mean_per_document, (weight, weight * x, weight * x * x))).alias(
            "curvature"
        ),
    )
    for _ in range(MAX_ITERATIONS):
        trials = [
            (week, *solver.trial())
            for week, solver in solvers.items()
            if not solver.done
        ]
        if not trials:
            return
        params = create_local_dataframe(
            points.sparkSession,
            "week_start date, level double, slope double, centre double",
            trials,
        )
        evaluations = (
            points.join(F.broadcast(params), "week_start")
            .withColumn("x", F.col("logit") - F.col("centre"))
            .withColumn("z", F.col("level") + F.col("slope") * x)
            .withColumn("chance", 1 / (1 + F.exp(-z)))
            .groupBy("week_start")
            .agg(*agg_exprs)
        )
        for row in collect_bounded(evaluations, len(trials), "weeks"):
            solvers[row.week_start].advance(row)
    raise RuntimeError(
        f"the weekly corrections did not converge in {MAX_ITERATIONS} passes"
    )


def _mean_per_document(amount: Column) -> Column:
    return F.sum(amount) / F.sum("n")


def _logistic_loss(log_odds: Column) -> Column:
    """Return the total logistic loss of a point's documents, using a numerically stable softplus to avoid overflow."""
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    return F.col("n") * softplus - F.col("diseased") * log_odds
