"""Persistence for fitted ML pipelines."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cardiolake.sources import files


def save_model(model: PipelineModel, path: str) -> None:
    """Save all stages of a model, overwriting any existing model. Load it with ``PipelineModel.load``."""
    files.check_replaceable(SparkSession.active(), path)
    model.write().overwrite().save(path)
