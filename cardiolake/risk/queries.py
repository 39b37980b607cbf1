"""Risk model jobs that read from a data directory. Any output is written to the shared scratch directory."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cardiolake.intake.lines import parse_csv_batch
from cardiolake.intake.records import get_training_records
from cardiolake.operators.layout import repartition_if_needed
from cardiolake.risk.encoding import FEATURES_COLUMN, fit_encoder, index_categories
from cardiolake.risk.explain import explain_high_risk, field_importances
from cardiolake.risk.odds import odds_ratios
from cardiolake.risk.retraining import run_champion_challenger
from cardiolake.risk.scoring import rescore
from cardiolake.schema import LINE_KEY, OUTCOME, STUDY_KEY
from cardiolake.sources.models import save_model
from cardiolake.sources.scratch import checkpoint, scratch_path
from cardiolake.sources.tables import read_table, replace_table, stored_documents


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the study's category values by descending frequency, with an extra index for unknown values."""
    return index_categories(_read_study(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector of every stored document, using an encoder fitted on the study."""
    store = repartition_if_needed(stored_documents(spark, data_dir), "prediction_id")
    encoded = fit_encoder(_read_study(spark, data_dir)).transform(store)
    return encoded.select(
        "prediction_id", vector_to_array(FEATURES_COLUMN).alias("features")
    )


def _read_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_records")
