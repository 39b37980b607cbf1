"""Global feature importances and per-alert explanations for the risk models."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.operators.layout import with_column_once
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.risk.encoding import vector_slots
from cardiolake.risk.model import classify_encoded, encode_for_scoring, is_high_risk
from cardiolake.schema import FEATURES
from cardiolake.sources import files

# The default forest has at most 76,650 nodes. At this limit, the leaf contribution matrix takes 44 MB.
MAX_FOREST_NODES = 1_000_000


def field_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Rank fields by the forest's impurity-based importance, summing the one-hot slots of each categorical field."""
    importances = dict.fromkeys(FEATURES, 0.0)
    for (field, _), importance in zip(
        vector_slots(model), model.stages[-1].featureImportances.toArray(), strict=True
    ):
        importances[field] += float(importance)
    ranked = enumerate(
        sorted(importances, key=lambda field: (-importances[field], field)), start=1
    )
    rows = [(field, importances[field], rank) for rank, field in ranked]
    return create_local_dataframe(
        spark, "feature string, importance double, importance_rank int", rows
    )


def explain_high_risk(
    store: DataFrame, model_path: str, max_reasons: int = 3
) -> DataFrame:
    """Return the top contributing fields for each document that the saved forest classifies as high risk.

    The change in disease probability at each split on a record's decision path is attributed to the split field.
    Averaged over the trees, ``base_probability`` plus all eleven contributions equals ``probability`` exactly.
    The ``reasons`` column holds the largest positive contributions, up to ``max_reasons``, with their field values.
    """
    spark = store.sparkSession
    model = PipelineModel.load(model_path)
    forest = model.stages[-1]
    base_probability, leaf_offsets, leaf_contributions = _compute_leaf_contributions(
        _read_forest_nodes(spark, model, model_path), model
    )
    broadcast_contributions = spark.sparkContext.broadcast(leaf_contributions)

    @F.pandas_udf("array<double>")
    def sum_contributions(leaves: pd.Series) -> pd.Series:
        leaf_indices = np.stack(leaves.to_numpy()).astype(np.int64) + leaf_offsets
        return pd.Series(
            list(
                sum(
                    broadcast_contributions.value[tree_leaves]
                    for tree_leaves in leaf_indices.T
                )
            )
        )

    encoded = encode_for_scoring(store.select("prediction_id", *FEATURES), model)
    scored = with_column_once(
        classify_encoded(encoded, model, "chance"), "probability", F.col("chance")
    )
    alerts = forest.transform(
        scored.where(is_high_risk("probability")), {forest.leafCol: "leaves"}
    )
    explained_alerts = alerts.withColumn(
        "credits", sum_contributions(vector_to_array("leaves", "float32"))
    )
    contributions = (
        F.struct(
            F.col("credits")[index].alias("contribution"),
            F.lit(name).alias("field"),
            F.col(name).cast("string").alias("value"),
        )
        for index, name in enumerate(FEATURES)
    )
    positive_contributions = F.filter(
        F.sort_array(F.array(*contributions), asc=False),
        lambda reason: reason["contribution"] > 0,
    )
    return explained_alerts.select(
        "prediction_id",
        "probability",
        F.lit(base_probability).alias("base_probability"),
        F.slice(positive_contributions, 1, max_reasons).alias("reasons"),
    )


class _LeafContributions(NamedTuple):
    """A forest's base probability, each tree's first-leaf row offset, and the leaf-by-field contribution matrix."""

    base: float
    first_leaves: np.ndarray
    credits: np.ndarray


def _read_forest_nodes(
    spark: SparkSession, model: PipelineModel, model_path: str
) -> pd.DataFrame:
    """Read all forest nodes, ordered by tree and then depth-first to match Spark's leaf numbering.

    PySpark does not expose tree nodes, so they are read from the saved model's Parquet data.
    """
    forest = model.stages[-1]
    if forest.totalNumNodes > MAX_FOREST_NODES:
        raise ValueError(
            f"a forest of more than {MAX_FOREST_NODES} nodes is too large to explain"
        )
    (data_path,) = files.matching(spark, f"{model_path}/stages/*_{forest.uid}/data")
    node_data = spark.read.parquet(data_path).select("treeID", "nodeData.*")
    healthy_count = F.col("impurityStats")[0]
    diseased_count = F.col("impurityStats")[1]
    probability = (diseased_count / (healthy_count + diseased_count)).alias("chance")
    nodes = node_data.select(
        "treeID", "id", "leftChild", "rightChild", "split.featureIndex", probability
    )
    return nodes.toArrow().to_pandas().sort_values(["treeID", "id"])


def _compute_leaf_contributions(
    nodes: pd.DataFrame, model: PipelineModel
) -> _LeafContributions:
    """Compute each leaf's per-field contributions by traversing all trees breadth-first.

    A child inherits its parent's contributions and adds the change in probability to the parent's split field.
    """
    tree_ids, node_ids, left_ids, right_ids, split_slots, probabilities = (
        nodes[name].to_numpy() for name in nodes.columns
    )
    slot_to_field = np.array(
        [FEATURES.index(field) for field, _ in vector_slots(model)]
    )
    roots = np.flatnonzero(node_ids == 0)
    is_leaf = left_ids < 0
    contributions = np.zeros((len(nodes), len(FEATURES)))
    frontier = roots[~is_leaf[roots]]
    while frontier.size:
        parents = np.tile(frontier, 2)
        children = roots[tree_ids[parents]] + np.concatenate(
            [left_ids[frontier], right_ids[frontier]]
        )
        contributions[children] = contributions[parents]
        contributions[children, slot_to_field[split_slots[parents]]] += (
            probabilities[children] - probabilities[parents]
        )
        frontier = children[~is_leaf[children]]
    leaf_offsets = np.searchsorted(np.flatnonzero(is_leaf), roots)
    return _LeafContributions(
        float(probabilities[roots].mean()),
        leaf_offsets,
        contributions[is_leaf] / len(roots),
    )
