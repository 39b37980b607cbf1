"""Feature encoding: six numeric features, then a one-hot vector per categorical field with a slot for unknown values."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.operators.categories import category_values
from cardiolake.operators.layout import collect_bounded
from cardiolake.operators.ordered import running_totals
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.schema import CATEGORICAL_FIELDS, NUMERIC_FEATURES

FEATURES_COLUMN = "features"
MAX_CATEGORY_VALUES = 100_000
# Inline SQL encoding uses a linear search, so the indexer's hash lookup is faster for large vocabularies.
MAX_INLINE_SLOTS = 64

# One-hot slots are named after their values and Spark rejects empty names, so add a field prefix, as in 'sex=M'.
_SLOT_NAME_EXPRESSIONS = {
    f"{name}_slot": f"concat('{name}=', {name})" for name in CATEGORICAL_FIELDS
}
_INDEXED, _BLOCKS = (
    [f"{name}_{suffix}" for name in CATEGORICAL_FIELDS] for suffix in ("index", "block")
)


def index_categories(records: DataFrame) -> DataFrame:
    """Index each categorical field's values from 0 by descending frequency, breaking ties in code point order.

    The last row of each field has a null ``category`` and represents null and unseen values. Indexing is distributed,
    so it also works on free text whose cardinality is too high for training.
    """
    unknown_categories = create_local_dataframe(
        records.sparkSession,
        "field_name string, records int",
        ((name, 0) for name in CATEGORICAL_FIELDS),
    )
    counts = (
        category_values(records)
        .withColumn("records", F.lit(1))
        .unionByName(unknown_categories, allowMissingColumns=True)
        .groupBy("field_name", "category")
        .agg(F.sum("records").alias("records"), F.lit(1).alias("values"))
    )
    order_by = [F.col("category").isNull(), F.desc("records"), "category"]
    return running_totals(counts, ["field_name"], order_by, ["values"]).select(
        "field_name",
        (F.col("values_through") - 1).cast("int").alias("category_no"),
        "category",
        "records",
    )


def fit_encoder(
    records: DataFrame, max_values: int = MAX_CATEGORY_VALUES
) -> PipelineModel:
    """Fit a pipeline that adds ``FEATURES_COLUMN``, with one-hot slots ordered as in ``index_categories``.

    Every observed category gets a slot, and null numeric values become NaN. The input is scanned once. The vocabulary
    is sent to every task as part of the model, so an error is raised if its total size exceeds ``max_values``.
    """
    counts = category_values(records).dropna().groupBy("field_name", "category").count()
    vocabulary = collect_bounded(
        counts,
        max_values,
        "category values; raise max_values if the model may be that large",
    )
    vocabulary.sort(key=lambda row: (-row["count"], row.category))

    labels = [
        [f"{name}={row.category}" for row in vocabulary if row.field_name == name]
        for name in CATEGORICAL_FIELDS
    ]
    stages = [
        _build_sql_transformer(_SLOT_NAME_EXPRESSIONS),
        _build_indexer(labels)
        .setInputCols(list(_SLOT_NAME_EXPRESSIONS))
        .setOutputCols(_INDEXED)
        .setHandleInvalid("keep"),
        OneHotEncoder(inputCols=_INDEXED, outputCols=_BLOCKS, dropLast=False),
        _build_assembler([*NUMERIC_FEATURES, *_BLOCKS]),
    ]
    return Pipeline(stages=stages).fit(records)


def with_mean_imputation(
    encoder: PipelineModel, means: Sequence[float]
) -> PipelineModel:
    """Return a new encoder that also imputes null and non-finite numeric values with the feature's mean."""
    *categorical_stages, assembler = encoder.stages
    imputed_columns = {
        f"{name}_filled": f"if(abs(double({name})) < double('inf'), {name}, {mean!r}D)"
        for name, mean in zip(NUMERIC_FEATURES, means, strict=True)
    }
    one_hot_columns = assembler.getInputCols()[len(imputed_columns) :]
    return PipelineModel(
        [
            *categorical_stages,
            _build_sql_transformer(imputed_columns),
            _build_assembler([*imputed_columns, *one_hot_columns]),
        ]
    )


def vector_slots(model: PipelineModel) -> list[tuple[str, str | None]]:
    """Return ``(field, name)`` for each slot of the feature vector. The name is ``None`` for unknown-value slots."""
    indexer = next(
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    field_labels = zip(CATEGORICAL_FIELDS, indexer.labelsArray, strict=True)
    return [(name, name) for name in NUMERIC_FEATURES] + [
        (field, label) for field, labels in field_labels for label in (*labels, None)
    ]


def inline_encoding(encoder: PipelineModel) -> Column | None:
    """Return the feature vector as a single SQL array expression, or ``None`` if the encoder cannot be inlined.

    Only ``fit_encoder`` pipelines with at most ``MAX_INLINE_SLOTS`` slots are supported. Running the stages produces
    the same values, but deserializes and reserializes every row eleven times.
    """
    if (
        not _is_standard_encoder(encoder)
        or len(vector_slots(encoder)) > MAX_INLINE_SLOTS
    ):
        return None
    numeric_values = F.array(
        *(
            F.coalesce(F.col(name).cast("double"), F.lit(float("nan")))
            for name in NUMERIC_FEATURES
        )
    )
    return F.concat(
        numeric_values,
        *map(_one_hot, CATEGORICAL_FIELDS, encoder.stages[1].labelsArray),
    )


def _one_hot(name: str, labels: Sequence[str]) -> Column:
    """One-hot encode a column by slicing a constant array with a single 1 padded by zeros.

    Using one expression per slot would generate methods too large for the JVM to compile.
    """
    reversed_categories = F.lit(
        [label.removeprefix(f"{name}=") for label in reversed(labels)]
    ).cast("array<string>")
    position_from_end = F.coalesce(
        F.array_position(reversed_categories, F.col(name).cast("string")), F.lit(0)
    ).cast("int")
    zeros = [0.0] * len(labels)
    return F.slice(F.lit([*zeros, 1.0, *zeros]), position_from_end + 1, len(labels) + 1)


def _is_standard_encoder(encoder: PipelineModel) -> bool:
    if list(map(type, encoder.stages)) != [
        SQLTransformer,
        StringIndexerModel,
        OneHotEncoderModel,
        VectorAssembler,
    ]:
        return False
    expected_params = (
        {"statement": _build_sql_transformer(_SLOT_NAME_EXPRESSIONS).getStatement()},
        {
            "inputCols": list(_SLOT_NAME_EXPRESSIONS),
            "outputCols": _INDEXED,
            "handleInvalid": "keep",
        },
        {
            "inputCols": _INDEXED,
            "outputCols": _BLOCKS,
            "handleInvalid": "error",
            "dropLast": False,
        },
        {
            "inputCols": [*NUMERIC_FEATURES, *_BLOCKS],
            "outputCol": FEATURES_COLUMN,
            "handleInvalid": "keep",
        },
    )
    return all(
        stage.isDefined(name) and stage.getOrDefault(name) == value
        for stage, params in zip(encoder.stages, expected_params, strict=True)
        for name, value in params.items()
    )


def _build_indexer(labels: list[list[str]]) -> StringIndexerModel:
    """Build a ``StringIndexerModel`` directly through Py4J.

    ``from_arrays_of_labels`` would pad the shorter label lists with nulls, each of which becomes an extra slot.
    """
    gateway = SparkSession.active().sparkContext._gateway
    string_class = gateway.jvm.java.lang.String
    java_labels = gateway.new_array(string_class, len(labels), 0)
    for index, field_labels in enumerate(labels):
        java_labels[index] = StringIndexerModel._new_java_array(
            field_labels, string_class
        )
    return StringIndexerModel._create_from_java_class(
        "org.apache.spark.ml.feature.StringIndexerModel", java_labels
    )


def _build_sql_transformer(expressions: dict[str, str]) -> SQLTransformer:
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def _build_assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(
        inputCols=columns, outputCol=FEATURES_COLUMN, handleInvalid="keep"
    )
